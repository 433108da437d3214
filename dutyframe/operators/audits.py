"""Data quality audits: code formats, share sums and panel keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyframe.functions.codes import normalize_code


def code_format_counts(df: DataFrame, column: str, width: int, label: str) -> DataFrame:
    """Counts of short, separated and zero-chapter values of one code column."""
    c = F.col(column)
    short = (F.length(c) < width) & c.rlike(r"^[0-9]*$")
    separated = c.rlike(r"[^0-9]")
    zero = F.substring(normalize_code(c, width), 1, 2) == "00"
    return df.select(column).agg(
        F.count(c).alias("n_values"),
        F.count_if(short).alias("short"),
        F.count_if(separated).alias("separated"),
        F.count_if(F.coalesce(zero, F.lit(False))).alias("zero_chapter"),
    ).select(F.lit(label).alias("checked_column"), "n_values", "short", "separated", "zero_chapter")


def code_format_audit(tree: DataFrame, concordance: DataFrame, schedule: DataFrame) -> DataFrame:
    """Malformed-code counts for the tree, concordance and schedule code columns."""
    parts = [
        code_format_counts(tree, "hs6", 6, "code_tree.hs6"),
        code_format_counts(tree, "hts8", 8, "code_tree.hts8"),
        code_format_counts(concordance, "hs6_from", 6, "vintage_concordance.hs6_from"),
        code_format_counts(concordance, "hs6_to", 6, "vintage_concordance.hs6_to"),
        code_format_counts(schedule, "hts8", 8, "tariff_schedule.hts8"),
    ]
    return reduce(DataFrame.unionByName, parts)


class AuditError(ValueError):
    """An input violates an invariant the panel relies on."""


def check_weights(weights: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Fail when an HS6 code starts with 00 or the shares of an HS6 differ from 1 by more than ``tol``.

    Both checks run as one aggregate over the (per-line) weight table.
    """
    per = weights.groupBy("hs6").agg(F.sum("s_h8_in_h6").alias("_s"))
    bad = per.agg(
        F.count_if(F.col("hs6").startswith("00")).alias("zero"),
        F.count_if(F.col("_s").isNotNull() & (F.abs(F.col("_s") - 1.0) > tol)).alias("unbalanced"),
    ).first()
    if bad["zero"]:
        raise AuditError(f"{bad['zero']} HS6 codes start with 00")
    if bad["unbalanced"]:
        raise AuditError(f"{bad['unbalanced']} HS6 groups have shares that do not sum to 1")
    return weights


def null_keys(df: DataFrame, keys) -> int:
    """Number of rows with a null in any key column."""
    cond = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.where(cond).count()
