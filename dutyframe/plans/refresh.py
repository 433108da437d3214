"""A stored HTS8 panel that is brought up to date by rewriting only the quarters whose inputs changed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.operators import measures as ms
from dutyframe.plans import panels
from dutyframe.plans.adjustments import attach_adjustments, build_adjustments, is_rated
from dutyframe.session import durable
from dutyframe.sources.outputs import with_required, write_panel

#: Folder in the panel's own, with the digest of each quarter's inputs; readers of the panel skip it.
DIGESTS = "_inputs"


class PanelInputs(NamedTuple):
    """The tables that an HTS8 panel is made from; ``lines`` are the schedule rates of ``panels.baseline_lines``."""

    lines: DataFrame
    partners: DataFrame
    scheme_members: DataFrame
    measures: DataFrame
    tree: DataFrame
    concordance: DataFrame


def _digest(df: DataFrame, *keys: str) -> DataFrame:
    """Row count and sum of row hashes as one text: equal for equal rows in any order."""
    columns = [F.sort_array(c) if kind.startswith("array") else F.col(c) for c, kind in df.dtypes if c not in keys]
    total = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return df.groupBy(*keys).agg(F.concat_ws(":", F.count("*"), total).alias("digest"))


def quarter_digests(inputs: PanelInputs) -> DataFrame:
    """(quarter, digest): changes when a line's rates, a measure in force or any of the small tables changes."""
    shared = ":".join(_digest(t).first()["digest"] for t in (inputs.partners, inputs.scheme_members, inputs.tree, inputs.concordance))
    in_force = ms.explode_quarters(ms.measure_rows(inputs.measures).where(is_rated())).select("quarter", "_row")
    rates, measures = _digest(inputs.lines, "quarter"), _digest(in_force, "quarter").withColumnRenamed("digest", "measures")
    return rates.join(measures, "quarter", "left").select("quarter", F.sha2(F.concat_ws("/", "digest", F.coalesce("measures", F.lit("none")), F.lit(shared)), 256).alias("digest"))


def stored_digests(spark: SparkSession, path: str) -> DataFrame:
    """The latest digest of each quarter stored at ``path``; no rows where nothing is stored."""
    try:
        rows = spark.read.parquet(f"{path}/{DIGESTS}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], "quarter date, digest string, written_at timestamp")
    return rows.groupBy("quarter").agg(F.max_by("digest", "written_at").alias("stored"))


def refresh_panel(spark: SparkSession, inputs: PanelInputs, path: str) -> DataFrame:
    """Write the panel to ``path``, or only what changed there since; returns (quarter, rewritten).

    The stored data of all other quarters stays untouched.  A run that fails half-way has not
    noted its digests, so the next one writes its quarters again.  Rows without quarter or
    line fail the write, and so does a stored quarter that has no lines any more.
    """
    compared = durable(quarter_digests(inputs).join(stored_digests(spark, path), "quarter", "full"))
    lost = [str(r["quarter"]) for r in compared.where("digest IS NULL").collect()]
    if lost:
        raise ValueError(f"no lines are left for stored quarters {', '.join(lost)}")
    changed = compared.where(~F.col("digest").eqNullSafe(F.col("stored")))
    quarters = [r["quarter"] for r in changed.select("quarter").collect()]
    if quarters:
        adjustments = build_adjustments(inputs.measures, inputs.tree, inputs.concordance, inputs.partners, quarters=quarters)
        lines = attach_adjustments(inputs.lines.where(F.col("quarter").isin(quarters)), adjustments)
        panel = panels.build_hts8_panel(lines, inputs.partners, inputs.scheme_members, adjustments.defaults)
        write_panel(with_required(panel, "quarter", "hts8"), path, changed_only=True)
        changed.select("quarter", "digest", F.current_timestamp().alias("written_at")).coalesce(1).write.mode("append").parquet(f"{path}/{DIGESTS}")
    return compared.select("quarter", F.col("quarter").isin(quarters).alias("rewritten"))
