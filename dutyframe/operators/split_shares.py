"""How the trade of a later product code divides over HS2012 codes, estimated from imports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyframe.functions.codes import normalize_code
from dutyframe.operators.components import connected_labels
from dutyframe.operators.imports import records_once, with_codes

#: Years whose imports carry the codes of each edition.
EDITION_YEARS = (("HS2012", 2012, 2016), ("HS2017", 2017, 2021), ("HS2022", 2022, 2024))
TOLERANCE = 1e-12


def fit_shares(source: np.ndarray, target: np.ndarray, source_total: np.ndarray, target_total: np.ndarray, most_rounds: int = 50_000) -> np.ndarray:
    """Share of each link in its source, by iterative proportional fitting.

    ``source`` and ``target`` number the ends of each link.  Links start as equal parts of their
    source's total and are scaled to the targets' and the sources' totals in turn until no share
    moves.  Sources left without any flow, or without a total, are split equally.
    """
    equal = 1 / np.bincount(source)[source]
    share, has_total = equal.copy(), source_total[source] > 0
    for _ in range(most_rounds):
        flow = share * source_total[source]
        arriving = np.bincount(target, flow, len(target_total))[target]
        flow = np.divide(flow * target_total[target], arriving, out=np.zeros_like(flow), where=arriving > 0)
        leaving = np.bincount(source, flow, len(source_total))[source]
        new = np.where(has_total & (leaving > 0), np.divide(flow, leaving, out=np.zeros_like(flow), where=leaving > 0), equal)
        moved, share = np.abs(new - share).max(), new
        if moved < TOLERANCE:
            break
    return share


def _fit_family(links: pd.DataFrame) -> pd.DataFrame:
    source, sources = pd.factorize(links["hs6_from"])
    target, targets = pd.factorize(links["hs6_to"])
    total = lambda codes, values, n: np.array(pd.Series(values.to_numpy()).groupby(codes).first().reindex(range(n)))
    share = fit_shares(source, target, total(source, links["from_value"], len(sources)), total(target, links["to_value"], len(targets)))
    return links[["hs_version", "hs6_from", "hs6_to"]].assign(share=share)


def trade_split_shares(imports: DataFrame, correlation: DataFrame, editions=EDITION_YEARS) -> DataFrame:
    """(hs_version, hs6_from, hs6_to, share): shares of a code sum to 1 and follow trade before and after the change.

    A later code's imports come from its edition's years, an HS2012 code's from the years before.
    Codes that no chain of links connects do not affect each other, so each connected family
    is fitted on its own; a family has a few of the at most 10**6 six-digit codes.
    """
    links = correlation.select(
        "hs_version", normalize_code("hs6_from", 6).alias("hs6_from"), normalize_code("hs6_to", 6).alias("hs6_to")).dropDuplicates().dropna()
    edition = F.lit(None).cast("string")
    for name, first, last in editions:
        edition = F.when(F.col("year").between(first, last), F.lit(name)).otherwise(edition)
    rows = imports.select("record_id", "year", "commodity", "gen_val_yr").where(F.col("gen_val_yr") > 0).withColumn("edition", edition)
    values = with_codes(records_once(rows.where("edition IS NOT NULL"))).groupBy("edition", "hs6").agg(F.sum("gen_val_yr").alias("value"))
    later = values.select(F.col("edition").alias("hs_version"), F.col("hs6").alias("hs6_from"), F.col("value").alias("from_value"))
    first = values.where(F.col("edition") == editions[0][0]).select(F.col("hs6").alias("hs6_to"), F.col("value").alias("to_value"))
    valued = links.join(later, ["hs_version", "hs6_from"], "left").join(first, "hs6_to", "left").na.fill(0.0, ["from_value", "to_value"])

    end = lambda side: F.concat_ws(":", "hs_version", F.lit(side), f"hs6_{side}")
    families = connected_labels(links.select(end("from").alias("src"), end("to").alias("dst")))
    grouped = valued.withColumn("node", end("from")).join(families, "node")
    return grouped.groupBy("hs_version", "family").applyInPandas(_fit_family, "hs_version string, hs6_from string, hs6_to string, share double")
