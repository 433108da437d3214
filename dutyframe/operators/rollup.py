"""Roll-ups from HTS8 lines to HS6 groups, annual means and the checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_rollup(df: DataFrame, keys, rates: dict, weight: str = "s_h8_in_h6", basis: str | None = None,
                    count_name: str = "n_hts8") -> DataFrame:
    """Trade-weighted and simple means of rate columns per group.

    ``rates`` maps a rate column to (weighted_name, simple_name).  The weights
    are renormalised to the lines that have a weight and a ``basis`` rate (by
    default each rate itself); when ``basis`` is given, every weighted mean
    divides by the weight sum of the basis rate's lines, and a null rate then
    counts as 0.  ``count_name`` counts non-null basis (or first) rates.
    """
    keys = list(keys)
    first = next(iter(rates))
    count_col = basis or first
    aggs = [F.count(count_col).alias(count_name)]
    for rate, (w_name, s_name) in rates.items():
        b = basis or rate
        den = F.sum(F.when(F.col(b).isNotNull() & F.col(weight).isNotNull(), F.col(weight)))
        if basis:
            num = F.sum(F.col(rate) * F.coalesce(F.col(weight), F.lit(0.0)))
        else:
            num = F.sum(F.when(F.col(rate).isNotNull() & F.col(weight).isNotNull(), F.col(rate) * F.col(weight)))
        aggs.append(F.when(den > 0, num / den).alias(w_name))
        aggs.append(F.avg(rate).alias(s_name))
    return df.groupBy(*keys).agg(*aggs)


def weight_coverage(rollup: DataFrame, weighted: str = "weighted", simple: str = "simple") -> DataFrame:
    """Rows with a weighted rate, with a simple rate, all rows, and weighted / all."""
    out = rollup.agg(
        F.count(weighted).alias("n_weighted"), F.count(simple).alias("n_simple"), F.count("*").alias("n_rows")
    )
    return out.withColumn("coverage", F.when(F.col("n_rows") > 0, F.col("n_weighted") / F.col("n_rows")))


def compare_averages(rollup: DataFrame, weighted: str = "weighted", simple: str = "simple") -> DataFrame:
    """Pearson correlation of simple and weighted rates over rows where both are set."""
    both = rollup.where(F.col(weighted).isNotNull() & F.col(simple).isNotNull())
    out = both.agg(
        F.count("*").alias("n_pairs"),
        F.corr(simple, weighted).alias("_corr"),
        F.var_pop(simple).alias("_vs"),
        F.var_pop(weighted).alias("_vw"),
    )
    ok = (F.col("n_pairs") >= 2) & (F.col("_vs") > 0) & (F.col("_vw") > 0)
    return out.select("n_pairs", F.when(ok, F.col("_corr")).alias("corr"))


def annualize(panel: DataFrame, keys, values, first_year: int = 2013, last_year: int = 2024) -> DataFrame:
    """Null-skipping mean of quarterly values per key and year."""
    rows = panel.where((F.col("year") >= first_year) & (F.col("year") <= last_year))
    aggs = [F.avg(v).alias(v) for v in values] + [F.count("*").alias("n_quarters")]
    return rows.groupBy(*keys, "year").agg(*aggs)
