"""Readers for the raw delivered files, before they become the input tables.

- Yearly schedule files: pipe-delimited up to a switch year, comma-delimited
  after; the columns differ by year, so files are stacked by name with the
  missing columns as nulls.  Flag and type-code columns stay text.
- Yearly import files: stacked by name; the value used is ``gen_val_yr`` when
  the files carry that column, else ``con_val_yr``.
- Intervention extracts and the fixed-width country list: see
  ``stack_extracts`` and ``parse_fixed_width``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.operators.interventions import stack_extracts
from dutyframe.operators.partners import parse_fixed_width

__all__ = ["load_schedules", "parse_fixed_width", "stack_extracts", "stack_imports"]

# Last schedule year delivered pipe-delimited; later years use commas.
LAST_PIPE_YEAR = 2016
SCHEDULE_NUMERIC_SUFFIXES = ("_ad_val_rate", "_specific_rate", "_other_rate")


def _read_schedule_year(spark: SparkSession, path: str, year: int) -> DataFrame:
    """One year's file with every column as text; empty text is null."""
    sep = "|" if year <= LAST_PIPE_YEAR else ","
    raw = spark.read.csv(path, header=True, sep=sep, escape='"', multiLine=True)
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    return raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns], F.lit(year).alias("schedule_year"))


def _schedule_text(spark: SparkSession, paths_by_year: dict) -> DataFrame:
    parts = [_read_schedule_year(spark, path, int(year)) for year, path in sorted(paths_by_year.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def load_schedules(spark: SparkSession, paths_by_year: dict) -> DataFrame:
    """Stack yearly schedule files ``{year: path}`` into one table keyed by schedule_year.

    Rates become numbers; entries that are none, such as 'Free', become null and are
    listed by ``unreadable_rates``.
    """
    df = _schedule_text(spark, paths_by_year)
    return df.select(*[F.col(c).try_cast("double").alias(c) if c.endswith(SCHEDULE_NUMERIC_SUFFIXES) else F.col(c) for c in df.columns])


def unreadable_rates(spark: SparkSession, paths_by_year: dict) -> DataFrame:
    """(schedule_year, column, entry, n_rows): entries in rate columns that are not numbers."""
    df = _schedule_text(spark, paths_by_year)
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).alias("entry")) for c in df.columns if c.endswith(SCHEDULE_NUMERIC_SUFFIXES)]
    rates = df.select("schedule_year", F.inline(F.array(*cells)))
    bad = rates.where(F.col("entry").isNotNull() & F.col("entry").try_cast("double").isNull())
    return bad.groupBy("schedule_year", "column", "entry").agg(F.count("*").alias("n_rows"))


def stack_imports(spark: SparkSession, paths, fmt: str = "parquet") -> DataFrame:
    """Stack yearly import files by column name and pick the value column.

    The value is ``gen_val_yr`` when the stacked files have that column,
    otherwise ``con_val_yr``; with neither the input is rejected.  The chosen
    column is exposed as ``value``.
    """
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    parts = [reader.format(fmt).load(p) for p in ([paths] if isinstance(paths, str) else list(paths))]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    if "gen_val_yr" in df.columns:
        value = "gen_val_yr"
    elif "con_val_yr" in df.columns:
        value = "con_val_yr"
    else:
        raise ValueError("import files carry neither gen_val_yr nor con_val_yr")
    return df.withColumn("value", F.col(value).try_cast("double"))
