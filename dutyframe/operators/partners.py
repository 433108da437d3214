"""Partner country dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.functions.text import squeeze


def partner_dimension(partners: DataFrame) -> DataFrame:
    """One row per partner code with an ISO3 code: tidy name and a lower-case matching key."""
    rows = partners.where(F.col("i_iso3").isNotNull())
    name = squeeze("i_name")
    return rows.select("cty_code", name.alias("i_name"), "i_iso3", F.lower(name).alias("name_key"))


def parse_fixed_width(spark: SparkSession, path: str, code=(3, 6), name_from: int = 19) -> DataFrame:
    """Read a fixed-width country list: code in characters ``code`` (1-based,
    inclusive), name from character ``name_from`` on, space padded.  Every line
    is data; none is taken as a header."""
    lines = spark.read.text(path)
    start, end = code
    value = F.regexp_replace("value", r"\r$", "")
    return lines.select(
        F.trim(F.substring(value, start, end - start + 1)).alias("cty_code"),
        F.rtrim(F.expr(f"substring(regexp_replace(value, '\\r$', ''), {name_from})")).alias("i_name"),
    ).where(F.col("cty_code") != "")
