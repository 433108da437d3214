"""Queries over the import records."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.operators import audits
from dutyframe.operators import imports as imp
from dutyframe.operators import notices as nt
from dutyframe.operators import schedule as sch
from dutyframe.operators import split_shares
from dutyframe.operators.concordance import concordance_shares
from dutyframe.plans import panels
from dutyframe.session import shared_dir
from dutyframe.sources.outputs import write_table
from dutyframe.sources.tables import read_table

log = logging.getLogger(__name__)


def _imports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "import_records")


def repaired_commodities(spark: SparkSession, root: str) -> DataFrame:
    """Numeric commodity codes as ten-digit text with HTS8 and HS6 parents."""
    return imp.repaired_commodities(_imports(spark, root))


def row_unit_values(spark: SparkSession, root: str) -> DataFrame:
    """Dutiable value per unit of each quantity, per record."""
    return imp.row_unit_values(_imports(spark, root))


def median_unit_values(spark: SparkSession, root: str, start_year: int = 2010) -> DataFrame:
    """Exact pooled median unit values per HTS8 line, 2010-2012."""
    return imp.median_unit_values(_imports(spark, root), start_year)


def approx_median_unit_values(spark: SparkSession, root: str, start_year: int = 2010) -> DataFrame:
    """Sketch-based pooled median unit values per HTS8 line, 2010-2012."""
    return imp.approx_median_unit_values(_imports(spark, root), start_year)


def mean_annual_imports(spark: SparkSession, root: str, years=range(2010, 2025)) -> DataFrame:
    """Mean annual import value per HTS8 line."""
    return imp.mean_annual_imports(_imports(spark, root), years)


def trade_weights(spark: SparkSession, root: str, years=(2012,), check: bool = True) -> DataFrame:
    """Each line's share of its HS6 group's import value; fails on 00 chapters or unbalanced shares."""
    weights = imp.trade_weights(_imports(spark, root), years)
    if check:
        audits.check_weights(weights)
    return weights


def lines_per_hs6(spark: SparkSession, root: str, years=(2012,)) -> DataFrame:
    """Minimum, median and maximum HTS8 lines per HS6 group of the trade weights."""
    return imp.lines_per_hs6(imp.trade_weights(_imports(spark, root), years))


def imports_by_partner_year(spark: SparkSession, root: str) -> DataFrame:
    """Import values per partner ISO3 code and year."""
    return imp.partner_year_totals(_imports(spark, root), read_table(spark, root, "partner_countries"))


def imports_in_hs2012(spark: SparkSession, root: str) -> DataFrame:
    """Yearly import value per partner and HS6 code, all years in HS2012 codes."""
    return imp.imports_in_base_codes(
        _imports(spark, root), read_table(spark, root, "partner_countries"),
        concordance_shares(read_table(spark, root, "vintage_correlation")),
    )


def top_partners_by_imports(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten largest partners by general import value each year."""
    totals = imp.partner_year_totals(_imports(spark, root), read_table(spark, root, "partner_countries"))
    return imp.top_partners(totals, k)


def late_and_repeated_imports(spark: SparkSession, root: str, grace_days: int = 90) -> DataFrame:
    """Late and repeated deliveries per year."""
    return imp.late_and_repeated(_imports(spark, root), grace_days)


def approx_partners_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct partners per HTS8 line and year."""
    return imp.approx_partners_per_line(_imports(spark, root))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median and 90th percentile of record value per HS6 and year."""
    return imp.approx_value_quantiles(_imports(spark, root))


def clean_import_records(spark: SparkSession, root: str) -> DataFrame:
    """One current row per record, the latest delivery winning (batch form of the upsert)."""
    return imp.clean_records(_imports(spark, root))


def unit_values(spark: SparkSession, root: str, start_year: int = 2010) -> DataFrame:
    """Median unit value per HTS8 line and quantity unit, for converting per-unit duties."""
    return panels.build_unit_values(_imports(spark, root), read_table(spark, root, "tariff_schedule"), start_year)


def trade_cited_in_notices(spark: SparkSession, root: str) -> DataFrame:
    """Import value on lines cited in notices published by each year end, against the total."""
    rows = imp.with_codes(imp.records_once(
        _imports(spark, root).select("record_id", "year", "commodity", "gen_val_yr")
    ))
    lines = rows.groupBy("year", "hts8").agg(F.sum("gen_val_yr").alias("value"))
    codes = nt.notice_codes(read_table(spark, root, "notice_texts"), keep=("doc_id", "published"))
    return nt.cited_value_by_year(lines, codes)


def duty_estimate(spark: SparkSession, root: str, first_year: int = 2013, last_year: int = 2024) -> DataFrame:
    """Import value times the line's January-first MFN AVE, per HS6 and year."""
    rates = sch.january_mfn(read_table(spark, root, "tariff_schedule"), first_year, last_year)
    rows = _imports(spark, root).select("record_id", "year", "commodity", "gen_val_yr").where(
        F.col("year").between(first_year, last_year)
    )
    rows = imp.with_codes(imp.records_once(rows)).where(F.col("gen_val_yr").isNotNull())
    lines = rows.groupBy("year", "hs6", "hts8").agg(F.sum("gen_val_yr").alias("value"))
    joined = lines.join(rates, ["year", "hts8"], "left")
    return joined.groupBy("year", "hs6").agg(
        F.sum("value").alias("value"),
        F.coalesce(F.sum(F.when(F.col("mfn_ave").isNotNull(), F.col("value"))), F.lit(0.0)).alias("rated_value"),
        F.coalesce(F.sum(F.col("value") * F.col("mfn_ave")), F.lit(0.0)).alias("duty"),
    )


def trade_split_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares by which later HS6 codes divide over HS2012 codes, estimated from imports."""
    return split_shares.trade_split_shares(_imports(spark, root), read_table(spark, root, "vintage_correlation"))


def unit_value_windows(spark: SparkSession, root: str) -> DataFrame:
    """Typical unit value per line for every run of import years, from stored yearly summaries."""
    path = write_table(imp.yearly_unit_value_summaries(_imports(spark, root)), f"{shared_dir(spark)}/unit-value-summaries-{uuid.uuid4().hex}")
    return imp.unit_values_by_run(spark.read.parquet(path))
