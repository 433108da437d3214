"""Queries over the rate schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.operators import imports as imp
from dutyframe.operators import rollup
from dutyframe.operators import schedule as sch
from dutyframe.operators.concordance import concordance_shares, harmonize_to_base
from dutyframe.sources.tables import read_table


def _schedule(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tariff_schedule")


def schedule_long_form(spark: SparkSession, root: str) -> DataFrame:
    """One row per line, validity interval and rate regime."""
    return sch.long_form(_schedule(spark, root))


def quarter_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Rows in force at each quarter start, 2013 Q1 to 2025 Q2."""
    return sch.quarter_schedule(_schedule(spark, root))


def ad_valorem_equivalents(spark: SparkSession, root: str) -> DataFrame:
    """MFN and column-2 AVE of every schedule row with stand-in unit values."""
    return sch.ad_valorem_equivalents(_schedule(spark, root))


def scheme_list(spark: SparkSession, root: str) -> DataFrame:
    """Preference schemes found in the schedule."""
    return sch.scheme_list(_schedule(spark, root))


def scheme_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and member partners per schedule year and scheme indicator."""
    return sch.scheme_line_counts(
        _schedule(spark, root), read_table(spark, root, "scheme_members"), read_table(spark, root, "partner_countries")
    )


def unknown_scheme_members(spark: SparkSession, root: str) -> DataFrame:
    """Member codes matching no partner and schemes no line carries."""
    return sch.unknown_scheme_members(
        read_table(spark, root, "scheme_members"), read_table(spark, root, "partner_countries"), _schedule(spark, root)
    )


def preference_rates(spark: SparkSession, root: str, asof: str = "2020-01-01") -> DataFrame:
    """Best preference rate per line and member partner at one date."""
    snap = sch.snapshot_at(_schedule(spark, root), asof)
    return sch.preference_rates(snap, read_table(spark, root, "scheme_members")).select("hts8", "i_iso3", "pref_ave")


def column2_rates(spark: SparkSession, root: str) -> DataFrame:
    """Column-2 AVE per quarter, line and column-2 partner."""
    return sch.column2_rates(_schedule(spark, root), read_table(spark, root, "partner_countries"))


def mfn_partner_grid(spark: SparkSession, root: str, asof: str = "2020-01-01") -> DataFrame:
    """Lines with a known MFN rate crossed with every partner."""
    return sch.mfn_partner_grid(_schedule(spark, root), read_table(spark, root, "partner_countries"), asof)


def stand_in_baseline(spark: SparkSession, root: str, asof: str = "2024-01-01") -> DataFrame:
    """Applied rate per line and partner at one date with stand-in unit values."""
    return sch.stand_in_baseline(
        _schedule(spark, root), read_table(spark, root, "partner_countries"),
        read_table(spark, root, "scheme_members"), asof,
    )


def schedule_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of rows of one year file and line whose validity overlaps."""
    return sch.schedule_overlaps(_schedule(spark, root))


def mid_quarter_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose validity starts inside a quarter."""
    return sch.mid_quarter_changes(_schedule(spark, root))


def annual_mfn_means(spark: SparkSession, root: str) -> DataFrame:
    """Annual mean of quarter-start MFN AVEs per line, 2013-2024."""
    return sch.annual_mfn_means(_schedule(spark, root))


def yearly_mfn_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose January-first MFN AVE changed from the year before, 2013-2025."""
    return sch.yearly_mfn_changes(_schedule(spark, root))


def mfn_line_rates(spark: SparkSession, root: str, asof: str, chapters=("99",)) -> DataFrame:
    """(hts8, mfn_ave): smallest MFN AVE per line at one date (null when none)."""
    snap = sch.drop_chapters(sch.snapshot_at(_schedule(spark, root), asof), chapters)
    return sch.line_rates(snap).select("hts8", "mfn_ave")


def hs6_mfn_rollup(spark: SparkSession, root: str, asof: str = "2020-01-01", weight_years=(2012,)) -> DataFrame:
    """Trade-weighted and simple mean MFN AVE per HS6 at one date."""
    rates = mfn_line_rates(spark, root, asof).withColumn("hs6", F.substring("hts8", 1, 6))
    weights = imp.trade_weights(read_table(spark, root, "import_records"), weight_years).select("hts8", "s_h8_in_h6")
    rows = rates.join(weights, "hts8", "left")
    return rollup.weighted_rollup(rows, ["hs6"], {"mfn_ave": ("weighted", "simple")}).select(
        "hs6", "n_hts8", "weighted", "simple"
    )


def weight_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the HS6 MFN roll-up with a weighted rate, a simple rate, and their ratio."""
    return rollup.weight_coverage(hs6_mfn_rollup(spark, root))


def simple_weighted_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of simple and trade-weighted HS6 mean MFN rates."""
    return rollup.compare_averages(hs6_mfn_rollup(spark, root))


def harmonized_hs6_mfn(spark: SparkSession, root: str, asof: str = "2023-01-01", version: str = "HS2022") -> DataFrame:
    """HS6 mean MFN rates of a later vintage restated in HS2012 codes."""
    snap = sch.snapshot_at(_schedule(spark, root), asof)
    t = F.trim("mfn_rate_type_code")
    ave = F.when(t == "7", F.col("mfn_ad_val_rate")).when(t == "0", F.lit(0.0))
    per = snap.select(F.substring("hts8", 1, 6).alias("hs6"), ave.alias("mfn_ave")).groupBy("hs6").agg(
        F.avg("mfn_ave").alias("rate"), F.count("mfn_ave").alias("n_hts8")
    )
    per = per.withColumn("hs_version", F.lit(version))
    shares = concordance_shares(read_table(spark, root, "vintage_correlation")).where(F.col("hs_version") == version)
    return harmonize_to_base(per, [], ["rate"], "n_hts8", shares).select("hs6", "rate", "n_hts8")
