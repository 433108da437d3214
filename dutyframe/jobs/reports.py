"""Summaries of the schedule, the panel and their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutyframe.jobs.imports import unit_values
from dutyframe.jobs.panels import panel_lines
from dutyframe.plans import panels, reports
from dutyframe.session import durable
from dutyframe.sources.tables import read_table


def tariff_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Duty-free lines, mean and highest MFN rate and tariff peaks per chapter and year, 2013 to 2025."""
    return reports.tariff_profiles(read_table(spark, root, "tariff_schedule"))


def preference_margins(spark: SparkSession, root: str) -> DataFrame:
    """How far preferences put each partner below the MFN rate, by dated scheme memberships."""
    return reports.preference_margins(read_table(spark, root, "tariff_schedule"), read_table(spark, root, "scheme_periods"))


def unit_value_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a per-unit duty per schedule year, and those whose unit values are measured."""
    return reports.unit_value_coverage(read_table(spark, root, "tariff_schedule"), unit_values(spark, root))


def hts8_panel_lines(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows that a measure touches, with baseline, surcharge, override and final rate."""
    lines, defaults = panel_lines(spark, root)
    return reports.adjusted_lines(lines, read_table(spark, root, "partner_countries"), read_table(spark, root, "scheme_members"), defaults)


def partner_quarter_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Import-weighted mean applied tariff per partner and quarter."""
    weights = durable(panels.build_weights(read_table(spark, root, "import_records")))
    lines, defaults = panel_lines(spark, root)
    return reports.partner_exposure(
        lines, weights, read_table(spark, root, "partner_countries"), read_table(spark, root, "scheme_members"), defaults)


def tariffs_by_product_level(spark: SparkSession, root: str) -> DataFrame:
    """Mean schedule tariffs per partner and quarter for HS6 codes, headings, chapters and all products."""
    weights = durable(panels.build_weights(read_table(spark, root, "import_records")))
    lines = durable(panels.baseline_lines(read_table(spark, root, "tariff_schedule"), None))
    return reports.product_level_means(lines, weights, read_table(spark, root, "partner_countries"), read_table(spark, root, "scheme_members"))
