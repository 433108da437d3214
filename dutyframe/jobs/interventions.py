"""Queries over the monitored interventions and the partner table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutyframe.operators import interventions as iv
from dutyframe.operators import partners as pt
from dutyframe.sources.tables import read_table


def _interventions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_interventions")


def screened_interventions(spark: SparkSession, root: str) -> DataFrame:
    """Tariff interventions open to all firms, excluded titles and one-day removals dropped."""
    return iv.screen_interventions(_interventions(spark, root))


def intervention_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Interventions in force per jurisdiction and quarter, weighted by quarter share."""
    return iv.intervention_quarters(_interventions(spark, root))


def intervention_products(spark: SparkSession, root: str) -> DataFrame:
    """Interventions listing each HS6 code and the first implementation date."""
    return iv.intervention_products(_interventions(spark, root))


def partner_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Clean partner table with a name matching key."""
    return pt.partner_dimension(read_table(spark, root, "partner_countries"))
