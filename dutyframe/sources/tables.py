"""Input tables.

Every input is a Parquet dataset ``<root>/<name>.parquet``.  Scans select the
columns a job needs so that Catalyst prunes the rest at the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "import_records",
    "tariff_schedule",
    "policy_measures",
    "trade_interventions",
    "notice_texts",
    "partner_countries",
    "scheme_members",
    "scheme_periods",
    "code_tree",
    "vintage_concordance",
    "vintage_correlation",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Scan one input table, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df
