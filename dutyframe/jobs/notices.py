"""Queries over the notice texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutyframe.operators import notices as nt
from dutyframe.sources.tables import read_table


def notice_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct HTS8 codes cited by each notice."""
    return nt.notice_codes(read_table(spark, root, "notice_texts", ["doc_id", "text"]))


def notice_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Cited codes of each notice as a scope string."""
    return nt.notice_code_lists(read_table(spark, root, "notice_texts", ["doc_id", "text"]))


def new_notice_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes at the first notice that cites them."""
    return nt.new_notice_codes(read_table(spark, root, "notice_texts", ["doc_id", "published", "text"]))
