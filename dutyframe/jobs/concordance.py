"""Queries over the code tree and the vintage links."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from dutyframe.operators import audits
from dutyframe.operators import concordance as cc
from dutyframe.sources.tables import read_table

log = logging.getLogger(__name__)


def clean_code_tree(spark: SparkSession, root: str) -> DataFrame:
    """Normalised distinct tree links per vintage."""
    return cc.clean_tree(read_table(spark, root, "code_tree"))


def clean_concordance(spark: SparkSession, root: str) -> DataFrame:
    """Normalised distinct links between adjacent vintages."""
    return cc.clean_concordance(read_table(spark, root, "vintage_concordance"))


def concordance_shares(spark: SparkSession, root: str, warn: bool = True) -> DataFrame:
    """Share of each direct link to HS2012; logs a warning for sources whose shares do not sum to 1."""
    shares = cc.concordance_shares(read_table(spark, root, "vintage_correlation"))
    if warn:
        n_bad = cc.share_violations(shares, tol=1e-9).count()
        if n_bad:
            log.warning("%d source codes have link shares that do not sum to 1", n_bad)
    return shares


def correlation_share_audit(spark: SparkSession, root: str) -> DataFrame:
    """Source codes whose link shares to HS2012 do not sum to one."""
    shares = cc.concordance_shares(read_table(spark, root, "vintage_correlation"))
    return cc.share_violations(shares, tol=1e-9)


def vintage_families(spark: SparkSession, root: str) -> DataFrame:
    """Connected families of HS6 codes across vintages."""
    return cc.vintage_families(read_table(spark, root, "vintage_concordance"))


def chain_vs_direct_links(spark: SparkSession, root: str) -> DataFrame:
    """HS2022 -> HS2012 links found only through HS2017 or only in the direct table."""
    return cc.chain_vs_direct(read_table(spark, root, "vintage_concordance"), read_table(spark, root, "vintage_correlation"))


def code_format_audit(spark: SparkSession, root: str) -> DataFrame:
    """Malformed product code counts per checked column."""
    return audits.code_format_audit(
        read_table(spark, root, "code_tree"), read_table(spark, root, "vintage_concordance"),
        read_table(spark, root, "tariff_schedule"),
    )
