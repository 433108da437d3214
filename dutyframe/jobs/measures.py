"""Queries over the hand-coded policy measures."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from dutyframe.functions.dates import parse_iso_date
from dutyframe.operators import exact_scopes as es
from dutyframe.operators import measures as ms
from dutyframe.operators import name_candidates
from dutyframe.session import shared_dir
from dutyframe.sources.outputs import write_table
from dutyframe.sources.tables import read_table

log = logging.getLogger(__name__)


def _measures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "policy_measures")


def _tree(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_tree")


def _concordance(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vintage_concordance")


def tidy_measures(spark: SparkSession, root: str) -> DataFrame:
    """Typed measures with bad dates and rates as nulls."""
    return ms.tidy_measures(_measures(spark, root))


def measure_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Measure rows whose dates or rate did not parse."""
    return ms.unparsed_values(_measures(spark, root))


def measure_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Declared, anchor and start vintage per measure row."""
    return ms.measure_vintages(_measures(spark, root))


def measure_scope_codes(spark: SparkSession, root: str) -> DataFrame:
    """Product codes of each measure's scope strings."""
    return ms.measure_scope_codes(_measures(spark, root))


def scope_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Scope range items whose ends differ in width."""
    return ms.range_errors(_measures(spark, root))


def measure_partners(spark: SparkSession, root: str) -> DataFrame:
    """One row per measure and partner name."""
    return ms.measure_partners(_measures(spark, root))


def resolved_measure_partners(spark: SparkSession, root: str) -> DataFrame:
    """Partner names resolved to ISO3 codes (null when unmatched)."""
    return ms.resolved_measure_partners(_measures(spark, root), read_table(spark, root, "partner_countries"))


def unmatched_partner_report(spark: SparkSession, root: str) -> DataFrame:
    """Partner names that match no partner, with their counts."""
    return ms.unmatched_partner_names(resolved_measure_partners(spark, root))


def measure_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Quarter spread of each measure's validity."""
    return ms.measure_quarters(_measures(spark, root))


def scope_errors(spark: SparkSession, root: str) -> DataFrame:
    """Measure rows with bad ranges, impossible revisions, missing starts or bad rates."""
    return ms.scope_errors(_measures(spark, root))


def anchored_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Measure codes restated in the vintage of the start date."""
    return ms.anchored_scopes(_measures(spark, root), _tree(spark, root), _concordance(spark, root))


def materialized_lines(spark: SparkSession, root: str) -> DataFrame:
    """HTS8 lines per measure, partner and quarter in each quarter's vintage."""
    return ms.materialized_lines(_measures(spark, root), _tree(spark, root), _concordance(spark, root))


def wildcard_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the quarter's vintage for all-products measures."""
    return ms.wildcard_lines(_measures(spark, root), _tree(spark, root))


def measure_shifters(spark: SparkSession, root: str) -> DataFrame:
    """Additive surcharges per partner name, line and quarter."""
    return ms.measure_shifters(_measures(spark, root), _tree(spark, root), _concordance(spark, root))


def measure_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Override rate and share per partner name, line and quarter."""
    return ms.measure_overrides(_measures(spark, root), _tree(spark, root), _concordance(spark, root))


def exemption_relief(spark: SparkSession, root: str) -> DataFrame:
    """Mean surcharge per program, partner and quarter, before and after exemptions."""
    return es.exemption_relief(_measures(spark, root), read_table(spark, root, "partner_countries"), _tree(spark, root), _concordance(spark, root))


def measure_trade_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Import value that each measure hits, in the calendar year before it starts; unknown partner names are listed in a file."""
    raw, partners, aliases = _measures(spark, root), read_table(spark, root, "partner_countries"), read_table(spark, root, "partner_aliases")
    unknown = name_candidates.unknown_names(raw.where(parse_iso_date("start_date").isNotNull()), partners, aliases)
    path = write_table(unknown.orderBy("name"), f"{shared_dir(spark)}/unknown-partner-names-{uuid.uuid4().hex}", fmt="csv")
    log.warning("partner names that no table knows are listed in %s", path)
    return es.measure_trade_coverage(
        raw, read_table(spark, root, "import_records"), partners, aliases, _tree(spark, root), _concordance(spark, root))


def partner_name_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The three most likely partners for each partner name that no table knows."""
    return name_candidates.partner_name_candidates(_measures(spark, root), read_table(spark, root, "partner_countries"), read_table(spark, root, "partner_aliases"))
