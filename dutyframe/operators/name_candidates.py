"""Likely partners for names in the measures that no table knows, for a person to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyframe.operators.exact_scopes import partner_codes
from dutyframe.operators.joins import broadcast_if_small
from dutyframe.operators.measures import name_key, split_partners


def unknown_names(raw: DataFrame, partners: DataFrame, aliases: DataFrame) -> DataFrame:
    """(name, n_measures): partner names that neither the partners nor their aliases have; blank names don't count."""
    named = split_partners(raw.select("id", "partners"), keep_empty=False).select("id", name_key("partner").alias("name_key")).dropDuplicates()
    return named.join(partner_codes(partners, aliases), "name_key", "left_anti").groupBy(F.col("name_key").alias("name")).agg(
        F.countDistinct("id").alias("n_measures"))


def partner_name_candidates(raw: DataFrame, partners: DataFrame, aliases: DataFrame, most: int = 3) -> DataFrame:
    """(name, rank, i_iso3, distance, n_measures): the ``most`` partners with the nearest spellings.

    The distance counts inserted, deleted and replaced characters, and is the smallest over a
    partner's names and aliases.  Each distinct unknown name is compared with every known spelling,
    a dimension of some hundred rows, so the work grows with the unknown names alone.
    """
    unknown = unknown_names(raw, partners, aliases)
    official = partners.where(F.col("i_iso3").isNotNull()).select("i_iso3", name_key("i_name").alias("spelling"))
    other = aliases.select("i_iso3", name_key("alias").alias("spelling")).join(official.select("i_iso3"), "i_iso3", "left_semi")
    spellings = official.unionByName(other).where(F.col("spelling").isNotNull()).dropDuplicates()
    compared = unknown.repartition("name").crossJoin(broadcast_if_small(spellings))
    nearest = compared.groupBy("name", "n_measures", "i_iso3").agg(F.min(F.levenshtein("name", "spelling")).alias("distance"))
    ranked = nearest.withColumn("rank", F.row_number().over(Window.partitionBy("name").orderBy("distance", "i_iso3")))
    return ranked.where(F.col("rank") <= most).select("name", "rank", "i_iso3", "distance", "n_measures")
