"""Code trees and concordances between vintages.

The tree lists the HTS8 lines under each HS6 code of a vintage.  The
concordance links HS6 codes of adjacent vintages (HS2017 to HS2012, HS2022 to
HS2017); the correlation links later vintages directly to HS2012 with a
relationship type.  All are small next to the trade data (bounded by the code
space) but grow with the product universe, so joins against them are left to
AQE rather than forced broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyframe.functions.codes import normalize_code
from dutyframe.operators.components import connected_labels
from dutyframe.operators.joins import broadcast_if_small, spread

BASE_VINTAGE = "HS2012"
FULL_SHARE_RELATIONSHIPS = ("1:1", "n:1")


def clean_tree(tree: DataFrame) -> DataFrame:
    """Distinct (vintage, hs6, hts8) with codes as zero-padded digit strings."""
    return tree.select(
        "vintage", normalize_code("hs6", 6).alias("hs6"), normalize_code("hts8", 8).alias("hts8")
    ).where(F.col("hs6").isNotNull() & F.col("hts8").isNotNull()).dropDuplicates()


def clean_concordance(concordance: DataFrame) -> DataFrame:
    """Distinct links between adjacent vintages with six-digit codes."""
    return concordance.select(
        "from_vintage", "to_vintage",
        normalize_code("hs6_from", 6).alias("hs6_from"), normalize_code("hs6_to", 6).alias("hs6_to"),
    ).where(F.col("hs6_from").isNotNull() & F.col("hs6_to").isNotNull()).dropDuplicates()


def directed_links(concordance: DataFrame) -> DataFrame:
    """Concordance links in both directions: (from_vintage, hs6_from, to_vintage, hs6_to)."""
    links = clean_concordance(concordance)
    fwd = links.select("from_vintage", "hs6_from", "to_vintage", "hs6_to")
    rev = links.select(
        F.col("to_vintage").alias("from_vintage"), F.col("hs6_to").alias("hs6_from"),
        F.col("from_vintage").alias("to_vintage"), F.col("hs6_from").alias("hs6_to"),
    )
    return fwd.unionByName(rev).dropDuplicates()


def bridge_paths(concordance: DataFrame, tree: DataFrame | None = None, include_identity: bool = False) -> DataFrame:
    """Precomposed bridge: every code reachable in another vintage by one or two hops.

    Two-hop paths go through the middle vintage and end in a vintage other
    than the start (HS2022 <-> HS2012).  With ``include_identity`` each tree
    code also maps to itself in its own vintage.
    """
    one = directed_links(concordance)
    a = one.select(
        F.col("from_vintage"), F.col("hs6_from"), F.col("to_vintage").alias("_mid_v"), F.col("hs6_to").alias("_mid")
    )
    b = one.select(
        F.col("from_vintage").alias("_mid_v"), F.col("hs6_from").alias("_mid"), F.col("to_vintage"), F.col("hs6_to")
    )
    two = a.join(b, ["_mid_v", "_mid"]).where(F.col("from_vintage") != F.col("to_vintage")).select(
        "from_vintage", "hs6_from", "to_vintage", "hs6_to"
    )
    paths = one.unionByName(two)
    if include_identity and tree is not None:
        codes = clean_tree(tree).select("vintage", "hs6").dropDuplicates()
        ident = codes.select(
            F.col("vintage").alias("from_vintage"), F.col("hs6").alias("hs6_from"),
            F.col("vintage").alias("to_vintage"), F.col("hs6").alias("hs6_to"),
        )
        paths = paths.unionByName(ident)
    return paths.dropDuplicates()


def concordance_shares(correlation: DataFrame) -> DataFrame:
    """Share of each direct link to HS2012: 1 for 1:1 and n:1, else 1 / targets of the source."""
    links = correlation.select(
        "hs_version",
        normalize_code("hs6_from", 6).alias("hs6_from"),
        normalize_code("hs6_to", 6).alias("hs6_to"),
        "relationship",
    ).dropDuplicates()
    targets = links.groupBy("hs_version", "hs6_from").agg(F.countDistinct("hs6_to").alias("_targets"))
    share = F.when(F.col("relationship").isin(list(FULL_SHARE_RELATIONSHIPS)), F.lit(1.0)).otherwise(
        1.0 / F.col("_targets")
    )
    with_share = links.join(targets, ["hs_version", "hs6_from"]).withColumn("share", share)
    return with_share.groupBy("hs_version", "hs6_from", "hs6_to").agg(F.max("share").alias("share"))


def share_violations(shares: DataFrame, keys=("hs_version", "hs6_from"), tol: float = 1e-9, target: str = "hs6_to") -> DataFrame:
    """Groups whose shares do not sum to 1 within ``tol``."""
    out = shares.groupBy(*keys).agg(F.sum("share").alias("share_sum"), F.countDistinct(target).alias("n_targets"))
    return out.where(F.abs(F.col("share_sum") - 1.0) > tol)


def chain_vs_direct(concordance: DataFrame, correlation: DataFrame) -> DataFrame:
    """HS2022 -> HS2012 pairs found only by chaining through HS2017, or only in the direct table."""
    links = clean_concordance(concordance)
    ab = links.where((F.col("from_vintage") == "HS2022") & (F.col("to_vintage") == "HS2017")).select(
        F.col("hs6_from").alias("hs6_2022"), F.col("hs6_to").alias("_b")
    )
    bc = links.where((F.col("from_vintage") == "HS2017") & (F.col("to_vintage") == "HS2012")).select(
        F.col("hs6_from").alias("_b"), F.col("hs6_to").alias("hs6_2012")
    )
    chain = ab.join(bc, "_b").select("hs6_2022", "hs6_2012").dropDuplicates()
    direct = correlation.where(F.col("hs_version") == "HS2022").select(
        normalize_code("hs6_from", 6).alias("hs6_2022"), normalize_code("hs6_to", 6).alias("hs6_2012")
    ).dropDuplicates()
    only_chain = chain.subtract(direct).withColumn("side", F.lit("chain_only"))
    only_direct = direct.subtract(chain).withColumn("side", F.lit("direct_only"))
    return only_chain.unionByName(only_direct)


def harmonize_to_base(df: DataFrame, keys, values, count_col: str, shares: DataFrame,
                      version_col: str = "hs_version", code_col: str = "hs6", base_unique: bool = False,
                      cluster=()) -> DataFrame:
    """Restate per-HS6 values in HS2012 codes.

    HS2012 rows keep their code.  Rows of later vintages fan out over the
    direct links; per target code each value is the share-weighted mean over
    links where it is not null (sum x*share / sum share), and ``count_col`` is
    summed without shares.  Codes without a link drop.  ``keys`` are the other
    grouping columns (partner, quarter, ...).

    HS2012 rows take their own code with share 1 and go through the same join
    (the link table is broadcast after a size check) and aggregate as the
    restated rows.  A group never mixes vintages, because the vintage follows
    from the keys (the quarter).  With ``base_unique`` the caller promises one
    HS2012 row per (keys, code); such a row is its own result, so HS2012 rows
    skip the aggregate and its shuffle, and the restated rows are clustered by
    ``cluster`` (a subset of ``keys``) and their target code before their
    aggregate, so that both parts leave with the same clustering.
    """
    keys = list(keys)
    links = shares.where(F.col("hs_version") != BASE_VINTAGE).select(
        F.col("hs_version").alias(version_col), F.col("hs6_from").alias(code_col), F.col("hs6_to").alias("_to"), "share"
    )
    is_base = F.col(version_col) == BASE_VINTAGE
    aggs = []
    for v in values:
        num = F.sum(F.col(v) * F.col("_w"))
        den = F.sum(F.when(F.col(v).isNotNull(), F.col("_w")))
        aggs.append(F.when(den > 0, num / den).alias(v))
    aggs.append(F.sum(count_col).alias(count_col))
    if base_unique:
        base = df.where(is_base).select(*keys, code_col, *values, count_col)
        later = df.where(~is_base).join(broadcast_if_small(links), [version_col, code_col])
        later = later.drop(code_col).withColumnRenamed("_to", code_col).withColumn("_w", F.col("share"))
        if cluster:
            later = spread(later, *cluster, code_col)
        out = later.groupBy(*keys, code_col).agg(*aggs)
        return base.unionByName(out.select(*keys, code_col, *values, count_col))
    mapped = df.join(broadcast_if_small(links), [version_col, code_col], "left").where(
        is_base | F.col("_to").isNotNull()
    )
    mapped = mapped.withColumn("_target", F.when(is_base, F.col(code_col)).otherwise(F.col("_to"))).withColumn(
        "_w", F.when(is_base, F.lit(1.0)).otherwise(F.col("share"))
    )
    out = mapped.groupBy(*keys, F.col("_target").alias(code_col)).agg(*aggs)
    return out.select(*keys, code_col, *values, count_col)


def vintage_families(concordance: DataFrame) -> DataFrame:
    """Connected groups of (vintage, hs6) codes linked by concordance rows, named by their smallest code."""
    links = clean_concordance(concordance)
    labels = connected_labels(links.select(
        F.concat_ws(":", "from_vintage", "hs6_from").alias("src"), F.concat_ws(":", "to_vintage", "hs6_to").alias("dst")))
    sizes = labels.groupBy("family").agg(F.count("*").alias("family_size"))
    out = labels.join(sizes, "family")
    parts = F.split("node", ":")
    return out.select(
        parts.getItem(0).alias("vintage"), parts.getItem(1).alias("hs6"), "family", "family_size"
    )
