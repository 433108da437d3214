"""Connected groups of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyframe.session import durable


def connected_labels(links: DataFrame) -> DataFrame:
    """(node, family): every node of ``links`` (src, dst) with the smallest node it is connected to.

    In each round a node takes the smallest label around it, and then that label's own
    label, so the number of rounds grows with the logarithm of a chain's length.  Rounds are
    checkpointed; no node's neighbours are gathered in one row.
    """
    edges = durable(links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).dropDuplicates())
    labels = edges.select(F.col("src").alias("node"), F.col("src").alias("family")).dropDuplicates()
    before = None
    while True:
        offered = edges.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "family")
        nearest = labels.unionByName(offered).groupBy("node").agg(F.min("family").alias("family"))
        jump = nearest.select(F.col("node").alias("family"), F.col("family").alias("next"))
        labels = durable(nearest.join(jump, "family").select("node", F.col("next").alias("family")))
        now = labels.agg(F.count("*"), F.sum(F.xxhash64("node", "family").cast("decimal(38,0)"))).first()
        if now == before:
            return labels
        before = now
