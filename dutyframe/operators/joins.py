"""Join helpers that keep broadcasts behind a size check.

A broadcast copies one side to every executor, so it is only safe for a side
whose size is known to be small.  Dimensions (partners, scheme members) are
small in practice, but they are inputs, so their row count is checked before
the hint is given; above the bound the planner's shuffle join is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be copied to every executor.
MAX_BROADCAST_ROWS = 2_000_000


# Size that the optimizer may give for a plan that is taken to be small without counting its rows.
MAX_ESTIMATED_BYTES = 4 << 20


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A tiny size estimate of the optimizer settles it without a job; the limit is low because
    an estimate ignores how far exploded arrays multiply rows.  Otherwise at most max_rows + 1
    rows are read.
    """
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if 0 <= estimate <= min(MAX_ESTIMATED_BYTES, 8 * max_rows):
        return True
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is within ``max_rows``."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def merged(df: DataFrame) -> DataFrame:
    """``df`` marked so that its next join sorts and merges, and broadcasts neither side.

    For rows that come from exploded arrays or from joins that multiply: the planner's size
    estimate does not see how many they are, and would have them copied through the driver.
    """
    return df.hint("merge")


def spread_join(big: DataFrame, other: DataFrame, big_key: str, other_key: str, spread_col: str,
                buckets: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Inner join on a key with very few distinct values (such as a code vintage).

    A shuffle join on such a key would send each value to one task.  When
    ``other`` is small it is broadcast.  Otherwise rows of ``big`` are spread
    over ``buckets`` by a hash of ``spread_col`` and every row of ``other`` is
    repeated once per bucket, so each (key, bucket) pair is its own join
    task.  Every output row is produced exactly once either way.
    """
    if is_small(other, max_rows):
        return big.join(F.broadcast(other), big[big_key] == other[other_key])
    b = big.withColumn("_bucket", F.pmod(F.xxhash64(spread_col), F.lit(buckets)))
    o = other.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    joined = b.join(o, (b[big_key] == o[other_key]) & (b["_bucket"] == o["_bucket"]))
    return joined.drop(b["_bucket"]).drop(o["_bucket"])


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` hash-partitioned by ``cols`` into ``spark.sql.shuffle.partitions`` parts.

    Meant for the small input of a join that multiplies rows (a line row
    becomes one row per partner, a measure row one row per line).  Adaptive
    execution merges partitions by their input size, so such an input would
    land in a few partitions and the multiplied output would be produced by a
    few tasks.  A repartition to a fixed count is kept as asked.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols)
