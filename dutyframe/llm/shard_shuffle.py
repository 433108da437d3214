"""Uniform random assignment of rows to shards of exact sizes.

Rows lie in buckets by hash.  How many rows each bucket sends to each part of a shard is
drawn first, as a matrix with fixed row and column sums; then each bucket permutes its
rows and deals them out by its row of the matrix, and each part permutes what it got.
Every arrangement of the rows is equally likely, and no task sorts more than one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def communication_matrix(sent: np.ndarray, received: np.ndarray, seed: int) -> np.ndarray:
    """Counts from each bucket to each part, as a uniform shuffle would have them; both sums are exact."""
    draw, left, rows = np.random.default_rng(seed), received.copy(), []
    for n in sent:
        rows.append(draw.multivariate_hypergeometric(left, n))
        left = left - rows[-1]
    return np.array(rows, np.int64).reshape(len(sent), len(received))


def even_sizes(total: int, parts: int) -> np.ndarray:
    """``parts`` sizes that add up to ``total`` and differ by one at most."""
    return total // parts + (np.arange(parts) < total % parts)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, part_rows: int = 250_000, most_parts: int = 1024) -> DataFrame:
    """Add ``shard`` (0 to shards - 1, sizes at most one apart) and ``slot`` (the place in the shard, without gaps).

    ``seed`` and the rows alone decide the result.  Shards are made of parts of about
    ``part_rows`` rows, or larger ones where that would take over ``most_parts``.
    Existing columns of those names are replaced.  Totals must stay below 10**9 rows.
    """
    rows = rows.drop("shard", "slot")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    mark = lambda use: F.xxhash64(F.lit(seed), F.lit(use), *columns)
    total = rows.count()
    pieces = max(1, min(-(-total // (part_rows * shards)), most_parts // shards))
    parts = pieces * shards
    rows = rows.withColumn("__bucket", F.pmod(mark("bucket"), F.lit(parts)).cast("int"))
    counts = rows.groupBy("__bucket").count().toPandas()
    sent = np.zeros(parts, np.int64)
    sent[counts["__bucket"].to_numpy(np.int64)] = counts["count"].to_numpy(np.int64)
    sizes = np.array([even_sizes(n, pieces) for n in even_sizes(total, shards)])
    offsets = (np.cumsum(sizes, 1) - sizes).ravel()
    ends = np.cumsum(communication_matrix(sent, sizes.ravel(), seed).ravel())
    before = np.cumsum(sent) - sent

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = before[batch["__bucket"].to_numpy()] + batch["__place"].to_numpy() - 1
            part = np.searchsorted(ends, place, side="right") % parts
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(part.astype(np.int32))], names=[*batch.schema.names[:-2], "__part"])

    permuted = rows.withColumn("__place", F.row_number().over(Window.partitionBy("__bucket").orderBy(mark("deal"))))
    dealt = permuted.mapInArrow(deal, permuted.drop("__bucket", "__place").withColumn("__part", F.lit(0)).schema)
    start = F.get(F.array(*[F.lit(int(o)) for o in offsets]), F.col("__part")).cast("long")
    slot = F.row_number().over(Window.partitionBy("__part").orderBy(mark("order"))) - 1 + start
    return dealt.select(*columns, F.floor(F.col("__part") / pieces).cast("int").alias("shard"), slot.cast("long").alias("slot"))
