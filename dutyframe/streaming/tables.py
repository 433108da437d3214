"""Result tables of the streaming jobs, kept as Parquet folders under the
shared checkpoint folder.

Two kinds:

- Snapshot tables (complete-mode aggregates): each committed batch writes a
  new version ``<path>/v=<batch:012d>-<token>``; readers take the committed
  version with the highest batch number.
- Upsert tables (one current row per key, the highest ``order`` winning):
  each batch writes only its own rows as a delta
  ``<path>/delta/b=<batch:012d>-<token>``; every so often the deltas are
  folded into a new base ``<path>/base/upto=<batch:012d>-<token>``.  A reader
  merges the latest base with the deltas after it.  Latest-wins is
  commutative and idempotent, so a batch replayed after a failure (a second
  delta with the same content) changes nothing.

A folder counts once it holds a ``_SUCCESS`` marker.  Nothing is deleted
here: superseded folders stay until an operator removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str]]:
    """(number, folder) of every committed ``<prefix><number>-<token>`` folder, in number order."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(prefix):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        try:
            number = int(name[len(prefix):].split("-", 1)[0])
        except ValueError:
            continue
        out.append((number, status.getPath().toString()))
    return sorted(out)


def committed_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(batch, folder) of every committed snapshot version, in batch order."""
    return committed(spark, path, "v=")


def _new_folder(path: str, prefix: str, number: int) -> str:
    return f"{path.rstrip('/')}/{prefix}{number:012d}-{uuid.uuid4().hex[:12]}"


def read_latest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The latest committed snapshot version, or an empty table of ``schema``."""
    versions = committed_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1][1])


def commit_version(df: DataFrame, path: str, batch_id: int) -> str:
    """Write ``df`` as a new snapshot version for ``batch_id``."""
    folder = _new_folder(path, "v=", batch_id)
    df.write.mode("errorifexists").parquet(folder)
    return folder


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the highest ``order``.

    Rows equal in key and order are identical, so ties need no rule.  This
    is an aggregate on the key (``max_by`` over a struct of the row), which
    Spark computes partially before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    merged = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    return merged.select(key, "_r.*")


def upsert_latest(current: DataFrame, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Merge ``batch`` into ``current``: one row per ``key``, the highest ``order`` winning."""
    return latest_per_key(current.unionByName(batch.select(*current.columns)), key, order)


def _parts(spark: SparkSession, path: str):
    """(base folder or None, base number, delta folders after it)."""
    bases = committed(spark, f"{path}/base", "upto=")
    base, upto = (bases[-1][1], bases[-1][0]) if bases else (None, -1)
    deltas = [folder for number, folder in committed(spark, f"{path}/delta", "b=") if number > upto]
    return base, upto, deltas


def read_upserted(spark: SparkSession, path: str, schema: StructType, key: str, order: str) -> DataFrame:
    """Current rows of an upsert table: the latest base merged with the deltas after it."""
    base, _, deltas = _parts(spark, path)
    folders = ([base] if base else []) + deltas
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    if not deltas:
        return rows
    return latest_per_key(rows, key, order).select(*schema.names)


def commit_delta(batch: DataFrame, path: str, batch_id: int, key: str, order: str) -> str:
    """Write one batch's rows (latest per key within the batch) as a delta."""
    folder = _new_folder(f"{path.rstrip('/')}/delta", "b=", batch_id)
    latest_per_key(batch, key, order).select(*batch.columns).write.mode("errorifexists").parquet(folder)
    return folder


def compact(spark: SparkSession, path: str, schema: StructType, key: str, order: str) -> str | None:
    """Fold the deltas into a new base; returns its folder (None when there is nothing to fold)."""
    base, upto, deltas = _parts(spark, path)
    if not deltas:
        return None
    last = max(number for number, _ in committed(spark, f"{path}/delta", "b="))
    merged = read_upserted(spark, path, schema, key, order)
    folder = _new_folder(f"{path.rstrip('/')}/base", "upto=", last)
    merged.write.mode("errorifexists").parquet(folder)
    return folder


def pending_deltas(spark: SparkSession, path: str) -> int:
    """Number of committed deltas not yet folded into a base."""
    return len(_parts(spark, path)[2])
