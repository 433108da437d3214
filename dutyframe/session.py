"""Session construction and the shared folder for durable intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # state of the streaming jobs grows with the records seen; this store keeps it on disk, not in the heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "dutyframe", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is UTC so that dates derived from timestamps do not
    depend on the machine.  ``spark.checkpoint.dir`` should name a folder every
    executor can reach; pass it in ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, versioned upsert tables and checkpointed
    intermediates live under it.  The setting is read from the session.  Only
    a local-mode session without the setting (a single machine, where every
    task sees the same disk) gets a fresh scratch folder of its own; on a
    cluster an unset folder is an error, never a machine-local guess.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        value = tempfile.mkdtemp(prefix="dutyframe-checkpoints-")
        sc.setCheckpointDir(value)
    return value.rstrip("/")


# Spark then removes the shuffle files of a query as soon as it ends, not when the JVM next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that a long plan reuses: later stages
    read the checkpoint instead of re-planning and, after a lost executor,
    recomputing everything upstream.  The shuffle files behind it, which nobody
    reads again, are removed at once, so a long job holds those of one step.
    """
    shared_dir(df.sparkSession)
    with _freed_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def compact(df: DataFrame) -> DataFrame:
    """Like ``durable``, for large tables: stored as compressed Parquet, which takes a fraction of a checkpoint's disk."""
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    with _freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
