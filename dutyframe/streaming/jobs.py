"""Streaming queries.  Each runs its stream to the end of the available input
(``availableNow``), then returns the committed result table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.operators import imports as imp
from dutyframe.operators import interventions as iv
from dutyframe.operators import notices as nt
from dutyframe.session import shared_dir
from dutyframe.sources.tables import table_path
from dutyframe.streaming.tables import commit_delta, commit_version, compact, pending_deltas, read_latest, read_upserted

# Enough for a batch to use a whole cluster, few enough for its state to be committed now and then.
FILES_PER_BATCH = 10_000
STREAM_TITLE_PHRASES = ("Reclassification", "Import tariff changes in")


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's checkpoint and result table, keyed by its source path.

    A table stored as one file is keyed by its size and time of change too: a stream never
    reads a file name twice, so a replaced file starts the job afresh.
    """
    status = _status(spark, source)
    key = source if status.isDirectory() else f"{source} {status.getLen()} {status.getModificationTime()}"
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/dutyframe-streams/{job}/{digest}"


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p)


def read_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over a Parquet dataset, with the schema taken from the files.

    A batch takes up to ``files_per_batch`` files.  A dataset is normally a folder that new part files land in; a table
    stored as one file is streamed from its folder, filtered to that name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _status(spark, path).isDirectory():
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(stream_writer, checkpoint: str):
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def upsert_stream(spark: SparkSession, stream: DataFrame, home: str, key: str, order: str, schema,
                  compact_every: int = 16) -> DataFrame:
    """Merge every micro-batch into an upsert table by ``key``; return the current table.

    A batch writes only its own rows (a delta), so its cost follows the batch,
    not the table; every ``compact_every`` deltas are folded into a new base.
    """
    table = f"{home}/table"

    def merge(batch: DataFrame, batch_id: int):
        commit_delta(batch, table, batch_id, key, order)
        if pending_deltas(batch.sparkSession, table) >= compact_every:
            compact(batch.sparkSession, table, schema, key, order)

    _run(stream.writeStream.foreachBatch(merge), f"{home}/checkpoint")
    return read_upserted(spark, table, schema, key, order)


def complete_stream(spark: SparkSession, result: DataFrame, home: str) -> DataFrame:
    """Run a streaming aggregate in complete mode, committing each batch's full result."""
    table = f"{home}/table"
    schema = result.schema

    def commit(batch: DataFrame, batch_id: int):
        commit_version(batch, table, batch_id)

    _run(result.writeStream.outputMode("complete").foreachBatch(commit), f"{home}/checkpoint")
    return read_latest(spark, table, schema)


def clean_import_records(spark: SparkSession, root: str) -> DataFrame:
    """Upsert delivered records into a table of current rows, the latest delivery winning."""
    source = table_path(root, "import_records")
    raw = read_stream(spark, source)
    rows = imp.with_codes(raw).select(
        "record_id", "year", "month", "hts10", "hts8", "hs6", "cty_code",
        "gen_qy1_yr", "gen_qy2_yr", "dut_val_yr", "gen_val_yr", "con_val_yr", "received_at",
    )
    return upsert_stream(spark, rows, stream_home(spark, "clean_import_records", source), "record_id", "received_at", rows.schema)


def stream_import_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running value and record count per (year, hts8), each record counted once."""
    source = table_path(root, "import_records")
    raw = read_stream(spark, source).select("record_id", "year", "commodity", "dut_val_yr", "gen_val_yr")
    once = raw.dropDuplicates(["record_id"])
    totals = imp.with_codes(once).groupBy("year", "hts8").agg(
        F.count("*").alias("n_records"), F.sum("dut_val_yr").alias("dut_val"), F.sum("gen_val_yr").alias("gen_val")
    )
    return complete_stream(spark, totals, stream_home(spark, "stream_import_totals", source))


def stream_new_notice_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each cited code with its first citing notice and the count of citing notices."""
    source = table_path(root, "notice_texts")
    raw = read_stream(spark, source).select("doc_id", "published", "text")
    codes = nt.notice_codes(raw, keep=("doc_id", "published"))
    first = nt.first_citations(codes)
    return complete_stream(spark, first, stream_home(spark, "stream_new_notice_codes", source))


def stream_screened_interventions(spark: SparkSession, root: str) -> DataFrame:
    """One current screened row per intervention, the latest extract winning."""
    source = table_path(root, "trade_interventions")
    raw = read_stream(spark, source)
    kept = iv.screen_interventions(raw, STREAM_TITLE_PHRASES).select(
        "intervention_id", "state_act_id", "date_implemented", "date_removed", "source_file"
    )
    home = stream_home(spark, "stream_screened_interventions", source)
    return upsert_stream(spark, kept, home, "intervention_id", "source_file", kept.schema)
