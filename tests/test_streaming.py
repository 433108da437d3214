"""Streaming jobs: arriving files are merged once each, and a restart neither
loses nor doubles rows.  Input files here are written by the test from the
smallest tables, split into several files so that the stream sees batches."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from dutyframe.operators import imports as imp
from dutyframe.streaming import jobs as sj

from .reference_compare import diff, spark_rows


def _split_copy(spark, src_root, dst_root, table, n_files, order):
    df = spark.read.parquet(os.path.join(src_root, f"{table}.parquet"))
    df.repartitionByRange(n_files, order).write.mode("errorifexists").parquet(os.path.join(dst_root, f"{table}.parquet"))


def test_import_upsert_and_restart(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    root = str(tmp_path / "tables")
    _split_copy(spark, src, root, "import_records", 4, "received_at")
    batch = imp.clean_records(spark.read.parquet(os.path.join(src, "import_records.parquet")))
    first = sj.clean_import_records(spark, root)
    assert diff(spark_rows(first), spark_rows(batch)) is None
    again = sj.clean_import_records(spark, root)  # restart with nothing new
    assert diff(spark_rows(again), spark_rows(batch)) is None
    # a late redelivery of some records arrives as a new file: those records take its values
    later = spark.read.parquet(os.path.join(src, "import_records.parquet")).limit(5).withColumn(
        "received_at", F.col("received_at") + F.expr("INTERVAL 3650 DAYS")).withColumn("gen_val_yr", F.lit(-1.0))
    later.write.mode("append").parquet(os.path.join(root, "import_records.parquet"))
    updated = {r.record_id: r for r in sj.clean_import_records(spark, root).collect()}
    assert len(updated) == batch.count()
    for r in later.collect():
        assert updated[r.record_id].gen_val_yr == -1.0


def test_import_totals_count_each_record_once(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "odd")
    root = str(tmp_path / "tables")
    _split_copy(spark, src, root, "import_records", 3, "received_at")
    raw = spark.read.parquet(os.path.join(src, "import_records.parquet"))
    once = imp.with_codes(imp.records_once(raw))
    want = once.groupBy("year", "hts8").agg(
        F.count("*").alias("n_records"), F.sum("dut_val_yr").alias("dut_val"), F.sum("gen_val_yr").alias("gen_val"))
    assert diff(spark_rows(sj.stream_import_totals(spark, root)), spark_rows(want)) is None
    # the same files delivered again under a new name change nothing
    folder = os.path.join(root, "import_records.parquet")
    part = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))[0]
    shutil.copy(os.path.join(folder, part), os.path.join(folder, "redelivered-" + part))
    assert diff(spark_rows(sj.stream_import_totals(spark, root)), spark_rows(want)) is None


def test_new_notice_codes_across_restarts(spark, data_dir, tmp_path):
    src = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "tables")
    notices = spark.read.parquet(os.path.join(src, "notice_texts.parquet"))
    cut = notices.select(F.expr("percentile_approx(doc_id, 0.5)")).first()[0]
    path = os.path.join(root, "notice_texts.parquet")
    notices.where(F.col("doc_id") <= cut).write.parquet(path)
    sj.stream_new_notice_codes(spark, root)
    notices.where(F.col("doc_id") > cut).write.mode("append").parquet(path)
    got = sj.stream_new_notice_codes(spark, root)
    from dutyframe.operators import notices as nt
    want = nt.first_citations(nt.notice_codes(notices, keep=("doc_id", "published")))
    assert diff(spark_rows(got), spark_rows(want)) is None


def test_replaced_file_starts_afresh(spark, data_dir, tmp_path):
    """A table stored as one file and delivered anew under the same name counts as it is now."""
    notices = spark.read.parquet(os.path.join(data_dir, "sf0.01", "notice_texts.parquet")).toPandas()
    path = tmp_path / "notice_texts.parquet"
    notices.head(5).to_parquet(path)
    few = sj.stream_new_notice_codes(spark, str(tmp_path)).count()
    notices.to_parquet(path)
    got = sj.stream_new_notice_codes(spark, str(tmp_path))
    from dutyframe.operators import notices as nt
    want = nt.first_citations(nt.notice_codes(spark.read.parquet(str(path)), keep=("doc_id", "published")))
    assert got.count() > few
    assert diff(spark_rows(got), spark_rows(want)) is None


def test_a_batch_takes_several_files_unless_told_otherwise(spark, data_dir, tmp_path):
    _split_copy(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path), "notice_texts", 4, "doc_id")
    source = str(tmp_path / "notice_texts.parquet")
    files = sum(name.endswith(".parquet") for name in os.listdir(source))
    assert files > 1
    for limit, batches in ((None, 1), (1, files)):
        seen = []
        stream = sj.read_stream(spark, source) if limit is None else sj.read_stream(spark, source, limit)
        query = stream.writeStream.foreachBatch(lambda batch, number: seen.append(number)).trigger(availableNow=True).option(
            "checkpointLocation", str(tmp_path / f"checkpoint-{limit}")).start()
        query.awaitTermination()
        assert len(seen) == batches
