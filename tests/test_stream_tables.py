"""Upsert tables: deltas, replays and compaction keep one latest row per key."""

from __future__ import annotations

from dutyframe.streaming.tables import commit_delta, compact, pending_deltas, read_upserted

SCHEMA = "k long, t long, v string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_deltas_replays_and_compaction(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = spark.createDataFrame([], SCHEMA).schema
    batches = [
        [(1, 1, "a"), (2, 1, "b"), (2, 2, "b2")],
        [(1, 3, "a3"), (3, 1, "c")],
        [(2, 0, "old"), (4, 5, "d")],
    ]
    want = {}
    for i, rows in enumerate(batches):
        commit_delta(spark.createDataFrame(rows, SCHEMA), path, i, "k", "t")
        for k, t, v in rows:
            if k not in want or t > want[k][0]:
                want[k] = (t, v)
    expected = sorted((k, t, v) for k, (t, v) in want.items())
    assert _rows(read_upserted(spark, path, schema, "k", "t")) == expected
    # a batch replayed after a failure writes a second, identical delta
    commit_delta(spark.createDataFrame(batches[1], SCHEMA), path, 1, "k", "t")
    assert _rows(read_upserted(spark, path, schema, "k", "t")) == expected
    assert pending_deltas(spark, path) == 4
    assert compact(spark, path, schema, "k", "t") is not None
    assert pending_deltas(spark, path) == 0
    assert _rows(read_upserted(spark, path, schema, "k", "t")) == expected
    commit_delta(spark.createDataFrame([(4, 9, "d9"), (5, 1, "e")], SCHEMA), path, 3, "k", "t")
    expected = sorted([r for r in expected if r[0] != 4] + [(4, 9, "d9"), (5, 1, "e")])
    assert _rows(read_upserted(spark, path, schema, "k", "t")) == expected
