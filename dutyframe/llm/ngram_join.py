"""Jaccard self-join of documents on word n-grams, through prefix trees.

Two documents link when ``100 * |intersection| >= percent * |union|`` of their sets
of distinct n-grams.  Links are found exactly; the result names each document's
component, so copies are never expanded into pairs.

1. Each task turns its texts into n-gram hashes and sends every hash to the bucket
   that owns its range, once per block of documents.  Buckets answer which n-grams
   occur in more than one document.
2. A linked document shares at least ``percent`` of its n-grams, so all others are
   done.  The rest keep their shared n-grams; equal sets are one from here on.
3. Each set is split by hash into more parts than two linked sets can differ in, so
   linked sets agree on some part.  Sets that agree on parts form candidate groups.
4. Each group's sets go into a prefix tree, which finds the links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyframe.llm.components import components
from dutyframe.llm.set_trie import linked_groups
from dutyframe.llm.text_arrays import NOT_SPACE, blocks, column_bytes, mix64, shingles, word_hashes
from dutyframe.session import durable

#: Text, or n-grams, that one task compares at a time; the number of tasks follows from the data.
TASK_BYTES = 8 << 20
_LOW = np.uint64((1 << 40) - 1)
_NOBODY = np.uint16(65535)
_ASKED = "bucket long, block long, ids binary, sizes binary, owners binary, low binary, high binary"
_ANSWERED = "block long, ids binary, sizes binary, owners binary, tokens binary"


def _spread(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Per block of documents: a row with sizes and the n-grams several of them have, and a row per bucket."""
    names = ["bucket", "block", "ids", "sizes", "owners", "low", "high"]
    for number, part in enumerate(blocks(batches, "text", most=2 << 20)):
        block = TaskContext.get().partitionId() << 32 | number
        ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
        words, bounds = word_hashes(*column_bytes(part.column("text")), NOT_SPACE)
        tokens, owners = shingles(words, bounds, size)
        bucket = (tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        tokens = bucket << np.uint64(40) | tokens & _LOW
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order].astype(np.uint16)
        same = tokens[1:] == tokens[:-1]
        new = np.append(True, ~(same & (owners[1:] == owners[:-1])))[: len(tokens)]
        tokens, owners = tokens[new], owners[new]
        sizes = np.bincount(owners, minlength=len(ids)).astype(np.int64)
        again = np.append(False, tokens[1:] == tokens[:-1])[: len(tokens)]
        shared = again | np.append(again[1:], False)[: len(tokens)]
        rows = [(int(block % buckets), block, ids.tobytes(), sizes.tobytes(), owners[shared].tobytes(), tokens[shared].tobytes(), None)]
        owners = np.where(shared, _NOBODY, owners)[~again]
        tokens = tokens[~again]
        edges = np.searchsorted(tokens, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(40))
        for b in np.flatnonzero(np.diff(edges)):
            own = slice(edges[b], edges[b + 1])
            rows.append((int(b), block, None, None, owners[own].tobytes(), tokens[own].astype(np.uint32).tobytes(), (tokens[own] >> np.uint64(32)).astype(np.uint8).tobytes()))
        types = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For one bucket, a partition of its own: which n-grams that a block holds once are in another block too."""
    out, asked = [], []
    for row in (r for b in batches for r in b.to_pylist()):
        if row["high"] is None:
            out.append((row["block"], row["ids"], row["sizes"], row["owners"], row["low"]))
        else:
            asked.append(row)
    if asked:
        owners = [np.frombuffer(r["owners"], np.uint16) for r in asked]
        high = np.frombuffer(b"".join(r["high"] for r in asked), np.uint8).astype(np.uint64) << np.uint64(32)
        tokens = high | np.frombuffer(b"".join(r["low"] for r in asked), np.uint32)
        rows = np.repeat(np.arange(len(asked), dtype=np.int32), [len(o) for o in owners])
        owners = np.concatenate(owners)
        order = np.argsort(tokens, kind="stable")
        again = np.append(False, tokens[order][1:] == tokens[order][:-1])
        shared = np.empty(len(tokens), bool)
        shared[order] = again | np.append(again[1:], False)
        shared &= owners != _NOBODY
        tokens, owners, rows = tokens[shared] | np.uint64(asked[0]["bucket"]) << np.uint64(40), owners[shared], rows[shared]
        edges = np.searchsorted(rows, np.arange(len(asked) + 1))
        out += [(r["block"], None, None, owners[a:b].tobytes(), tokens[a:b].tobytes()) for r, a, b in zip(asked, edges, edges[1:], strict=False) if b > a]
    types = [pa.int64(), *[pa.binary()] * 4]
    columns = zip(*out, strict=True) if out else [[]] * 5
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["block", "ids", "sizes", "owners", "tokens"])


def _gather(table: pa.Table, percent: int) -> pa.Table:
    """For one block: each document's set size and, if it may have links, its shared n-grams."""
    rows = table.to_pylist()
    head = next(r for r in rows if r["ids"] is not None)
    ids, sizes = np.frombuffer(head["ids"], np.int64), np.frombuffer(head["sizes"], np.int64)
    owners = np.frombuffer(b"".join(r["owners"] for r in rows), np.uint16)
    tokens = np.frombuffer(b"".join(r["tokens"] for r in rows), np.uint64)
    count = np.bincount(owners, minlength=len(ids))
    able = (100 * count >= percent * sizes) & (sizes > 0)
    keep = able[owners]
    owners, tokens = owners[keep], tokens[keep]
    order = np.lexsort((tokens, owners))
    edges = np.searchsorted(owners[order], np.arange(len(ids) + 1))
    sets, names = [], []
    for i in range(len(ids)):
        own = tokens[order[edges[i] : edges[i + 1]]].tobytes() if able[i] else None
        sets.append(own)
        # a set with n-grams of its own equals no other
        names.append(hashlib.blake2b(own + (b"" if count[i] == sizes[i] else ids[i].tobytes()), digest_size=16).digest() if able[i] else None)
    return pa.table([pa.array(ids), pa.array(sizes), pa.array(names, pa.binary()), pa.array(sets, pa.binary())], names=["id", "size", "name", "tokens"])


def part_hashes(tokens: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, such that two linked sets have one in common.

    Sizes fall into bands whose ends differ by the size ratio that linked sets may
    have; a set takes part in its own band and, as the larger of two, in the one
    below.  In a band, linked sets differ in fewer tokens than there are parts.
    Small sets, whose parts may be empty, are split in several ways.
    """
    ratio, found = percent / 100, []
    band = int(np.floor(np.log(size) / -np.log(ratio) + 1e-9))
    for b in (band, band - 1):
        top = ratio ** -(b + 1)
        parts = int((1 - ratio) / (1 + ratio) * top * (1 + 1 / ratio)) + 3
        for way in range(1 if size > 64 else 3):
            mixed = mix64(tokens + np.uint64(way + 1))
            part = (mixed % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.append(True, np.diff(part[order]) > 0))
            sums = np.add.reduceat(mix64(mixed[order]), starts)
            found.append(mix64(sums + part[order][starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((b + 1) * 4 + way)))
    return np.concatenate(found)


def _parts(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            hashes = [part_hashes(np.frombuffer(t, np.uint64), n, percent) for t, n in zip(rows["tokens"].to_pylist(), rows["size"].to_pylist(), strict=True)]
            ids = np.repeat(rows["id"].to_numpy(), [len(h) for h in hashes])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes).view(np.int64)), pa.array(ids)], names=["part", "id"])


def _join_units(table: pa.Table, percent: int) -> pa.Table:
    """Prefix-tree join of every unit in a bin of units; rows link a set with its group's first set."""
    units = table["unit"].to_numpy()
    order = np.lexsort((table["id"].to_numpy(), units))
    table, units = table.take(pa.array(order)), units[order]
    edges = [0, *(np.flatnonzero(np.diff(units)) + 1).tolist(), len(units)]
    a, b = [], []
    for low, high in zip(edges, edges[1:], strict=False):
        part = table.slice(low, high - low)
        old = part["label"].to_numpy()
        new = linked_groups([np.frombuffer(t, np.uint64) for t in part["tokens"].to_pylist()], part["size"].to_numpy(), old, percent)
        a.append(old[new != old])
        b.append(new[new != old])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})


def _pieces(df: DataFrame, size: Column) -> int:
    """Into how many parts to deal ``df`` so that each has about ``TASK_BYTES`` by the sum of ``size``."""
    return max(1, -(-(df.agg(F.sum(size.cast("long"))).first()[0] or 0) // TASK_BYTES))


def _links(rows: DataFrame, percent: int, bins: int) -> DataFrame:
    """Links found inside each unit of ``rows`` (unit, id, label, size, tokens)."""
    return (
        rows.withColumn("bin", F.pmod(F.xxhash64("unit"), F.lit(bins))).groupBy("bin")
        .applyInArrow(lambda t: _join_units(t, percent), "a long, b long").distinct()
    )


def _group_links(sets: DataFrame, groups: DataFrame, percent: int, most: int, bins: int) -> DataFrame:
    """All links within candidate groups, as (a, b) between sets or their labels.

    A group of up to ``most`` sets is one unit.  A larger one is dealt into blocks, each
    joined together with a share of the group that every block gets.  That links
    nearly all of a group of near copies; only the sets left outside its main
    component are then compared with all other blocks.
    """
    counts = groups.groupBy("root").agg(F.count("*").alias("n"))
    # sets are dealt by their ids; their n-grams follow once, to where they are compared
    placed = durable(
        groups.withColumnRenamed("node", "id").join(counts, "root")
        .withColumn("blocks", F.ceil(F.col("n") / most).cast("long"))
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("anchor", (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit("anchor")), F.ceil(F.col("n") / (most // 8 + 1))) == 0))
    )
    at = F.explode(F.when(F.col("anchor"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own")))
    dealt = placed.withColumn("at", at).select("id", F.xxhash64("root", "at").alias("unit"))
    first = durable(_links(sets.join(dealt, "id").select("unit", "id", F.col("id").alias("label"), "size", "tokens"), percent, bins))
    spread_out = placed.where("blocks > 1").select("root", "id", "blocks", "own")
    if spread_out.isEmpty():
        return first
    large = durable(sets.join(spread_out, "id"))
    large = large.join(components(first).withColumnRenamed("node", "id").withColumnRenamed("root", "label"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    main = large.groupBy("root", "label").count().groupBy("root").agg(F.max_by("label", "count").alias("main"))
    rest = large.join(main, "root").where("label <> main")
    rounds = rest.groupBy("root").agg(F.ceil(F.count("*") / most).cast("long").alias("rounds"))
    turn = F.pmod(F.xxhash64("id", F.lit("rest")), F.col("rounds"))
    step = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    probes = rest.join(rounds, "root").withColumn("turn", turn).withColumn("at", step)
    others = large.join(rounds, "root").withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1))).withColumn("at", F.col("own"))
    columns = [F.xxhash64("root", "turn", "at").alias("unit"), "id", "label", "size", "tokens"]
    return first.unionByName(_links(probes.select(*columns).unionByName(others.select(*columns)), percent, bins))


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85,
                       most: int = 2000) -> DataFrame:
    """Rows (id, n_shingles, component_id) for each document, linked on ``size``-word n-grams.

    Words are split at ASCII white space after folding A-Z; a text with fewer words
    than ``size`` has its whole sequence as one n-gram.  Null and blank texts have
    no n-grams and no links.  Ids must be integers; rows without one are left out, and
    a repeated row appears as often as it is there.  ``most`` bounds the sets that one
    prefix tree compares, not the size of a component.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    buckets = _pieces(source, F.octet_length("text"))
    gathered = (
        source.mapInArrow(lambda batches: _spread(batches, size, buckets), _ASKED)
        .repartitionById(buckets, F.col("bucket").cast("int")).mapInArrow(_answer, _ANSWERED)
        .groupBy("block").applyInArrow(lambda t: _gather(t, percent), "id long, size long, name binary, tokens binary")
    )
    gathered = durable(gathered)
    able = gathered.where("name IS NOT NULL")
    sets = durable(able.groupBy("name").agg(F.min(F.struct("id", "size", "tokens")).alias("s")).select("name", "s.*"))
    # smaller sets link with equal ones only, and those are one set by now
    parts = sets.select("id", "size", "tokens").where(100 * F.col("size") >= percent * (F.col("size") + 1)).mapInArrow(lambda batches: _parts(batches, percent), "part long, id long")
    first = parts.groupBy("part").agg(F.min("id").alias("b"), F.max("id").alias("top")).where("top > b")
    groups = components(parts.join(first, "part").select(F.col("id").alias("a"), "b"))
    bins = _pieces(sets, F.octet_length("tokens"))
    linked = components(_group_links(sets.select("id", "size", "tokens"), groups, percent, most, bins))
    owners = (
        sets.select("name", "id").join(linked.withColumnRenamed("node", "id"), "id", "left")
        .select("name", F.coalesce("root", "id").alias("component"))
    )
    return gathered.select("id", "size", "name").join(owners, "name", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
