"""Benchmark passages inside documents, found through spaced seeds.

A seed reads the words at the kept positions of a mask and ignores the others, so a
passage with some words replaced still has intact seeds.  Seeds of documents are
first tested against a fixed-size bit table of all benchmark seeds; the few that
pass are joined with the benchmark, and each hit lays the whole passage over the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyframe.llm.text_arrays import WORD_CHARS, blocks, column_bytes, mix64, word_hashes
from dutyframe.session import durable

#: Kept (1) and ignored (0) word positions.  Wherever one word in five is replaced in a
#: passage of six words or more, at least one of these masks still has an intact seed.
MASKS = ("11111", "101111", "110111", "111011", "111101", "1111001")
#: The bit table has two bits for each seed, at places read from these bits of its hash on.
_TABLE_BITS, _SHIFTS = 24, (0, 24)


def seeds(words: np.ndarray, bounds: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word position of every seed that lies inside one text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    found, at = [], []
    for number, mask in enumerate(masks):
        n = max(len(words) - len(mask) + 1, 0)
        value = np.full(n, np.uint64(number + 1))
        for k, kept in enumerate(mask):
            if kept == "1":
                value = mix64(value * np.uint64(3) + words[k : k + n])
        inside = np.flatnonzero(np.arange(n) + len(mask) <= ends[:n])
        found.append(value[inside])
        at.append(inside)
    return np.concatenate(found), np.concatenate(at)


def _item_seeds(batches: Iterator[pa.RecordBatch], masks: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for part in blocks(batches, "text"):
        words, bounds = word_hashes(*column_bytes(part["text"]), WORD_CHARS)
        found, at = seeds(words, bounds, masks)
        owner = np.searchsorted(bounds, at, side="right") - 1
        rows = part.select(["item", "version"]).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *rows.columns, pa.array(at - bounds[owner]), pa.array(np.diff(bounds)[owner])],
                                         names=["seed", "item", "version", "place", "size"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in blocks(batches, "text"):
        words, bounds = word_hashes(*column_bytes(part["text"]), WORD_CHARS)
        passages = [words[a:b].astype(np.uint32).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([part["item"], part["version"], pa.array(passages, pa.binary())], names=["item", "version", "passage"])


def _regions(batches: Iterator[pa.RecordBatch], masks: tuple[str, ...], table: np.ndarray, margin: int) -> Iterator[pa.RecordBatch]:
    """Stretches of a document around seeds that the benchmark may have, with ``margin`` words on either side.

    Seeds within ``margin`` words share a stretch, so all stretches of a text hold at most three times its words.
    """
    span = max(map(len, masks))
    for part in blocks(batches, "text"):
        words, bounds = word_hashes(*column_bytes(part["text"]), WORD_CHARS)
        found, at = seeds(words, bounds, masks)
        hit = np.arange(len(found))
        for shift in _SHIFTS:
            slot = found[hit] >> np.uint64(shift) & np.uint64((1 << _TABLE_BITS) - 1)
            hit = hit[(table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)]
        hit = hit[np.argsort(at[hit], kind="stable")]
        found, at = found[hit], at[hit]
        owner = np.searchsorted(bounds, at, side="right") - 1
        cuts = np.flatnonzero((np.diff(at) > span + margin) | (np.diff(owner) > 0)) + 1
        ids, out = part["id"], []
        for low, high in zip([0, *cuts], [*cuts, len(at)], strict=True) if len(at) else ():
            doc = owner[low]
            start, end = max(bounds[doc], at[low] - margin), min(bounds[doc + 1], at[high - 1] + span + margin)
            out.append((doc, start - bounds[doc], words[start:end].astype(np.uint32).tobytes(), found[low:high].view(np.int64), at[low:high] - start))
        docs, *rest = zip(*out, strict=True) if out else [[]] * 5
        types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(docs, pa.int64())), *[pa.array(c, t) for c, t in zip(rest, types, strict=True)]],
                                         names=["id", "start", "words", "seeds", "places"])


def longest_run(words: np.ndarray, passage: np.ndarray, shift: int, percent: int) -> tuple[int, int, int]:
    """Start in ``words``, length and equal words of the longest aligned run with ``percent`` in a hundred words equal.

    ``shift`` is where the passage begins in ``words``.  An equal word scores
    ``100 - percent`` and a differing one ``-percent``, so a run has enough equal words if
    its score is not negative.  Of runs of the same length, one with the most equal words counts.
    """
    low, high = max(0, shift), min(len(words), shift + len(passage))
    equal = words[low:high] == passage[low - shift : high - shift]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 100 - percent, -percent))])
    # for each end, the first start whose total is not above the total there
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    lengths = np.arange(len(total)) - starts
    end = int(np.lexsort((total - total[starts], lengths))[-1])
    start = int(starts[end])
    return low + start, end - start, int(equal[start:end].sum())


def _verify(batches: Iterator[pa.RecordBatch], least: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep, found = [], []
        for i, row in enumerate(batch.select(["words", "passage", "shift"]).to_pylist()):
            passage = np.frombuffer(row["passage"], np.uint32)
            run = longest_run(np.frombuffer(row["words"], np.uint32), passage, row["shift"], percent)
            if run[1] >= min(least, len(passage)):
                keep.append(i)
                found.append(run)
        kept = batch.take(pa.array(keep, pa.int64()))
        start, length, equal = np.array(found, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([kept["id"], kept["item"], pa.array(kept["start"].to_numpy() + start), pa.array(length), pa.array(equal)],
                                         names=["id", "item", "start", "length", "equal"])


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", item_column: str = "item_id",
                 item_text: str = "text", masks: tuple[str, ...] = MASKS, least: int = 12, percent: int = 80) -> DataFrame:
    """Rows (id, item, start_word, n_words, n_equal): the longest overlap of each document and benchmark item.

    An overlap is an aligned run of at least ``least`` words, or the whole item if it is
    shorter, of which ``percent`` in a hundred are equal; case and punctuation do not
    count.  Items of five words are found only unchanged; shorter ones, and null texts,
    match nothing; rows with a null id are left out.  Documents that share an id count as
    one, as do items: the longest overlap of any of them is returned.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).where("item IS NOT NULL")
    items = items.withColumn("version", F.xxhash64("text")).dropDuplicates(["item", "version"])
    item_type, id_type = items.schema["item"].dataType.simpleString(), docs.schema[id_column].dataType.simpleString()
    known = durable(items.mapInArrow(lambda b: _item_seeds(b, masks), f"seed long, item {item_type}, version long, place long, size long"))
    passages = items.mapInArrow(_item_words, f"item {item_type}, version long, passage binary")
    slots = known.select(F.explode(F.array(*[F.shiftright("seed", n).bitwiseAND((1 << _TABLE_BITS) - 1) for n in _SHIFTS])).alias("slot"))
    cells = slots.groupBy(F.shiftright("slot", 5).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << _TABLE_BITS - 5, np.uint32)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).astype(np.uint32)
    table = table.view(np.uint8)
    longest = known.agg(F.max("size")).first()[0] or 0
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    regions = durable(source.mapInArrow(lambda b: _regions(b, masks, table, longest), f"id {id_type}, start long, words binary, seeds array<long>, places array<long>")
                      .withColumn("region", F.monotonically_increasing_id()))  # two regions near the beginning of a text may have the same start
    hits = regions.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("region", F.col("s.seeds").alias("seed"), F.col("s.places").alias("at"))
    aligned = hits.join(known, "seed").select("region", "item", "version", "size", (F.col("at") - F.col("place")).alias("shift")).distinct()
    # only the words under the passage go on, not the whole stretch
    first, cut = F.greatest("shift", F.lit(0)), F.least("shift", F.lit(0))
    under = aligned.join(regions.select("region", "id", "start", "words"), "region").select(
        "id", "item", "version", (F.col("start") + first).alias("start"), cut.alias("shift"),
        F.substring("words", (4 * first + 1).cast("int"), (4 * (F.col("size") + cut)).cast("int")).alias("words"))
    checked = under.join(passages, ["item", "version"]).mapInArrow(
        lambda b: _verify(b, least, percent), f"id {id_type}, item {item_type}, start long, length long, equal long")
    best = checked.groupBy("id", "item").agg(F.max(F.struct("length", "equal", (-F.col("start")).alias("back"))).alias("m"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("m.back")).alias("start_word"),
                       F.col("m.length").alias("n_words"), F.col("m.equal").alias("n_equal"))
