"""SpotSigs fingerprints: short chains of content words after very common words.

Common words are spread over running prose but rare in menus and link lists, so
the chains that follow them describe a page's main text.  A fingerprint is the set of
a text's chain hashes.  Two sets whose lengths lie too far apart cannot be similar, so a
comparison looks at lengths first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyframe.llm.text_arrays import WORD_CHARS, blocks, column_bytes, mix64, word_hashes, word_owners
from dutyframe.session import durable

#: Words that start a chain: frequent articles and verbs of English, German, French and Spanish.
ANCHORS = ("the", "is", "a", "der", "die", "ist", "le", "la", "est", "el", "los", "es")
#: Words that a chain leaves out besides the anchors.
SKIPPED = ("and", "of", "to", "in", "that", "for", "und", "das", "zu", "den", "et", "de", "les", "des", "y", "que", "en", "un")

#: Signatures are counted in this many slots, which is enough to tell frequent ones from rare ones.
SLOTS = 1 << 17


def _hashes(words: tuple[str, ...]) -> np.ndarray:
    raw = " ".join(words).encode()
    return np.sort(word_hashes(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), WORD_CHARS)[0])


def _among(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words


def signatures(column: pa.Array, chain: int = 3, few: int = 12) -> list[np.ndarray]:
    """The distinct chain hashes of each text, ascending.

    The first ``few`` words start chains as well.  Texts with fewer than ``few`` chains beyond
    those also start some at an eighth of their other words, chosen by hash, and those that
    still have too few at every word.  A chain shorter than ``chain`` at a text's end counts as it is.  A text without words has one signature of
    its bytes; empty texts have none.
    """
    raw, byte_bounds = column_bytes(column)
    words, bounds = word_hashes(raw, byte_bounds, WORD_CHARS)
    anchors, skipped = _hashes(ANCHORS), _hashes(ANCHORS + SKIPPED)
    owner = word_owners(bounds)
    level = np.where(_among(words, anchors), 0, np.where(words % np.uint64(8) == 0, 1, 2))
    enough = [np.diff(np.searchsorted(np.flatnonzero(level <= k), bounds)) >= few for k in (0, 1)]
    starts = np.flatnonzero((level <= np.select(enough, [0, 1], 2)[owner]) | (np.arange(len(words)) < bounds[owner] + few))
    content = np.flatnonzero(~_among(words, skipped))
    ends = bounds[np.searchsorted(bounds, starts, side="right")]
    next_ = np.searchsorted(content, starts, side="right")
    padded, places = np.append(words[content], np.zeros(chain, np.uint64)), np.append(content, np.full(chain, len(words)))
    value = words[starts]
    for k in range(chain):
        value = mix64(value + np.where(places[next_ + k] < ends, padded[next_ + k], np.uint64(k)) * np.uint64(2 * k + 3))
    value = (value >> np.uint64(32)).astype(np.uint32)
    cuts, out = np.searchsorted(starts, bounds), []
    for i in range(len(column)):
        own = np.unique(value[cuts[i] : cuts[i + 1]])
        if not len(own) and byte_bounds[i + 1] > byte_bounds[i]:
            parts = raw[byte_bounds[i] : byte_bounds[i + 1]].astype(np.uint64)
            own = (mix64((mix64(parts) * (np.arange(len(parts), dtype=np.uint64) * np.uint64(2) + np.uint64(1))).sum(keepdims=True)) >> np.uint64(32)).astype(np.uint32)
        out.append(own)
    return out


def likeness(a: np.ndarray, b: np.ndarray, percent: int = 0) -> float:
    """Jaccard similarity of two fingerprints; 0 if it is below ``percent`` in a hundred.

    They are not compared where their lengths alone keep it below.  Two empty fingerprints are alike.
    """
    small, large = sorted((a, b), key=len)
    if not len(large):
        return 1.0
    if 100 * len(small) < percent * len(large):
        return 0.0
    shared = int(_among(small, large).sum())
    union = len(a) + len(b) - shared
    return shared / union if 100 * shared >= percent * union else 0.0


def fingerprint_text(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def signature_of(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def length_partition(size: int, percent: int) -> int:
    """Number of the length partition; sets that can be alike lie in the same one or in neighbours."""
    number, above = 0, 2
    while size >= above:
        number, above = number + 1, 100 * above // percent + 1
    return number


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets have a signature in each of the slots that signatures are dealt to."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for text in batch["print"].to_pylist():
            np.add.at(counts, signature_of(text) % SLOTS, 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])


def _rare_signatures(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest signatures of each set, so many that two sets that are alike have one of them in common."""
    for batch in batches:
        sets, rare = [signature_of(text) for text in batch["print"].to_pylist()], []
        for own in sets:
            rare.append(own[np.lexsort((own, counts[own % SLOTS]))][: len(own) - (percent * len(own) + 99) // 100 + 1].astype(np.int64))
        sizes, kept = np.array([len(own) for own in sets], np.int64), [len(r) for r in rare]
        parts = np.array([length_partition(n, percent) for n in sizes], np.int64)
        columns = [*(np.repeat(c, kept) for c in (parts, batch["number"].to_numpy(), sizes)), *(np.concatenate(c) if c else sizes for c in (rare, [np.arange(k) for k in kept]))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "number", "size", "signature", "place"])


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        likes = np.array([likeness(signature_of(a), signature_of(b), percent) for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)], np.float64)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(likes)], names=["a", "b", "likeness"]).filter(pa.array(likes > 0))


def alike_fingerprints(prints: DataFrame, column: str, percent: int = 80) -> DataFrame:
    """Rows (a, b, likeness): each pair of different fingerprints in ``column`` that are alike, once, a < b.

    Fingerprints are texts as ``compare_texts`` returns them, alike from a Jaccard similarity
    of ``percent`` (1 to 100) in a hundred on.  Rows with equal fingerprints count as one, so
    copies are not paired; join ``column`` to find the rows of a pair.  Null and empty ones match nothing.

    Sets are joined on their rarest signatures, within a length partition and with the next one.
    """
    sets = durable(prints.select(F.col(column).alias("print")).where("print <> ''").distinct().withColumn("number", F.monotonically_increasing_id()))
    found = sets.select("print").mapInArrow(_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()  # at most SLOTS rows
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    rare = durable(sets.mapInArrow(lambda b: _rare_signatures(b, counts, percent), "part long, number long, size long, signature long, place long"))
    short = rare.withColumn("part", F.explode(F.array("part", F.col("part") + 1))).alias("s")
    column_of = lambda side, name: F.col(f"{side}.{name}")
    s_size, l_size = column_of("s", "size"), column_of("l", "size")
    # both sets are sorted alike, so after their first common signature they share no more than what follows it
    most = F.least(s_size - column_of("s", "place"), l_size - column_of("l", "place"))
    pairs = short.join(rare.alias("l"), (column_of("s", "part") == column_of("l", "part")) & (column_of("s", "signature") == column_of("l", "signature")) &
                       ((s_size < l_size) | ((s_size == l_size) & (column_of("s", "number") < column_of("l", "number")))) &
                       (100 * s_size >= percent * l_size) & ((100 + percent) * most >= percent * (s_size + l_size)))
    pairs = pairs.select(column_of("s", "number").alias("s"), column_of("l", "number").alias("l")).distinct()
    text = lambda key, name: sets.select(F.col("number").alias(key), F.col("print").alias(name))
    both = pairs.join(text("s", "x"), "s").join(text("l", "y"), "l")
    return both.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).mapInArrow(lambda b: _compare(b, percent), "a string, b string, likeness double")


def compare_texts(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Add ``<text>_print`` with the fingerprint of ``text``, and the same for each column in ``others``.

    ``others`` maps another text column to the name of a new column with the likeness (0 to
    1) of its fingerprint to that of ``text``.  Fingerprints are hexadecimal, eight digits
    for each signature; null texts are empty.  The text columns themselves are left out,
    and existing columns with the new names are replaced.
    """
    texts = [text, *others]
    added = [f"{c}_print" for c in texts] + list(others.values())
    keep = [c for c in rows.columns if c not in texts + added]
    source = rows.select(*[F.col(f"`{c}`") for c in keep], *[F.col(f"`{c}`") for c in texts])
    schema = source.select(*[F.col(f"`{c}`") for c in keep], *[F.lit("").alias(c) for c in added[: len(texts)]], *[F.lit(0.0).alias(c) for c in others.values()]).schema

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text):
            sets = [signatures(part[c]) for c in texts]
            prints = [pa.array([fingerprint_text(s) for s in own], pa.string()) for own in sets]
            likes = [pa.array([likeness(a, b) for a, b in zip(sets[0], own, strict=True)], pa.float64()) for own in sets[1:]]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *prints, *likes], names=[*keep, *added])

    return source.mapInArrow(compare, schema)
