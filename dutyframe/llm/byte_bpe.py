"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary.

Texts are split by a pattern and every distinct piece is encoded once.  Pieces of
similar length form a padded matrix with a row each; in every round each row merges
its leftmost pair of lowest rank, which takes one column off the whole matrix, and
finished rows leave it.
"""

from __future__ import annotations

import base64
import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyframe.llm.set_trie import ranges
from dutyframe.llm.text_arrays import blocks, mix64

#: The split pattern that the vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(2**31 - 1)
_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)


class PairTable:
    """Open-addressing hash table from a pair of ids to the id of their merge, which is also its rank."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.mask = np.uint64((1 << int(2 * len(keys) + 1).bit_length()) - 1)
        self.keys = np.full(int(self.mask) + 1, np.uint64(2**64 - 1))
        self.values = np.full(int(self.mask) + 1, _NONE)
        slots = mix64(keys) & self.mask
        while len(keys):
            free = self.keys[slots] == np.uint64(2**64 - 1)
            _, first = np.unique(np.where(free, slots, self.mask + np.uint64(1)), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, values, slots = keys[left], values[left], (slots[left] + np.uint64(1)) & self.mask

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, ``_NONE`` where a pair has none; negative ids are padding."""
        shape = left.shape
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF).astype(np.uint64).ravel()
        out = np.full(len(keys), _NONE)
        at = np.flatnonzero(((left >= 0) & (right >= 0)).ravel())
        slots = mix64(keys[at]) & self.mask
        while len(at):
            held = self.keys[slots]
            hit = held == keys[at]
            out[at[hit]] = self.values[slots[hit]]
            on = ~hit & (held != np.uint64(2**64 - 1))
            at, slots = at[on], (slots[on] + np.uint64(1)) & self.mask
        return out.reshape(shape)


class BytePairEncoding:
    """A vocabulary by rank, with what encoding and decoding need as arrays."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(np.array([k for k, _ in pairs], np.uint64), np.array([r for _, r in pairs], np.int32))
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            spelled[rank] = token
        self.lengths = np.array([len(t) for t in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Start an empty memory: a number for each piece, with the place of its ids in one array."""
        self.known: dict[str, int] = {}
        self.memory, self.places = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merge_matrix(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode pieces of similar length: their order of completion, and in that order id counts and ids."""
        width = max(map(len, pieces))
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < np.array([len(p) for p in pieces])[:, None], self.bytes[padded], np.int32(-1))
        ranks, rows, out = self.pairs.find(ids[:, :-1], ids[:, 1:]), np.arange(len(pieces)), []
        while len(rows):
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            merged = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), _NONE)
            done = merged == _NONE
            if done.any():
                ready = ids[done]
                out.append((rows[done], (ready >= 0).sum(1), ready[ready >= 0]))
                ids, ranks, rows, best, merged = (x[~done] for x in (ids, ranks, rows, best, merged))
            if not len(rows):
                break
            n, each = len(rows), np.arange(len(rows))
            ids[each, best] = merged
            stay = np.ones(ids.shape, bool)
            stay[each, best + 1] = False
            ids = ids[stay].reshape(n, -1)
            ranks = ranks[stay[:, 1:]].reshape(n, -1)
            left, right = best > 0, best < ids.shape[1] - 1
            ranks[each[left], best[left] - 1] = self.pairs.find(ids[each[left], best[left] - 1], merged[left])
            ranks[each[right], best[right]] = self.pairs.find(merged[right], ids[each[right], best[right] + 1])
        return tuple(map(np.concatenate, zip(*out, strict=True)))

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one very long piece: the same merges taken from a heap, in time n log n."""
        parts, after, before = [piece[i : i + 1] for i in range(len(piece))], list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        heap = [(r, i, 2) for i in range(len(piece) - 1) if (r := self.ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(piece) or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[i] < len(piece):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(piece) and (r := self.ranks.get(both := parts[a] + parts[after[a]])) is not None:
                    heapq.heappush(heap, (r, a, len(both)))
        return np.array([self.ranks[p] for p in parts if p is not None], np.int32)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces and remember their ids."""
        raw = [piece.encode() for piece in pieces]
        whole = [(p, rank) for p, r in zip(pieces, raw, strict=True) if (rank := self.ranks.get(r)) is not None]
        self.remember([p for p, _ in whole], np.ones(len(whole), np.int64), np.array([r for _, r in whole], np.int32))
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece, r in zip(pieces, raw, strict=True):
            if r not in self.ranks:
                by_width.setdefault(bisect_left(_WIDTHS, len(r)), []).append((piece, r))
        if long := by_width.pop(len(_WIDTHS), []):
            found = [self.merge_long(r) for _, r in long]
            self.remember([p for p, _ in long], np.array(list(map(len, found))), np.concatenate(found))
        for width, rows in by_width.items():
            for at in range(0, len(rows), step := (1 << 20) // _WIDTHS[width]):
                part = rows[at : at + step]
                order, sizes, ids = self.merge_matrix([r for _, r in part])
                self.remember([part[i][0] for i in order.tolist()], sizes, ids)

    def remember(self, pieces: list[str], sizes: np.ndarray, ids: np.ndarray) -> None:
        """Note new pieces whose ids follow each other in ``ids``."""
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.memory = np.concatenate([self.memory, ids])
        self.places = np.concatenate([self.places, self.places[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str], remembered: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the bounds of each text."""
        rows = list(map(regex.compile(self.pattern).findall, texts))
        pieces = list(chain.from_iterable(rows))
        if len(self.known) > remembered:
            self.forget()
        self.learn(list(set(pieces).difference(self.known)))
        numbers = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        starts, lengths = self.places[numbers], self.places[numbers + 1] - self.places[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.memory[ranges(starts, lengths)], ends[np.cumsum([0, *map(len, rows)])]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all token rows in a row, and the bounds of each."""
        lengths = self.lengths[ids]
        return self.spelling[ranges(self.starts[ids], lengths)], np.concatenate([[0], np.cumsum(lengths)])[bounds]


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file (a base64 token and its rank per line) from any file system that Spark reads."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect() if "://" in path else [(line,) for line in open(path)]
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in lines if row[0].strip())}


def _shared(spark: SparkSession, encoding: BytePairEncoding) -> Broadcast:
    """The encoding as bytes on every executor; it is as large as its vocabulary."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(encoding))


def encode_texts(docs: DataFrame, encoding: BytePairEncoding, text: str = "text", column: str = "tokens", returned: list[str] | None = None) -> DataFrame:
    """Add ``column``, the token ids of the whole text; null texts have none.

    ``returned`` names the input columns to pass on (default: all); one called like ``column`` is replaced.
    """
    keep = [c for c in (docs.columns if returned is None else returned) if c != column]
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(text), F.lit("")).alias("__text"))
    shared = _shared(docs.sparkSession, encoding)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = cloudpickle.loads(shared.value)
        for part in blocks(batches, "__text"):
            ids, bounds = own.encode(part["__text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))], names=[*keep, column])

    return source.mapInArrow(encode, source.select(*[F.col(f"`{c}`") for c in keep], F.array(F.lit(0)).alias(column)).schema)


def decode_tokens(rows: DataFrame, encoding: BytePairEncoding, tokens: str = "tokens", column: str = "decoded") -> DataFrame:
    """Add ``column``, the bytes that the ids in ``tokens`` stand for; null ids read as none. One called so is replaced."""
    keep = [c for c in rows.columns if c != column]
    source = rows.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(tokens), F.array().cast("array<int>")).alias("__ids"))
    shared = _shared(rows.sparkSession, encoding)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = cloudpickle.loads(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                raw, bounds = own.decode(part["__ids"].flatten().to_numpy(), np.concatenate([[0], np.cumsum(part["__ids"].value_lengths().to_numpy())]).astype(np.int64))
                out = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], out], names=[*keep, column])

    return source.mapInArrow(decode, source.select(*[F.col(f"`{c}`") for c in keep], F.lit(b"").alias(column)).schema)
