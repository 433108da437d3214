"""Words of whole Arrow text columns as numpy hash arrays, without a Python string per word.

Texts are read in place from the Arrow buffers.  A word is a maximal run of word
bytes; its hash is a polynomial over the ASCII-folded bytes, mixed to 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: Lower-cases A-Z and leaves every other byte as it is.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

#: Every byte but ASCII white space belongs to a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters and all bytes of non-ASCII characters belong to a word.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

#: Letters, digits and all bytes of non-ASCII characters belong to a word.
WORD_CHARS = np.zeros(256, dtype=bool)
WORD_CHARS[48:58] = WORD_CHARS[65:91] = WORD_CHARS[97:123] = WORD_CHARS[128:] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of its rows; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str, most: int = BLOCK_BYTES, rows: int = 30_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``most`` text bytes, so that arrays stay small.

    A text longer than that is a slice of its own; no text is cut.
    """
    for batch in batches:
        _, bounds = column_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows, at + rows)
            yield batch.slice(at, end - at)
            at = end


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as far as they were needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            base = np.full(n, _BASE)
            inverse = np.full(n, np.uint64(pow(int(_BASE), -1, 1 << 64)))
            base[0] = inverse[0] = 1
            self.up, self.down = np.cumprod(base), np.cumprod(inverse)
        return self.up, self.down


_POWERS = _Powers()


def word_spans(raw: np.ndarray, bounds: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, in order, and the byte after its last; no word crosses from one text to the next."""
    inside = word_byte[raw]
    before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = bounds[1:] > bounds[:-1]
    before[bounds[:-1][full]] = False
    after[bounds[1:][full] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Hash of the bytes of each span; ``values`` holds another number for each byte, where a second hash is needed."""
    up, down = _POWERS.of(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((FOLD[raw].astype(np.uint64) + np.uint64(1) if values is None else values[raw]) * up[: len(raw)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * down[starts])


def word_hashes(raw: np.ndarray, bounds: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, in order, and the word bounds of each text."""
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    starts, ends = word_spans(raw, bounds, word_byte)
    return span_hashes(raw, starts, ends), np.searchsorted(starts, bounds)


def word_owners(word_bounds: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(word_bounds) - 1), np.diff(word_bounds))


def shingles(words: np.ndarray, word_bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words with the text each is from.

    A text with fewer words gives its whole sequence as one run; one without words gives none.
    """
    owner = word_owners(word_bounds)
    left = word_bounds[owner + 1] - np.arange(len(words))  # words from here to the text's end
    total = np.diff(word_bounds)[owner]
    first = left == total
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(words), np.uint64)
    for k in range(size):
        out = mix64(out + np.where(left > k, padded[k : k + len(words)], np.uint64(0)) * np.uint64(2 * k + 3) + np.uint64(k))
    keep = (left >= size) | (first & (total < size))
    return out[keep], owner[keep]
