"""Minimal perfect hashes of term lists: every term has a slot of its own, and none is empty.

Terms lie in shards of some thousand; keys of a shard that share a bucket are moved by the
first displacement that puts all of them into free slots.  The terms themselves are kept in
slot order, so a lookup compares bytes and never takes a foreign word for a stored one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from dutyframe.llm.text_arrays import FOLD, mix64, span_hashes

KEYS_PER_BUCKET = 3
_STEP = np.uint64(0xD1B54A32D192ED03)


def byte_values(seed: int) -> np.ndarray:
    """Numbers for the 256 bytes, from which word hashes are made; a letter has the same in either case."""
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)[FOLD]


def shard_of(hashes: np.ndarray, shards: np.ndarray | int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.asarray(shards, np.uint64)).astype(np.int64)


def _buckets(hashes: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    return (mix64(hashes ^ _STEP) % (np.asarray(sizes, np.uint64) // np.uint64(KEYS_PER_BUCKET) + np.uint64(1))).astype(np.int64)


def _slots(hashes: np.ndarray, displacements: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    return (mix64(hashes + displacements.astype(np.uint64) * _STEP) % np.asarray(sizes, np.uint64)).astype(np.int64)


def build(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Displacement of each bucket and slot of each key, or None if two keys have the same hash."""
    n = len(hashes)
    if len(np.unique(hashes)) < n:
        return None
    bucket = _buckets(hashes, n)
    moved, slots, free = np.zeros(n // KEYS_PER_BUCKET + 1, np.uint32), np.zeros(n, np.int64), np.ones(n, bool)
    order = np.argsort(bucket, kind="stable")
    members = np.split(order, np.cumsum(np.bincount(bucket, minlength=len(moved)))[:-1])
    for b in sorted(range(len(moved)), key=lambda b: -len(members[b])):
        keys, tried = hashes[members[b]], 0
        while len(keys):
            trial = np.arange(tried, tried + 256, dtype=np.uint64)
            at = _slots(keys[None, :], trial[:, None], n)
            good = free[at].all(axis=1)
            if len(keys) > 1:
                good &= (np.diff(np.sort(at, axis=1), axis=1) > 0).all(axis=1)
            if good.any():
                first = int(good.argmax())
                moved[b], slots[members[b]] = tried + first, at[first]
                free[at[first]] = False
                break
            tried += 256
    return moved, slots


@dataclass
class TermTable:
    """Shards of many groups side by side: ``first_shard`` and ``shards`` say which belong to a group.

    A shard of size 0 is one that this table does not hold.
    """

    first_shard: np.ndarray
    shards: np.ndarray
    sizes: np.ndarray
    displacements: np.ndarray
    term_bytes: np.ndarray
    term_ends: np.ndarray
    values: np.ndarray

    def __post_init__(self):
        self.first_slot = np.concatenate([[0], np.cumsum(self.sizes)])
        self.first_bucket = np.concatenate([[0], np.cumsum(np.where(self.sizes, self.sizes // KEYS_PER_BUCKET + 1, 0))])
        self.term_starts = np.concatenate([[0], self.term_ends[:-1]]).astype(np.int64)

    def slots(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that are stored for their group, as positions in ``starts``, and their slots."""
        words = np.flatnonzero((self.shards[groups] > 0) & (ends > starts))
        hashes = span_hashes(raw, starts, ends, self.values)[words]
        shard = self.first_shard[groups[words]] + shard_of(hashes, self.shards[groups[words]])
        held = self.sizes[shard] > 0
        words, hashes, shard = words[held], hashes[held], shard[held]
        size = self.sizes[shard]
        slot = self.first_slot[shard] + _slots(hashes, self.displacements[self.first_bucket[shard] + _buckets(hashes, size)], size)
        length = ends[words] - starts[words]
        same = length == self.term_ends[slot] - self.term_starts[slot]
        words, slot, length = words[same], slot[same], length[same]
        # all bytes of all words that are left, against those of the stored terms
        at = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        equal = FOLD[raw[np.repeat(starts[words], length) + at]] == self.term_bytes[np.repeat(self.term_starts[slot], length) + at]
        right = np.logical_and.reduceat(equal, np.cumsum(length) - length) if len(words) else np.zeros(0, bool)
        return words[right], slot[right]
