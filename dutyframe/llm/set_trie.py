"""A prefix tree over token sets in one global order, for finding similar sets.

Sets with a common beginning share the nodes of that beginning, so a probe counts
its overlap with them once.  A subtree is left as soon as the tokens that remain
below it cannot lift the overlap to what its set sizes require.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class SetTrie:
    """Holds sets as ascending rank arrays; ``sizes`` are the full set sizes, tokens left out included."""

    def __init__(self, tokens: list[np.ndarray], sizes: np.ndarray, percent: int):
        """Order tokens by falling frequency, so that beginnings are shared, and build the nodes level by level."""
        self.percent = percent
        known, ranks, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        place = np.empty(len(known), np.int64)
        place[np.argsort(-counts, kind="stable")] = np.arange(len(known))
        self.universe = int((counts > 1).sum())  # tokens of one set alone match nothing
        cuts = np.cumsum([len(t) for t in tokens])[:-1]
        rows = [np.sort(r[r < self.universe]) for r in np.split(place[ranks], cuts)]
        self.order = np.array(sorted(range(len(rows)), key=lambda i: rows[i].astype(">u4").tobytes()))
        self.rows, self.sizes = [rows[i] for i in self.order], sizes[self.order]
        self.lengths = np.array([len(r) for r in self.rows])
        self.flat = np.concatenate(self.rows)
        self._levels()

    def _levels(self) -> None:
        rows, m = self.rows, len(self.rows)
        at = np.cumsum(self.lengths) - self.lengths
        shared = np.zeros(m + 1, np.int64)
        for i in range(1, m):
            k = min(len(rows[i - 1]), len(rows[i]))
            differ = rows[i - 1][:k] != rows[i][:k]
            shared[i] = differ.argmax() if differ.any() else k
        level, self.levels = [(0, m, 0, 0)], []
        while level:
            nodes, below = [], []
            for low, high, depth, parent in level:
                end = len(rows[low]) if high - low == 1 else int(shared[low + 1 : high].min())
                if high - low > 1:
                    edges = [low, *(low + 1 + np.flatnonzero(shared[low + 1 : high] == end)).tolist(), high]
                    below += [(a, b, end, len(nodes)) for a, b in zip(edges, edges[1:], strict=False)]
                sizes = self.sizes[low:high]
                nodes.append((low, high, parent, at[low] + depth, end - depth, sizes.min(), sizes.max(), self.lengths[low:high].max() - end))
            self.levels.append(np.array(nodes).T)
            level = below

    def linked(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """Positions of the ``wanted`` sets (a mask) that are similar enough to set ``i``."""
        row, size, share = self.rows[i], self.sizes[i], self.percent
        member = np.zeros(self.universe, bool)
        member[row] = True
        before = np.concatenate([[0], np.cumsum(wanted)])
        overlap, alive, found = np.zeros(1, np.int64), np.ones(1, bool), []
        for low, high, parent, start, length, least, most, below in self.levels:
            open_ = alive[parent] & (before[high] > before[low]) & (100 * most >= share * size) & (share * least <= 100 * size)
            here = np.flatnonzero(open_)
            alive, sums = np.zeros(len(low), bool), np.zeros(len(low), np.int64)
            if not len(here):
                break
            hits = np.concatenate([[0], np.cumsum(member[self.flat[ranges(start[here], length[here])]])])
            ends = np.cumsum(length[here])
            total = overlap[parent[here]] + hits[ends] - hits[ends - length[here]]
            # the smallest set size that may still match fixes the least overlap
            need = share * (size + np.maximum(least[here], -(-share * size // 100)))
            fits = (100 + share) * (total + np.minimum(below[here], len(row) - total)) >= need
            leaf = high[here] - low[here] == 1
            exact = leaf & ((100 + share) * total >= share * (size + least[here]))
            found.append(low[here[exact]])
            sums[here], alive[here] = total, fits & ~leaf
            overlap = sums
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def linked_groups(tokens: list[np.ndarray], sizes: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """Merge ``groups`` (a label per set) over all links, and return the new labels.

    Only sets of different groups are compared: once sets are in one group, further
    links between them change nothing.
    """
    if not sum(map(len, tokens)):
        return groups
    trie = SetTrie(tokens, sizes, percent)
    labels = groups[trie.order].copy()
    for i in range(len(labels) - 1):
        wanted = labels != labels[i]
        wanted[: i + 1] = False
        if wanted.any():
            hit = trie.linked(i, wanted)
            if len(hit):
                merged = np.unique(np.append(labels[hit], labels[i]))
                labels[np.isin(labels, merged)] = merged[0]
    out = np.empty_like(groups)
    out[trie.order] = labels
    return out
