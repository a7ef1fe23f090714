"""A prefix tree of sorted sets, searched for all sets that overlap enough with a given one."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Elements that a node holds; a search handles all nodes of a level at once.
STEP = 16


def similar(shared, total, percent: int):
    """Whether a Jaccard similarity of shared / (total - shared) reaches ``percent``, in whole numbers."""
    return shared * (100 + percent) >= percent * total


class PrefixTree:
    """Sets in one global order; those that begin alike share the nodes of their beginning.

    ``sets`` are sorted arrays of distinct numbers below ``universe``. No set may be empty
    or occur twice.
    """

    def __init__(self, sets: Sequence[np.ndarray], universe: int):
        self.universe = universe
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        ordered = [sets[i] for i in self.order]
        self.sizes = np.array([len(x) for x in ordered])
        self.levels = []
        live, parent = np.arange(len(ordered)), np.zeros(len(ordered), np.int64)
        depth = 0
        while len(live):
            steps = np.full((len(live), STEP), universe, np.int64)
            for row, i in enumerate(live):
                part = ordered[i][depth : depth + STEP]
                steps[row, : len(part)] = part
            new = np.ones(len(live), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (steps[1:] != steps[:-1]).any(1)
            node, first = np.cumsum(new) - 1, np.flatnonzero(new)
            sizes = self.sizes[live]
            ends = sizes <= depth + STEP
            last = np.where(steps[first] == universe, -1, steps[first]).max(1)
            self.levels.append((parent[first], steps[first], last, np.minimum.reduceat(sizes, first),
                                np.maximum.reduceat(sizes, first), node[ends], live[ends]))
            live, parent, depth = live[~ends], node[~ends], depth + STEP

    def search(self, probe: np.ndarray, percent: int) -> list[int]:
        """Positions of the sets whose similarity with ``probe`` reaches ``percent``.

        The overlap with a node's beginning is counted once for all sets below it. A node
        is left out, with all below it, when even a full match of what remains on both
        sides would be too little.
        """
        present = np.zeros(self.universe + 1, np.int64)
        present[probe] = 1
        shared, open_ = np.zeros(1, np.int64), np.ones(1, bool)
        found = []
        for depth, (parent, steps, last, shortest, longest, end_node, end_set) in enumerate(self.levels, 1):
            live = np.flatnonzero(open_[parent])
            if not len(live):
                break
            overlap = np.zeros(len(parent), np.int64)
            overlap[live] = shared[parent[live]] + present[steps[live]].sum(1)
            rest = np.minimum(np.maximum(longest - depth * STEP, 0), len(probe) - np.searchsorted(probe, last, "right"))
            open_ = np.zeros(len(parent), bool)
            open_[live] = similar(overlap + rest, len(probe) + shortest, percent)[live]
            hit = open_[end_node] & similar(overlap[end_node], len(probe) + self.sizes[end_set], percent)
            found += [self.order[i] for i in end_set[hit]]
            shared = overlap
        return found


def joined(left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """All similar pairs (i, j) of ``left`` with ``right``, or within ``left``, as few links as connect them.

    Pairs that earlier ones already connect are left out.
    """
    everything = [*left, *(right or [])]
    values, dense = np.unique(np.concatenate(everything), return_inverse=True)
    cuts = np.cumsum([len(x) for x in everything])[:-1]
    sets = np.split(dense, cuts)
    tree = PrefixTree(sets[: len(left)], len(values))
    group = list(range(len(sets)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links = []
    shift = len(left) if right is not None else 0
    for j in range(shift, len(sets)):
        for i in tree.search(sets[j], percent):
            a, b = top(i), top(j)
            if a != b:
                group[a] = b
                links.append((i, j - shift))
    return links
