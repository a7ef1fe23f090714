"""Suffix order and longest previous factors of a byte string, as array operations."""

from __future__ import annotations

import numpy as np


def suffix_order(data: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, a multiple of 8.

    Every suffix must have that many bytes. Returns the order, as positions in ``starts``,
    and how many bytes, up to ``depth``, each suffix shares with the one before it. Suffixes
    are sorted by eight bytes at a time; only those still tied go on.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words |= padded[k : k + len(data)] << np.uint64(56 - 8 * k)
    order = np.arange(len(starts))
    common = np.full(len(starts), depth)
    common[:1] = 0
    tied = common == depth
    for at in range(0, depth, 8):
        members = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(members):
            break
        group, key = np.cumsum(~tied)[members], words[starts[order[members]] + at]
        turn = np.lexsort((key, group))
        order[members], key = order[members][turn], key[turn]
        new = np.flatnonzero((key[1:] != key[:-1]) & (group[1:] == group[:-1])) + 1
        differ = key[new] ^ key[new - 1]
        equal = sum((differ < np.uint64(1 << (64 - 8 * k))).astype(np.int64) for k in range(1, 8))
        common[members[new]] = at + equal
        tied[members[new]] = False
    return order, common


def _before(order: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """Bytes shared with the previous smaller position in suffix order, where at least ``least``."""
    link, shared = np.arange(len(order)) - 1, common.copy()
    live = np.arange(len(order))
    while True:
        live = live[(link[live] >= 0) & (shared[live] >= least)]
        live = live[order[link[live]] > order[live]]
        if not len(live):
            break
        via = link[live]
        further, both = link[via], np.minimum(shared[live], shared[via])
        link[live], shared[live] = further, both
    return np.where((link >= 0) & (shared >= least), shared, 0)


def longest_previous(order: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """Length of the longest match of each suffix with one that starts earlier; 0 below ``least``.

    The best earlier match of a suffix is next to it in suffix order once all later
    positions are passed over: the previous or the next smaller position. Both are found
    by following links that jump over positions already passed.
    """
    backwards = np.append(common[1:], 0)[::-1]
    best = np.maximum(_before(order, common, least), _before(order[::-1], backwards, least)[::-1])
    out = np.zeros(len(order), np.int64)
    out[order] = best
    return out


def longest_next(order: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """As :func:`longest_previous`, with suffixes that start later."""
    return longest_previous(len(order) - 1 - order, common, least)[::-1]
