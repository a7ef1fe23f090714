"""Words and character n-grams of many texts, hashed into a fixed number of buckets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from zonemart.llm.texts import hash_spans, prefix_hashes, words


def hashed_grams(data: np.ndarray, offsets: np.ndarray, bits: int, lengths: Sequence[int],
                 with_words: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (start positions, buckets) for the n-grams of each length, then for words.

    N-grams are taken over bytes and never cross from one text into the next. A word
    that repeats the one before it gives one more gram, the same for all words.
    """
    prefix, down = prefix_hashes(data), np.uint64(64 - bits)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    for n in lengths:
        start = np.flatnonzero(room >= n)
        yield start, (hash_spans(prefix, start, start + n) >> down).astype(np.int64)
    if with_words:
        start, end = words(data, offsets)
        word = hash_spans(prefix, start, end) * np.uint64(0x9E3779B97F4A7C15)
        yield start, (word >> down).astype(np.int64)
        text = np.searchsorted(offsets, start, "right")
        again = start[1:][(word[1:] == word[:-1]) & (text[1:] == text[:-1])]
        yield again, np.zeros(len(again), np.int64)


def mean_weights(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray, bits: int, lengths: Sequence[int],
                 with_words: bool) -> np.ndarray:
    """Mean weight of the grams of each text; 0 for texts without any."""
    total, number = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
    for start, bucket in hashed_grams(data, offsets, bits, lengths, with_words):
        summed = np.concatenate([[0.0], np.cumsum(weights[bucket], dtype=np.float64)])
        at = np.searchsorted(start, offsets)
        total += np.diff(summed[at])
        number += np.diff(at)
    return total / np.maximum(number, 1)


def gram_counts(text: str, bits: int, lengths: Sequence[int], with_words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of one text and the share of its grams in each."""
    data = np.frombuffer(text.encode(), np.uint8)
    found = [b for _, b in hashed_grams(data, np.array([0, len(data)]), bits, lengths, with_words)]
    buckets, n = np.unique(np.concatenate(found), return_counts=True)
    return buckets, n / max(1, n.sum())
