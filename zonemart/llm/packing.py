"""Tokenise documents and pack the pieces into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart.context import table_path
from zonemart.llm.storage import stored
from zonemart.llm.texts import LOWER, hash_spans, prefix_hashes, slices, words

CAPACITY = 2048
END = b"\0\0\0\0"
# Parts of words whose ids a task remembers, starting anew beyond them, and parts tokenised in one call.
REMEMBERED, CALL = 1_500_000, 200
# Each length is ranked in this many independent parts, so that no task ranks a whole length.
PARTS = 64

PIECES = "piece int, start long, length long, ids_crc32 long, ids binary"


def word_bpe_path() -> str:
    """The lower-casing word BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lower-case text, start and end of the parts to tokenise, and which of them are letters only.

    A word is cut between letters and what else it has. It stays whole if it holds an apostrophe,
    which can begin an ending such as 's, a bar, which marks special tokens, or characters beyond
    Latin-1 letters.
    """
    low = LOWER[data]
    after = np.concatenate([low[1:], [0]])
    accented = (low == 0xC3) & (after != 0x97) & (after != 0xB7)
    low[1:][accented[:-1] & (low[1:] < 0x9F)] += 32
    letter = ((low >= 97) & (low <= 122)) | accented
    letter[1:] |= accented[:-1]
    odd = np.concatenate([[0], np.cumsum(((low >= 0x80) & ~letter) | (low == 39) | (low == 124))])
    start, end = words(low, offsets)
    simple = odd[start] == odd[end]
    change = np.zeros(len(low) + 1, np.int8)
    change[start[simple]] += 1
    change[end[simple]] -= 1
    inside = np.cumsum(change[:-1]) > 0
    cut = np.flatnonzero(inside[1:] & inside[:-1] & (letter[1:] != letter[:-1])) + 1
    begins = np.zeros(len(low) + 1, bool)
    begins[start] = True
    cut = cut[~begins[cut]]
    start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    return low, start, end, letter[start] & inside[start]


class PartIds:
    """Token ids of parts of words, kept for all texts of a task."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.whole, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Lower-case letters need none of the slow rules that split a text.
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.bar = self.whole.encode("|", add_special_tokens=False).ids[0]
        self.clear()

    def clear(self) -> None:
        self.names, self.first, self.count, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def tokenise(self, parts: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, and how many each has. Short texts with bars between the parts are faster than single calls."""
        tokenizer, size = (self.letters, CALL) if letters else (self.whole, 1)
        calls = [parts[at : at + size] for at in range(0, len(parts), size)]
        found = tokenizer.encode_batch_fast([" | ".join(call) for call in calls], add_special_tokens=False)
        if not letters:
            return np.array([i for e in found for i in e.ids], "<u4"), np.array([len(e.ids) for e in found], np.int64)
        ids = np.array([i for e in found for i in (*e.ids, self.bar)], "<u4")
        bars = np.flatnonzero(ids == self.bar)
        return ids[ids != self.bar], np.diff(bars, prepend=-1) - 1

    def find(self, low: np.ndarray, start: np.ndarray, end: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each part begin in ``ids``, and how many there are; new parts are tokenised."""
        coded = pa.array(hash_spans(prefix_hashes(low), start, end)).dictionary_encode()
        names, nth = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        if len(self.names) > REMEMBERED:  # some 60 MB
            self.clear()
        at = np.searchsorted(self.names, names)
        new = np.flatnonzero(np.append(self.names, np.uint64(0))[at] != names) if len(self.names) else np.arange(len(names))
        if len(new):
            one = np.zeros(len(names), np.int64)
            one[nth] = np.arange(len(nth))  # any part with this name
            text = low.tobytes()
            for kind in (True, False):
                chosen = new[letters[one[new]] == kind]
                parts = [text[a:b].decode() for a, b in zip(start[one[chosen]].tolist(), end[one[chosen]].tolist())]
                ids, count = self.tokenise(parts, kind)
                self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
                self.names, self.count, self.ids = (np.concatenate(x) for x in ((self.names, names[chosen]), (self.count, count), (self.ids, ids)))
            order = np.argsort(self.names)
            self.names, self.first, self.count = self.names[order], self.first[order], self.count[order]
            at = np.searchsorted(self.names, names)
        return self.first[at][nth], self.count[at][nth]


def _pieces(keys: pa.Array, first: int, ids: np.ndarray, ends: np.ndarray, capacity: int, names: list[str]) -> pa.RecordBatch:
    """Cut the ids of each text, which lie between ``ends``, into pieces of ``capacity``."""
    number = -(-np.diff(ends) // capacity)
    of = np.repeat(np.arange(len(number)), number)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
    start = nth * capacity
    length = np.minimum(capacity, np.diff(ends)[of] - start)
    raw, at = ids.tobytes(), 4 * (ends[of] + start)
    parts = [raw[a : a + n] for a, n in zip(at.tolist(), (4 * length).tolist())]
    made = [pa.array(nth, pa.int32()), pa.array(start), pa.array(length), pa.array([zlib.crc32(p) for p in parts], pa.int64()), pa.array(parts, pa.binary())]
    return pa.RecordBatch.from_arrays([keys.take(pa.array(first + of)), *made], names)


def tokenised(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Cut each document's token ids, with an id 0 at the end, into pieces of ``capacity``.

    Returns ``key`` and, for each piece: piece (from 0), start, length, ids_crc32 and
    ids (little-endian, 32 bits each). A null text counts as empty and gives the single
    id 0. The vocabulary must ignore case and white space, and split letters from what
    follows them: then each different part of a word is tokenised once for many documents.
    """
    path = tokenizer or word_bpe_path()
    columns = ["piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PartIds(path)
        for batch in batches:
            for first, data, offsets in slices(batch.column(1), 1 << 20):
                low, start, end, letters = word_parts(data, offsets)
                where, count = known.find(low, start, end, letters)
                # Copy the ids of each part in turn, leaving room for the 0 after each text.
                ends = np.concatenate([[0], np.cumsum(count)])
                source = np.repeat(where - ends[:-1], count) + np.arange(ends[-1])
                text_ends = ends[np.searchsorted(start, offsets)] + np.arange(len(offsets))
                ids, inside = np.zeros(text_ends[-1], "<u4"), np.ones(text_ends[-1], bool)
                inside[text_ends[1:] - 1] = False
                ids[inside] = known.ids[source]
                yield _pieces(batch.column(0), first, ids, text_ends, capacity, [key, *columns])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECES}"
    return docs.select(key, text).mapInArrow(cut, schema)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length, longest first, each where it fits tightest.

    Sequences filled alike are kept as one pattern with a number, so the work depends
    on the number of lengths, not of pieces. Returns slots (length, first, last, each,
    sequence, offset): pieces ranked first to last - 1 within their length go, ``each`` to
    a sequence, to the sequences from ``sequence`` on, side by side from ``offset``.
    """
    patterns = defaultdict(list)  # free space: [(number of sequences, their contents)]

    def fill(free: int, number: int, content: tuple, length: int, left: int) -> int:
        """Put up to ``left`` pieces into ``number`` like sequences; return how many remain."""
        each = free // length
        full = min(number, left // each)
        if full:
            patterns[free - each * length].append((full, (*content, (length, each, capacity - free))))
            number, left = number - full, left - full * each
        if number and left:
            patterns[free - left * length].append((1, (*content, (length, left, capacity - free))))
            number, left = number - 1, 0
        if number:
            patterns[free].append((number, content))
        return left

    for length in sorted(counts, reverse=True):
        left = counts[length]
        for free in range(length, capacity + 1):
            waiting = patterns.pop(free, [])
            while waiting and left:
                left = fill(free, *waiting.pop(), length, left)
            patterns[free].extend(waiting)
            if not left:
                break
        if left:
            fill(capacity, -(-left // (capacity // length)), (), length, left)
    slots, ranked, sequence = [], defaultdict(int), 0
    for free in sorted(patterns):
        for number, content in patterns[free]:
            for length, each, offset in content:
                first = ranked[length]
                ranked[length] = first + number * each
                slots.append((length, first, ranked[length], each, sequence, offset))
            sequence += number
    return slots


def packed(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece", "ids_crc32")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``capacity``.

    The plan needs only the number of pieces of each length, at most ``capacity``
    rows. Pieces then take the planned slots by their rank within their length; ``order``
    makes ranks the same in every run, and rows equal in it may swap places. Ranks are
    counted in parts and shifted by the sizes of the parts before, so a length that
    most pieces share is still ranked by many tasks.
    """
    spark = pieces.sparkSession
    placed = pieces.drop("sequence_id", "offset").withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(placed.groupBy("length", "_part").count(), "lengths")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    shifts = sizes.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    slots = spark.createDataFrame(
        best_fit_plan(counts, capacity), "length long, _first long, _last long, _each long, _sequence long, _offset long"
    )
    within = Window.partitionBy("length", "_part").orderBy(*order)
    rank, nth = F.col("_rank"), F.col("_rank") - F.col("_first")
    return (
        placed.withColumn("_n", F.row_number().over(within) - 1)
        .join(F.broadcast(shifts), ["length", "_part"])
        .withColumn("_rank", F.col("_n") + F.col("_shift"))
        .join(F.broadcast(slots), "length")
        .filter((rank >= F.col("_first")) & (rank < F.col("_last")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
        .withColumn("offset", F.col("_offset") + nth % F.col("_each") * F.col("length"))
        .select(*pieces.drop("sequence_id", "offset").columns, "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return packed(stored(tokenised(docs).drop("ids"), "pieces"))
