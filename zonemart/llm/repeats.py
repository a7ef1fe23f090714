"""Remove passages that occur more than once in a corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import table_path
from zonemart.llm.storage import discard, numbered, stored
from zonemart.llm.suffixes import longest_next, longest_previous, suffix_order
from zonemart.llm.texts import hash_spans, prefix_hashes, slices

# Bytes of the grams of which each window names its smallest.
GRAM = 32
# Bytes of text that a task sorts on average, and the distinct stretches of one anchor up to
# which it does: about 5 MB of text, for which sorting takes some 250 MB.
TASK_BYTES, GROUP = 1 << 20, 16_000
# At most so many stretches, the most common ones, are looked up by every task and not joined.
FREQUENT = 10_000
_PLACE = np.uint64((1 << 30) - 1)

STRETCH = "anchor long, content long, _row long, start long, n long"


def stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of each text into stretches that have the same anchor.

    A window's anchor is its gram with the smallest hash, the last one on a tie, so equal
    windows have equal anchors at equal places. Returns for each stretch its anchor's
    hash, the hash of its bytes, the first window's start and the number of windows.
    """
    prefix = prefix_hashes(data)
    if len(data) < window:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    at = np.arange(len(data) - GRAM + 1)
    grams = hash_spans(prefix, at, at + GRAM)
    least = (grams & ~_PLACE) | (_PLACE - at.astype(np.uint64))
    width, span = window - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchor = (_PLACE - (least & _PLACE)).astype(np.int64)
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(anchor)] - np.arange(len(anchor))
    valid = room >= window
    new = valid.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1]
    last = valid.copy()
    last[:-1] &= (anchor[1:] != anchor[:-1]) | ~valid[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(last)
    content = hash_spans(prefix, first, last + window)
    return grams[anchor[first]].view(np.int64), content.view(np.int64), first, last - first + 1


def stretch_table(docs: DataFrame, window: int) -> DataFrame:
    """The stretches of all texts; ``docs`` has _row and text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first_row, data, offsets in slices(batch.column(1)):
                anchor, content, first, n = stretches(data, offsets, window)
                text = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor, content, rows[first_row + text], first - offsets[text], n)],
                    ["anchor", "content", "_row", "start", "n"])

    return docs.select("_row", "text").mapInArrow(cut, STRETCH)


def _ranges(hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of true values, as first and last position."""
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return [{"a": int(a), "b": int(b) - 1} for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]


RANGES = "anchor long, content long, ranges array<struct<a: long, b: long>>"


def _matched(window: int, keep_first: bool):
    """Task that sorts the suffixes of some stretches and finds their repeated windows."""

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_row", "ascending"), ("start", "ascending")])
        n, texts = table["n"].to_numpy(), [t.as_py() for t in table["bytes"]]
        base = np.cumsum([0, *map(len, texts)])[:-1]
        ends = np.cumsum(n)
        starts = np.arange(ends[-1]) + np.repeat(base - (ends - n), n)
        order, common = suffix_order(np.frombuffer(b"".join(texts), np.uint8), starts, window)
        hit = longest_previous(order, common, window) > 0
        if not keep_first:
            hit |= longest_next(order, common, window) > 0
        found = [_ranges(hit[b - k : b]) for b, k in zip(ends, n)]
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.table({"anchor": table["anchor"], "content": table["content"], "ranges": pa.array(found, kind)})

    return match


def _window_hashes(window: int):
    """Task that lists the hash of each window of a stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for text, n in zip(batch.column(5), batch.column(4).to_pylist()):
                at = np.arange(n)
                hashes.append(hash_spans(prefix_hashes(np.frombuffer(text.as_py(), np.uint8)), at, at + window).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(hashes, pa.list_(pa.int64()))], ["anchor", "content", "_row", "start", "windows"])

    return run


def _counted(crowded: DataFrame, window: int, keep_first: bool) -> DataFrame:
    """Repeated windows of the stretches whose anchor has too many for one task, by counting hashes.

    Equal windows stand at the same distance from their anchor, so hash and distance
    are compared; counting them is spread over all tasks, however common the anchor is.
    """
    windows = crowded.mapInArrow(_window_hashes(window), "anchor long, content long, _row long, start long, windows array<long>")
    windows = windows.select("anchor", "content", F.struct("_row", "start").alias("place"), F.posexplode("windows").alias("nth", "hash"))
    common = stored(windows.groupBy("anchor", "hash").agg(F.min("place").alias("first"), F.count("*").alias("times")).filter("times > 1"), "windows")
    found = windows.join(common, ["anchor", "hash"])
    if keep_first:
        found = found.filter("place <> first")
    return found.groupBy("anchor", "content").agg(
        F.collect_list(F.struct(F.col("nth").cast("long").alias("a"), F.col("nth").cast("long").alias("b"))).alias("ranges"))


def _frequent_copies(known: pa.Table, window: int, keep_first: bool):
    """Task that finds the copies of ``known`` stretches, sorted by content; places come by text and start.

    Neighbours are joined, so a passage gives one span in each text, not one for each stretch.
    """
    contents, anchors, rows, starts = (known[c].to_numpy() for c in ("content", "anchor", "_row", "start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, content, row, start, n = (c.to_numpy() for c in batch.columns)
            at = np.minimum(np.searchsorted(contents, content), len(contents) - 1)
            copied = (contents[at] == content) & (anchors[at] == anchor)
            if keep_first:
                copied &= (rows[at] != row) | (starts[at] != start)
            row, a, b = row[copied], start[copied], (start + n - 1 + window)[copied]
            new = np.ones(len(row) + 1, bool)
            new[1:-1] = (row[1:] != row[:-1]) | (a[1:] > b[:-1])
            edge = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row[edge[:-1]], a[edge[:-1]], b[edge[1:] - 1])], ["_row", "a", "b"])

    return run


def repeated_spans(docs: DataFrame, window: int = 200, keep_first: bool = True) -> tuple[DataFrame, DataFrame]:
    """Find all bytes covered by a ``window``-byte string that also starts elsewhere.

    ``docs`` has _row, a unique number, and text; ``window`` is a multiple of 8. With
    ``keep_first`` the first copy of each string, by _row and place, is left alone. Matches
    never cross texts, and texts shorter than ``window`` have none. Returns the spans
    (_row, spans: array of a and b, b exclusive, which may overlap), and the texts (_row,
    text) that can have some.

    Only stretches around repeated anchors are looked at further. Equal stretches are
    reduced to their first copy and their number. Where an anchor has different
    stretches, tasks sort their suffixes and take longest previous factors.
    """
    all_stretches = stored(stretch_table(docs, window), "stretches")
    anchors = stored(all_stretches.groupBy("anchor").count().filter("count > 1").drop("count"), "anchors")
    places = stored(all_stretches.join(anchors, "anchor"), "places")
    discard(all_stretches, anchors)
    place = F.struct("_row", "start")
    contents = stored(places.groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(place).alias("first"), F.first("n").alias("n")), "contents")
    texts = stored(docs.hint("merge").join(places.select("_row").distinct(), "_row").select("_row", F.col("text").cast("binary").alias("text")), "texts")

    kinds = stored(contents.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "kinds")
    differing = contents.join(kinds, "anchor").select("anchor", "content", "first._row", "first.start", "n", "kinds")
    wanted = differing.groupBy("_row").agg(F.collect_list(F.struct("anchor", "content", "start", "n", "kinds")).alias("wanted"))
    piece = F.substr("text", (F.col("start") + 1).cast("int"), (F.col("n") + window - 1).cast("int")).alias("bytes")
    pieces = stored(texts.hint("merge").join(wanted, "_row").select("_row", "text", F.inline("wanted"))
                    .select("anchor", "content", "_row", "start", "n", piece, "kinds"), "pieces")
    total = pieces.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(total // TASK_BYTES + 1))
    matched = pieces.filter(F.col("kinds") <= GROUP).groupBy(bucket).applyInArrow(_matched(window, keep_first), RANGES)
    crowded = _counted(pieces.filter(F.col("kinds") > GROUP).drop("kinds"), window, keep_first)
    found = matched.union(crowded)

    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), (F.col("n") - 1).alias("b")))
    verdicts = stored(contents.join(found, ["anchor", "content"], "left").select("anchor", "content", "times", "first", "ranges"), "verdicts")
    copied = (place != F.col("first")) if keep_first else (F.col("times") > 1)
    found = F.transform(F.when(copied, whole).otherwise(F.col("ranges")), lambda r: F.struct(
        (F.col("start") + r["a"]).alias("a"), (F.col("start") + r["b"] + window).alias("b")))
    # A passage that most texts have would give a joined row for each of its stretches in each of them.
    often = max(1, (verdicts.agg(F.sum("times")).first()[0] or 0) // FREQUENT)
    joined = places.join(verdicts, ["anchor", "content"]).filter((F.col("times") <= often) | ~copied)
    joined = joined.select("_row", found.alias("found")).filter(F.size("found") > 0)
    frequent = verdicts.filter(F.col("times") > often).select("anchor", "content", "first.*").toArrow().sort_by("content")
    if len(frequent):
        copies = places.repartition("_row").sortWithinPartitions("_row", "start").select("anchor", "content", "_row", "start", "n").mapInArrow(
            _frequent_copies(frequent, window, keep_first), "_row long, a long, b long")
        joined = joined.union(copies.select("_row", F.array(F.struct("a", "b"))))
    spans = (joined.groupBy("_row").agg(F.flatten(F.collect_list("found")).alias("spans")))
    spans = stored(spans, "spans")
    discard(places, contents, kinds, pieces, verdicts)
    return spans, texts


def cut_out(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from ``texts``: _row, n_removed, n_spans (after merging), kept (binary) and kept_text.

    A character that loses some of its bytes goes from kept_text as a whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, merged, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                edge = np.zeros(len(text) + 1, np.int32)
                pairs = found.values.flatten()
                np.add.at(edge, pairs[0].to_numpy(), 1)
                np.add.at(edge, pairs[1].to_numpy(), -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed.append(int(gone.sum()))
                merged.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(merged, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())],
                ["_row", "n_removed", "n_spans", "kept", "kept_text"])

    return texts.hint("merge").join(spans, "_row").select("_row", "text", "spans").mapInArrow(
        cut, "_row long, n_removed long, n_spans long, kept binary, kept_text string")


def without_repeats(docs: DataFrame, window: int = 200, keep_first: bool = True, text: str = "text") -> DataFrame:
    """Take repeated passages out of ``text``; all rows and other columns stay.

    A null text stays null. ``docs`` must be read from a table.
    """
    rows = numbered(docs)
    spans, texts = repeated_spans(rows.select("_row", F.col(text).alias("text")), window, keep_first)
    changed = stored(cut_out(texts, spans).select("_row", F.col("kept_text").alias("_kept")), "changed")
    discard(texts, spans)
    return rows.hint("merge").join(changed, "_row", "left").withColumn(text, F.coalesce("_kept", text)).select(*docs.columns)


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once all copies of repeated 200-byte strings are gone."""
    rows = numbered(spark.read.parquet(table_path(root, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    spans, texts = repeated_spans(rows.select("_row", "text"), keep_first=False)
    changed = stored(cut_out(texts, spans).select("_row", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")), "changed")
    discard(texts, spans)
    sizes = rows.select("_row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("_all"))
    return sizes.join(changed, "_row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "_all").alias("kept_sha256"))
