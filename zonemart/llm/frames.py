"""Texts as independent compressed frames, of which any stretch of lines can be read alone."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

# Bytes of text in one frame, so a cut never decompresses more than this.
FRAME_BYTES = 1 << 16

FRAME = StructType([StructField("line_ends", LongType()), StructField("chars", LongType()), StructField("data", BinaryType())])
_FRAMES = pa.list_(pa.struct([("line_ends", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))


def codec():
    """Functions that compress bytes to a frame of their own and decompress a frame."""
    import zstandard

    packer, reader = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
    return packer.compress, reader.decompress


def count_chars(text: bytes) -> int:
    """Code points of UTF-8 text: all bytes but those that continue a character."""
    return len(text) if text.isascii() else int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def cut_text(text: bytes, size: int) -> Iterator[bytes]:
    """Pieces of about ``size`` bytes that never split a character."""
    start = 0
    while start < len(text):
        end = min(len(text), start + size)
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        yield text[start:end]
        start = end


def framed(docs: DataFrame, text: str = "text", size: int = FRAME_BYTES) -> DataFrame:
    """Replace ``text`` by its number of ``lines`` and ``chars``, and its ``frames``.

    A line is what ends in a line feed, or the rest of the text. Each frame holds ``data``,
    which decompresses without the others, and the line ends (``line_ends``) and characters
    (``chars``) of the text before it. A null text counts as empty: no lines, no frames. All other
    columns stay, except those with one of the new names, which are replaced.
    """
    new = ["lines", "chars", "frames"]
    others = [c for c in docs.columns if c not in (text, *new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, _ = codec()
        for batch in batches:
            lines, lengths, frames = [], [], []
            for value in batch.column(len(others)).cast(pa.binary()):
                whole, ends, chars, found = value.as_py() or b"", 0, 0, []
                for piece in cut_text(whole, size):
                    found.append({"line_ends": ends, "chars": chars, "data": compress(piece)})
                    ends, chars = ends + piece.count(b"\n"), chars + count_chars(piece)
                lines.append(ends + (whole[-1:] not in (b"", b"\n")))
                lengths.append(chars)
                frames.append(found)
            made = [pa.array(lines, pa.int64()), pa.array(lengths, pa.int64()), pa.array(frames, _FRAMES)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*others, *new])

    kept = docs.select(*others, text)
    types = [LongType(), LongType(), ArrayType(FRAME)]
    return kept.mapInArrow(run, StructType([*kept.schema.fields[:-1], *map(StructField, new, types)]))


class FramedText:
    """One framed text, cut at line ends. Only frames that a cut goes through are decompressed."""

    def __init__(self, frames: list[dict], lines: int, chars: int, compress, decompress):
        self.frames, self.lines, self.chars = frames, lines, chars
        self.line_ends = [f["line_ends"] for f in frames]
        self.compress, self.decompress, self.opened = compress, decompress, {}

    def read(self, frame: int) -> bytes:
        if frame not in self.opened:
            self.opened[frame] = self.decompress(self.frames[frame]["data"])
        return self.opened[frame]

    def after(self, lines: int) -> tuple[int, int, int]:
        """Where the first ``lines`` lines end: frame, bytes into it, and characters of the text before."""
        if lines == 0:
            return 0, 0, 0
        if lines >= self.lines:
            return len(self.frames), 0, self.chars
        frame = bisect_left(self.line_ends, lines) - 1  # the last with fewer line ends before it
        text, end = self.read(frame), 0
        for _ in range(lines - self.line_ends[frame]):
            end = text.index(b"\n", end) + 1
        return frame, end, self.frames[frame]["chars"] + count_chars(text[:end])

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int]) -> list[bytes]:
        """The frames from one place to a later one; whole frames pass as they are."""
        (first, skip, _), (last, stop, _) = start, end
        if first == last:
            pieces = [self.read(first)[skip:stop]] if stop > skip else []
            return [self.compress(p) for p in pieces]
        head = [self.compress(self.read(first)[skip:])] if skip and skip < len(self.read(first)) else []
        whole = [f["data"] for f in self.frames[first + (skip > 0) : last]]
        return [*head, *whole, *([self.compress(self.read(last)[:stop])] if stop else [])]


def decompressed(frames: DataFrame, columns: dict[str, str], digest: bool = False) -> DataFrame:
    """Turn columns of frames (arrays of binary) into text, or into its SHA-256 in lowercase hex.

    ``columns`` maps each column to the name of the new one, which takes its place. For digests
    one frame at a time is decompressed, so texts of any length take the same memory.
    """
    others = [c for c in frames.columns if c not in columns and c not in columns.values()]

    def one(data: pa.ListScalar, decompress) -> str:
        parts = (decompress(frame.as_py()) for frame in data.values or [])
        if not digest:
            return b"".join(parts).decode()
        total = hashlib.sha256()
        for part in parts:
            total.update(part)
        return total.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, decompress = codec()
        for batch in batches:
            found = [pa.array([one(v, decompress) for v in batch.column(i)], pa.string()) for i in range(len(others), batch.num_columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *found], [*others, *columns.values()])

    kept = frames.select(*others, *columns)
    texts = [StructField(name, StringType()) for name in columns.values()]
    return kept.mapInArrow(run, StructType([*kept.schema.fields[: len(others)], *texts]))
