"""Rearrange texts so that a model learns to fill in a missing middle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from zonemart.context import table_path
from zonemart.llm.frames import FramedText, codec, decompressed, framed
from zonemart.llm.storage import stored

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def draws(key: str, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 for each row, from a hash of ``seed`` and ``key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def infilled(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Cut each text after two lines and put the part between them last.

    Two hashed draws cut the lines into prefix, middle and suffix, each of which may be empty.
    Of the texts, ``percent`` % are rearranged, the rest stay ``plain``; so do empty and null texts and
    those that hold a mark already. ``suffix_first`` % of the rearranged take the form ``spm``, with the
    suffix in front, the others ``psm``.

    Returns ``key``, ``lines``, ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain), and
    ``output``: compressed frames of the new text, which :func:`frames.decompressed` reads. The
    texts are first stored as frames, and whole frames are moved without being decompressed.
    Rows with equal keys are cut at equal draws, a null key counts as an empty one, and other columns
    of ``docs`` are ignored.
    """
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.coalesce(F.contains(F.col(text), F.lit(mark)), F.lit(False))
    texts = stored(framed(docs.select(F.col(key), marked.alias("marked"), F.col(text))), "frames")
    first, second, whether, order = draws(key, seed)
    cuts = [draw % (F.col("lines") + 1) for draw in (first, second)]
    form = (F.when((F.col("lines") == 0) | F.col("marked") | (whether % 100 >= percent), "plain")
            .when(order % 100 < suffix_first, "spm").otherwise("psm"))
    planned = texts.select(key, "lines", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"), "chars", "frames")
    new = ["prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, decompress = codec()
        marks = [compress(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE)]
        for batch in batches:
            before, between, outputs = [], [], []
            for lines, form, a, b, chars, frames in zip(*(c.to_pylist() for c in batch.columns[1:])):
                whole = FramedText(frames, lines, chars, compress, decompress)
                if form == "plain":
                    before.append(None)
                    between.append(None)
                    outputs.append([f["data"] for f in frames])
                    continue
                start, cut, end = (whole.after(n) for n in (0, a, lines))
                back = whole.after(b)
                prefix, middle, suffix = whole.between(start, cut), whole.between(cut, back), whole.between(back, end)
                parts = [[marks[0], *prefix], [marks[1], *suffix]]
                outputs.append(sum(parts if form == "psm" else parts[::-1], []) + [marks[2], *middle])
                before.append(cut[2])
                between.append(back[2] - cut[2])
            made = [pa.array(before, pa.int64()), pa.array(between, pa.int64()), pa.array(outputs, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made], [key, "lines", "form", *new])

    types = [LongType(), LongType(), ArrayType(BinaryType())]
    return planned.mapInArrow(run, StructType([*planned.schema.fields[:3], *map(StructField, new, types)]))


def restored(output: str = "output", form: str = "form") -> Column:
    """Frames of the text from which an output was made: its parts in their old order, without marks.

    A mark always is a frame of its own, and texts that hold one are never rearranged, so
    moving frames is enough.
    """
    compress, _ = codec()
    prefix, suffix, middle = (F.array_position(output, F.lit(compress(m.encode()))).cast("int") for m in (PREFIX, SUFFIX, MIDDLE))

    def part(start: Column, end: Column) -> Column:
        return F.slice(output, start + 1, end - start - 1)

    ends = F.size(output) + 1
    psm = F.concat(part(prefix, suffix), part(middle, ends), part(suffix, middle))
    spm = F.concat(part(prefix, middle), part(middle, ends), part(suffix, prefix))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for infilling, as digests of the new text and of the text rebuilt from it."""
    texts = infilled(spark.read.parquet(table_path(root, "documents"))).withColumn("back", restored())
    digests = decompressed(texts, {"output": "output_sha256", "back": "restored_sha256"}, digest=True)
    return digests.select("doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
