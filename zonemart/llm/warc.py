"""Write web pages as WARC archives without repeating payloads, and read archives back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart.context import scratch_path, table_path
from zonemart.llm.storage import stored

END_OF_LINE, GAP, MAGIC = "\r\n", "\r\n\r\n", "WARC/1.0\r\n"


def _header(name: str, value) -> F.Column:
    """One header line; none where the value is null."""
    return F.coalesce(F.concat(F.lit(name + ": "), value.cast("string"), F.lit(END_OF_LINE)), F.lit(""))


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", min_shared_bytes: int = 1000,
                   key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one record for each row of ``pages`` to a folder of uncompressed WARC files.

    Of rows with equal payloads of at least ``min_shared_bytes``, the one with the
    largest ``key`` is a response with the payload; the others revisit it and carry only
    its digest and size. A null payload is empty. White space in a URL is written as %20,
    and a row without a URL has no target header.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("_id"), F.col(url).alias("_url"), body.alias("_body"),
                        F.sha1(body.cast("binary")).alias("_digest"), F.octet_length(body).alias("_bytes"))
    shared = stored(
        rows.filter(F.col("_bytes") >= min_shared_bytes).groupBy("_digest")
        .agg(F.max("_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n"),
        "payloads",
    )
    rows = rows.join(shared, "_digest", "left")
    revisit = F.coalesce(F.col("_first") != F.col("_id"), F.lit(False))
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("_id").cast("string"), F.lit(">"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.regexp_replace("_url", r"\s", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("_first").cast("string"), F.lit(">")))),
        _header("X-Payload-Length", F.col("_bytes")),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("_bytes"))),
        F.lit(END_OF_LINE),
        F.when(revisit, "").otherwise(F.col("_body")),
    )
    rows.select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _field(name: str, header: str = "header") -> F.Column:
    value = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each part how far it starts from the beginning of its split."""
    last, done = None, 0
    for batch in batches:
        sizes = pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64) + len(GAP + MAGIC)
        starts = np.zeros(len(sizes), np.int64)
        splits = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for i, split in enumerate(splits):
            if split != last:
                last, done = split, 0
            starts[i] = done
            done += int(sizes[i])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts)], ["file", "block", "value", "start"])


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place in the archives that looks like the start of a record.

    Files are read in splits, cut wherever the record mark follows a gap; some marks are
    part of a payload. Returns file, at (the offset of the mark), successor (the offset
    where the next record must start if this one is real), length (its payload's), value
    (the bytes from the mark to the next one, as text), header and payload (binary).
    """
    mark = GAP + MAGIC
    parts = spark.read.option("lineSep", mark).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("file", "block").agg(F.sum(F.octet_length("value") + len(mark)).alias("_size"))
    splits = stored(sizes.select("file", "block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base")), "splits")
    first = F.col("_place") == 0
    text = F.col("value").cast("string")
    length = F.coalesce(_field("Content-Length").try_cast("long"), F.lit(0))
    header_bytes = F.octet_length("header") + len(GAP)
    return (
        parts.mapInArrow(_offsets, "file string, block long, value binary, start long")
        .join(splits, ["file", "block"])
        .withColumn("_place", F.col("_base") + F.col("start"))
        .withColumn("at", F.when(first, 0).otherwise(F.col("_place") - len(MAGIC)))
        .withColumn("value", F.when(first, F.substr(text, F.lit(len(MAGIC) + 1))).otherwise(text))
        .withColumn("header", F.substring_index("value", GAP, 1))
        .withColumn("length", length)
        .withColumn("successor", F.col("at") + len(MAGIC) + header_bytes + F.col("length") + len(GAP))
        .withColumn("payload", F.substr(F.col("value").cast("binary"), header_bytes + 1, F.col("length").cast("int")))
        .select("file", "at", "successor", "length", "value", "header", "payload")
    )


def reachable(places: DataFrame) -> DataFrame:
    """Keep the candidates that the chain of successors reaches from the start of their file.

    ``places`` has file, at and successor. Neighbours that point at one another form a
    run, which is left at one place only; the chain is then followed over runs by pointer
    jumping, each round doubling the reach. Without marks inside payloads a file is one run.
    Returns file and at.
    """
    order = Window.partitionBy("file").orderBy("at")
    breaks = (F.coalesce(F.lag("successor").over(order), F.lit(-1)) != F.col("at")).cast("long")
    runs = stored(places.withColumn("_new", breaks).withColumn("run", F.sum("_new").over(order)).drop("_new"), "runs")
    leave = runs.groupBy("file", "run").agg(F.max_by("successor", "at").alias("at"))
    starts = runs.select("file", "at", F.col("run").alias("next"), F.col("at").alias("entry"))
    jumps = stored(leave.join(starts, ["file", "at"]).select("file", "run", "next", "entry"), "jumps")
    entered = runs.filter("at = 0").select("file", "run", F.col("at").alias("entry"))
    while not jumps.isEmpty():
        reached = entered.drop("entry").join(jumps, ["file", "run"]).select("file", F.col("next").alias("run"), "entry")
        entered = stored(entered.union(reached).distinct(), "entered")
        further = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("_next"), F.col("entry").alias("_entry"))
        jumps = stored(jumps.drop("entry").join(further, ["file", "next"])
                       .select("file", "run", F.col("_next").alias("next"), F.col("_entry").alias("entry")), "jumps")
    return runs.join(entered, ["file", "run"]).filter(F.col("at") >= F.col("entry")).select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all WARC files in a folder, whatever their payloads contain.

    Returns file, at, page_id, record_type, refers_to, payload_digest, payload_bytes (the
    last two as the header states them), header and payload (binary; empty for revisits).
    A payload that holds record marks comes in several parts. Only such payloads are
    shuffled, to be put together again.
    """
    found = candidates(spark, path)
    places = stored(found.select("file", "at", "successor"), "places")
    real = reachable(places).withColumn("_real", F.lit(True))
    so_far = Window.partitionBy("file").orderBy("at")
    owned = places.join(real, ["file", "at"], "left").select(
        "file", "at", F.last(F.when(F.col("_real"), F.col("at")), True).over(so_far).alias("record"))
    inner = F.max(F.col("at") != F.coalesce("record", F.lit(-1))).over(Window.partitionBy("file", "record"))
    broken = stored(owned.withColumn("_broken", inner).filter("_broken").drop("_broken"), "broken")

    columns = ["file", "at", "header", "payload"]
    parts = found.select("file", "at", "value").join(broken, ["file", "at"]).filter("record is not null")
    value = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda p: p["value"]), GAP + MAGIC)
    joined = (
        parts.groupBy("file", F.col("record")).agg(value.alias("value"))
        .withColumn("header", F.substring_index("value", GAP, 1))
        .select("file", F.col("record").alias("at"), "header",
                F.substr(F.col("value").cast("binary"), F.octet_length("header") + len(GAP) + 1,
                         _field("Content-Length").try_cast("int")).alias("payload"))
    )
    records = found.select(*columns).join(broken.select("file", "at"), ["file", "at"], "left_anti").unionByName(joined)
    number = r"<urn:page:(-?\d+)>"
    return records.select(
        "file", "at",
        F.regexp_extract(_field("WARC-Record-ID"), number, 1).try_cast("long").alias("page_id"),
        _field("WARC-Type").alias("record_type"),
        F.regexp_extract(_field("WARC-Refers-To"), number, 1).try_cast("long").alias("refers_to"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        _field("X-Payload-Length").try_cast("long").alias("payload_bytes"),
        "header", "payload",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds.

    Digest and size of a response are those of the payload that was read; a revisit
    has those of the payload it refers to.
    """
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(table_path(root, "pages")), path)
    held = F.col("record_type") == "response"
    return read_archives(spark, path).select(
        "page_id",
        F.when(held, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(held, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to",
    )
