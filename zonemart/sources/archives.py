"""Archived text files (ZIP, tar, 7z) as rows of ``(archive, member, line_no, line)``.

Archives are read as ``binaryFile`` rows and expanded inside ``mapInPandas`` on
the executors: every member becomes one row per physical line, with its 1-based
line number and the raw bytes (no decoding, so any encoding survives). Member
names are flattened to their base names. This is the shape of the landed
billing lines, so an archive drop feeds the billing jobs directly.

ZIP and tar use the standard library. 7z needs the optional ``py7zr`` package;
without it a 7z archive fails the task with a clear message instead of being
skipped. An archive is not splittable, so each one is expanded by one task.
"""

from __future__ import annotations

import io
import os
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "archive string, member string, line_no long, line binary"


def _members(name: str, content: bytes) -> Iterator[tuple[str, bytes]]:
    lower = name.lower()
    if lower.endswith(".zip"):
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for info in z.infolist():
                if not info.is_dir():
                    yield info.filename, z.read(info)
    elif lower.endswith((".tar", ".tar.gz", ".tgz")):
        with tarfile.open(fileobj=io.BytesIO(content)) as t:
            for m in t.getmembers():
                if m.isfile():
                    yield m.name, t.extractfile(m).read()
    elif lower.endswith(".7z"):
        try:
            import py7zr
        except ImportError as exc:
            raise RuntimeError(f"reading {name} needs the py7zr package") from exc
        with py7zr.SevenZipFile(io.BytesIO(content)) as z:
            for member, data in z.readall().items():
                yield member, data.read()
    else:
        raise ValueError(f"unsupported archive type: {name}")


def split_lines(data: bytes) -> list[bytes]:
    """Physical lines without their terminators ('\\n' or '\\r\\n'); no trailing empty line."""
    lines = data.split(b"\n")
    if lines and lines[-1] == b"":
        lines.pop()
    return [ln[:-1] if ln.endswith(b"\r") else ln for ln in lines]


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            for member, data in _members(path, bytes(content)):
                base = os.path.basename(member)
                for i, ln in enumerate(split_lines(data), start=1):
                    out.append((path, base, i, ln))
        yield pd.DataFrame(out, columns=["archive", "member", "line_no", "line"])


def scan_archives(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Every line of every member of the archives under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .load(path).select("path", "content"))
    return files.mapInPandas(_expand, LINE_SCHEMA)


def ingest_archives(spark: SparkSession, landing: str, target: str, checkpoint: str, glob: str = "*") -> None:
    """Expands every archive landed under ``landing`` that no earlier run has seen, into ``target``.

    A file stream over the landing folder remembers, in ``checkpoint``, which
    archives it has processed, so each archive's lines are appended exactly once
    and a rerun with nothing new adds nothing.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    stream = (spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", True).load(landing).select("path", "content"))

    def each(batch: DataFrame, _batch_id: int) -> None:
        batch.mapInPandas(_expand, LINE_SCHEMA).write.mode("append").parquet(target)

    query = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
