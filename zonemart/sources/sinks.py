"""Sinks: Parquet tables, partitioned tables, dated snapshots, catalog tables and CSV exports.

Guarantees the jobs rely on:

* A sink refuses a target that one of the plan's own inputs lives under;
  overwriting it would empty the folder before the read.
* ``replace_table`` writes a new version beside the old one and makes it current in
  one step, so a job that fails leaves the old table intact.
* Partitioned writes replace only the partitions present in the data (dynamic
  overwrite), so a rerun of one day never touches other days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.sources.versions import VersionedTable


class UnsafeTargetError(RuntimeError):
    """Raised when a write would overwrite data that the same plan reads."""


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def input_paths(df: DataFrame) -> list[str]:
    try:
        return [_norm(p) for p in df.inputFiles()]
    except Exception:  # plans without file inputs (e.g. in-memory rows)
        return []


def assert_safe_target(df: DataFrame, path: str) -> None:
    """Fails when ``path`` is, or contains, a file the plan reads."""
    target = _norm(path)
    for p in input_paths(df):
        if p == target or p.startswith(target + "/"):
            raise UnsafeTargetError(f"refusing to overwrite {path}: the same job reads {p}")


def write_overwrite(df: DataFrame, path: str) -> None:
    """Replaces a Snappy Parquet table."""
    assert_safe_target(df, path)
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_append(df: DataFrame, path: str) -> None:
    """Adds rows without deduplication."""
    df.write.mode("append").parquet(path)


def write_new(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Writes only when the target does not exist yet."""
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], replace: str = "dynamic") -> None:
    """Table with one folder per value of ``by``.

    ``replace='dynamic'`` replaces only the partitions present in ``df``;
    ``'static'`` replaces the whole table. Rows are rebalanced on the partition
    columns first, so each partition gets few files and AQE splits a hot value.
    """
    assert_safe_target(df, path)
    out = df.hint("rebalance", *by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy(*by)
     .option("compression", "snappy").parquet(path))


def snapshot_path(root: str, run_ts: dt.datetime, grain: str = "second") -> str:
    """Dated folder of a snapshot: ``root/yyyy``, ``/yyyy/MM``, ``/yyyy/MM/dd`` or down to seconds."""
    parts = {"year": "%Y", "month": "%Y/%m", "day": "%Y/%m/%d", "second": "%Y/%m/%d/%H/%M/%S"}
    if grain not in parts:
        raise ValueError(f"unknown snapshot grain {grain!r}")
    return f"{root.rstrip('/')}/{run_ts.strftime(parts[grain])}"


def write_snapshot(df: DataFrame, root: str, run_ts: dt.datetime, grain: str = "second") -> str:
    """Writes (replaces) the snapshot folder of ``run_ts`` and returns its path."""
    path = snapshot_path(root, run_ts, grain)
    write_overwrite(df, path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-compatible store)."""
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replaces the table at ``path`` whole, in one step, and returns the number of rows written.

    A job that fails or dies at any point leaves the old version current. Read the table with
    :func:`zonemart.sources.versions.read_table`.
    """
    table = VersionedTable(df.sparkSession, path)
    if table.current() is None:
        assert_safe_target(df, path)
    return table.replace(df, partition_by)


def write_table(df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] = (),
                mode: str = "append", bucket_by: str | None = None, buckets: int = 64) -> None:
    """Writes a catalog table (created on first write; ``mode='overwrite'`` replaces it whole).

    With ``bucket_by``, a column without hot values such as a record id, rows are stored in
    ``buckets`` sorted files by its hash. Tables with as many buckets join, and are compacted, on that
    column without a shuffle. Partitions get few files each.

    On append, columns that are new to the existing table are added to it first
    (an append with unknown columns would fail), and columns the data lacks are
    written as NULL; rows are matched by column name.
    """
    spark = df.sparkSession
    if path is not None:
        assert_safe_target(df, path)
    if spark.catalog.tableExists(name) and mode == "append":
        _aligned(df, name).write.insertInto(name)
        return
    if bucket_by:
        df = df.repartition(buckets, bucket_by)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).format("parquet").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def _aligned(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the columns and types of the catalog table ``name``, to which its new columns are added first."""
    spark = df.sparkSession
    existing = spark.table(name)
    have = {c.lower() for c in existing.columns}
    new = [f for f in df.schema.fields if f.name.lower() not in have]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        existing = spark.table(name)
    given = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(f"`{given[f.name.lower()]}`") if f.name.lower() in given else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in existing.schema.fields])


def replace_table_part(df: DataFrame, name: str, column: str, value: int, path: str | None = None) -> None:
    """Writes ``df`` as the partition ``column = value`` of a catalog table; a rerun replaces it, other partitions stay."""
    spark = df.sparkSession
    rows = df.withColumn(column, F.lit(value))
    if not spark.catalog.tableExists(name):
        write_table(rows, name, path, [column])
        return
    rows = _aligned(rows, name).drop(column)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {value}) SELECT * FROM {{rows}}", rows=rows)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def export_csv(df: DataFrame, path: str, sep: str = ";", quote: str = '"', single_file: bool = False,
               encoding: str = "UTF-8") -> None:
    """CSV with a header, spaces around values kept; ``single_file`` gathers the rows into one part (small extracts only)."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("sep", sep).option("quote", quote)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", encoding).csv(path))
