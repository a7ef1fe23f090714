"""Intermediate tables on the shared folder that the session names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemart.context import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    This cuts the lineage on storage that outlives executors, and gives Spark the
    real size of the table: joins then broadcast it only when it is small, and
    otherwise shuffle both sides, which lets adaptive execution split hot keys.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once every reader has been stored itself."""
    for table in tables:
        if path := table.__dict__.pop("_stored_at", None):
            spark = table.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def numbered(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add a unique row number, for tables whose own ids may repeat; it replaces a column called ``name``.

    The number is made from the row's file and its place in that file, so it stays the same
    however a scan is split, also while executors join or leave. ``df`` must be read from
    Parquet files, without a join or an aggregation in between.
    """
    path = F.col("_metadata.file_path")
    files = df.select(path.alias("_path")).distinct()
    files = stored(files.select(F.xxhash64("_path").alias("_file"), (F.row_number().over(Window.orderBy("_path")) - 1).alias("_nth")), "files")
    others = [F.col(f"`{c}`") for c in df.columns if c != name]
    placed = df.select(*others, F.xxhash64(path).alias("_file"), F.col("_metadata.row_index").alias("_index"))
    number = F.shiftleft(F.col("_nth").cast("long"), 36) + F.col("_index")
    return placed.join(files, "_file").select(*others, number.alias(name))
