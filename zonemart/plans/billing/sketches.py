"""Distinct counts of the billing fields that cost one read of every new file, never of old ones.

Each landed archive leaves one row with a HyperLogLog sketch per field. Sketches merge without
loss, so the stored rows answer for all files or for any range of landing days, while the
invoices themselves are not read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import scratch_path, table_path
from zonemart.plans.billing.feed import FIELDS, billing_rows
from zonemart.plans.billing.ingest import landing_day
from zonemart.sources.files import drop_date
from zonemart.sources.versions import VersionedTable
from zonemart.streaming.upsert import stream_source

# 2^14 registers: a standard error of 0.8 % and at most 16 KB for a field of a file.
PRECISION = 14


def archive_sketches(lines: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """One row per archive: its invoices (``linhas``) and a sketch of the distinct values of each field.

    Sketches are built before the shuffle, so a large archive sends one row per task.
    """
    sketches = [F.hll_sketch_agg(f, PRECISION).alias(f) for f in fields]
    return billing_rows(lines, fields).groupBy("archive").agg(F.count("*").alias("linhas"), *sketches)


def add_sketches(lines: DataFrame, table: VersionedTable, stream: str = "", number: int = 0) -> None:
    """Stores the sketches of one batch of files; a batch that an earlier commit covers is left out."""
    before = table.current()
    done = dict(before.notes["done"]) if before else {}
    if number <= done.get(stream, -1):
        return
    notes = {"done": {**done, stream: number} if stream else done}
    table.replace_parts(archive_sketches(lines).withColumn("day", landing_day()), "day", notes, add=True)


def sketch_new_files(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 100) -> None:
    """Reads the files of ``source`` that landed since the last run and stores their sketches.

    A file holds its archives whole, header included. An archive that lands again adds a row, which
    changes no distinct count.
    """
    target = VersionedTable(spark, table)
    landed = (spark.readStream.schema("archive string, member string, line_no bigint, line binary")
              .option("maxFilesPerTrigger", files_per_batch).parquet(stream_source(spark, source)))
    (landed.writeStream.foreachBatch(lambda lines, number: add_sketches(lines, target, checkpoint, number))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def merged_counts(sketches: DataFrame, since: dt.date | None = None, until: dt.date | None = None,
                  fields: Sequence[str] = FIELDS) -> DataFrame:
    """Estimated distinct non-NULL values of each field over the archives landed from ``since`` to ``until``, both included."""
    day = drop_date("archive")
    if since:
        sketches = sketches.where(day >= F.lit(since))
    if until:
        sketches = sketches.where(day <= F.lit(until))
    merged = sketches.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f)), F.lit(0)).cast("double").alias(f) for f in fields])
    return merged.unpivot([], list(fields), "coluna", "distintos")


def billing_distinct_counts_incremental(spark: SparkSession, root: str, table: str | None = None,
                                        checkpoint: str | None = None) -> DataFrame:
    """Distinct values of every billing field over all landed files, reading only those without stored sketches."""
    table = table or scratch_path(spark, "billing-sketches")
    sketch_new_files(spark, table_path(root, "billing_file_lines"), table, checkpoint or scratch_path(spark, "billing-sketches-ckpt"))
    return merged_counts(VersionedTable(spark, table).read())
