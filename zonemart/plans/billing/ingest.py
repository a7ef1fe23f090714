"""Take in landed billing files as they arrive: every line once, damaged ones set aside.

Good lines and damaged ones go to two parts of one table, cut by landing day, in a single
commit for each batch. So no stop can leave one without the other, and the lines of a day
always add up to what landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import scratch_path, table_path
from zonemart.plans.billing.feed import EXPECTED_FIELDS, SEPARATOR, decoded
from zonemart.sources.files import drop_date
from zonemart.sources.versions import VersionedTable
from zonemart.streaming.upsert import stream_source

ACCEPTED, REJECTED = "aceita", "rejeitada"
LINE = ["archive", "line_no"]


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line but the headers, with its verdict and, if accepted, its fields.

    A line is accepted if it has exactly the expected number of fields. Nothing is trimmed,
    quotes have no meaning, and an empty field is NULL.
    """
    fields = F.split("linha", SEPARATOR, -1)
    good = (F.size(fields) == EXPECTED_FIELDS) & (F.col("linha") != "")
    return lines.where(F.col("line_no") != 1).select("archive", "member", "line_no", decoded("line").alias("linha")).select(
        "archive", "member", "line_no", F.when(good, ACCEPTED).otherwise(REJECTED).alias("situacao"), "linha",
        F.when(good, F.transform(fields, lambda x: F.nullif(x, F.lit("")))).alias("campos"))


def landing_day() -> Column:
    """The day an archive landed, as text; ``undated`` if its path names none."""
    return F.coalesce(drop_date("archive").cast("string"), F.lit("undated"))


def take_in(lines: DataFrame, table: VersionedTable, stream: str = "", number: int = 0) -> None:
    """Adds the lines of one batch that the table lacks; files delivered again add nothing.

    A batch that an earlier commit covers is left out. Only the days that the batch touches are looked
    through for lines already held.
    """
    before = table.current()
    done = dict(before.notes["done"]) if before else {}
    if number <= done.get(stream, -1):
        return
    new = judged_lines(lines).dropDuplicates(LINE)
    if before:
        days = [r.day for r in lines.select(landing_day().alias("day")).distinct().collect()]
        held = table.read([f"{kind} {day}" for day in days for kind in (ACCEPTED, REJECTED)])
        new = new.join(held.select(*LINE), LINE, "left_anti").select(*new.columns)
    notes = {"done": {**done, stream: number} if stream else done}
    table.replace_parts(new.withColumn("part", F.concat_ws(" ", "situacao", landing_day())), "part", notes, add=True)


def ingest_billing(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 100) -> None:
    """Takes in all files of ``source`` that landed since the last run, then stops.

    The checkpoint remembers the files seen; a run that was stopped goes on where its last
    commit ended, without losing or doubling a line.
    """
    target = VersionedTable(spark, table)
    landed = (spark.readStream.schema("archive string, member string, line_no bigint, line binary")
              .option("maxFilesPerTrigger", files_per_batch).parquet(stream_source(spark, source)))
    (landed.writeStream.foreachBatch(lambda lines, number: take_in(lines, target, checkpoint, number))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def billing_ingest(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every landed billing line after a run over all files: accepted with its fields, or rejected."""
    table = table or scratch_path(spark, "billing-raw")
    ingest_billing(spark, table_path(root, "billing_file_lines"), table, checkpoint or scratch_path(spark, "billing-raw-ckpt"))
    return VersionedTable(spark, table).read()
