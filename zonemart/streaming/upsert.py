"""Incremental loading: new landed files once, and a current-state table kept up to date.

``ingest_new_files`` streams the files of a landing folder into a table with a
file-sink checkpoint: each file is processed exactly once, and a rerun with no
new files adds nothing.

``upsert_current_state`` merges a stream of record versions into a table that
reads as the newest version per key. A batch adds a small part to the table. Once
enough parts of one size have gathered, the next batch merges them into one of the
next size. So a row is rewritten a few times, however many batches follow it. One commit
puts a part in place together with the number of the batch. A run that stops anywhere leaves the table before the batch,
and a replay then changes nothing or does the whole merge; a late, older version
never overwrites a newer one.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonemart.context import scratch_path
from zonemart.operators.latest import current_state
from zonemart.sources.versions import VersionedTable, read_table


def ingest_new_files(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str,
                     fmt: str = "parquet", **options) -> None:
    """Copies every file of ``source`` not yet seen into ``target`` (Parquet), once."""
    stream = spark.readStream.format(fmt).schema(schema).options(**options).load(source)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .option("path", target).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return f"{path[:-1]}[{path[-1]}]" if fs.exists(p) and fs.getFileStatus(p).isFile() else path


def merge_batch(batch: DataFrame, table: VersionedTable, key: str = "id", version: str = "lastmodifieddate",
                buckets: int = 64, stream: str = "", number: int = 0) -> None:
    """Merges one batch of versions into the current-state ``table``.

    Parts of one size wait until a batch would make them ``buckets`` many, and are then merged.
    The commit notes ``stream`` and ``number``, and a batch that it already covers is left out.
    """
    before = table.current()
    seen = before.notes["merged"] if before else {}
    if number <= seen.get(stream, -1):
        return
    notes = {"newest": [key, version], "merged": {**seen, stream: number} if stream else seen}
    waiting = Counter(part.split("+")[0] for part in before.parts) if before else {}
    size, full = 0, []
    while waiting.get(str(size), 0) >= max(1, buckets - 1):
        full.append(str(size))
        size += 1
    rows = batch.unionByName(table.rows(full)) if full else batch
    table.merge_parts(current_state(rows, key, version), str(size), full, notes)


def upsert_current_state(versions: DataFrame, table: str, checkpoint: str, key: str = "id",
                         version: str = "lastmodifieddate", buckets: int = 64) -> None:
    """Runs the merge over every batch available in the ``versions`` stream, then stops."""
    target = VersionedTable(versions.sparkSession, table)

    def each(batch: DataFrame, number: int) -> None:
        merge_batch(batch, target, key, version, buckets, checkpoint, number)

    query = (versions.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def account_current_upsert(spark: SparkSession, root: str, table: str | None = None,
                           checkpoint: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Current-state account table kept by streaming the landed account versions through the merge."""
    source = f"{root.rstrip('/')}/crm_account.parquet"
    schema = spark.read.parquet(source).schema
    table = table or scratch_path(spark, "account-current")
    checkpoint = checkpoint or scratch_path(spark, "account-current-ckpt")
    versions = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                .parquet(stream_source(spark, source)))
    upsert_current_state(versions, table, checkpoint)
    return read_table(spark, table).select(*schema.fieldNames())
