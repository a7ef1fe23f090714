import os

import pytest

from zonemart.operators.latest import current_state
from zonemart.sources.versions import VersionedTable, read_table
from zonemart.streaming.upsert import ingest_new_files, merge_batch, upsert_current_state

SCHEMA = "id string, lastmodifieddate string, source_file string, name string"


def write_batch(spark, folder, n, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"batch={n:03d}"))


def test_upsert_keeps_newest_with_late_and_replayed_versions(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    # Versions made up for the test, arriving out of order.
    batches = [
        [("a", "2024-03-01", "f3", "a-new"), ("b", "2024-01-01", "f1", "b-old")],
        [("a", "2024-01-01", "f1", "a-late-old"), ("c", None, "f2", "c-null")],
        [("b", "2024-02-01", "f2", "b-new"), ("c", "2023-01-01", "f2", "c-dated")],
    ]
    table, ckpt = os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ckpt")
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, rows in enumerate(batches):
        write_batch(spark, landing, i, rows)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(landing)
        upsert_current_state(stream, table, ckpt, buckets=4)
    got = {r["id"]: r["name"] for r in read_table(spark, table).collect()}
    assert got == {"a": "a-new", "b": "b-new", "c": "c-dated"}
    # replaying every batch directly changes nothing
    for rows in batches:
        merge_batch(spark.createDataFrame(rows, SCHEMA), VersionedTable(spark, table))
    again = {r["id"]: r["name"] for r in read_table(spark, table).collect()}
    assert again == got
    everything = current_state(spark.createDataFrame([r for b in batches for r in b], SCHEMA))
    assert again == {r["id"]: r["name"] for r in everything.collect()}


def test_ingest_processes_each_file_once(spark, tmp_dir):
    landing, target, ckpt = (os.path.join(tmp_dir, x) for x in ("in", "out", "ckpt"))
    write_batch(spark, landing, 0, [("a", "1", "f", "x")])
    schema = spark.createDataFrame([], SCHEMA).schema
    ingest_new_files(spark, landing, schema, target, ckpt, recursiveFileLookup=True)
    ingest_new_files(spark, landing, schema, target, ckpt, recursiveFileLookup=True)
    assert spark.read.parquet(target).count() == 1
    write_batch(spark, landing, 1, [("b", "1", "f", "y")])
    ingest_new_files(spark, landing, schema, target, ckpt, recursiveFileLookup=True)
    assert spark.read.parquet(target).count() == 2


def test_a_merge_that_dies_before_its_commit_is_replayed_whole(spark, tmp_dir, monkeypatch):
    landing, table, ckpt = (os.path.join(tmp_dir, x) for x in ("landing", "state", "ckpt"))
    first = [(f"k{i}", "2024-01-01", "f1", "old") for i in range(40)]
    second = [(f"k{i}", "2024-02-01", "f2", "new") for i in range(0, 40, 2)] + [("k99", None, "f2", "added")]
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(landing)
        upsert_current_state(stream, table, ckpt, buckets=4)

    def state():
        return {r["id"]: r["name"] for r in read_table(spark, table).collect()}

    commit = VersionedTable._commit

    def dies(*_):
        raise OSError("made up for the test")

    # The first merge of all dies too: its data must not pass for a table.
    write_batch(spark, landing, 0, first)
    monkeypatch.setattr(VersionedTable, "_commit", dies)
    with pytest.raises(Exception, match="made up for the test"):
        run()
    monkeypatch.setattr(VersionedTable, "_commit", commit)
    run()
    assert state() == {i: "old" for i, *_ in first}
    write_batch(spark, landing, 1, second)
    monkeypatch.setattr(VersionedTable, "_commit", dies)
    with pytest.raises(Exception, match="made up for the test"):
        run()
    assert state() == {i: "old" for i, *_ in first}
    monkeypatch.setattr(VersionedTable, "_commit", commit)
    run()
    want = {r["id"]: r["name"] for r in current_state(spark.createDataFrame(first + second, SCHEMA)).collect()}
    assert state() == want and want["k0"] == "new" and want["k1"] == "old"


def test_a_batch_already_merged_is_left_out(spark, tmp_dir):
    table = VersionedTable(spark, tmp_dir + "/state")
    rows = spark.createDataFrame([("a", "1", "f", "x")], SCHEMA)
    merge_batch(rows, table, buckets=4, stream="s", number=3)
    merge_batch(rows, table, stream="s", number=3)
    assert table.current().number == 0
    merge_batch(rows, table, stream="s", number=4)
    assert table.current().number == 1 and table.read().count() == 1


def test_rows_are_rewritten_a_few_times_however_many_batches_follow(spark, tmp_dir):
    table, known, written = VersionedTable(spark, tmp_dir + "/state"), set(), 0
    for n in range(12):
        merge_batch(spark.range(n * 50, n * 50 + 50).selectExpr("'k' || id as id", "'1' as lastmodifieddate"), table, buckets=3, stream="s", number=n)
        folders = set(table.current().parts.values())
        written += sum(spark.read.parquet(f"{table.path}/_versions/{f}").count() for f in folders - known)
        known |= folders
    assert table.read().count() == 600
    assert written <= 4 * 600
