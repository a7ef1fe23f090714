import os

import pytest
from pyspark.sql import functions as F

from zonemart.sources.sinks import (
    UnsafeTargetError,
    assert_safe_target,
    replace_table,
    snapshot_path,
    write_partitioned,
    write_table,
)
from zonemart.sources.versions import ConcurrentWriteError, VersionedTable, read_table


def test_replace_table_counts_and_swaps(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    assert replace_table(spark.range(5), path) == 5
    assert replace_table(read_table(spark, path).filter("id > 1"), path) == 3
    assert read_table(spark, path).count() == 3


def test_failed_write_keeps_old_table(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    replace_table(spark.range(4), path)
    bad = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("x"))
    with pytest.raises(Exception):
        replace_table(bad, path)
    assert read_table(spark, path).count() == 4


def test_of_two_writers_at_once_the_later_fails(spark, tmp_dir):
    one, other = VersionedTable(spark, tmp_dir + "/t"), VersionedTable(spark, tmp_dir + "/t")
    one.replace(spark.range(4))
    before = one.current()
    other.replace(spark.range(5))
    with pytest.raises(ConcurrentWriteError):
        one._commit(before, before.parts, spark.range(1).schema)
    assert read_table(spark, tmp_dir + "/t").count() == 5


def test_old_versions_do_not_pile_up(spark, tmp_dir):
    table = VersionedTable(spark, tmp_dir + "/t")
    for n in range(5):
        table.replace(spark.range(n))
    assert len(os.listdir(tmp_dir + "/t/_versions")) == 2 and table.read().count() == 4
    assert len(VersionedTable(spark, tmp_dir + "/t").unused()) == 1


def test_refuses_to_overwrite_an_input(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(UnsafeTargetError):
        assert_safe_target(df, path)
    with pytest.raises(UnsafeTargetError):
        replace_table(df, path)
    assert spark.read.parquet(path).count() == 3


def test_partitioned_write_replaces_only_present_partitions(spark, tmp_dir):
    path = os.path.join(tmp_dir, "p")
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "v int, d string"), path, ["d"])
    write_partitioned(spark.createDataFrame([(3, "b")], "v int, d string"), path, ["d"])
    got = sorted((r["v"], r["d"]) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (3, "b")]


def test_append_adds_new_columns_first(spark, tmp_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS evolve LOCATION '{tmp_dir}/evolve.db'")
    write_table(spark.createDataFrame([(1, "a")], "id int, x string"), "evolve.t", path=f"{tmp_dir}/evolve.db/t",
                mode="overwrite")
    write_table(spark.createDataFrame([(2, "b", 9.5)], "id int, x string, y double"), "evolve.t", mode="append")
    write_table(spark.createDataFrame([(3,)], "id int"), "evolve.t", mode="append")
    got = sorted(tuple(r) for r in spark.table("evolve.t").collect())
    assert got == [(1, "a", None), (2, "b", 9.5), (3, None, None)]


def test_snapshot_paths():
    import datetime as dt

    ts = dt.datetime(2024, 5, 9, 8, 7, 6)
    assert snapshot_path("/lake/x", ts, "day") == "/lake/x/2024/05/09"
    assert snapshot_path("/lake/x", ts, "month") == "/lake/x/2024/05"
    assert snapshot_path("/lake/x", ts) == "/lake/x/2024/05/09/08/07/06"
