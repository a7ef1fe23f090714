import datetime as dt
import os

from compare import data_dir
from pyspark.sql import functions as F

from zonemart.plans.billing.feed import FIELDS, billing_rows
from zonemart.plans.billing.sketches import billing_distinct_counts_incremental, merged_counts, sketch_new_files
from zonemart.sources.versions import VersionedTable


def exact(lines):
    rows = billing_rows(lines).agg(*[F.count_distinct(f).alias(f) for f in FIELDS]).first()
    return rows.asDict()


def assert_close(found, want):
    found = {r.coluna: r.distintos for r in found.collect()}
    assert found.keys() == want.keys()
    for name, n in want.items():
        assert abs(found[name] - n) <= 0.05 * n, name


def test_estimates_are_close_over_whole_tables(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        assert_close(billing_distinct_counts_incremental(spark, folder), exact(spark.read.parquet(f"{folder}/billing_file_lines.parquet")))


def test_only_new_files_are_read(spark, tmp_dir):
    # Invoices made up for the test: each day's file has 1,000 installations, half of them new.
    landing, table, ckpt = (os.path.join(tmp_dir, x) for x in ("in", "sketches", "ckpt"))

    def land(day):
        header = [(f"billing/2024/05/{day:02}/01/02/03/a.zip", "a.csv", 1, bytearray(";".join(FIELDS).encode()))]
        body = [(header[0][0], "a.csv", i + 2, bytearray(";".join(["c", "", "", "", "", str(day * 500 + i), *["x"] * 67]).encode())) for i in range(1000)]
        lines = spark.createDataFrame(header + body, "archive string, member string, line_no bigint, line binary")
        lines.coalesce(1).write.mode("append").parquet(landing)

    land(1)
    sketch_new_files(spark, landing, table, ckpt)
    old = [os.path.join(landing, f) for f in os.listdir(landing) if f.endswith(".parquet")]
    size = os.path.getsize(old[0])
    with open(old[0], "wb") as file:  # a damaged file would stop any job that reads it again
        file.write(b"x" * size)
    land(2)
    land(3)
    sketch_new_files(spark, landing, table, ckpt, files_per_batch=1)
    sketch_new_files(spark, landing, table, ckpt)

    stored = VersionedTable(spark, table).read()
    assert [r.linhas for r in stored.select("linhas").collect()] == [1000] * 3

    def installations(**days):
        return {r.coluna: r.distintos for r in merged_counts(stored, **days).collect()}["INSTALACAO_C"]

    assert abs(installations() - 2000) <= 100
    assert abs(installations(since=dt.date(2024, 5, 2)) - 1500) <= 75
    assert abs(installations(until=dt.date(2024, 5, 1)) - 1000) <= 50
    assert installations(since=dt.date(2025, 1, 1)) == 0
