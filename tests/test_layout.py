import glob

import pyarrow.parquet as pq
import pytest
from compare import data_dir
from pyspark.sql import functions as F
from zonemart.plans.billing.feed import billing_rows, read_lines
from zonemart.plans.billing.publish import billing_invoices_clustered, publish_invoices
from zonemart.plans.crm.catalog import publish_appointments


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def share_read(files, column, value):
    """Share of the row groups whose least and greatest value let ``value`` in."""
    hit = total = 0
    for file in map(pq.ParquetFile, files):
        at = file.schema_arrow.get_field_index(column)
        for g in range(file.metadata.num_row_groups):
            stats = file.metadata.row_group(g).column(at).statistics
            total += 1
            hit += stats.has_min_max and stats.min <= value <= stats.max
    return hit / total


def test_filters_on_either_column_skip_most_row_groups(spark, tmp_dir):
    # Invoices made up for the test: 2,000 installations, 24 months, a third of the rows in one month.
    month = F.when(F.col("id") % 3 == 0, 202406).otherwise(F.when(F.col("id") % 24 < 12, 202301).otherwise(202401) + F.col("id") % 12)
    rows = spark.range(48_000).select((F.xxhash64("id") % 1000 + 5_000_000).cast("string").alias("INSTALACAO_C"),
                                      month.cast("string").alias("MES_COMPETENCIA_F"), F.col("id").alias("VALOR"))
    table = publish_invoices(rows, tmp_dir + "/t", 64)
    assert table.exceptAll(rows).count() == 0 and table.count() == 48_000
    files = glob.glob(tmp_dir + "/t/_versions/*/*.parquet")
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in files]
    assert len(files) > 50 and max(sizes) < 4 * 750
    assert share_read(files, "INSTALACAO_C", "5000321") < 0.25
    assert share_read(files, "MES_COMPETENCIA_F", "202303") < 0.25


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_invoice_is_lost(spark, scale):
    folder = data_dir(scale)
    want = billing_rows(read_lines(spark, folder))
    found = billing_invoices_clustered(spark, folder, files=8)
    assert found.columns == want.columns and found.count() == want.count()
    assert found.exceptAll(want).count() == 0
    empty = publish_invoices(want.limit(0), folder_for_empty(spark), 8)
    assert empty.count() == 0


def folder_for_empty(spark):
    from zonemart.context import scratch_path

    return scratch_path(spark, "empty")
