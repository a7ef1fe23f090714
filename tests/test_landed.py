"""Nothing that lands is lost: late drops, odd file names, new columns, spaces in text."""

import os

from pyspark.sql import functions as F

from zonemart.plans.crm import facts
from zonemart.plans.trades import reports
from zonemart.sources import files, sinks


def _report(spark, rows):
    return spark.createDataFrame(rows, "negocio string, source_file string")


def test_backfill_takes_late_drops_and_quiet_days(spark, tmp_dir):
    day = "trading/daily_report/2024/01/{}/08/00/00/daily_report.parquet".format
    target = tmp_dir + "/trades"
    first = _report(spark, [("a", day("02"))])
    assert reports.backfill_trades(spark, first, target, "2024-01-01", "2024-01-01").count() == 0
    assert reports.backfill_trades(spark, first, target, "2024-01-01", "2024-01-04").count() == 1
    late = first.union(_report(spark, [("b", day("03")), ("c", day("02").replace("/08/", "/10/"))]))
    table = reports.backfill_trades(spark, late, target, "2024-01-01", "2024-01-04")
    assert sorted(r.Negocio for r in table.collect()) == ["a", "b", "c"]


def test_every_landed_file_is_read(spark, tmp_dir):
    spark.range(5).coalesce(1).write.parquet(tmp_dir + "/log/x")
    part = next(f for f in os.listdir(tmp_dir + "/log/x") if f.startswith("part"))
    os.makedirs(tmp_dir + "/log/y")
    with open(f"{tmp_dir}/log/x/{part}", "rb") as source, open(tmp_dir + "/log/y/part-0", "wb") as copy:
        copy.write(source.read())
    assert files.scan_parquet_tree(spark, tmp_dir + "/log").count() == 10


def test_new_columns_reach_the_fact_and_the_extract(spark, tmp_dir):
    opportunity = spark.createDataFrame([("o1", "1", "new")], "id string, lastmodifieddate string, canal__c string")
    quote = spark.createDataFrame([(f"q{i}", "1", None, "v") for i in range(3)] + [("q9", "1", "o1", "v")],
                                  "id string, lastmodifieddate string, opportunityid string, prazo__c string")
    opportunity.write.parquet(tmp_dir + "/crm_opportunity.parquet")
    quote.write.parquet(tmp_dir + "/crm_quote.parquet")
    for frame in (facts.fact_opportunity_quote(spark, tmp_dir), facts.opportunity_quote_extract(spark, tmp_dir)):
        assert {"canal__c_oportunidade", "prazo__c_cotacao", "stagename_oportunidade"} <= set(frame.columns)
        assert frame.count() == 4
        assert frame.filter(F.col("canal__c_oportunidade") == "new").count() == 1


def test_csv_export_keeps_spaces(spark, tmp_dir):
    sinks.export_csv(spark.createDataFrame([(" X ",)], "a string"), tmp_dir + "/csv", single_file=True)
    assert [r.value for r in spark.read.text(tmp_dir + "/csv").collect()] == ["a", " X "]
