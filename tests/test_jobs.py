import datetime as dt
import glob
import os

import pytest
from compare import data_dir

from zonemart.plans.billing import feed as billing
from zonemart.plans.crm import facts
from zonemart.plans.trades import reports
from zonemart.sources.files import scan_parquet_tree
from zonemart.sources.versions import read_table

RUN_TS = dt.datetime(2025, 1, 1, 3)


def test_monthly_average_csv_export(spark, tmp_dir):
    path = os.path.join(tmp_dir, "avg")
    billing.export_monthly_invoice_average(spark, data_dir("sf0.01"), path)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "anoMes;TotalMensal;teste"
    assert len(lines) - 1 == billing.monthly_invoice_average(spark, data_dir("sf0.01")).count()


def test_extract_export(spark, tmp_dir):
    path = os.path.join(tmp_dir, "extract")
    facts.export_opportunity_quote_extract(spark, data_dir("sf0.001"), path, single_file=True)
    back = spark.read.option("header", True).option("sep", ";").option("quote", "'").csv(path)
    assert back.count() == facts.opportunity_quote_extract(spark, data_dir("sf0.001")).count()


def test_daily_trades_job_replaces_its_partition(spark, tmp_dir):
    folder = data_dir("sf0.01")
    rep = reports.read_reports(spark, folder)
    day = rep.select(reports.drop_date("source_file", reports.PREFIX)).first()[0]
    target = os.path.join(tmp_dir, "trades")
    for _ in range(2):
        out = reports.run_daily_trades(spark, folder, target, day, RUN_TS)
    assert out.count() == reports.feed_daily_trades(spark, folder, run_date=day).count()


def test_unreadable_log_file_fails_unless_skipped(spark, tmp_dir):
    log = os.path.join(tmp_dir, "crm_opportunity.parquet")
    spark.createDataFrame([("O1", "2024-01-01", "f1")], "id string, lastmodifieddate string, source_file string") \
        .write.parquet(os.path.join(log, "2024/01/01/00/00/00"))
    with open(os.path.join(log, "2024/01/02.parquet"), "wb") as f:
        f.write(b"not a parquet file")  # a corrupt file made up for the test
    with pytest.raises(Exception):
        facts.refresh_ods(spark, tmp_dir, os.path.join(tmp_dir, "ods"), entities=("opportunity",), run_ts=RUN_TS)
    written = facts.refresh_ods(spark, tmp_dir, os.path.join(tmp_dir, "ods"), entities=("opportunity",),
                                run_ts=RUN_TS, skip_corrupt=True)
    assert written == {"opportunity": 1}


def test_parquet_tree_matches_columns_by_name(spark, tmp_dir):
    root = os.path.join(tmp_dir, "tree")
    spark.createDataFrame([("a", "1")], "id string, x string").write.parquet(os.path.join(root, "2024/01"))
    spark.createDataFrame([("2", "b", "new")], "x string, id string, y string").write.parquet(os.path.join(root, "2024/02"))
    got = sorted(tuple(r) for r in scan_parquet_tree(spark, root).select("id", "x", "y").collect())
    assert got == [("a", "1", None), ("b", "2", "new")]


def test_command_line_runs_the_star_rebuild(spark, tmp_dir, capsys):
    from zonemart.cli import main

    target = os.path.join(tmp_dir, "refined")
    assert main(["star", "--root", data_dir("sf0.001"), "--target", target, "--run-ts", "2025-01-01T03:00:00"]) == 0
    printed = capsys.readouterr().out
    assert '"dim_account"' in printed
    assert read_table(spark, os.path.join(target, "dim_account")).count() > 0


def test_empty_log_is_a_clear_error(spark, tmp_dir):
    from zonemart.plans.crm import dims
    from zonemart.sources.files import EmptySourceError

    os.makedirs(os.path.join(tmp_dir, "crm_region.parquet"))
    with pytest.raises(EmptySourceError):
        dims.dim_region(spark, tmp_dir)
    with pytest.raises(EmptySourceError):
        dims.dim_region(spark, os.path.join(tmp_dir, "nowhere"))
