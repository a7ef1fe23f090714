import datetime as dt
import os

import pytest
from compare import data_dir
from zonemart.plans.trades import reports


def test_one_days_reports_are_pushed_to_the_scan(spark):
    folder = data_dir("sf0.01")
    raw = reports.read_reports(spark, folder)
    day = raw.select(reports.drop_date("source_file", reports.PREFIX).alias("d")).first()["d"]
    got = reports.feed_daily_trades(spark, folder, run_date=day)
    assert got.count() == raw.where(reports.drop_date("source_file", reports.PREFIX) == day).count() > 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert f"StringStartsWith(source_file,trading/daily_report/{day:%Y/%m/%d}/)" in plan


def test_backfill_is_resumable_without_duplicates(spark, tmp_dir):
    folder = data_dir("sf0.01")
    rep = reports.read_reports(spark, folder)
    days = sorted({r[0] for r in rep.select(reports.drop_date("source_file", reports.PREFIX)).distinct().collect()})
    target = os.path.join(tmp_dir, "trades")
    first, last = days[0], days[min(5, len(days) - 1)]
    reports.backfill_trades(spark, rep, target, first, days[2], chunk_days=1)
    # a restart over an overlapping range, and a rerun of the same range
    reports.backfill_trades(spark, rep, target, first, last, chunk_days=2)
    out = reports.backfill_trades(spark, rep, target, first, last, chunk_days=3)
    expected = rep.where(reports.drop_date("source_file", reports.PREFIX).between(first, last)).count()
    assert out.count() == expected
    assert out.select("data_execucao").distinct().count() == len([d for d in days if first <= d <= last])


def test_header_mapping_covers_every_column(spark):
    folder = data_dir("sf0.01")
    got = reports.trade_header_normalize(spark, folder).collect()
    assert [r["posicao"] for r in got] == list(range(1, len(got) + 1))
    assert {r["normalizado"] for r in got} >= set(reports.TRADE_NAMES)
