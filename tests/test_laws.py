"""Laws the jobs promise, checked over whole test tables."""

import datetime as dt
import os

from compare import data_dir, rows

from zonemart.plans.crm import dims, facts, quality, star
from zonemart.sources.versions import read_table

RUN_TS = dt.datetime(2025, 1, 1, 3)


def test_pair_rows_are_quotes_plus_lonely_opportunities(spark):
    folder = data_dir("odd")
    counts = {r["etapa"]: r["linhas"] for r in facts.opportunity_quote_row_counts(spark, folder).collect()}
    pairs = facts.opportunity_quote_pairs(spark, folder)
    assert pairs.count() == counts["juncao"] == counts["saida"]
    assert max(counts["oportunidades"], counts["cotacoes"]) <= counts["juncao"] <= counts["oportunidades"] + counts["cotacoes"]
    assert pairs.select("chave").distinct().count() == pairs.count()


def test_rows_lost_from_the_written_fact_show(spark, tmp_dir):
    folder = data_dir("odd")
    facts.opportunity_quote_row_counts(spark, folder, tmp_dir + "/fact")
    fact = read_table(spark, tmp_dir + "/fact")
    written = fact.count()
    fact.orderBy("chave").offset(1).write.parquet(tmp_dir + "/short")
    logs = [facts.read_log(spark, folder, entity) for entity in ("opportunity", "quote")]
    counts = {r.etapa: r.linhas for r in facts.reconciliation(*logs, written, spark.read.parquet(tmp_dir + "/short")).collect()}
    assert counts["saida"] == counts["juncao"] - 1 == written - 1


def test_lookups_keep_the_row_count(spark):
    folder = data_dir("odd")
    accounts = quality.latest_per_key_account(spark, folder)
    kept = accounts.where("recordtypeid IS NOT NULL")
    dim = dims.dim_account(spark, folder)
    distributors = dims.dim_distributor(spark, folder)
    assert dim.count() + distributors.count() == kept.count()
    assert dim.select("idConta").distinct().count() == dim.count()


def test_as_of_beyond_every_version_equals_latest(spark):
    folder = data_dir("odd")
    latest = quality.latest_per_key_account(spark, folder).where("lastmodifieddate IS NOT NULL")
    later = quality.account_state_as_of(spark, folder, "9999-12-31T23:59:59.000+0000")
    assert rows(later.toPandas()) == rows(latest.toPandas())


def test_rebuild_twice_writes_identical_tables(spark, tmp_dir):
    folder = data_dir("sf0.001")
    target = os.path.join(tmp_dir, "star")
    first = {r["tabela"]: r["linhas"] for r in star.refresh_star_schema(spark, folder, target, RUN_TS).collect()}
    snapshot = {t: rows(read_table(spark, os.path.join(target, t)).toPandas()) for t in star.STEPS}
    second = {r["tabela"]: r["linhas"] for r in star.refresh_star_schema(spark, folder, target, RUN_TS).collect()}
    assert first == second
    for t in star.STEPS:
        assert rows(read_table(spark, os.path.join(target, t)).toPandas()) == snapshot[t], t


def test_opportunity_quote_plan_avoids_a_full_outer_join(spark):
    """Pairs are planned as a left join plus an anti join, which skew handling can split."""
    plan = facts.opportunity_quote_pairs(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan
    assert "LeftOuter" in plan and "LeftAnti" in plan
