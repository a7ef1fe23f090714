import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from zonemart.functions.columns import display_date, parse_date, parse_timestamp, to_local_time
from zonemart.operators import profile, relational
from zonemart.sources import files, sinks


@pytest.fixture()
def people(spark):
    # Rows made up for the test, with a NULL and a dangling key.
    return spark.createDataFrame([(1, "Ana", 10, None), (2, "Bia", 20, 1), (3, None, 99, 7)],
                                 "id int, name string, region int, parent int")


def test_projection_rename_and_mapping(spark, people):
    assert relational.project(people, [("nome", "name"), ("dobro", F.col("id") * 2)]).columns == ["nome", "dobro"]
    assert relational.rename_columns(people, {"NAME": "nome", "missing": "x"}).columns == ["id", "nome", "region", "parent"]
    mapped = relational.apply_mapping(people, [("name", "string", "nome", "string"), ("region", "int", "regiao", "string"),
                                               ("absent", "string", "vazio", "int")])
    assert mapped.dtypes == [("nome", "string"), ("regiao", "string"), ("vazio", "int")]
    assert relational.with_suffix(people, "_p", keep=["id"]).columns == ["id", "name_p", "region_p", "parent_p"]
    assert relational.add_constants(people, {"origem": "Tarefa"}).select("origem").distinct().first()[0] == "Tarefa"


def test_filters_follow_sql_null_rules(spark, people):
    assert relational.filter_not_equal(people, "name", "Ana").count() == 1  # NULL name goes too
    assert relational.filter_equal(people, "name", "Ana").count() == 1
    assert relational.filter_in(people, "id", [1, 3]).count() == 2


def test_lookups_keep_every_left_row(spark, people):
    regions = spark.createDataFrame([(10, "Norte"), (20, "Sul")], "rid int, rname string")
    out = relational.lookup_join(people, [(regions, "region", "rid", [("regiao", "rname")])])
    assert sorted((r["id"], r["regiao"]) for r in out.collect()) == [(1, "Norte"), (2, "Sul"), (3, None)]
    parents = relational.parent_join(people, "id", "parent", [("pai", "name")])
    assert sorted((r["id"], r["pai"]) for r in parents.collect()) == [(1, None), (2, "Ana"), (3, None)]
    roles = relational.role_join(people, people, "id", "name", {"parent": "nomePai", "id": "nomeProprio"})
    assert {r["id"]: (r["nomePai"], r["nomeProprio"]) for r in roles.collect()}[2] == ("Ana", "Bia")


def test_unions_and_preview(spark, people):
    a = people.select("id", "name")
    b = people.select("id")
    assert relational.union_all([a, b, a]).count() == 9
    conformed = relational.conform_union([(a, [("chave", "id"), ("texto", "name")]), (b, [("chave", "id")])],
                                         ["chave", "texto"])
    assert conformed.where("texto = 'N/A'").count() == 3
    assert [r["id"] for r in relational.preview(people, 2, [F.col("id").desc()]).collect()] == [3, 2]


def test_profiles(spark, people):
    rates = {r["coluna"]: r["percentual"] for r in profile.null_percentages(people).collect()}
    assert rates == {"id": 0.0, "name": pytest.approx(100 / 3), "region": 0.0, "parent": pytest.approx(100 / 3)}
    empty = {r["coluna"]: r["percentual"] for r in profile.null_percentages(people.limit(0)).collect()}
    assert empty == {"id": None, "name": None, "region": None, "parent": None}
    values = {(r["coluna"], r["valor"]) for r in profile.distinct_values(people, ["name"]).collect()}
    assert values == {("name", "Ana"), ("name", "Bia"), ("name", None)}
    counts = {r["etapa"]: r["linhas"] for r in profile.row_counts([("all", people), ("some", people.limit(1))]).collect()}
    assert counts == {"all": 3, "some": 1}
    avg = profile.group_average(people, "parent", F.col("region"), "media").where("parent IS NULL").first()["media"]
    assert avg == 10.0


def test_date_functions(spark):
    df = spark.createDataFrame([("05/09/2024 08:07:06", "2024-05-09")], "t string, d string")
    r = df.select(parse_timestamp("t").alias("ts"), parse_date("d").alias("d")).first()
    assert r["d"] == dt.date(2024, 5, 9)
    shown = df.select(display_date(parse_date("d"), with_time=False)).first()[0]
    assert shown == "09/05/2024"
    utc = spark.createDataFrame([(dt.datetime(2024, 5, 9, 12, 0),)], "ts timestamp_ntz")
    local = utc.select(to_local_time(F.col("ts").cast("timestamp")).cast("timestamp_ntz")).first()[0]
    assert local == dt.datetime(2024, 5, 9, 9, 0)


def test_csv_sources_and_new_only_sink(spark, tmp_dir):
    path = os.path.join(tmp_dir, "a.csv")
    with open(path, "w", encoding="latin-1") as f:
        f.write("0012;São Paulo;1.5\n0013;Rio;2\n")
    df = files.scan_csv_headerless(spark, path, ["conta", "cidade", "valor"], infer=False)
    assert [tuple(r) for r in df.collect()] == [("0012", "São Paulo", "1.5"), ("0013", "Rio", "2")]
    with open(os.path.join(tmp_dir, "h.csv"), "w") as f:
        f.write("conta;valor\n0012;1.5\n")
    typed = files.scan_csv(spark, os.path.join(tmp_dir, "h.csv"))
    assert dict(typed.dtypes)["valor"] == "double"
    assert files.scan_csv_strings(spark, os.path.join(tmp_dir, "h.csv")).first()["conta"] == "0012"
    target = os.path.join(tmp_dir, "once")
    sinks.write_new(df, target)
    with pytest.raises(Exception):
        sinks.write_new(df, target)


def test_processing_stamp(spark, people):
    ts = dt.datetime(2024, 5, 9, 12, 30, 15, 999)
    assert relational.add_stamp(people, "s", ts).first()["s"] == dt.datetime(2024, 5, 9, 9, 30, 15)
    assert relational.add_stamp(people, "s", ts, as_text=True).first()["s"] == "2024-05-09 09:30:15"
