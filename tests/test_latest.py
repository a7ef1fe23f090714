import random

from zonemart.operators.latest import as_of, current_state, latest_per_key

COLS = "id string, lastmodifieddate string, source_file string, name string"
# Small change log made up for the test: repeats, ties, NULL versions and a NULL key.
ROWS = [
    ("a", "2024-01-01", "f1", "old"),
    ("a", "2024-02-01", "f2", "new"),
    ("a", "2024-02-01", "f2", "new"),
    ("a", None, "f9", "null version"),
    ("b", "2024-03-01", "f1", "x"),
    ("b", "2024-03-01", "f1", "y"),
    ("b", "2024-03-01", "f3", "z"),
    ("c", None, "f1", "only null"),
    (None, "2024-01-01", "f1", "null key 1"),
    (None, "2024-05-01", "f1", "null key 2"),
]


def brute_force(rows):
    best = {}
    for r in rows:
        key = (r[1] is not None, r[1] or "", r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted((v[1] for v in best.values()), key=str)


def test_current_state_matches_brute_force_in_any_order(spark):
    expected = brute_force(ROWS)
    for seed in range(3):
        rows = ROWS[:]
        random.Random(seed).shuffle(rows)
        got = sorted((tuple(r) for r in current_state(spark.createDataFrame(rows, COLS)).collect()), key=str)
        assert got == expected


def test_current_state_is_idempotent(spark):
    once = current_state(spark.createDataFrame(ROWS, COLS))
    twice = current_state(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_as_of_ignores_later_and_null_versions(spark):
    got = {r["id"]: r["name"] for r in as_of(spark.createDataFrame(ROWS, COLS), "2024-01-15").collect()}
    assert got == {"a": "old", None: "null key 1"}


def test_top_one_is_limited_before_the_shuffle(spark):
    df = latest_per_key(spark.createDataFrame(ROWS, COLS), ["id"], ["lastmodifieddate"])
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # a partial limit runs in every map task, before rows are shuffled by key
    lines = plan.split("\n")
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])


def test_hot_key_with_a_third_of_all_rows(spark):
    # A log made up for the test: one record holds a third of all versions, spread over every partition.
    from pyspark.sql import functions as F

    n = 30000
    df = (spark.range(n).repartition(8)
          .select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("id"),
                  F.format_string("2024-01-01T00:00:%05d", F.col("id")).alias("lastmodifieddate"),
                  F.lit("f").alias("source_file"), F.col("id").cast("string").alias("name")))
    got = {r["id"]: r["name"] for r in current_state(df).collect()}
    assert got["hot"] == str(max(i for i in range(n) if i % 3 == 0))
    assert len(got) == 1 + len({i % 997 for i in range(n) if i % 3})
