"""Records whose newest version is held by several different rows."""

import re

from zonemart.plans.crm.quality import version_ties

COLUMNS = "id string, name string, lastmodifieddate string, notes string, source_file string"


def test_only_id_version_and_a_digest_are_shuffled(spark):
    log = spark.createDataFrame([("a", "x", "2024", "long text", "f")], COLUMNS)
    plan = version_ties(log, "t")._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert keys and not re.search("name|notes|source_file", " ".join(keys))


def test_rows_are_compared_whole(spark):
    rows = [
        ("repeat", "x", "2024", "n", "f"), ("repeat", "x", "2024", "n", "f"),
        ("older tie", "x", "2023", "n", "f"), ("older tie", "y", "2023", "n", "f"), ("older tie", "x", "2024", "n", "f"),
        ("null or empty", None, "2024", "", "f"), ("null or empty", "", "2024", None, "f"), ("null or empty", "", "2024", "", "f"),
        ("moved text", "ab", "2024", "c", "f"), ("moved text", "a", "2024", "bc", "f"), ("moved text", "a", "2024", "bc", "f"),
        ("moved null", "a", "2024", None, "f"), ("moved null", None, "2024", "a", "f"),
        ("commas", "1,", "2024", "2", "f"), ("commas", "1", "2024", ",2", "f"),
        ("no version", "x", None, "n", "f"), ("no version", "y", None, "n", "f"),
        (None, "x", "2024", "n", "f"), (None, "y", "2024", "n", "f"), (None, "z", None, "n", "f"),
        ("spaced", "x", "2024", "n", "f"), ("spaced ", "y", "2024", "n", "f"),
    ]
    found = {None: 2, "null or empty": 3, "moved text": 2, "moved null": 2, "commas": 2}
    log = spark.createDataFrame(rows, COLUMNS)
    assert {tuple(r) for r in version_ties(log, "t").collect()} == {("t", k, "2024", n) for k, n in found.items()}
    trimmed = version_ties(log, "t", trim_id=True).collect()
    assert {tuple(r) for r in trimmed} == {("t", k, "2024", n) for k, n in (found | {"spaced": 2}).items()}
    assert version_ties(log.limit(0), "t").count() == 0
    assert version_ties(log.select("id", "lastmodifieddate"), "t").count() == 0


def test_texts_that_are_not_valid_utf8_stay_apart(spark):
    # Broken bytes made up for the test: both would read as one replacement character.
    log = spark.sql("SELECT 'a' AS id, '2024' AS lastmodifieddate, CAST(b AS STRING) AS notes FROM VALUES (X'FF'), (X'FE') AS t(b)")
    assert [r.linhas for r in version_ties(log, "t").collect()] == [2]
