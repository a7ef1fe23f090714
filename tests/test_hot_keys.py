"""Joins in which one key holds a third of all rows."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from zonemart.operators.relational import hot_keys, split_join
from zonemart.plans.crm.facts import pair_opportunities_quotes

CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture()
def no_broadcast(spark):
    before = {k: spark.conf.get(k) for k in CONF}
    for k, v in CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture()
def children(spark):
    parent = F.when(F.col("id") % 3 == 0, "chain").when(F.col("id") % 50 == 1, F.lit(None)).otherwise(F.concat(F.lit("p"), F.col("id") % 2000))
    return spark.range(30_000).select(F.col("id").cast("string").alias("id"), parent.alias("parentid"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_parent_is_spread(spark, no_broadcast, children, how):
    parents = spark.range(2000).select(F.concat(F.lit("p"), "id").alias("key"), "id").union(spark.createDataFrame([("chain", -1)], "key string, id long"))
    # Compaction leaves the lookup side dealt by its key already.
    parents = parents.groupBy("key").agg(F.max("id").alias("number"))
    hot = hot_keys(children, "parentid", parents)
    assert "chain" in hot and len(hot) < 100
    joined = split_join(children, parents, children["parentid"], "key", "id", hot, how)
    rows = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert len(rows) == 24 and max(rows) < 4 * median(rows)
    plain = children.join(parents, children["parentid"] == parents["key"], how)
    assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()


def test_small_lookups_need_no_sketch(spark, children):
    assert hot_keys(children, "parentid", spark.range(10)) == []


def test_quotes_of_a_hot_opportunity(spark, no_broadcast, children):
    quotes = children.select("id", F.col("parentid").alias("opportunityid"), F.lit("v").alias("lastmodifieddate"))
    opportunities = spark.createDataFrame([("chain", "big"), ("p2", "small"), ("lonely", "none")], "id string, name string")
    plain = pair_opportunities_quotes(opportunities, quotes)
    split = pair_opportunities_quotes(opportunities, quotes, hot_keys(quotes, "opportunityid", opportunities))
    assert split.count() == 30_001
    assert split.exceptAll(plain).isEmpty() and plain.exceptAll(split).isEmpty()
