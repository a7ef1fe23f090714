"""Connected components of a table of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart.llm.storage import discard, stored


def _to_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` links, doubling their reach each time, until all point at a root."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(
            parents.join(up, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")),
            "roots",
        )
        discard(parents)
        if jumped.filter("moved").isEmpty():
            return jumped
        parents = jumped


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``, in any direction and with any
    repeats. Returns (node, component) for each node that has a link to another.
    Every round hangs each node under its smallest neighbour, follows these pointers
    to their roots and goes on with the links between roots, which are far fewer.
    Tables are stored between steps, so joins can split a node with very many links.
    """
    spark = links.sparkSession
    links = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    labels = older = None
    while not links.isEmpty():
        roots = _to_roots(stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")), "parents"))
        if labels is None:
            nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
            labels = nodes.join(roots, "node", "left").select("node", F.coalesce("parent", "node").alias("component"))
        else:
            above = roots.select(F.col("node").alias("component"), "parent")
            older = labels
            labels = labels.join(above, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        labels = stored(labels, "labels")
        if older:
            discard(older)
        of_a = roots.select(F.col("node").alias("a"), F.col("parent").alias("root_a"))
        of_b = roots.select(F.col("node").alias("b"), F.col("parent").alias("root_b"))
        between = links.join(of_a, "a").join(of_b, "b", "left").select("root_a", F.coalesce("root_b", "b").alias("root_b"))
        rest = stored(
            between.filter("root_a <> root_b")
            .select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b")).distinct(),
            "links",
        )
        discard(links, roots)
        links = rest
    return labels if labels is not None else spark.createDataFrame([], "node long, component long")
