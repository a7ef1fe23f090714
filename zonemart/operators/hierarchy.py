"""Hierarchy walks over parent pointers, as distributed pointer jumping.

Each node starts pointing at its parent. Every round joins the pointer table to
itself, so a node's pointer jumps to its pointer's pointer and the covered
distance doubles: a chain of depth *d* is resolved in about log2(*d*) rounds, each
one a join, never a per-node loop. Every round is checkpointed to the shared
checkpoint folder, which keeps the plan short and lets a round be recomputed
after a lost executor without replaying the earlier rounds.

A node whose walk enters a cycle never reaches a root. Rounds stop once a round
finishes no new node: a node at finite distance *D* from its root has, on its
path, nodes at every distance up to *D*, so a round that resolves nobody proves
that every unresolved node is caught in a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart.context import checkpoint_root
from zonemart.operators.relational import spread_nulls


def root_of_chain(nodes: DataFrame, id_col: str = "id", parent_col: str = "parentid") -> DataFrame:
    """``(id, root, depth)`` for every node of ``nodes``.

    The parent of a node is ``parent_col`` when it names a node of the frame;
    otherwise the node is a root (depth 0, root itself). Nodes whose walk enters a
    cycle (including a node that is its own parent) get NULL root and depth.
    ``nodes`` must hold one row per id.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    ids = nodes.select(F.col(id_col).alias("__pid")).distinct()
    edges = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("__p"))
    edges = edges.join(ids, spread_nulls(edges, "__p", "node") == ids["__pid"], "left")
    state = edges.select(
        "node",
        F.coalesce(F.col("__pid"), F.col("node")).alias("anc"),
        F.when(F.col("__pid").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("__pid").isNull().alias("done"),
    ).checkpoint(eager=True)
    done_count = state.where("done").count()
    while True:
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        hop = state.select(F.col("node").alias("h_node"), F.col("anc").alias("h_anc"),
                           F.col("dist").alias("h_dist"), F.col("done").alias("h_done"))
        moving = state.where(~F.col("done")).join(hop, F.col("anc") == F.col("h_node"), "left")
        moved = moving.select(
            "node",
            F.coalesce(F.col("h_anc"), F.col("anc")).alias("anc"),
            (F.col("dist") + F.coalesce(F.col("h_dist"), F.lit(0))).alias("dist"),
            F.coalesce(F.col("h_done"), F.lit(False)).alias("done"),
        )
        state = state.where("done").unionByName(moved).checkpoint(eager=True)
        new_done = state.where("done").count()
        if new_done == done_count:
            break
        done_count = new_done
    return state.select(
        F.col("node").alias(id_col),
        F.when(F.col("done"), F.col("anc")).alias("root"),
        F.when(F.col("done"), F.col("dist").cast("int")).alias("depth"),
    )
