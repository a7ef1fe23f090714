"""Find near-duplicate embeddings by hashing under Euclidean distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import table_path
from zonemart.llm.components import components
from zonemart.llm.storage import discard, numbered, stored
from zonemart.llm.vectors import matrix, unit, usable

# Vectors of one bucket that are compared at a time.
BLOCK = 256


def bucket_keys(rows: np.ndarray, tables: int, projections: int, width: float, seed: int) -> np.ndarray:
    """The bucket of each unit vector in each table.

    Every table draws ``projections`` Gaussian directions, shifts each product at random and
    cuts it into steps of ``width``; the steps together name the bucket. Close vectors fall
    into the same steps more often than distant ones.
    """
    rng = np.random.default_rng(seed + rows.shape[1])
    directions = rng.normal(size=(rows.shape[1], tables * projections))
    steps = np.floor((rows @ directions + rng.uniform(0, width, tables * projections)) / width).astype(np.int64)
    weights = rng.integers(1, 2**62, tables * projections) | 1
    return (steps * weights).reshape(len(rows), tables, projections).sum(2)


def local_groups(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions reaches over the given pairs."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(threshold: float):
    """Task that checks the vectors of each bucket block; rows come sorted by ``group``."""

    def check(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows, group, which = (table[c].to_numpy() for c in ("_row", "group", "which"))
        second = table["second"].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        vectors = table["vector"].combine_chunks()
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a < 2:
                continue
            x = unit(matrix(vectors.slice(a, b - a)))
            left, right = np.flatnonzero(~second[a:b]), np.flatnonzero(second[a:b])
            if len(right):
                p, q = np.nonzero(x[left] @ x[right].T >= threshold)
                p, q = left[p], right[q]
            else:
                p, q = np.nonzero(np.triu(x @ x.T >= threshold, 1))
            # A pair that meets in several tables counts in the first.
            shared = keys[a:b][p] == keys[a:b][q]
            counted = shared[:, which[a]] & ~shared[:, : which[a]].any(1)
            p, q = p[counted], q[counted]
            if len(p):
                n = np.bincount(p, minlength=b - a) + np.bincount(q, minlength=b - a)
                hit = np.flatnonzero(n)
                low = local_groups(b - a, p, q)[hit]
                yield pa.RecordBatch.from_arrays([pa.array(rows[a:b][hit]), pa.array(n[hit]), pa.array(rows[a:b][low])], ["_row", "n", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            group = table["group"].to_numpy()
            cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if cut:
                yield from check(table.slice(0, cut).combine_chunks())
            held = table.slice(cut)
        if held is not None and len(held):
            yield from check(held.combine_chunks())

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.9, tables: int = 24, projections: int = 9, width: float = 2.0,
                 seed: int = 11, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and that share a bucket.

    Returns ``key``, n_links and component_id (the smallest ``key`` that links reach) for each
    row of ``vectors``, which must be read from a table. Vectors that are null or zero, or hold
    a null or a non-finite component, link with nothing, and so do vectors of different
    lengths. With the default tables a pair at a cosine of 0.9 shares a bucket with a
    probability of 0.98, one at 0.95 nearly always; every pair found is checked exactly.

    Buckets above ``BLOCK`` vectors are cut into blocks that are compared pair by pair. Tasks
    return counts and one link for each vector, never the pairs.
    """
    rows = numbered(vectors.select(key, vector))
    element = vectors.schema[vector].dataType.elementType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column(1)], np.int64) if len(batch) else np.zeros(0)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = bucket_keys(unit(matrix(part.column(1))), tables, projections, width, seed)
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * tables)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], ["_row", "vector", "keys"])

    known = stored(rows.filter(usable(vector)).select("_row", F.col(vector).alias("vector"))
                   .mapInArrow(hashed, f"_row long, vector array<{element}>, keys array<long>"), "hashed")
    buckets = known.select("_row", F.posexplode("keys").alias("which", "bucket"))
    large = stored(buckets.groupBy("which", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 1"), "large")
    block = F.pmod(F.xxhash64("_row"), F.col("blocks")).cast("int")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j"))))
    dealt = (
        known.select("*", F.posexplode("keys").alias("which", "bucket")).join(large, ["which", "bucket"], "left")
        .fillna(1, ["blocks"]).withColumn("block", block).withColumn("pair", pair)
        .select("_row", "vector", "keys", "which", (F.col("block") > F.col("pair.i")).alias("second"),
                F.xxhash64("which", "bucket", "pair.i", "pair.j").alias("group"))
        .repartition("group").sortWithinPartitions("group")
    )
    found = stored(dealt.mapInArrow(_links(threshold), "_row long, n long, other long"), "found")
    groups = components(found.select(F.col("_row").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("_row").agg(F.sum("n").alias("n_links"))
    linked = stored(rows.select("_row", key).join(groups.withColumnRenamed("node", "_row"), "_row").join(counts, "_row"), "linked")
    smallest = linked.groupBy("component").agg(F.min(key).alias("component_id"))
    linked = stored(linked.join(stored(smallest, "smallest"), "component").select("_row", "n_links", "component_id"), "linked")
    discard(known, large, found, groups)
    return rows.select("_row", key).join(linked, "_row", "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", key).alias("component_id"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and survivor of every embedding at a cosine of 0.9 or more."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return near_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))
