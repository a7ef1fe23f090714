"""Nearest neighbours by inner product, found by counting collisions of single projections."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart.context import table_path
from zonemart.llm.storage import numbered, stored
from zonemart.llm.vectors import matrix, usable

# Vectors in a block of the index, and queries that search it together.
BLOCK, QUERIES = 8192, 2048
_NORMAL = NormalDist()


class CollisionIndex:
    """Vectors of one block, sorted along each of many random directions.

    Vectors are extended by one component so that all have the length of the longest in
    the table; the nearest under Euclidean distance is then the one with the largest
    inner product.
    """

    def __init__(self, rows: np.ndarray, longest: float, projections: int, share: float, seed: int):
        self.rows, self.longest = rows, longest
        scaled = rows / longest
        extra = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))
        self.directions = np.random.default_rng(seed).normal(size=(rows.shape[1] + 1, projections))
        places = np.hstack([scaled, extra]) @ self.directions
        self.order = np.ascontiguousarray(places.argsort(0).T)
        self.places = np.take_along_axis(places.T, self.order, 1)
        self.needed = math.ceil(share * projections)
        # Collisions are binomial. At this rate a vector reaches the needed number in 11 of 12 cases.
        self.safe_rate = share + 1.4 * math.sqrt(share * (1 - share) / projections)

    def radius(self, distance: float) -> float:
        """Half-width of a window in which a vector at ``distance`` collides at the safe rate."""
        return distance * _NORMAL.inv_cdf((1 + min(self.safe_rate, 0.999)) / 2)

    def search(self, query: np.ndarray, k: int, skip: int | None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the vectors that collide often enough, and their inner products.

        Windows around the query's own projections widen step by step. They stop when the
        k-th best so far is so near that all nearer ones have very likely been met.
        """
        length = np.linalg.norm(query)
        centre = np.append(query / length, 0) @ self.directions
        counts = np.zeros(len(self.rows), np.int64)
        seen = np.zeros(len(self.rows), bool)
        if skip is not None:
            seen[skip] = True
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        low = high = np.array([p.searchsorted(c) for p, c in zip(self.places, centre)])
        reach = 0.6
        while True:
            ends = np.stack([centre - reach, centre + reach], 1)
            new_low, new_high = np.array([p.searchsorted(e) for p, e in zip(self.places, ends)]).T
            met = [part for order, a, b, c, d in zip(self.order, new_low, low, high, new_high) for part in (order[a:b], order[c:d])]
            counts += np.bincount(np.concatenate(met), minlength=len(counts))
            low, high = new_low, new_high
            fresh = np.flatnonzero((counts >= self.needed) & ~seen)
            seen[fresh] = True
            found, scores = np.concatenate([found, fresh]), np.concatenate([scores, self.rows[fresh] @ query])
            if seen.all():
                break
            if len(found) >= k:
                best = np.partition(scores, len(scores) - k)[-k]
                enough = self.radius(math.sqrt(max(0.0, 2 - 2 * best / (length * self.longest))))
                if reach >= enough:
                    break
                reach = min(enough, reach * 1.6)
            else:
                reach *= 1.6
        return self._best(query, found, scores, k)

    def _best(self, query: np.ndarray, found: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The top ``k`` and their ties, scored so that equal vectors have equal scores."""
        if len(found) > k:
            near = np.partition(scores, len(scores) - k)[-k]
            found = found[scores >= near - 1e-9 * max(1.0, abs(near))]
        return found, (self.rows[found] * query).sum(1)


def _nearest(k: int, longest: float, projections: int, share: float, seed: int):
    """Task that searches one block of the index for one chunk of queries."""

    def search(key: tuple[pa.Scalar, ...], vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(queries):
            index = CollisionIndex(matrix(vectors["vector"]), longest, projections, share, seed)
            own = {row: i for i, row in enumerate(vectors["_row"].to_pylist())}
            ids = vectors["_id"].to_numpy()
            for row, query in zip(queries["_row"].to_pylist(), matrix(queries["vector"])):
                found, scores = index.search(query, k, own.get(row))
                top = np.lexsort((ids[found], -scores))[:k]
                out.append((np.full(len(top), row), ids[found[top]], scores[top]))
        rows, found, scores = map(np.concatenate, zip(*out))
        return pa.table({"_row": pa.array(rows, pa.int64()), "_id": pa.array(found, pa.int64()), "score": pa.array(scores)})

    return search


def nearest(vectors: DataFrame, queries: Column, k: int = 20, projections: int = 48, share: float = 0.6, seed: int = 5,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` selects.

    Returns query_id, rank (from 1), ``key`` and score, ties to the smaller ``key``. A row is never
    its own neighbour. Vectors that are null or zero, or hold a null or a non-finite
    component, take no part. ``vectors`` must be read from a table and have long ids.

    Every row is indexed, in blocks; each chunk of queries searches each block in a task of
    its own, which returns at most ``k`` rows a query. A vector is scored exactly once it
    shares the window of a query in ``share`` of the ``projections``.
    """
    rows = numbered(vectors.select(F.col(key).alias("_id"), F.col(vector).alias("vector"), queries.alias("_asks")))
    rows = stored(rows.filter(usable("vector")), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    total, asked, longest = rows.agg(F.count("*"), F.count_if("_asks"), F.max(length)).first()
    blocks, chunks = math.ceil(total / BLOCK) or 1, math.ceil(asked / QUERIES) or 1
    part = F.xxhash64("_row")
    columns = ["_row", "_id", "vector", F.size("vector").alias("n")]
    own_block, own_chunk = F.pmod(part, F.lit(blocks)).cast("int"), F.pmod(part, F.lit(chunks)).cast("int")
    every_block, every_chunk = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, chunks))
    indexed = rows.select(*columns, own_block.alias("block"), every_chunk.alias("chunk"))
    asking = rows.filter("_asks").select(*columns, every_block.alias("block"), own_chunk.alias("chunk"))
    found = (
        indexed.groupBy("n", "block", "chunk").cogroup(asking.groupBy("n", "block", "chunk"))
        .applyInArrow(_nearest(k, longest or 1.0, projections, share, seed), "_row long, _id long, score double")
    )
    best = Window.partitionBy("_row").orderBy(F.desc("score"), "_id")
    names = rows.filter("_asks").select("_row", F.col("_id").alias("query_id"))
    return (
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).join(names, "_row")
        .select("query_id", "rank", F.col("_id").alias(key), "score")
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(spark.read.parquet(table_path(root, "embeddings")), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))
