"""Cluster embeddings around centroids, in whole numbers and with Spark's own expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart.context import table_path
from zonemart.llm.storage import stored

# Whole components stay within this, so that squared distances of up to 128 components fit in 64 bits.
LARGEST = 1 << 27


def whole_components(vector: str, length: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless ``length`` finite components are there."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))))
    return F.when((F.size(vector) == length) & finite, whole)


def _literal(centroids: Sequence[Sequence[int]]) -> Column:
    rows = ", ".join(f"array({', '.join(f'{x}L' for x in c)})" for c in centroids)
    return F.expr(f"array({rows})")


def nearest(components: str, centroids: Sequence[Sequence[int]]) -> Column:
    """Struct of ``distance`` (squared) and ``cluster`` of the nearest centroid, the first of equally near ones."""

    def to(centroid: Column, number: Column) -> Column:
        apart = F.zip_with(components, centroid, lambda x, y: x - y)
        return F.struct(F.aggregate(apart, F.lit(0).cast("long"), lambda s, d: s + d * d).alias("distance"), number.alias("cluster"))

    return F.array_min(F.transform(_literal(centroids), to))


def first_centroids(points: DataFrame, k: int, seed: int, key: str) -> list[list[int]]:
    """The components of the ``k`` rows whose hash of seed and key is smallest, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [r["_whole"] for r in points.select("_whole", order.alias("_order")).orderBy("_order", "_whole").limit(k).collect()]


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the floored mean of the points nearest to it; one without points stays.

    Only one row of sums for each centroid reaches the driver.
    """
    length = len(centroids[0])
    sums = [F.sum(F.col("_whole")[i]).alias(f"s{i}") for i in range(length)]
    means = points.groupBy(nearest("_whole", centroids)["cluster"].alias("cluster")).agg(F.count("*").alias("n"), *sums).collect()
    found = {r.cluster: [r[f"s{i}"] // r.n for i in range(length)] for r in means}
    return [found.get(i, c) for i, c in enumerate(centroids)]


def clustered(vectors: DataFrame, k: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: int = 2,
              key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Put every vector into one of ``k`` clusters: (key, cluster, distance, centroid).

    Components are taken as ``floor(scale * x)``, so distances and centroids are exact whole
    numbers and every run gives the same clusters. The first centroids are rows picked by a
    hash of ``seed`` and ``key``; each round assigns all vectors and moves the centroids.

    Vectors that are null, have another length, or hold a null or non-finite component are
    left out, and an empty table gives an empty result. Rows that repeat are assigned alike;
    with fewer than ``k`` vectors there are as many clusters as vectors. Components beyond
    2**27 after scaling count as 2**27. Other columns of ``vectors`` are ignored.
    """
    points = vectors.select(F.col(key), whole_components(vector, length, scale).alias("_whole")).filter("_whole is not null")
    centroids = first_centroids(points, k, seed, key)
    if not centroids:
        return points.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.col("_whole").alias("centroid"))
    for _ in range(rounds):
        centroids = moved(points, centroids)
    # As a generated row the nearest centroid is worked out once, not for each column taken from it.
    best = points.select(key, F.inline(F.array(nearest("_whole", centroids))).alias("distance", "cluster"))
    return best.select(key, "cluster", "distance", F.get(_literal(centroids), "cluster").alias("centroid"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with how tight its cluster and the whole clustering are.

    ``cluster_inertia`` and ``inertia`` sum the squared distances over the cluster and over all;
    they are null where the sum doesn't fit in 64 bits.
    """
    found = clustered(spark.read.parquet(table_path(root, "embeddings")))
    found = stored(found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid"), "clusters")
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("sum"))
    total = F.sum("sum").over(Window.partitionBy())
    sums = sums.select("cluster", F.col("sum").try_cast("long").alias("cluster_inertia"), total.try_cast("long").alias("inertia"))
    return found.join(sums, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
