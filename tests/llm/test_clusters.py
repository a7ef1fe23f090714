"""Clusters of made-up embeddings against a plain version in whole numbers."""

import hashlib
import math

import numpy as np

from zonemart.llm.clusters import clustered, embedding_clusters


def by_brute_force(rows, k, rounds):
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    ids, points = [i for i, _ in kept], np.array([p for _, p in kept])
    order = sorted(range(len(ids)), key=lambda j: (hashlib.sha256(f"2:{ids[j]}".encode()).hexdigest(), kept[j][1]))
    centroids = points[order[:k]]
    for turn in range(rounds + 1):
        apart = ((points[:, None] - centroids) ** 2).sum(2)
        nearest = apart.argmin(1)
        for c in range(len(centroids) if turn < rounds else 0):
            if len(own := points[nearest == c]):
                centroids[c] = own.sum(0) // len(own)
    return sorted((i, int(c), int(d), centroids[c].tolist()) for i, c, d in zip(ids, nearest, apart.min(1)))


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", 5) for i, v in rows], "vec_id long, embedding array<double>, cluster string, centroid int")


def made_up(n=150):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(size=64) * 0.3).tolist()) for i in range(n)]
    odd = [None, [], [0.5] * 63, [1.0] * 63 + [None], [math.nan] * 64, [math.inf] * 64, [0.0] * 64]
    return rows + rows[:40] + [(1000 + i, v) for i, v in enumerate(odd)]


def test_clusters_match_a_plain_version(spark):
    for k, rounds in ((7, 3), (40, 1)):
        got = clustered(table(spark, made_up()), k=k, rounds=rounds).collect()
        assert sorted(map(tuple, got)) == by_brute_force(made_up(), k, rounds)


def test_few_or_no_vectors(spark):
    assert clustered(table(spark, [(1, None), (2, [1.0])])).collect() == []
    assert clustered(table(spark, [])).collect() == []
    rows = clustered(table(spark, [(4, [1.0] * 64), (4, [1.0] * 64), (9, [3.0] * 64)])).collect()
    assert len(rows) == 3 and all(r.distance == 0 for r in rows)


def test_sums_of_distances(spark, tmp_dir):
    table(spark, made_up()).write.parquet(f"{tmp_dir}/embeddings.parquet")
    rows = embedding_clusters(spark, tmp_dir).collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for r in rows:
        assert r.cluster_inertia == sum(x.distance for x in rows if x.cluster == r.cluster)
    assert len({r.centroid_sha256 for r in rows}) == len({r.cluster for r in rows})


def test_components_of_any_size(spark):
    rows = clustered(table(spark, [(1, [1e300] * 64), (2, [-1e300] * 64), (3, [0.0] * 64)]), k=2).collect()
    assert len(rows) == 3 and all(r.distance >= 0 for r in rows)
