"""Embedding, archive and URL operators on small made-up rows, against brute-force versions."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonemart.llm import neighbours, urls, vector_links, warc

ODD_VECTORS = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]


@pytest.fixture(scope="module")
def points():
    """Groups of near copies at many distances, exact copies, and vectors that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 8))
    near = [c + rng.normal(size=8) * spread for c in centres for spread in (0, 0, 0.05, 0.1, 0.6)]
    return [[float(x) for x in v] for v in near + [centres[0]] * 300] + ODD_VECTORS


@pytest.fixture()
def vectors(spark, points, tmp_dir):
    rows = [(i, v, "clash", 1) for i, v in enumerate(points)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string, component long").write.parquet(tmp_dir + "/v")
    return spark.read.parquet(tmp_dir + "/v")


def test_near_vectors_are_linked(vectors, points):
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.near_vectors(vectors).collect()}
    n = len(points) - len(ODD_VECTORS)
    x = np.array(points[:n])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    want = linked.sum(1) - 1
    assert set(got) == set(range(len(points)))
    assert all(got[i] == (0, i) for i in range(n, len(points)))
    found = np.array([got[i][0] for i in range(n)])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum()
    assert all(got[i][1] == got[i - i % 5][1] for i in range(1, 200) if i % 5 == 1)
    assert vector_links.near_vectors(vectors.limit(0)).count() == 0


def test_nearest_vectors_are_found(vectors, points):
    got = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    n, hits, wanted = len(points) - len(ODD_VECTORS), 0, 0
    x = np.array(points[:n])
    for query in range(0, n, 20):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        scores = (x * x[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(n), -scores)) if i != query][:5]
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5] and query not in [r.vec_id for r in mine]
        assert [r.score for r in mine] == pytest.approx([scores[r.vec_id] for r in mine])
        hits, wanted = hits + len({r.vec_id for r in mine} & set(best)), wanted + 5
    assert hits >= 0.9 * wanted
    assert {r.query_id for r in got} <= set(range(0, n, 20))
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_archives_come_back_whole(spark, tmp_dir):
    inner = "x\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"
    bodies = [None, "", "short", "short", "é" * 600, "é" * 600, "é" * 600, inner, inner * 40, inner * 40, "end\r\n\r\n", "\r\n\r\n"]
    rows = [(i, f"http://a/{i} b" if i % 2 else None, b, "clash") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, header string")
    warc.write_archives(pages.repartition(3), tmp_dir + "/w")
    got = {r.page_id: r for r in warc.read_archives(spark, tmp_dir + "/w").collect()}
    assert sorted(got) == list(range(len(bodies)))
    last = {b: i for i, b in enumerate(bodies)}
    for i, body in enumerate(bodies):
        raw = (body or "").encode()
        shared = len(raw) >= 1000 and last[body] != i
        assert got[i].record_type == ("revisit" if shared else "response")
        assert got[i].refers_to == (last[body] if shared else None)
        assert bytes(got[i].payload) == (b"" if shared else raw)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())


def test_no_pages(spark, tmp_dir):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), tmp_dir + "/w")
    assert warc.read_archives(spark, tmp_dir + "/w").count() == 0


def test_urls_follow_the_longest_rule(spark):
    cases = {
        "https://EXAMPLE.com/en/a?b": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://a.www.example.com/en/#c": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/fr/://b.com/": ("a.net", "/fr/://b.com/", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, None), "http://a.com?x/": ("a.com", "", None, None),
        "a.com/en/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(u, "clash") for u in cases] * 2, "url string, allow_odds string")
    got = urls.filtered_urls(rows).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert urls.filtered_urls(rows.limit(0)).count() == 0


def test_url_model_learns_from_labels(spark):
    labels = [(f"host{i}.org", f"/{'casino' if i % 2 else 'news'}/{i}", "block" if i % 2 else "allow") for i in range(200)]
    labelled = spark.createDataFrame(labels, "host string, path string, verdict string")
    unseen = spark.createDataFrame([(f"http://other{i}.org/{'casino' if i % 2 else 'news'}/x{i}",) for i in range(100)], "url string")
    right = [("casino" in r.url) == (r.verdict == "block") for r in urls.filtered_urls(unseen, labelled=labelled).collect()]
    assert sum(right) >= 95
