"""Text operators on small made-up texts, against brute-force versions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonemart.llm import mixing, prefix_tree, quality, repeats, shingles, suffixes, tokens
from zonemart.llm.storage import stored

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeated lines and odd rows."""
    rng = random.Random(5)
    base = [" ".join(rng.choices(WORDS, k=n)) for n in (60, 90, 150, 9, 10, 11, 12, 300)]
    out = ["", None, " \t\n", "one", "One", "one two", "é" * 150 + "é" * 150, "ab" * 400]
    line = " ".join(rng.choices(WORDS, k=70))
    for text in base:
        out += [text, text.upper()]
        for changes in (1, 2, 5, 12):
            words = text.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            out.append(" ".join(words))
        out.append(f"{text[:80]} {line} {rng.random()}")
    return out * 2


@pytest.fixture()
def docs(spark, texts, tmp_dir):
    rows = [(i % 150, t, f"s{i % 3}" if i % 5 else None, "clash", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, component string, n int").coalesce(1).write.parquet(tmp_dir + "/d")
    return spark.read.parquet(tmp_dir + "/d")


def groups_by_brute_force(rows, percent, length):
    sets, top = [], list(range(len(rows)))
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = top[i], top[j]
                top = [new if t == old else t for t in top]
    least = {t: min(rows[i][0] for i in range(len(rows)) if top[i] == t) for t in set(top)}
    return Counter((doc, len(s), least[t]) for (doc, _), s, t in zip(rows, sets, top))


@pytest.mark.parametrize("percent,length", [(90, 3), (80, 5)])
def test_similar_documents(docs, percent, length):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = shingles.similar_documents(docs, percent, length).collect()
    assert Counter(map(tuple, got)) == groups_by_brute_force(rows, percent, length)


def test_one_of_each_keeps_whole_rows(docs):
    kept = shingles.one_of_each(docs)
    assert kept.columns == docs.columns
    assert shingles.one_of_each(docs.limit(0)).count() == 0
    assert kept.filter("text = 'one two'").count() == 1
    assert kept.filter("text is null or trim(text) = ''").count() == docs.filter("text is null or trim(text) = ''").count()


def test_keys_are_deleted_before_texts_are_written(docs, monkeypatch):
    present, store, delete = {}, shingles.stored, shingles.discard

    def stored_and_noted(df, label):
        if label == "texts":
            assert not any("keys" in t.columns for t in present.values())
        table = store(df, label)
        present[id(table)] = table
        return table

    def deleted_and_noted(*tables):
        for table in tables:
            present.pop(id(table), None)
        delete(*tables)

    monkeypatch.setattr(shingles, "stored", stored_and_noted)
    monkeypatch.setattr(shingles, "discard", deleted_and_noted)
    assert shingles.similar_documents(docs).count() == docs.count()
    assert present


def test_prefix_tree_finds_all_similar_sets():
    rng = np.random.default_rng(2)
    base = np.sort(rng.choice(500, 60, replace=False))
    sets = [np.unique(np.where(rng.random(60) < p, rng.integers(0, 500, 60), base)) for p in rng.random(80) * 0.3]
    sets = [np.array(s) for s in {tuple(s) for s in sets}]
    tree = prefix_tree.PrefixTree(sets, 500)
    for probe in sets:
        want = [i for i, s in enumerate(sets) if 10 * len(np.intersect1d(s, probe)) >= 8 * len(np.union1d(s, probe))]
        assert sorted(tree.search(probe, 80)) == want


def covered(rows, keep_first):
    seen, total = set(), Counter(b[i : i + 200] for b in rows for i in range(len(b) - 199))
    out = []
    for b in rows:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            window = b[i : i + 200]
            if window in seen if keep_first else total[window] > 1:
                gone[i : i + 200] = True
            seen.add(window)
        out.append(np.frombuffer(b, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("group", [1000, 1])
def test_repeats_are_cut_out(docs, keep_first, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)
    rows = [r.text for r in docs.collect()]
    got = [r.text for r in repeats.without_repeats(docs, keep_first=keep_first).orderBy(F.monotonically_increasing_id()).collect()]
    want = [b.decode("utf-8", "ignore") for b in covered([(t or "").encode() for t in rows], keep_first)]
    assert Counter(t or "" for t in got) == Counter(want)
    assert Counter(t is None for t in got) == Counter(t is None for t in rows)


@pytest.mark.parametrize("keep_first", [True, False])
def test_a_common_passage_gives_few_spans_in_each_text(spark, keep_first, monkeypatch):
    draw = random.Random(5)
    passage, *own = ["".join(draw.choices("abcdefgh ", k=k)) for k in (3000, *[150] * 60)]
    docs = stored(spark.createDataFrame([(i, own[2 * i] + passage + own[2 * i + 1]) for i in range(30)], "_row long, text string"), "docs")

    def removed():
        spans, texts = repeats.repeated_spans(docs, keep_first=keep_first)
        cut = {r["_row"]: (r.n_removed, r.n_spans) for r in repeats.cut_out(texts, spans).collect()}
        return cut, spans.agg(F.max(F.size("spans"))).first()[0]

    cut, most = removed()
    assert len(cut) == 30 - keep_first and all(n >= 3000 and k == 1 for n, k in cut.values())
    assert most <= 4
    monkeypatch.setattr(repeats, "FREQUENT", 1)  # all stretches are joined
    assert removed()[0] == cut


def test_longest_previous_factors():
    data = np.random.default_rng(1).integers(0, 2, 600).astype(np.uint8)
    starts = np.arange(600 - 16)
    order, common = suffixes.suffix_order(data, starts, 16)
    got = suffixes.longest_previous(order, common, 1)
    raw = data.tobytes()
    for i in starts:
        match = max((next((k for k in range(16) if raw[i + k] != raw[j + k]), 16) for j in range(i)), default=0)
        assert got[i] == match


def test_mix_reaches_targets(spark):
    rows = [(i, s, 10) for i, s in enumerate(["a"] * 3000 + ["b"] * 500 + ["c"] * 500 + [None] * 2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(docs, "size", (5, 2, 1)).groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * 10).alias("taken"))
    found = {r.source: r for r in got.collect()}
    # The fourth source, null, takes the first weight again; no source needs more than three times its size.
    assert found["b"].target == pytest.approx(60000 * 2 / 13)
    assert sum(r.target for r in found.values()) == pytest.approx(60000)
    assert all(abs(r.taken - r.target) < 0.01 * r.target for r in found.values())
    assert mixing.mix_sources(docs.limit(0), "size", (5, 2, 1)).count() == 0


def test_small_sources_of_uneven_documents_reach_their_targets(spark):
    rng = random.Random(3)
    rows = [(i, f"s{i % 12}", int(rng.paretovariate(1.8) * 20), "clash", 1.5) for i in range(480)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, copies string, target double")
    mixed = mixing.mix_sources(docs.union(docs.limit(5)), "size", (5, 2, 1))
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies"] and mixed.count() == 485
    sums = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert all(abs(r.taken - r.target) < 0.05 * r.target for r in sums)
    assert mixed.filter("copies > 3 or copies < 0").isEmpty()
    assert mixed.dropDuplicates().count() == 480


def test_mix_counts_the_words_of_a_text_once(spark, tmp_dir):
    rows = [(i % 90, f"word\t{'more ' * (i % 7)}", f"s{i % 4}") for i in range(100)]
    rows += [(100, None, "s1"), (101, "", "s1"), (102, " \n ", "s2"), (103, "one", None), (None, "no id", "s3"), (104, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    mixed = mixing.mixed_documents(spark, tmp_dir)
    assert mixed.inputFiles() and not any("documents.parquet" in f for f in mixed.inputFiles())
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    plain = mixing.mix_sources(sized, "size", (5, 2, 1)).selectExpr("doc_id", "size", "source_size", "target", "size * copies AS taken", "copies")
    assert mixed.columns == plain.columns and mixed.count() == 106
    assert mixed.exceptAll(plain).isEmpty() and plain.exceptAll(mixed).isEmpty()


def test_words_end_at_ascii_space_only(spark):
    texts = {None: 0, "": 0, " \t\n\x0b\f\r ": 0, " a\tb\nc\x0bd\fe\rf  g ": 7, "a\u00a0b\u0085c\u2028d\u3000e": 1, "a\x1cb\x1dc\x1ed\x1fe\x00f": 1, "é 😀 \u200b": 3}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.n for r in docs.select("text", mixing.word_count().alias("n")).collect()} == texts


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert got == pytest.approx({"a": 30, "b": 780, "c": 300, None: 0})
    assert sum(got.values()) == pytest.approx(1110)


def test_trie_finds_the_best_segmentation():
    scores = {"a": -2.0, "ab": -2.5, "b": -1.0, "abc": -6.0, "c": -1.0, "bc": -1.2}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[k:]), scores[word[:k]]) for k in range(1, len(word) + 1) if word[:k] in scores]
        return max(((s + own, n + 1) for (s, n), own in options), key=lambda o: o[0])

    trie = tokens.ScoredTrie(scores)
    for word in ("abc", "ab", "abcab", "cba", "abcabc"):
        assert trie.count(word) == best(word)[1]
    assert trie.count("é") == 2


def test_token_counts_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "the the"), (3, "the the")], "doc_id long, text string")
    rows = sorted(map(tuple, tokens.token_counts(docs).collect()))
    assert rows[:2] == [(1, 0, 0), (2, 0, 0)] and rows[2] == rows[3] == (3, 2, 2)


def test_quality_is_learned(spark, texts):
    rng = random.Random(1)
    good = [" ".join(rng.choices(WORDS, k=30)) for _ in range(200)]
    bad = [" ".join(w + "!!" for w in rng.choices(WORDS, k=30)) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(good + bad), (900, None), (901, "")], "doc_id long, text string")
    labels = docs.filter("doc_id < 400").select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    rows = quality.scored(docs, quality.quality_model(docs, labels)).withColumn("out", quality.held_out("doc_id")).collect()
    unseen = [r for r in rows if r.out and r.doc_id < 400]
    assert sum((r.score >= 0.7) == (r.doc_id < 200) for r in unseen) >= 0.95 * len(unseen) > 50
    assert {r.score for r in rows if r.doc_id >= 900} == {0.5}
    assert quality.scored(docs, quality.quality_model(docs, labels.limit(0))).filter("doc_id < 400 and score < 0.99").count() == 0
