"""Language models on made-up words: held-out accuracy, probabilities that add up, and odd rows."""

import random

import numpy as np
import pytest

from zonemart.llm import languages

SYLLABLES = {"aa": "ka ri to mu sen lo", "bb": "stra ung ein sch ber lt", "cc": "жа ло при ств ени ко"}


def sentence(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, lang, rng.randint(5, 40)), lang, "clash") for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, None, "aa", ""), (901, "", "aa", ""), (902, "12 !?\n", "bb", ""), (903, "karito", None, ""), *rows[:9]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")


@pytest.fixture(scope="module")
def models(docs):
    return languages.language_models(docs)


def test_new_texts_are_recognised(spark, models):
    rng = random.Random(9)
    rows = [(sentence(rng, lang, 4).upper(), lang, i) for i, lang in enumerate(list(SYLLABLES) * 100)]
    found = languages.with_language(spark.createDataFrame(rows, "text string, lang string, lang_score int"), models)
    assert found.columns == ["text", "lang", "lang_pred", "lang_score"]
    assert found.filter("lang = lang_pred").count() >= 297
    assert found.filter("lang_score between 0.5 and 1").count() >= 297


def test_texts_without_letters_are_undetermined(docs, models):
    found = {r.doc_id: r for r in languages.with_language(docs, models).collect()}
    assert all((found[i].lang_pred, found[i].lang_score) == ("und", 0.0) for i in (900, 901, 902))
    assert found[903].lang_pred == "aa"


def test_doubtful_texts_are_rejected(spark, models):
    texts = spark.createDataFrame([("ka schto жа",), ("karitomu senlo kari",)], "text string")
    scores = [r.lang_score for r in languages.with_language(texts, models).collect()]
    assert scores[0] < scores[1]
    kept = languages.with_language(texts, models, reject_below=sum(scores) / 2).collect()
    assert [r.lang_pred for r in kept] == ["und", "aa"]


def test_chances_of_all_next_characters_add_up_to_one(models):
    every = np.arange(1 << languages.BITS)
    for model in models.models:
        for context in (*model.contexts[-1][:20], 5 << 12 | 7 << 6 | 9, 0):
            assert np.exp(model.log_probability(context << languages.BITS | every)).sum() == pytest.approx(1, abs=1e-6)


def test_counts_match_a_plain_version(docs):
    plain = {}
    for row in docs.filter("lang = 'aa' and text is not null").collect():
        letters = [0, 0, 0, *(max(0, ord(c) - 96) if c.isalpha() else 0 for c in row.text)]
        for i in range(3, len(letters)):
            gram = 0
            for c in letters[i - 3 : i + 1]:
                gram = gram << 6 | c
            if letters[i] or letters[i - 1]:
                plain[gram] = plain.get(gram, 0) + 1
    assert {r.gram: r.n for r in languages.gram_counts(docs).filter("lang = 'aa'").collect()} == plain


def test_nothing_or_one_language_to_learn_from(docs):
    none = languages.language_models(docs.filter("false"))
    assert {(r.lang_pred, r.lang_score) for r in languages.with_language(docs, none).collect()} == {("und", 0.0)}
    one = languages.with_language(docs, languages.language_models(docs.filter("lang = 'aa'")))
    assert {r.lang_pred for r in one.filter("doc_id < 900").collect()} == {"aa"}
    assert languages.with_language(docs.filter("false"), none).collect() == []


def test_very_long_text(spark, models):
    text = "karito mulosen " * 200_000
    row = languages.with_language(spark.createDataFrame([(text,)], "text string"), models).drop("text").first()
    assert row.lang_pred == "aa" and row.lang_score > 0.99
