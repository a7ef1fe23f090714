"""Infilling on made-up texts against a plain version, and exact round trips through frames."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from zonemart.llm import frames, infilling


def made_up():
    rng = random.Random(2)
    texts = [None, "", "\n", "\n\n\n", "one line", "no end\nof line", "é ü\n漢字\n🙂 a\n", "a <P> b\nc\n", "x" * 5000, "\r\n \n \n"]
    for n in range(60):
        texts.append("".join("ü🙂ab "[rng.randrange(5)] * rng.randrange(40) + "\n" * rng.randrange(3) for _ in range(n)))
    return [(i, t, 9, "clash") for i, t in enumerate(texts)] + [(3, "again\nand again", 1, None), (None, "a\nb", 1, None)]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(made_up(), "doc_id long, text string, lines int, form string")


def by_hand(key, text, percent, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return key, len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return key, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("percent,suffix_first,size", [(100, 50, 1 << 16), (60, 20, 7), (100, 50, 1)])
def test_rearranged_texts(docs, monkeypatch, percent, suffix_first, size):
    monkeypatch.setattr(infilling, "framed", lambda d: frames.framed(d, size=size))
    found = infilling.infilled(docs, percent, suffix_first).withColumn("back", infilling.restored())
    texts = frames.decompressed(found, {"output": "output", "back": "back"}).collect()
    want = [by_hand(key, text, percent, suffix_first) for key, text, *_ in made_up()]
    assert in_order(r[:6] for r in texts) == in_order(want)
    assert in_order((r.doc_id, r.back) for r in texts) == in_order((key, text or "") for key, text, *_ in made_up())


def test_digests(spark, docs, tmp_dir):
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    rows = infilling.infilled_documents(spark, tmp_dir).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(*(made := by_hand(key, text, 100, 50))[:5], sha(made[5]), sha(text or "")) for key, text, *_ in made_up()]
    assert in_order(rows) == in_order(want)


def test_empty_table(spark, docs):
    assert infilling.infilled(docs.filter("false")).collect() == []


def test_long_text_is_cut_in_many_frames(spark):
    text = "".join(f"line {i} é\n" for i in range(60_000))
    row = frames.framed(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.frames) > 10 and row.lines == 60_000 and row.chars == len(text)
    compress, decompress = frames.codec()
    whole = frames.FramedText([f.asDict() for f in row.frames], row.lines, row.chars, compress, decompress)
    part = whole.between(whole.after(41_000), whole.after(41_003))
    assert b"".join(map(decompress, part)).decode() == "".join(f"line {i} é\n" for i in range(41_000, 41_003))
    assert len(whole.opened) == 1
