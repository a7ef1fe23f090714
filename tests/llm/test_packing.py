import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from zonemart.llm.packing import best_fit_plan, packed, tokenised, word_bpe_path

# Made-up texts: empty, null, repeated, odd white space, marks and one that needs several pieces.
TEXTS = ["", None, "Hello hello", "Hello hello", "a|b | c\x1cd e", "don't 't <|endoftext|>x ΑΣ Σ é", "word 12 " * 3000, "x" * 5000]


def test_pieces_hold_the_ids_of_the_whole_text_and_fill_sequences(spark):
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, offset string")
    rows = packed(tokenised(docs)).toPandas()
    whole = Tokenizer.from_file(word_bpe_path())
    want = sorted(np.array([*whole.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for t in TEXTS)
    assert (rows.ids_crc32 == [zlib.crc32(i) for i in rows.ids]).all()
    pieces = [ids[a : a + 4 * 2048] for ids in want for a in range(0, len(ids), 4 * 2048)]
    assert sorted(rows.ids) == sorted(pieces)
    placed = rows.sort_values(["sequence_id", "offset"])
    filled = placed.groupby("sequence_id").length.cumsum()
    assert (filled - placed.length == placed.offset).all() and filled.max() <= 2048


def test_plan_places_every_piece_once_and_packs_tightly():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.geometric(0.02, 5000), 100)
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    placed = {n: 0 for n in counts}
    used = {}
    for length, first, last, each, sequence, offset in best_fit_plan(counts, 100):
        assert first == placed[length]
        placed[length] = last
        for nth in range(last - first):
            cells = used.setdefault(sequence + nth // each, np.zeros(100, int))
            at = offset + nth % each * length
            cells[at : at + length] += 1
    assert placed == counts
    assert all(c.max() == 1 for c in used.values())
    assert len(used) <= 1.02 * lengths.sum() / 100 + 1


def test_no_documents(spark):
    assert packed(tokenised(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
    assert os.path.exists(word_bpe_path())
