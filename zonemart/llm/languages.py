"""Tell the language of a text with a Kneser-Ney character model for each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from zonemart.context import table_path
from zonemart.llm.quality import held_out
from zonemart.llm.texts import slices

# Characters in an n-gram, and bits that each takes: an n-gram's hash has 24 bits, so a
# language has at most 2**24 of them, however much text is counted.
ORDER, BITS = 4, 6
UNKNOWN = "und"
# Code points from here on hold no letters.
LAST_LETTER = 0x33480


@lru_cache
def letter_classes() -> np.ndarray:
    """Class of each code point: 0 for no letter, 1 to 26 for a to z, else 27 to 63 by code point.

    Case is ignored. Neighbouring letters of an alphabet get different classes.
    """
    classes = np.zeros(LAST_LETTER + 1, np.uint8)
    for code in range(LAST_LETTER):
        if (letter := chr(code)).isalpha():
            small = ord(letter.lower()[0])
            classes[code] = small - 96 if 97 <= small <= 122 else 27 + small % 37
    return classes


def hashed_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n-gram that ends at each letter or word end, and where each text's begin.

    Whatever stands between words counts as one space, and spaces stand before a text.
    """
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    classes = letter_classes()[np.minimum(codes, LAST_LETTER)]
    before = np.concatenate([[0], classes[:-1]])[: len(classes)]
    before[chars[:-1][chars[:-1] < len(before)]] = 0
    keep = (classes != 0) | (before != 0)
    start = np.concatenate([[0], np.cumsum(keep)])[chars]
    last = classes[keep].astype(np.int32)
    grams = last.copy()
    for back in range(1, ORDER):
        earlier = np.concatenate([np.zeros(back, np.int32), last])[: len(last)]
        for i in range(back):  # the first letters of a text have nothing of it before them
            first = start[:-1] + i
            earlier[first[first < start[1:]]] = 0
        grams |= earlier << (BITS * back)
    return grams, start


def gram_counts(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """How often each n-gram occurs in all texts of each language: (lang, gram, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            of = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            for first, data, offsets in slices(batch.column(1), 1 << 21):
                grams, start = hashed_grams(data, offsets)
                keys = np.repeat(of[first : first + len(start) - 1], np.diff(start)) << (BITS * ORDER) | grams
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(keys >> (BITS * ORDER))), pa.array(keys & ((1 << BITS * ORDER) - 1), pa.int32()), pa.array(n)],
                    ["lang", "gram", "n"])

    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    return known.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language, as sorted arrays of hashes for each n-gram length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        levels = [(grams[order], counts[order])]
        for length in range(ORDER - 1, 0, -1):
            # Shorter n-grams count once for each different character before them.
            levels.append(np.unique(levels[-1][0] & ((1 << BITS * length) - 1), return_counts=True))
        self.grams, self.logs, self.contexts, self.backs = [], [], [], []
        for length, (keys, n) in enumerate(reversed(levels), 1):
            once, twice = np.count_nonzero(n == 1), np.count_nonzero(n == 2)
            discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
            contexts, first, kinds = np.unique(keys >> BITS, return_index=True, return_counts=True)
            total = np.add.reduceat(n, first)
            back = discount * kinds / total
            shorter = self.log_probability(keys, length - 1)
            chance = (n - discount) / np.repeat(total, kinds) + np.repeat(back, kinds) * np.exp(shorter)
            self.grams.append(keys)
            self.logs.append(np.log(chance))
            self.contexts.append(contexts)
            self.backs.append(np.log(back))

    def log_probability(self, grams: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Natural log of the chance of each n-gram's last character after those before it."""
        out = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        for level in range(length - 1, -1, -1):
            keys = grams[open_] & ((1 << BITS * (level + 1)) - 1)
            at = np.minimum(np.searchsorted(self.grams[level], keys), len(self.grams[level]) - 1)
            known = self.grams[level][at] == keys
            out[open_[known]] += self.logs[level][at[known]]
            open_, keys = open_[~known], keys[~known] >> BITS
            at = np.minimum(np.searchsorted(self.contexts[level], keys), len(self.contexts[level]) - 1)
            out[open_] += np.where(self.contexts[level][at] == keys, self.backs[level][at], 0)
        out[open_] -= BITS * np.log(2)
        return out


@dataclass
class LanguageModels:
    """A model for each language, and a line that turns the lead of the best into a probability."""

    names: list[str]
    models: list[CharacterModel]
    slope: float = 1.0
    shift: float = 0.0

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language of each text, -1 for texts without letters, and its lead.

        The language with the lowest cross-entropy for each character wins, the first of equal
        ones. Its lead over the next grows with the root of the length; it is infinite with one language.
        """
        grams, start = hashed_grams(data, offsets)
        different, place = np.unique(grams, return_inverse=True)
        length = np.diff(start)
        entropy = np.empty((len(self.models), len(length)))
        for of, model in zip(entropy, self.models):
            summed = np.concatenate([[0.0], np.cumsum(model.log_probability(different)[place])])
            of[:] = -np.diff(summed[start]) / np.maximum(length, 1)
        ranked = np.sort(entropy, axis=0)
        lead = (ranked[1] - ranked[0]) * np.sqrt(length) if len(ranked) > 1 else np.full(len(length), np.inf)
        return np.where(length > 0, entropy.argmin(0), -1), lead

    def score(self, lead: np.ndarray) -> np.ndarray:
        """Probability that a language with this lead is the right one."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.minimum(lead, 1e6) + self.shift, -30, 30)))


def calibrate(models: LanguageModels, texts: list[str], langs: list[str]) -> None:
    """Fit the line from lead to probability by logistic regression on texts of known language.

    Slope and shift are drawn weakly towards 1 and 0, so they stay finite where every guess is right.
    """
    if len(models.names) < 2 or not texts:
        return
    raw = [t.encode() for t in texts]
    guess, lead = models.judge(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    inputs = np.stack([lead, np.ones(len(lead))])[:, guess >= 0]
    right = np.array([models.names[g] == name for g, name in zip(guess, langs) if g >= 0], float)
    line, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(line @ inputs, -30, 30)))
        slope = inputs @ (right - chance) - 0.1 * (line - prior)
        line = line + np.linalg.solve((inputs * chance * (1 - chance)) @ inputs.T + 0.1 * np.eye(2), slope)
    models.slope, models.shift = max(0.0, float(line[0])), float(line[1])


def language_models(docs: DataFrame, calibration_texts: int = 2000, lang: str = "lang", text: str = "text") -> LanguageModels:
    """Learn from every text whose language is known; rows with a null text or language are left out.

    Scores are calibrated on pieces of 10 to 100 characters, out of at most ``calibration_texts`` of them.
    """
    counts = gram_counts(docs, lang, text).toArrow().sort_by("lang").to_pandas()
    models = LanguageModels([], [])
    for name, rows in counts.groupby("lang", sort=True):
        models.names.append(name)
        models.models.append(CharacterModel(rows["gram"].to_numpy(), rows["n"].to_numpy()))
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    draw = F.xxhash64("text")
    place, length = F.pmod(draw, F.greatest(F.length("text") - 100, F.lit(1))) + 1, F.pmod(F.shiftright(draw, 20), F.lit(91)) + 10
    pieces = known.select("lang", draw.alias("draw"), F.substring("text", place.cast("int"), length.cast("int")).alias("piece"))
    # One piece for each value of the hash, so that only these ever leave a task.
    drawn = pieces.groupBy(F.pmod("draw", F.lit(calibration_texts))).agg(F.min(F.struct("draw", "lang", "piece")).alias("one"))
    rows = sorted(drawn.select("one.*").collect())
    calibrate(models, [r.piece for r in rows], [r.lang for r in rows])
    return models


def with_language(docs: DataFrame, models: LanguageModels, reject_below: float = 0.0, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the probability that it is right, to every row.

    Texts that are null or have no letter get 'und' with a score of 0; so do all texts where no
    language was learned. A text whose score is under ``reject_below`` also gets 'und', but keeps
    its score. Columns of ``docs`` with the names of the new ones are replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    columns = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    at = columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.names, UNKNOWN], object)
        for batch in batches:
            found, scores = [np.zeros(0, int)], [np.zeros(0)]
            for _, data, offsets in slices(batch.column(at)) if known.names else ():
                language, lead = known.judge(data, offsets)
                score = np.where(language < 0, 0, known.score(lead))
                found.append(np.where(score < reject_below, -1, language))
                scores.append(score)
            if not known.names:
                found, scores = [np.full(len(batch), -1)], [np.zeros(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[np.concatenate(found)], pa.string()), pa.array(np.concatenate(scores))], [*columns, "lang_pred", "lang_score"])

    kept = docs.select(*columns)
    new = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    return kept.mapInArrow(judge, StructType([*kept.schema.fields, *new]))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    models = language_models(docs.filter(~held_out("doc_id")))
    return with_language(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
