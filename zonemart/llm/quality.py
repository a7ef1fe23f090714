"""A text-quality classifier on averaged subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from zonemart.context import table_path
from zonemart.llm.grams import gram_counts, mean_weights
from zonemart.llm.texts import slices

BITS, GRAMS = 18, (3, 5)
ACCEPT = 0.7


def held_out(key: str) -> Column:
    """Rows that no model may learn from: a quarter, picked by a hash of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000, max_chars: int = 30_000,
                    key: str = "doc_id") -> list[tuple[str, int]]:
    """Whole texts and labels to learn from: at most ``rows_per_label`` of each label.

    ``labels`` has ``key`` and ``quality``; rows with a null are left out. The sample is
    picked by a hash of the id, and texts over ``max_chars`` characters serve only for
    scoring, so its size has a bound whatever the tables hold.
    """
    picked = [
        labels.filter(F.col("quality") == label).select(key, F.col("quality").cast("int").alias("_label")).dropna().distinct()
        .orderBy(F.xxhash64(key), key).limit(rows_per_label)
        for label in (0, 1)
    ]
    texts = docs.select(key, "text").filter(F.length("text").between(1, max_chars))
    rows = texts.join(F.broadcast(picked[0].union(picked[1])), key).select("text", "_label")
    return sorted((r.text, r["_label"]) for r in rows.dropDuplicates().collect())


def train(sample: Sequence[tuple[str, int]], width: int = 8, passes: int = 6, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Learn a vector for each hashed word and n-gram, and a softmax over their mean.

    Plain stochastic gradient descent, one text at a time. As the output is linear in
    the mean vector, the model folds into one weight for each bucket: the difference of
    the two classes' scores. Without texts of both labels there is nothing to tell apart:
    the weights are then all the same, and every text gets the one label seen, or 1.
    """
    seen = {label for _, label in sample}
    if len(seen) < 2:
        return np.full(1 << BITS, -8.0 if seen == {0} else 8.0, np.float32)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (1 << BITS, width)).astype(np.float32)
    classes = np.zeros((2, width), np.float32)
    grams = [(*gram_counts(text, BITS, GRAMS, True), label) for text, label in sample]
    steps, done = passes * len(grams), 0
    for _ in range(passes):
        for i in rng.permutation(len(grams)):
            buckets, share, label = grams[i]
            step = rate * (1 - done / steps)
            done += 1
            mean = share.astype(np.float32) @ vectors[buckets]
            odds = np.exp(classes @ mean - np.max(classes @ mean))
            error = odds / odds.sum()
            error[label] -= 1
            pull = error @ classes
            classes -= step * np.outer(error, mean)
            vectors[buckets] -= step * pull
    return (vectors @ (classes[1] - classes[0])).astype(np.float32)


def scored(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, to every row; a null text scores as an empty one.

    An empty text has no grams, so its score is 0.5 whatever the model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    columns = [c for c in docs.columns if c != "score"]
    at = columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [mean_weights(shared.value, data, offsets, BITS, GRAMS, True) for _, data, offsets in slices(batch.column(at))]
            odds = np.clip(np.concatenate(means or [np.zeros(0)]), -30, 30)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))], [*columns, "score"])

    kept = docs.select(*columns)
    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> np.ndarray:
    """Train on the labelled rows that are not held out."""
    return train(training_sample(docs, labels.filter(~held_out(key)), key=key))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document, with the rows that the model never saw marked."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    weights = quality_model(docs, spark.read.parquet(table_path(root, "labels")))
    return scored(docs, weights).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
