"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart.context import table_path
from zonemart.llm.storage import stored

# Whatever is between spaces, tabs, line ends, vertical tabs and form feeds; other kinds of space do not part words.
WORD = r"\S+"


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Tokens that each source should give to the mix.

    ``sizes`` has (source, size), one row per source. Sources in code-point order,
    null last, take ``weights`` in turn and share the total size by weight. No target
    exceeds ``max_repeats`` times its source; what is cut off goes to the others by
    weight. The level that balances this is found by filling sources in the order in
    which they reach their limit. Only one row per source passes through the windows.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", pick).withColumn("limit", F.col("size") * F.lit(float(max_repeats)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("size").over(everything) - before) / rest
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (
        limited.withColumn("level", level)
        .withColumn("common", F.max(free).over(everything))
        .select("source", F.col("size").alias("source_size"),
                F.least("limit", F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def _draw(seed: Column | int, key: str) -> Column:
    """A number from 0 to 1 for each row, the same in every run."""
    return F.pmod(F.xxhash64(seed if isinstance(seed, Column) else F.lit(seed), F.col(key)), F.lit(1 << 52)) / float(1 << 52)


def mix_sources(docs: DataFrame, size: str, weights: Sequence[float], max_repeats: float = 3.0, seed: int = 17,
                key: str = "doc_id", tries: int = 64) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``docs``.

    ``size`` names the column with each document's tokens. A source's rate is its
    target over its size; a document gets floor(rate) copies, and one more with the
    fraction as its probability, drawn from a hash of a seed and ``key`` so that
    reruns agree. Long documents make single draws miss the target, so each source takes the
    one of ``tries`` seeds, from ``seed`` on, whose total comes nearest; all are summed in one pass.

    ``docs`` is read three times: for the sizes of sources, for the draws and for the result.
    Where sizes are costly to find, pass a table that has them already.

    Sources of size 0 have rate 0. Null sources form one source; rows that repeat are drawn
    alike. Columns of ``docs`` with the names of the three added are replaced, all others stay.
    """
    totals = docs.groupBy("source").agg(F.sum(size).alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(totals, weights, max_repeats).withColumn("__rate", rate).withColumnRenamed("source", "__of"), "targets")
    part = F.col("__rate") - F.floor("__rate")
    same = F.col("source").eqNullSafe(F.col("__of"))
    extra = [F.sum(F.when(_draw(seed + i, key) < part, F.col(size)).otherwise(0)).alias(f"extra{i}") for i in range(tries)]
    sums = docs.select("source", key, size).join(targets, same).groupBy("__of").agg(*extra)
    missing = F.col("target") - F.floor("__rate") * F.col("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"extra{i}") - missing).alias("off"), F.lit(seed + i).alias("seed")) for i in range(tries)]))
    chosen = stored(sums.withColumnRenamed("__of", "__from").join(targets, F.col("__from").eqNullSafe(F.col("__of")))
                    .select("__of", "source_size", "target", "__rate", nearest["seed"].alias("__seed")), "seeds")
    copies = F.floor("__rate") + (_draw(F.col("__seed"), key) < part).cast("long")
    return (docs.drop("source_size", "target", "copies").join(chosen, same, "left")
            .withColumn("copies", copies.cast("long")).drop("__of", "__rate", "__seed"))


def repeated(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes; rows with no copies go."""
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return mixed.filter("copies > 0").withColumn("_copy", copy).drop("_copy")


def word_count(text: str = "text"):
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters a 5 : 2 : 1 mix of the sources, and the words it then gives.

    Counting words costs far more than the mix, so texts are read once and their counts stored.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "source", word_count().alias("size"))
    return mix_sources(stored(docs, "sizes"), "size", weights=(5, 2, 1)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
