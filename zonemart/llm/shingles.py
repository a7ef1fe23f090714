"""Find documents whose word n-grams overlap, and group them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import table_path
from zonemart.llm.components import components
from zonemart.llm.prefix_tree import joined
from zonemart.llm.storage import discard, numbered, stored
from zonemart.llm.texts import LOWER, hash_spans, mix, prefix_hashes, slices, words

# Sets that one task compares with one another at a time. A text is sent once for each block of its cluster.
BLOCK = 1024
# Documents in which common n-grams are looked for, and the size of the table of them.
SAMPLE, TABLE_BITS = 4000, 22


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams.

    Words are runs between ASCII white space, with A-Z lower-cased. A text with fewer
    words than ``length`` has one n-gram of all its words; one without words has none.
    """
    data = LOWER[data]
    start, end = words(data, offsets)
    word = hash_spans(prefix_hashes(data), start, end)
    at = np.searchsorted(start, offsets)
    gram = np.zeros(max(0, len(word) - length + 1), np.uint64)
    for k in range(length):
        gram = mix(gram * np.uint64(0x9E3779B97F4A7C15) + word[k : k + len(gram)])
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= length:
            found = np.sort(gram[a : b - length + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                whole = mix(whole * np.uint64(0xD6E8FEB86659FD93) + word[k])
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def size_classes(size: int, percent: int) -> list[int]:
    """Upper bounds of the size classes in which a set can meet a similar one.

    Two similar sets share the class of the larger. Classes grow by half, so a set is in
    one or two.
    """
    top = 1
    while top < size:
        top = max(top + 1, top * 3 // 2)
    classes = [top]
    while 100 * size >= percent * (top + 1):
        top = max(top + 1, top * 3 // 2)
        classes.append(top)
    return classes


def segments(found: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of which two similar sets always share one.

    The range of hashes is cut into segments, and a key is the hash of a whole segment.
    Similar sets of at most ``top`` elements differ in at most (100 - percent) /
    (100 + percent) * 2 * top elements, and so in no more segments than that. Of ``spare`` + 1
    more segments than that, at least ``spare`` + 1 are the same in both. Each set then leaves
    out its ``spare`` worst segments, in an order that is the same for all sets: the best of
    the shared ones always stays. Worst are those with the fewest n-grams that are not
    ``common``, since boilerplate alone would connect unrelated texts.
    """
    keys, sums, rare = [], np.zeros(len(found) + 1, np.uint64), np.zeros(len(found) + 1, np.int64)
    np.cumsum(mix(found), out=sums[1:])
    np.cumsum(~common[(found & np.uint64(len(common) - 1)).astype(np.int64)], out=rare[1:])
    for top in size_classes(len(found), percent):
        differences = 2 * top * (100 - percent) // (100 + percent)
        if not differences:
            continue
        spare = max(2, differences // 2)
        n = differences + 1 + spare
        cuts = np.searchsorted(found, np.arange(1, n, dtype=np.uint64) * np.uint64(2**64 // n))
        cuts = np.concatenate([[0], cuts, [len(found)]])
        key = mix(sums[cuts[1:]] - sums[cuts[:-1]] + np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(top << 20))
        keys.append(key[np.lexsort((key, rare[cuts[1:]] - rare[cuts[:-1]]))[spare:]])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def common_grams(rows: DataFrame, length: int) -> np.ndarray:
    """A table of hashed n-grams that is true for those frequent in a sample of the texts.

    It only steers which keys a set gives. Any table leads to the same groups; a good one
    keeps clusters small.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64((1 << TABLE_BITS) - 1)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                found = np.concatenate([np.unique(x & mask) for x in shingle_sets(data, offsets, length)])
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32))], ["gram"])

    sample = rows.select("text").sample(min(1.0, SAMPLE / max(1, rows.count())), seed=1)
    frequent = sample.mapInArrow(grams, "gram int").groupBy("gram").count().filter("count >= 4").select("gram")
    table = np.zeros(1 << TABLE_BITS, bool)
    table[frequent.toArrow()["gram"].to_numpy()] = True
    return table


def _first_of_each(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key and row; return the order and, for each entry, the first row with its key."""
    order = np.lexsort((rows, keys))
    keys, rows = keys[order], rows[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    return order, rows[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(keys) else rows


def set_table(rows: DataFrame, length: int, percent: int) -> DataFrame:
    """One row for each document: _row, n_shingles, a 128-bit name of its set, keys and near.

    Segment keys that several documents of a batch share stay with the first of them; the
    others list it in ``near`` instead. So even a key that most documents have is sent on
    once for each batch.
    """
    common = rows.sparkSession.sparkContext.broadcast(common_grams(rows, length))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, size, a, b, keys = batch.column(0).to_numpy(), [], [], [], [np.zeros(0, np.uint64)]
            for _, data, offsets in slices(batch.column(1)):
                for found in shingle_sets(data, offsets, length):
                    size.append(len(found))
                    a.append(mix(found).sum(dtype=np.uint64))
                    b.append(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                    keys.append(segments(found, percent, common.value))
            owner, key = np.repeat(np.arange(len(row)), [len(k) for k in keys[1:]]), np.concatenate(keys)
            order, first = _first_of_each(key, owner)
            mine = first == owner[order]
            near = np.unique(owner[order][~mine] * len(row) + first[~mine])
            kept = order[mine][np.argsort(owner[order][mine], kind="stable")]

            def lists(of: np.ndarray, values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(row) + 1)).astype(np.int32)), pa.array(values))

            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(np.array(a, np.uint64).view(np.int64)),
                 pa.array(np.array(b, np.uint64).view(np.int64)), lists(owner[kept], key[kept].view(np.int64)),
                 lists(near // max(1, len(row)), row[near % max(1, len(row))])],
                ["_row", "n_shingles", "name_a", "name_b", "keys", "near"])

    return rows.select("_row", "text").mapInArrow(
        describe, "_row long, n_shingles long, name_a long, name_b long, keys array<long>, near array<long>")


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the rows of each key with its first row; entries come sorted by key."""
    last, centre = None, 0
    for batch in batches:
        key, row = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(key):
            continue
        new = np.concatenate([[key[0] != last], key[1:] != key[:-1]])
        run = np.cumsum(new)
        first = np.concatenate([[centre], row[new]])[run]
        last, centre = key[-1], first[-1]
        links = np.unique(np.stack([row[~new], first[~new]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def _linked_sets(length: int, percent: int):
    """Task that joins one block of sets with another, or with itself."""

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = np.array(table["node"].to_numpy())
        texts, second = table["text"].combine_chunks(), table["second"].to_numpy(zero_copy_only=False)
        sets = [x.copy() for _, data, offsets in slices(texts) for x in shingle_sets(data, offsets, length)]
        left = [i for i in range(len(sets)) if not second[i]]
        right = [i for i in range(len(sets)) if second[i]]
        same = key[1].as_py() == key[2].as_py()
        pairs = []
        if left and (same or right):
            pairs = joined([sets[i] for i in left], None if same else [sets[i] for i in right], percent)
        other = left if same else right
        return pa.table({"a": pa.array([rows[left[i]] for i, _ in pairs], pa.int64()), "b": pa.array([rows[other[j]] for _, j in pairs], pa.int64())})

    return join


def grouped(rows: DataFrame, percent: int, length: int) -> DataFrame:
    """Group rows (_row, a unique number, and text) with similar sets of word n-grams.

    Returns _row, n_shingles and _group, which rows that links connect have in common.

    Sets that share a segment key form clusters, and only clusters have their texts read
    again; equal sets are reduced to one. In a cluster every set is compared with every
    other by a prefix tree; large clusters are cut into blocks, and each pair of blocks is a
    task of its own, so no task holds a whole cluster. A task returns no more links than it
    takes to connect its sets.
    """
    names = ["name_a", "name_b", "n_shingles"]
    described = stored(set_table(rows, length, percent), "described")
    keyed = described.select(F.explode("keys").alias("key"), "_row").repartition("key").sortWithinPartitions("key", "_row")
    near = described.select(F.col("_row").alias("a"), F.explode("near").alias("b"))
    linked = components(keyed.mapInArrow(_stars, "a long, b long").union(near))
    sets = stored(described.select("_row", *names), "sets")
    discard(described)  # its keys take as much room as the texts

    distinct = stored(sets.filter("n_shingles > 0").groupBy(*names).agg(F.min("_row").alias("node")), "distinct")
    clusters = stored(linked.join(distinct, "node", "left_semi"), "clusters")
    sizes = stored(clusters.groupBy("component").agg(F.count("*").alias("size")).filter("size > 1")
                   .select("component", F.ceil(F.col("size") / BLOCK).cast("int").alias("n")), "sizes")
    members = stored(clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("n")).cast("int")), "members")
    texts = stored(rows.select(F.col("_row").alias("node"), "text").hint("merge").join(members, "node"), "texts")
    pair = F.explode(F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j"))))
    compared = (
        texts.withColumn("pair", pair).select("component", "pair.i", "pair.j", "node", "text", (F.col("block") > F.col("pair.i")).alias("second"))
        .groupBy("component", "i", "j").applyInArrow(_linked_sets(length, percent), "a long, b long")
    )
    groups = components(compared)
    named = stored(distinct.join(groups.withColumnRenamed("component", "_group"), "node", "left").select(*names, F.coalesce("_group", "node").alias("_group")), "named")
    result = stored(sets.select("_row", *names).join(named, names, "left")
                    .select("_row", "n_shingles", F.coalesce("_group", "_row").alias("_group")), "grouped")
    discard(sets, linked, distinct, clusters, sizes, members, texts, groups, named)
    return result


def similar_documents(docs: DataFrame, percent: int = 80, length: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    Returns one row for each row of ``docs``: ``key``, n_shingles and component_id, the smallest
    ``key`` that links reach. Documents without words (null, empty or blank) link with
    nothing. ``docs`` must be read from a table.
    """
    rows = numbered(docs.select(key, F.col(text).alias("text")))
    groups = stored(rows.select("_row", key).join(grouped(rows, percent, length), "_row"), "keyed")
    smallest = stored(groups.groupBy("_group").agg(F.min(key).alias("component_id")), "smallest")
    return groups.join(smallest, "_group").select(key, "n_shingles", "component_id")


def one_of_each(docs: DataFrame, percent: int = 80, length: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of similar documents: the one with the smallest ``key``."""
    rows = numbered(docs)
    groups = stored(rows.select("_row", key).join(grouped(rows.select("_row", F.col(text).alias("text")), percent, length), "_row"), "keyed")
    kept = stored(groups.groupBy("_group").agg(F.min(F.struct(key, "_row")).alias("first")).select("first._row"), "kept")
    # The others are few, so that texts often need no shuffle.
    others = stored(groups.join(kept, "_row", "left_anti").select("_row"), "others")
    return rows.join(others, "_row", "left_anti").drop("_row")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group the documents that share nine tenths of their three-word sequences."""
    return similar_documents(spark.read.parquet(table_path(root, "documents")), percent=90, length=3)
