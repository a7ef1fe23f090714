"""Row numbers stay the same however a table is scanned."""

import pytest
from pyspark.sql import functions as F

from zonemart.llm import repeats, shingles, storage, vector_links

SPLIT = "spark.sql.files.maxPartitionBytes"


@pytest.fixture()
def changing_scans(spark, monkeypatch):
    """Splits every scan in another way after each stored table, as when executors join or leave."""
    before, turns, store = spark.conf.get(SPLIT), iter(range(10_000)), storage.stored

    def restless(df, label):
        found = store(df, label)
        spark.conf.set(SPLIT, str((400, 3_000, 1 << 27)[next(turns) % 3]))
        return found

    for module in (storage, repeats, shingles, vector_links):
        monkeypatch.setattr(module, "stored", restless)
    yield
    spark.conf.set(SPLIT, before)


def test_numbers_do_not_depend_on_splits(spark, tmp_dir):
    spark.range(5000).select("id", F.lit("clash").alias("_row")).repartition(7).write.option("parquet.block.size", 4096).parquet(tmp_dir + "/t a%b")
    table, before, found = spark.read.parquet(tmp_dir + "/t a%b"), spark.conf.get(SPLIT), []
    for size in (1_000, 1 << 27):
        spark.conf.set(SPLIT, str(size))
        found.append({r.id: r["_row"] for r in storage.numbered(table).collect()})
    spark.conf.set(SPLIT, before)
    assert found[0] == found[1] and len(set(found[0].values())) == 5000


def test_operators_give_the_same_results_while_scans_change(spark, tmp_dir, changing_scans):
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(i, f"{' '.join(f'w{i % 40}x{j}' for j in range(30))} {passage if i % 3 else i}", [float(i % 40 == j) for j in range(40)]) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, embedding array<double>").repartition(5).write.parquet(tmp_dir + "/d")
    docs = spark.read.parquet(tmp_dir + "/d")
    alike = {r.doc_id: r.component_id for r in shingles.similar_documents(docs, 90, 3).collect()}
    assert alike == {i: min(j for j in range(i % 40, 300, 40) if (j % 3 > 0) == (i % 3 > 0)) for i in range(300)}
    near = {r.doc_id: (r.component_id, r.n_links) for r in vector_links.near_vectors(docs, key="doc_id").collect()}
    assert near == {i: (i % 40, len(range(i % 40, 300, 40)) - 1) for i in range(300)}
    kept = "".join(r.text for r in repeats.without_repeats(docs).collect())
    assert kept.count("shared30 ") == 1
