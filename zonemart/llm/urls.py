"""Allow or block URLs by host rules, and by a learned model where no rule fits."""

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

BITS, GRAMS = 16, (3, 4, 5)

# (host, path, verdict); a rule covers its host with all subdomains, and the paths that start with its path.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), path


def with_rule(urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest rule that fits ``host`` and ``path``, else null."""
    rule = verdict = F.lit(None).cast("string")
    for host, path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return urls.withColumns({"rule": rule, "verdict": verdict})


def train(sample: Sequence[tuple[str, str, str]], passes: int = 30, rate: float = 2.0, seed: int = 7) -> np.ndarray:
    """Logistic regression on the hashed n-grams of host and path; positive weights speak for ``allow``.

    ``sample`` holds (host, path, verdict). With one verdict only, or no rows, the
    weights stay 0 and :func:`judged` allows every URL.
    """
    weights = np.zeros(1 << BITS)
    if len({verdict for *_, verdict in sample}) < 2:
        return weights
    rows = [(*gram_counts(f"{host}\n{path}", BITS, GRAMS, False), verdict == "allow") for host, path, verdict in sample]
    rng = np.random.default_rng(seed)
    for n in range(passes):
        for i in rng.permutation(len(rows)):
            buckets, share, allow = rows[i]
            odds = np.clip(share @ weights[buckets], -30, 30)
            weights[buckets] += rate / (1 + n / 5) * (allow - 1 / (1 + np.exp(-odds))) * share * len(buckets) ** 0.5
    return weights


def judged(urls: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``allow_odds``, the model's log-odds that a URL is allowed; 0 or more means allow."""
    shared = urls.sparkSession.sparkContext.broadcast(weights)
    columns = [c for c in urls.columns if c not in ("allow_odds", "_address")]
    ready = urls.select(*columns, F.concat_ws("\n", "host", "path").alias("_address"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [mean_weights(shared.value, data, offsets, BITS, GRAMS, False) for _, data, offsets in slices(batch.columns[-1])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(odds or [np.zeros(0)]))], [*columns, "allow_odds"])

    return ready.mapInArrow(judge, StructType([*ready.schema.fields[:-1], StructField("allow_odds", DoubleType())]))


def filtered_urls(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, labelled: DataFrame | None = None,
                  sample_rows: int = 5000) -> DataFrame:
    """Add host, path, rule and verdict to ``urls``, which has a ``url`` column.

    ``labelled`` (host, path, verdict) teaches the model; by default it is the
    distinct addresses that the rules decide. At most ``sample_rows`` of them are used,
    picked by a hash. The model decides only where no rule fits.
    """
    host, path = url_parts("url")
    parts = with_rule(urls.withColumns({"host": host, "path": path}), rules)
    labelled = parts.filter("verdict is not null") if labelled is None else labelled
    sample = labelled.select("host", "path", "verdict").dropna().distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "verdict")
    weights = train([tuple(r) for r in sample.limit(sample_rows).collect()])
    learned = F.when(F.col("allow_odds") >= 0, "allow").otherwise("block")
    return judged(parts, weights).withColumn("verdict", F.coalesce("verdict", learned))


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page, with the rule behind it."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return filtered_urls(pages).select("page_id", "host", "path", "rule", "verdict", "allow_odds")
