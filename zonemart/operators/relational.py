"""Projection, filter, join and union building blocks over DataFrames.

These are the shapes that every mart is assembled from: a spec of
``(output, expression)`` pairs becomes one ``select`` (one Project node, however
many renames), lookups are left joins to narrowed dimensions, and unlike sources
are conformed to one shape before a by-name union.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Spec = Sequence[tuple[str, Column | str]]


def project(df: DataFrame, spec: Spec) -> DataFrame:
    """One ``select`` of ``output ← expression`` pairs, in spec order."""
    cols = [(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in spec]
    return df.select(*cols)


def with_suffix(df: DataFrame, suffix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Adds an entity suffix to every column name so both sides of a join stay apart."""
    keep = set(keep)
    return df.select(*[F.col(c).alias(c if c in keep else f"{c}{suffix}") for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames listed columns and keeps the rest; a source that is absent is ignored."""
    present = {c.lower(): c for c in df.columns}
    actual = {present[k.lower()]: v for k, v in mapping.items() if k.lower() in present}
    return df.withColumnsRenamed(actual) if actual else df


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Select, rename and cast at once: ``(source, source_type, target, target_type)``.

    Unmapped columns are dropped; a source that is absent gives a NULL column;
    casts are lenient (bad values become NULL).
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for src, _src_type, dst, dst_type in mapping:
        if src.lower() in present:
            c = F.col(f"`{present[src.lower()]}`")
            cols.append((c if dst_type == "string" and _src_type == "string" else c.try_cast(dst_type)).alias(dst))
        else:
            cols.append(F.lit(None).cast(dst_type).alias(dst))
    return df.select(*cols)


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Adds literal columns (a source tag, placeholders)."""
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()})


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.drop(*names)


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def filter_not_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Excludes ``value``; NULLs are excluded with it, as with SQL ``<>``."""
    return df.where(F.col(col) != F.lit(value))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def spread_nulls(df: DataFrame, key: str, by: str) -> Column:
    """Join key equal to ``key``, but with a value of its own, made from ``by``, for rows without one.

    NULL keys match nothing in a left join, yet a shuffle would send them all to one
    task. Only text keys are spread; others are returned as they are.
    """
    if dict(df.dtypes)[key] != "string":
        return df[key]
    return F.coalesce(df[key], F.concat(F.lit("\0"), F.xxhash64(df[by]).cast("string")))


def hot_keys(df: DataFrame, column: str, lookup: DataFrame, share: float = 0.01) -> list[str]:
    """Values that more than ``share`` of the rows have in ``column``, to be split by :func:`split_join`.

    They come from a frequent-items sketch: one pass over the column, at most ``1 / share`` values
    from each task, and maybe a few values that are less frequent. A ``lookup`` that Spark expects to
    broadcast needs no split, so nothing is read then.
    """
    spark = df.sparkSession
    expected = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(expected)) <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold():
        return []
    found = df.select(F.col(column).alias("key")).dropna().freqItems(["key"], share).first()[0]
    return sorted(found or [])


def split_join(df: DataFrame, lookup: DataFrame, key: Column, lookup_key: str, by: str, hot: Sequence[str] = (),
               how: str = "left") -> DataFrame:
    """Left or inner join to ``lookup`` that spreads the rows of ``hot`` keys over all tasks.

    Rows with a hot key are dealt by a hash of column ``by``, and only the lookup rows of
    these keys are copied to every task; all other rows are joined as usual. Spark's own
    skew handling needs a fresh shuffle on both sides, which a table that comes straight from
    compaction doesn't get.
    """
    if not hot:
        return df.join(lookup, key == lookup[lookup_key], how)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("__turn", F.when(key.isin(list(hot)), F.pmod(F.xxhash64(by), F.lit(n))).otherwise(0).cast("int"))
    turns = F.when(F.col(lookup_key).isin(list(hot)), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    copied = lookup.withColumn("__copy", F.explode(turns))
    return dealt.join(copied, (key == copied[lookup_key]) & (dealt["__turn"] == copied["__copy"]), how).drop("__turn", "__copy")


def lookup_join(df: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, Spec]],
                hot: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Chain of left joins to narrowed dimensions: ``(dim, fk, pk, columns)``.

    Each dimension is cut to its key and the wanted columns (dimensions are one
    row per key), so the left side keeps its row count. No join hint is given:
    Spark broadcasts a side only when its size is known to be under
    ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks with the real size at
    run time) and otherwise shuffles. Rows without a key are then spread by the
    first column, which should be the record's id, and so are those with a key
    that ``hot`` lists for their foreign key.
    """
    out = df
    for i, (dim, fk, pk, columns) in enumerate(lookups):
        key = f"__lk{i}"
        narrow = dim.select(F.col(pk).alias(key), *[(F.col(e) if isinstance(e, str) else e).alias(n)
                                                     for n, e in columns])
        first = out.columns[0]
        out = split_join(out, narrow, spread_nulls(out, fk, first), key, first, (hot or {}).get(fk, ())).drop(key)
    return out


def parent_join(df: DataFrame, id_col: str, parent_col: str, columns: Spec) -> DataFrame:
    """Left self-join to the direct parent (not recursive)."""
    key = "__parent_key"
    parent = df.select(F.col(id_col).alias(key), *[(F.col(e) if isinstance(e, str) else e).alias(n)
                                                   for n, e in columns])
    return df.join(parent, spread_nulls(df, parent_col, id_col) == parent[key], "left").drop(key)


def role_join(df: DataFrame, dim: DataFrame, pk: str, value: str, roles: Mapping[str, str]) -> DataFrame:
    """Joins one dimension once per role: ``roles`` maps foreign key → output name."""
    return lookup_join(df, [(dim, fk, pk, [(name, value)]) for fk, name in roles.items()])


def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def full_outer_join(parent: DataFrame, child: DataFrame, on) -> DataFrame:
    return parent.join(child, on, "full")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """N-way union by column name, keeping duplicates; missing columns become NULL."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def conform_union(sources: Sequence[tuple[DataFrame, Spec]], columns: Sequence[str], fill: str = "N/A") -> DataFrame:
    """Maps unlike sources to one shape and unions them.

    Each source gives a spec for the columns it has; the others are padded with
    ``fill``. The output has exactly ``columns``, in that order.
    """
    shaped = []
    for df, spec in sources:
        given = dict(spec)
        cols = [((F.col(given[c]) if isinstance(given[c], str) else given[c]) if c in given else F.lit(fill)).alias(c)
                for c in columns]
        shaped.append(df.select(*cols))
    return union_all(shaped)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (a top-n: each task keeps only its own n)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def add_stamp(df: DataFrame, name: str, run_ts, as_text: bool = False) -> DataFrame:
    """Adds the run's processing stamp (UTC-3, whole seconds), as ``timestamp_ntz`` or as text."""
    from zonemart.context import stamp_col, stamp_text

    return df.withColumn(name, F.lit(stamp_text(run_ts)) if as_text else stamp_col(run_ts))
