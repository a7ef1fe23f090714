"""Newest version per key: the compaction step of every change log.

A change log holds many versions of each record. ``latest_per_key`` keeps one row
per key: the greatest version first (NULL versions last), then a tie-break so
that the choice never depends on row order. The default tie-break compares every
remaining column as text, greatest first, NULL last, which makes exact repeats
equivalent and the result deterministic and idempotent.

Plan: ``row_number() == 1`` over a window partitioned by the key. Spark plans this
as a *WindowGroupLimit*: each map task first keeps only its local top row per key,
so a key holding a third of all rows ships one row per map task to the shuffle,
not all of its versions. The final window then sorts only those survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def version_order(df: DataFrame, order_by: Sequence[str | Column], tie_break: Sequence[str] | None = None,
                  keys: Sequence[str] = ()) -> list[Column]:
    """Sort expressions: ``order_by`` descending NULLs last, then the tie-break columns.

    ``tie_break=None`` means every column not already used, in table order,
    compared as text.
    """
    order = [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order_by]
    if tie_break is None:
        used = {c.lower() for c in list(keys) + [c for c in order_by if isinstance(c, str)]}
        tie_break = [c for c in df.columns if c.lower() not in used]
    types = dict(df.dtypes)
    order += [(F.col(c) if types.get(c) == "string" else F.col(c).cast("string")).desc_nulls_last()
              for c in tie_break]
    return order


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                   tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row per ``keys`` in version order; all columns unchanged."""
    if all(isinstance(c, str) for c in order_by):
        # The same window written as one SQL expression: one call to build it,
        # however many tie-break columns there are.
        if tie_break is None:
            used = {c.lower() for c in list(keys) + list(order_by)}
            tie_break = [c for c in df.columns if c.lower() not in used]
        types = dict(df.dtypes)
        order = [f"{_ident(c)} DESC NULLS LAST" for c in order_by]
        order += [(f"{_ident(c)}" if types.get(c) == "string" else f"CAST({_ident(c)} AS STRING)") + " DESC NULLS LAST"
                  for c in tie_break]
        window = f"row_number() OVER (PARTITION BY {', '.join(map(_ident, keys))} ORDER BY {', '.join(order)})"
        ranked = df.select("*", F.expr(window).alias(_RANK))
    else:
        w = Window.partitionBy(*keys).orderBy(*version_order(df, order_by, tie_break, keys))
        ranked = df.withColumn(_RANK, F.row_number().over(w))
    return ranked.where(F.col(_RANK) == 1).drop(_RANK)


def current_state(log: DataFrame, key: str = "id", version: str = "lastmodifieddate",
                  tie_break: Sequence[str] | None = None) -> DataFrame:
    """Current row of each record of a CRM change log.

    The version is compared as text (ISO times sort correctly as text), NULL
    lowest; ties go to the greater ``source_file`` and then the other columns.
    """
    if tie_break is None and "source_file" in log.columns:
        rest = [c for c in log.columns if c not in (key, version, "source_file")]
        tie_break = ["source_file", *rest]
    return latest_per_key(log, [key], [version], tie_break)


def as_of(log: DataFrame, moment: str, key: str = "id", version: str = "lastmodifieddate") -> DataFrame:
    """State of every record at ``moment``: versions after it (as text) or without a version are ignored."""
    visible = log.where(F.col(version).isNotNull() & (F.col(version) <= F.lit(moment)))
    return current_state(visible, key, version)
