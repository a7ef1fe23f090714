"""Order rows along a space-filling curve, so that a filter on any of several columns skips most of a table.

Parquet keeps the least and greatest value of each column per row group. In a table sorted by
one column, only filters on that column can use them. On a Z-order curve, rows that lie close in
all chosen columns lie close in the files, and each of the columns skips.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _step(value: Column, bounds: Sequence, place: Sequence[int]) -> Column:
    """Binary search as an expression: ``place[i]`` for a value with ``i`` of the ``bounds`` below it."""
    if not bounds:
        return F.lit(place[0])
    middle = len(bounds) // 2
    return F.when(value <= F.lit(bounds[middle]), _step(value, bounds[:middle], place[: middle + 1])).otherwise(
        _step(value, bounds[middle + 1 :], place[middle + 1 :]))


def curve(df: DataFrame, columns: Mapping[str, Column], bits: int = 6) -> Column:
    """Place of each row on a Z-order curve over ``columns``: numbers, dates or timestamps, by a name of their own.

    Each column is cut at its quantiles into up to ``2 ** bits`` steps with about as many rows, so
    uneven values do no harm. NULLs come last. One pass over ``df`` finds the quantiles.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    found = df.agg(*[F.percentile_approx(c, shares, 10_000).alias(name) for name, c in columns.items()]).first()
    place = F.lit(0).cast("long")
    for nth, (name, value) in enumerate(columns.items()):
        quantiles = found[name] or []
        bounds = sorted(set(quantiles))
        # Steps count repeated quantiles too, so that each bit halves the rows even if values are few or uneven.
        steps = [0, *(bisect_right(quantiles, b) for b in bounds)]
        spread = [sum((step >> b & 1) << (b * len(columns) + nth) for b in range(bits)) for step in steps]
        place = place + _step(value, bounds, spread)
    return place


def clustered(df: DataFrame, columns: Mapping[str, Column], files: int, bits: int = 6) -> DataFrame:
    """The rows of ``df`` in ``files`` partitions along the curve over ``columns``, ready to be written.

    Rows with the same place are told apart by a hash of the whole row, so a value that many
    rows share spreads over several files.
    """
    order = {"__place": curve(df, columns, bits), "__hash": F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])}
    return df.withColumns(order).repartitionByRange(files, *order).sortWithinPartitions(*order).drop(*order)
