"""Column types inferred from text, as evidence that adds up over files.

One pass notes for each column which types all of its values fit. These notes merge by AND, so
they can be kept for each landed file: a new file is read alone, and a type still holds for
every value ever landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# From narrow to wide; what fits none stays text.
TYPES = ("boolean", "bigint", "double", "date", "timestamp_ntz")


def _fits(value: Column, kind: str) -> Column:
    """Whether a value reads as ``kind`` and would read back alike. Codes such as 00123 are text, not numbers."""
    reads = value.try_cast(kind).isNotNull()
    if kind == "boolean":
        return F.lower(value).isin("true", "false")
    if kind == "bigint":
        return reads & value.rlike("^-?(0|[1-9][0-9]*)$")
    if kind == "double":
        return reads & value.rlike("^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$")
    return reads & value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$" if kind == "date" else "^[0-9]{4}-[0-9]{2}-[0-9]{2}")


def type_evidence(text: DataFrame) -> DataFrame:
    """For each column of an all-text table: ``coluna``, ``valores`` (not null) and whether all of them fit each type."""
    cells = text.select(F.explode(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"`{c}`").alias("v")) for c in text.columns])).alias("cell"))
    value = F.col("cell.v")
    return cells.groupBy(F.col("cell.coluna").alias("coluna")).agg(
        F.count(value).alias("valores"), *[F.coalesce(F.bool_and(F.when(value.isNotNull(), F.coalesce(_fits(value, t), F.lit(False)))), F.lit(True)).alias(t) for t in TYPES])


def merge_evidence(*evidence: DataFrame) -> DataFrame:
    """Evidence of several tables as that of their union; a column that one lacks counts as empty there."""
    every = evidence[0]
    for more in evidence[1:]:
        every = every.unionByName(more)
    return every.groupBy("coluna").agg(F.sum("valores").alias("valores"), *[F.bool_and(t).alias(t) for t in TYPES])


def narrowest_types(evidence: DataFrame) -> dict[str, str]:
    """The first type that every value of a column fits; text where none does or nothing is known."""
    return {r.coluna: next((t for t in TYPES if r.valores and r[t]), "string") for r in evidence.collect()}


def typed(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """An all-text table with the given column types; columns without one stay text."""
    return text.select(*[F.col(f"`{c}`").try_cast(types.get(c, "string")).alias(c) for c in text.columns])
