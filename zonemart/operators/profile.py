"""Data-profiling operators: null rates, distinct values, averages, counts.

Each profile is one distributed aggregation (partial on the map side, final
after the shuffle); results are small and come back as DataFrames, never as
driver-side loops over data.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_form(df: DataFrame, cols: Sequence[str], name_col: str = "coluna", value_col: str = "valor",
              value: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per (row, column): ``name_col`` is the column name, ``value_col`` its value.

    Values are compared as text. ``value`` may transform each value after the
    unpivot, so it is one expression applied to every column rather than one copy
    per column: long form keeps a profile's generated code small however wide
    the table is.
    """
    text = df.selectExpr(*[f"CAST(`{c}` AS STRING) AS `{c}`" for c in cols])
    long = text.unpivot([], list(cols), name_col, value_col)
    if value is None:
        return long
    return long.select(name_col, value(F.col(value_col)).alias(value_col))


def null_percentages(df: DataFrame, cols: Sequence[str] | None = None, name_col: str = "coluna",
                     value_col: str = "percentual", value: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per column: NULL rows / rows × 100, unrounded; NULL for an empty table.

    Counted in long form: each row contributes one (column, is NULL) pair per
    column, combined map-side, so the shuffle carries one row per column per
    task. ``value`` may transform values first (e.g. treat zero as missing).
    """
    cols = list(cols or df.columns)
    long = long_form(df, cols, "__c", "__v", value)
    counts = long.groupBy("__c").agg(F.count_if(F.col("__v").isNull()).alias("__nulls"),
                                     F.count(F.lit(1)).alias("__rows"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "__name string")
    joined = names.join(F.broadcast(counts), names["__name"] == counts["__c"], "left")
    return joined.select(F.col("__name").alias(name_col),
                         (F.try_divide(F.col("__nulls").cast("double"), F.col("__rows")) * 100).alias(value_col))


def distinct_values(df: DataFrame, cols: Sequence[str] | None = None, name_col: str = "coluna",
                    value_col: str = "valor") -> DataFrame:
    """Distinct values of every column (NULL included) in one long table.

    Columns are cast to text and unpivoted, then one ``distinct`` runs over
    (column, value): a single shuffle for all columns instead of one job each.
    """
    cols = list(cols or df.columns)
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in cols])
    return text.unpivot([], cols, name_col, value_col).distinct()


def approx_distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, rsd: float = 0.01,
                           name_col: str = "coluna", value_col: str = "distintos") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column (values compared as text).

    Runs in long form: one sketch per column, merged map-side, so the work does
    not depend on how many columns the table has.
    """
    cols = list(cols or df.columns)
    long = long_form(df, cols, "__c", "__v")
    est = long.groupBy("__c").agg(F.approx_count_distinct("__v", rsd).cast("double").alias("__n"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "__name string")
    joined = names.join(F.broadcast(est), names["__name"] == est["__c"], "left")
    return joined.select(F.col("__name").alias(name_col), F.coalesce("__n", F.lit(0.0)).alias(value_col))


def group_average(df: DataFrame, by: str | Column, measure: Column, alias: str, as_type: str = "float") -> DataFrame:
    """Mean of a measure per group, ignoring NULLs, narrowed to ``as_type``."""
    return df.groupBy(by).agg(F.avg(measure).cast(as_type).alias(alias))


def row_counts(stages: Sequence[tuple[str, DataFrame]], name_col: str = "etapa", value_col: str = "linhas") -> DataFrame:
    """One row per stage with its row count; the stage counts run in one query."""
    parts = [df.agg(F.lit(name).alias(name_col), F.count(F.lit(1)).alias(value_col)) for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def field_counts(lines: DataFrame, text: str | Column, sep: str = ";") -> Column:
    """Number of fields of a line split on ``sep`` (quotes ignored, empty pieces counted)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.size(F.split(c, _regex_literal(sep), -1))


def _regex_literal(sep: str) -> str:
    return re.escape(sep)
