"""The invoices as a table that is quick to search by installation as well as by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import scratch_path
from zonemart.operators.layout import clustered
from zonemart.plans.billing.feed import billing_rows, read_lines
from zonemart.sources.sinks import replace_table
from zonemart.sources.versions import read_table


def publish_invoices(invoices: DataFrame, target: str, files: int) -> DataFrame:
    """Replaces the table at ``target`` with ``invoices``, laid out by installation and month, and returns it.

    Both are digits of one length, so their numbers sort as their texts do. Choose ``files`` for some
    hundred megabytes each.
    """
    numbers = {c: F.col(c).try_cast("long") for c in ("INSTALACAO_C", "MES_COMPETENCIA_F")}
    replace_table(clustered(invoices, numbers, files), target)
    return read_table(invoices.sparkSession, target)


def billing_invoices_clustered(spark: SparkSession, root: str, target: str | None = None, files: int = 64) -> DataFrame:
    """Every landed invoice, from a table where a filter on installation or on month reads few row groups."""
    return publish_invoices(billing_rows(read_lines(spark, root)), target or scratch_path(spark, "invoices"), files)
