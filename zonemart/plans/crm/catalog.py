"""Publishing raw CRM logs as catalog tables for ad-hoc SQL.

The catalog tables are plain Parquet tables registered in the session catalog.
The account log is partitioned by its creation date (derived, so a malformed
``createddate`` gives a NULL partition instead of a folder per odd string).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import checkpoint_root, resolve_run_ts
from zonemart.functions.columns import parse_date
from zonemart.plans.crm.dims import appointment_links_dimension, dim_appointment
from zonemart.plans.crm.logs import read_log
from zonemart.sources.sinks import ensure_database, write_table


def _database_location(spark: SparkSession, database: str, location: str | None) -> str:
    return location or f"{checkpoint_root(spark).rstrip('/')}/catalog/{database}.db"


def copy_to_sandbox(df: DataFrame, database: str, table: str, location: str | None = None) -> DataFrame:
    """Copies rows unchanged into ``database.table`` (replaced) and returns the table."""
    spark = df.sparkSession
    where = _database_location(spark, database, location)
    ensure_database(spark, database, where)
    name = f"{database}.{table}"
    write_table(df, name, path=f"{where}/{table}", mode="overwrite")
    return spark.table(name)


def copy_account_to_sandbox(spark: SparkSession, root: str, database: str = "sandbox",
                            table: str = "crm_account", location: str | None = None) -> DataFrame:
    """The raw account log copied to a sandbox catalog table, repeats kept."""
    return copy_to_sandbox(read_log(spark, root, "account", all_columns=True), database, table, location)


def with_creation_date(accounts: DataFrame) -> DataFrame:
    """Adds ``data_criacao``: the date in the first 10 characters of ``createddate``."""
    return accounts.withColumn("data_criacao", parse_date(F.substring("createddate", 1, 10)))


def publish_logs(accounts: DataFrame, quotes: DataFrame, database: str = "crm_raw", location: str | None = None,
                 mode: str = "overwrite") -> DataFrame:
    """Registers the quote log and the account log (partitioned by ``data_criacao``).

    With ``mode='append'`` new columns are added to the existing tables before
    the rows are appended. Returns the published account table.
    """
    spark = accounts.sparkSession
    where = _database_location(spark, database, location)
    ensure_database(spark, database, where)
    write_table(quotes, f"{database}.crm_quote", path=f"{where}/crm_quote", mode=mode)
    write_table(with_creation_date(accounts), f"{database}.crm_account", path=f"{where}/crm_account",
                partition_by=["data_criacao"], mode=mode)
    return spark.table(f"{database}.crm_account")


def publish_crm_tables(spark: SparkSession, root: str, database: str = "crm_raw", location: str | None = None,
                       mode: str = "overwrite") -> DataFrame:
    """Publish the raw account and quote logs as catalog tables."""
    return publish_logs(read_log(spark, root, "account", all_columns=True),
                        read_log(spark, root, "quote", all_columns=True), database, location, mode)


def publish_appointments(spark: SparkSession, root: str, database: str = "crm_calendar", location: str | None = None,
                         buckets: int = 64, run_ts=None) -> DataFrame:
    """Publishes the appointments and their links as catalog tables, and returns them joined.

    Both tables have one row per appointment and are bucketed by its id, so each join of the two
    reads matching files side by side in place of a shuffle.
    """
    where = _database_location(spark, database, location)
    ensure_database(spark, database, where)
    links = appointment_links_dimension(read_log(spark, root, "appointment"), resolve_run_ts(spark, run_ts))
    for name, df in {"appointment": dim_appointment(spark, root, run_ts), "appointment_links": links}.items():
        write_table(df, f"{database}.{name}", f"{where}/{name}", mode="overwrite", bucket_by="idCompromisso", buckets=buckets)
    linked = spark.table(f"{database}.appointment_links").select("idCompromisso", "contato", "oportunidade", "qtdContatos", "qtdOportunidades")
    return spark.table(f"{database}.appointment").join(linked, "idCompromisso", "left")
