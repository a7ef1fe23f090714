"""Standardising feeds: landed CSV, workbook and Parquet drops to trusted tables.

Every feed is the same three steps: read a day's drops (one scan over every
drop of the day), give columns their trusted names and types, and stamp the
run. Names follow the header rule of :mod:`zonemart.operators.headers`; casts
are lenient, so a bad value is NULL rather than a failed job. Feeds write their
run-date partition (or snapshot folder) whole, so a rerun replaces rather than
duplicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType

from zonemart.context import resolve_run_ts, stamp_col, stamp_text
from zonemart.functions.columns import to_double
from zonemart.operators.headers import normalize_header, normalize_headers
from zonemart.operators.inference import merge_evidence, narrowest_types, type_evidence, typed
from zonemart.sources.files import drop_glob, scan_parquet_tree
from zonemart.sources.sinks import replace_table_part, snapshot_path, write_partitioned, write_snapshot
from zonemart.sources.versions import VersionedTable
from zonemart.sources.workbooks import excel_date, scan_workbooks

STAMP = "data_hora_processamento"


def _day(run_date) -> dt.date | None:
    if run_date is None or isinstance(run_date, dt.date):
        return run_date
    return dt.date.fromisoformat(run_date)


def read_csv_drops(spark: SparkSession, root: str, feed: str, run_date=None, file_name: str = "*.csv",
                   infer: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """A day's CSV drops (';', '"' quoting, header) as one scan."""
    return (spark.read.option("header", True).option("sep", ";").option("quote", '"')
            .option("encoding", encoding).option("inferSchema", infer)
            .csv(drop_glob(root, feed, _day(run_date), file_name)))


# ---------------------------------------------------------------- generation registry

def feed_generation_registry(spark: SparkSession, root: str, run_date=None,
                             file_name: str = "empreendimento-geracao-distribuida.csv", evidence: str | None = None) -> DataFrame:
    """Distributed-generation registry: every drop of the day, names as landed, each column in the narrowest type that fits.

    With ``evidence``, the path of a versioned table, types also fit all drops of earlier runs: what each
    run finds out about its own drops is added there, and no drop is read again for it.
    """
    text = read_csv_drops(spark, root, "generation_registry", run_date, file_name, infer=False)
    found = type_evidence(text)
    if evidence:
        known = VersionedTable(spark, evidence)
        known.replace(merge_evidence(known.read(), found) if known.current() else found)
        found = known.read()
    return typed(text, narrowest_types(found))


# ---------------------------------------------------------------- tariffs

# Trusted spellings of the tariff columns; 'Data Aniversario' becomes 'Data'.
TARIFF_NAMES = [
    "Data", "Ano", "Dias_Anuais_Anteriores", "Dias_Anuais_Posteriores", "Distribuidora", "Origem", "Cenario",
    "Grupo", "Subgrupo", "Modalidade", "Mercado", "Unidade", "Posto", "TUSD_Aplicacao", "TE_Aplicacao",
    "Total_Aplicacao",
]
TARIFF_PRICES = ["TUSD_Aplicacao", "TE_Aplicacao", "Total_Aplicacao"]
TARIFF_RENAMES = {"Data Aniversario": "Data"}


def tariffs_frame(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Trusted names, the three prices as doubles, stamped; extra provider columns pass through."""
    named = normalize_headers(raw, TARIFF_NAMES, TARIFF_RENAMES)
    cols = [to_double(F.col(f"`{c}`").cast("string")).alias(c) if c in TARIFF_PRICES else F.col(f"`{c}`")
            for c in named.columns]
    return named.select(*cols, stamp_col(run_ts).alias(STAMP))


def feed_tariffs(spark: SparkSession, root: str, provider: str, run_date=None, run_ts=None) -> DataFrame:
    """Tariff CSVs of one provider (``tariffs/<provider>/…`` drops)."""
    raw = read_csv_drops(spark, root, f"tariffs/{provider}", run_date)
    return tariffs_frame(raw, resolve_run_ts(spark, run_ts))


# ---------------------------------------------------------------- workbooks

def workbook_table(rows: DataFrame, date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Decoded workbook rows as a table with one text column per header.

    The header set is read from the data (a small distinct over the map keys),
    so workbooks whose columns change over time still load; ``date_columns`` are
    typed as dates.
    """
    keys = [r[0] for r in rows.select(F.explode(F.map_keys("cells"))).distinct().orderBy(F.col("col")).collect()]
    cols = [(excel_date(F.col("cells").getItem(k)) if k in date_columns else F.col("cells").getItem(k)).alias(k)
            for k in keys]
    return rows.select(*cols)


def land_workbook(spark: SparkSession, path: str, target_root: str, run_ts=None, sheet: str | None = None,
                  grain: str = "second") -> str:
    """Landing step of a workbook export: the sheet as text columns, written to its dated snapshot folder."""
    frame = workbook_table(scan_workbooks(spark, path, sheet))
    return write_snapshot(frame, target_root, resolve_run_ts(spark, run_ts), grain)


def feed_tariff_workbook(spark: SparkSession, root: str, run_date=None, file_name: str = "*.xlsx",
                         sheet: str | None = None) -> DataFrame:
    """Tariff workbook sheet of the day as a table, ``Data`` as a date (partition column)."""
    rows = scan_workbooks(spark, drop_glob(root, "tariffs", _day(run_date), file_name), sheet)
    return workbook_table(rows, ("Data",))


def write_tariff_workbook(frame: DataFrame, target: str) -> None:
    """Writes the tariff table partitioned by ``Data``, replacing the dates present."""
    write_partitioned(frame, target, ["Data"])


# Declared types of the sales workbook by trusted name; every other column is text.
SALES_TYPES = {
    "Ucs": FloatType(), "Prazo_Inicio": DateType(), "Tempo_de_Amortizacao_MESES": FloatType(),
    "Volume_MWm": DoubleType(), "Preco_Medio": DoubleType(), "Custo_total_de_adeq": DoubleType(),
    "Cash_Back_Campanha_desconto_Imediato": DoubleType(), "Multa": DoubleType(), "Comissao": DoubleType(),
    "Data_Base": DateType(), "Data_Base_FWD": DateType(), "Custo_Adequacao": DoubleType(),
    "Preco_Real": DoubleType(), "Horas": FloatType(), "Faturamento": DoubleType(),
    "Data_Assinatura_Proposta": DateType(),
}


def sales_frame(rows: DataFrame, run_ts: dt.datetime, types: Mapping[str, object] = SALES_TYPES) -> DataFrame:
    """Sales workbook rows: trusted names, declared types, stamped."""
    headers = [r[0] for r in rows.select(F.explode(F.map_keys("cells"))).distinct().orderBy(F.col("col")).collect()]
    trusted = {h: normalize_header(h) for h in headers}
    cols = []
    for h in headers:
        name = trusted[h]
        cell = F.col("cells").getItem(h)
        t = types.get(name)
        if isinstance(t, DateType):
            cols.append(excel_date(cell).alias(name))
        elif t is not None:
            cols.append(to_double(cell).try_cast(t).alias(name))
        else:
            cols.append(cell.alias(name))
    return rows.select(*cols, stamp_col(run_ts).alias(STAMP))


def feed_sales(spark: SparkSession, workbook_path: str, year: int, run_ts=None) -> DataFrame:
    """The year's sheet of the sales workbook, typed, renamed and stamped."""
    rows = scan_workbooks(spark, workbook_path, sheet=str(year))
    return sales_frame(rows, resolve_run_ts(spark, run_ts))


# ---------------------------------------------------------------- active contracts

def feed_active_contracts(spark: SparkSession, root: str, run_date=None, run_ts=None, fmt: str = "csv",
                          file_name: str = "vigent_contracts.*") -> DataFrame:
    """Contracts in force from the day's export (CSV or Parquet), stamped, with ``data_execucao``."""
    run_ts = resolve_run_ts(spark, run_ts)
    path = drop_glob(root, "contracts", _day(run_date), file_name)
    raw = (spark.read.parquet(path) if fmt == "parquet" else
           spark.read.option("header", True).option("sep", ";").option("inferSchema", True).csv(path))
    day = _day(run_date)
    date_col = F.lit(day).cast("date") if day else F.lit(None).cast("date")
    return raw.withColumn(STAMP, stamp_col(run_ts)).withColumn("data_execucao", date_col)


def append_snapshot(frame: DataFrame, target: str) -> None:
    """Snapshot history: the run date's partition is replaced, earlier runs stay."""
    write_partitioned(frame, target, ["data_execucao"])


# ---------------------------------------------------------------- consolidated deals

def deals_frame(raw: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Every column as text with a lower-case trusted name; ``overrides`` name columns explicitly."""
    named = normalize_headers(raw, overrides=dict(overrides or {}))
    return named.toDF(*[c if c in (overrides or {}).values() else c.lower() for c in named.columns])


def feed_deals_snapshot(spark: SparkSession, path: str, target_root: str | None = None, run_ts=None,
                        grain: str = "day", overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Consolidated deals CSV to a daily or monthly snapshot folder (replaced on rerun)."""
    raw = spark.read.option("header", True).option("sep", ";").option("quote", '"').option("inferSchema", False).csv(path)
    frame = deals_frame(raw, overrides)
    if target_root:
        from zonemart.sources.sinks import write_overwrite

        write_overwrite(frame, snapshot_path(target_root, resolve_run_ts(spark, run_ts), grain))
    return frame


def feed_deals_history(spark: SparkSession, snapshot_root: str, year: int, table: str | None = None,
                       run_ts=None) -> DataFrame:
    """All of a year's deal snapshots, stamped.

    With ``table`` they are also published as that year's partition (``ano``) of
    one catalog table; a rerun replaces the year.
    """
    frame = scan_parquet_tree(spark, f"{snapshot_root.rstrip('/')}/{year}").withColumn(
        STAMP, stamp_col(resolve_run_ts(spark, run_ts)))
    if table:
        replace_table_part(frame, table, "ano", year)
    return frame


# ---------------------------------------------------------------- billing

def feed_billing(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Billing invoices as 73 text fields with a text processing stamp."""
    from zonemart.plans.billing.feed import billing_rows, read_lines

    rows = billing_rows(read_lines(spark, root), keep_position=False)
    return rows.withColumn(STAMP, F.lit(stamp_text(resolve_run_ts(spark, run_ts))))
