"""Daily trade reports of the energy-trading platform.

Each report is a snapshot of every deal, landed as
``trading/daily_report/yyyy/MM/dd/HH/mm/ss/daily_report.parquet``. The feed reads a
day's reports with the declared 55-column schema (a file whose types disagree
fails the job instead of being skipped), gives every column its trusted name by
the header rule, and stamps the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from zonemart.context import resolve_run_ts, stamp_col, table_path
from zonemart.operators.headers import header_mapping, normalize_headers
from zonemart.operators.latest import latest_per_key
from zonemart.sources.files import drop_date, landed_on

STAMP = "data_hora_processamento"
PREFIX = "trading/daily_report"

# Trusted names of the 55 report columns with their declared types, in report order.
TRADE_COLUMNS: list[tuple[str, object]] = [
    ("Negocio", StringType()), ("Entrega", LongType()), ("Unidade_de_negocio", StringType()),
    ("Tipo_de_operacao", StringType()), ("Natureza_de_operacao", StringType()),
    ("Empresa_Responsavel", StringType()), ("Negociante", StringType()), ("Operador", StringType()),
    ("Origem_da_operacao", StringType()), ("Possui_ajuste_de_volume", StringType()), ("Submercado", StringType()),
    ("Possui_ajuste_de_submercado", StringType()), ("Fonte_de_energia", StringType()),
    ("Classificacao", StringType()), ("Tipo_de_modulacao", StringType()), ("Flexibilidade_mensal", StringType()),
    ("Volume_diferenciado_por_periodo", StringType()), ("Condicao_de_pagamento", StringType()),
    ("Observacao_Financeiro", StringType()), ("Preco_diferenciado_por_periodo", StringType()),
    ("Possui_ajuste_de_preco", StringType()), ("Flexibilidade_de_preco", StringType()),
    ("Tipo_de_Spread", StringType()), ("Indice", StringType()), ("Indice_de_reajuste", StringType()),
    ("Observacoes", StringType()), ("CNPJ_da_parte", StringType()), ("CNPJ_da_contraparte", StringType()),
    ("Parte_Codigo_Perfil", StringType()), ("Contraparte_Codigo_Perfil", StringType()),
    ("Data_de_criacao", TimestampNTZType()), ("Data_do_fornecimento", TimestampNTZType()),
    ("Inicio_do_fornecimento", TimestampNTZType()), ("Fim_do_fornecimento", TimestampNTZType()),
    ("Data_base", TimestampNTZType()), ("Data_do_1o_reajuste", TimestampNTZType()),
    ("Contrato_CCEE", DoubleType()), ("Volume_previsto_MWm", DoubleType()), ("Volume_previsto_MWh", DoubleType()),
    ("Volume_ajustado_MWm", DoubleType()), ("Volume_ajustado_MWh", DoubleType()), ("RETUSD", DoubleType()),
    ("Flexibilidade_superior", DoubleType()), ("Flexibilidade_inferior", DoubleType()),
    ("Preco_previsto", DoubleType()), ("Preco_ajustado", DoubleType()), ("Spread", DoubleType()),
    ("Piso_da_flexibilidade_de_preco", DoubleType()), ("Teto_da_flexibilidade_de_preco", DoubleType()),
    ("Valor_NF", DoubleType()), ("PLD", DoubleType()), ("Agio", DoubleType()), ("Codigo_Integracao", DoubleType()),
    ("Parte_Perfil", DoubleType()), ("Contraparte_perfil", DoubleType()),
]
TRADE_NAMES = [n for n, _ in TRADE_COLUMNS]

# Declared schema of the landed reports: the platform's lower-case ASCII headers
# and the declared types, plus the landing path.
RAW_SCHEMA = StructType([StructField(n.lower(), t, True) for n, t in TRADE_COLUMNS]
                        + [StructField("source_file", StringType(), True)])


def read_reports(spark: SparkSession, root: str, schema: StructType | None = RAW_SCHEMA) -> DataFrame:
    """Landed trade reports read with the declared schema (a declared column a file lacks is NULL)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, "trade_report"))


def of_run_date(reports: DataFrame, run_date) -> DataFrame:
    if run_date is None:
        return reports
    return reports.where(landed_on(run_date, PREFIX))


def trusted(reports: DataFrame) -> DataFrame:
    """Reports with trusted column names; declared columns the input lacks become NULL."""
    named = normalize_headers(reports, TRADE_NAMES + ["source_file"])
    have = set(named.columns)
    cols = [F.col(n).cast(t) if n in have else F.lit(None).cast(t).alias(n) for n, t in TRADE_COLUMNS]
    return named.select(*[c.alias(n) for c, n in zip(cols, TRADE_NAMES)],
                        *(["source_file"] if "source_file" in have else []))


def daily_trades_frame(reports: DataFrame, run_date=None, run_ts: dt.datetime | None = None) -> DataFrame:
    """The run date's reports (every report kept, repeats included), trusted and stamped."""
    day = trusted(of_run_date(reports, run_date))
    return day.select(*TRADE_NAMES, stamp_col(run_ts or resolve_run_ts()).alias(STAMP))


def feed_daily_trades(spark: SparkSession, root: str, run_date=None, run_ts=None) -> DataFrame:
    """Daily trade-report feed (every landed day when no run date is given)."""
    return daily_trades_frame(read_reports(spark, root), run_date, resolve_run_ts(spark, run_ts))


def trade_header_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Trusted name of every landed report header, refusing collisions."""
    return header_mapping(read_reports(spark, root, schema=None), TRADE_NAMES)


LATEST_COLUMNS = ["Negocio", "report_file", "Entrega", "Tipo_de_operacao", "Submercado", "Volume_ajustado_MWm",
                  "Preco_ajustado", "Valor_NF", "Inicio_do_fornecimento", "Fim_do_fornecimento"]


def latest_snapshot_frame(reports: DataFrame) -> DataFrame:
    """Each deal's row in the most recent report that carries it."""
    t = trusted(reports)
    newest = latest_per_key(t, ["Negocio"], ["source_file"])
    return newest.withColumnRenamed("source_file", "report_file").select(*LATEST_COLUMNS)


def trade_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every deal."""
    return latest_snapshot_frame(read_reports(spark, root))


def monthly_position(reports: DataFrame) -> DataFrame:
    """Energy bought and sold per supply month and submarket, from each delivery's latest report.

    A delivery is one deal in one month (NULL being a month of its own). Prices are
    means weighted by volume, NULL where there is no volume to weigh by.
    """
    deliveries = reports.select("negocio", F.date_format("data_do_fornecimento", "yyyy-MM").alias("mes"), "submercado",
                                "tipo_de_operacao", "volume_ajustado_mwh", "preco_ajustado", "source_file")
    latest = latest_per_key(deliveries, ["negocio", "mes"], ["source_file"])
    volume, price = F.col("volume_ajustado_mwh"), F.col("preco_ajustado")
    sides = {"compra": F.col("tipo_de_operacao") == "Compra", "venda": F.col("tipo_de_operacao") == "Venda"}
    totals = [F.coalesce(F.sum(F.when(side, volume)), F.lit(0.0)).alias(f"volume_{name}") for name, side in sides.items()]
    prices = [F.try_divide(F.sum(F.when(side, volume * price)), F.sum(F.when(side & price.isNotNull(), volume)))
              .alias(f"preco_{name}") for name, side in sides.items()]
    grouped = latest.groupBy("mes", "submercado").agg(*totals, *prices, F.count(F.lit(1)).alias("entregas"))
    return grouped.select(
        "mes", "submercado", F.col("volume_compra").alias("comprado_mwh"), F.col("volume_venda").alias("vendido_mwh"),
        (F.col("volume_compra") - F.col("volume_venda")).alias("saldo_mwh"), "preco_compra", "preco_venda", "entregas")


def trade_position_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The trading book's position by month and submarket."""
    return monthly_position(read_reports(spark, root))


# ---------------------------------------------------------------- backfill

def backfill_trades(spark: SparkSession, reports: DataFrame, target: str, start_date=None, end_date=None,
                    run_ts: dt.datetime | None = None, progress: str | None = None, chunk_days: int = 366,
                    resume: bool = True) -> DataFrame:
    """Backfills the trade feed into ``target``, one partition per ``data_execucao``.

    Dates are processed in chunks; each chunk replaces exactly the partitions of
    the dates it holds (dynamic overwrite), then records the drops it loaded in the
    ``progress`` table. A restart takes the dates that have a drop not recorded yet, so
    a drop that lands late brings its whole date in again; a date rerun after a stop
    between the write and the record is simply replaced, and no date is ever
    duplicated. Dates without drops add nothing. With no range, all landed dates count.
    """
    from zonemart.sources.sinks import path_exists, write_partitioned

    run_ts = run_ts or resolve_run_ts(spark)
    dated = reports.withColumn("data_execucao", drop_date("source_file", PREFIX))
    in_range = F.lit(True)
    if start_date is not None:
        in_range &= F.col("data_execucao") >= F.lit(str(start_date)).cast("date")
    if end_date is not None:
        in_range &= F.col("data_execucao") <= F.lit(str(end_date)).cast("date")
    drops = dated.where(in_range).select("data_execucao", "source_file").distinct()
    progress = progress or f"{target.rstrip('/')}__progress"
    waiting = drops
    if resume and path_exists(spark, progress):
        loaded = spark.read.schema("data_execucao date, source_file string").parquet(progress)
        waiting = drops.join(loaded, ["data_execucao", "source_file"], "left_anti")
    days = sorted(r[0] for r in waiting.select("data_execucao").distinct().collect() if r[0])
    for at in range(0, len(days), chunk_days):
        todo = F.col("data_execucao").isin(days[at : at + chunk_days])
        frame = trusted(dated.where(todo).drop("data_execucao")).withColumn("data_execucao", drop_date("source_file", PREFIX))
        out = frame.select(*TRADE_NAMES, stamp_col(run_ts).alias(STAMP), "data_execucao")
        write_partitioned(out, target, ["data_execucao"], replace="dynamic")
        drops.where(todo).write.mode("append").parquet(progress)
    columns = [*TRADE_NAMES, STAMP, "data_execucao"]
    if path_exists(spark, target):
        return spark.read.parquet(target).select(*columns)
    empty = daily_trades_frame(reports.limit(0), None, run_ts).withColumn("data_execucao", F.lit(None).cast("date"))
    return empty.select(*columns)


def backfill_daily_trades(spark: SparkSession, root: str, start_date=None, end_date=None, target: str | None = None,
                          run_ts=None) -> DataFrame:
    """Resumable backfill of the trade feed over a date range (the whole landed range by default)."""
    from zonemart.context import scratch_path

    target = target or scratch_path(spark, "trades-backfill")
    return backfill_trades(spark, read_reports(spark, root), target, start_date, end_date,
                           resolve_run_ts(spark, run_ts))


def run_daily_trades(spark: SparkSession, root: str, target: str, run_date, run_ts=None) -> DataFrame:
    """The daily feed as a job: writes the run date's partition of ``target``, replacing it on rerun."""
    return backfill_trades(spark, read_reports(spark, root), target, run_date, run_date,
                           resolve_run_ts(spark, run_ts), resume=False)
