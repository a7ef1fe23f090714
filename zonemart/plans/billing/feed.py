"""Utility billing feed: raw file lines to invoice rows, and the profiles run over them.

The landed billing files arrive as rows of ``(archive, member, line_no, line)``:
one row per physical line, the bytes ISO-8859-1 encoded, ';'-separated without
quoting. Line 1 of each file is the header naming the 73 fields; every later
non-empty line is one invoice of one installation for one month.

Parsing is a narrow, per-row projection (decode, split, pick fields by position),
so it runs inside whole-stage code generation with no shuffle; each profile is a
single aggregation over the parsed rows. Field values stay exact text: leading
zeros, decimal commas and accents are kept as landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart.context import table_path
from zonemart.functions.columns import format_decimal, to_double
from zonemart.operators.latest import latest_per_key
from zonemart.operators.profile import approx_distinct_counts, distinct_values, field_counts, null_percentages
from zonemart.operators.relational import preview
from zonemart.sources.files import drop_time

ENCODING = "ISO-8859-1"
SEPARATOR = ";"

# The 73 fields of a billing file, in header order (the header of every file).
FIELDS = [
    "CONTA_CONTRATO_C", "DATA_ATE_C", "DENUNCIA", "CARTA_RESPOSTA", "DTA_PREV_MIGRACAO", "INSTALACAO_C",
    "MES_COMPETENCIA_F", "DISTRIBUIDORA", "GRUPO_TENSAO_C", "PERFIL", "DEMANDA_CONTRATADO_P",
    "DEMANDA_CONTRATADO_FP", "DEMANDA_REGISTRADA_P", "DEMANDA_REGISTRADA_FP", "CONTA_COVID", "CONTA_EH",
    "ICMS_F", "PIS_F", "COFINS_F", "DESC_APLICADO_TUSD", "CONSUMO_P", "CONSUMO_FP", "CONSUMO_CONTRATADO_P",
    "CONSUMO_CONTRATADO_FP", "OUTROS_CUSTOS_CATIVO", "OUTROS_CUSTOS_LIVRE", "MATRIZ", "NOME_C", "CNPJ_C",
    "CPF_C", "UF", "MUNICIPIO_C", "COMPLEMENTO_C", "REGIONAL_C", "ENDERECO_C", "NUMERO_C", "COMPLEMENTO2_C",
    "PONTO_REFERENCIA_C", "BAIRRO_C", "CEP_C", "LATITUDE_C", "LONGITUDE_C", "CLASSE_PRINCIPAL_C",
    "SUBCLASSE_C", "PARCEIRO_NEGOCIO_C", "CARTEIRA_CLIENTE", "NIVEL_TENSAO_C", "CATEGORIA_TARIFA_F",
    "CONSUMO_ATIVO_PONTA", "CONSUMO_ATIVO_FORA_PONTA", "CONSUMO_ATIVO", "CONSUMO_REATIVO_PONTA",
    "CONSUMO_REATIVO_FORA_PONTA", "CONSUMO_REATIVO", "DEMANDA_ATIVA_PONTA", "DEMANDA_ATIVA_FORA_PONTA",
    "DEMANDA_ATIVA", "DEMANDA_CONTRATADA_PONTA", "DEMANDA_CONTRATADA_FORA_PONTA", "DEMANDA_CONTRATADA", "IAR",
    "CONSUMO_FATURADO_F", "TEL_FIXO_C", "TEL_MOVEL_C", "EMAIL_C", "STATUS_INSTALACAO_C", "ENERGIA_INJETADA",
    "INF_GERADOR", "INF_GD", "CLIENTE_LIVRE_C", "DATA_LEITURA_REAL_L", "VALOR_FATURA_F", "OUTROS_PROD_SERV",
]
EXPECTED_FIELDS = len(FIELDS)
HEADER = SEPARATOR.join(FIELDS)

# Months profiled by the monthly invoice average when none are given.
DEFAULT_MONTHS = ("202402", "202403", "202404")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "billing_file_lines"))


def decoded(c: str | Column = "line") -> Column:
    """The raw line bytes decoded as ISO-8859-1."""
    return F.decode(F.col(c) if isinstance(c, str) else c, ENCODING)


def headers_are_standard(lines: DataFrame) -> bool:
    """Whether line 1 of every file is exactly the standard 73-name header.

    Only the first row group of each file holds ``line_no = 1``, so Parquet
    statistics let this check skip almost all of the table.
    """
    odd = lines.where(F.col("line_no") == 1).where(decoded("line") != F.lit(HEADER))
    return odd.limit(1).count() == 0


def billing_rows(lines: DataFrame, fields: Sequence[str] = FIELDS, keep_position: bool = True,
                 by_header: bool | None = None) -> DataFrame:
    """Invoice rows: every non-empty line after the header, split into named fields.

    Field *i* of a line takes the *i*-th name of its file's header (line 1); a
    short line leaves the last fields NULL, a long line's extra fields are
    dropped, and empty fields are NULL. ``archive`` and ``line_no`` are kept for
    lineage.

    When every file carries the standard header (checked first, unless
    ``by_header`` says otherwise) fields are picked by position, a narrow
    projection with no shuffle. Otherwise each line is joined to its file's
    header names; a file without a line 1 falls back to the standard names.
    """
    if by_header is None:
        by_header = not headers_are_standard(lines)
    body = lines.where((F.col("line_no") > 1) & (F.length(F.col("line")) > 0))
    lineage = ["archive", "line_no"] if keep_position else []
    # Decode and split once per line; the optimizer keeps this projection apart
    # because every field reads from it.
    split = body.select("archive", "member", "line_no", F.split(decoded("line"), SEPARATOR, -1).alias("__parts"))
    if not by_header:
        cols = [f"nullif(try_element_at(__parts, {i + 1}), '') AS `{name}`" for i, name in enumerate(fields)]
        return split.selectExpr(*lineage, *cols)
    # One header per file: an archive can hold several files, and a line can be landed twice.
    headers = (lines.where(F.col("line_no") == 1)
               .groupBy(F.col("archive").alias("__h_archive"), F.col("member").alias("__h_member"))
               .agg(F.split(decoded(F.max("line")), SEPARATOR, -1).alias("__names")))
    same_file = (split["archive"] == headers["__h_archive"]) & split["member"].eqNullSafe(headers["__h_member"])
    joined = split.join(headers, same_file, "left")
    standard = "array(" + ", ".join(f"'{f}'" for f in FIELDS) + ")"
    named = joined.selectExpr(*lineage, "__parts", f"coalesce(__names, {standard}) AS __names")
    cols = [f"CASE WHEN array_position(__names, '{name}') > 0 "
            f"THEN nullif(try_element_at(__parts, CAST(array_position(__names, '{name}') AS INT)), '') END AS `{name}`"
            for name in fields]
    return named.selectExpr(*lineage, *cols)


# ---------------------------------------------------------------- line audits

def field_count_audit(lines: DataFrame, sep: str = SEPARATOR, expected: int = EXPECTED_FIELDS) -> DataFrame:
    """Every line (header included) whose field count differs from ``expected``."""
    counted = lines.select("archive", "member", "line_no", field_counts(lines, decoded("line"), sep)
                           .cast("int").alias("campos"))
    return counted.where(F.col("campos") != expected)


def billing_field_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Billing lines with a field count other than 73, with position and count."""
    return field_count_audit(read_lines(spark, root))


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landed archive: member, landing time, line counts and header check."""
    text = decoded("line")
    empty = F.length(F.col("line")) == 0
    n_fields = field_counts(lines, text, SEPARATOR)
    odd = (F.col("line_no") != 1) & ~empty & (n_fields != EXPECTED_FIELDS)
    header_ok = F.when(F.col("line_no") == 1, text == F.lit(HEADER))
    return lines.groupBy("archive").agg(
        F.max("member").alias("member"),
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(empty).alias("vazias"),
        F.count_if(odd).alias("fora_do_padrao"),
        F.coalesce(F.max(header_ok), F.lit(False)).alias("cabecalho_ok"),
    ).select("archive", "member", drop_time("archive").alias("chegada"), "linhas", "vazias", "fora_do_padrao",
             "cabecalho_ok")


def billing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Inventory of landed billing files."""
    return file_inventory(read_lines(spark, root))


def billing_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """First ``n`` lines of the billing feed in file order, decoded."""
    lines = read_lines(spark, root)
    top = preview(lines.select("archive", "line_no", "line"), n, [F.col("archive"), F.col("line_no")])
    return top.select("archive", "line_no", decoded("line").alias("texto"))


# ---------------------------------------------------------------- invoice profiles

def monthly_average(rows: DataFrame, months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Mean invoice value per chosen month (zeros count), as float and as two-decimal text."""
    chosen = rows.where(F.col("MES_COMPETENCIA_F").isin(list(months)))
    avg = chosen.groupBy(F.col("MES_COMPETENCIA_F").alias("anoMes")).agg(
        F.avg(to_double("VALOR_FATURA_F")).cast("float").alias("TotalMensal"))
    return avg.withColumn("teste", format_decimal("TotalMensal"))


def monthly_invoice_average(spark: SparkSession, root: str, months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Mean invoice value per billing month for the chosen months."""
    return monthly_average(billing_rows(read_lines(spark, root)), months)


def export_monthly_invoice_average(spark: SparkSession, root: str, path: str,
                                   months: Sequence[str] = DEFAULT_MONTHS) -> None:
    """Writes the monthly averages as one ';'-separated CSV file with a header."""
    from zonemart.sources.sinks import export_csv

    export_csv(monthly_invoice_average(spark, root, months), path, sep=";", single_file=True)


def billing_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of every billing field, NULL included, in one long table."""
    return distinct_values(billing_rows(read_lines(spark, root), keep_position=False))


def billing_distinct_counts_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL values per billing field (HyperLogLog++, 1% error)."""
    return approx_distinct_counts(billing_rows(read_lines(spark, root), keep_position=False), rsd=rsd)


def latest_invoices(rows: DataFrame, columns: Sequence[str] = ("DISTRIBUIDORA", "CNPJ_C", "VALOR_FATURA_F")) -> DataFrame:
    """One invoice per installation and month: the copy from the latest landed file."""
    keyed = rows.where(F.col("INSTALACAO_C").isNotNull() & F.col("MES_COMPETENCIA_F").isNotNull())
    newest = latest_per_key(keyed, ["INSTALACAO_C", "MES_COMPETENCIA_F"], ["archive", "line_no"], tie_break=[])
    return newest.select("INSTALACAO_C", "MES_COMPETENCIA_F", *columns, "archive", "line_no")


def billing_latest_invoice(spark: SparkSession, root: str) -> DataFrame:
    """Resent invoices resolved to the most recently landed copy."""
    return latest_invoices(billing_rows(read_lines(spark, root)))


def load_profile(invoices: DataFrame, months: int = 12) -> DataFrame:
    """Energy, peak demand and average load of every installation over its latest ``months`` months.

    ``invoices`` has one row for each installation and month. The average load, in MW, counts only
    months that give the energy of both peak and other hours.
    """
    month = F.to_date(F.concat("MES_COMPETENCIA_F", F.lit("01")), "yyyyMMdd")
    valid = F.col("MES_COMPETENCIA_F").rlike("^(19|[2-9][0-9])[0-9]{2}(0[1-9]|1[0-2])$")
    numbers = {"p": "CONSUMO_P", "fp": "CONSUMO_FP", "dp": "DEMANDA_REGISTRADA_P", "dfp": "DEMANDA_REGISTRADA_FP"}
    rows = invoices.where(valid).select("INSTALACAO_C", "MES_COMPETENCIA_F", "DISTRIBUIDORA", (F.year(month) * 12 + F.month(month)).alias("n"),
                                        (F.day(F.last_day(month)) * 24).alias("hours"), *[to_double(c).alias(k) for k, c in numbers.items()])
    latest = F.max("n").over(Window.partitionBy("INSTALACAO_C"))
    both = F.col("p").isNotNull() & F.col("fp").isNotNull()
    return rows.withColumn("latest", latest).where(F.col("n") > F.col("latest") - months).groupBy("INSTALACAO_C").agg(
        F.max("MES_COMPETENCIA_F").alias("ultimo_mes"), F.max_by("DISTRIBUIDORA", "n").alias("distribuidora"), F.count("*").cast("int").alias("meses"),
        F.sum("p").alias("consumo_ponta_kwh"), F.sum("fp").alias("consumo_fora_ponta_kwh"), F.greatest(F.max("dp"), F.max("dfp")).alias("demanda_maxima_kw"),
        (F.sum(F.when(both, F.col("p") + F.col("fp"))) / 1000 / F.sum(F.when(both, F.col("hours")))).alias("volume_mwm"))


def installation_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Load of every installation over its latest twelve billed months, to price an energy proposal."""
    fields = ["DISTRIBUIDORA", "CONSUMO_P", "CONSUMO_FP", "DEMANDA_REGISTRADA_P", "DEMANDA_REGISTRADA_FP"]
    return load_profile(latest_invoices(billing_rows(read_lines(spark, root)), fields))


def monthly_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of invoice value per month (rank error ≤ 1/accuracy)."""
    values = rows.select(F.col("MES_COMPETENCIA_F").alias("anoMes"), to_double("VALOR_FATURA_F").alias("v"))
    values = values.where(F.col("anoMes").isNotNull() & F.col("v").isNotNull())
    q = values.groupBy("anoMes").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("anoMes", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def invoice_value_quantiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of invoice value per billing month."""
    return monthly_quantiles(billing_rows(read_lines(spark, root)))


def completeness(rows: DataFrame, excluded: str | None = None) -> DataFrame:
    """NULL percentage of every billing field once numeric zero counts as missing.

    Rows of the ``excluded`` distributor are dropped first (with rows whose
    distributor is NULL, as with SQL ``<>``).
    """
    from zonemart.functions.columns import zero_to_null

    kept = rows if excluded is None else rows.where(F.col("DISTRIBUIDORA") != F.lit(excluded))
    return null_percentages(kept, FIELDS, value=zero_to_null)


def cleaned_rows(rows: DataFrame, excluded: str | None = None) -> DataFrame:
    """The rows that the completeness profile counts: distributor excluded, zeros as NULL (for export)."""
    from zonemart.functions.columns import zero_to_null

    kept = rows if excluded is None else rows.where(F.col("DISTRIBUIDORA") != F.lit(excluded))
    return kept.select(*[zero_to_null(f).alias(f) for f in FIELDS])


def export_cleaned_billing(spark: SparkSession, root: str, path: str, excluded: str | None = None) -> None:
    """Writes the cleaned invoice rows as ';'-separated CSV quoted with "'", for inspection."""
    from zonemart.sources.sinks import export_csv

    rows = billing_rows(read_lines(spark, root), keep_position=False)
    export_csv(cleaned_rows(rows, excluded), path, sep=";", quote="'")


def billing_completeness(spark: SparkSession, root: str, excluded: str | None = None) -> DataFrame:
    """Null rates of every billing field once zeros count as missing."""
    return completeness(billing_rows(read_lines(spark, root), keep_position=False), excluded)
