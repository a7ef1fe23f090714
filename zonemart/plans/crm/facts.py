"""Current-state (ODS) tables and the two facts of the sales star schema.

* ``ods_current``: newest version of each record of a log, all source columns,
  stamped ``datahoraPreProcessamento``.
* ``fact_activity``: tasks and appointments of known accounts in one shape.
* Opportunity × quote: one row per current quote (with its opportunity when that
  is current) plus one per current opportunity without a quote.

The opportunity × quote join is a full outer join in meaning, but it is planned
as *quotes LEFT JOIN opportunities* plus *opportunities ANTI JOIN quote keys*.
That gives the same rows and keeps both halves skew-safe: the quotes of a hot
opportunity are split over all tasks on the left join (a full outer join allows no
copies), NULL ``opportunityid`` rows are kept without ever being shuffled to one
reducer, and the anti join probes a deduplicated key set.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import resolve_run_ts, scratch_path, stamp_col
from zonemart.functions.columns import (
    YES_NO_ACCENT,
    composite_key,
    fill_text,
    flag_label,
    to_float,
    to_int,
)
from zonemart.operators.profile import row_counts
from zonemart.operators.relational import conform_union, hot_keys, project, split_join
from zonemart.plans.crm.dims import (
    appointment_dimension,
    contact_dimension,
    represented_accounts,
    task_dimension,
    user_dimension,
)
from zonemart.plans.crm.logs import LOG_COLUMNS, USER_SCHEMA, current, read_log, type_id_frame
from zonemart.sources.sinks import replace_table
from zonemart.sources.versions import read_table

ODS_STAMP = "datahoraPreProcessamento"


# ---------------------------------------------------------------- ODS

def ods_current(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Newest version per id with every source column unchanged, plus the stamp."""
    return current(log).withColumn(ODS_STAMP, stamp_col(run_ts))


def ods_current_opportunity(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Current state of every opportunity."""
    return ods_current(read_log(spark, root, "opportunity", all_columns=True), resolve_run_ts(spark, run_ts))


def ods_current_quote(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Current state of every quote."""
    return ods_current(read_log(spark, root, "quote", all_columns=True), resolve_run_ts(spark, run_ts))


# ---------------------------------------------------------------- activity fact

ACTIVITY_COLUMNS = [
    "idconta", "nomeconta", "origemconta", "contaContrato", "statusConta", "cnpj", "cpf", "razaosocial",
    "nomerepresentante", "idatividade", "origem", "proprietario", "dataAtividade", "dataCriacao", "criadopor",
    "assunto", "descricao", "local", "tipo", "subtipo", "status", "statusGeral", "faseatual",
    "dataEncerramento", "prioridade", "submercado", "mostrarComo", "motivoNaoRealizado", "observacao",
    "dataUltimaModificacao",
]
_ACTIVITY_SIDE = ACTIVITY_COLUMNS[9:]


def activity_fact(accounts: DataFrame, tasks: DataFrame, appointments: DataFrame, run_ts: dt.datetime,
                  hot: Sequence[str] = ()) -> DataFrame:
    """Tasks and appointments of known accounts, conformed to one shape.

    Both activity kinds are first unioned into one frame and then joined to the
    account side once (one shuffle of the activities, not two). Activities without
    a known account and accounts without activities are absent. The activities of
    the ``hot`` accounts are spread over all tasks.
    """
    task_spec = {
        "__acc": "idconta", "idatividade": "idTarefa", "origem": F.lit("Tarefa"),
        "proprietario": "nomeproprietario", "dataAtividade": "dataTarefa", "dataCriacao": "dataCriacao",
        "criadopor": "criadopor", "assunto": "assunto", "descricao": "descricao", "tipo": "tipo",
        "subtipo": "subtipo", "status": "statusAgendamento", "statusGeral": "statusTarefa",
        "faseatual": "faseAtual", "dataEncerramento": "datahoraCompletado", "prioridade": "prioridade",
        "submercado": "submercado", "motivoNaoRealizado": "motivoNaoRealizado", "observacao": "observacao",
        "dataUltimaModificacao": "dataUltimaModificacao",
    }
    appointment_spec = {
        "__acc": "idConta", "idatividade": "idCompromisso", "origem": F.lit("Compromisso"),
        "proprietario": "nomeproprietario", "dataAtividade": "dataCompromisso",
        "dataCriacao": "dataCriacaoCompromisso", "criadopor": "criadopor", "assunto": "assunto",
        "descricao": "descricao", "local": "local", "tipo": "tipo", "subtipo": "subTipoDeEvento",
        "status": "statuscompromisso", "faseatual": "faseatual", "dataEncerramento": "dataHoraFimCompromisso",
        "submercado": "submercado", "mostrarComo": "mostrarComo", "motivoNaoRealizado": "motivoNaoRealizado",
        "observacao": "observacaoConclusao", "dataUltimaModificacao": "dataUltimaModificacao",
    }
    activities = conform_union(
        [(tasks, list(task_spec.items())), (appointments, list(appointment_spec.items()))],
        ["__acc", *_ACTIVITY_SIDE],
    )
    account_side = accounts.select(
        F.col("idConta").alias("idconta"), F.col("nomeConta").alias("nomeconta"),
        F.col("origemConta").alias("origemconta"), "contaContrato", "statusConta", "cnpj", "cpf",
        F.col("razaoSocial").alias("razaosocial"), F.col("nomeCompleto").alias("nomerepresentante"),
    )
    # Activities without an account carry the text default, which would meet in one task.
    known = activities.where(F.col("__acc") != "N/A")
    joined = split_join(known, account_side, known["__acc"], "idconta", "idatividade", hot, "inner")
    return joined.select(*ACTIVITY_COLUMNS, stamp_col(run_ts).alias(ODS_STAMP))


def fact_activity(spark: SparkSession, root: str, run_ts=None, type_id: str | None = None) -> DataFrame:
    """Activity fact: built after the account, task and appointment dimensions."""
    run_ts = resolve_run_ts(spark, run_ts)
    users = user_dimension(read_log(spark, root, "user", schema=USER_SCHEMA), run_ts)
    contacts = contact_dimension(read_log(spark, root, "contact"), run_ts)
    types = type_id_frame(spark, read_log(spark, root, "record_type"), type_id)
    accounts, tasks, appointments = (read_log(spark, root, entity) for entity in ("account", "task", "appointment"))
    hot = hot_keys(tasks.select("accountid").union(appointments.select("accountid")), "accountid", accounts.select("id", "name"))
    return activity_fact(
        represented_accounts(accounts, contacts, types, run_ts),
        task_dimension(tasks, users, run_ts),
        appointment_dimension(appointments, users, run_ts),
        run_ts, hot,
    )


# ---------------------------------------------------------------- opportunity x quote

def pair_opportunities_quotes(opportunities: DataFrame, quotes: DataFrame, hot: Sequence[str] = ()) -> DataFrame:
    """Full pairing of current opportunities (suffix ``_o``) and quotes (suffix ``_q``).

    Same rows as ``quotes FULL JOIN opportunities ON opportunityid = id``; see the
    module notes for why it is planned as a left join plus an anti join. Quotes of
    the ``hot`` opportunities are spread over all tasks.
    """
    o = opportunities.select(*[F.col(c).alias(f"{c}_o") for c in opportunities.columns])
    q = quotes.select(*[F.col(c).alias(f"{c}_q") for c in quotes.columns])
    # Quotes without an opportunity match nothing; a key of their own keeps them from meeting in one task.
    lonely = q["opportunityid_q"].isNull() | (q["opportunityid_q"] == "N/A")
    key = F.when(lonely, F.concat(F.lit("~"), F.xxhash64("id_q", "lastmodifieddate_q"))).otherwise(q["opportunityid_q"])
    with_quote = split_join(q, o, key, "id_o", "id_q", hot)
    quote_keys = q.select(F.col("opportunityid_q").alias("__oid")).where(F.col("__oid").isNotNull()).distinct()
    without_quote = o.join(quote_keys, o["id_o"] == quote_keys["__oid"], "left_anti")
    return with_quote.unionByName(without_quote, allowMissingColumns=True)


def _has_opportunity() -> Column:
    return F.col("id_o").isNotNull()


def opportunity_quote_pairs_frame(opportunities: DataFrame, quotes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Core rows of the fact: composite key, names and main measures; defaults after the join."""
    pairs = pair_opportunities_quotes(current(opportunities), current(quotes), hot_keys(quotes, "opportunityid", opportunities))
    return project(pairs, [
        ("chave", composite_key([("id_q", "semCotacao"), ("id_o", "semOportunidade")])),
        ("idOportunidade", fill_text("id_o")),
        ("idCotacao", fill_text("id_q")),
        ("nomeOportunidade", fill_text("name_o")),
        ("estagio", fill_text("stagename_o")),
        ("ganho", flag_label("iswon_o", *YES_NO_ACCENT)),
        ("valorOportunidade", to_float("amount_o")),
        ("totalCotacao", to_float("grandtotal_q")),
        ("subtotal", to_int("subtotal_q")),
        ("numeroCotacao", to_float("quotenumber_q")),
        (ODS_STAMP, F.when(_has_opportunity(), stamp_col(run_ts))),
    ])


def opportunity_quote_pairs(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Current opportunities fully joined to current quotes, with the composite key."""
    return opportunity_quote_pairs_frame(read_log(spark, root, "opportunity"), read_log(spark, root, "quote"),
                                         resolve_run_ts(spark, run_ts))


def reconciliation(opportunities: DataFrame, quotes: DataFrame, joined: int, written: DataFrame) -> DataFrame:
    """Row counts around the join: records in both logs, rows that left the join, rows that the written fact holds.

    ``joined`` was counted while the fact was written. The rows of ``written`` are counted anew, from the
    metadata of its files, so rows lost on the way or afterwards show as a difference.
    """
    spark = written.sparkSession
    counts = row_counts([("oportunidades", opportunities.select("id").distinct()), ("cotacoes", quotes.select("id").distinct()),
                         ("saida", written)], "etapa", "linhas")
    return counts.unionByName(spark.range(1).select(F.lit("juncao").alias("etapa"), F.lit(joined).cast("long").alias("linhas")))


def opportunity_quote_row_counts(spark: SparkSession, root: str, target: str | None = None, run_ts=None) -> DataFrame:
    """Writes the core opportunity × quote fact to ``target`` and counts the rows before, in and after the join."""
    opportunities, quotes = read_log(spark, root, "opportunity"), read_log(spark, root, "quote")
    target = target or scratch_path(spark, "opportunity-quote")
    joined = replace_table(opportunity_quote_pairs_frame(opportunities, quotes, resolve_run_ts(spark, run_ts)), target)
    return reconciliation(opportunities, quotes, joined, read_table(spark, target))


# ---------------------------------------------------------------- full opportunity x quote fact

# Typing rules of the fact, by source column; every other column is text with
# NULL shown as 'N/A'. Flags use the accented label pair of the fact.
OPPORTUNITY_TYPES = {
    "isclosed": "flag", "iswon": "flag", "isdeleted": "flag",
    "amount": "float", "probability": "float", "volume_mwm__c": "float", "consumo_total_kwh__c": "float",
    "ageindays": "int", "fiscalyear": "int", "fiscalquarter": "int",
}
QUOTE_TYPES = {
    "isdeleted": "flag", "issyncing": "flag", "cliente_vip__c": "flag",
    "grandtotal": "float", "totalprice": "float", "quotenumber": "float", "discount": "float",
    "preco_medio_venda__c": "float", "volume_mwm_de_energia__c": "float", "de_desconto_ofertado__c": "float",
    "subtotal": "int", "lineitemcount": "int",
}


def _typed(col: str, kind: str | None) -> Column:
    if kind == "flag":
        return flag_label(col, *YES_NO_ACCENT)
    if kind == "float":
        return to_float(col)
    if kind == "int":
        return to_int(col)
    return fill_text(col)


def opportunity_quote_fact_frame(opportunities: DataFrame, quotes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every opportunity and quote column, typed and defaulted after the join.

    Opportunity columns carry the suffix ``_oportunidade`` and quote columns
    ``_cotacao``; ``source_file`` is lineage and is not carried into the mart.
    """
    o_cols = [c for c in opportunities.columns if c != "source_file"]
    q_cols = [c for c in quotes.columns if c != "source_file"]
    pairs = pair_opportunities_quotes(current(opportunities), current(quotes), hot_keys(quotes, "opportunityid", opportunities))
    return project(pairs, [
        ("chave", composite_key([("id_q", "semCotacao"), ("id_o", "semOportunidade")])),
        *[(f"{c}_oportunidade", _typed(f"{c}_o", OPPORTUNITY_TYPES.get(c))) for c in o_cols],
        *[(f"{c}_cotacao", _typed(f"{c}_q", QUOTE_TYPES.get(c))) for c in q_cols],
        (ODS_STAMP, F.when(_has_opportunity(), stamp_col(run_ts))),
    ])


def read_whole_log(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """A log with its declared columns, NULL where absent, and then any that the export added later."""
    log = read_log(spark, root, entity, all_columns=True)
    have, declared = set(log.columns), LOG_COLUMNS[entity]
    return log.select(*[F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in declared],
                      *[c for c in log.columns if c not in declared])


def fact_opportunity_quote(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Opportunity × quote fact over all columns of both logs."""
    return opportunity_quote_fact_frame(read_whole_log(spark, root, "opportunity"), read_whole_log(spark, root, "quote"),
                                        resolve_run_ts(spark, run_ts))


def opportunity_quote_extract_frame(opportunities: DataFrame, quotes: DataFrame) -> DataFrame:
    """Untyped extract for manual checks: defaults applied *before* the join.

    Here 'N/A' means the field was empty in the source row, while NULL means the
    row has no partner on the other side.
    """
    o_cur = current(opportunities)
    q_cur = current(quotes)
    o = o_cur.select(*[fill_text(c).alias(c) for c in o_cur.columns])
    q = q_cur.select(*[fill_text(c).alias(c) for c in q_cur.columns])
    pairs = pair_opportunities_quotes(o, q, hot_keys(quotes, "opportunityid", opportunities))
    key = composite_key([("id_q", "semCotacao"), ("id_o", "semOportunidade")])
    return pairs.select(key.alias("chave"), *[F.col(f"{c}_o").alias(f"{c}_oportunidade") for c in o_cur.columns],
                        *[F.col(f"{c}_q").alias(f"{c}_cotacao") for c in q_cur.columns])


def opportunity_quote_extract(spark: SparkSession, root: str) -> DataFrame:
    """Untyped opportunity × quote extract, for export as CSV."""
    return opportunity_quote_extract_frame(read_whole_log(spark, root, "opportunity"), read_whole_log(spark, root, "quote"))


def export_opportunity_quote_extract(spark: SparkSession, root: str, path: str, single_file: bool = False) -> None:
    """Writes the extract as ';'-separated CSV quoted with "'" (one file only on request)."""
    from zonemart.sources.sinks import export_csv

    export_csv(opportunity_quote_extract(spark, root), path, sep=";", quote="'", single_file=single_file)


def ods_current_case(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Current state of every support case (``crm_case`` log)."""
    return ods_current(read_log(spark, root, "case", all_columns=True), resolve_run_ts(spark, run_ts))


def ods_current_migration(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Current state of every market-migration request (``crm_migration`` log)."""
    return ods_current(read_log(spark, root, "migration", all_columns=True), resolve_run_ts(spark, run_ts))


def refresh_ods(spark: SparkSession, root: str, target: str, entities=("opportunity", "quote", "case", "migration"),
                run_ts=None, skip_corrupt: bool = False) -> dict[str, int]:
    """Overwrites the current-state table of each entity; an entity with no readable file is skipped."""
    from zonemart.sources.files import EmptySourceError
    from zonemart.sources.sinks import replace_table

    run_ts = resolve_run_ts(spark, run_ts)
    written = {}
    for entity in entities:
        try:
            log = read_log(spark, root, entity, all_columns=True, skip_corrupt=skip_corrupt)
        except EmptySourceError:
            continue
        written[entity] = replace_table(ods_current(log, run_ts), f"{target.rstrip('/')}/ods_{entity}")
    return written
