"""Dimensions of the sales star schema, built from the CRM change logs.

Each dimension is the current version of every record of one log, shaped by a
spec: ``(output column, expression)`` pairs that become a single ``select``.
Text gaps are filled with 'N/A' (empty text stays), 'true'/'false' flags become
labels, counts and measures are cast leniently, and every row carries the same
processing stamp (run time in UTC-3, whole seconds). Deleted records stay, with
their flag labelled.

Each ``*_dimension`` function is a pure transform of DataFrames; each ``dim_*``
function reads the logs under a lake root and applies it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import resolve_run_ts, stamp_col, stamp_display_col
from zonemart.functions.columns import (
    ACTIVE_INACTIVE,
    fill_text,
    first_present,
    flag_label,
    iso_date_display,
    iso_display,
    to_float,
    to_int,
)
from zonemart.operators.relational import hot_keys, lookup_join, project
from zonemart.plans.crm.logs import (
    USER_SCHEMA,
    current,
    current_record_types,
    read_log,
    type_id_frame,
)


def _stamp(run_ts):
    return ("datahoraProcessamento", stamp_col(run_ts))


# ---------------------------------------------------------------- region

def region_dimension(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return project(current(log), [
        ("idRegional", "id"),
        ("nomeRegional", "name"),
        ("distribuidora", fill_text("distribuidora__c")),
        ("ultimaAtividade", fill_text("lastactivitydate")),
        ("foiDeletado", flag_label("isdeleted")),
        ("dataUltimaModificacao", "lastmodifieddate"),
        _stamp(run_ts),
    ])


def dim_region(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Sales regions: current version of each, defaults filled, deleted flag labelled."""
    return region_dimension(read_log(spark, root, "region"), resolve_run_ts(spark, run_ts))


# ---------------------------------------------------------------- record type

def record_type_dimension(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return project(current_record_types(log), [
        ("idTipodeRegistro", "id"),
        ("nomeTipodeRegistro", "name"),
        ("descricao", fill_text("description")),
        ("tipodeObjeto", fill_text("sobjecttype")),
        ("ativoInativo", flag_label("isactive", *ACTIVE_INACTIVE)),
        ("dataUltimaModificacao", "lastmodifieddate"),
        _stamp(run_ts),
    ])


def dim_record_type(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Record types: id trimmed before deduplication, active flag labelled."""
    return record_type_dimension(read_log(spark, root, "record_type"), resolve_run_ts(spark, run_ts))


# ---------------------------------------------------------------- user

def user_dimension(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return project(current(log), [
        ("idUsuario", "id"),
        ("idContato", fill_text("contactid")),
        ("nomeCompleto", "name"),
        ("primeiroNome", "firstname"),
        ("ultimoNome", "lastname"),
        ("sobre", fill_text("aboutme")),
        ("email", fill_text("email")),
        ("telefone", first_present("mobilephone", "phone")),
        ("outroTelefone", fill_text("phone")),
        ("tipoDeUsuario", "usertype"),
        ("departamento", fill_text("department")),
        ("divisao", fill_text("division")),
        ("gerencia", fill_text("gerencia__c")),
        ("matricula", fill_text("matricula__c")),
        ("ativoInativo", flag_label("isactive", *ACTIVE_INACTIVE)),
        ("ultimoLogin", "lastlogindate"),
        ("dataUltimaModificacao", "lastmodifieddate"),
        _stamp(run_ts),
    ])


def dim_user(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """CRM users read with the declared all-text schema; mobile number preferred."""
    return user_dimension(read_log(spark, root, "user", schema=USER_SCHEMA), resolve_run_ts(spark, run_ts))


# ---------------------------------------------------------------- contact

def contact_dimension(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return project(current(log), [
        ("idContato", "id"),
        ("idConta", "accountid"),
        ("titulo", fill_text("title")),
        ("saudacao", fill_text("salutation")),
        ("nomeCompleto", "name"),
        ("primeiroNome", fill_text("firstname")),
        ("ultimoNome", fill_text("lastname")),
        ("email", fill_text("email")),
        ("telefone", first_present("mobilephone", "phone")),
        ("outroTelefone", fill_text("phone")),
        ("endereco", fill_text("mailingstreet")),
        ("cidade", fill_text("mailingcity")),
        ("estado", fill_text("mailingstate")),
        ("cep", fill_text("mailingpostalcode")),
        ("pais", fill_text("mailingcountry")),
        ("carteira", fill_text("carteira__c")),
        ("regional", fill_text("regional__c")),
        ("departamento", fill_text("department")),
        ("ultimaAtividade", fill_text("lastactivitydate")),
        ("foiDeletado", flag_label("isdeleted")),
        ("dataUltimaModificacao", "lastmodifieddate"),
        _stamp(run_ts),
    ])


def dim_contact(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Contacts with phone fallback, mailing address and defaults."""
    return contact_dimension(read_log(spark, root, "contact"), resolve_run_ts(spark, run_ts))


# ---------------------------------------------------------------- distributor

def distributor_dimension(accounts: DataFrame, type_ids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Accounts whose *current* version has a distributor record type.

    ``type_ids`` is a one-column frame ``type_id``; matching is exact, so NULL
    never matches. It is a semi join, so the account side is never multiplied.
    """
    cur = current(accounts)
    kept = cur.join(type_ids, cur["recordtypeid"] == type_ids["type_id"], "left_semi")
    return project(kept, [
        ("idDistribuidora", "id"),
        ("nomeDistribuidora", "name"),
        ("cnpjDistribuidora", fill_text("cnpj__c")),
        ("cidadeDistribuidora", fill_text("shippingcity")),
        ("estadoDistribuidora", fill_text("shippingstate")),
        _stamp(run_ts),
    ])


def dim_distributor(spark: SparkSession, root: str, run_ts=None, type_id: str | None = None) -> DataFrame:
    """Distribution utilities: accounts whose current version has the distributor type."""
    types = type_id_frame(spark, read_log(spark, root, "record_type"), type_id)
    return distributor_dimension(read_log(spark, root, "account"), types, resolve_run_ts(spark, run_ts))


# ---------------------------------------------------------------- account

ACCOUNT_TEXT = [
    ("contaContrato", "conta_contrato__c"), ("naturezaDaUc", "natureza_da_unidade_consumidora__c"),
    ("origemConta", "accountsource"), ("statusConta", "status__c"), ("cnpj", "cnpj__c"),
    ("razaoSocial", "razao_social__c"), ("nomeFantasia", "nome_fantasia__c"), ("cpf", "cpf__c"),
    ("enderecoCobranca", "billingstreet"), ("cidadeCobranca", "billingcity"), ("ufCobranca", "billingstate"),
    ("cepCobranca", "billingpostalcode"), ("cidadeFornecimento", "shippingcity"),
    ("ufFornecimento", "shippingstate"), ("email", "email__c"), ("telefone", "phone"),
]


def account_dimension(accounts: DataFrame, regions: DataFrame, contacts: DataFrame, record_types: DataFrame,
                      type_ids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Current non-distributor accounts with typed measures and four lookups.

    ``regions``, ``contacts`` and ``record_types`` are the built dimensions. The
    parent lookup goes to the current version of any account (a distributor can
    be a parent); the children of a retail chain are spread over all tasks.
    Accounts with a NULL record type are excluded, like distributors.
    """
    cur = current(accounts)
    kept = shaped_accounts(cur, type_ids, run_ts)
    parents = cur.select("id", "name", "cnpj__c")
    out = lookup_join(kept, [
        (parents, "__parentid", "id", [("idContaPai", "id"), ("nomeContaPai", "name"), ("cnpjContaPai", "cnpj__c")]),
        (regions, "__region", "idRegional", [("nomeRegional", "nomeRegional")]),
        (contacts, "__contact", "idContato", [("nomeCompleto", "nomeCompleto")]),
        (record_types, "__recordtype", "idTipodeRegistro", [("nomeTipodeRegistro", "nomeTipodeRegistro")]),
    ], hot={"__parentid": hot_keys(accounts, "parentid", accounts.select("id", "name", "cnpj__c"))})
    return out.drop("__parentid", "__region", "__contact", "__recordtype")


def represented_accounts(accounts: DataFrame, contacts: DataFrame, type_ids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The accounts of :func:`account_dimension` with their representative's name as the only lookup."""
    kept = shaped_accounts(current(accounts), type_ids, run_ts)
    return lookup_join(kept, [(contacts, "__contact", "idContato", [("nomeCompleto", "nomeCompleto")])])


def shaped_accounts(cur: DataFrame, type_ids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Current accounts that are no distributors, named and typed, with the keys of their lookups (``__…``)."""
    shaped = project(cur, [
        ("idConta", "id"),
        ("nomeConta", "name"),
        *[(o, fill_text(s)) for o, s in ACCOUNT_TEXT],
        ("numeroUcs", to_int("numero_de_ucs__c")),
        ("quantFuncionarios", to_int("numberofemployees")),
        ("parceiro", flag_label("ispartner")),
        ("clienteVip", flag_label("cliente_vip__c")),
        ("classeTensao", fill_text("classe_de_tensao__c")),
        ("modalidadeTarifaria", fill_text("modalidade_tarifaria__c")),
        ("fornecedorDeEnergia", fill_text("fornecedor_de_energia__c")),
        ("submercado", fill_text("submercado__c")),
        ("iar", to_float("iar__c")),
        ("volumeMwm", to_float("volume_mwm__c")),
        ("consumoTotalKwh", to_float("consumo_total_kwh__c")),
        ("demandaTotalKw", to_float("demanda_total_kw__c")),
        ("observacoes", fill_text("observacoes_gerais__c")),
        ("foiDeletado", flag_label("isdeleted")),
        ("dataUltimaModificacao", "lastmodifieddate"),
        _stamp(run_ts),
        ("__parentid", "parentid"),
        ("__region", "regionalpesquisa__c"),
        ("__contact", "contato_representante__c"),
        ("__recordtype", "recordtypeid"),
    ])
    return (shaped.where(F.col("__recordtype").isNotNull())
            .join(type_ids, F.col("__recordtype") == type_ids["type_id"], "left_anti"))


def dim_account(spark: SparkSession, root: str, run_ts=None, type_id: str | None = None) -> DataFrame:
    """Account dimension: built after the region, contact and record-type dimensions."""
    run_ts = resolve_run_ts(spark, run_ts)
    record_log = read_log(spark, root, "record_type")
    return account_dimension(
        read_log(spark, root, "account"),
        region_dimension(read_log(spark, root, "region"), run_ts),
        contact_dimension(read_log(spark, root, "contact"), run_ts),
        record_type_dimension(record_log, run_ts),
        type_id_frame(spark, record_log, type_id),
        run_ts,
    )


# ---------------------------------------------------------------- task

TASK_TEXT = [
    ("assunto", "subject"), ("descricao", "description"), ("idconta", "accountid"),
    ("faseAtual", "fase_atual__c"), ("statusTarefa", "status"), ("statusAgendamento", "status__c"),
    ("motivoNaoRealizado", "motivo_nao_realizado__c"), ("prioridade", "priority"),
    ("observacao", "observasao_de_conclusao__c"), ("tipo", "type"), ("subtipo", "tasksubtype"),
    ("submercado", "submercado__c"),
]


def task_dimension(log: DataFrame, users: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Tasks: display dates, labelled flags, owner and creator names from ``users``."""
    text = dict(TASK_TEXT)
    shaped = project(current(log), [
        ("idTarefa", fill_text("id")),
        ("dataCriacao", iso_display("createddate")),
        ("dataTarefa", iso_display("activitydate", with_time=False)),
        *[(o, fill_text(text[o])) for o in ("assunto", "descricao", "idconta", "faseAtual", "statusTarefa",
                                             "statusAgendamento", "motivoNaoRealizado", "prioridade",
                                             "observacao", "tipo", "subtipo", "submercado")],
        ("altaPrioridade", flag_label("ishighpriority")),
        ("lembrete", flag_label("isreminderset")),
        ("datahoraLembrete", iso_display("reminderdatetime")),
        ("tarefaFechada", flag_label("isclosed")),
        ("datahoraCompletado", iso_display("completeddatetime")),
        ("foiDeletado", flag_label("isdeleted")),
        ("dataUltimaModificacao", iso_display("lastmodifieddate")),
        ("__owner", "ownerid"),
        ("__creator", "createdbyid"),
    ])
    out = lookup_join(shaped, [
        (users, "__owner", "idUsuario", [("nomeproprietario", "nomeCompleto")]),
        (users, "__creator", "idUsuario", [("criadopor", "nomeCompleto")]),
    ])
    return out.drop("__owner", "__creator").withColumn("datahoraProcessamento", stamp_col(run_ts))


def dim_task(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Task dimension: built after the user dimension."""
    run_ts = resolve_run_ts(spark, run_ts)
    users = user_dimension(read_log(spark, root, "user", schema=USER_SCHEMA), run_ts)
    return task_dimension(read_log(spark, root, "task"), users, run_ts)


# ---------------------------------------------------------------- appointment

APPOINTMENT_TEXT = [
    ("assunto", "subject"), ("descricao", "description"), ("statuscompromisso", "status__c"),
    ("observacaoConclusao", "observasao_de_conclusao__c"), ("subTipoDeEvento", "eventsubtype"),
    ("tipoGrupoDeEvento", "groupeventtype"), ("tipo", "type"), ("faseatual", "fase_atual__c"),
    ("local", "location"), ("submercado", "submercado__c"), ("motivoNaoRealizado", "motivo_nao_realizado__c"),
    ("mostrarComo", "showas"),
]


def appointment_dimension(log: DataFrame, users: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Calendar events: display dates, duration (missing is 0), flags, owner and creator."""
    shaped = project(current(log), [
        ("idCompromisso", "id"),
        ("idConta", "accountid"),
        *[(o, fill_text(s)) for o, s in APPOINTMENT_TEXT],
        ("dataCriacaoCompromisso", iso_display("createddate")),
        ("dataCompromisso", iso_date_display("activitydate")),
        ("dataHoraCompromisso", iso_display("activitydatetime")),
        ("dataHoraInicioCompromisso", iso_display("startdatetime")),
        ("dataFimCompromisso", iso_date_display("enddate")),
        ("dataHoraFimCompromisso", iso_display("enddatetime")),
        ("dataUltimaModificacao", iso_display("lastmodifieddate")),
        ("duracaoEmMinutos", to_int("durationinminutes", default="0")),
        ("visaoParticipante", flag_label("ischild")),
        ("foiDeletado", flag_label("isdeleted")),
        ("__owner", "ownerid"),
        ("__creator", "createdbyid"),
    ])
    out = lookup_join(shaped, [
        (users, "__owner", "idUsuario", [("nomeproprietario", "nomeCompleto")]),
        (users, "__creator", "idUsuario", [("criadopor", "nomeCompleto")]),
    ])
    return out.drop("__owner", "__creator").withColumn("datahoraProcessamento", stamp_display_col(run_ts))


def dim_appointment(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Appointment dimension: built after the user dimension."""
    run_ts = resolve_run_ts(spark, run_ts)
    users = user_dimension(read_log(spark, root, "user", schema=USER_SCHEMA), run_ts)
    return appointment_dimension(read_log(spark, root, "appointment"), users, run_ts)


def appointment_links_dimension(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Calendar events with raw dates and their contact and opportunity links."""
    return project(current(log), [
        ("idCompromisso", "id"),
        ("assunto", fill_text("subject")),
        ("descricao", fill_text("description")),
        ("statuscompromisso", fill_text("status__c")),
        ("obervacaoConclusao", fill_text("observasao_de_conclusao__c")),
        ("subTipoDeEvento", fill_text("eventsubtype")),
        ("tipoGrupoDeEvento", fill_text("groupeventtype")),
        ("tipo", fill_text("type")),
        ("submercado", fill_text("submercado__c")),
        ("dataCriacaoCompromisso", "createddate"),
        ("dataCompromisso", "activitydate"),
        ("dataHoraCompromisso", "activitydatetime"),
        ("dataHoraInicioCompromisso", "startdatetime"),
        ("dataFimCompromisso", "enddate"),
        ("dataHoraFimCompromisso", "enddatetime"),
        ("duracaoEmMinutos", to_int("durationinminutes")),
        ("contato", fill_text("whoid")),
        ("oportunidade", fill_text("whatid")),
        ("motivoNaoRealizado", fill_text("motivo_nao_realizado__c")),
        ("mostrarComo", fill_text("showas")),
        ("qtdOportunidades", fill_text("whatcount")),
        ("qtdContatos", fill_text("whocount")),
        ("visaoParticipante", flag_label("ischild")),
        ("foiDeletado", flag_label("isdeleted")),
        ("dataUltimaModificacao", "lastmodifieddate"),
        _stamp(run_ts),
    ])


def dim_appointment_links(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Appointment link table, kept apart from the appointment dimension."""
    return appointment_links_dimension(read_log(spark, root, "appointment"), resolve_run_ts(spark, run_ts))


# ---------------------------------------------------------------- portfolio

def portfolio_dimension(log: DataFrame, regions: DataFrame, representatives: DataFrame, distributors: DataFrame,
                        run_ts: dt.datetime, order_by=("lastmodifieddate",), tie_break=None) -> DataFrame:
    """Sales portfolios: current version of each, with representative, region and distributor.

    ``log`` has the portfolio columns ``id, name, lastactivitydate, isdeleted,
    lastmodifieddate, regional__c, representante_de_venda__c, distribuidora__c``.
    Each lookup is ``(id, name)``: ``regions(idRegional, nomeRegional)``,
    ``representatives(idUsuario, nomeCompleto)``, ``distributors(idDistribuidora,
    nomeDistribuidora)``. Ids come from the lookup side, so a dangling key turns
    both id and name into 'N/A'.
    """
    from zonemart.operators.latest import latest_per_key

    cur = latest_per_key(log, ["id"], list(order_by), tie_break)
    shaped = project(cur, [
        ("idCarteira", "id"), ("nomeCarteira", "name"),
        ("__rep", "representante_de_venda__c"), ("__reg", "regional__c"), ("__dist", "distribuidora__c"),
        ("ultimaAtividade", fill_text("lastactivitydate")), ("foiDeletado", flag_label("isdeleted")),
        ("dataUltimaModificacao", "lastmodifieddate"),
    ])
    joined = lookup_join(shaped, [
        (representatives, "__rep", "idUsuario", [("__rep_id", "idUsuario"), ("__rep_name", "nomeCompleto")]),
        (regions, "__reg", "idRegional", [("__reg_id", "idRegional"), ("__reg_name", "nomeRegional")]),
        (distributors, "__dist", "idDistribuidora", [("__dist_id", "idDistribuidora"),
                                                     ("__dist_name", "nomeDistribuidora")]),
    ])
    return joined.select(
        "idCarteira", "nomeCarteira",
        fill_text("__rep_id").alias("idrepresentanteDeVenda"), fill_text("__rep_name").alias("representanteDeVenda"),
        fill_text("__reg_id").alias("idRegional"), fill_text("__reg_name").alias("regional"),
        fill_text("__dist_id").alias("idDistribuidora"), fill_text("__dist_name").alias("distribuidora"),
        "ultimaAtividade", "foiDeletado", "dataUltimaModificacao", stamp_col(run_ts).alias("datahoraProcessamento"),
    )


# ---------------------------------------------------------------- leads and quoted energy

# How the two dimensions below read a source field; every one of them is text in the log.
_READ = {"as is": F.col, "text": fill_text, "count": to_int, "measure": to_float, "flag": flag_label}


def topics_dimension(log: DataFrame, topics: dict[str, dict[str, tuple]], run_ts: dt.datetime) -> DataFrame:
    """Current version of each record, with its fields grouped by topic.

    ``topics`` maps topic to field to (how to read it, source column, …). Output columns are named
    ``topic_field``. Of several source columns the first that is present counts. An export may
    lack any source column but the id and the version; its field then reads as missing.
    """
    sources = {c for fields in topics.values() for _, *columns in fields.values() for c in columns}
    latest = current(log)
    latest = latest.withColumns({c: F.lit(None).cast("string") for c in sources - set(latest.columns)})
    shaped = [(f"{topic}_{field}", first_present(*columns) if len(columns) > 1 else _READ[how](*columns))
              for topic, fields in topics.items() for field, (how, *columns) in fields.items()]
    return project(latest, [*shaped, _stamp(run_ts)])


RECORD = {"excluido": ("flag", "isdeleted"), "modificado_em": ("as is", "lastmodifieddate")}

# What a seller asks about a lead: how far the deal is, who the company is and whom to call
# there, how it buys energy today, and how much it uses (peak hours apart).
LEAD_TOPICS = {
    "lead": {
        "id": ("as is", "id"), "nome": ("as is", "name"), "situacao": ("text", "status"),
        "qualificado": ("flag", "qualificado__c"), "convertido": ("flag", "isconverted"), "convertido_em": ("text", "converteddate"),
        "origem": ("text", "leadsource"), "motivo": ("text", "motivo__c"), "notas": ("text", "observacoes_gerais__c"),
    },
    "contato": {
        "cargo": ("text", "title"), "email": ("text", "email"),
        "celular": ("text", "mobilephone", "phone"), "fone": ("text", "phone", "mobilephone"),
    },
    "empresa": {
        "cnpj": ("text", "cnpj__c"), "cpf": ("text", "cpf__c"), "nome": ("text", "nome_fantasia__c", "company"),
        "razao": ("text", "company"), "setor": ("text", "industry"), "porte": ("text", "tipo_cliente__c"),
        "pessoas": ("count", "numberofemployees"), "unidades": ("count", "numero_de_ucs__c"), "site": ("text", "website"),
    },
    "local": {
        "pais": ("text", "country"), "estado": ("text", "state"), "cidade": ("text", "city"), "rua": ("text", "street"),
        "cep": ("text", "postalcode"),
    },
    "compra": {
        "fornecedor": ("text", "fornecedor_de_energia__c"), "distribuidora": ("text", "distribuidora__c"),
        "contrato": ("text", "conta_contrato__c"), "contrato_ate": ("text", "data_de_vigencia_contrato__c"),
        "tarifa": ("text", "modalidade_tarifaria__c"), "tensao": ("text", "classe_de_tensao__c"), "gerador": ("text", "utiliza_gerador__c"),
    },
    "uso": {
        "mwm": ("measure", "volume_mwm__c"), "gasto_reais": ("measure", "consumo_em_reais__c"), "energia": ("measure", "consumo_de_energia__c"),
        "total_kwh": ("measure", "consumo_total_kwh__c"), "ponta_kwh": ("measure", "consumo_ponta_kwh__c"),
        "fora_ponta_kwh": ("measure", "consumo_fora_ponta_kwh__c"), "total_kw": ("measure", "demanda_total_kw__c"),
        "ponta_kw": ("measure", "demanda_ponta__c"), "fora_ponta_kw": ("measure", "demanda_fora_ponta_kw__c"),
    },
    "registro": {**RECORD, "criado_em": ("text", "createddate")},
}

# One amount of energy in a quote: what is offered, for when, and at what price.
ENERGY_AMOUNT_TOPICS = {
    "oferta": {"id": ("as is", "id"), "cotacao": ("text", "cotacao__c"), "nome": ("as is", "name")},
    "entrega": {"meses": ("text", "meses__c"), "ano": ("text", "ano__c")},
    "energia": {"preco": ("measure", "preco__c"), "mwm": ("measure", "montante_mwm__c")},
    "registro": RECORD,
}


def lead_dimension(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return topics_dimension(log, LEAD_TOPICS, run_ts)


def energy_amount_dimension(log: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return topics_dimension(log, ENERGY_AMOUNT_TOPICS, run_ts)


def dim_lead(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Lead dimension from the ``crm_lead`` log."""
    return lead_dimension(read_log(spark, root, "lead", all_columns=True), resolve_run_ts(spark, run_ts))


def dim_energy_amount(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Energy-amount dimension from the ``crm_energy_amount`` log."""
    return energy_amount_dimension(read_log(spark, root, "energy_amount", all_columns=True),
                                   resolve_run_ts(spark, run_ts))
