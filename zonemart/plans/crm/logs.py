"""CRM change logs: where they live and how their current state is taken.

Each log is a folder of Parquet files landed by the CRM export, one row per
version of a record, every column text. The current state of a log is its newest
version per ``id`` (see :func:`zonemart.operators.latest.current_state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from zonemart.context import table_path
from zonemart.operators.latest import current_state
from zonemart.sources.files import scan_parquet_tree

# Logs of the CRM, by entity name.
ENTITIES = ("account", "contact", "opportunity", "quote", "task", "appointment", "user", "region", "record_type")


def log_table(entity: str) -> str:
    return f"crm_{entity}"


def text_schema(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Columns of each CRM export, in export order; every column is text. Reading with
# these declared schemas needs no schema inference, matches columns by name,
# and reads a column that a file lacks as NULL.
LOG_COLUMNS = {
    "account": [
        "id", "name", "createddate", "lastmodifieddate", "isdeleted", "recordtypeid", "parentid",
        "regionalpesquisa__c", "contato_representante__c", "conta_contrato__c", "natureza_da_unidade_consumidora__c",
        "accountsource", "status__c", "cnpj__c", "razao_social__c", "nome_fantasia__c", "cpf__c", "billingstreet",
        "billingcity", "billingstate", "billingpostalcode", "shippingcity", "shippingstate", "email__c", "phone",
        "classe_de_tensao__c", "modalidade_tarifaria__c", "submercado__c", "fornecedor_de_energia__c",
        "numero_de_ucs__c", "numberofemployees", "iar__c", "volume_mwm__c", "consumo_total_kwh__c",
        "demanda_total_kw__c", "ispartner", "cliente_vip__c", "observacoes_gerais__c", "source_file",
    ],
    "contact": [
        "id", "accountid", "name", "salutation", "firstname", "lastname", "title", "email", "mobilephone", "phone",
        "mailingstreet", "mailingcity", "mailingstate", "mailingpostalcode", "mailingcountry", "carteira__c",
        "regional__c", "department", "lastactivitydate", "isdeleted", "createddate", "lastmodifieddate",
        "source_file",
    ],
    "opportunity": [
        "id", "name", "accountid", "recordtypeid", "ownerid", "stagename", "isclosed", "iswon", "isdeleted",
        "amount", "probability", "closedate", "createddate", "lastmodifieddate", "type", "leadsource",
        "regional__c", "submercado__c", "distribuidora__c", "tipo_cliente__c", "volume_mwm__c",
        "consumo_total_kwh__c", "ageindays", "fiscalyear", "fiscalquarter", "numeroproposta__c",
        "inicio_de_suprimento__c", "fim_de_suprimento__c", "description", "source_file",
    ],
    "quote": [
        "id", "name", "opportunityid", "accountid", "ownerid", "recordtypeid", "status", "createddate",
        "lastmodifieddate", "expirationdate", "grandtotal", "subtotal", "totalprice", "quotenumber",
        "lineitemcount", "discount", "preco_medio_venda__c", "volume_mwm_de_energia__c", "de_desconto_ofertado__c",
        "submercado__c", "tipo_cotacao__c", "modalidade_de_negocio__c", "isdeleted", "issyncing", "cliente_vip__c",
        "billingcity", "billingstate", "description", "source_file",
    ],
    "task": [
        "id", "accountid", "ownerid", "createdbyid", "subject", "description", "status", "status__c", "priority",
        "type", "tasksubtype", "fase_atual__c", "motivo_nao_realizado__c", "observasao_de_conclusao__c",
        "submercado__c", "createddate", "activitydate", "reminderdatetime", "completeddatetime",
        "lastmodifieddate", "ishighpriority", "isreminderset", "isclosed", "isdeleted", "source_file",
    ],
    "appointment": [
        "id", "accountid", "ownerid", "createdbyid", "whoid", "whatid", "whocount", "whatcount", "subject",
        "description", "status__c", "observasao_de_conclusao__c", "eventsubtype", "groupeventtype", "type",
        "fase_atual__c", "location", "submercado__c", "motivo_nao_realizado__c", "showas", "createddate",
        "activitydate", "activitydatetime", "startdatetime", "enddate", "enddatetime", "durationinminutes",
        "ischild", "isdeleted", "lastmodifieddate", "source_file",
    ],
    "region": ["id", "name", "distribuidora__c", "lastactivitydate", "isdeleted", "createddate", "lastmodifieddate",
               "source_file"],
    "record_type": ["id", "name", "description", "sobjecttype", "isactive", "lastmodifieddate", "source_file"],
}


def read_log(spark: SparkSession, root: str, entity: str, schema: StructType | None = None,
             skip_corrupt: bool = False, all_columns: bool = False) -> DataFrame:
    """Every landed file of one CRM log, columns matched by name.

    The log is read with ``schema``, else its declared schema. ``all_columns``
    instead merges the schemas of all files, so columns the export added later
    are kept too (for tables that pass every source column through).
    """
    if schema is None and not all_columns and entity in LOG_COLUMNS:
        schema = text_schema(LOG_COLUMNS[entity])
    if entity == "user" and schema is None and not all_columns:
        schema = USER_SCHEMA
    return scan_parquet_tree(spark, table_path(root, log_table(entity)), skip_corrupt=skip_corrupt, schema=schema)


# Declared all-text schema of the user log; a declared column absent from a file
# reads as NULL, and undeclared columns are never read.
USER_SCHEMA = text_schema([
    "id", "name", "firstname", "lastname", "usertype", "lastlogindate", "lastmodifieddate", "createddate",
    "contactid", "aboutme", "email", "mobilephone", "phone", "department", "division", "gerencia__c",
    "matricula__c", "isactive", "regional__c", "city", "state", "title", "managerid", "profileid",
    "accountid", "address", "street", "uf__c", "country", "createdbyid", "employeenumber",
    "lastreferenceddate", "lastvieweddate", "source_file",
])


def current(log: DataFrame) -> DataFrame:
    """Newest version per id (NULL versions lowest, full deterministic tie-break)."""
    return current_state(log)


def current_record_types(log: DataFrame) -> DataFrame:
    """Record types keyed by their space-trimmed id; 'X' and 'X ' are one record."""
    return current(log.withColumn("id", F.trim(F.col("id"))))


def distributor_type_ids(record_types: DataFrame, name: str = "Distribuidora", object_type: str = "Account") -> DataFrame:
    """One-column frame ``type_id``: trimmed ids of the current account record type ``name``."""
    cur = current_record_types(record_types)
    return (cur.where((F.col("name") == name) & (F.col("sobjecttype") == object_type))
            .select(F.col("id").alias("type_id")).distinct())


def type_id_frame(spark: SparkSession, record_types: DataFrame, type_id: str | None) -> DataFrame:
    """The distributor type id as a one-column frame: given, or looked up."""
    if type_id is not None:
        return spark.createDataFrame([(type_id,)], "type_id string")
    return distributor_type_ids(record_types)
