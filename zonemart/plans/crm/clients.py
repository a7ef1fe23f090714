"""Who the clients are: accounts that are one client, companies across all sources, and the sales team's record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.context import checkpoint_root
from zonemart.functions.columns import to_double
from zonemart.operators.hierarchy import root_of_chain
from zonemart.operators.latest import latest_per_key
from zonemart.plans.billing.feed import billing_rows, latest_invoices, read_lines
from zonemart.plans.crm.logs import USER_SCHEMA, current, read_log
from zonemart.plans.trades.reports import read_reports

def digits(column: str, length: int) -> Column:
    """The digits of a tax id; NULL unless there are exactly ``length``."""
    found = F.regexp_replace(column, "[^0-9]", "")
    return F.when(F.length(found) == length, found)


# ---------------------------------------------------------------- duplicates

def linked_groups(links: DataFrame) -> DataFrame:
    """Smallest ``id`` that each id reaches through shared keys: (id, grupo).

    ``links`` has one row for each id and key it carries. In each round every group points at the
    smallest group that it shares a key with, and joins the root that these pointers lead to, so at least
    half of the groups that can still grow disappear. A popular key costs one aggregation, never its pairs.
    """
    checkpoint_root(links.sparkSession)
    links = links.distinct().checkpoint()
    groups = links.select("id").distinct().withColumn("grupo", F.col("id")).checkpoint()
    while True:
        seen = links.join(groups, "id").select("key", "grupo").distinct()
        best = seen.groupBy("key").agg(F.min("grupo").alias("best"))
        pointers = seen.join(best, "key").groupBy("grupo").agg(F.min("best").alias("to")).checkpoint()
        if pointers.filter("to < grupo").isEmpty():
            return groups
        roots = root_of_chain(pointers.select("grupo", F.when(F.col("to") < F.col("grupo"), F.col("to")).alias("to")), "grupo", "to")
        groups = groups.join(roots, "grupo").select("id", F.col("root").alias("grupo")).checkpoint()


def account_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts that seem to be one client, through a shared tax id or e-mail address.

    ``grupo`` is the smallest account id of the group and ``contas`` its size, 1 for accounts that nothing links.
    """
    accounts = current(read_log(spark, root, "account")).select("id", "cnpj__c", "cpf__c", "email__c")
    email = F.lower(F.trim("email__c"))
    keys = F.array(F.concat(F.lit("cnpj "), digits("cnpj__c", 14)), F.concat(F.lit("cpf "), digits("cpf__c", 11)),
                   F.concat(F.lit("email "), F.when(F.contains(email, F.lit("@")), email)))
    checkpoint_root(spark)
    accounts = accounts.select("id", keys.alias("keys")).checkpoint()
    groups = linked_groups(accounts.select("id", F.explode("keys").alias("key")).filter("key is not null"))
    named = accounts.join(groups, "id", "left").select(F.col("id").alias("idConta"), F.coalesce("grupo", "id").alias("grupo"))
    return named.join(named.groupBy("grupo").agg(F.count("*").alias("contas")), "grupo").select("idConta", "grupo", "contas")


# ---------------------------------------------------------------- companies

def client_energy_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every company by tax id, with its accounts, invoices and energy deliveries.

    Each source is summed by company before the three are put together, so a large client
    costs one row from each task.
    """
    none = {"contas": "bigint", "faturas": "bigint", "valor_faturado": "double", "entregas": "bigint", "contratado_mwh": "double"}

    def part(rows: DataFrame, **sums: Column) -> DataFrame:
        found = rows.filter("cnpj is not null").groupBy("cnpj").agg(*[c.alias(n) for n, c in sums.items()])
        return found.select("cnpj", *[(F.col(n) if n in sums else F.lit(None)).cast(t).alias(n) for n, t in none.items()])

    accounts = current(read_log(spark, root, "account")).select(digits("cnpj__c", 14).alias("cnpj"))
    invoices = latest_invoices(billing_rows(read_lines(spark, root))).select(digits("CNPJ_C", 14).alias("cnpj"), to_double("VALOR_FATURA_F").alias("valor"))
    sides = F.array_distinct(F.array(digits("cnpj_da_parte", 14), digits("cnpj_da_contraparte", 14)))
    reports = read_reports(spark, root).select("negocio", F.date_format("data_do_fornecimento", "yyyy-MM").alias("mes"), "volume_ajustado_mwh",
                                               "cnpj_da_parte", "cnpj_da_contraparte", "source_file")
    deliveries = latest_per_key(reports, ["negocio", "mes"], ["source_file"]).select(F.explode(sides).alias("cnpj"), "volume_ajustado_mwh")
    every = (part(accounts, contas=F.count("*"))
             .union(part(invoices, faturas=F.count("*"), valor_faturado=F.sum("valor")))
             .union(part(deliveries, entregas=F.count("*"), contratado_mwh=F.sum("volume_ajustado_mwh"))))
    counts = {"contas", "faturas", "entregas"}
    return every.groupBy("cnpj").agg(*[(F.coalesce(F.sum(n), F.lit(0)) if n in counts else F.sum(n)).alias(n) for n in none])


# ---------------------------------------------------------------- sales team

def sales_scorecard_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Deals won and lost, amount won and activities of every representative by month."""
    def rows(entity: str, day: str, **counted: Column) -> DataFrame:
        log = current(read_log(spark, root, entity))
        names = ("ganhas", "perdidas", "valor_ganho", "tarefas", "compromissos")
        kept = log.filter((F.col("isdeleted").isNull() | (F.col("isdeleted") != "true")) & F.col(day).isNotNull())
        return kept.select(F.substring(day, 1, 7).alias("mes"), "ownerid", *[counted.get(n, F.lit(None).cast("double" if n == "valor_ganho" else "int")).alias(n) for n in names])

    def yes(column: str) -> Column:
        return F.coalesce(F.col(column) == "true", F.lit(False))

    one = F.lit(1)
    every = (rows("opportunity", "closedate", ganhas=F.when(yes("iswon"), one), perdidas=F.when(yes("isclosed") & ~yes("iswon"), one),
                  valor_ganho=F.when(yes("iswon"), to_double("amount")))
             .union(rows("task", "activitydate", tarefas=F.when(yes("isclosed"), one)))
             .union(rows("appointment", "activitydate", compromissos=one)))
    counts = ["ganhas", "perdidas", "tarefas", "compromissos"]
    sums = every.groupBy("mes", "ownerid").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.sum("valor_ganho").alias("valor_ganho"))
    users = current(read_log(spark, root, "user", schema=USER_SCHEMA)).select(F.col("id").alias("__user"), F.col("name").alias("vendedor"))
    return (sums.filter(" + ".join(counts) + " > 0").join(users, F.col("ownerid") == F.col("__user"), "left")
            .select("mes", "ownerid", "vendedor", "ganhas", "perdidas", "valor_ganho", "tarefas", "compromissos"))
