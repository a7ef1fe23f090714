"""Health checks and point-in-time views of the CRM change logs.

All checks run over whole logs as aggregations: they pre-aggregate on the map
side before any shuffle, so a record, a reference value or a group of repeated
rows holding a large share of a log never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart.functions.columns import iso_wall_clock
from zonemart.operators.latest import as_of, current_state, latest_per_key
from zonemart.operators.profile import null_percentages
from zonemart.plans.crm.logs import ENTITIES, current, log_table, read_log
from zonemart.sources.files import drop_time

# Default moment for the point-in-time account view (same text form as the versions).
DEFAULT_AS_OF = "2023-06-30T23:59:59.000+0000"


def latest_per_key_account(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one newest version per account id, all columns unchanged.

    Order: ``lastmodifieddate`` as text, greatest first, NULL last; then the
    greater ``source_file``; then every other column as text, greatest first.
    """
    return current_state(read_log(spark, root, "account"))


def account_state_as_of(spark: SparkSession, root: str, moment: str = DEFAULT_AS_OF) -> DataFrame:
    """The version of every account that was current at ``moment``."""
    return as_of(read_log(spark, root, "account"), moment)


def account_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of NULLs per column of the current account state, in table order."""
    return null_percentages(current(read_log(spark, root, "account")))


# ---------------------------------------------------------------- version ties

def text_digest(columns: list[str]) -> Column:
    """128 bits of the SHA-256 of several text columns, to tell rows apart.

    A hash of the byte lengths (-1 for NULL) goes before the joined texts, so NULL and ''
    stay apart, and so do texts that differ only in where one column ends and the next begins.
    """
    lengths = F.xxhash64(*[F.coalesce(F.octet_length(c), F.lit(-1)) for c in columns])
    return F.unhex(F.substring(F.sha2(F.concat_ws(",", lengths.cast("string"), F.concat_ws("", *columns)), 256), 1, 32))


def version_ties(log: DataFrame, table: str, trim_id: bool = False) -> DataFrame:
    """Records whose newest non-NULL version is shared by two or more distinct rows.

    Plan: distinct rows (map-side combined), then rows per (id, version), then the
    greatest version per id; three aggregations, no window and no join, so a
    record with very many versions is reduced before it is shuffled. Besides
    id and version only a digest of the row is shuffled, however wide the log.
    """
    if trim_id:
        log = log.withColumn("id", F.trim("id"))
    distinct = (log.where(F.col("lastmodifieddate").isNotNull())
                .select("id", "lastmodifieddate", text_digest(log.columns).alias("__row")).distinct())
    per_version = distinct.groupBy("id", "lastmodifieddate").agg(F.count(F.lit(1)).alias("n"))
    newest = per_version.groupBy("id").agg(
        F.max(F.struct(F.col("lastmodifieddate").alias("versao"), F.col("n").alias("linhas"))).alias("newest"))
    return newest.select(F.lit(table).alias("tabela"), "id", "newest.*").where(F.col("linhas") >= 2)


def crm_version_ties(spark: SparkSession, root: str) -> DataFrame:
    """Version ties across the nine CRM logs."""
    parts = [version_ties(read_log(spark, root, e), log_table(e), trim_id=(e == "record_type")) for e in ENTITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- log profile

LATE_AFTER_HOURS = 24


def log_rows(log: DataFrame, table: str) -> DataFrame:
    """A log in a common long shape: table, id, version, landing file and a digest of the whole row.

    The digest is taken of the row as JSON text (NULL fields left out, so NULL and
    '' stay apart); rows with equal digests are exact repeats, and only the digest
    is shuffled, however wide the log.
    """
    return log.select(F.lit(table).alias("tabela"), F.col("id").cast("string").alias("id"),
                      F.col("lastmodifieddate").cast("string").alias("lastmodifieddate"),
                      F.col("source_file").cast("string").alias("source_file"),
                      F.sha2(F.to_json(F.struct(*[F.col(c) for c in log.columns])), 256).alias("__row"))


def log_profile(rows: DataFrame) -> DataFrame:
    """rows, records, exact repeats, NULL versions and late arrivals per log.

    ``rows`` is the union of :func:`log_rows` of every log. Each log is read once:
    rows are counted per distinct row, then per record, then per log, and every
    step is combined map-side. A version is late when the landing folder of its
    file is more than 24 hours after its modification time (read as UTC).
    """
    landed = drop_time("source_file")
    modified = iso_wall_clock("lastmodifieddate")
    late = landed > modified + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    counts = ["linhas", "versoes_nulas", "atrasadas"]
    per_row = rows.groupBy("tabela", "id", "__row").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("lastmodifieddate").isNull()).alias("versoes_nulas"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("atrasadas"),
    )
    per_id = per_row.groupBy("tabela", "id").agg(F.count(F.lit(1)).alias("distintas"), *[F.sum(c).alias(c) for c in counts])
    out = per_id.groupBy("tabela").agg(F.count("id").alias("ids"), F.sum("distintas").alias("distintas"),
                                       *[F.sum(c).alias(c) for c in counts])
    return out.select("tabela", "linhas", "ids", (F.col("linhas") - F.col("distintas")).alias("repetidas"),
                      "versoes_nulas", "atrasadas")


def crm_log_profile(spark: SparkSession, root: str) -> DataFrame:
    """Health profile of each of the nine CRM logs (every column of each log)."""
    parts = [log_rows(read_log(spark, root, e, all_columns=True), log_table(e)) for e in ENTITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return log_profile(out)


# ---------------------------------------------------------------- dangling references

# Lookup references of the CRM: (source log, column, target log).
REFERENCES = [
    ("account", "parentid", "account"),
    ("account", "regionalpesquisa__c", "region"),
    ("account", "contato_representante__c", "contact"),
    ("account", "recordtypeid", "record_type"),
    ("contact", "accountid", "account"),
    ("opportunity", "accountid", "account"),
    ("opportunity", "ownerid", "user"),
    ("quote", "opportunityid", "opportunity"),
    ("task", "accountid", "account"),
    ("task", "ownerid", "user"),
    ("appointment", "accountid", "account"),
    ("appointment", "ownerid", "user"),
]


def dangling_references(currents: dict[str, DataFrame], target_ids: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per reference: non-NULL values and values that point at no current record.

    All references are stacked into one long frame ``(reference, target, value)``
    and counted per distinct value (map-side combined, so a hot value is one row
    per task); a single anti join against the ids of every target log then finds
    the values that point nowhere. ``target_ids`` (one ``id`` column per log)
    defaults to the ids of ``currents``; a log's current records are exactly its
    distinct ids, so callers can pass those without compacting the target logs.
    """
    spark = next(iter(currents.values())).sparkSession
    stacked = []
    for src in sorted({s for s, _, _ in REFERENCES}):
        refs = [(c, t) for s, c, t in REFERENCES if s == src]
        pairs = [F.struct(F.lit(f"{log_table(src)}.{c}").alias("ref"), F.lit(t).alias("tgt"),
                          F.col(c).cast("string").alias("v")) for c, t in refs]
        stacked.append(currents[src].select(F.explode(F.array(*pairs)).alias("p")).select("p.*"))
    values = stacked[0]
    for df in stacked[1:]:
        values = values.unionByName(df)
    counted = values.where(F.col("v").isNotNull()).groupBy("ref", "tgt", "v").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for tgt in sorted({t for _, _, t in REFERENCES}):
        source = (target_ids or currents)[tgt]
        ids = source.select(F.lit(tgt).alias("t_tgt"), F.col("id").cast("string").alias("t_id"))
        targets = ids if targets is None else targets.unionByName(ids)
    targets = targets.distinct()
    missing = counted.join(targets, (counted["tgt"] == targets["t_tgt"]) & (counted["v"] == targets["t_id"]),
                           "left_anti")
    with_value = counted.groupBy("ref").agg(F.sum("n").alias("com_valor"))
    dangling = missing.groupBy("ref").agg(F.sum("n").alias("sem_alvo"))
    names = spark.createDataFrame([(f"{log_table(s)}.{c}",) for s, c, _ in REFERENCES], "referencia string")
    out = names.join(with_value, names["referencia"] == with_value["ref"], "left").drop("ref")
    out = out.join(dangling, out["referencia"] == dangling["ref"], "left").drop("ref")
    return out.select("referencia", F.coalesce("com_valor", F.lit(0)).cast("bigint").alias("com_valor"),
                      F.coalesce("sem_alvo", F.lit(0)).cast("bigint").alias("sem_alvo"))


def dangling_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Lookup references in the current CRM state that point at no current record."""
    currents, target_ids = {}, {}
    for e in sorted({t for _, _, t in REFERENCES}):
        ids = read_log(spark, root, e).select("id")
        target_ids[e] = ids.select(F.trim("id").alias("id")) if e == "record_type" else ids
    for e in sorted({s for s, _, _ in REFERENCES}):
        currents[e] = current(read_log(spark, root, e))
    return dangling_references(currents, target_ids)


# ---------------------------------------------------------------- account hierarchy

def account_root_parent(spark: SparkSession, root: str) -> DataFrame:
    """Top of each current account's parent chain, with its depth (NULL inside cycles)."""
    from zonemart.operators.hierarchy import root_of_chain

    accounts = current(read_log(spark, root, "account")).select("id", "parentid")
    walked = root_of_chain(accounts)
    return walked.select(F.col("id").alias("idConta"), F.col("root").alias("idRaiz"),
                         F.col("depth").alias("profundidade"))


def stage_stays(log: DataFrame) -> DataFrame:
    """One row per stay of a record in a stage: when it came in and left, and the days between.

    Versions without a date are left out; of several with one date the greatest
    counts, in the order of :func:`latest_per_key_account`. Consecutive versions in one stage form a
    stay; a stage entered again is a new one. The last stay of a record has no end.
    Only three columns are sorted per record, so long histories spill cheaply.
    """
    dated = log.where(F.col("lastmodifieddate").isNotNull())
    versions = latest_per_key(dated, ["id", "lastmodifieddate"], ["source_file"]).select("id", "lastmodifieddate", "stagename")
    history = Window.partitionBy("id").orderBy("lastmodifieddate")
    moved = versions.withColumns({
        "first": F.lag("lastmodifieddate").over(history).isNull(),
        "before": F.lag("stagename").over(history),
    }).where(F.col("first") | ~F.col("before").eqNullSafe(F.col("stagename")))
    stays = moved.select(
        "id", F.row_number().over(history).alias("ordem"), F.col("stagename").alias("etapa"),
        F.col("lastmodifieddate").alias("entrada"), F.lead("lastmodifieddate").over(history).alias("saida"))
    start, end = (F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd") for c in ("entrada", "saida"))
    return stays.withColumn("dias", F.datediff(end, start))


def opportunity_stage_history(spark: SparkSession, root: str) -> DataFrame:
    """How long every opportunity stayed in each sales stage, to find where deals stall."""
    return stage_stays(read_log(spark, root, "opportunity"))
