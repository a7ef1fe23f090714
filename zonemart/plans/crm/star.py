"""Rebuild of the whole sales star schema, in dependency order.

Each step writes a new version of its table and makes it current in one step, so a
step that fails leaves its previous table intact. Later steps read the tables
written by earlier ones (as the separate jobs of a scheduled pipeline would),
which also keeps every step's plan short.
One ``run_ts`` stamps every table, so a rerun with the same inputs and run time
writes identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonemart.context import resolve_run_ts, scratch_path
from zonemart.operators.relational import hot_keys
from zonemart.plans.crm.dims import (
    account_dimension,
    appointment_dimension,
    appointment_links_dimension,
    contact_dimension,
    distributor_dimension,
    record_type_dimension,
    region_dimension,
    task_dimension,
    user_dimension,
)
from zonemart.plans.crm.facts import activity_fact, ods_current, opportunity_quote_pairs_frame
from zonemart.plans.crm.logs import USER_SCHEMA, read_log, type_id_frame
from zonemart.sources.sinks import replace_table
from zonemart.sources.versions import read_table

# Steps in the order they run; each needs only tables of earlier steps.
STEPS = [
    "ods_current_opportunity", "ods_current_quote", "dim_region", "dim_record_type", "dim_user", "dim_contact",
    "dim_distributor", "dim_account", "dim_task", "dim_appointment", "dim_appointment_links", "fact_activity",
    "opportunity_quote_pairs",
]


def refresh_star_schema(spark: SparkSession, root: str, target: str | None = None, run_ts=None,
                        type_id: str | None = None, parallel: int = 4) -> DataFrame:
    """Rebuilds every current-state table, dimension and fact under ``target``.

    Steps run in three waves; the steps of a wave need only tables of earlier
    waves, so they are submitted together (``parallel`` at a time) and share the
    cluster. Returns one row per step: ``tabela`` (the step) and ``linhas``
    (rows it wrote).
    """
    from concurrent.futures import ThreadPoolExecutor

    run_ts = resolve_run_ts(spark, run_ts)
    target = (target or scratch_path(spark, "star")).rstrip("/")
    written: dict[str, int] = {}

    def out(name: str) -> DataFrame:
        return read_table(spark, f"{target}/{name}")

    def log(entity: str, **kw) -> DataFrame:
        return read_log(spark, root, entity, **kw)

    record_log = log("record_type")
    types = type_id_frame(spark, record_log, type_id)
    waves = [
        {
            "ods_current_opportunity": lambda: ods_current(log("opportunity", all_columns=True), run_ts),
            "ods_current_quote": lambda: ods_current(log("quote", all_columns=True), run_ts),
            "dim_region": lambda: region_dimension(log("region"), run_ts),
            "dim_record_type": lambda: record_type_dimension(record_log, run_ts),
            "dim_user": lambda: user_dimension(log("user", schema=USER_SCHEMA), run_ts),
            "dim_contact": lambda: contact_dimension(log("contact"), run_ts),
            "dim_distributor": lambda: distributor_dimension(log("account"), types, run_ts),
            "dim_appointment_links": lambda: appointment_links_dimension(log("appointment"), run_ts),
        },
        {
            "dim_account": lambda: account_dimension(log("account"), out("dim_region"), out("dim_contact"),
                                                     out("dim_record_type"), types, run_ts),
            "dim_task": lambda: task_dimension(log("task"), out("dim_user"), run_ts),
            "dim_appointment": lambda: appointment_dimension(log("appointment"), out("dim_user"), run_ts),
            "opportunity_quote_pairs": lambda: opportunity_quote_pairs_frame(
                out("ods_current_opportunity").drop("datahoraPreProcessamento"),
                out("ods_current_quote").drop("datahoraPreProcessamento"), run_ts),
        },
        {
            "fact_activity": lambda: activity_fact(
                out("dim_account"), out("dim_task"), out("dim_appointment"), run_ts,
                hot_keys(out("dim_task").select("idconta").union(out("dim_appointment").select("idConta")), "idconta",
                         out("dim_account").select("idConta", "nomeConta"))),
        },
    ]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for wave in waves:
            futures = {name: pool.submit(lambda n=name, build=build: replace_table(build(), f"{target}/{n}"))
                       for name, build in wave.items()}
            for name, future in futures.items():
                written[name] = future.result()
    rows = [(name, written[name]) for name in STEPS]
    return spark.createDataFrame(rows, "tabela string, linhas bigint")
