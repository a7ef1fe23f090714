"""SparkSession settings the jobs are designed for.

On a cluster the session comes from the platform; :func:`configure` only sets what
the jobs rely on. :func:`local_session` builds a small local session for tests
and single-machine runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the library relies on. Names resolve case-insensitively (the dimension
# jobs read columns written with other spelling); AQE re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions.
REQUIRED = {
    "spark.sql.caseSensitive": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
}

# Startup-only settings for sessions this library builds. Jobs build plans of
# hundreds of column expressions; capturing the Python call site of each one for
# error messages costs more than running the plan on small inputs.
STARTUP = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in REQUIRED.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "zonemart",
                  extra: dict | None = None) -> SparkSession:
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for k, v in {**REQUIRED, **STARTUP, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
