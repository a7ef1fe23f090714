"""Run context shared by every job: run time, processing stamps and lake paths.

Nothing else in the library reads the clock. A job gets one ``run_ts`` and stamps
every table it writes with it, so a rerun with the same inputs and ``run_ts``
writes identical tables and a backfill is just a run with an older ``run_ts``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Processing stamps are written in Brasília wall-clock time: UTC minus three hours,
# with no daylight saving.
STAMP_OFFSET = dt.timedelta(hours=-3)

# Run time used when a caller gives none and the session sets no
# ``zonemart.run_ts``; a fixed value keeps results reproducible.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 3, 0, 0)

RUN_TS_CONF = "zonemart.run_ts"


def resolve_run_ts(spark: SparkSession | None = None, run_ts: dt.datetime | str | None = None) -> dt.datetime:
    """Return the run time: the argument, else the session setting, else the default."""
    if run_ts is None and spark is not None:
        run_ts = spark.conf.get(RUN_TS_CONF, None)
    if run_ts is None:
        return DEFAULT_RUN_TS
    if isinstance(run_ts, str):
        return dt.datetime.fromisoformat(run_ts.replace("Z", ""))
    if isinstance(run_ts, dt.date) and not isinstance(run_ts, dt.datetime):
        return dt.datetime(run_ts.year, run_ts.month, run_ts.day)
    return run_ts


def local_stamp(run_ts: dt.datetime) -> dt.datetime:
    """Run time shifted to UTC-3 and truncated to whole seconds."""
    return (run_ts + STAMP_OFFSET).replace(microsecond=0, tzinfo=None)


def stamp_text(run_ts: dt.datetime) -> str:
    return local_stamp(run_ts).strftime("%Y-%m-%d %H:%M:%S")


def stamp_col(run_ts: dt.datetime) -> Column:
    """The processing stamp as a ``timestamp_ntz`` literal (time-zone independent)."""
    return F.lit(stamp_text(run_ts)).cast("timestamp_ntz")


def stamp_display_col(run_ts: dt.datetime, fmt: str = "%d/%m/%Y %H:%M") -> Column:
    """The processing stamp rendered as display text."""
    return F.lit(local_stamp(run_ts).strftime(fmt))


def resolve_date(run_date: dt.date | str | None, run_ts: dt.datetime | None = None) -> dt.date:
    """Run date: the argument, else the local date of ``run_ts``."""
    if run_date is None:
        return local_stamp(run_ts or DEFAULT_RUN_TS).date()
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    if isinstance(run_date, dt.datetime):
        return run_date.date()
    return run_date


def table_path(root: str, name: str) -> str:
    """Location of a table under a lake root: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; it must be on storage that
    every executor and the driver can reach. Only a local-mode session (tests, a
    laptop) that leaves it unset gets a private temporary folder; on a cluster an
    unset folder is an error rather than a silent machine-local path.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    import tempfile

    local = tempfile.mkdtemp(prefix="zonemart-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root, unique to this call."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
