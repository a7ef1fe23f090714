"""File scans: CSV, Parquet trees, dated drops and catalog tables.

Every scan is one Spark relation over all matching files, so the file listing,
schema merge and reads are spread over the cluster and the optimizer can push
filters and column pruning into it. Dated drops live in folders such as
``feed/yyyy/MM/dd/HH/mm/ss/file``; a run reads a day by globbing its folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from zonemart.functions.columns import wall_clock

CORRUPT_COLUMN = "_corrupt_record"


class EmptySourceError(RuntimeError):
    """Raised when a source has no readable file."""


def scan_csv(spark: SparkSession, path: str | Sequence[str], sep: str = ";", encoding: str = "UTF-8",
             schema: StructType | None = None) -> DataFrame:
    """CSV with a header and '"' quoting; types inferred unless a schema is given."""
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding).option("quote", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_csv_strings(spark: SparkSession, path: str | Sequence[str], sep: str = ";",
                     encoding: str = "ISO-8859-1") -> DataFrame:
    """CSV with a header, every column as text so leading zeros survive."""
    return (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
            .option("inferSchema", False).csv(path))


def scan_csv_headerless(spark: SparkSession, path: str | Sequence[str], names: Sequence[str], sep: str = ";",
                        encoding: str = "ISO-8859-1", infer: bool = True) -> DataFrame:
    """Headerless CSV, columns named by position."""
    df = (spark.read.option("header", False).option("sep", sep).option("encoding", encoding)
          .option("inferSchema", infer).csv(path))
    return df.toDF(*names[: len(df.columns)])


def scan_csv_tolerant(spark: SparkSession, path: str | Sequence[str], schema: StructType, sep: str = ";",
                      encoding: str = "ISO-8859-1", header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Reads past malformed lines and returns ``(good_rows, rejects)``.

    A line with too few or too many fields is a reject; rejects keep the raw text
    in ``_corrupt_record`` so nothing is silently lost. The parsed rows are
    checkpointed once (to the shared checkpoint folder): Spark cannot query the
    reject marker straight from the files, and both outputs then read the same
    parse instead of parsing twice.
    """
    from zonemart.context import checkpoint_root

    checkpoint_root(spark)
    full = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
    df = (spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
          .schema(full).csv(path)).checkpoint(eager=True)
    good = df.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = df.where(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)
    return good, bad


def scan_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def scan_parquet_schema(spark: SparkSession, path: str | Sequence[str], schema: StructType) -> DataFrame:
    """Reads only the declared columns; a declared column missing from a file reads as NULL.

    Files are read by column name, so extra columns are pruned at the scan.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).parquet(*paths)


def scan_parquet_tree(spark: SparkSession, root: str | Sequence[str], skip_corrupt: bool = False,
                      schema: StructType | None = None) -> DataFrame:
    """All files under ``root`` at any depth, whatever their names, as one Parquet scan.

    Columns are matched by name across files (schema merge), so a file with
    reordered or extra columns cannot misalign the union. An unreadable file fails
    the job unless ``skip_corrupt`` is set. Raises :class:`EmptySourceError` when
    there is no readable file.
    """
    paths = [root] if isinstance(root, str) else list(root)
    reader = (spark.read.option("recursiveFileLookup", True)
              .option("ignoreCorruptFiles", skip_corrupt))
    reader = reader.schema(schema) if schema is not None else reader.option("mergeSchema", True)
    try:
        df = reader.parquet(*paths)
    except Exception as exc:  # listing or footer failure: report as an empty source
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            raise EmptySourceError(f"no readable Parquet file under {paths}") from exc
        raise
    if schema is not None and not df.inputFiles():
        raise EmptySourceError(f"no Parquet file under {paths}")
    return df


def drop_glob(root: str, feed: str, run_date: dt.date | None, file_name: str = "*") -> str:
    """Glob for the drops of one day (``feed/yyyy/MM/dd/*/*/*/name``) or all of them."""
    base = f"{root.rstrip('/')}/{feed.strip('/')}"
    if run_date is None:
        return f"{base}/*/*/*/*/*/*/{file_name}"
    return f"{base}/{run_date:%Y/%m/%d}/*/*/*/{file_name}"


def scan_drops(spark: SparkSession, root: str, feed: str, run_date: dt.date | None, file_name: str = "*",
               fmt: str = "csv", **options) -> DataFrame:
    """Every drop of ``run_date`` (or of all days when it is None), as one scan."""
    path = drop_glob(root, feed, run_date, file_name)
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path)


def drop_date(source_file: str = "source_file", prefix: str | None = None):
    """Column: the folder date ``yyyy/MM/dd`` of a dated drop path, as a date.

    With ``prefix`` the date is the three folders right after it; without, the
    first ``yyyy/MM/dd`` run in the path.
    """
    c = F.col(source_file)
    if prefix:
        pattern = rf"{prefix.strip('/')}/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/"
    else:
        pattern = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/"
    text = F.concat_ws("-", F.regexp_extract(c, pattern, 1), F.regexp_extract(c, pattern, 2),
                       F.regexp_extract(c, pattern, 3))
    return F.try_to_date(text, "yyyy-MM-dd")


def drop_time(source_file: str = "source_file", prefix: str | None = None):
    """Column: the landing time ``yyyy/MM/dd/HH/mm/ss`` of a dated drop path (wall clock)."""
    head = rf"{prefix.strip('/')}/" if prefix else "/"
    pattern = head + r"([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/"
    return wall_clock(F.col(source_file), pattern)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the session catalog."""
    return spark.table(name)


def landed_on(day: dt.date | str, prefix: str, source_file: str = "source_file") -> Column:
    """Condition: the row comes from a drop of ``day`` under ``prefix``.

    The path comparison reaches the Parquet scan, which skips the row groups of
    other days; paths that do not begin with ``prefix`` are judged by their date alone.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    path, prefix = F.col(source_file), prefix.strip("/") + "/"
    in_folder = path.startswith(f"{prefix}{day:%Y/%m/%d}/") | ~path.startswith(prefix)
    return in_folder & (drop_date(source_file, prefix) == F.lit(day))
