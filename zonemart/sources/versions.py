"""Tables that change in one step: a small commit file names the folders that make up each version.

Under the table's path, ``_versions`` holds the data of every write in a folder of its own, which
never changes, and ``_commits`` one numbered JSON file for each version. The highest number is the
current one. It appears by a rename, so whoever dies while writing leaves the version before it,
whole, and of two writers at once the later fails.

Readers go through :func:`read_table`; to Spark's own reader the folder looks empty.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation
from pyspark.sql.types import StructType

from zonemart.operators.latest import current_state


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed a version first."""


@dataclass(frozen=True)
class Version:
    """What a commit file says: folders by part of the table, the schema, and notes of the writer."""

    number: int
    parts: Mapping[str, str]
    schema: str
    notes: Mapping[str, object] = field(default_factory=dict)


class VersionedTable:
    """A table at ``path`` that readers see before or after a write, never in between."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: list[str] = []

    def _fs(self, path: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def current(self) -> Version | None:
        """The current version; None before the first."""
        fs, folder = self._fs(f"{self.path}/_commits")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json")]
        if not numbers:
            return None
        stream = fs.open(self._fs(f"{self.path}/_commits/{max(numbers):012d}.json")[1])
        try:
            return Version(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The current version, or only the named parts of it, with all that was added to them.

        If the writer noted the columns ``newest`` (key, version), only the newest row of each key.
        """
        rows, version = self.rows(parts), self.current()
        newest = version.notes.get("newest") if len(version.parts) > 1 else None
        return current_state(rows, *newest) if newest else rows

    def rows(self, parts: Iterable[str] | None = None) -> DataFrame:
        """As :meth:`read`, with every row that is stored."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no version of a table at {self.path}")
        schema = StructType.fromJson(json.loads(version.schema))
        folders = [f"{self.path}/_versions/{f}" for part, f in sorted(version.parts.items()) if parts is None or part.split("+")[0] in parts]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Make ``df`` the whole table and return its number of rows. ``df`` may read the table itself."""
        name, counter = uuid.uuid4().hex, Observation(f"rows_{uuid.uuid4().hex[:12]}")
        writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write
        before = self.current()
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.path}/_versions/{name}")
        self._made.append(name)
        self._commit(before, {"": name}, df.schema)
        return int(counter.get.get("rows", 0))

    def replace_parts(self, df: DataFrame, by: str, notes: Mapping[str, object] | None = None, add: bool = False) -> None:
        """Replace the parts named in column ``by``, or ``add`` to them; leave all others. ``by`` is not stored."""
        name, before = uuid.uuid4().hex, self.current()
        folder = f"{self.path}/_versions/{name}"
        df.hint("rebalance", by).write.partitionBy(by).parquet(folder)
        self._made.append(name)
        fs, path = self._fs(folder)
        written = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        parts = {**(before.parts if before else {}), **{w.split("=", 1)[1] + f"+{name}" * add: f"{name}/{w}" for w in written}}
        self._commit(before, parts, df.drop(by).schema, notes)

    def merge_parts(self, df: DataFrame, part: str, merged: Iterable[str], notes: Mapping[str, object] | None = None) -> None:
        """Add ``df`` to ``part``, in place of all parts named in ``merged``."""
        name, before, gone = uuid.uuid4().hex, self.current(), set(merged)
        df.write.parquet(f"{self.path}/_versions/{name}")
        self._made.append(name)
        kept = {p: f for p, f in before.parts.items() if p.split("+")[0] not in gone} if before else {}
        self._commit(before, {**kept, f"{part}+{name}": name}, df.schema, notes)

    def _commit(self, before: Version | None, parts: Mapping[str, str], schema: StructType, notes: Mapping[str, object] | None = None) -> None:
        version = Version(before.number + 1 if before else 0, parts, schema.json(), notes or {})
        fs, draft = self._fs(f"{self.path}/_commits/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(asdict(version)).encode()))
        stream.close()
        target = self._fs(f"{self.path}/_commits/{version.number:012d}.json")[1]
        if fs.exists(target) or not fs.rename(draft, target):
            fs.delete(draft, False)
            raise ConcurrentWriteError(f"version {version.number} of {self.path} was written by another job")
        self._tidy({f.split("/")[0] for v in (version, before) if v for f in v.parts.values()})

    def _tidy(self, used: set[str]) -> None:
        """Delete what this object wrote and neither the current nor the last version needs."""
        for name in [m for m in self._made if m not in used]:
            fs, folder = self._fs(f"{self.path}/_versions/{name}")
            fs.delete(folder, True)
            self._made.remove(name)

    def unused(self) -> list[str]:
        """Folders of earlier jobs that the current version doesn't need, for the storage's own clean-up."""
        version = self.current()
        used = {f.split("/")[0] for f in version.parts.values()} if version else set()
        fs, folder = self._fs(f"{self.path}/_versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return [f"{self.path}/_versions/{n}" for n in sorted(names) if n not in used]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a versioned table, or the plain Parquet table at ``path``."""
    table = VersionedTable(spark, path)
    return table.read() if table.current() else spark.read.parquet(path)
