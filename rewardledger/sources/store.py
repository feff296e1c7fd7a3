"""Output tables by day, and the folder they live in.

A ``Store`` is a folder of Parquet tables with a version for each day. A rerun replaces
its day (even with an empty result) and never touches other days, and readers see
either the old day or the new one, in all tables that belong together.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rewardledger.policy import day_range


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is unset and Spark runs in local mode, a fresh local folder
    is made and set as the checkpoint folder (on one machine every folder is
    shared). On a cluster an unset setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="rewardledger-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root, and read it back.

    The result doesn't change when the inputs do later on, and it survives a lost executor. Unlike a
    cached plan, a later job over the same paths can't pick it up by accident.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_date(schema: T.StructType) -> T.StructType:
    if "date" in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField("date", T.DateType(), True)])


def small_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows from the driver as a DataFrame, without a Python worker."""
    columns = [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(zip(*rows, strict=True), schema.fields, strict=True)]
    return spark.createDataFrame(pa.Table.from_arrays(columns, schema.fieldNames()), schema)


def at_once(jobs: list[Callable]) -> list:
    """Run small Spark jobs side by side, and return what they return."""
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        return [job.result() for job in [pool.submit(job) for job in jobs]]


VERSIONS = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("date", T.DateType()), T.StructField("commit", T.LongType()),
    T.StructField("version", T.StringType()), T.StructField("filled", T.BooleanType()),
])


class Store:
    """Tables under ``root`` whose days are replaced by new versions::

        <root>/<table>/version=<version>/date=<day>/    rows
        <root>/_versions/                               which version each day of each table has

    A write goes to a folder of its own. The day changes once the list names that folder, and the list grows by a single file, so
    a run that stops halfway leaves the old day as it was. Within ``together``, all days of all tables change at once. Old
    versions stay until someone deletes the folders that ``superseded`` names. Runs that write the same days must not overlap.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)
        self._known: dict[tuple[str, dt.date], tuple] | None = None
        self._pending: list[tuple] | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _order(self, table: str) -> list[str]:
        return _with_date(self.schemas[table]).fieldNames()

    def _versions(self) -> dict[tuple[str, dt.date], tuple]:
        """(table, day) -> (commit, version, whether it has rows): a few entries for each day of the calendar."""
        if self._known is not None:
            return self._known
        try:
            rows = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/_versions").collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        newest: dict[tuple[str, dt.date], tuple] = {}
        for r in rows:
            key, value = (r["table"], r["date"]), (r["commit"], r["version"], r["filled"])
            newest[key] = max(newest.get(key, value), value)
        return newest

    def alone(self) -> "Store":
        """The same store for a job that is the only one to write it: the list is read once."""
        other = Store(self.spark, self.root, self.schemas)
        other._known = self._versions()
        return other

    @contextlib.contextmanager
    def together(self) -> Iterator["Store"]:
        """All that is replaced inside can be read afterwards, or nothing of it if the block fails."""
        self._pending = []
        try:
            yield self
            rows = self._pending
        finally:
            self._pending = None
        self._commit(rows)

    def _commit(self, rows: list[tuple]) -> None:
        if self._pending is not None:
            self._pending += rows
        elif rows:
            versions = self._versions()
            number = 1 + max((commit for commit, *_ in versions.values()), default=0)
            listed = [(table, day, number, version, filled) for table, day, version, filled in rows]
            small_frame(self.spark, listed, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
            if self._known is not None:
                self._known.update({(table, day): (number, version, filled) for table, day, version, filled in rows})

    def days(self, table: str) -> set[dt.date]:
        """Days that were written, also those without rows."""
        return {day for name, day in self._versions() if name == table}

    def superseded(self) -> list[str]:
        """Folders that hold no current day of any table."""
        rows = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/_versions").select("table", "version").distinct().collect()
        current = {(table, version) for (table, _), (_, version, _) in self._versions().items()}
        return sorted(f"{self.path(t)}/version={v}" for t, v in rows if (t, v) not in current)

    def _read(self, table: str, days: list[dt.date] | None) -> DataFrame:
        schema, versions = _with_date(self.schemas[table]), self._versions()
        wanted = [day for name, day in versions if name == table] if days is None else days
        found = [(day, versions[table, day]) for day in sorted(wanted) if (table, day) in versions]
        paths = [f"{self.path(table)}/version={version}/date={day.isoformat()}" for day, (_, version, filled) in found if filled]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths).select(*self._order(table))

    def file_schema(self, table: str) -> T.StructType:
        """The schema that the files of the newest version have, from their footers; the declared one without files."""
        found = [(commit, version, day) for (name, day), (commit, version, filled) in self._versions().items() if name == table and filled]
        if not found:
            return _with_date(self.schemas[table])
        _, version, day = max(found)
        files = self.spark.read.parquet(f"{self.path(table)}/version={version}/date={day.isoformat()}").schema
        return T.StructType([*files.fields, T.StructField("date", T.DateType())])

    def read(self, table: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """The table's rows, of the days from ``start`` to ``end`` if given; an absent table reads as empty."""
        if start is None and end is None:
            return self._read(table, None)
        return self._read(table, [d for d in self.days(table) if (start is None or d >= start) and (end is None or d <= end)])

    def read_day(self, table: str, ds: dt.date) -> DataFrame:
        """Rows of one day; a missing day reads as empty."""
        return self._read(table, [ds])

    def replace_day(self, table: str, df: DataFrame, ds: dt.date) -> None:
        """Replace day ``ds`` with ``df``'s rows (which must be of that day), maybe none."""
        version = uuid.uuid4().hex[:12]
        cols = [c for c in self._order(table) if c != "date"]
        df.select(*cols).coalesce(1).write.parquet(f"{self.path(table)}/version={version}/date={ds.isoformat()}")
        self._commit([(table, ds, version, True)])

    def new_version(self, table: str) -> tuple[str, str]:
        """A version that no day has yet, and the folder for its rows, by date."""
        version = uuid.uuid4().hex[:12]
        return version, f"{self.path(table)}/version={version}"

    def _write(self, table: str, rows: DataFrame, shuffle: bool = True) -> tuple[str, set[dt.date]]:
        version, folder = self.new_version(table)
        rows = rows.select(*self._order(table))
        (rows.hint("rebalance", "date") if shuffle else rows).write.partitionBy("date").parquet(folder)
        written = self.spark.read.schema(_with_date(self.schemas[table])).parquet(folder)
        return version, {r["date"] for r in written.select("date").distinct().collect()}

    def take_days(self, table: str, version: str, days: set[dt.date]) -> tuple[DataFrame, set[dt.date]]:
        """Let ``days`` have the rows that lie in the folder of a ``new_version``, which aren't written again. Returns these rows, and the days with rows."""
        rows = self.spark.read.schema(_with_date(self.schemas[table])).parquet(f"{self.path(table)}/version={version}")
        rows = rows.select(*self._order(table)).where(F.col("date").isin(sorted(days)))
        present = {r["date"] for r in rows.select("date").distinct().collect()}
        self._commit([(table, day, version, day in present) for day in sorted(days)])
        return rows, present

    def replace_covered(self, table: str, df: DataFrame, days: set[dt.date] = frozenset(), shuffle: bool = True) -> tuple[DataFrame, set[dt.date]]:
        """Replace ``days`` and all others that ``df`` has rows of. Returns the rows as written, and the days with rows.

        Without ``shuffle``, each task writes its own file for each day it has: more files, but a large table isn't moved.
        """
        version, present = self._write(table, df, shuffle)
        self._commit([(table, day, version, day in present) for day in sorted(present | days)])
        written = self.spark.read.schema(_with_date(self.schemas[table])).parquet(f"{self.path(table)}/version={version}")
        return written.select(*self._order(table)), present

    def replace_days(self, table: str, df: DataFrame, start: dt.date, end: dt.date) -> None:
        """Replace every day in [start, end] with ``df``'s rows of it, maybe none."""
        version, present = self._write(table, df.where(F.col("date").between(F.lit(start), F.lit(end))))
        self._commit([(table, day, version, day in present) for day in day_range(start, end)])

    def write_table(self, table: str, df: DataFrame) -> None:
        """Replace the whole table (for stores initialised from history)."""
        version, present = self._write(table, df)
        self._commit([(table, day, version, day in present) for day in sorted(present | self.days(table))])
