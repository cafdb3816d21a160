"""Where runs read and write their tables.

Each table is a list of Parquet folders: the given input plus any batches appended since. Every
change is written to a new folder under the run's folder; a table's folder list moves to it only
after the write succeeds, so a failed step leaves the earlier state whole, and no run ever
overwrites a folder a plan is still reading. All changes made in one ``step`` take effect together:
the folder lists and the saved state are written at its end, through Spark, as one more row of a
small manifest beside the tables. A later run resumes from the newest row.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewatch import schemas
from tradewatch.sources.tables import table_path

log = logging.getLogger("tradewatch")

#: Tables with a folder for each write and, in it, one for each date. Spark reads both as columns.
DATED = ("trades", "trade_versions")
BATCH, TRADE_DATE = "batch", "trade_date"
MANIFEST = "version long, saved string"


@dataclass
class TableStore:
    """Tables of one deployment: read from ``base_dir``, changes written under ``work_dir``."""

    spark: SparkSession
    base_dir: str | None
    work_dir: str
    tables: dict[str, list[str]] = field(default_factory=dict)
    state: dict[str, object] = field(default_factory=dict)
    _seq: int = 0
    _version: int = 0
    _depth: int = 0
    _lock: threading.RLock = field(default_factory=threading.RLock)

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str | None, work_dir: str,
             empty: tuple[str, ...] = ()) -> "TableStore":
        """A store over the tables of ``base_dir``; tables named in ``empty`` start with no rows."""
        store = cls(spark, base_dir, work_dir)
        newest = store._newest_version()
        if newest:
            saved = json.loads(newest["saved"])
            store.tables, store.state, store._seq = saved["tables"], saved["state"], saved["seq"]
            store._version = newest["version"]
            return store
        for name in schemas.TABLES:
            path = table_path(base_dir, name) if base_dir else None
            store.tables[name] = [path] if path and name not in empty and _exists(spark, path) else []
        return store

    def read(self, name: str) -> DataFrame:
        """The table's current rows, with its declared schema."""
        return self._read(name, schemas.TABLES[name])

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Table ``name`` as it was when its folder list was ``folders``."""
        return self._read(name, schemas.TABLES[name], folders)

    def _read(self, name: str, schema: T.StructType, folders: list[str] | None = None) -> DataFrame:
        cols = [f.name for f in schema.fields]
        folders = self.tables.get(name, []) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema)
        # One scan for all folders; they are searched for files because only some have date folders.
        return (self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)
                .select(*cols))

    def read_days(self, name: str, first: date, last: date | None = None) -> DataFrame:
        """Rows of ``trades`` or ``trade_versions`` from day ``first`` to day ``last``, or to the newest.

        Of what the store wrote, only the folders of these dates are opened. The given input has none
        and is filtered by time.
        """
        schema, own = schemas.TABLES[name], f"{self.work_dir}/{name}"
        folders = self.tables.get(name, [])
        dated = [folder for folder in folders if folder.startswith(f"{own}/{BATCH}=")]
        until = last + timedelta(days=1) if last else None

        def within(column: str) -> Column:
            after = F.col(column) >= F.lit(first)
            return after & (F.col(column) < F.lit(until)) if until else after

        rows = self.read_folders(name, [folder for folder in folders if folder not in dated]).filter(within("traded_at"))
        if not dated:
            return rows
        placed = T.StructType([*schema, T.StructField(BATCH, T.StringType()), T.StructField(TRADE_DATE, T.DateType())])
        found = self.spark.read.schema(placed).option("basePath", own).parquet(*dated)
        return rows.unionByName(found.filter(within(TRADE_DATE)).select(*schema.names))

    def _new_folder(self, name: str, label: str) -> str:
        self._seq += 1
        # The last part keeps clear of folders that a run left behind when it was cut off.
        folder = f"{self._seq:05d}-{label}-{uuid.uuid4().hex[:8]}"
        return f"{self.work_dir}/{name}/{BATCH}={folder}" if name in DATED else f"{self.work_dir}/{name}/{folder}"

    def replace(self, name: str, rows: DataFrame, label: str) -> DataFrame:
        """Write a full new version of ``name`` and make it current; returns the written rows."""
        folder = self._new_folder(name, label)
        self._write(name, rows, folder)
        self.tables[name] = [folder]
        self.commit()
        return self.read(name)

    def _write(self, name: str, rows: DataFrame, folder: str, clustered: bool = False) -> None:
        """Write rows of table ``name``; trades and their analytic copy get a folder for each date."""
        out = rows.select(*[f.name for f in schemas.TABLES[name].fields])
        if name not in DATED:
            out.write.mode("errorifexists").parquet(folder)
            return
        # Range-partitioning on (date, maker, hash) writes each date into few files, splits busy
        # dates and makers over several tasks, and sorts by maker so row groups can be skipped.
        dated = out.withColumn(TRADE_DATE, F.to_date("traded_at"))
        if not clustered:
            dated = dated.repartitionByRange(TRADE_DATE, "maker", "tx_hash")
        (dated.sortWithinPartitions(TRADE_DATE, "maker")
         .write.mode("errorifexists").partitionBy(TRADE_DATE).parquet(folder))

    def append(self, name: str, rows: DataFrame, label: str, clustered: bool = False) -> DataFrame:
        """Append ``rows`` to ``name`` as a new folder; trades are partitioned by trade date.

        ``clustered`` says the rows already arrive grouped by trade date (read back from a
        date-partitioned folder), so the range shuffle can be skipped. Returns the appended
        rows as written.
        """
        folder = self._new_folder(name, label)
        self._write(name, rows, folder, clustered)
        written = self.spark.read.schema(schemas.TABLES[name]).parquet(folder).select(*schemas.TABLES[name].names)
        if not written.isEmpty():  # quiet polls leave the table as it is
            self.tables.setdefault(name, []).append(folder)
            self.commit()
        return written

    def _ddl(self, ddl: str) -> T.StructType:
        return self.spark.createDataFrame([], ddl).schema

    def read_named(self, name: str, ddl: str) -> DataFrame:
        """A job's own table (such as stream state) with the schema ``ddl``; empty before its first write."""
        return self._read(name, self._ddl(ddl))

    def replace_named(self, name: str, rows: DataFrame, ddl: str, label: str) -> DataFrame:
        """Write a new version of a job's own table and make it current."""
        schema = self._ddl(ddl)
        folder = self._new_folder(name, label)
        rows.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(folder)
        self.tables[name] = [folder]
        self.commit()
        return self._read(name, schema)

    def append_named(self, name: str, rows: DataFrame, ddl: str, label: str) -> None:
        """Append rows to a job's own table as a new folder."""
        schema = self._ddl(ddl)
        folder = self._new_folder(name, label)
        rows.select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(folder)
        self.tables.setdefault(name, []).append(folder)
        self.commit()

    def write_result(self, name: str, rows: DataFrame) -> str:
        """Write a run's result rows to a new folder and return its path; results are not tables."""
        folder = self._new_folder("results", name)
        rows.write.mode("errorifexists").parquet(folder)
        return folder

    @contextmanager
    def step(self) -> Iterator[None]:
        """Make all changes inside take effect together at the end, or not at all if one fails.

        Steps may be nested; the outermost one counts. Streams that share a store take turns.
        """
        with self._lock:
            before = {name: list(folders) for name, folders in self.tables.items()}, dict(self.state)
            self._depth += 1
            try:
                yield
                if self._depth == 1:
                    self._save()
            except BaseException:
                self.tables, self.state = before
                raise
            finally:
                self._depth -= 1

    def commit(self) -> None:
        """Save a change now, unless a step will save it."""
        with self._lock:
            if not self._depth:
                self._save()

    def _save(self) -> None:
        saved = json.dumps({"tables": self.tables, "state": self.state, "seq": self._seq})
        (self.spark.range(1, numPartitions=1)
         .select(F.lit(self._version + 1).cast("long").alias("version"), F.lit(saved).alias("saved"))
         .write.mode("append").json(f"{self.work_dir}/manifest"))
        self._version += 1

    def _newest_version(self) -> Row | None:
        try:
            return (self.spark.read.schema(MANIFEST).json(f"{self.work_dir}/manifest")
                    .orderBy(F.desc("version")).first())
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def set_state(self, key: str, value: object) -> None:
        self.state[key] = value
        self.commit()

    def publish(self, alerts: DataFrame, label: str) -> None:
        """Append alert rows ``(type, message, timestamp, data)`` to the alert table."""
        self.append("alerts", alerts, label)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder, on whatever file system Spark finds it."""
    try:
        spark.read.schema("found string").parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def alert_rows(spark: SparkSession, at: datetime, events: list[tuple[str, str, dict[str, str] | None]]) -> DataFrame:
    """A few alert rows built on the driver: run events such as a batch size or a run's end."""
    return spark.createDataFrame([(t, m, at, d) for t, m, d in events], schemas.ALERTS)
