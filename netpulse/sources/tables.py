"""Access to the landed raw tables of one data folder.

`Lake(spark, path)` reads `<path>/<table>.parquet`.  Typed rows of a landed
table are stored: every landed file is parsed once, when a job first needs it,
and filed by date in a `TableStore` under the shared work folder, together with
the list of files that were read.  Later sessions go on from there.  Files that
land later are in the next job's result; if a known file was changed or removed,
its table is built anew.  `during` limits jobs to the dates of a period, so that
other files aren't opened.  Results that several jobs of a session share are kept
by `derived` until the folder changes.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.functions.timecols import utc_date
from netpulse.sources.storage import unseen, work_dir
from netpulse.sources.store import TableStore, dates_of, on_dates

RAW_TABLES = (
    "customers",
    "routers",
    "sites",
    "exporter_blocks",
    "ip_ranges",
    "router_pushes",
    "wifi_devices",
    "wifi_clients",
    "flow_records",
    "log_lines",
    "config_uploads",
    "form_posts",
)

_LAKES: dict[tuple[int, str], "Lake"] = {}


class Lake:
    """Raw tables of one folder, their stored typed rows and shared results."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._contents: tuple[int, int] | None = None
        self._derived: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}
        self.store = TableStore(spark, f"{work_dir(spark)}/landed-{hashlib.sha256(self.path.encode()).hexdigest()[:16]}")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    def stored(
        self, name: str, landed: str, build: Callable[[DataFrame], DataFrame], time_col: str, unique: tuple[str, ...] = (),
        start: _dt.datetime | None = None, end: _dt.datetime | None = None,
    ) -> DataFrame:
        """Rows that `build` makes of a landed table, from files that are parsed once each.

        A row that equals an earlier file's row in all `unique` columns is a repeat
        and left out.  Repeats have the same time, so only their dates are compared.
        """
        if name not in self._stored:
            self._add_landed(name, landed, build, time_col, unique)
            self._stored[name] = self.store.read(name)
        return on_dates(self._stored[name], start, end).drop("date")

    def _add_landed(self, name: str, landed: str, build: Callable[[DataFrame], DataFrame], time_col: str, unique: tuple[str, ...]) -> None:
        """Store the rows of landed files that the stored table doesn't have yet."""
        source = f"{self.path}/{landed}.parquet"
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
        files = files.select("path", "length", F.unix_micros("modificationTime").alias("modified"), F.lit(None).cast("date").alias("date"))
        there = {row[:3] for row in files.collect()}
        schema = self.table(landed).schema

        def added(since: int) -> dict:
            known = self.store.read(f"{name}_files", version=since)
            read = set() if known is None else {row[:3] for row in known.collect()}
            anew = known is None or not read <= there
            paths = sorted(path for path, *_ in (there if anew else there - read))
            if not anew and not paths:
                return {}
            rows = build(self.spark.read.schema(schema).parquet(*paths) if paths else self.table(landed)).withColumn("date", utc_date(F.col(time_col)))
            listed = {f"{name}_files": (files, None)}
            if anew:
                return {"replace": {name: (rows, None), **listed}}
            if unique:
                rows = unseen(rows, self.store.read(name, dates_of(rows), version=since), unique)
            return {"replace": listed, "append": {name: rows}}

        self.store.update(added)

    def during(self, start: _dt.datetime | None, end: _dt.datetime | None = None) -> "Period":
        """The same tables, with stored rows of the UTC dates from `start` to `end` only."""
        return Period(self, start, end)

    def derived(self, name: str, build: Callable[[], DataFrame], persist: bool = True) -> DataFrame:
        """A result that jobs share, built once until the folder changes; lost blocks are recomputed."""
        df = self._derived.get(name)
        if df is None:
            df = build()
            if persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._derived[name] = df
        return df

    def refresh(self) -> None:
        """Forget shared results when files have landed since they were built."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        summary = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path)
        contents = (summary.getFileCount(), summary.getLength())
        if contents != self._contents:
            self.release()
            self._contents = contents

    def release(self) -> None:
        for df in self._derived.values():
            df.unpersist()
        self._derived.clear()
        self._stored.clear()

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)


class Period:
    """A lake whose stored tables are read for some dates only."""

    def __init__(self, lake: Lake, start: _dt.datetime | None, end: _dt.datetime | None):
        self._lake, self._start, self._end = lake, start, end

    def stored(self, *args, **options) -> DataFrame:
        return self._lake.stored(*args, **options, start=self._start, end=self._end)

    def __getattr__(self, name: str):
        return getattr(self._lake, name)


def lake(spark: SparkSession, path: str) -> Lake:
    """The shared Lake of a folder for this session, up to date with what has landed."""
    key = (id(spark), path.rstrip("/"))
    found = _LAKES.get(key)
    if found is None or found.spark is not spark:
        found = Lake(spark, path)
        _LAKES[key] = found
    found.refresh()
    return found


def release(spark: SparkSession) -> None:
    """Unpersist every shared result of this session."""
    for key in [k for k in _LAKES if k[0] == id(spark)]:
        _LAKES.pop(key).release()
