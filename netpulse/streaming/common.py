"""Plumbing shared by the continuous jobs.

Every continuous job is a Structured Streaming query over landed files whose
micro-batches are handled in `foreachBatch`.  Each batch writes only its own
`batch_id` partitions (see sources.storage.BatchTable), and anything a batch
needs from the past is read from batches with a smaller id.  A batch replayed
after a restart therefore recomputes exactly what it wrote before and
overwrites it: the results do not depend on where batches were cut or where
the query restarted.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netpulse.sources.storage import BatchTable


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).getFileStatus(p).isDirectory()


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landed table (a file or a folder of files)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        # A single landed file: name it by a one-alternative glob, so the file
        # source lists it from its folder instead of treating it as a folder.
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str,
          every: str | None = None) -> StreamingQuery:
    """Start handling micro-batches: what is available now, or a batch every so often until the query is stopped.

    The checkpoint makes a restart resume where the query stopped, in either way.
    """
    writer = stream.writeStream.queryName(name).foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    start(stream, handle, checkpoint, name).awaitTermination()


class Clock:
    """The newest event time read by earlier batches (a data-driven 'now')."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path)

    def before(self, batch_id: int):
        """Newest time read by batches before `batch_id`, as a one-row DataFrame, or None."""
        past = self.table.read(before=batch_id)
        if past is None:
            return None
        return past.agg(F.max("newest").alias("newest"))

    def record(self, batch: DataFrame, time_col: str, batch_id: int) -> None:
        self.table.write(batch.agg(F.max(time_col).alias("newest")), batch_id)


def not_older_than(batch: DataFrame, clock_row: DataFrame | None, time_col: str, seconds: int) -> DataFrame:
    """Rows whose time is at most `seconds` older than the newest time read before."""
    if clock_row is None:
        return batch
    limit = clock_row.select(F.col("newest") - F.expr(f"INTERVAL {seconds} SECONDS")).scalar()
    return batch.filter(limit.isNull() | (F.col(time_col) >= limit))


def older_than(batch: DataFrame, clock_row: DataFrame | None, time_col: str, seconds: int) -> DataFrame:
    """The complement of not_older_than: rows rejected as too late."""
    if clock_row is None:
        return batch.filter(F.lit(False))
    limit = clock_row.select(F.col("newest") - F.expr(f"INTERVAL {seconds} SECONDS")).scalar()
    return batch.filter(limit.isNotNull() & (F.col(time_col) < limit))
