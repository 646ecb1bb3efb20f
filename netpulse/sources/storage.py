"""Where jobs keep tables they write, and how a micro-batch writes idempotently.

Written tables live under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`).  Only a local session without one gets a private
folder of its own, which is then registered as the checkpoint folder.

A `BatchTable` is written by numbered batches: batch n replaces exactly its
own `batch_id=n` partition, so a batch replayed after a restart overwrites
itself instead of adding a second copy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.session import checkpoint_dir


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints."""
    found = checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    path = tempfile.mkdtemp(prefix="netpulse-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def computed_once(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder, so that every later read sees the same ones."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def unseen(rows: DataFrame, past: DataFrame | None, unique: Iterable[str]) -> DataFrame:
    """Rows that don't equal a past row in all `unique` columns; null equals null."""
    if past is None:
        return rows
    past = past.select(*[F.col(c).alias(f"_past_{c}") for c in unique])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_past_{c}")) for c in unique])
    return rows.join(past, same, "left_anti")


class BatchTable:
    """A Parquet table written by numbered batches, one partition per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written = False

    def write(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        (
            df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", *partition_by)
            .parquet(self.path)
        )
        self._written = True

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def read(self, schema=None, before: int | None = None) -> DataFrame | None:
        """All batches (or those before `before`); None when nothing was written yet."""
        if not self.exists():
            return None
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException as err:
            # Only empty batches were written so far: no data files yet.
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        return df
