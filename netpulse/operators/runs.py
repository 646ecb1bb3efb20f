"""Runs of consecutive flagged buckets (gaps and islands).

Within each entity, buckets are ordered by time.  A run is a maximal sequence
of flagged buckets among the entity's *observed* buckets: a missing bucket
neither flags nor breaks a run.  The run ends at the next observed unflagged
bucket, or stays open.  Each entity's rows are bounded by the look-back
length, so the per-entity window never grows with the fleet.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def flag_runs(
    buckets: DataFrame,
    keys: Sequence[str],
    flag: str = "flagged",
    bucket: str = "bucket",
    min_len: int = 2,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Collapse flagged buckets into runs of at least `min_len` buckets.

    Returns keys, started_at (first bucket), ended_at (next observed
    unflagged bucket or NULL), buckets (run length), last_bucket, plus
    `extra_aggs` computed over the run's rows.
    """
    w = Window.partitionBy(*keys).orderBy(bucket)
    marked = buckets.withColumn(
        "_island", F.sum(F.when(F.col(flag), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_next", F.lead(bucket).over(w))
    runs = (
        marked.filter(F.col(flag))
        .groupBy(*keys, "_island")
        .agg(
            F.min(bucket).alias("started_at"),
            F.max(bucket).alias("last_bucket"),
            F.max_by("_next", bucket).alias("ended_at"),
            F.count(F.lit(1)).cast("int").alias("buckets"),
            *extra_aggs,
        )
        .filter(F.col("buckets") >= min_len)
        .drop("_island")
    )
    return runs
