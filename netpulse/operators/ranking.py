"""Positions in a total order.

`top_per_group` keeps the first n rows of each group; Spark plans it with a
WindowGroupLimit, so each map task forwards at most n rows per group.

`global_position` numbers all rows of a table 1..N without funnelling them
through one task: the table is range-partitioned by a distributed sort and
each partition adds the row count of the partitions before it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.sources.storage import computed_once


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= n)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position", dtype: str = "int") -> DataFrame:
    """Add a 1-based column numbering the rows in `order` (which must be total).

    The distributed sort range-partitions the rows, so partition i holds only
    keys before those of partition i+1.  Each row's number is its row_number
    inside its partition plus the row count of all earlier partitions; the
    per-partition counts are one row per partition, so that side is bounded
    by the partition count, not by the data.
    """
    # Counts and rows must come from one sort: a second one may cut its partitions elsewhere.
    ordered = computed_once(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        ordered.withColumn("_rn", F.row_number().over(within))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast(dtype))
        .drop("_part", "_rn", "_offset")
    )


def positions_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n inside each group without sorting a group in one task.

    Rows are numbered in one global order (group keys first) by
    `global_position`; a row's position is its global number minus the
    smallest global number of its group, plus one.  A group holding a third
    of all rows is sorted by the distributed range sort like any other.
    """
    numbered = global_position(df, [*[F.col(g).asc_nulls_last() for g in group], *order], "_global", "long")
    starts = numbered.groupBy(*group).agg(F.min("_global").alias("_start"))
    return (
        numbered.join(starts, [*group], "left")
        .withColumn(name, (F.col("_global") - F.col("_start") + 1).cast("int"))
        .drop("_global", "_start")
    )
