"""Gap-filling of bucketed series.

Each series present in the aggregated input gets one row per bucket of the
grid [start_bucket, end) in fixed steps; buckets the series lacks carry NULL
values.  Rows outside the grid (a sample exactly at `end` keeps its own bucket)
are kept as they are.  The grid is generated per series with
`explode(sequence(...))`, so its size is series x buckets — the size of the
output — and both join sides are partitioned by the series key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.timecols import to_micros


def grid_bounds(start, end, step_seconds: int) -> tuple[int, int]:
    """First and last bucket start (epoch micros) of the grid [start, end)."""
    step = step_seconds * 1_000_000
    s = to_micros(start)
    e = to_micros(end)
    first = s - (s % step)
    last = e - step if e % step == 0 else e - (e % step)
    return first, last


def gapfill(
    agg: DataFrame,
    keys: Sequence[str],
    start,
    end,
    step_seconds: int = 300,
    bucket: str = "bucket",
) -> DataFrame:
    """Full grid of buckets for every key combination present in `agg`."""
    first, last = grid_bounds(start, end, step_seconds)
    series = agg.select(*keys).distinct()
    grid = series.withColumn(
        bucket,
        F.explode(
            F.sequence(
                F.timestamp_micros(F.lit(first)),
                F.timestamp_micros(F.lit(last)),
                F.expr(f"INTERVAL {step_seconds} SECONDS"),
            )
        ),
    )
    on = list(keys) + [bucket]
    return grid.join(agg, on=on, how="full_outer")
