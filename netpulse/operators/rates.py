"""Counter deltas to rates, and previous values within a series.

Per series in time order: rate = max(counter - previous, 0) * 8 / seconds.
The first sample, or zero elapsed seconds, gives NULL; a counter that went
down (a reset after a reboot) gives 0.  Filter the period *before* calling:
the first kept sample has no rate.

`previous_values` is a `lag` that does not put a whole series into one task:
rows are windowed per (series, time chunk), and the first row of each chunk
takes its previous values from the last row of the series' nearest earlier
chunk, found from a one-row-per-chunk summary.  A series holding a third of
all rows is thus spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.timecols import seconds_between

DAY_SECONDS = 86_400


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    time_col: str = "time",
    tie: Sequence[str] = (),
    chunk_seconds: int = DAY_SECONDS,
    prefix: str = "_prev_",
) -> DataFrame:
    """Add `<prefix><col>`: each column's value in the previous row of the series."""
    chunk = F.floor(F.unix_micros(F.col(time_col)) / F.lit(chunk_seconds * 1_000_000))
    rows = df.withColumn("_chunk", chunk)
    order = [time_col, *tie]
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    inner = rows.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in cols],
    )
    last = rows.groupBy(*keys, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_last")
    )
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last.select(*keys, "_chunk", F.lag("_last").over(wc).alias("_carry"))
    joined = inner.join(carry, [*keys, "_chunk"], "left")
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(f"{prefix}{c}"))
        )
    return joined.drop("_chunk", "_rn", "_carry")


def counter_rates(
    df: DataFrame,
    keys: Sequence[str],
    counters: dict[str, str],
    time_col: str = "time",
    tie: Sequence[str] = ("push_id",),
    bits: bool = True,
) -> DataFrame:
    """Add one rate column per counter: {output_name: counter_column}."""
    cols = [time_col, *counters.values()]
    out = previous_values(df, keys, cols, time_col=time_col, tie=tie)
    out = out.withColumn("_secs", seconds_between(F.col(time_col), F.col(f"_prev_{time_col}")))
    scale = 8.0 if bits else 1.0
    for name, counter in counters.items():
        prev = F.col(f"_prev_{counter}")
        delta = F.col(counter) - prev
        rate = F.when(
            prev.isNotNull() & (F.col("_secs") > 0),
            F.greatest(delta, F.lit(0)).cast("double") * F.lit(scale) / F.col("_secs"),
        )
        out = out.withColumn(name, rate)
    return out.drop("_secs", *[f"_prev_{c}" for c in cols])
