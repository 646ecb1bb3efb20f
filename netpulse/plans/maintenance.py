"""Table maintenance: date-partitioned writes, retention and rollup refresh.

Facts are appended into date partitions and clustered by entity and time
inside each date, which keeps an entity's rows together for the vectorised
Parquet reader and lets a date predicate prune whole folders.  The rules here
say which rows retention keeps and which buckets a rollup refresh recomputes;
`netpulse.plans.passes` applies them to lasting tables.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.timecols import to_datetime, ts_lit, utc_date
from netpulse.sources.storage import BatchTable


def write_fact_table(df: DataFrame, table: BatchTable, entity: str, time_col: str, batch_id: int) -> None:
    """Append one batch partitioned by UTC date, rows ordered by entity then time.

    Rows are dealt by ranges of (date, entity, time), so that files follow the
    order and a busy entity's day is spread over tasks.  The batch replaces its
    own partition, so a replay does not duplicate rows.
    """
    dated = df.withColumn("date", utc_date(F.col(time_col)))
    ordered = dated.repartitionByRange("date", entity, time_col).sortWithinPartitions("date", entity, time_col)
    table.write(ordered, batch_id, partition_by=("date",))


def partition_counts(table: BatchTable, name: str) -> DataFrame:
    """(table, date, rows) of everything written to a table."""
    return (
        table.read()
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "date", "rows")
    )


@dataclass(frozen=True)
class Retention:
    table: str
    time_col: str
    days: int | None = None
    months: int | None = None


# Retention ages of the stored tables (None: kept forever).
RETENTION = (
    Retention("router_metrics", "time", days=180),
    Retention("cpu_core_metrics", "time", days=180),
    Retention("uplink_metrics", "time", days=180),
    Retention("path_metrics", "time", days=90),
    Retention("dhcp_pool_metrics", "time", days=90),
    Retention("interface_metrics", "time", days=90),
    Retention("health_metrics", "time", days=90),
    Retention("client_metrics", "time", days=90),
    Retention("ap_inventory", "time", days=90),
    Retention("router_config_snapshots", "time", days=90),
    Retention("router_firmware", "time"),
    Retention("flows_raw", "ts", days=7),
    Retention("client_minute", "minute", days=3),
    Retention("logs", "ts", days=14),
    Retention("path_metrics_5m", "bucket", months=13),
    Retention("router_metrics_5m", "bucket", months=13),
    Retention("wifi_quality_5m", "bucket", months=13),
    Retention("provider_hourly", "hour", months=13),
    Retention("user_hourly", "hour", months=13),
    Retention("traffic_hourly", "hour", months=13),
)


def _minus_months(value: _dt.datetime, months: int) -> _dt.datetime:
    y, m = divmod(value.month - 1 - months, 12)
    year, month = value.year + y, m + 1
    last = [31, 29 if year % 4 == 0 and (year % 100 != 0 or year % 400 == 0) else 28, 31, 30, 31, 30,
            31, 31, 30, 31, 30, 31][month - 1]
    return value.replace(year=year, month=month, day=min(value.day, last))


def cutoff(rule: Retention, as_of) -> _dt.datetime | None:
    now = to_datetime(as_of)
    if rule.days is not None:
        return now - _dt.timedelta(days=rule.days)
    if rule.months is not None:
        return _minus_months(now, rule.months)
    return None


def retained(df: DataFrame, rule: Retention, as_of) -> DataFrame:
    """Rows a table keeps at `as_of`: time >= as_of - age."""
    c = cutoff(rule, as_of)
    return df if c is None else df.filter(F.col(rule.time_col) >= ts_lit(c))


def retention_report(tables: dict[str, DataFrame], as_of, rules=RETENTION) -> DataFrame:
    """(table, cutoff, kept, dropped) for each table, in one aggregation job."""
    parts = None
    for rule in rules:
        df = tables.get(rule.table)
        if df is None:
            continue
        c = cutoff(rule, as_of)
        keep = F.lit(True) if c is None else (F.col(rule.time_col) >= ts_lit(c))
        part = df.select(
            F.lit(rule.table).alias("table"),
            (ts_lit(c) if c is not None else F.lit(None).cast("timestamp")).alias("cutoff"),
            F.coalesce(keep, F.lit(False)).alias("_keep"),
        )
        parts = part if parts is None else parts.unionByName(part)
    counts = parts.groupBy("table", "cutoff").agg(
        F.count_if(F.col("_keep")).alias("kept"), F.count_if(~F.col("_keep")).alias("dropped")
    )
    return counts.select("table", "cutoff", "kept", "dropped")


# ------------------------------------------------------------------ rollup refresh

ROLLUP_KEYS = {
    "path": (["router_id", "target_name"], ["latency", "jitter", "loss"]),
    "router": (["router_id"], ["cpu", "ram_used", "ram_total", "disk_used", "disk_total"]),
    "wifi": (["site_id"], ["sig_sum", "sig_cnt", "sat_sum", "sat_cnt", "retries", "attempts"]),
}
REFRESH_START = _dt.timedelta(days=3)
REFRESH_END = _dt.timedelta(minutes=10)


def refresh_window(as_of) -> tuple[_dt.datetime, _dt.datetime]:
    now = to_datetime(as_of)
    return now - REFRESH_START, now - REFRESH_END


def tagged(rollup: DataFrame, name: str) -> DataFrame:
    """A rollup in the common (rollup, bucket, key, values) shape."""
    keys, values = ROLLUP_KEYS[name]
    return rollup.select(
        F.lit(name).alias("rollup"),
        "bucket",
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key"),
        F.array(*[F.col(v).cast("double") for v in values]).alias("values"),
    )


def in_refresh_window(df: DataFrame, as_of) -> DataFrame:
    lo, hi = refresh_window(as_of)
    return df.filter((F.col("bucket") >= ts_lit(lo)) & (F.col("bucket") < ts_lit(hi)))
