"""Arithmetic routers do before pushing, re-expressed over raw readings.

Ping bursts: per (router, target, burst) the min, mean and max RTT of the
replies, loss and jitter, all in integer arithmetic as the router computes
them.  DHCP pools: pool size from its address ranges and the bound leases of
the DHCP servers that hand out from the pool.  Counter cleanup: counters the
router prints with thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.network import ipv4_to_long


def ping_burst_stats(replies: DataFrame) -> DataFrame:
    """Burst statistics from individual replies.

    Input: router_id, target_name, burst, seq, rtt_ms (NULL when lost) and
    os_major (7: jitter is the mean absolute difference of consecutive
    replies; 6: max - min).  No replies give RTTs 0 and loss 100.
    """
    w = Window.partitionBy("router_id", "target_name", "burst").orderBy("seq")
    prev = F.last("rtt_ms", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = replies.withColumn("_diff", F.when(F.col("rtt_ms").isNotNull(), F.abs(F.col("rtt_ms") - prev)))
    agg = rows.groupBy("router_id", "target_name", "burst").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count("rtt_ms").alias("received"),
        F.sum("rtt_ms").alias("_sum"),
        F.min("rtt_ms").alias("_min"),
        F.max("rtt_ms").alias("_max"),
        F.sum("_diff").alias("_jsum"),
        F.count("_diff").alias("_jn"),
        F.max("os_major").alias("os_major"),
    )
    v7_jitter = F.when(F.col("_jn") > 0, F.expr("_jsum div _jn")).otherwise(F.lit(0))
    v6_jitter = F.when(F.col("received") > 0, F.col("_max") - F.col("_min")).otherwise(F.lit(0))
    return agg.select(
        "router_id", "target_name", "burst", "sent", "received",
        F.coalesce(F.col("_min"), F.lit(0)).cast("long").alias("rtt_min_ms"),
        F.when(F.col("received") > 0, F.expr("_sum div received")).otherwise(F.lit(0)).cast("long").alias("rtt_avg_ms"),
        F.coalesce(F.col("_max"), F.lit(0)).cast("long").alias("rtt_max_ms"),
        F.when(F.col("sent") > 0, F.expr("(100 * (sent - received)) div sent")).otherwise(F.lit(100))
        .cast("long").alias("packet_loss_pct"),
        F.when(F.col("os_major") >= 7, v7_jitter).otherwise(v6_jitter).cast("long").alias("jitter_ms"),
    )


def range_size(item: Column) -> Column:
    """Addresses in one pool range: 'a.b.c.d/p' is 2^(32-p), 'a-b' is b-a+1, a bare IP is 1."""
    prefix = F.regexp_extract(item, r"/([0-9]+)$", 1)
    lo = ipv4_to_long(F.trim(F.split_part(item, F.lit("-"), F.lit(1))))
    hi = ipv4_to_long(F.trim(F.split_part(item, F.lit("-"), F.lit(2))))
    return (
        F.when(item.contains("/"), F.pow(F.lit(2.0), F.lit(32) - prefix.try_cast("int")).cast("long"))
        .when(item.contains("-"), hi - lo + 1)
        .otherwise(F.lit(1).cast("long"))
    )


def dhcp_pool_usage(pools: DataFrame, servers: DataFrame, leases: DataFrame) -> DataFrame:
    """Pool size and bound-lease count per (router_id, pool_name).

    pools: router_id, pool_name, ranges (comma-separated);
    servers: router_id, server, pool_name; leases: router_id, server, status.
    """
    sizes = (
        pools.select("router_id", "pool_name", F.explode(F.split(F.col("ranges"), ",")).alias("_item"))
        .filter(F.trim(F.col("_item")) != "")
        .groupBy("router_id", "pool_name")
        .agg(F.sum(range_size(F.trim(F.col("_item")))).alias("total_addresses"))
    )
    bound = leases.groupBy("router_id", "server").agg(F.count_if(F.col("status") == "bound").alias("_bound"))
    used = (
        servers.join(bound, ["router_id", "server"], "left")
        .groupBy("router_id", "pool_name")
        .agg(F.sum(F.coalesce(F.col("_bound"), F.lit(0))).alias("active_leases"))
    )
    return (
        pools.select("router_id", "pool_name")
        .join(sizes, ["router_id", "pool_name"], "left")
        .join(used, ["router_id", "pool_name"], "left")
        .select(
            "router_id", "pool_name",
            F.coalesce(F.col("total_addresses"), F.lit(0)).cast("long").alias("total_addresses"),
            F.coalesce(F.col("active_leases"), F.lit(0)).cast("long").alias("active_leases"),
        )
    )


def clean_counter(text: Column) -> Column:
    """A printed counter ('1 234', '1,234', empty or NULL) as a number; nil is 0."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), "[ ,]", "")
    return F.when(bare == "", F.lit(0).cast("long")).otherwise(bare.try_cast("long"))


# The six gauges an older router reports, in push order, with their units.
V6_SENSORS = [
    ("voltage", "V"),
    ("current", "mA"),
    ("temperature", "C"),
    ("cpu-temperature", "C"),
    ("power-consumption", "W"),
    ("fan1-speed", "RPM"),
]
TENTHS_SENSORS = ("voltage", "power-consumption")


def tenths_text(raw: Column) -> Column:
    """Integer tenths as text with one decimal ('243' -> '24.3'); empty stays empty."""
    n = F.trim(raw).try_cast("long")
    whole = (n - F.pmod(n, F.lit(10))) / 10
    text = F.concat(whole.cast("long").cast("string"), F.lit("."), F.pmod(n, F.lit(10)).cast("string"))
    return F.when(n.isNotNull(), text).otherwise(F.coalesce(raw, F.lit("")))


def resource_readings(readings: DataFrame) -> DataFrame:
    """Counters and used/total memory and disk from printed readings.

    Input text columns: rx_bytes, tx_bytes, total_memory, free_memory,
    total_hdd, free_hdd (printed with spaces or commas, or missing).
    """
    c = {k: clean_counter(F.col(k)) for k in ("rx_bytes", "tx_bytes", "total_memory", "free_memory", "total_hdd", "free_hdd")}
    return readings.select(
        "router_id", "time",
        c["rx_bytes"].alias("rx_bytes"), c["tx_bytes"].alias("tx_bytes"),
        (c["total_memory"] - c["free_memory"]).alias("ram_used_bytes"), c["total_memory"].alias("ram_total_bytes"),
        (c["total_hdd"] - c["free_hdd"]).alias("disk_used_bytes"), c["total_hdd"].alias("disk_total_bytes"),
    )


def v6_health_rows(readings: DataFrame) -> DataFrame:
    """The six gauge columns of an older router as (name, value, unit) rows."""
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("name"),
            (tenths_text(F.col(name)) if name in TENTHS_SENSORS else F.coalesce(F.col(name), F.lit(""))).alias("value"),
            F.lit(unit).alias("unit"),
        )
        for name, unit in V6_SENSORS
    ])
    return readings.select("router_id", "time", F.inline(rows))
