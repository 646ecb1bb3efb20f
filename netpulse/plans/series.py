"""Five-minute rollups and the chart series built on them.

Rollups (mergeable per bucket): path, router and Wi-Fi quality.  Series are
per customer (or router, uplink, core), filtered to a period whose ends are
inclusive, and gap-filled on the grid [start, end).  Rates and distinct
client counts are computed from raw rows, never from rollups: a rate needs
consecutive samples and distinct counts do not add up across sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.timecols import bucket5, ts_lit
from netpulse.operators.gapfill import gapfill
from netpulse.operators.rates import counter_rates


def _in_period(col, start, end):
    return (col >= ts_lit(start)) & (col <= ts_lit(end))


def assigned_routers(routers: DataFrame) -> DataFrame:
    return routers.filter(F.col("customer_id").isNotNull()).select("router_id", "customer_id")


# ------------------------------------------------------------------ rollups


def path_rollup(path_metrics: DataFrame) -> DataFrame:
    """Mean latency, jitter and loss per 5-minute bucket, router and target."""
    return (
        path_metrics.withColumn("bucket", bucket5(F.col("time")))
        .groupBy("bucket", "router_id", "target_name")
        .agg(
            F.avg("rtt_avg_ms").alias("latency"),
            F.avg("jitter_ms").alias("jitter"),
            F.avg("packet_loss_pct").alias("loss"),
        )
    )


def router_rollup(router_metrics: DataFrame) -> DataFrame:
    """Mean CPU and used/total RAM and disk per 5-minute bucket and router."""
    return (
        router_metrics.withColumn("bucket", bucket5(F.col("time")))
        .groupBy("bucket", "router_id")
        .agg(
            F.avg("cpu_load_pct").alias("cpu"),
            F.avg("ram_used_bytes").alias("ram_used"),
            F.avg("ram_total_bytes").alias("ram_total"),
            F.avg("disk_used_bytes").alias("disk_used"),
            F.avg("disk_total_bytes").alias("disk_total"),
        )
    )


def wifi_rollup(client_metrics: DataFrame) -> DataFrame:
    """Mergeable Wi-Fi quality sums and counts per 5-minute bucket and site."""
    return (
        client_metrics.withColumn("bucket", bucket5(F.col("time")))
        .groupBy("bucket", "site_id")
        .agg(
            F.sum("signal").cast("long").alias("sig_sum"),
            F.count("signal").alias("sig_cnt"),
            F.sum("satisfaction").cast("long").alias("sat_sum"),
            F.count("satisfaction").alias("sat_cnt"),
            F.sum("tx_retries").cast("long").alias("retries"),
            F.sum("wifi_tx_attempts").cast("long").alias("attempts"),
        )
    )


# ------------------------------------------------------------------ series


def _uplink_rates(uplink_metrics: DataFrame, routers: DataFrame, start, end) -> DataFrame:
    samples = uplink_metrics.filter(_in_period(F.col("time"), start, end)).join(
        assigned_routers(routers), "router_id"
    )
    rated = counter_rates(
        samples,
        keys=["router_id", "uplink_label"],
        counters={"rx_rate": "rx_bytes", "tx_rate": "tx_bytes"},
    )
    return rated.withColumn("bucket", bucket5(F.col("time")))


def traffic_series(uplink_metrics: DataFrame, routers: DataFrame, start, end) -> DataFrame:
    """Each customer's summed download/upload bit rate per 5 minutes."""
    rated = _uplink_rates(uplink_metrics, routers, start, end)
    agg = rated.groupBy("customer_id", "bucket").agg(
        F.sum("rx_rate").alias("download_bps"), F.sum("tx_rate").alias("upload_bps")
    )
    return gapfill(agg, ["customer_id"], start, end).select("customer_id", "bucket", "download_bps", "upload_bps")


def uplink_series(uplink_metrics: DataFrame, routers: DataFrame, start, end) -> DataFrame:
    """Per router uplink, mean download/upload bit rate per 5 minutes."""
    rated = _uplink_rates(uplink_metrics, routers, start, end)
    agg = rated.groupBy("customer_id", "router_id", "uplink_label", "bucket").agg(
        F.avg("rx_rate").alias("download_bps"), F.avg("tx_rate").alias("upload_bps")
    )
    keys = ["customer_id", "router_id", "uplink_label"]
    return gapfill(agg, keys, start, end).select(*keys, "bucket", "download_bps", "upload_bps")


def path_series(path_rollup_df: DataFrame, start, end) -> DataFrame:
    """Latency, jitter and loss per router and target over the period."""
    rows = path_rollup_df.filter(_in_period(F.col("bucket"), start, end))
    keys = ["router_id", "target_name"]
    return gapfill(rows, keys, start, end).select(*keys, "bucket", "latency", "jitter", "loss")


def resource_series(router_rollup_df: DataFrame, routers: DataFrame, start, end) -> DataFrame:
    """CPU, RAM % and disk % per customer router per 5 minutes."""
    named = routers.filter(F.col("customer_id").isNotNull()).select(
        "router_id", "customer_id", F.col("identity_name").alias("router")
    )
    rows = router_rollup_df.filter(_in_period(F.col("bucket"), start, end)).join(named, "router_id")
    agg = rows.groupBy("customer_id", "router", "bucket").agg(
        F.avg("cpu").alias("cpu"),
        F.avg(F.when(F.col("ram_total") > 0, F.lit(100.0) * F.col("ram_used") / F.col("ram_total"))).alias("ram_pct"),
        F.avg(F.when(F.col("disk_total") > 0, F.lit(100.0) * F.col("disk_used") / F.col("disk_total"))).alias(
            "disk_pct"
        ),
    )
    keys = ["customer_id", "router"]
    return gapfill(agg, keys, start, end).select(*keys, "bucket", "cpu", "ram_pct", "disk_pct")


def client_count_series(client_metrics: DataFrame, sites: DataFrame, start, end) -> DataFrame:
    """Exact distinct client MACs per customer per 5 minutes, across its sites."""
    owned = sites.filter(F.col("customer_id").isNotNull()).select("site_id", "customer_id")
    rows = (
        client_metrics.filter(_in_period(F.col("time"), start, end))
        .join(owned, "site_id")
        .withColumn("bucket", bucket5(F.col("time")))
    )
    agg = rows.groupBy("customer_id", "bucket").agg(F.countDistinct("client_mac").alias("clients"))
    return gapfill(agg, ["customer_id"], start, end).select("customer_id", "bucket", "clients")


def wifi_quality_series(wifi_rollup_df: DataFrame, sites: DataFrame, start, end) -> DataFrame:
    """Count-weighted signal and satisfaction and retry % per customer per 5 minutes."""
    owned = sites.filter(F.col("customer_id").isNotNull()).select("site_id", "customer_id")
    rows = wifi_rollup_df.filter(_in_period(F.col("bucket"), start, end)).join(owned, "site_id")
    agg = rows.groupBy("customer_id", "bucket").agg(
        F.try_divide(F.sum("sig_sum").cast("double"), F.sum("sig_cnt")).alias("avg_signal"),
        F.try_divide(F.sum("sat_sum").cast("double"), F.sum("sat_cnt")).alias("avg_satisfaction"),
        F.try_divide(F.lit(100.0) * F.sum("retries"), F.sum("attempts")).alias("retry_pct"),
    )
    return gapfill(agg, ["customer_id"], start, end).select(
        "customer_id", "bucket", "avg_signal", "avg_satisfaction", "retry_pct"
    )


def conntrack_series(router_metrics: DataFrame, routers: DataFrame, start, end) -> DataFrame:
    """Mean connection-table fill % per customer router per 5 minutes."""
    rows = (
        router_metrics.filter(_in_period(F.col("time"), start, end))
        .filter((F.col("conntrack_max") > 0) & F.col("conntrack_count").isNotNull())
        .join(assigned_routers(routers), "router_id")
        .withColumn("bucket", bucket5(F.col("time")))
    )
    agg = rows.groupBy("customer_id", "router_id", "bucket").agg(
        F.avg(F.lit(100.0) * F.col("conntrack_count") / F.col("conntrack_max")).alias("fill_pct")
    )
    keys = ["customer_id", "router_id"]
    return gapfill(agg, keys, start, end).select(*keys, "bucket", "fill_pct")


def core_load_series(cpu_core_metrics: DataFrame, routers: DataFrame, start, end, top: int = 12) -> DataFrame:
    """Mean load per core per 5 minutes, the `top` cores by peak per customer."""
    rows = (
        cpu_core_metrics.filter(_in_period(F.col("time"), start, end))
        .join(assigned_routers(routers), "router_id")
        .withColumn("bucket", bucket5(F.col("time")))
        .withColumnRenamed("core_name", "core")
    )
    keys = ["customer_id", "router_id", "core"]
    agg = rows.groupBy(*keys, "bucket").agg(F.avg("load_pct").alias("load"))
    peaks = agg.groupBy(*keys).agg(F.max("load").alias("_peak"))
    rank = Window.partitionBy("customer_id").orderBy(
        F.col("_peak").desc_nulls_last(), F.col("router_id").asc(), F.col("core").asc()
    )
    kept = peaks.withColumn("_rank", F.row_number().over(rank)).filter(F.col("_rank") <= top).select(*keys)
    agg = agg.join(kept, keys, "left_semi")
    return gapfill(agg, keys, start, end).select(*keys, "bucket", "load")


def series_pivot(uplinks: DataFrame, cores: DataFrame, routers: DataFrame) -> DataFrame:
    """A customer's uplink and core series as named columns of one time axis.

    Returns long rows (customer_id, chart, series, bucket, value) ready to pivot
    per chart.  Uplink and core series carry the router name only when the
    customer has several routers in that chart; series whose values are all
    NULL are dropped.
    """
    names = routers.select("router_id", F.col("identity_name").alias("router"))
    up = uplinks.join(names, "router_id").select(
        "customer_id", "router_id", "router", F.col("uplink_label").alias("item"), "bucket",
        F.array(
            F.struct(F.lit("download").alias("metric"), F.col("download_bps").alias("value")),
            F.struct(F.lit("upload").alias("metric"), F.col("upload_bps").alias("value")),
        ).alias("vals"),
        F.lit("uplinks").alias("chart"),
    )
    co = cores.join(names, "router_id").select(
        "customer_id", "router_id", "router", F.col("core").alias("item"), "bucket",
        F.array(F.struct(F.lit("load").alias("metric"), F.col("load").alias("value"))).alias("vals"),
        F.lit("cores").alias("chart"),
    )
    rows = up.unionByName(co).select(
        "customer_id", "chart", "router_id", "router", "item", "bucket", F.inline("vals")
    )
    per_chart = Window.partitionBy("customer_id", "chart")
    multi = F.min("router_id").over(per_chart) != F.max("router_id").over(per_chart)
    base = F.when(F.col("metric").isin("load"), F.col("item")).otherwise(
        F.concat_ws(" ", F.col("item"), F.col("metric"))
    )
    named = rows.withColumn(
        "series", F.when(multi, F.concat_ws(" / ", F.col("router"), base)).otherwise(base)
    )
    per_series = Window.partitionBy("customer_id", "chart", "series")
    return (
        named.withColumn("_any", F.max(F.col("value").isNotNull().cast("int")).over(per_series))
        .filter(F.col("_any") == 1)
        .select("customer_id", "chart", "series", "bucket", "value")
    )
