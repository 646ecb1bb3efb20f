"""Current state and period KPIs: what each customer's equipment looks like now.

"Latest" is the newest row per key inside a freshness window ending at
`as_of` (see operators.latest); ties at equal time go to the higher poll or
push id.  Customers see only equipment assigned to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.formatting import model_name
from netpulse.functions.timecols import ts_lit
from netpulse.operators.latest import latest_per_key
from netpulse.operators.ranking import positions_within

FRESH_WIFI = 15 * 60
FRESH_PORTS = 2 * 3600
FRESH_DAY = 24 * 3600
ONLINE_SECONDS = 15 * 60

ERROR_COUNTERS = ["rx_fcs_error", "rx_too_short", "rx_too_long", "rx_overflow", "tx_collision", "tx_late_collision"]


def _owned_sites(sites: DataFrame) -> DataFrame:
    return sites.filter(F.col("customer_id").isNotNull()).select("site_id", "customer_id")


def _owned_routers(routers: DataFrame) -> DataFrame:
    return routers.filter(F.col("customer_id").isNotNull()).select(
        "router_id", "customer_id", F.col("identity_name").alias("router")
    )


def last_seen(accepted: DataFrame, as_of) -> DataFrame:
    """router_id, last_seen: newest accepted metrics push at or before as_of."""
    return (
        accepted.filter(F.col("time") <= ts_lit(as_of))
        .groupBy("router_id")
        .agg(F.max("time").alias("last_seen"))
    )


def online_flag(last_seen_col, as_of):
    return F.coalesce(
        last_seen_col > ts_lit(as_of) - F.expr(f"INTERVAL {ONLINE_SECONDS} SECONDS"), F.lit(False)
    )


def router_online(accepted: DataFrame, routers: DataFrame, as_of) -> DataFrame:
    """Every router with its last accepted push and an online flag (< 15 min old)."""
    seen = last_seen(accepted, as_of)
    return (
        routers.select("router_id")
        .join(seen, "router_id", "left")
        .select("router_id", "last_seen", online_flag(F.col("last_seen"), as_of).alias("online"))
    )


def site_label(sites_df: DataFrame):
    return F.when(F.col("site_desc").isNotNull() & (F.col("site_desc") != ""), F.col("site_desc")).otherwise(
        F.col("site_name")
    )


def equipment_inventory(
    router_metrics: DataFrame, firmware: DataFrame, routers: DataFrame, sites: DataFrame, as_of
) -> DataFrame:
    """Per customer: its sites by display name, and every router with latest hardware facts."""
    site_rows = sites.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.lit("site").alias("kind"),
        F.col("site_id").alias("entity_id"),
        site_label(sites).alias("name"),
        F.lit(None).cast("string").alias("board"),
        F.lit(None).cast("string").alias("arch"),
        F.lit(None).cast("string").alias("uptime"),
        F.lit(None).cast("timestamp").alias("last_seen"),
    )
    fw = latest_per_key(
        firmware.select("router_id", "time", "push_id", "board_name", "architecture"),
        ["router_id"], ["time", "push_id"], as_of=as_of,
    )
    up = latest_per_key(
        router_metrics.select("router_id", "time", "push_id", "uptime"),
        ["router_id"], ["time", "push_id"], as_of=as_of,
    ).select("router_id", "uptime", F.col("time").alias("last_seen"))
    router_rows = (
        routers.filter(F.col("customer_id").isNotNull())
        .join(fw, "router_id", "left")
        .join(up, "router_id", "left")
        .select(
            "customer_id",
            F.lit("router").alias("kind"),
            F.col("router_id").alias("entity_id"),
            F.col("identity_name").alias("name"),
            F.col("board_name").alias("board"),
            F.col("architecture").alias("arch"),
            "uptime",
            "last_seen",
        )
    )
    return site_rows.unionByName(router_rows)


def _rounded_decimal(value, digits: int):
    return F.round(value, digits).cast(f"decimal(38,{digits})")


def period_kpis(
    path_metrics: DataFrame,
    client_metrics: DataFrame,
    customers: DataFrame,
    routers: DataFrame,
    sites: DataFrame,
    start,
    end,
) -> DataFrame:
    """Period means of latency, jitter, loss (no placeholder pings) and wireless retry %."""
    def in_period(c):
        return (c >= ts_lit(start)) & (c < ts_lit(end))

    pings = (
        path_metrics.filter(in_period(F.col("time")))
        .filter(~((F.col("rtt_avg_ms") == 0) & (F.col("packet_loss_pct") == 100)))
        .join(_owned_routers(routers), "router_id")
        .groupBy("customer_id")
        .agg(
            _rounded_decimal(F.avg("rtt_avg_ms"), 1).alias("avg_latency"),
            _rounded_decimal(F.avg("jitter_ms"), 1).alias("avg_jitter"),
            _rounded_decimal(F.avg("packet_loss_pct"), 2).alias("avg_loss"),
        )
    )
    retry = (
        client_metrics.filter(in_period(F.col("time")) & (F.col("is_wired") == F.lit(False)))
        .join(_owned_sites(sites), "site_id")
        .groupBy("customer_id")
        .agg(
            _rounded_decimal(
                F.avg(F.try_divide(F.lit(100.0) * F.col("tx_retries"), F.col("wifi_tx_attempts"))), 1
            ).alias("avg_retry")
        )
    )
    return (
        customers.select("customer_id")
        .join(pings, "customer_id", "left")
        .join(retry, "customer_id", "left")
        .select("customer_id", "avg_latency", "avg_jitter", "avg_loss", "avg_retry")
    )


def latest_clients(client_metrics: DataFrame, sites: DataFrame, as_of, window=FRESH_WIFI) -> DataFrame:
    rows = client_metrics.join(_owned_sites(sites), "site_id")
    return latest_per_key(rows, ["customer_id", "site_id", "client_mac"], ["time", "poll_id"], as_of, window)


def latest_aps(ap_inventory: DataFrame, sites: DataFrame, as_of, window=FRESH_WIFI) -> DataFrame:
    """Newest AP row per (customer, ap_mac) over all the customer's sites."""
    rows = ap_inventory.join(_owned_sites(sites), "site_id")
    return latest_per_key(rows, ["customer_id", "ap_mac"], ["time", "poll_id"], as_of, window)


def current_kpis(
    client_metrics: DataFrame, ap_inventory: DataFrame, customers: DataFrame, sites: DataFrame, as_of
) -> DataFrame:
    """Current wireless clients, satisfaction, SNR and APs online/offline per customer."""
    clients = latest_clients(client_metrics, sites, as_of).filter(F.col("is_wired") == F.lit(False))
    c = clients.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("wifi_clients"),
        _rounded_decimal(F.avg("satisfaction"), 1).alias("avg_satisfaction"),
        _rounded_decimal(F.avg(F.col("signal") - F.col("noise")), 1).alias("avg_snr"),
    )
    aps = latest_aps(ap_inventory, sites, as_of)
    a = aps.groupBy("customer_id").agg(
        F.count_if(F.col("state") == 1).alias("aps_online"),
        F.count_if(~F.coalesce(F.col("state") == 1, F.lit(False))).alias("aps_offline"),
    )
    return (
        customers.select("customer_id")
        .join(c, "customer_id", "left")
        .join(a, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("wifi_clients", F.lit(0)).alias("wifi_clients"),
            "avg_satisfaction",
            "avg_snr",
            F.coalesce("aps_online", F.lit(0)).alias("aps_online"),
            F.coalesce("aps_offline", F.lit(0)).alias("aps_offline"),
        )
    )


def ap_status(ap_inventory: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """Current AP list per customer: status, health chip, product name; offline first."""
    aps = latest_aps(ap_inventory, sites, as_of)
    online = F.coalesce(F.col("state") == 1, F.lit(False))
    sat = F.when(F.col("satisfaction") >= 0, F.col("satisfaction"))
    rows = aps.select(
        "customer_id",
        "ap_mac",
        "ap_name",
        F.when(online, "online").otherwise("offline").alias("status"),
        "num_sta",
        sat.alias("satisfaction"),
        "cpu_pct",
        F.col("model").alias("code"),
        model_name(F.col("model")).alias("model"),
    )
    rows = rows.withColumn(
        "chip",
        F.when(F.col("status") == "offline", "err")
        .when(F.coalesce((F.col("cpu_pct") >= 70) | (F.col("satisfaction") < 70), F.lit(False)), "warn")
        .otherwise("ok"),
    )
    order = [
        F.when(F.col("status") == "offline", 0).otherwise(1),
        F.col("ap_name").asc_nulls_last(),
        F.col("ap_mac").asc_nulls_last(),
    ]
    return positions_within(rows, ["customer_id"], order)


def ap_load(ap_inventory: DataFrame, sites: DataFrame, as_of, top: int = 40) -> DataFrame:
    """The `top` online APs per customer by 2.4 + 5 GHz channel utilisation."""
    aps = latest_aps(ap_inventory, sites, as_of).filter(F.col("state") == 1)
    score = F.coalesce(F.col("channel_util_5g"), F.lit(0.0)) + F.coalesce(F.col("channel_util_2g"), F.lit(0.0))
    w = Window.partitionBy("customer_id").orderBy(score.desc(), F.col("ap_mac").asc_nulls_last())
    return (
        aps.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= top)
        .select(
            "customer_id",
            "ap_mac",
            "ap_name",
            F.col("model").alias("code"),
            model_name(F.col("model")).alias("model"),
            F.col("num_sta").alias("clients"),
            F.col("cpu_pct").alias("cpu"),
            F.col("mem_pct").alias("mem"),
            F.col("channel_util_2g").alias("util_2g"),
            F.col("channel_util_5g").alias("util_5g"),
            "position",
        )
    )


def band_share(client_metrics: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """Distinct recent clients per radio band with percent share."""
    rows = client_metrics.filter(
        (F.col("time") <= ts_lit(as_of)) & (F.col("time") > ts_lit(as_of) - F.expr(f"INTERVAL {FRESH_WIFI} SECONDS"))
    ).join(_owned_sites(sites), "site_id")
    counts = rows.groupBy("customer_id", "radio").agg(F.countDistinct("client_mac").alias("clients"))
    total = F.sum("clients").over(Window.partitionBy("customer_id"))
    band = (
        F.when(F.col("radio").isNull() | (F.col("radio") == ""), "Unknown")
        .when(F.col("radio") == "ng", "2.4 GHz")
        .when(F.col("radio") == "na", "5 GHz")
        .when(F.col("radio") == "6e", "6 GHz")
        .otherwise(F.col("radio"))
    )
    return counts.select(
        "customer_id",
        "radio",
        band.alias("band"),
        "clients",
        F.bround(F.try_divide(F.lit(100.0) * F.col("clients"), F.greatest(total, F.lit(1))), 1).alias("share"),
    )


def ap_model_counts(ap_inventory: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """Current APs per customer and raw model code, with readable model names."""
    aps = latest_aps(ap_inventory, sites, as_of)
    return aps.groupBy("customer_id", F.col("model").alias("code")).agg(F.count(F.lit(1)).alias("count")).select(
        "customer_id", "code", model_name(F.col("code")).alias("model"), "count"
    )


def known_uplinks(uplink_metrics: DataFrame, routers: DataFrame, since, until) -> DataFrame:
    """(customer_id, router_id, interface_name) known to be uplinks.

    Uplinks reported with time in (since, until], plus configured main and
    backup WAN interfaces.  Only routers with a customer.
    """
    owned = routers.filter(F.col("customer_id").isNotNull())
    reported = (
        uplink_metrics.filter(
            (F.col("time") > ts_lit(since)) & (F.col("time") <= ts_lit(until)) & F.col("interface_name").isNotNull()
        )
        .select("router_id", "interface_name")
        .join(owned.select("router_id", "customer_id"), "router_id")
    )
    wan = owned.select("customer_id", "router_id", F.col("wan_interface").alias("interface_name"))
    backup = owned.select("customer_id", "router_id", F.col("wan_interface_backup").alias("interface_name"))
    configured = wan.unionByName(backup).filter(F.col("interface_name").isNotNull())
    return (
        reported.select("customer_id", "router_id", "interface_name")
        .unionByName(configured)
        .distinct()
    )


def interface_problems(
    interface_metrics: DataFrame, uplinks: DataFrame, routers: DataFrame, as_of
) -> DataFrame:
    """Ports with error counts, or known uplinks that are down, worst first per customer."""
    latest = latest_per_key(
        interface_metrics.join(_owned_routers(routers), "router_id"),
        ["router_id", "interface_name"],
        ["time", "push_id"],
        as_of,
        FRESH_PORTS,
    )
    errors = sum(F.coalesce(F.col(c), F.lit(0)) for c in ERROR_COUNTERS)
    down = ~F.coalesce(F.col("running"), F.lit(False)) & ~F.coalesce(F.col("disabled"), F.lit(False))
    up_keys = uplinks.select("router_id", "interface_name", F.lit(True).alias("uplink"))
    detail = F.concat_ws(
        ", ",
        *[
            F.when(F.coalesce(F.col(c), F.lit(0)) != 0, F.concat(F.lit(c.replace("_", " ") + ": "), F.col(c).cast("string")))
            for c in ERROR_COUNTERS
        ],
    )
    rows = (
        latest.join(up_keys, ["router_id", "interface_name"], "left")
        .withColumn("uplink", F.coalesce(F.col("uplink"), F.lit(False)))
        .withColumn("errors", errors.cast("long"))
        .withColumn("down", down)
        .filter((F.col("errors") > 0) | (F.col("down") & F.col("uplink")))
    )
    rows = rows.select(
        "customer_id",
        "router",
        F.col("interface_name").alias("interface"),
        F.when(F.col("down"), "down")
        .when(F.coalesce(F.col("disabled"), F.lit(False)), "disabled")
        .otherwise("up")
        .alias("state"),
        "uplink",
        "errors",
        detail.alias("detail"),
    )
    return positions_within(rows, ["customer_id"], [F.col("errors").desc(), F.col("router").asc(), F.col("interface").asc()])


def hardware_health(health_metrics: DataFrame, routers: DataFrame, as_of) -> DataFrame:
    """Latest reading of each gauge per router, with a readable gauge name."""
    from netpulse.functions.formatting import gauge_name

    latest = latest_per_key(
        health_metrics.join(_owned_routers(routers), "router_id"),
        ["router_id", "gauge_name"],
        ["time", "push_id"],
        as_of,
        FRESH_PORTS,
    )
    return latest.select(
        "customer_id",
        "router_id",
        "router",
        "gauge_name",
        gauge_name(F.col("gauge_name")).alias("gauge"),
        "value",
        F.coalesce(F.col("unit"), F.lit("")).alias("unit"),
    )


def dhcp_status(dhcp_pool_metrics: DataFrame, routers: DataFrame, as_of) -> DataFrame:
    """Latest fill of every DHCP pool per customer, fullest first."""
    latest = latest_per_key(
        dhcp_pool_metrics.join(_owned_routers(routers), "router_id"),
        ["router_id", "pool_name"],
        ["time", "push_id"],
        as_of,
        FRESH_DAY,
    )
    pct = F.when(
        F.col("total_addresses") > 0,
        F.round(F.lit(100.0) * F.col("active_leases") / F.col("total_addresses"), 1),
    ).otherwise(F.lit(0.0))
    rows = latest.select(
        "customer_id",
        "router_id",
        "router",
        F.col("pool_name").alias("pool"),
        F.col("total_addresses").alias("total"),
        F.col("active_leases").alias("used"),
        pct.alias("pct"),
    )
    order = [F.col("pct").desc_nulls_last(), F.col("router").asc(), F.col("pool").asc()]
    return positions_within(rows, ["customer_id"], order)
