"""Traffic flow analytics: address maps, rollups, top talkers and abuse scans.

Direction: an address is *private* when it is IPv4 inside 10/8, 172.16/12,
192.168/16 or 100.64/10.  The *wide* internal test also accepts the
exporter's own address.  A flow counts for provider and traffic rollups when
exactly one side is (wide) internal.

Provider labels come from a range lookup.  Instead of a range join (a nested
loop in Spark) the ranges are cut into /16 bins and joined on the bin number,
then checked with BETWEEN.  Ranges may overlap, so they are first cut into
ranges that don't, each with one label: a flow meets at most one of them and is
labelled where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.formatting import brand, bytes_human
from netpulse.functions.network import cidr_bounds, ipv4_from_parts, ipv4_parts, is_private_number, long_to_ipv4
from netpulse.functions.timecols import hour_start, minute_start, to_micros, ts_lit
from netpulse.operators.ranking import global_position

MAX_EXPAND = 1024
BIN_SHIFT = 16
NO_PROVIDER = " (AS0)"
ABUSE_FLOOR_CONN_RATE = 200.0
ABUSE_MULTIPLE_K = 10.0
ABUSE_WINDOW_MINUTES = 10


# ------------------------------------------------------------------ F5, F1, F2


def cdn_ranges(ip_ranges: DataFrame) -> DataFrame:
    """Override CIDRs as inclusive integer ranges; invalid CIDRs left out."""
    rows = ip_ranges.filter(F.col("source") == "override").withColumn("_b", cidr_bounds(F.col("cidr")))
    return rows.filter(F.col("_b").isNotNull()).select(
        "range_id", F.col("_b.ip_start").alias("ip_start"), F.col("_b.ip_end").alias("ip_end"), "label"
    )


def asn_ranges(ip_ranges: DataFrame) -> DataFrame:
    return ip_ranges.filter(F.col("source") == "asn").select("range_id", "ip_start", "ip_end", "asn", "org")


def exporter_blocks_parsed(blocks: DataFrame) -> DataFrame:
    """Blocks with parsed bounds and a skip reason (NULL when usable)."""
    trimmed = F.regexp_replace(F.col("cidr"), r"(?U)^\s+|\s+$", "")
    rows = blocks.withColumn("_b", cidr_bounds(trimmed))
    size = F.col("_b.ip_end") - F.col("_b.ip_start") + 1
    reason = F.when(F.col("_b").isNull(), F.lit("invalid")).when(size > MAX_EXPAND, F.lit("too_large"))
    return rows.withColumn("skip_reason", reason)


def exporter_sync_skipped(blocks: DataFrame) -> DataFrame:
    """Report: blocks that were skipped and why."""
    return exporter_blocks_parsed(blocks).filter(F.col("skip_reason").isNotNull()).select(
        "block_id", "router_id", "cidr", "skip_reason"
    )


def _expand(blocks: DataFrame) -> DataFrame:
    """One row per address of each usable block (<= 1,024 addresses per block)."""
    usable = exporter_blocks_parsed(blocks).filter(F.col("skip_reason").isNull())
    return usable.select(
        "block_id",
        "router_id",
        F.explode(F.sequence(F.col("_b.ip_start"), F.col("_b.ip_end"))).alias("_ip"),
    )


def _winner_per_address(expanded: DataFrame, value_cols: list[str]) -> DataFrame:
    picked = F.max_by(F.struct(*value_cols), F.col("block_id")).alias("_v")
    return expanded.groupBy("_ip").agg(picked).select("_ip", "_v.*")


def exporter_sync(blocks: DataFrame, routers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per exporter address: its customer and its flow-enabled router with sampling factor."""
    expanded = _expand(blocks)
    cust = (
        expanded.join(routers.select("router_id", "customer_id"), "router_id")
        .join(customers.select("customer_id", F.col("name").alias("customer_name")), "customer_id")
    )
    cust_map = _winner_per_address(cust, ["customer_id", "customer_name"])
    interval = F.coalesce(F.col("flow_sampling_interval"), F.lit(0))
    space = F.coalesce(F.col("flow_sampling_space"), F.lit(0))
    factor = F.when(interval > 0, (interval + space).cast("double") / interval).otherwise(F.lit(1.0))
    flow_routers = routers.filter(F.col("flow_enabled") == F.lit(True)).select("router_id", factor.alias("factor"))
    rmap = _winner_per_address(expanded.join(flow_routers, "router_id"), ["router_id", "factor"])
    both = cust_map.join(rmap, "_ip", "full_outer")
    return both.select(
        long_to_ipv4(F.col("_ip")).alias("exporter_ip"), "customer_id", "customer_name", "router_id", "factor"
    )


# ------------------------------------------------------------------ F4, F6


def with_addresses(flows: DataFrame) -> DataFrame:
    """Add the IPv4 numbers of both addresses (NULL for IPv6 and junk), unless they are there."""
    if "_src_num" in flows.columns:
        return flows
    return (
        flows.withColumn("_src_parts", ipv4_parts(F.col("src_addr")))
        .withColumn("_dst_parts", ipv4_parts(F.col("dst_addr")))
        .withColumn("_src_num", ipv4_from_parts(F.col("_src_parts")))
        .withColumn("_dst_num", ipv4_from_parts(F.col("_dst_parts")))
        .drop("_src_parts", "_dst_parts")
    )


def with_direction(flows: DataFrame) -> DataFrame:
    """Add address numbers, src/dst private flags and wide-internal flags."""
    return (
        with_addresses(flows)
        .withColumn("_src_priv", is_private_number(F.col("_src_num")))
        .withColumn("_dst_priv", is_private_number(F.col("_dst_num")))
        .withColumn("_src_in", F.col("_src_priv") | (F.col("src_addr") == F.col("exporter_ip")))
        .withColumn("_dst_in", F.col("_dst_priv") | (F.col("dst_addr") == F.col("exporter_ip")))
    )


def _where(condition: Column, value: Column) -> Column:
    """The value in rows that meet a condition on parsed addresses; other rows are left out.

    Spark moves a filter below the columns it reads, and would parse an address
    again for every comparison in it.
    """
    return F.explode(F.when(condition, F.array(value)))


def _bins(ranges: DataFrame) -> DataFrame:
    lo = F.shiftright(F.col("ip_start"), BIN_SHIFT)
    hi = F.shiftright(F.col("ip_end"), BIN_SHIFT)
    return ranges.withColumn("_bin", F.explode(F.sequence(lo, hi)))


def provider_lookup(addresses: DataFrame, cdn: DataFrame, asn: DataFrame, ip_col: str = "ext") -> DataFrame:
    """Label each distinct address: non-empty override label, else 'org (ASn)'.

    `addresses` holds one column `ip_col` of IPv4 numbers (0 for non-IPv4).
    Overlapping overrides resolve by lowest ip_start, then ip_end, then id.
    Both range sets are cut into /16 bins and joined in one pass; the bins
    table is bounded by the number of ranges plus 65,536 bins of the address
    space, so Spark may broadcast it once its measured size allows.
    """
    ranges = cdn.select(
        F.lit(True).alias("_cdn"), "range_id", "ip_start", "ip_end", "label",
        F.lit(None).cast("long").alias("asn"), F.lit(None).cast("string").alias("org"),
    ).unionByName(
        asn.select(F.lit(False).alias("_cdn"), "range_id", "ip_start", "ip_end",
                   F.lit(None).cast("string").alias("label"), "asn", "org")
    )
    ips = addresses.select(ip_col).distinct().withColumn("_bin", F.shiftright(F.col(ip_col), BIN_SHIFT))
    hits = ips.join(_bins(ranges), "_bin").filter(F.col(ip_col).between(F.col("ip_start"), F.col("ip_end")))
    cdn_order = F.when(F.col("_cdn"), F.struct("ip_start", "ip_end", "range_id"))
    asn_order = F.when(~F.col("_cdn"), F.struct("ip_start", "range_id"))
    best = hits.groupBy(ip_col).agg(
        F.min_by("label", cdn_order).alias("_label"),
        F.min_by(F.struct("org", "asn"), asn_order).alias("_asn"),
    )
    org = F.coalesce(F.col("_asn.org"), F.lit(""))
    asn_no = F.coalesce(F.col("_asn.asn"), F.lit(0)).cast("string")
    label = F.when(F.col("_label").isNotNull() & (F.col("_label") != ""), F.col("_label")).otherwise(
        F.concat(org, F.lit(" (AS"), asn_no, F.lit(")"))
    )
    # Addresses that no range holds keep their row.
    return ips.select(ip_col).join(best, ip_col, "left").select(ip_col, label.alias("provider"))


def provider_ranges(cdn: DataFrame, asn: DataFrame) -> DataFrame:
    """Address ranges that don't overlap, each with the provider of all its addresses.

    A range ends where any given range or its /16 bin begins or ends, so there are at
    most two for each given range and one more for each bin.
    """
    bounds = ["ip_start", "ip_end"]
    pieces = _bins(cdn.select(*bounds).unionByName(asn.select(*bounds)))
    begin = F.greatest(F.col("ip_start"), F.shiftleft(F.col("_bin"), BIN_SHIFT))
    cuts = pieces.select(F.explode(F.array(begin, F.col("ip_end") + 1)).alias("first_ip"))
    bin_no = F.shiftright(F.col("first_ip"), BIN_SHIFT)
    following = F.lead("first_ip").over(Window.partitionBy("ip_bin").orderBy("first_ip"))
    return provider_lookup(cuts, cdn, asn, "first_ip").withColumn("ip_bin", bin_no).select(
        "ip_bin", "first_ip",
        (F.coalesce(following, F.shiftleft(F.col("ip_bin") + 1, BIN_SHIFT)) - 1).alias("last_ip"),
        "provider",
    )


# ------------------------------------------------------------------ F7-F10


def provider_hourly(flows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Bytes and packets per exporter, hour and external provider, by the labels of provider_ranges."""
    d = with_direction(flows)
    ext_num = F.coalesce(F.when(F.col("_src_in"), F.col("_dst_num")).otherwise(F.col("_src_num")), F.lit(0).cast("long"))
    outside = d.select("exporter_ip", hour_start(F.col("ts")).alias("hour"), "bytes", "packets",
                       _where(F.col("_src_in") != F.col("_dst_in"), ext_num).alias("ext"))
    holds = (F.shiftright(F.col("ext"), BIN_SHIFT) == F.col("ip_bin")) & F.col("ext").between(F.col("first_ip"), F.col("last_ip"))
    return (
        outside.join(ranges, holds, "left")
        .groupBy("exporter_ip", "hour", F.coalesce(F.col("provider"), F.lit(NO_PROVIDER)).alias("provider"))
        .agg(F.sum("bytes").cast("long").alias("bytes"), F.sum("packets").cast("long").alias("packets"))
    )


def user_hourly(flows: DataFrame) -> DataFrame:
    """Bytes and packets per exporter, hour and internal (private) address."""
    internal = F.when(F.col("_src_priv"), F.col("src_addr")).otherwise(F.col("dst_addr"))
    return (
        with_direction(flows)
        .select("exporter_ip", hour_start(F.col("ts")).alias("hour"), "bytes", "packets",
                _where(F.col("_src_priv") != F.col("_dst_priv"), internal).alias("internal_ip"))
        .groupBy("exporter_ip", "hour", "internal_ip")
        .agg(F.sum("bytes").cast("long").alias("bytes"), F.sum("packets").cast("long").alias("packets"))
    )


def traffic_hourly(flows: DataFrame) -> DataFrame:
    """Download (destination internal) and upload bytes per exporter and hour."""
    return (
        with_direction(flows)
        .select("exporter_ip", hour_start(F.col("ts")).alias("hour"), "bytes",
                _where(F.col("_src_in") != F.col("_dst_in"), F.col("_dst_in")).alias("download"))
        .groupBy("exporter_ip", "hour")
        .agg(
            F.sum(F.when(F.col("download"), F.col("bytes")).otherwise(0)).cast("long").alias("download"),
            F.sum(F.when(~F.col("download"), F.col("bytes")).otherwise(0)).cast("long").alias("upload"),
        )
    )


def client_minute(flows: DataFrame) -> DataFrame:
    """Flows, packets, bytes and single-packet TCP flows per exporter, minute, private source."""
    return (
        with_addresses(flows)
        .select("exporter_ip", minute_start(F.col("ts")).alias("minute"), "bytes", "packets", "proto",
                _where(is_private_number(F.col("_src_num")), F.col("src_addr")).alias("client_ip"))
        .groupBy("exporter_ip", "minute", "client_ip")
        .agg(
            F.count(F.lit(1)).alias("flows"),
            F.sum("packets").cast("long").alias("packets"),
            F.sum("bytes").cast("long").alias("bytes"),
            F.count_if((F.col("packets") == 1) & (F.col("proto") == "TCP")).alias("syn_like"),
        )
    )


# ------------------------------------------------------------------ F3, F12-F15


def unattributed_exporters(flows: DataFrame, exporter_map: DataFrame, as_of) -> DataFrame:
    """Exporters seen in the last 24 h that map to no customer, busiest first."""
    recent = flows.filter(
        (F.col("ts") > ts_lit(as_of) - F.expr("INTERVAL 24 HOURS")) & (F.col("ts") <= ts_lit(as_of))
    )
    mapped = exporter_map.filter(F.col("customer_id").isNotNull()).select("exporter_ip")
    rows = (
        recent.join(mapped, "exporter_ip", "left_anti")
        .groupBy("exporter_ip")
        .agg(F.count(F.lit(1)).alias("flows"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )
    return global_position(rows, [F.col("flows").desc(), F.col("exporter_ip").asc()])


def _customer_exporters(exporter_map: DataFrame) -> DataFrame:
    return exporter_map.filter(F.col("customer_id").isNotNull()).select("exporter_ip", "customer_id")


def _top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)


def top_providers(provider_hourly_df: DataFrame, exporter_map: DataFrame, start, end, n: int = 15) -> DataFrame:
    """Per customer, the n providers with most bytes for hours in [start, end)."""
    rows = provider_hourly_df.filter((F.col("hour") >= ts_lit(start)) & (F.col("hour") < ts_lit(end)))
    sums = (
        rows.join(_customer_exporters(exporter_map), "exporter_ip")
        .groupBy("customer_id", "provider")
        .agg(F.sum("bytes").cast("long").alias("bytes"))
    )
    top = _top(sums, [F.col("bytes").desc(), F.col("provider").asc()], n)
    return top.select(
        "customer_id", "provider", "bytes", bytes_human(F.col("bytes")).alias("bytes_human"),
        brand(F.col("provider")).alias("brand"), "position",
    )


def top_users(user_hourly_df: DataFrame, exporter_map: DataFrame, start, end, n: int = 15) -> DataFrame:
    """Per customer, the n internal addresses with most bytes for hours in [start, end)."""
    rows = user_hourly_df.filter((F.col("hour") >= ts_lit(start)) & (F.col("hour") < ts_lit(end)))
    sums = (
        rows.join(_customer_exporters(exporter_map), "exporter_ip")
        .groupBy("customer_id", "internal_ip")
        .agg(F.sum("bytes").cast("long").alias("bytes"))
    )
    top = _top(sums, [F.col("bytes").desc(), F.col("internal_ip").asc()], n)
    return top.select("customer_id", "internal_ip", "bytes", bytes_human(F.col("bytes")).alias("bytes_human"), "position")


def flow_traffic_series(traffic_hourly_df: DataFrame, exporter_map: DataFrame, start, end) -> DataFrame:
    """Per customer and hour, download and upload bytes; no gap filling."""
    rows = traffic_hourly_df.filter((F.col("hour") >= ts_lit(start)) & (F.col("hour") <= ts_lit(end)))
    return (
        rows.join(_customer_exporters(exporter_map), "exporter_ip")
        .groupBy("customer_id", "hour")
        .agg(F.sum("download").cast("long").alias("download"), F.sum("upload").cast("long").alias("upload"))
    )


def top_connection_rates(client_minute_df: DataFrame, exporter_map: DataFrame, start, end, n: int = 15) -> DataFrame:
    """Per customer, the n clients with the highest peak-minute connection rate."""
    rows = client_minute_df.filter((F.col("minute") >= ts_lit(start)) & (F.col("minute") <= ts_lit(end)))
    agg = (
        rows.join(_customer_exporters(exporter_map), "exporter_ip")
        .groupBy("customer_id", "client_ip")
        .agg(
            F.bround(F.max("flows") / 60.0, 1).alias("peak_conn"),
            F.bround(F.max("packets") / 60.0, 1).alias("peak_pps"),
            F.bround(F.lit(100.0) * F.sum("syn_like") / F.greatest(F.sum("flows"), F.lit(1)), 0).alias("syn_pct"),
        )
    )
    return _top(agg, [F.col("peak_conn").desc(), F.col("client_ip").asc()], n).select(
        "customer_id", "client_ip", "peak_conn", "peak_pps", "syn_pct", "position"
    )


# ------------------------------------------------------------------ F16-F18


def _router_exporters(exporter_map: DataFrame, routers: DataFrame) -> DataFrame:
    return (
        exporter_map.filter(F.col("router_id").isNotNull())
        .select("exporter_ip", "router_id", "factor")
        .join(routers.select("router_id", "customer_id"), "router_id", "left")
    )


def _scan(windowed: DataFrame, exporters: DataFrame, scan_keys: list[str]) -> DataFrame:
    """Flag clients per scan. `windowed` has scan_keys + client_minute columns."""
    per_client = (
        windowed.join(exporters.select("exporter_ip"), "exporter_ip", "left_semi")
        .groupBy(*scan_keys, "exporter_ip", "client_ip")
        .agg(
            F.max("flows").alias("peak_flows"),
            F.max("packets").alias("peak_pkts"),
            F.sum("flows").alias("sum_flows"),
            F.sum("syn_like").alias("sum_syn"),
        )
    )
    peers = Window.partitionBy(*scan_keys, "exporter_ip")
    rows = per_client.withColumn("median", F.percentile("peak_flows", 0.5).over(peers)).join(exporters, "exporter_ip")
    conn_rate = F.col("peak_flows") / 60.0 * F.col("factor")
    pps = F.col("peak_pkts") / 60.0 * F.col("factor")
    flagged = rows.filter((conn_rate >= ABUSE_FLOOR_CONN_RATE) & (F.col("peak_flows") >= ABUSE_MULTIPLE_K * F.col("median")))
    return flagged.select(
        *scan_keys, "exporter_ip", "client_ip", "router_id", "customer_id",
        conn_rate.alias("conn_rate"), pps.alias("pps"),
        F.when(F.col("sum_flows") > 0, F.col("sum_syn") / F.col("sum_flows")).otherwise(F.lit(0.0)).alias("syn_ratio"),
        "factor",
    )


def abuse_scan(client_minute_df: DataFrame, exporter_map: DataFrame, routers: DataFrame, now) -> DataFrame:
    """One scan at `now` over the last 10 minutes of client_minute."""
    window = client_minute_df.filter(
        (F.col("minute") > ts_lit(now) - F.expr(f"INTERVAL {ABUSE_WINDOW_MINUTES} MINUTES"))
        & (F.col("minute") <= ts_lit(now))
    )
    return _scan(window, _router_exporters(exporter_map, routers), [])


def scan_times(start, end, step_seconds: int = 300) -> tuple[int, int, int]:
    """(first, last, step) epoch micros of scans at start + k*step, k = 1.. up to end."""
    step = step_seconds * 1_000_000
    s = to_micros(start)
    e = to_micros(end)
    return s + step, s + ((e - s) // step) * step, step


def abuse_flags(client_minute_df: DataFrame, exporter_map: DataFrame, routers: DataFrame, start, end) -> DataFrame:
    """Flags of every scan now_k = start + 5 min x k (k >= 1, now_k <= end).

    Each client_minute row belongs to the scans whose 10-minute window holds
    it, so rows are replicated only into those (two) scans, never crossed
    with the whole scan list.
    """
    first, last, step = scan_times(start, end)
    window = ABUSE_WINDOW_MINUTES * 60 * 1_000_000
    m = F.unix_micros(F.col("minute"))
    # scans with minute <= now_k < minute + window
    lo = F.greatest(F.lit(first), m + F.pmod(F.lit(first) - m, F.lit(step)))
    hi = F.least(F.lit(last), m + F.lit(window) - F.lit(1))
    replicated = client_minute_df.withColumn(
        "_scan", F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.lit(step))).otherwise(F.array().cast("array<bigint>")))
    ).withColumn("now", F.timestamp_micros(F.col("_scan")))
    return _scan(replicated.drop("_scan"), _router_exporters(exporter_map, routers), ["now"])


EVENT_KEY = ["router_id", "internal_ip", "incident_hour"]


def merge_abuse_events(flags: DataFrame) -> DataFrame:
    """Collapse flags into one event per (router, client, hour of the scan)."""
    keyed = flags.withColumn("incident_hour", hour_start(F.col("now"))).withColumnRenamed("client_ip", "internal_ip")
    latest = F.max_by(F.struct("syn_ratio", "factor"), F.struct("now", "exporter_ip"))
    return keyed.groupBy(*EVENT_KEY).agg(
        F.max("customer_id").alias("customer_id"),
        F.min("now").alias("first_seen"),
        F.max("now").alias("last_seen"),
        F.max("conn_rate").alias("peak_conn_rate"),
        F.max("pps").alias("peak_pps"),
        latest.alias("_latest"),
    ).select(
        *EVENT_KEY, "customer_id", "first_seen", "last_seen", "peak_conn_rate", "peak_pps",
        F.col("_latest.syn_ratio").alias("syn_ratio"), F.col("_latest.factor").alias("sampling_factor"),
        F.lit(True).alias("notified"),
    )


def upsert_abuse_events(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new events into stored ones: peaks take the maximum, latest values
    the newest, first_seen stays."""
    both = stored.unionByName(new)
    latest = F.max_by(F.struct("syn_ratio", "sampling_factor"), F.col("last_seen"))
    return both.groupBy(*EVENT_KEY).agg(
        F.max("customer_id").alias("customer_id"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("peak_conn_rate").alias("peak_conn_rate"),
        F.max("peak_pps").alias("peak_pps"),
        latest.alias("_l"),
        F.max(F.col("notified").cast("int")).cast("boolean").alias("notified"),
    ).select(
        *EVENT_KEY, "customer_id", "first_seen", "last_seen", "peak_conn_rate", "peak_pps",
        F.col("_l.syn_ratio").alias("syn_ratio"), F.col("_l.sampling_factor").alias("sampling_factor"), "notified",
    )


def abuse_events(events: DataFrame, routers: DataFrame, start, end, n: int = 50) -> DataFrame:
    """Per customer, the n events with the highest peak rate last seen in [start, end)."""
    rows = events.filter(
        F.col("customer_id").isNotNull() & (F.col("last_seen") >= ts_lit(start)) & (F.col("last_seen") < ts_lit(end))
    ).join(routers.select("router_id", F.col("identity_name").alias("router")), "router_id", "left")
    top = _top(rows, [F.col("peak_conn_rate").desc(), F.col("internal_ip").asc(), F.col("incident_hour").asc()], n)
    return top.select(
        "customer_id", "router", "internal_ip", "incident_hour", "first_seen", "last_seen",
        "peak_conn_rate", "peak_pps", "syn_ratio", "position",
    )


# ------------------------------------------------------------------ F11


def covered_hours(flows: DataFrame) -> DataFrame:
    """One row (first_hour, last_hour): whole hours fully covered by raw flows."""
    b = flows.agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    first = F.unix_micros(F.col("_first"))
    hour = 3_600_000_000
    first_hour = F.timestamp_micros(first + F.pmod(F.lit(hour) - F.pmod(first, F.lit(hour)), F.lit(hour)))
    return b.select(first_hour.alias("first_hour"), hour_start(F.col("_last")).alias("last_hour"))
