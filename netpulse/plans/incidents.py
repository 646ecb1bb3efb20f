"""Incident detection, monitoring-gap attribution, merge and availability.

A detection pass reads a look-back [since, now] of 5-minute buckets.  Each
detector flags buckets per entity and collapses them into runs of at least two
observed buckets (operators.runs); router silences come from gaps between
consecutive pushes.  Buckets in which most of the fleet went quiet at once are
blamed on the monitoring system: an incident covering such a bucket carries
`monitoring_gap` and is excluded from availability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.functions.timecols import bucket5, seconds_between, ts_lit
from netpulse.operators.rates import previous_values
from netpulse.operators.runs import flag_runs
from netpulse.plans.state import site_label

UNREACHABLE_SECONDS = 780
GAP_FRACTION = 0.6
MIN_GAP_BUCKETS = 4

DETAIL_TYPE = T.StructType(
    [
        T.StructField("router", T.StringType()),
        T.StructField("gap_seconds", T.LongType()),
        T.StructField("targets", T.ArrayType(T.StringType())),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("interface", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("ap_count", T.IntegerType()),
        T.StructField("site_total", T.IntegerType()),
        T.StructField("baseline", T.IntegerType()),
        T.StructField("pool", T.StringType()),
        T.StructField("peak_pct", T.DoubleType()),
    ]
)

LABELS = {
    "router_unreachable": "Router unreachable",
    "internet_down": "Internet connection down",
    "uplink_down": "Uplink down",
    "aps_offline": "Access points offline",
    "dhcp_full": "DHCP pool full",
    "conntrack_full": "Connection table full",
    "abuse": "Unusually active device",
}


def _since(df: DataFrame, since, time_col: str = "time") -> DataFrame:
    return df.filter(F.col(time_col) >= ts_lit(since))


def _owned_routers(routers: DataFrame) -> DataFrame:
    return routers.filter(F.col("customer_id").isNotNull()).select(
        "router_id", "customer_id", F.col("identity_name").alias("router")
    )


# ------------------------------------------------------------------ E1, E9


def monitoring_gaps(accepted: DataFrame, since, now) -> DataFrame:
    """Buckets where the count of reporting routers fell below 0.6 x the upper median."""
    counts = (
        _since(accepted, since)
        .withColumn("bucket", bucket5(F.col("time")))
        .groupBy("bucket")
        .agg(F.countDistinct("router_id").alias("routers"))
    )
    n = counts.agg(F.count(F.lit(1))).scalar()
    median = counts.agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY routers DESC)").cast("long")
    ).scalar()
    return counts.filter((n >= MIN_GAP_BUCKETS) & (F.col("routers") < F.lit(GAP_FRACTION) * median)).select(
        "bucket", "routers", median.alias("median")
    )


def mark_gaps(incidents: DataFrame, gaps: DataFrame, now, keys: list[str]) -> DataFrame:
    """Add monitoring_gap: some gap bucket b with started_at <= b <= (ended_at or now).

    Each incident is expanded into the 5-minute bucket starts it covers (at
    most the look-back's bucket count) and equi-joined with the gap buckets,
    so no range join is needed; `keys` identify an incident.  Without gap
    buckets (`gaps` is None) the flag is left NULL for a later, combined pass.
    """
    if gaps is None:
        return incidents.withColumn("monitoring_gap", F.lit(None).cast("boolean"))
    step = 300 * 1_000_000
    s = F.unix_micros(F.col("started_at"))
    e = F.unix_micros(F.coalesce(F.col("ended_at"), ts_lit(now)))
    first = s + F.pmod(F.lit(step) - F.pmod(s, F.lit(step)), F.lit(step))
    last = e - F.pmod(e, F.lit(step))
    covered = incidents.select(
        *keys,
        F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<bigint>")))
        .alias("_b"),
    ).select(*keys, F.timestamp_micros(F.col("_b")).alias("bucket"))
    flagged = (
        covered.join(gaps.select("bucket").distinct(), "bucket", "left_semi")
        .select(*keys)
        .distinct()
        .withColumn("monitoring_gap", F.lit(True))
    )
    return incidents.join(flagged, keys, "left").withColumn(
        "monitoring_gap", F.coalesce(F.col("monitoring_gap"), F.lit(False))
    )


# ------------------------------------------------------------------ detectors


def router_unreachable(accepted: DataFrame, routers: DataFrame, gaps: DataFrame, since, now) -> DataFrame:
    """Silences of more than 780 s between pushes, plus a still-open silence."""
    pushes = _since(accepted, since).select("router_id", "time", "push_id").join(_owned_routers(routers), "router_id")
    paired = previous_values(pushes, ["router_id"], ["time"], tie=["push_id"])
    closed = paired.filter(
        F.col("_prev_time").isNotNull() & (seconds_between(F.col("time"), F.col("_prev_time")) > UNREACHABLE_SECONDS)
    ).select(
        "customer_id", "router_id", "router",
        F.col("_prev_time").alias("started_at"),
        F.col("time").alias("ended_at"),
        F.floor(seconds_between(F.col("time"), F.col("_prev_time"))).cast("long").alias("gap_seconds"),
    )
    last = pushes.groupBy("customer_id", "router_id", "router").agg(F.max("time").alias("started_at"))
    open_ = last.filter(seconds_between(ts_lit(now), F.col("started_at")) > UNREACHABLE_SECONDS).select(
        "customer_id", "router_id", "router", "started_at",
        F.lit(None).cast("timestamp").alias("ended_at"),
        F.floor(seconds_between(ts_lit(now), F.col("started_at"))).cast("long").alias("gap_seconds"),
    )
    found = closed.unionByName(open_)
    return mark_gaps(found, gaps, now, ["router_id", "started_at"]).select(
        "customer_id", "router_id",
        F.lit("router_unreachable").alias("kind"), F.lit("outage").alias("severity"),
        "started_at", "ended_at", "monitoring_gap", "router", "gap_seconds",
    )


def internet_down(path_metrics: DataFrame, routers: DataFrame, gaps: DataFrame, since, now) -> DataFrame:
    """Runs of buckets where every ping target lost all packets (placeholders removed)."""
    pings = (
        _since(path_metrics, since)
        .filter(~((F.col("rtt_avg_ms") == 0) & (F.col("packet_loss_pct") == 100)))
        .join(_owned_routers(routers), "router_id")
        .withColumn("bucket", bucket5(F.col("time")))
    )
    per_bucket = pings.groupBy("customer_id", "router_id", "router", "bucket").agg(
        ((F.count(F.lit(1)) >= 2) & (F.count_if(F.col("packet_loss_pct") >= 99) == F.count(F.lit(1)))).alias("flagged"),
        F.array_sort(F.collect_set("target_name")).alias("targets"),
    )
    runs = flag_runs(
        per_bucket, ["customer_id", "router_id", "router"],
        extra_aggs=[F.max_by("targets", "bucket").alias("targets")],
    )
    return mark_gaps(runs, gaps, now, ["router_id", "started_at"]).select(
        "customer_id", "router_id",
        F.lit("internet_down").alias("kind"), F.lit("outage").alias("severity"),
        "started_at", "ended_at", "monitoring_gap", "router", "targets", "buckets",
    )


def lookback_uplinks(uplink_metrics: DataFrame, routers: DataFrame, since) -> DataFrame:
    """(router_id, interface_name) reported as uplinks since `since`, plus configured WANs."""
    reported = (
        _since(uplink_metrics, since)
        .filter(F.col("interface_name").isNotNull())
        .select("router_id", "interface_name")
    )
    wan = routers.select("router_id", F.col("wan_interface").alias("interface_name"))
    backup = routers.select("router_id", F.col("wan_interface_backup").alias("interface_name"))
    return reported.unionByName(wan).unionByName(backup).filter(F.col("interface_name").isNotNull()).distinct()


def uplink_down(
    interface_metrics: DataFrame, uplink_metrics: DataFrame, routers: DataFrame, gaps: DataFrame, since, now
) -> DataFrame:
    """Runs where a known uplink reported neither running nor disabled."""
    known = lookback_uplinks(uplink_metrics, routers, since)
    rows = (
        _since(interface_metrics, since)
        .join(known, ["router_id", "interface_name"], "left_semi")
        .join(_owned_routers(routers), "router_id")
        .withColumn("bucket", bucket5(F.col("time")))
    )
    per_bucket = rows.groupBy("customer_id", "router_id", "router", "interface_name", "bucket").agg(
        F.coalesce(F.bool_and(~F.col("running") & ~F.col("disabled")), F.lit(False)).alias("flagged")
    )
    runs = flag_runs(per_bucket, ["customer_id", "router_id", "router", "interface_name"])
    return mark_gaps(runs, gaps, now, ["router_id", "interface_name", "started_at"]).select(
        "customer_id", "router_id",
        F.lit("uplink_down").alias("kind"), F.lit("degraded").alias("severity"),
        "started_at", "ended_at", "monitoring_gap", "router", F.col("interface_name").alias("interface"),
    )


def aps_offline(ap_inventory: DataFrame, sites: DataFrame, gaps: DataFrame, since, now) -> DataFrame:
    """Runs where a site has markedly more offline APs than its own median."""
    owned = sites.filter(F.col("customer_id").isNotNull()).select(
        "site_id", "customer_id", site_label(sites).alias("site")
    )
    rows = _since(ap_inventory, since).join(owned, "site_id").withColumn("bucket", bucket5(F.col("time")))
    per_bucket = rows.groupBy("customer_id", "site_id", "site", "bucket").agg(
        F.count_if(~F.col("state").eqNullSafe(F.lit(1))).alias("offline"),
        F.count(F.lit(1)).alias("total"),
    )
    baseline = per_bucket.groupBy("site_id").agg(F.percentile(F.col("offline"), 0.5).alias("baseline"))
    per_bucket = per_bucket.join(baseline, "site_id")
    margin = F.greatest(F.lit(3.0), F.bround(F.lit(0.05) * F.col("total"), 0))
    per_bucket = per_bucket.withColumn("flagged", F.col("offline") >= F.col("baseline") + margin)
    runs = flag_runs(
        per_bucket, ["customer_id", "site_id", "site"],
        extra_aggs=[
            F.max("offline").cast("int").alias("ap_count"),
            F.min_by("total", "bucket").cast("int").alias("site_total"),
            F.first("baseline").alias("_baseline"),
        ],
    )
    return mark_gaps(runs, gaps, now, ["site_id", "started_at"]).select(
        "customer_id", F.lit(None).cast("long").alias("router_id"),
        F.lit("aps_offline").alias("kind"), F.lit("degraded").alias("severity"),
        "started_at", "ended_at", "monitoring_gap", "site_id", "site", "ap_count", "site_total",
        F.floor(F.col("_baseline")).cast("int").alias("baseline_int"),
    )


def dhcp_full(dhcp_pool_metrics: DataFrame, routers: DataFrame, gaps: DataFrame, since, now) -> DataFrame:
    """Runs where a DHCP pool stayed at or above 99 % use."""
    rows = (
        _since(dhcp_pool_metrics, since)
        .join(_owned_routers(routers), "router_id")
        .withColumn("bucket", bucket5(F.col("time")))
    )
    per_bucket = rows.groupBy("customer_id", "router_id", "router", "pool_name", "bucket").agg(
        F.max("utilization_pct").alias("pct")
    ).withColumn("flagged", F.coalesce(F.col("pct"), F.lit(0.0)) >= 99)
    runs = flag_runs(
        per_bucket, ["customer_id", "router_id", "router", "pool_name"],
        extra_aggs=[F.max(F.coalesce(F.col("pct"), F.lit(0.0))).alias("peak_pct")],
    )
    return mark_gaps(runs, gaps, now, ["router_id", "pool_name", "started_at"]).select(
        "customer_id", "router_id",
        F.lit("dhcp_full").alias("kind"), F.lit("degraded").alias("severity"),
        "started_at", "ended_at", "monitoring_gap", "router", F.col("pool_name").alias("pool"), "peak_pct",
    )


def conntrack_full(router_metrics: DataFrame, routers: DataFrame, gaps: DataFrame, since, now) -> DataFrame:
    """Runs where a router's connection table stayed at or above 95 % full."""
    rows = (
        _since(router_metrics, since)
        .filter(F.col("conntrack_max") > 0)
        .join(_owned_routers(routers), "router_id")
        .withColumn("bucket", bucket5(F.col("time")))
    )
    per_bucket = rows.groupBy("customer_id", "router_id", "router", "bucket").agg(
        F.max(F.lit(100.0) * F.col("conntrack_count") / F.col("conntrack_max")).alias("pct")
    ).withColumn("flagged", F.coalesce(F.col("pct"), F.lit(0.0)) >= 95)
    runs = flag_runs(
        per_bucket, ["customer_id", "router_id", "router"],
        extra_aggs=[F.bround(F.max(F.coalesce(F.col("pct"), F.lit(0.0))), 1).alias("peak_pct")],
    )
    return mark_gaps(runs, gaps, now, ["router_id", "started_at"]).select(
        "customer_id", "router_id",
        F.lit("conntrack_full").alias("kind"), F.lit("degraded").alias("severity"),
        "started_at", "ended_at", "monitoring_gap", "router", "peak_pct",
    )


# ------------------------------------------------------------------ E10


def _detail(**fields: Column) -> Column:
    cols = []
    for f in DETAIL_TYPE.fields:
        c = fields.get(f.name)
        cols.append((c if c is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return F.struct(*cols)


INCIDENT_COLUMNS = [
    "customer_id", "router_id", "site_id", "kind", "severity", "subject",
    "started_at", "ended_at", "monitoring_gap", "detail",
]


def mark_incident_gaps(incidents: DataFrame, gaps: DataFrame, now) -> DataFrame:
    """Set monitoring_gap on incident-table rows in one pass for all detectors."""
    keyed = incidents.drop("monitoring_gap").withColumn(
        "_rid", F.coalesce(F.col("router_id"), F.lit(-1).cast("long"))
    ).withColumn("_sid", F.coalesce(F.col("site_id"), F.lit(-1).cast("long")))
    keys = ["customer_id", "kind", "_rid", "_sid", "subject", "started_at"]
    return mark_gaps(keyed, gaps, now, keys).drop("_rid", "_sid").select(*INCIDENT_COLUMNS)


def incident_rows(
    unreachable: DataFrame, down: DataFrame, uplinks: DataFrame, aps: DataFrame, dhcp: DataFrame, conntrack: DataFrame
) -> DataFrame:
    """Union of the six detectors in the incident table's shape; silences can be left out."""
    c = F.col
    base = ["customer_id", "router_id", "kind", "severity", "started_at", "ended_at", "monitoring_gap"]
    silences = [] if unreachable is None else [
        unreachable.select(*base, F.lit(None).cast("long").alias("site_id"), F.lit("").alias("subject"),
                           _detail(router=c("router"), gap_seconds=c("gap_seconds")).alias("detail")),
    ]
    parts = [
        *silences,
        down.select(*base, F.lit(None).cast("long").alias("site_id"), F.lit("").alias("subject"),
                    _detail(router=c("router"), targets=c("targets"), buckets=c("buckets")).alias("detail")),
        uplinks.select(*base, F.lit(None).cast("long").alias("site_id"), c("interface").alias("subject"),
                       _detail(router=c("router"), interface=c("interface")).alias("detail")),
        aps.select(*base, "site_id", c("site_id").cast("string").alias("subject"),
                   _detail(site=c("site"), ap_count=c("ap_count"), site_total=c("site_total"),
                           baseline=c("baseline_int")).alias("detail")),
        dhcp.select(*base, F.lit(None).cast("long").alias("site_id"), c("pool").alias("subject"),
                    _detail(router=c("router"), pool=c("pool"), peak_pct=c("peak_pct")).alias("detail")),
        conntrack.select(*base, F.lit(None).cast("long").alias("site_id"), F.lit("").alias("subject"),
                         _detail(router=c("router"), peak_pct=c("peak_pct")).alias("detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*INCIDENT_COLUMNS)


def silence_rows(silences: DataFrame, routers: DataFrame) -> DataFrame:
    """Silences (router_id, started_at, ended_at) of assigned routers in the incident table's shape, not yet checked for gaps."""
    seconds = F.floor(seconds_between(F.col("ended_at"), F.col("started_at"))).cast("long")
    return silences.join(_owned_routers(routers), "router_id").select(
        "customer_id", "router_id", F.lit(None).cast("long").alias("site_id"),
        F.lit("router_unreachable").alias("kind"), F.lit("outage").alias("severity"), F.lit("").alias("subject"),
        "started_at", "ended_at", F.lit(False).alias("monitoring_gap"),
        _detail(router=F.col("router"), gap_seconds=seconds).alias("detail"),
    ).select(*INCIDENT_COLUMNS)


MERGE_KEY = ["customer_id", "kind", "_rid", "subject", "started_at"]


def merge_incidents(stored: DataFrame | None, found: DataFrame) -> DataFrame:
    """Upsert a pass's incidents into the stored table.

    Key: (customer_id, kind, router_id or -1, subject, started_at).  A found
    row replaces ended_at, detail and monitoring_gap of a stored one; stored
    rows the pass did not see are kept.  Merging the same pass twice changes
    nothing.
    """
    keyed = found.withColumn("_rid", F.coalesce(F.col("router_id"), F.lit(-1).cast("long")))
    # Within one pass a later row with the same key wins; any row is a valid
    # choice for exact repeats.
    keyed = keyed.groupBy(*MERGE_KEY).agg(
        F.max_by(F.struct(*[c for c in INCIDENT_COLUMNS if c not in ("customer_id", "kind", "subject", "started_at")]),
                 F.coalesce(F.col("ended_at"), F.lit("9999-12-31").cast("timestamp"))).alias("_v")
    ).select(*MERGE_KEY, "_v.*")
    if stored is None:
        return keyed.select(*INCIDENT_COLUMNS)
    old = stored.withColumn("_rid", F.coalesce(F.col("router_id"), F.lit(-1).cast("long")))
    kept = old.join(keyed.select(*MERGE_KEY), MERGE_KEY, "left_anti")
    return kept.select(*INCIDENT_COLUMNS).unionByName(keyed.select(*INCIDENT_COLUMNS))


# ------------------------------------------------------------------ E11, E12


def _clip(start, end):
    s = F.greatest(F.col("started_at"), ts_lit(start))
    e = F.least(F.coalesce(F.col("ended_at"), ts_lit(end)), ts_lit(end))
    return F.greatest(seconds_between(e, s), F.lit(0.0))


def _overlapping(df: DataFrame, start, end) -> DataFrame:
    return df.filter(
        (F.col("started_at") < ts_lit(end)) & (F.col("ended_at").isNull() | (F.col("ended_at") > ts_lit(start)))
    )


def availability(incidents: DataFrame, customers: DataFrame, start, end) -> DataFrame:
    """Availability % per customer from outage incidents; monitoring gaps reported apart."""
    from netpulse.functions.timecols import to_micros

    window = max((to_micros(end) - to_micros(start)) / 1e6, 1.0)
    rows = _overlapping(incidents, start, end).withColumn("_secs", _clip(start, end))
    sums = rows.groupBy("customer_id").agg(
        F.sum(F.when(F.col("monitoring_gap"), F.col("_secs")).otherwise(0.0)).alias("_excluded"),
        F.sum(F.when(~F.col("monitoring_gap") & (F.col("severity") == "outage"), F.col("_secs")).otherwise(0.0)).alias(
            "_counted"
        ),
    )
    counted = F.coalesce(F.col("_counted"), F.lit(0.0))
    excluded = F.coalesce(F.col("_excluded"), F.lit(0.0))
    return customers.select("customer_id").join(sums, "customer_id", "left").select(
        "customer_id",
        F.bround(F.lit(100.0) * (F.lit(1.0) - F.least(counted, F.lit(window)) / F.lit(window)), 3).alias("availability"),
        F.bround(counted / 60.0, 1).alias("downtime_minutes"),
        F.bround(excluded / 60.0, 1).alias("excluded_minutes"),
    )


def incident_timeline(
    incidents: DataFrame, abuse_events: DataFrame, routers: DataFrame, start, end, top_abuse: int = 5
) -> DataFrame:
    """Period incident list plus the worst abuse events as advisories, newest first."""
    names = routers.select("router_id", F.col("identity_name").alias("router"))
    label = F.create_map(*[F.lit(x) for kv in LABELS.items() for x in kv])
    inc = (
        _overlapping(incidents, start, end)
        .filter(~F.col("monitoring_gap"))
        .select("customer_id", "router_id", "kind", "severity", "started_at", "ended_at")
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("peak_conn_rate").desc(), F.col("internal_ip").asc())
    abuse = (
        abuse_events.filter(F.col("customer_id").isNotNull())
        .filter((F.col("first_seen") < ts_lit(end)) & (F.col("last_seen") > ts_lit(start)))
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= top_abuse)
        .select(
            "customer_id", "router_id",
            F.lit("abuse").alias("kind"), F.lit("advisory").alias("severity"),
            F.col("first_seen").alias("started_at"), F.col("last_seen").alias("ended_at"),
        )
    )
    rows = inc.unionByName(abuse).join(names, "router_id", "left")
    rows = rows.select(
        "customer_id", "kind", label[F.col("kind")].alias("label"), "severity", "router", "started_at", "ended_at",
        (F.col("ended_at").isNull() & (F.col("kind") != "abuse")).alias("ongoing"),
        F.bround(_clip(start, end) / 60.0, 1).alias("minutes"),
    )
    pos = Window.partitionBy("customer_id").orderBy(
        F.col("started_at").desc(), F.col("kind").asc(), F.col("router").asc_nulls_last()
    )
    return rows.withColumn("position", F.row_number().over(pos)).withColumn(
        "open_count", F.count_if(F.col("ongoing")).over(Window.partitionBy("customer_id"))
    )


# ------------------------------------------------------------------ E13


def probe_failure_alerts(probes: DataFrame, streak: int = 3) -> DataFrame:
    """One alert per service when a run of failed probes reaches `streak`.

    Input rows are (time, service, ok).  A success resets the count, so a long
    outage raises one alert, and a new one only after a success.
    """
    w = Window.partitionBy("service").orderBy("time")
    marked = probes.withColumn(
        "_island", F.sum(F.when(F.col("ok"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    fails = marked.filter(~F.col("ok"))
    nth = Window.partitionBy("service", "_island").orderBy("time")
    return (
        fails.withColumn("failures", F.row_number().over(nth))
        .filter(F.col("failures") == streak)
        .select("service", F.col("time").alias("alerted_at"), "failures")
    )
