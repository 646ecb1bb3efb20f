"""Continuous forms of the batch jobs, as Structured Streaming queries.

Each function streams one landed table folder, handles micro-batches with the
batch operators and writes batch-keyed tables under `out_root`, then returns
the current result as a DataFrame read from those tables.  The results equal
the batch jobs over everything read, whatever the batch boundaries.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netpulse.functions.timecols import bucket5, to_micros, ts_lit, utc_date
from netpulse.plans import flows as FW
from netpulse.plans import incidents as INC
from netpulse.plans import logs as LG
from netpulse.plans import maintenance as MT
from netpulse.plans import passes as PS
from netpulse.plans import series as S
from netpulse.sources import flows as FS
from netpulse.sources import landed as LD
from netpulse.sources import pushes as P
from netpulse.sources import wifi as W
from netpulse.sources.storage import BatchTable, unseen
from netpulse.sources.store import TableStore, dates_between, dates_of
from netpulse.streaming.common import Clock, file_stream, not_older_than, older_than, run_available, start
from netpulse.streaming.silences import router_silences

OUTCOME_COLUMNS = ["push_id", "time", "outcome", "router_id"]


# ------------------------------------------------------------------ S1


def new_pushes(batch: DataFrame, seen: BatchTable, batch_id: int) -> DataFrame:
    """Pushes of this batch whose push_id no earlier batch has handled."""
    fresh = batch.dropDuplicates(["push_id"])
    past = seen.read(before=batch_id)
    if past is not None:
        fresh = fresh.join(past.select("push_id"), "push_id", "left_anti")
    return fresh


def stream_ingest(spark: SparkSession, pushes_path: str, routers: DataFrame, out_root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate, attribute and fan out router pushes continuously.

    Writes `metrics_pushes` (one row per push_id with outcome and payload),
    the seven fan-out tables date-partitioned, and `router_firmware`.
    Returns push_id, time, outcome, router_id of every metrics push read.
    """
    parsed = BatchTable(spark, f"{out_root}/metrics_pushes")
    firmware = BatchTable(spark, f"{out_root}/router_firmware")
    fanout = {name: BatchTable(spark, f"{out_root}/{name}") for name in P.FANOUT}

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_pushes(batch.filter(F.col("endpoint") == "metrics"), parsed, batch_id).persist()
        rows = P.parse_metrics_pushes(fresh, routers).persist()
        parsed.write(rows, batch_id)
        accepted = rows.filter(F.col("outcome") == "accepted")
        for name, build in P.FANOUT.items():
            MT.write_fact_table(build(accepted), fanout[name], "router_id", "time", batch_id)
        fw_fresh = new_pushes(batch.filter(F.col("endpoint") == "firmware"), firmware, batch_id)
        report = [F.col("fw")[name].alias(name) for name in P.FIRMWARE_FIELDS if name != "router_id"]
        firmware.write(P.parse_firmware_pushes(fw_fresh, routers).select("push_id", "time", "outcome", "router_id", *report), batch_id)
        rows.unpersist()
        fresh.unpersist()

    run_available(file_stream(spark, pushes_path, max_files_per_trigger), handle,
                  f"{out_root}/_checkpoints/pushes", "push_ingest")
    return parsed.read().select(*OUTCOME_COLUMNS)


def stream_side_ingest(spark: SparkSession, flows_path: str, logs_path: str, uploads_path: str,
                       routers: DataFrame, out_root: str, max_files_per_trigger: int | None = None) -> None:
    """Keep flows_raw, logs and config snapshots current from their landed streams."""
    flows = BatchTable(spark, f"{out_root}/flows_raw")
    logs = BatchTable(spark, f"{out_root}/logs")
    snaps = BatchTable(spark, f"{out_root}/router_config_snapshots")

    def flows_batch(batch: DataFrame, batch_id: int) -> None:
        MT.write_fact_table(FS.flow_ingest(batch), flows, "exporter_ip", "ts", batch_id)

    def logs_batch(batch: DataFrame, batch_id: int) -> None:
        logs.write(LD.log_ingest(batch), batch_id)

    def uploads_batch(batch: DataFrame, batch_id: int) -> None:
        snaps.write(LD.config_ingest(batch, routers), batch_id)

    run_available(file_stream(spark, flows_path, max_files_per_trigger), flows_batch,
                  f"{out_root}/_checkpoints/flows", "flow_ingest")
    run_available(file_stream(spark, logs_path, max_files_per_trigger), logs_batch,
                  f"{out_root}/_checkpoints/logs", "log_ingest")
    run_available(file_stream(spark, uploads_path, max_files_per_trigger), uploads_batch,
                  f"{out_root}/_checkpoints/uploads", "config_ingest")


# ------------------------------------------------------------------ S2


def stream_flow_rollups(spark: SparkSession, flows_path: str, ip_ranges: DataFrame, out_root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Add each batch's partial sums to the four flow rollups; return traffic_hourly.

    Partial sums are written per batch and re-summed on read, so a late
    record adds to its own hour whenever it arrives and a replayed batch
    replaces its own partials.
    """
    ranges = FW.provider_ranges(FW.cdn_ranges(ip_ranges), FW.asn_ranges(ip_ranges)).persist()
    ranges.count()
    parts = {n: BatchTable(spark, f"{out_root}/{n}_partials")
             for n in ("traffic_hourly", "provider_hourly", "user_hourly", "client_minute")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = FW.with_addresses(FS.flow_ingest(batch)).persist()
        parts["traffic_hourly"].write(FW.traffic_hourly(kept), batch_id)
        parts["provider_hourly"].write(FW.provider_hourly(kept, ranges), batch_id)
        parts["user_hourly"].write(FW.user_hourly(kept), batch_id)
        parts["client_minute"].write(FW.client_minute(kept), batch_id)
        kept.unpersist()

    run_available(file_stream(spark, flows_path, max_files_per_trigger), handle,
                  f"{out_root}/_checkpoints/flow_rollups", "flow_rollups")
    ranges.unpersist()
    return combined_traffic_hourly(parts["traffic_hourly"])


def combined_traffic_hourly(partials: BatchTable) -> DataFrame:
    return partials.read().groupBy("exporter_ip", "hour").agg(
        F.sum("download").cast("long").alias("download"), F.sum("upload").cast("long").alias("upload")
    )


def combined_client_minute(partials: BatchTable) -> DataFrame:
    """Per-minute client counts with the partial counts of each minute combined."""
    return _sum_client_minute(partials.read())


def _sum_client_minute(df: DataFrame) -> DataFrame:
    return df.groupBy("exporter_ip", "minute", "client_ip").agg(
        F.sum("flows").alias("flows"), F.sum("packets").cast("long").alias("packets"),
        F.sum("bytes").cast("long").alias("bytes"), F.sum("syn_like").alias("syn_like"),
    )


# ------------------------------------------------------------------ S3

LATE_METRICS_SECONDS = 3 * 24 * 3600
ROUTER_FIELDS = {
    "cpu": "cpu_load_pct", "ram_used": "ram_used_bytes", "ram_total": "ram_total_bytes",
    "disk_used": "disk_used_bytes", "disk_total": "disk_total_bytes",
}
PATH_FIELDS = {"latency": "rtt_avg_ms", "jitter": "jitter_ms", "loss": "packet_loss_pct"}


def _partial_means(df: DataFrame, keys: list[str], fields: dict[str, str]) -> DataFrame:
    aggs = []
    for out, src in fields.items():
        aggs += [F.sum(src).cast("double").alias(f"{out}_sum"), F.count(src).alias(f"{out}_n")]
    return df.withColumn("bucket", bucket5(F.col("time"))).groupBy("bucket", *keys).agg(*aggs)


def _combined_means(partials: DataFrame, keys: list[str], fields: dict[str, str]) -> DataFrame:
    aggs = [F.sum(f"{out}_sum").alias(f"{out}_sum") for out in fields] + [
        F.sum(f"{out}_n").alias(f"{out}_n") for out in fields
    ]
    summed = partials.groupBy("bucket", *keys).agg(*aggs)
    return summed.select(
        "bucket", *keys,
        *[F.when(F.col(f"{o}_n") > 0, F.col(f"{o}_sum") / F.col(f"{o}_n")).alias(o) for o in fields],
    )


def stream_metric_rollups(spark: SparkSession, pushes_path: str, routers: DataFrame, out_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep router and path 5-minute rollups current; ignore pushes over 3 days late.

    A push is too late when its time is more than three days older than the
    newest time read by earlier batches.  Returns router_rollup.
    """
    seen = BatchTable(spark, f"{out_root}/rollup_pushes_seen")
    clock = Clock(spark, f"{out_root}/rollup_clock")
    router_parts = BatchTable(spark, f"{out_root}/router_rollup_partials")
    path_parts = BatchTable(spark, f"{out_root}/path_rollup_partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_pushes(batch.filter(F.col("endpoint") == "metrics"), seen, batch_id).persist()
        seen.write(fresh.select("push_id"), batch_id)
        parsed = P.parse_metrics_pushes(fresh, routers)
        timely = not_older_than(parsed.filter(F.col("outcome") == "accepted"), clock.before(batch_id),
                                "time", LATE_METRICS_SECONDS).persist()
        router_parts.write(_partial_means(P.router_metrics(timely), ["router_id"], ROUTER_FIELDS), batch_id)
        path_parts.write(
            _partial_means(P.path_metrics(timely), ["router_id", "target_name"], PATH_FIELDS), batch_id
        )
        clock.record(parsed.filter(F.col("time").isNotNull()), "time", batch_id)
        timely.unpersist()
        fresh.unpersist()

    run_available(file_stream(spark, pushes_path, max_files_per_trigger), handle,
                  f"{out_root}/_checkpoints/metric_rollups", "metric_rollups")
    return _combined_means(router_parts.read(), ["router_id"], ROUTER_FIELDS).select(
        "bucket", "router_id", "cpu", "ram_used", "ram_total", "disk_used", "disk_total"
    )


def stream_wifi_rollup(spark: SparkSession, clients_path: str, devices: DataFrame, sites: DataFrame, out_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep client rows and their 5-minute Wi-Fi rollup current under the same lateness rule.

    Returns wifi_rollup; it has no rows before the first client is read.
    """
    clients = BatchTable(spark, f"{out_root}/client_metrics")
    clock = Clock(spark, f"{out_root}/wifi_clock")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = unseen(W.wifi_client_ingest(batch, devices, sites), clients.read(before=batch_id), W.CLIENT_COLUMNS).persist()
        clients.write(not_older_than(rows, clock.before(batch_id), "time", LATE_METRICS_SECONDS), batch_id)
        clock.record(rows, "time", batch_id)
        rows.unpersist()

    run_available(file_stream(spark, clients_path, max_files_per_trigger), handle,
                  f"{out_root}/_checkpoints/wifi_rollup", "wifi_rollup")
    found = clients.read()
    if found is None:
        found = W.wifi_client_ingest(spark.read.parquet(clients_path).limit(0), devices, sites)
    return S.wifi_rollup(found)


# ------------------------------------------------------------------ S4

LOOKBACK_SECONDS = 6 * 3600


def _utc(micros: int) -> _dt.datetime:
    return _dt.datetime.fromtimestamp(0, _dt.timezone.utc) + _dt.timedelta(microseconds=micros)


def watch_silences(spark: SparkSession, pushes_path: str, routers: DataFrame, store: TableStore, checkpoint: str,
                   max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Open and close incidents of silent routers in `store` as soon as event time tells."""
    read = P.read_metrics_pushes(file_stream(spark, pushes_path, max_files_per_trigger))
    accepted = P.attributed_pushes(read, routers).filter(F.col("outcome") == "accepted")

    def handle(found: DataFrame, batch_id: int) -> None:
        # Of a silence that began and ended in one batch, the merge keeps one row; its end counts.
        whole = found.groupBy("router_id", "started_at").agg(F.max("ended_at").alias("ended_at"))
        PS.record_incidents(store, INC.silence_rows(whole, routers))

    return start(router_silences(accepted), handle, checkpoint, "router_silences", every)


def watch_incidents(spark: SparkSession, pushes_path: str, routers: DataFrame, ap_inventory: DataFrame, sites: DataFrame,
                    store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None,
                    every: str | None = None) -> StreamingQuery:
    """After each batch, run a detection pass ending at the newest push time and merge it into `store`.

    The pass looks back six hours from the oldest push of the batch, and on to
    the start of incidents that reach into that time, so that they keep their
    start and get closed.  Only pushes of those dates are read.  Silences come
    from their own query; the pass tells which of them monitoring gaps explain.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.notes().get("pushes_of_batch", -1) < batch_id:
            rows = P.read_metrics_pushes(batch.dropDuplicates(["push_id"])).withColumn("date", utc_date(F.col("time"))).persist()
            past = store.read("metrics_pushes", dates_of(rows))
            new = rows if past is None else rows.join(past.select("push_id"), "push_id", "left_anti")
            times = new.agg(F.unix_micros(F.min("time")), F.unix_micros(F.max("time"))).first()
            newest = max(x for x in (times[1], store.notes().get("newest_push"), 0) if x is not None)
            noted = {"pushes_of_batch": batch_id, "oldest_new_push": times[0], "newest_push": newest}
            store.update(lambda since: {"append": {"metrics_pushes": new}, "notes": noted})
            rows.unpersist()
        noted = store.notes()
        if noted["oldest_new_push"] is None:
            return
        now, lookback = _utc(noted["newest_push"]), _utc(noted["oldest_new_push"] - LOOKBACK_SECONDS * 1_000_000)
        reaching = F.col("ended_at").isNull() | (F.col("ended_at") >= ts_lit(lookback))
        stored = store.read("incidents")
        first = None
        if stored is not None:
            stored = stored.drop("date").filter(reaching & (F.col("started_at") <= ts_lit(now)))
            first = stored.filter("kind <> 'router_unreachable'").agg(F.unix_micros(F.min("started_at"))).first()[0]
        since = lookback if first is None else min(lookback, _utc(first))
        pushes = store.read("metrics_pushes", dates_between(since, now))
        accepted = P.attributed_pushes(pushes, routers).filter(F.col("outcome") == "accepted").persist()
        found = INC.incident_rows(
            None,
            INC.internet_down(P.path_metrics(accepted), routers, None, since, now),
            INC.uplink_down(P.interface_metrics(accepted), P.uplink_metrics(accepted), routers, None, since, now),
            INC.aps_offline(ap_inventory.filter(F.col("time") <= ts_lit(now)), sites, None, since, now),
            INC.dhcp_full(P.dhcp_pool_metrics(accepted), routers, None, since, now),
            INC.conntrack_full(P.router_metrics(accepted), routers, None, since, now),
        ).filter(reaching)
        if stored is not None:
            found = found.unionByName(stored.filter("kind = 'router_unreachable'"))
        PS.record_incidents(store, INC.mark_incident_gaps(found, INC.monitoring_gaps(accepted, since, now), now))
        accepted.unpersist()

    return start(file_stream(spark, pushes_path, max_files_per_trigger), handle, checkpoint, "incident_watch", every)


def stream_incidents(spark: SparkSession, pushes_path: str, routers: DataFrame, ap_inventory: DataFrame,
                     sites: DataFrame, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the incident table under `out_root` up to date with all pushes that have landed, and return it."""
    store = TableStore(spark, f"{out_root}/tables")
    watch_silences(spark, pushes_path, routers, store, f"{out_root}/_checkpoints/silences", max_files_per_trigger).awaitTermination()
    watch_incidents(
        spark, pushes_path, routers, ap_inventory, sites, store, f"{out_root}/_checkpoints/incidents", max_files_per_trigger
    ).awaitTermination()
    return store.read("incidents").drop("date")


# ------------------------------------------------------------------ S5


#: How much later than others a flow may arrive and still count before alerts go out.
FLOWS_LATE = _dt.timedelta(hours=1)


def stream_abuse_alerts(spark: SparkSession, flows_path: str, exporter_map: DataFrame, routers: DataFrame,
                        start, end, out_root: str, max_files_per_trigger: int | None = None,
                        late: _dt.timedelta = FLOWS_LATE, complete: bool = True) -> DataFrame:
    """Scan for abusive clients as flows arrive; alert once per event.

    client_minute partials are combined before any peak is taken.  A batch
    rescans every scan time whose 10-minute window holds a minute the batch
    touched, so late records correct their scans, and the returned events are
    those of all flows read, however they came.

    Alerts wait for the completeness mark: a scan is released to the stored events
    and the outbox once flows `late` after it have been read, as flows still under
    way can raise the median that clients are compared with.  With `complete`, all
    flows up to `end` have landed and the rest is released, too.
    """
    partials = BatchTable(spark, f"{out_root}/abuse_client_minute_partials")
    clock = Clock(spark, f"{out_root}/abuse_clock")
    store = TableStore(spark, f"{out_root}/tables")
    first, last, step = FW.scan_times(start, end)
    window = FW.ABUSE_WINDOW_MINUTES * 60 * 1_000_000

    def release(mark: int) -> None:
        """Hand over the scans up to the mark that haven't been handed over."""
        since = store.notes().get("abuse_mark", first - 1)
        if mark > since:
            at = F.unix_micros(F.col("now"))
            PS.record_abuse(store, store.read("abuse_flags").drop("date").filter((at > since) & (at <= mark)))
            store.update(lambda version: {"notes": {"abuse_mark": mark}})

    def handle(batch: DataFrame, batch_id: int) -> None:
        flows = FS.flow_ingest(batch)
        part = FW.client_minute(flows).persist()
        partials.write(part, batch_id)
        clock.record(flows, "ts", batch_id)
        m = F.unix_micros(F.col("minute"))
        lo = F.greatest(F.lit(first), m + F.pmod(F.lit(first) - m, F.lit(step)))
        hi = F.least(F.lit(last), m + F.lit(window) - F.lit(1))
        touched = part.select(
            F.explode(F.when(lo <= hi, F.sequence(lo, hi, F.lit(step))).otherwise(F.array().cast("array<bigint>")))
            .alias("_scan")
        ).distinct().select(F.timestamp_micros(F.col("_scan")).alias("now"))
        reach = part.agg(F.min(m), F.max(m)).first()
        combined = partials.read(before=batch_id + 1)
        if reach[0] is not None:
            # Scans that the batch touches read no further than a window around its minutes.
            combined = combined.filter(m.between(reach[0] - window, min(reach[1] + window, last)))
        rescanned = FW.abuse_flags(_sum_client_minute(combined), exporter_map, routers, start, end).join(touched, "now", "left_semi")
        rescanned = rescanned.withColumn("date", utc_date(F.col("now")))
        dates = dates_of(touched.select(utc_date(F.col("now")).alias("date")))

        def corrected(since: int) -> dict:
            flags = store.read("abuse_flags", dates, version=since)
            return {"replace": {"abuse_flags": (rescanned if flags is None else flags.join(touched, "now", "left_anti").unionByName(rescanned), dates)}}

        store.update(corrected)
        newest = clock.before(batch_id + 1).agg(F.unix_micros(F.max("newest"))).first()[0]
        if newest is not None:
            release(newest - late // _dt.timedelta(microseconds=1))
        part.unpersist()

    run_available(file_stream(spark, flows_path, max_files_per_trigger), handle,
                  f"{out_root}/_checkpoints/abuse", "abuse_watch")
    flags = store.read("abuse_flags")
    if flags is None:  # nothing has landed
        minutes = FW.client_minute(FS.flow_ingest(spark.read.parquet(flows_path).limit(0)))
        return FW.merge_abuse_events(FW.abuse_flags(minutes, exporter_map, routers, start, end))
    if complete:
        release(last)
    return FW.merge_abuse_events(flags.drop("date"))


# ------------------------------------------------------------------ S6

MAX_LOG_AGE_SECONDS = 168 * 3600


def stream_log_alerts(spark: SparkSession, logs_path: str, start, end, out_root: str,
                      max_files_per_trigger: int | None = None, rules=LG.DEFAULT_RULES) -> DataFrame:
    """Keep the logs table and rule counts current; reject lines over 168 h older than the newest read."""
    logs = BatchTable(spark, f"{out_root}/logs")
    rejected = BatchTable(spark, f"{out_root}/logs_rejected")
    counts = BatchTable(spark, f"{out_root}/log_alert_partials")
    clock = Clock(spark, f"{out_root}/log_clock")
    lo, hi = to_micros(start) + 60_000_000, to_micros(end)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = LD.log_ingest(batch).persist()
        before = clock.before(batch_id)
        timely = not_older_than(parsed, before, "ts", MAX_LOG_AGE_SECONDS)
        logs.write(timely, batch_id)
        rejected.write(older_than(parsed, before, "ts", MAX_LOG_AGE_SECONDS), batch_id)
        partial = None
        for rule in rules:
            hits = LG._rule_hits(timely, rule).filter(F.col("_t").between(lo, hi))
            c = hits.groupBy("rule", "_t", *LG.STREAM_LABELS).agg(F.count(F.lit(1)).alias("count"))
            partial = c if partial is None else partial.unionByName(c)
        counts.write(partial, batch_id)
        clock.record(parsed, "ts", batch_id)
        parsed.unpersist()

    run_available(file_stream(spark, logs_path, max_files_per_trigger), handle,
                  f"{out_root}/_checkpoints/log_alerts", "log_alerts")
    thresholds = spark.createDataFrame([(r.name, r.threshold) for r in rules], "rule string, threshold long")
    found = counts.read()
    if found is None:  # no line ever matched a rule
        hits = LG._rule_hits(LD.log_ingest(spark.read.parquet(logs_path).limit(0)), rules[0])
        found = hits.withColumn("count", F.lit(0).cast("long"))
    summed = found.groupBy("rule", "_t", *LG.STREAM_LABELS).agg(F.sum("count").alias("count"))
    return (
        summed.join(F.broadcast(thresholds), "rule")
        .filter(F.col("count") > F.col("threshold"))
        .select("rule", F.timestamp_micros(F.col("_t")).alias("t"), *LG.STREAM_LABELS, "count")
    )
