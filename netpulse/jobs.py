"""Runnable jobs over one data folder: `job(spark, data_dir) -> DataFrame`.

Each job reads the landed raw tables under `data_dir` (one Parquet file or
folder per table), derives the typed inputs it needs and returns its result.
Reporting parameters (period, `as_of`, thresholds) default to the values in
`Defaults`; pass keyword arguments to run a job for another window.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.plans import configs as CF
from netpulse.plans import fleet as FL
from netpulse.plans import flows as FW
from netpulse.plans import incidents as INC
from netpulse.plans import logs as LG
from netpulse.plans import maintenance as MT
from netpulse.plans import passes as PS
from netpulse.plans import report as RP
from netpulse.plans import series as S
from netpulse.plans import sla as SL
from netpulse.plans import state as ST
from netpulse.functions.timecols import to_datetime, ts_lit, utc_date
from netpulse.sources import flows as FS
from netpulse.sources import forms as FO
from netpulse.sources import landed as LD
from netpulse.sources import pushes as P
from netpulse.sources import rejects as RJ
from netpulse.sources import wifi as W
from netpulse.sources.storage import BatchTable, new_location
from netpulse.sources.store import TableStore
from netpulse.sources.tables import lake
from netpulse.streaming import continuous as ST_


@dataclass(frozen=True)
class Defaults:
    """Default reporting window: the two days the sample landing covers."""

    start: str = "2024-03-04T00:00:00"
    end: str = "2024-03-06T00:00:00"
    as_of: str = "2024-03-06T00:00:00"
    # SLA reports run on calendar months in local time (UTC+7).
    sla_start: str = "2023-11-01T00:00:00"
    sla_end: str = "2024-03-06T00:00:00"
    search: str = "Ar"
    retention_as_of: str = "2024-03-08T12:00:00"


D = Defaults()


DAY = _dt.timedelta(days=1)


def _during(spark: SparkSession, data_dir: str, start, end=None):
    """The lake's tables for the dates of a period."""
    return lake(spark, data_dir).during(to_datetime(start), None if end is None else to_datetime(end))


def _recently(spark: SparkSession, data_dir: str, as_of):
    """The lake's tables for current values, which are at most a day old."""
    return _during(spark, data_dir, to_datetime(as_of) - DAY, as_of)


def _metric(spark, data_dir, name):
    return P.metric_table(lake(spark, data_dir), name)


# ------------------------------------------------------------- ingest


def metrics_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every metrics push: accepted with its router, or the reject reason."""
    return P.metrics_ingest_outcomes(lake(spark, data_dir))


def firmware_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    L = lake(spark, data_dir)
    return P.firmware_ingest(L.router_pushes, L.routers)


def input_rejects(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Store and return all inputs that ingestion refused, with the reason."""
    L, store = lake(spark, data_dir), _tables(spark, tables)
    refused = RJ.input_rejects(P.metrics_ingest_outcomes(L), L.router_pushes, L.routers, L.config_uploads, L.form_posts)
    store.change(replace={"input_rejects": (refused.withColumn("date", utc_date(F.col("received_at"))), None)})
    return store.read("input_rejects").drop("date")


def wifi_client_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.client_rows(lake(spark, data_dir))


def wifi_device_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.device_rows(lake(spark, data_dir))


# ------------------------------------------------------------- rollups and series


def path_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.path_rollup(_metric(spark, data_dir, "path_metrics"))


def router_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.router_rollup(_metric(spark, data_dir, "router_metrics"))


def wifi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.wifi_rollup(W.client_rows(lake(spark, data_dir)))


def traffic_series(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = _during(spark, data_dir, start, end)
    return S.traffic_series(P.metric_table(L, "uplink_metrics"), L.routers, start, end)


def uplink_series(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = _during(spark, data_dir, start, end)
    return S.uplink_series(P.metric_table(L, "uplink_metrics"), L.routers, start, end)


def path_series(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    return S.path_series(S.path_rollup(P.metric_table(_during(spark, data_dir, start, end), "path_metrics")), start, end)


def resource_series(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = _during(spark, data_dir, start, end)
    return S.resource_series(S.router_rollup(P.metric_table(L, "router_metrics")), L.routers, start, end)


def client_count_series(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = _during(spark, data_dir, start, end)
    return S.client_count_series(W.client_rows(L), L.sites, start, end)


def wifi_quality_series(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = _during(spark, data_dir, start, end)
    return S.wifi_quality_series(S.wifi_rollup(W.client_rows(L)), L.sites, start, end)


def conntrack_series(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = _during(spark, data_dir, start, end)
    return S.conntrack_series(P.metric_table(L, "router_metrics"), L.routers, start, end)


def core_load_series(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = _during(spark, data_dir, start, end)
    return S.core_load_series(P.metric_table(L, "cpu_core_metrics"), L.routers, start, end)


def series_pivot(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = lake(spark, data_dir)
    return S.series_pivot(
        uplink_series(spark, data_dir, start, end), core_load_series(spark, data_dir, start, end), L.routers
    )


# ------------------------------------------------------------- current state and fleet



def _accepted(spark, data_dir):
    return P.accepted_pushes(lake(spark, data_dir))


def _firmware(spark, data_dir):
    L = lake(spark, data_dir)
    return L.derived("router_firmware", lambda: P.firmware_ingest(L.router_pushes, L.routers))


def router_online(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = lake(spark, data_dir)
    return ST.router_online(_accepted(spark, data_dir), L.routers, as_of)


def equipment_inventory(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = lake(spark, data_dir)
    return ST.equipment_inventory(
        P.metric_table(L, "router_metrics"), _firmware(spark, data_dir), L.routers, L.sites, as_of
    )


def period_kpis(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = _during(spark, data_dir, start, end)
    return ST.period_kpis(
        P.metric_table(L, "path_metrics"), W.client_rows(L), L.customers, L.routers, L.sites, start, end
    )


def current_kpis(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = _recently(spark, data_dir, as_of)
    return ST.current_kpis(W.client_rows(L), W.device_rows(L), L.customers, L.sites, as_of)


def ap_status(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = _recently(spark, data_dir, as_of)
    return ST.ap_status(W.device_rows(L), L.sites, as_of)


def ap_load(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = _recently(spark, data_dir, as_of)
    return ST.ap_load(W.device_rows(L), L.sites, as_of)


def band_share(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = _recently(spark, data_dir, as_of)
    return ST.band_share(W.client_rows(L), L.sites, as_of)


def ap_model_counts(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = _recently(spark, data_dir, as_of)
    return ST.ap_model_counts(W.device_rows(L), L.sites, as_of)


def known_uplinks(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = _recently(spark, data_dir, as_of)
    since = to_datetime(as_of) - _dt.timedelta(hours=24)
    return ST.known_uplinks(P.metric_table(L, "uplink_metrics"), L.routers, since, as_of)


def interface_problems(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = _recently(spark, data_dir, as_of)
    return ST.interface_problems(
        P.metric_table(L, "interface_metrics"), known_uplinks(spark, data_dir, as_of), L.routers, as_of
    )


def hardware_health(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = _recently(spark, data_dir, as_of)
    return ST.hardware_health(P.metric_table(L, "health_metrics"), L.routers, as_of)


def dhcp_status(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = _recently(spark, data_dir, as_of)
    return ST.dhcp_status(P.metric_table(L, "dhcp_pool_metrics"), L.routers, as_of)


def fleet_summary(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = lake(spark, data_dir)
    return FL.fleet_summary(_accepted(spark, data_dir), L.routers, L.sites, as_of)


def router_directory(spark: SparkSession, data_dir: str, as_of=D.as_of, search: str = D.search) -> DataFrame:
    L = lake(spark, data_dir)
    return FL.router_directory(_accepted(spark, data_dir), L.routers, L.customers, as_of, search)


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    L = lake(spark, data_dir)
    return FL.customer_directory(L.customers, L.routers, L.sites)


def site_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    L = lake(spark, data_dir)
    return FL.site_directory(L.sites, L.customers)


def fleet_audit(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    L = lake(spark, data_dir)
    return FL.fleet_audit(_accepted(spark, data_dir), L.routers, as_of)


# ------------------------------------------------------------- incidents



def monitoring_gaps(spark: SparkSession, data_dir: str, since=D.start, now=D.end) -> DataFrame:
    L = _during(spark, data_dir, since)
    return L.derived(
        f"monitoring_gaps:{since}:{now}", lambda: INC.monitoring_gaps(P.accepted_pushes(L), since, now)
    )


def router_unreachable(spark: SparkSession, data_dir: str, since=D.start, now=D.end) -> DataFrame:
    L = _during(spark, data_dir, since)
    gaps = monitoring_gaps(spark, data_dir, since, now)
    return INC.router_unreachable(P.accepted_pushes(L), L.routers, gaps, since, now)


def internet_down(spark: SparkSession, data_dir: str, since=D.start, now=D.end) -> DataFrame:
    L = _during(spark, data_dir, since)
    gaps = monitoring_gaps(spark, data_dir, since, now)
    return INC.internet_down(P.metric_table(L, "path_metrics"), L.routers, gaps, since, now)


def uplink_down(spark: SparkSession, data_dir: str, since=D.start, now=D.end) -> DataFrame:
    L = _during(spark, data_dir, since)
    gaps = monitoring_gaps(spark, data_dir, since, now)
    return INC.uplink_down(
        P.metric_table(L, "interface_metrics"), P.metric_table(L, "uplink_metrics"), L.routers, gaps, since, now
    )


def aps_offline(spark: SparkSession, data_dir: str, since=D.start, now=D.end) -> DataFrame:
    L = _during(spark, data_dir, since)
    gaps = monitoring_gaps(spark, data_dir, since, now)
    return INC.aps_offline(W.device_rows(L), L.sites, gaps, since, now)


def dhcp_full(spark: SparkSession, data_dir: str, since=D.start, now=D.end) -> DataFrame:
    L = _during(spark, data_dir, since)
    gaps = monitoring_gaps(spark, data_dir, since, now)
    return INC.dhcp_full(P.metric_table(L, "dhcp_pool_metrics"), L.routers, gaps, since, now)


def conntrack_full(spark: SparkSession, data_dir: str, since=D.start, now=D.end) -> DataFrame:
    L = _during(spark, data_dir, since)
    gaps = monitoring_gaps(spark, data_dir, since, now)
    return INC.conntrack_full(P.metric_table(L, "router_metrics"), L.routers, gaps, since, now)


def _found_incidents(spark: SparkSession, data_dir: str, since, now) -> DataFrame:
    """What one detection pass finds.

    The six detectors run without gap attribution and the monitoring-gap
    flag is set once on their union.
    """
    L = _during(spark, data_dir, since)

    def build():
        accepted = P.accepted_pushes(L)
        found = INC.incident_rows(
            INC.router_unreachable(accepted, L.routers, None, since, now),
            INC.internet_down(P.metric_table(L, "path_metrics"), L.routers, None, since, now),
            INC.uplink_down(
                P.metric_table(L, "interface_metrics"), P.metric_table(L, "uplink_metrics"), L.routers, None, since, now
            ),
            INC.aps_offline(W.device_rows(L), L.sites, None, since, now),
            INC.dhcp_full(P.metric_table(L, "dhcp_pool_metrics"), L.routers, None, since, now),
            INC.conntrack_full(P.metric_table(L, "router_metrics"), L.routers, None, since, now),
        )
        marked = INC.mark_incident_gaps(found, monitoring_gaps(spark, data_dir, since, now), now)
        return INC.merge_incidents(None, marked)

    return L.derived(f"incidents:{since}:{now}", build)


def _tables(spark: SparkSession, folder: str | None) -> TableStore:
    """Lasting tables of a folder; without one, new tables that only this run knows."""
    return TableStore(spark, folder or new_location(spark, "tables"))


def incident_watch(spark: SparkSession, data_dir: str, since=D.start, now=D.end, tables: str | None = None) -> DataFrame:
    """All incidents of the table in `tables` after one detection pass was merged into it."""
    store = _tables(spark, tables)
    PS.record_incidents(store, _found_incidents(spark, data_dir, since, now))
    return store.read("incidents").drop("date")


def incident_pass_counts(spark: SparkSession, data_dir: str, since=D.start, now=D.end, tables: str | None = None) -> DataFrame:
    """One row about a detection pass: incidents seen, new, open in the whole table, and blamed on monitoring."""
    counts = PS.record_incidents(_tables(spark, tables), _found_incidents(spark, data_dir, since, now))
    return spark.createDataFrame([tuple(counts[x] for x in ("seen", "new", "open", "monitoring_gap"))], "seen long, new long, open long, monitoring_gap long")


def availability(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = lake(spark, data_dir)
    return INC.availability(_found_incidents(spark, data_dir, start, end), L.customers, start, end)


# ------------------------------------------------------------- flows


def _flows(spark, data_dir):
    return FS.flows_raw(lake(spark, data_dir))


def _provider_ranges(spark, data_dir):
    """Labelled address ranges, counted so that Spark knows their size before it joins flows with them."""
    L = lake(spark, data_dir)

    def build():
        ranges = FW.provider_ranges(FW.cdn_ranges(L.ip_ranges), FW.asn_ranges(L.ip_ranges)).persist()
        ranges.count()
        return ranges

    return L.derived("provider_ranges", build, persist=False)


def flow_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flows(spark, data_dir)


def flow_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FS.flow_ingest_counts(lake(spark, data_dir).flow_records)


def cdn_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return FW.cdn_ranges(lake(spark, data_dir).ip_ranges)


def exporter_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    L = lake(spark, data_dir)
    return L.derived("exporter_map", lambda: FW.exporter_sync(L.exporter_blocks, L.routers, L.customers))


def exporter_sync_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    return FW.exporter_sync_skipped(lake(spark, data_dir).exporter_blocks)


def unattributed_exporters(spark: SparkSession, data_dir: str, as_of=D.as_of) -> DataFrame:
    return FW.unattributed_exporters(_flows(spark, data_dir), exporter_sync(spark, data_dir), as_of)


def provider_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    L = lake(spark, data_dir)
    return L.derived(
        "provider_hourly",
        lambda: FW.provider_hourly(_flows(spark, data_dir), _provider_ranges(spark, data_dir)),
    )


def user_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    L = lake(spark, data_dir)
    return L.derived("user_hourly", lambda: FW.user_hourly(_flows(spark, data_dir)))


def traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    L = lake(spark, data_dir)
    return L.derived("traffic_hourly", lambda: FW.traffic_hourly(_flows(spark, data_dir)))


def client_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    L = lake(spark, data_dir)
    return L.derived("client_minute", lambda: FW.client_minute(_flows(spark, data_dir)))


def top_providers(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    return FW.top_providers(provider_hourly(spark, data_dir), exporter_sync(spark, data_dir), start, end)


def top_users(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    return FW.top_users(user_hourly(spark, data_dir), exporter_sync(spark, data_dir), start, end)


def flow_traffic_series(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    return FW.flow_traffic_series(traffic_hourly(spark, data_dir), exporter_sync(spark, data_dir), start, end)


def top_connection_rates(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    return FW.top_connection_rates(client_minute(spark, data_dir), exporter_sync(spark, data_dir), start, end)


def abuse_scan(spark: SparkSession, data_dir: str, now=D.end) -> DataFrame:
    L = lake(spark, data_dir)
    return FW.abuse_scan(client_minute(spark, data_dir), exporter_sync(spark, data_dir), L.routers, now)


def _abuse_flags(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    """Flags of the scans every 5 minutes over [start, end]."""
    L = lake(spark, data_dir)
    return L.derived(
        f"abuse_flags:{start}:{end}",
        lambda: FW.abuse_flags(client_minute(spark, data_dir), exporter_sync(spark, data_dir), L.routers, start, end),
    )


def _abuse_events(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    return FW.merge_abuse_events(_abuse_flags(spark, data_dir, start, end))


def abuse_watch(spark: SparkSession, data_dir: str, start=D.start, end=D.end, tables: str | None = None, send=None) -> DataFrame:
    """All abuse events of the tables in `tables` after the scans over [start, end] were merged into them.

    Every new event puts one alert into the outbox.  `send` takes the waiting alerts and
    returns those that went out (alert_id, incident_hour); by default, all are handed
    over as they stand in the outbox.
    """
    store = _tables(spark, tables)
    PS.record_abuse(store, _abuse_flags(spark, data_dir, start, end))
    waiting = PS.waiting_alerts(store)
    PS.confirm_alerts(store, send(waiting) if send else waiting)
    return store.read("abuse_events").drop("date")


def abuse_events(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = lake(spark, data_dir)
    return FW.abuse_events(_abuse_events(spark, data_dir, start, end), L.routers, start, end)


def flow_backfill(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Rebuild the four flow rollups in `tables` for the hours that raw flows cover in full.

    Returns the rebuilt rows of provider_hourly, with the current labels.
    """
    store = _tables(spark, tables)
    rebuilt = {
        "provider_hourly": (provider_hourly(spark, data_dir), "hour"),
        "user_hourly": (user_hourly(spark, data_dir), "hour"),
        "traffic_hourly": (traffic_hourly(spark, data_dir), "hour"),
        "client_minute": (client_minute(spark, data_dir), "minute"),
    }
    covered = PS.backfill_flows(store, _flows(spark, data_dir), rebuilt)
    if covered is None:
        return rebuilt["provider_hourly"][0].limit(0)
    return store.read("provider_hourly").filter((F.col("hour") >= ts_lit(covered[0])) & (F.col("hour") < ts_lit(covered[1]))).drop("date")


def incident_timeline(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    L = lake(spark, data_dir)
    return INC.incident_timeline(
        _found_incidents(spark, data_dir, start, end), _abuse_events(spark, data_dir, start, end), L.routers, start, end
    )


# ------------------------------------------------------------- SLA and tickets


def _sla_rows(spark, data_dir):
    L = lake(spark, data_dir)
    return L.derived("customer_sla_services", lambda: FO.sla_import(L.form_posts))


def _tickets(spark, data_dir):
    L = lake(spark, data_dir)
    return L.derived("customer_tickets", lambda: FO.ticket_import(L.form_posts))


def sla_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sla_rows(spark, data_dir)


def ticket_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tickets(spark, data_dir)


def sla_monthly(spark: SparkSession, data_dir: str, start=D.sla_start, end=D.sla_end) -> DataFrame:
    return SL.sla_monthly(_sla_rows(spark, data_dir), start, end)


def ticket_log(spark: SparkSession, data_dir: str, start=D.sla_start, end=D.sla_end) -> DataFrame:
    return SL.ticket_log(_tickets(spark, data_dir), sla_monthly(spark, data_dir, start, end), start, end)


def sla_period(spark: SparkSession, data_dir: str, start=D.sla_start, end=D.sla_end) -> DataFrame:
    return SL.sla_period(_sla_rows(spark, data_dir), _tickets(spark, data_dir), start, end)


def sla_ytd(spark: SparkSession, data_dir: str, start=D.sla_start, end=D.sla_end) -> DataFrame:
    return SL.sla_ytd(_sla_rows(spark, data_dir), _tickets(spark, data_dir), start, end)


# ------------------------------------------------------------- configuration and logs


def config_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.snapshots(lake(spark, data_dir))


def config_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return CF.config_normalize(LD.snapshots(lake(spark, data_dir)))


def config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return CF.config_history(LD.snapshots(lake(spark, data_dir)))


def config_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return CF.config_diff(LD.snapshots(lake(spark, data_dir)))


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.logs(lake(spark, data_dir))


def log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Router login failures: job mikrotik_syslog, host cpe-*, text 'login failure'."""
    L = lake(spark, data_dir)
    return LG.log_search(
        LD.logs(L), L.routers,
        equals={"job": "mikrotik_syslog"}, matches={"host": "cpe-.*"}, contains=["login failure"],
    )


def log_alerts(spark: SparkSession, data_dir: str, start=D.start, end=D.end) -> DataFrame:
    # The longest rule looks back for less than a day.
    return LG.log_alerts(LD.logs(_during(spark, data_dir, to_datetime(start) - DAY, end)), start, end)


# ------------------------------------------------------------- reports


def data_coverage(spark: SparkSession, data_dir: str, as_of=D.as_of, start=D.start, end=D.end) -> DataFrame:
    L = _during(spark, data_dir, min(to_datetime(start), to_datetime(as_of) - DAY))
    return RP.data_coverage(
        L.customers, L.routers, L.sites,
        P.metric_table(L, "uplink_metrics"), P.metric_table(L, "cpu_core_metrics"),
        P.metric_table(L, "dhcp_pool_metrics"), P.metric_table(L, "router_metrics"),
        P.metric_table(L, "interface_metrics"), P.metric_table(L, "health_metrics"),
        P.metric_table(L, "path_metrics"),
        _sla_rows(spark, data_dir), _tickets(spark, data_dir), exporter_sync(spark, data_dir),
        _abuse_events(spark, data_dir, start, end), as_of, start, end,
    )


def report_run(spark: SparkSession, data_dir: str, start=D.start, end=D.end, out_dir: str | None = None) -> DataFrame:
    """Write every customer's report datasets for [start, end) and return each report's status and headline.

    Datasets go to `out_dir`, or to a new folder that only this run knows.
    """
    L = lake(spark, data_dir)
    s, e = to_datetime(start), to_datetime(end)
    written = _written_reports(spark, data_dir, out_dir or new_location(spark, "reports"), start, end)
    return RP.report_run(
        L.customers,
        SL.sla_period(_sla_rows(spark, data_dir), _tickets(spark, data_dir), s, e),
        current_kpis(spark, data_dir, end),
        period_kpis(spark, data_dir, start, end),
        sorted({customer for failed in written.values() for customer in failed}),
    )


def write_report_datasets(spark: SparkSession, data_dir: str, out_dir: str, start=D.start, end=D.end) -> DataFrame:
    """Write each report dataset for all customers with a report address; one row per dataset with its rows and failed customers."""
    written = _written_reports(spark, data_dir, out_dir, start, end)
    tables = {name: BatchTable(spark, f"{out_dir.rstrip('/')}/{name}").read() for name in written}
    counts = [(name, 0 if tables[name] is None else tables[name].count(), failed) for name, failed in written.items()]
    return spark.createDataFrame(counts, "dataset string, rows long, failed array<long>")


def _written_reports(spark: SparkSession, data_dir: str, out_dir: str, start, end) -> dict[str, list[int]]:
    """Write the report datasets, some at a time, partitioned by customer_id; the failed customers of each."""
    s, e = to_datetime(start), to_datetime(end)
    L = lake(spark, data_dir)
    addressed = L.customers.filter(F.col("report_email") != "").select("customer_id")
    built = {
        "traffic_series": traffic_series(spark, data_dir, start, end),
        "path_series": path_series(spark, data_dir, start, end).join(L.routers.select("router_id", "customer_id"), "router_id"),
        "resource_series": resource_series(spark, data_dir, start, end),
        "client_count_series": client_count_series(spark, data_dir, start, end),
        "wifi_quality_series": wifi_quality_series(spark, data_dir, start, end),
        "period_kpis": period_kpis(spark, data_dir, start, end),
        "current_kpis": current_kpis(spark, data_dir, end),
        "ap_status": ap_status(spark, data_dir, end),
        "top_providers": top_providers(spark, data_dir, start, end),
        "top_users": top_users(spark, data_dir, start, end),
        "sla_monthly": SL.sla_monthly(_sla_rows(spark, data_dir), s, e),
        "ticket_log": ticket_log(spark, data_dir, s, e),
        "sla_period": SL.sla_period(_sla_rows(spark, data_dir), _tickets(spark, data_dir), s, e),
        "sla_ytd": SL.sla_ytd(_sla_rows(spark, data_dir), _tickets(spark, data_dir), s, e),
    }

    def write(name: str) -> list[int]:
        rows = built[name].join(addressed, "customer_id", "left_semi")
        return RP.write_reports(rows, addressed, BatchTable(spark, f"{out_dir.rstrip('/')}/{name}"))

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(built, pool.map(write, built), strict=True))


# ------------------------------------------------------------- maintenance


def table_write(spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
    """Write the seven metric tables and flows_raw as date-partitioned tables.

    Tables go to a fresh folder under the shared work folder; the result lists
    (table, date, rows) as read back from what was written.
    """
    L = lake(spark, data_dir)
    root = new_location(spark, "tables")
    facts = {name: (P.metric_table(L, name), "router_id", "time") for name in P.FANOUT}
    facts["flows_raw"] = (_flows(spark, data_dir), "exporter_ip", "ts")
    out = None
    for name, (df, entity, time_col) in facts.items():
        table = BatchTable(spark, f"{root}/{name}")
        MT.write_fact_table(df, table, entity, time_col, batch_id)
        counts = MT.partition_counts(table, name)
        out = counts if out is None else out.unionByName(counts)
    return out


def retention(spark: SparkSession, data_dir: str, as_of=D.retention_as_of, tables: str | None = None) -> DataFrame:
    """Remove rows past their age from the tables in `tables`; rows kept and dropped for each.

    Without a folder, all tables are first written to a new one from what has landed.
    """
    store = _tables(spark, tables)
    if tables is None:
        L = lake(spark, data_dir)
        landed = {name: P.metric_table(L, name) for name in P.FANOUT} | {
            "client_metrics": W.client_rows(L),
            "ap_inventory": W.device_rows(L),
            "router_config_snapshots": LD.snapshots(L),
            "router_firmware": _firmware(spark, data_dir),
            "flows_raw": _flows(spark, data_dir),
            "client_minute": client_minute(spark, data_dir),
            "logs": LD.logs(L),
            "path_metrics_5m": path_rollup(spark, data_dir),
            "router_metrics_5m": router_rollup(spark, data_dir),
            "wifi_quality_5m": wifi_rollup(spark, data_dir),
            "provider_hourly": provider_hourly(spark, data_dir),
            "user_hourly": user_hourly(spark, data_dir),
            "traffic_hourly": traffic_hourly(spark, data_dir),
        }
        store.change(append={rule.table: landed[rule.table].withColumn("date", utc_date(F.col(rule.time_col))) for rule in MT.RETENTION})
    return PS.expire(store, as_of)


def rollup_refresh(spark: SparkSession, data_dir: str, as_of=D.as_of, tables: str | None = None) -> DataFrame:
    """Refresh the three rollups in `tables` and return the rows of the refresh window, in one tagged shape."""
    store = _tables(spark, tables)
    rollups = {"path": ("path_metrics_5m", path_rollup), "router": ("router_metrics_5m", router_rollup), "wifi": ("wifi_quality_5m", wifi_rollup)}
    PS.refresh_rollups(store, {table: job(spark, data_dir) for table, job in rollups.values()}, as_of)
    parts = [MT.tagged(MT.in_refresh_window(store.read(table).drop("date"), as_of), name) for name, (table, _) in rollups.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------- continuous jobs
#
# Each runs the Structured Streaming query over the landed table folder until
# everything available is processed, writing under a fresh folder of the
# shared work folder, and returns the current result.


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _data_end(spark: SparkSession, path: str, micros: str) -> _dt.datetime:
    """End of the hour of the newest row, up to which alerts are evaluated."""
    newest = spark.read.parquet(path).agg(F.max(F.expr(micros))).first()[0] or 0
    return _dt.datetime.fromtimestamp(-(-newest // 3_600_000_000) * 3600, _dt.timezone.utc)


def stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    L = lake(spark, data_dir)
    root = new_location(spark, "stream-ingest")
    result = ST_.stream_ingest(spark, _path(data_dir, "router_pushes"), L.routers, root, max_files_per_trigger)
    ST_.stream_side_ingest(
        spark, _path(data_dir, "flow_records"), _path(data_dir, "log_lines"), _path(data_dir, "config_uploads"),
        L.routers, root, max_files_per_trigger,
    )
    return result


def stream_flow_rollups(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    L = lake(spark, data_dir)
    root = new_location(spark, "stream-flow-rollups")
    return ST_.stream_flow_rollups(spark, _path(data_dir, "flow_records"), L.ip_ranges, root, max_files_per_trigger)


def stream_metric_rollups(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    L = lake(spark, data_dir)
    root = new_location(spark, "stream-metric-rollups")
    ST_.stream_wifi_rollup(spark, _path(data_dir, "wifi_clients"), L.wifi_devices, L.sites, root, max_files_per_trigger)
    return ST_.stream_metric_rollups(spark, _path(data_dir, "router_pushes"), L.routers, root, max_files_per_trigger)


def stream_incidents(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    L = lake(spark, data_dir)
    root = new_location(spark, "stream-incidents")
    return ST_.stream_incidents(
        spark, _path(data_dir, "router_pushes"), L.routers, W.device_rows(L), L.sites, root, max_files_per_trigger
    )


def stream_abuse_alerts(spark: SparkSession, data_dir: str, start=D.start, end=None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    L = lake(spark, data_dir)
    root = new_location(spark, "stream-abuse")
    end = end or _data_end(spark, _path(data_dir, "flow_records"), "time_received_ns div 1000")
    return ST_.stream_abuse_alerts(
        spark, _path(data_dir, "flow_records"), exporter_sync(spark, data_dir), L.routers, start, end, root,
        max_files_per_trigger,
    )


def stream_log_alerts(spark: SparkSession, data_dir: str, start=D.start, end=None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    root = new_location(spark, "stream-log-alerts")
    end = end or _data_end(spark, _path(data_dir, "log_lines"), "unix_micros(received_at)")
    return ST_.stream_log_alerts(spark, _path(data_dir, "log_lines"), start, end, root, max_files_per_trigger)
