"""Recurring jobs that keep lasting tables up to date.

Each reads what a `TableStore` holds of the dates that it touches, merges new rows
into it and stores all of its tables in one change.  A job that is broken off
changes nothing, one that is repeated changes nothing further, and the next session
goes on from where the last one ended.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.timecols import to_datetime, ts_lit, utc_date
from netpulse.plans import flows as FW
from netpulse.plans import incidents as INC
from netpulse.plans import maintenance as MT
from netpulse.sources.store import TableStore, dates_between, dates_of

MICROSECOND = _dt.timedelta(microseconds=1)

# ------------------------------------------------------------------ incidents


def record_incidents(store: TableStore, found: DataFrame) -> dict[str, int]:
    """Merge a detection pass into the stored incidents.

    Returns and notes how many incidents the pass has seen, how many of them are new
    or blamed on monitoring, and how many of all stored ones are open.
    """
    found = INC.merge_incidents(None, found).withColumn("date", utc_date(F.col("started_at"))).persist()
    dates = dates_of(found)
    counts = {}

    def merged(since: int) -> dict:
        everything = store.read("incidents", version=since)
        stored = None if everything is None else everything.filter(F.col("date").isin(dates))
        rows = INC.merge_incidents(stored, found).withColumn("date", utc_date(F.col("started_at")))
        seen = found.agg(F.count("*"), F.count_if("monitoring_gap"), F.count_if(F.col("ended_at").isNull())).first()
        before = 0 if stored is None else stored.count()
        still_open = rows.filter(F.col("ended_at").isNull()).count()
        if everything is not None:
            still_open += everything.filter(~F.col("date").isin(dates) & F.col("ended_at").isNull()).count()
        counts.update(seen=seen[0], new=rows.count() - before, open=still_open, monitoring_gap=seen[1])
        return {"replace": {"incidents": (rows, dates)}, "notes": {"incidents": counts}}

    store.update(merged)
    found.unpersist()
    return counts


# ------------------------------------------------------------------ abuse events and their alerts


def record_abuse(store: TableStore, flags: DataFrame) -> dict[str, int]:
    """Merge flags of abuse scans into the stored events and put an alert for each new event into the outbox.

    An event has one alert, whose id follows from the event, however often its scans
    are repeated.  It counts as notified once `confirm_alerts` has been told.
    """
    events = FW.merge_abuse_events(flags).withColumn("notified", F.lit(False)).persist()
    dates = dates_of(events.select(utc_date(F.col("incident_hour")).alias("date")))
    counts = {}

    def merged(since: int) -> dict:
        stored = store.read("abuse_events", dates, version=since)
        new = events if stored is None else events.join(stored.select(*FW.EVENT_KEY), FW.EVENT_KEY, "left_anti")
        rows = events if stored is None else FW.upsert_abuse_events(stored.drop("date"), events)
        alerts = new.select(
            F.sha2(F.concat_ws("|", F.col("router_id"), F.col("internal_ip"), F.unix_micros("incident_hour")), 256).alias("alert_id"),
            *FW.EVENT_KEY, "customer_id", "first_seen", "peak_conn_rate", "peak_pps", "syn_ratio", "sampling_factor",
            F.lit(False).alias("sent"),
            utc_date(F.col("incident_hour")).alias("date"),
        )
        counts.update(seen=events.count(), new=new.count())
        return {
            "replace": {"abuse_events": (rows.withColumn("date", utc_date(F.col("incident_hour"))), dates)},
            "append": {"abuse_alerts": alerts},
            "notes": {"abuse": counts},
        }

    store.update(merged)
    events.unpersist()
    return counts


def waiting_alerts(store: TableStore) -> DataFrame:
    """Alerts of the outbox that haven't been sent."""
    return store.read("abuse_alerts").filter(~F.col("sent")).drop("date", "sent")


def confirm_alerts(store: TableStore, sent: DataFrame) -> None:
    """Mark alerts (alert_id, incident_hour) as sent and their events as notified; others stay in the outbox."""
    sent = sent.select("alert_id", utc_date(F.col("incident_hour")).alias("date")).distinct().persist()
    dates = dates_of(sent)

    def marked(since: int) -> dict:
        alerts, events = (store.read(name, dates, version=since) for name in ("abuse_alerts", "abuse_events"))
        done = sent.select("alert_id", F.lit(True).alias("_done"))
        alerts = alerts.join(done, "alert_id", "left").withColumn("sent", F.col("sent") | F.coalesce("_done", F.lit(False))).select(alerts.columns)
        told = alerts.filter("sent").select(*FW.EVENT_KEY, F.lit(True).alias("_told")).distinct()
        events = events.join(told, FW.EVENT_KEY, "left").withColumn("notified", F.col("notified") | F.coalesce("_told", F.lit(False))).select(events.columns)
        return {"replace": {"abuse_alerts": (alerts, dates), "abuse_events": (events, dates)}}

    if dates:
        store.update(marked)
    sent.unpersist()


# ------------------------------------------------------------------ rollups


def _outside(stored: DataFrame | None, time_col: str, start, end) -> DataFrame | None:
    if stored is None:
        return None
    return stored.filter((F.col(time_col) < ts_lit(start)) | (F.col(time_col) >= ts_lit(end)))


def replace_period(store: TableStore, rollups: dict[str, tuple[DataFrame, str]], start, end) -> None:
    """Replace the rows of a period in several rollups (rows, time column) at once; all other rows stay.

    Only files of the period's dates are written.
    """
    dates = dates_between(to_datetime(start), to_datetime(end))

    def replaced(since: int) -> dict:
        new = {}
        for name, (rows, time_col) in rollups.items():
            fresh = rows.filter((F.col(time_col) >= ts_lit(start)) & (F.col(time_col) < ts_lit(end))).withColumn("date", utc_date(F.col(time_col)))
            kept = _outside(store.read(name, dates, version=since), time_col, start, end)
            new[name] = (fresh if kept is None else kept.unionByName(fresh), dates)
        return {"replace": new}

    store.update(replaced)


def refresh_rollups(store: TableStore, rollups: dict[str, DataFrame], as_of) -> None:
    """Recompute the five-minute rollups inside the refresh window and store them together."""
    replace_period(store, {name: (rows, "bucket") for name, rows in rollups.items()}, *MT.refresh_window(as_of))


def current_rollup(store: TableStore, name: str, tail: Callable[[object], DataFrame], as_of) -> DataFrame:
    """A rollup as a reader sees it: stored buckets up to the window's end, later ones from `tail(end)`, made of raw rows."""
    _, end = MT.refresh_window(as_of)
    late = tail(end).filter(F.col("bucket") >= ts_lit(end))
    stored = store.read(name)
    return late if stored is None else stored.filter(F.col("bucket") < ts_lit(end)).drop("date").unionByName(late)


def backfill_flows(store: TableStore, flows: DataFrame, rollups: dict[str, tuple[DataFrame, str]]) -> tuple | None:
    """Replace the flow rollups for the hours that raw flows cover in full; returns that period, None without one."""
    first, last = FW.covered_hours(flows).select(F.unix_micros("first_hour"), F.unix_micros(F.col("last_hour") + F.expr("INTERVAL 1 HOUR"))).first()
    if first is None or first >= last:
        return None
    start, end = (to_datetime("1970-01-01") + x * MICROSECOND for x in (first, last))
    replace_period(store, rollups, start, end)
    return start, end


# ------------------------------------------------------------------ retention


def expire(store: TableStore, as_of, rules: Iterable[MT.Retention] = MT.RETENTION) -> DataFrame:
    """Remove rows past their table's age: whole dates are dropped and only the date of the limit is rewritten.

    Returns table, cutoff, and the numbers of kept and dropped rows.
    """
    spark, before = store.spark, store.version()
    rules = [rule for rule in rules if store.read(rule.table, [], version=before) is not None]
    report = MT.retention_report({rule.table: store.read(rule.table, version=before) for rule in rules}, as_of, rules).collect()
    replace, drop = {}, {}
    for rule in rules:
        limit = MT.cutoff(rule, as_of)
        if limit is None:
            continue
        drop[rule.table] = [x for x in store.dates(rule.table) if x < limit.date().isoformat()]
        at_limit = store.read(rule.table, [limit.date()], version=before)
        if limit.date().isoformat() in store.dates(rule.table) and at_limit.filter(F.col(rule.time_col) < ts_lit(limit)).limit(1).count():
            replace[rule.table] = (MT.retained(at_limit, rule, as_of), [limit.date()])
    if replace or any(drop.values()):
        store.change(replace=replace, drop=drop, since=before)
    return spark.createDataFrame([tuple(row) for row in report], "table string, cutoff timestamp, kept long, dropped long")
