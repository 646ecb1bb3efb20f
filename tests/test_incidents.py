import datetime as dt

from pyspark.sql import functions as F

from netpulse.plans import incidents as INC

T0 = dt.datetime(2024, 3, 4)


def t(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def pushes(spark, rows):
    return spark.createDataFrame(rows, "router_id long, time timestamp, push_id long")


def routers(spark, ids):
    # Router names are made up for the tests.
    return spark.createDataFrame([(i, 1, f"edge-{i}") for i in ids], "router_id long, customer_id long, identity_name string")


def test_monitoring_gap_upper_median(spark):
    # Routers per bucket 10, 10, 6, 5: only the last bucket is a gap.
    rows, pid = [], 0
    for b, n in enumerate([10, 10, 6, 5]):
        for r in range(n):
            pid += 1
            rows.append((r, t(5 * b), pid))
    gaps = INC.monitoring_gaps(pushes(spark, rows), T0, t(60)).collect()
    assert [(g["bucket"], g["routers"], g["median"]) for g in gaps] == [(t(15), 5, 10)]


def test_fewer_than_four_buckets_give_no_gaps(spark):
    rows = [(1, t(0), 1), (2, t(0), 2), (1, t(5), 3)]
    assert INC.monitoring_gaps(pushes(spark, rows), T0, t(60)).count() == 0


def test_unreachable_strictly_over_780_seconds(spark):
    rows = [(1, t(0), 1), (1, t(13), 2), (1, t(26, 1), 3), (2, t(0), 4)]
    gaps = spark.createDataFrame([], "bucket timestamp")
    out = INC.router_unreachable(pushes(spark, rows), routers(spark, [1, 2]), gaps, T0, t(30)).collect()
    got = sorted((r["router_id"], r["started_at"], r["ended_at"], r["gap_seconds"]) for r in out)
    assert got == [(1, t(13), t(26, 1), 781), (2, t(0), None, 1800)]


def test_internet_down_ignores_placeholder_pings(spark):
    cols = "router_id long, time timestamp, push_id long, target_name string, rtt_avg_ms double, packet_loss_pct double"

    def burst(minute, rtt, losses):
        return [(1, t(minute), minute, f"t{i}", rtt, float(loss)) for i, loss in enumerate(losses)]

    half = burst(0, 5.0, [100, 100, 0, 0]) + burst(5, 5.0, [100, 100, 0, 0])
    placeholder = burst(10, 0.0, [100, 100]) + burst(15, 0.0, [100, 100])
    real = burst(20, 5.0, [100, 100]) + burst(25, 5.0, [100, 100]) + burst(30, 5.0, [0, 0])
    gaps = spark.createDataFrame([], "bucket timestamp")
    df = spark.createDataFrame(half + placeholder + real, cols)
    out = INC.internet_down(df, routers(spark, [1]), gaps, T0, t(60)).collect()
    assert [(r["started_at"], r["ended_at"], r["buckets"], r["targets"]) for r in out] == [
        (t(20), t(30), 2, ["t0", "t1"])
    ]


def test_availability_adds_overlaps(spark):
    inc = spark.createDataFrame(
        [(1, "outage", t(60), t(120), False), (1, "outage", t(60), t(120), False), (1, "outage", t(0), t(30), True)],
        "customer_id long, severity string, started_at timestamp, ended_at timestamp, monitoring_gap boolean",
    )
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    out = {r["customer_id"]: r for r in INC.availability(inc, customers, T0, t(24 * 60)).collect()}
    assert out[1]["availability"] == 91.667 and out[1]["downtime_minutes"] == 120.0
    assert out[1]["excluded_minutes"] == 30.0 and out[2]["availability"] == 100.0


def test_merge_is_idempotent(spark):
    found = spark.createDataFrame(
        [(1, 5, None, "internet_down", "outage", "", t(0), None, False)],
        "customer_id long, router_id long, site_id long, kind string, severity string, subject string, "
        "started_at timestamp, ended_at timestamp, monitoring_gap boolean",
    ).withColumn("detail", F.lit(None).cast(INC.DETAIL_TYPE))
    once = INC.merge_incidents(None, found)
    twice = INC.merge_incidents(once, found)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    closed = found.withColumn("ended_at", F.lit(t(10)).cast("timestamp"))
    merged = INC.merge_incidents(once, closed).collect()
    assert len(merged) == 1 and merged[0]["ended_at"] == t(10)


def test_probe_alert_once_per_streak(spark):
    oks = [True, False, False, False, False, True, False, False, False]
    probes = spark.createDataFrame([("svc", t(i), ok) for i, ok in enumerate(oks)], "service string, time timestamp, ok boolean")
    out = INC.probe_failure_alerts(probes).collect()
    assert [r["alerted_at"] for r in out] == [t(3), t(8)]
