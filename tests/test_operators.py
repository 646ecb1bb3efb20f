import datetime as dt

from pyspark.sql import functions as F

from netpulse.operators.gapfill import gapfill
from netpulse.operators.rates import counter_rates
from netpulse.operators.runs import flag_runs

T0 = dt.datetime(2024, 3, 4)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_counter_rates_reset_and_first_sample(spark):
    df = spark.createDataFrame(
        [(1, "main", t(5 * i), i, c) for i, c in enumerate([0, 3000, 100, 400])],
        "router_id long, label string, time timestamp, push_id long, bytes long",
    )
    out = counter_rates(df, ["router_id", "label"], {"rate": "bytes"}).orderBy("time")
    assert [r["rate"] for r in out.collect()] == [None, 80.0, 0.0, 8.0]


def test_gapfill_grid_and_end_row(spark):
    agg = spark.createDataFrame(
        [(1, t(5), 1.0), (1, t(60 * 48), 2.0)], "k long, bucket timestamp, v double"
    )
    out = gapfill(agg, ["k"], t(0), t(60 * 48)).collect()
    assert len(out) == 576 + 1
    assert sum(1 for r in out if r["v"] is not None) == 2


def test_flag_runs_skip_missing_buckets(spark):
    # Flags T, (missing), T, F, T: one run of two buckets ending at the F bucket.
    df = spark.createDataFrame(
        [(1, t(0), True), (1, t(10), True), (1, t(15), False), (1, t(20), True)],
        "k long, bucket timestamp, flagged boolean",
    )
    out = flag_runs(df, ["k"]).collect()
    assert len(out) == 1
    assert out[0]["started_at"] == t(0) and out[0]["ended_at"] == t(15) and out[0]["buckets"] == 2


def test_open_run_has_no_end(spark):
    df = spark.createDataFrame(
        [(1, t(0), False), (1, t(5), True), (1, t(10), True)], "k long, bucket timestamp, flagged boolean"
    )
    out = flag_runs(df, ["k"]).collect()
    assert out[0]["ended_at"] is None and out[0]["started_at"] == t(5)


def test_previous_values_across_chunks_matches_plain_lag(spark):
    from pyspark.sql import Window

    from netpulse.operators.rates import previous_values

    hours = [0, 5, 23, 26, 30, 71, 72, 100, 101]  # crosses empty days
    rows = [(k, T0 + dt.timedelta(hours=h), i, float(i * 10)) for k in (1, 2) for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "k long, time timestamp, id long, v double")
    got = previous_values(df, ["k"], ["time", "v"], tie=["id"])
    w = Window.partitionBy("k").orderBy("time", "id")
    want = df.select("k", "id", F.lag("time").over(w).alias("pt"), F.lag("v").over(w).alias("pv"))
    a = sorted((r["k"], r["id"], r["_prev_time"], r["_prev_v"]) for r in got.collect())
    b = sorted((r["k"], r["id"], r["pt"], r["pv"]) for r in want.collect())
    assert a == b
