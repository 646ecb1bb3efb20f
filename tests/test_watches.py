"""Continuous watches: silences from stream state, and abuse alerts that wait for complete data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from netpulse.plans import incidents as INC
from netpulse.sources.storage import new_location
from netpulse.streaming.common import file_stream, run_available
from netpulse.streaming.silences import router_silences

START = dt.datetime(2024, 3, 4)
ROUTERS = "router_id long, customer_id long, identity_name string"


def minutes(n):
    return START + dt.timedelta(minutes=n)


def pushes(spark, path, *rows):
    """Land pushes (router, minute) in one more file."""
    frame = spark.createDataFrame([(router, minutes(at)) for router, at in rows], "router_id long, time timestamp")
    frame.coalesce(1).write.mode("append").parquet(path)


def silences(spark, path, out):
    found = []
    run_available(router_silences(file_stream(spark, path, 1)), lambda rows, _: found.extend(map(tuple, rows.collect())), out, "silences")
    return sorted(found, key=str)


def test_silence_opens_without_another_push_and_closes_with_one(spark):
    path, out = new_location(spark, "pushes"), new_location(spark, "silences")
    # The pushes of router 1 stop after 5 minutes; within the delay they come in any order.
    pushes(spark, path, (1, 5), (2, 0), (2, 5), (1, 0))
    assert silences(spark, path, out) == []
    pushes(spark, path, *((2, at) for at in range(10, 41, 5)))
    assert silences(spark, path, out) == [(1, minutes(5), None)]
    # State lasts over restarts: nothing is opened again, and the next push closes the silence.
    pushes(spark, path, *((2, at) for at in range(45, 61, 5)), (1, 50))
    assert silences(spark, path, out) == [(1, minutes(5), minutes(50))]
    pushes(spark, path, *((2, at) for at in range(65, 76, 5)), *((1, at) for at in range(55, 76, 5)))
    assert silences(spark, path, out) == []


@pytest.mark.parametrize("parts", [1, 4])
def test_silences_equal_the_detector(spark, parts):
    path, out = new_location(spark, "pushes"), new_location(spark, "silences")
    rows = [(router, at) for router in range(1, 9) for at in range(0, 600, 5) if (at // 25 + router) % 4]
    rows = sorted(rows + [(99, at) for at in range(0, 600, 5)], key=lambda row: row[1])
    size = -(-len(rows) // parts)
    for low in range(0, len(rows), size):
        pushes(spark, path, *rows[low : low + size])
    found = {}
    for router, start, end in silences(spark, path, out):
        found[router, start] = max(filter(None, (end, found.get((router, start)))), default=None)
    # The watermark is ten minutes behind the newest push.
    now = minutes(585)
    routers = spark.createDataFrame([(r, 1, f"r{r}") for r in [*range(1, 9), 99]], ROUTERS)
    seen = spark.read.parquet(path).filter(F.col("time") <= F.lit(now)).withColumn("push_id", F.col("router_id"))
    wanted = {(row.router_id, row.started_at): row.ended_at for row in INC.router_unreachable(seen, routers, None, START, now).collect()}
    assert wanted and found == wanted


def flows(spark, path, clients, minute, count):
    """Land `count` made-up flows for each client in one minute."""
    at = int(minutes(minute).replace(tzinfo=dt.timezone.utc).timestamp()) * 10**9
    frame = spark.range(count * len(clients)).select(
        F.lit(at).alias("time_received_ns"), F.lit("192.0.2.1").alias("sampler_address"),
        F.element_at(F.array(*map(F.lit, clients)), (F.col("id") % len(clients) + 1).cast("int")).alias("src_addr"),
        F.lit("198.51.100.7").alias("dst_addr"), F.lit(1).alias("src_port"), F.lit(2).alias("dst_port"), F.lit("TCP").alias("proto"),
        *[F.lit(1).cast("decimal(20,0)").alias(x) for x in ("bytes", "packets")], *[F.lit(0).cast("long").alias(x) for x in ("in_if", "out_if", "sampling_rate")],
    )
    frame.coalesce(1).write.mode("append").parquet(path)
