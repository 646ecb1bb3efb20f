import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from netpulse.sources import flows as FS
from netpulse.sources import pushes as P

T0 = dt.datetime(2024, 3, 4)
# Tokens, names and addresses below are made up for the tests.
ROUTERS = [(1, 10, "edge-1", "tok-one"), (2, None, "edge-2", "tok-two")]


def routers(spark):
    return spark.createDataFrame(ROUTERS, "router_id long, customer_id long, identity_name string, auth_token string")


def push(spark, items):
    return spark.createDataFrame(
        [(pid, T0 + dt.timedelta(minutes=pid), ep, auth, body) for pid, ep, auth, body in items],
        "push_id long, received_at timestamp, endpoint string, authorization string, body string",
    )


MINIMAL = {"router_id": "edge-1", "rx_bytes": 1, "tx_bytes": 2, "uptime": "1d"}


def test_push_validation_outcomes(spark):
    full = dict(MINIMAL, pings=[{"target_name": "dns", "target_host": "192.0.2.53", "rtt_avg_ms": 3.5}],
                dhcp_pools=[{"pool_name": "p0", "total_addresses": 200, "active_leases": 50},
                            {"pool_name": "p1", "total_addresses": 0, "active_leases": 0}])
    items = [
        (1, "metrics", "Bearer tok-one", json.dumps(MINIMAL)),
        (2, "metrics", "Bearer tok-one", json.dumps(dict(MINIMAL, rx_bytes="1 881"))),
        (3, "metrics", "Bearer tok-one", json.dumps(dict(MINIMAL, rx_bytes=""))),
        (4, "metrics", "Bearer tok-one", '{"router_id": "edge-1", "rx_bytes": 1'),
        (5, "metrics", "bearer tok-one", json.dumps(MINIMAL)),
        (6, "metrics", "Bearer nobody", json.dumps(MINIMAL)),
        (7, "metrics", "Bearer tok-two", json.dumps(full)),
        (7, "metrics", "Bearer tok-two", json.dumps(full)),
        (8, "metrics", "Bearer tok-one", json.dumps(dict(MINIMAL, pings=[{"target_name": "x"}]))),
        (9, "metrics", None, json.dumps(MINIMAL)),
    ]
    parsed = P.parse_metrics_pushes(push(spark, items), routers(spark))
    got = {r["push_id"]: (r["outcome"], r["router_id"]) for r in parsed.collect()}
    assert got == {
        1: ("accepted", 1), 2: ("invalid_payload", None), 3: ("invalid_payload", None),
        4: ("invalid_json", None), 5: ("missing_token", None), 6: ("unknown_token", None),
        7: ("accepted", 2), 8: ("invalid_payload", None), 9: ("missing_token", None),
    }
    accepted = parsed.filter(F.col("outcome") == "accepted")
    assert P.router_metrics(accepted).count() == 2
    assert P.path_metrics(accepted).count() == 1
    pools = {r["pool_name"]: r["utilization_pct"] for r in P.dhcp_pool_metrics(accepted).collect()}
    assert pools == {"p0": 25.0, "p1": 0.0}


def test_firmware_needs_string_fields(spark):
    good = {"router_id": "edge-1", "routeros_version": "7.14", "current_firmware": "7.14", "board_name": " hAP "}
    items = [
        (1, "firmware", "Bearer tok-one", json.dumps(good)),
        (2, "firmware", "Bearer tok-one", json.dumps(dict(good, current_firmware=7))),
        (3, "firmware", "Bearer tok-one", json.dumps({"router_id": "edge-1", "routeros_version": "7"})),
    ]
    out = P.firmware_ingest(push(spark, items), routers(spark)).collect()
    assert [(r["push_id"], r["board_name"], r["architecture"]) for r in out] == [(1, " hAP ", None)]


def test_flow_ingest_thresholds(spark):
    ns = 1_709_510_408_999_999_999
    D = Decimal
    rows = [
        (ns, "198.18.0.1", "10.0.0.1", "8.8.8.8", D(10**13), D(1)),
        (ns, "198.18.0.1", "10.0.0.1", "8.8.8.8", D(10**13 + 1), D(1)),
        (ns, "198.18.0.1", "10.0.0.1", "8.8.8.8", D(12 * 10**18), D(1)),
        (None, "198.18.0.1", "10.0.0.1", "8.8.8.8", D(1), D(1)),
        (ns, "198.18.0.1", None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "time_received_ns long, sampler_address string, src_addr string, dst_addr string, "
        "bytes decimal(20,0), packets decimal(20,0)"
    ).withColumn("src_port", F.lit(None).cast("int")).withColumn("dst_port", F.lit(None).cast("int")) \
        .withColumn("proto", F.lit(None).cast("string")).withColumn("in_if", F.lit(None).cast("long")) \
        .withColumn("out_if", F.lit(None).cast("long")).withColumn("sampling_rate", F.lit(None).cast("long"))
    counts = FS.flow_ingest_counts(df).first()
    assert (counts["kept"], counts["dropped"], counts["unparsable"]) == (2, 2, 1)
    kept = FS.flow_ingest(df).orderBy(F.col("bytes").desc()).collect()
    assert kept[0]["ts"] == dt.datetime(2024, 3, 4, 0, 0, 8) and kept[0]["bytes"] == 10**13
    assert kept[1]["src_addr"] == "" and kept[1]["bytes"] == 0
