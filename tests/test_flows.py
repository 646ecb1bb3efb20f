import datetime as dt
import random

from pyspark.sql import functions as F

from netpulse.functions.network import ipv4_or_zero
from netpulse.plans import flows as FW

T0 = dt.datetime(2024, 3, 4)


def test_exporter_sync_expansion_and_skips(spark):
    blocks = spark.createDataFrame(
        [(1, 1, " 192.0.2.5/30 "), (2, 1, "10.9.0.0/22"), (3, 1, "10.8.0.0/21"), (4, 2, "192.0.2.6"),
         (5, 1, "2001:db8::/64")],
        "block_id long, router_id long, cidr string",
    )
    # Customers and sampling settings are made up for the tests.
    routers = spark.createDataFrame(
        [(1, 7, True, 1, 98), (2, 8, False, None, None)],
        "router_id long, customer_id long, flow_enabled boolean, flow_sampling_interval int, flow_sampling_space int",
    )
    customers = spark.createDataFrame([(7, "Seven"), (8, "Eight")], "customer_id long, name string")
    out = {r["exporter_ip"]: r for r in FW.exporter_sync(blocks, routers, customers).collect()}
    assert len(out) == 4 + 1024
    assert out["192.0.2.4"]["customer_id"] == 7 and out["192.0.2.4"]["factor"] == 99.0
    assert out["192.0.2.6"]["customer_id"] == 8 and out["192.0.2.6"]["router_id"] == 1
    assert out["192.0.2.7"]["router_id"] == 1
    skipped = {r["block_id"]: r["skip_reason"] for r in FW.exporter_sync_skipped(blocks).collect()}
    assert skipped == {3: "too_large", 5: "invalid"}


def test_binned_lookup_matches_brute_force(spark):
    rnd = random.Random(7)
    asn, start = [], 1 << 24
    for i in range(60):
        size = rnd.choice([256, 4096, 1 << 17, 1 << 20])
        asn.append((i, start, start + size - 1, 1000 + i, f"ORG{i}"))
        start += size + rnd.choice([0, 512])
    cdn = [(100 + i, a[1] + 10, a[1] + 300, rnd.choice(["", f"CDN{i}"])) for i, a in enumerate(asn[::7])]
    cdn.append((999, asn[0][1], asn[0][1] + 50, "WIDE"))
    ips = [rnd.randrange(1 << 24, start + 1000) for _ in range(400)] + [a[1] for a in asn] + [0]
    asn_df = spark.createDataFrame(asn, "range_id long, ip_start long, ip_end long, asn long, org string")
    cdn_df = spark.createDataFrame(cdn, "range_id long, ip_start long, ip_end long, label string")
    got = {r["ext"]: r["provider"] for r in FW.provider_lookup(
        spark.createDataFrame([(i,) for i in ips], "ext long"), cdn_df, asn_df).collect()}

    def brute(ip):
        hits = sorted((c[1], c[2], c[0], c[3]) for c in cdn if c[1] <= ip <= c[2])
        if hits and hits[0][3]:
            return hits[0][3]
        for a in asn:
            if a[1] <= ip <= a[2]:
                return f"{a[4]} (AS{a[3]})"
        return " (AS0)"

    assert got == {ip: brute(ip) for ip in set(ips)}


def test_provider_ranges_label_every_address_once(spark):
    rnd = random.Random(11)
    asn = [(i, a, a + rnd.choice([0, 255, 70_000, 300_000]), 64_500 + i, f"ORG{i}") for i, a in enumerate(rnd.sample(range(1 << 20), 40))]
    cdn = [(100 + i, a[1] + rnd.choice([-300, 0, 40]), a[2], rnd.choice(["", f"CDN{i}"])) for i, a in enumerate(asn[::3])]
    cdn += [(900, 5, 4, "NONE"), (901, None, None, "NONE")]
    asn_df = spark.createDataFrame(asn, "range_id long, ip_start long, ip_end long, asn long, org string")
    cdn_df = spark.createDataFrame(cdn, "range_id long, ip_start long, ip_end long, label string")
    ranges = FW.provider_ranges(cdn_df, asn_df).orderBy("first_ip").collect()
    assert all(a["first_ip"] <= a["last_ip"] < b["first_ip"] for a, b in zip(ranges, ranges[1:]))
    assert all(r["ip_bin"] == r["first_ip"] >> 16 == r["last_ip"] >> 16 for r in ranges)
    edges = {x + d for a in asn + cdn if a[1] is not None for x in a[1:3] for d in (-1, 0, 1)}
    ips = sorted({x for x in edges if x >= 0} | {rnd.randrange(1 << 21) for _ in range(500)})
    wanted = FW.provider_lookup(spark.createDataFrame([(i,) for i in ips], "ext long"), cdn_df, asn_df).collect()
    found = {i: [r["provider"] for r in ranges if r["first_ip"] <= i <= r["last_ip"]] or [FW.NO_PROVIDER] for i in ips}
    assert found == {r["ext"]: [r["provider"]] for r in wanted}


def test_flows_are_labelled_before_they_are_shuffled(spark):
    asn = spark.createDataFrame([(1, 134_744_064, 134_744_319, 64_500, "ORG")], "range_id long, ip_start long, ip_end long, asn long, org string")
    cdn = spark.createDataFrame([], "range_id long, ip_start long, ip_end long, label string")
    ranges = FW.provider_ranges(cdn, asn).persist()
    ranges.count()
    rows = [
        (T0, "198.18.0.1", "8.8.8.8", "198.18.0.1", "UDP", 100, 1),
        (T0, "198.18.0.1", "010.0.0.5", "8.8.8.9", "TCP", 10, 1),
        (T0, "198.18.0.1", "10.0.0.5", "2001:db8::1", "TCP", 7, 1),
        (T0, "198.18.0.1", "10.0.0.5", "10.0.0.6", "TCP", 99, 1),
    ]
    out = FW.provider_hourly(flows(spark, rows), ranges)
    assert {r["provider"]: r["bytes"] for r in out.collect()} == {"ORG (AS64500)": 110, " (AS0)": 7}
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [line for line in plan.split("InMemoryRelation")[0].splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "BroadcastHashJoin" in plan
    ranges.unpersist()


def flows(spark, rows):
    return spark.createDataFrame(
        rows, "ts timestamp, exporter_ip string, src_addr string, dst_addr string, proto string, bytes long, packets long"
    )


def test_direction_rules(spark):
    rows = [
        (T0, "198.18.0.1", "8.8.8.8", "198.18.0.1", "UDP", 100, 1),
        (T0, "198.18.0.1", "10.0.0.5", "8.8.8.8", "TCP", 10, 1),
        (T0, "198.18.0.1", "10.0.0.5", "10.0.0.6", "TCP", 99, 1),
    ]
    df = flows(spark, rows)
    th = FW.traffic_hourly(df).first()
    assert (th["download"], th["upload"]) == (100, 10)
    users = {r["internal_ip"]: r["bytes"] for r in FW.user_hourly(df).collect()}
    assert users == {"10.0.0.5": 10}
    cm = FW.client_minute(df).collect()
    assert sorted((r["client_ip"], r["flows"], r["syn_like"]) for r in cm) == [("10.0.0.5", 2, 2)]


def test_abuse_scan_needs_floor_and_peer_multiple(spark):
    cols = "exporter_ip string, minute timestamp, client_ip string, flows long, packets long, bytes long, syn_like long"
    rows = [("198.18.0.1", T0, "10.0.0.1", 12000, 12000, 1, 12000),
            ("198.18.0.1", T0, "10.0.0.2", 10, 10, 1, 0), ("198.18.0.1", T0, "10.0.0.3", 10, 10, 1, 0),
            ("198.18.0.9", T0, "10.0.0.1", 12000, 12000, 1, 0), ("198.18.0.9", T0, "10.0.0.2", 10, 10, 1, 0)]
    emap = spark.createDataFrame(
        [("198.18.0.1", None, None, 1, 1.0), ("198.18.0.9", None, None, 2, 1.0)],
        "exporter_ip string, customer_id long, customer_name string, router_id long, factor double",
    )
    routers = spark.createDataFrame([(1, 5), (2, 6)], "router_id long, customer_id long")
    out = FW.abuse_scan(spark.createDataFrame(rows, cols), emap, routers, T0).collect()
    assert [(r["exporter_ip"], r["client_ip"], r["conn_rate"], r["syn_ratio"]) for r in out] == [
        ("198.18.0.1", "10.0.0.1", 200.0, 1.0)
    ]


def test_ipv6_external_is_address_zero(spark):
    df = spark.createDataFrame([("2001:db8::1",), ("1.2.3.4",)], "a string")
    assert [r[0] for r in df.select(ipv4_or_zero(F.col("a"))).collect()] == [0, 16909060]


def test_scans_read_client_minutes_once(spark):
    minutes = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=1), "198.18.0.1", f"10.0.0.{i}", n, n, n, 0) for i, n in enumerate([30_000, 10, 20, 30])],
        "minute timestamp, exporter_ip string, client_ip string, flows long, packets long, bytes long, syn_like long",
    )
    exporters = spark.createDataFrame([("198.18.0.1", 1, 1.0)], "exporter_ip string, router_id long, factor double")
    routers = spark.createDataFrame([(1, 7)], "router_id long, customer_id long")
    flags = FW.abuse_flags(minutes, exporters, routers, T0, T0 + dt.timedelta(minutes=10))
    assert sorted((r["now"].minute, r["client_ip"], r["conn_rate"]) for r in flags.collect()) == [(5, "10.0.0.0", 500.0), (10, "10.0.0.0", 500.0)]
    assert flags._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1
