import datetime as dt

from netpulse.sources import wifi as W

T0 = dt.datetime(2024, 3, 5, 23, 50)
# MACs, serials and names below are made up for the tests.
DEVICE_COLS = (
    "poll_id long, polled_at timestamp, site_id long, vendor string, mac string, serial string, device_type string, "
    "name string, alias string, model string, version string, state int, online_status string, cpu double, "
    "mem double, radio_stats array<struct<radio:string,cu_total:double>>, radio1_util double, radio2_util double, "
    "satisfaction int, num_sta int, uptime long, ip string"
)
CLIENT_COLS = (
    "poll_id long, polled_at timestamp, site_id long, vendor string, mac string, ap_ref string, signal int, noise int, "
    "satisfaction int, radio string, channel string, tx_retries long, wifi_tx_attempts long, tx_rate long, "
    "rx_rate long, essid string, is_wired boolean, hostname string, ip string"
)


def sites(spark):
    return spark.createDataFrame(
        [(1, 3, "ruijie", "b1", None, 9), (2, 1, "unifi", "u1", "Lobby", 9), (3, 1, "unifi", "u2", None, None)],
        "site_id long, controller_id int, vendor string, site_name string, site_desc string, customer_id long",
    )


def devices(spark):
    rows = [
        (7, T0, 1, "ruijie", "AABB.CC00.1122", "SN1", "AP", "ap-x", "", "RAP2200(E)", "1", None, "ON", None, None,
         None, 12.0, 34.0, None, 5, None, "10.0.0.2"),
        (7, T0, 1, "ruijie", "AABB.CC00.3344", "SN2", "Switch", "sw", "Core", "S", "1", None, "OFF", None, None,
         None, None, None, None, 0, None, "10.0.0.3"),
        (8, T0, 2, "unifi", "04:18:d6:00:00:01", None, "uap", "ap-u", None, "U7PG2", "6", 1, None, 5.0, 30.0,
         [("ng", 10.0), ("na", 20.0), ("ng", 11.0)], None, None, 90, 3, 100, "10.1.0.2"),
        (8, T0, 2, "unifi", "04:18:d6:00:00:01", None, "uap", "ap-u", None, "U7PG2", "6", 1, None, 5.0, 30.0,
         [("ng", 10.0), ("na", 20.0), ("ng", 11.0)], None, None, 90, 3, 100, "10.1.0.2"),
        (9, T0, 3, "unifi", "04:18:d6:00:00:02", None, "uap", "unassigned", None, "U7PG2", "6", 1, None, 5.0, 30.0,
         [], None, None, 90, 3, 100, "10.1.0.3"),
    ]
    return spark.createDataFrame(rows, DEVICE_COLS)


def test_device_flattening(spark):
    out = {r["ap_mac"]: r for r in W.wifi_device_ingest(devices(spark), sites(spark)).collect()}
    assert set(out) == {"aa:bb:cc:00:11:22", "04:18:d6:00:00:01"}
    r = out["aa:bb:cc:00:11:22"]
    assert (r["ap_name"], r["state"], r["channel_util_2g"], r["cpu_pct"]) == ("ap-x", 1, 12.0, None)
    u = out["04:18:d6:00:00:01"]
    assert (u["channel_util_2g"], u["channel_util_5g"], u["state"]) == (11.0, 20.0, 1)


def test_client_flattening(spark):
    rows = [
        (7, T0, 1, "ruijie", "1122.3344.5566", "SN1", -60, None, None, "5G", " 36 ", None, None, None, None,
         "Guest", None, "phone", "10.0.0.9"),
        (7, T0, 1, "ruijie", "xyz", "SN9", -70, None, None, "", "auto", None, None, None, None, "Guest", None, None, None),
        (8, T0, 2, "unifi", "aa:aa:aa:aa:aa:aa", "04:18:d6:00:00:01", -50, -95, 97, "ng", "6", 1, 10, 1, 1,
         "Staff", False, None, "10.1.0.9"),
    ]
    clients = spark.createDataFrame(rows, CLIENT_COLS)
    out = {r["client_mac"]: r for r in W.wifi_client_ingest(clients, devices(spark), sites(spark)).collect()}
    r = out["11:22:33:44:55:66"]
    assert (r["ap_mac"], r["radio"], r["channel"], r["is_wired"], r["noise"]) == ("aa:bb:cc:00:11:22", "na", 36, False, None)
    x = out["xyz"]
    assert (x["ap_mac"], x["radio"], x["channel"]) == (None, None, None)
    assert out["aa:aa:aa:aa:aa:aa"]["channel"] == 6
