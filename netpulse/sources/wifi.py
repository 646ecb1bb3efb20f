"""Wi-Fi controller polls: flatten both vendors into uniform client and AP rows.

Only sites assigned to a customer are collected.  Re-landed polls are exact
repeats and count once.  The first vendor (unifi) reports fields by name; the
second (ruijie) reports MACs dotted, bands as '2.4G'/'5G', channels as loose
text, and references a client's AP by serial number, which is resolved to the
AP's MAC among all devices of the same poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.network import canonical_mac
from netpulse.sources.tables import Lake

CLIENT_COLUMNS = [
    "time", "poll_id", "site_id", "client_mac", "ap_mac", "signal", "satisfaction", "radio",
    "tx_retries", "wifi_tx_attempts", "tx_rate", "rx_rate", "noise", "channel", "essid",
    "is_wired", "hostname", "ip",
]
DEVICE_COLUMNS = [
    "time", "poll_id", "site_id", "ap_mac", "ap_name", "model", "version", "cpu_pct", "mem_pct",
    "channel_util_2g", "channel_util_5g", "state", "satisfaction", "num_sta", "uptime", "ip",
]


def assigned_sites(sites: DataFrame) -> DataFrame:
    return sites.filter(F.col("customer_id").isNotNull()).select("site_id", "customer_id")


def _lenient_int(text):
    return F.trim(text).try_cast("int")


def of_assigned_sites(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows of the sites that have a customer now."""
    return rows.join(assigned_sites(sites).select("site_id"), "site_id", "left_semi")


def wifi_client_ingest(clients: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Uniform client rows (client_metrics) of assigned sites."""
    return with_access_points(client_readings(of_assigned_sites(clients, sites)), devices)


def client_readings(clients: DataFrame) -> DataFrame:
    """Uniform client rows without repeats; the second vendor's have the serial number of their access point in `ap_ref`."""
    rows = clients.distinct()
    unifi = rows.filter(F.col("vendor") == "unifi").select(
        F.col("polled_at").alias("time"),
        "poll_id",
        "site_id",
        F.col("mac").alias("client_mac"),
        F.col("ap_ref").alias("ap_mac"),
        F.lit(None).cast("string").alias("ap_ref"),
        "signal",
        "satisfaction",
        "radio",
        "tx_retries",
        "wifi_tx_attempts",
        "tx_rate",
        "rx_rate",
        "noise",
        _lenient_int(F.col("channel")).alias("channel"),
        "essid",
        "is_wired",
        "hostname",
        "ip",
    )
    ruijie = (
        rows.filter(F.col("vendor") == "ruijie")
        .select(
            F.col("polled_at").alias("time"),
            "poll_id",
            "site_id",
            canonical_mac(F.col("mac")).alias("client_mac"),
            F.lit(None).cast("string").alias("ap_mac"),
            "ap_ref",
            "signal",
            F.lit(None).cast("int").alias("satisfaction"),
            F.when(F.col("radio") == "2.4G", "ng").when(F.col("radio") == "5G", "na").alias("radio"),
            F.lit(None).cast("long").alias("tx_retries"),
            F.lit(None).cast("long").alias("wifi_tx_attempts"),
            F.lit(None).cast("long").alias("tx_rate"),
            F.lit(None).cast("long").alias("rx_rate"),
            F.lit(None).cast("int").alias("noise"),
            _lenient_int(F.col("channel")).alias("channel"),
            "essid",
            F.lit(False).alias("is_wired"),
            "hostname",
            "ip",
        )
    )
    return unifi.unionByName(ruijie).select(*CLIENT_COLUMNS, "ap_ref")


def with_access_points(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Client rows whose access points are named by address, looked up by serial number where that is what a row has."""
    serials = (
        devices.filter((F.col("vendor") == "ruijie") & F.col("serial").isNotNull() & (F.col("serial") != ""))
        .select("poll_id", F.col("serial").alias("ap_ref"), canonical_mac(F.col("mac")).alias("ap_mac"))
        .groupBy("poll_id", "ap_ref")
        .agg(F.max("ap_mac").alias("ap_mac"))
    )
    known = rows.filter(F.col("ap_ref").isNull()).select(*CLIENT_COLUMNS)
    found = rows.filter(F.col("ap_ref").isNotNull()).drop("ap_mac").join(serials, ["poll_id", "ap_ref"], "left")
    return known.unionByName(found.select(*CLIENT_COLUMNS))


def wifi_device_ingest(devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Access-point inventory rows (ap_inventory) of assigned sites."""
    return device_readings(of_assigned_sites(devices, sites))


def device_readings(devices: DataFrame) -> DataFrame:
    """Access-point inventory rows of all sites without repeats."""
    rows = devices.distinct()

    def last_util(band: str):
        picked = F.filter(F.col("radio_stats"), lambda r: r["radio"] == band)
        return F.try_element_at(picked, F.lit(-1))["cu_total"]

    unifi = rows.filter(F.col("vendor") == "unifi").select(
        F.col("polled_at").alias("time"),
        "poll_id",
        "site_id",
        F.col("mac").alias("ap_mac"),
        F.col("name").alias("ap_name"),
        "model",
        "version",
        F.col("cpu").alias("cpu_pct"),
        F.col("mem").alias("mem_pct"),
        last_util("ng").alias("channel_util_2g"),
        last_util("na").alias("channel_util_5g"),
        "state",
        "satisfaction",
        "num_sta",
        "uptime",
        "ip",
    )
    ruijie = rows.filter((F.col("vendor") == "ruijie") & (F.col("device_type") == "AP")).select(
        F.col("polled_at").alias("time"),
        "poll_id",
        "site_id",
        canonical_mac(F.col("mac")).alias("ap_mac"),
        F.when(F.col("alias").isNotNull() & (F.col("alias") != ""), F.col("alias"))
        .otherwise(F.col("name"))
        .alias("ap_name"),
        "model",
        "version",
        F.lit(None).cast("double").alias("cpu_pct"),
        F.lit(None).cast("double").alias("mem_pct"),
        F.col("radio1_util").alias("channel_util_2g"),
        F.col("radio2_util").alias("channel_util_5g"),
        F.when(F.col("online_status") == "ON", 1).otherwise(0).cast("int").alias("state"),
        F.lit(None).cast("int").alias("satisfaction"),
        "num_sta",
        F.lit(None).cast("long").alias("uptime"),
        "ip",
    )
    return unifi.unionByName(ruijie).select(*DEVICE_COLUMNS)


def client_rows(lake: Lake) -> DataFrame:
    """client_metrics of a lake, for the sites that are assigned now."""
    stored = lake.stored("client_metrics", "wifi_clients", client_readings, "time", unique=(*CLIENT_COLUMNS, "ap_ref"))
    return with_access_points(of_assigned_sites(stored, lake.sites), lake.wifi_devices)


def device_rows(lake: Lake) -> DataFrame:
    """ap_inventory of a lake, for the sites that are assigned now."""
    stored = lake.stored("ap_inventory", "wifi_devices", device_readings, "time", unique=tuple(DEVICE_COLUMNS))
    return of_assigned_sites(stored, lake.sites).select(*DEVICE_COLUMNS)
