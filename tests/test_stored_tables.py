"""Stored tables follow what lands, and incident passes don't depend on how it is cut."""

import json
import os

import pytest
from pyspark.sql import functions as F

from netpulse import jobs
from netpulse.sources import pushes as P
from netpulse.sources.storage import new_location
from netpulse.sources.tables import lake

INPUTS = ("routers", "sites", "wifi_devices", "wifi_clients")


def landing(spark, data_root, parts):
    """A folder of landed tables with the pushes in some files by arrival, and the pushes."""
    src = os.path.join(data_root, "sf0.001")
    out = new_location(spark, "landing")
    for name in INPUTS:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    pushes = spark.read.parquet(f"{src}/router_pushes.parquet")
    pushes.repartitionByRange(parts, "received_at").write.parquet(f"{out}/router_pushes.parquet")
    return out, pushes


def test_new_files_are_in_the_next_result(spark, data_root):
    out, pushes = landing(spark, data_root, 1)
    before = jobs.metrics_ingest(spark, out).count()
    # One new push and a repeat of all others land later.
    late = pushes.where("endpoint = 'metrics'").limit(1).withColumn("push_id", F.lit(-1).cast(pushes.schema["push_id"].dataType))
    late.unionByName(pushes).write.mode("append").parquet(f"{out}/router_pushes.parquet")
    assert jobs.metrics_ingest(spark, out).count() == before + 1


def test_time_filter_reaches_the_scan(spark, data_root):
    uplinks = P.metric_table(lake(spark, os.path.join(data_root, "sf0.001")), "uplink_metrics")
    plan = uplinks.filter(F.col("time") >= F.lit("2024-03-05").cast("timestamp"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(time" in plan


@pytest.mark.parametrize("changed, outcome", [
    ({}, "unknown_token"),
    ({"rx_bytes": 12.0}, "unknown_token"),
    ({"uptime": 5}, "invalid_payload"),
    ({"pings": None}, "invalid_payload"),
    ({"dhcp_pools": [{"pool_name": "a", "total_addresses": 1 << 40, "active_leases": 0}]}, "invalid_payload"),
    ({"uptime": 'a "uptime": 5'}, "unknown_token"),
    ({"extra": {"name": 1, "pings": None}}, "unknown_token"),
    ({"extra": {"name": 1}, "uptime": 5}, "invalid_payload"),
    ({"health": [{"name": "a", "value": "1"}, {"name": 1, "value": "1"}]}, "invalid_payload"),
])
def test_payload_model(spark, changed, outcome):
    assert outcome_of(spark, json.dumps(body_with(changed))) == outcome


def body_with(changed):
    """A made-up push."""
    return {"router_id": "r", "rx_bytes": 1, "tx_bytes": 2, "uptime": "1d"} | changed


def outcome_of(spark, body, endpoint="metrics", parse=P.parse_metrics_pushes):
    # The token is made up, too.
    pushes = spark.createDataFrame([(1, endpoint, "Bearer x", body)], "push_id long, endpoint string, authorization string, body string")
    routers = spark.createDataFrame([], "router_id long, auth_token string")
    return parse(pushes.withColumn("received_at", F.current_timestamp()), routers).first().outcome


@pytest.mark.parametrize("change, outcome", [
    (lambda text: f" {text}\n", "unknown_token"),
    (lambda text: text + " x", "invalid_json"),
    (lambda text: text + "} x", "invalid_json"),
    (lambda text: text + text, "invalid_json"),
    (lambda text: text.replace('"', "'"), "invalid_json"),
    (lambda text: text[:-1], "invalid_json"),
])
def test_a_body_is_one_document_and_nothing_else(spark, change, outcome):
    assert outcome_of(spark, change(json.dumps(body_with({})))) == outcome
    report = {"router_id": "r", "routeros_version": "7", "current_firmware": "7"}
    assert outcome_of(spark, change(json.dumps(report)), "firmware", P.parse_firmware_pushes) == outcome


def test_results_follow_routers_and_sites(spark, data_root):
    out, _ = landing(spark, data_root, 1)
    routers, sites = (spark.createDataFrame(spark.read.parquet(f"{out}/{name}.parquet").toPandas()) for name in ("routers", "sites"))
    sites.withColumn("customer_id", F.lit(None).cast("long")).write.mode("overwrite").parquet(f"{out}/sites.parquet")
    accepted = jobs.metrics_ingest(spark, out).filter("outcome = 'accepted'").count()
    assert jobs.wifi_client_ingest(spark, out).count() == 0
    # Half of the routers leave the register, and all sites get a customer.
    routers.filter("router_id % 2 = 0").write.mode("overwrite").parquet(f"{out}/routers.parquet")
    sites.withColumn("customer_id", F.lit(1).cast("long")).write.mode("overwrite").parquet(f"{out}/sites.parquet")
    assert 0 < jobs.metrics_ingest(spark, out).filter("outcome = 'accepted'").count() < accepted
    assert jobs.wifi_client_ingest(spark, out).count() == spark.read.parquet(f"{out}/wifi_clients.parquet").distinct().count()


def test_incident_stream_in_one_batch_equals_the_detection_pass(spark, data_root):
    out, _ = landing(spark, data_root, 1)
    key = ["kind", "router_id", "subject", "started_at"]
    streamed = {tuple(r) for r in jobs.stream_incidents(spark, out).select(*key).collect()}
    assert streamed == {tuple(r) for r in jobs.incident_watch(spark, out).select(*key).collect()}


def test_wifi_and_router_rollups_stream_equals_batch(spark, data_root):
    out, _ = landing(spark, data_root, 2)
    streamed = jobs.stream_metric_rollups(spark, out, max_files_per_trigger=1)
    assert streamed.count() == jobs.router_rollup(spark, out).count()


def test_report_datasets_hold_customers_with_an_address(spark, data_root):
    src, out = os.path.join(data_root, "sf0.001"), new_location(spark, "reports")
    assert jobs.write_report_datasets(spark, src, out).count() == 14
    without = spark.read.parquet(f"{src}/customers.parquet").where("coalesce(report_email, '') = ''")
    written = spark.read.parquet(f"{out}/current_kpis")
    assert written.count() > 0 and written.join(without, "customer_id", "left_semi").count() == 0
