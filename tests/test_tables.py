"""Every job runs over the smallest landed tables and keeps its declared key unique."""

import os

import pytest

from netpulse import jobs

KEYED = {
    "router_online": ["router_id"],
    "customer_directory": ["customer_id"],
    "site_directory": ["site_id"],
    "traffic_series": ["customer_id", "bucket"],
    "path_rollup": ["bucket", "router_id", "target_name"],
    "current_kpis": ["customer_id"],
    "period_kpis": ["customer_id"],
    "exporter_sync": ["exporter_ip"],
    "provider_hourly": ["exporter_ip", "hour", "provider"],
    "incident_watch": ["customer_id", "kind", "router_id", "subject", "started_at"],
    "availability": ["customer_id"],
    "top_providers": ["customer_id", "provider"],
    "sla_import": ["customer_id", "month", "service_id"],
    "data_coverage": ["customer_id"],
    "report_run": ["customer_id"],
    "retention": ["table"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_job_key_is_unique(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    key = KEYED[name]
    assert df.count() == df.dropDuplicates(key).count()
