"""Physical plans: no nested-loop joins anywhere, Python only where a job needs it."""

import os

import pytest

from netpulse import jobs

PYTHON_ALLOWED = {"config_diff"}
NAMES = [
    "traffic_series", "provider_hourly", "top_providers", "incident_watch", "availability", "abuse_watch",
    "current_kpis", "ap_status", "router_directory", "site_directory", "monitoring_gaps", "flow_backfill",
    "log_alerts", "config_diff", "data_coverage", "interface_problems",
]


# Jobs that return what they have stored, and the rows that they compute for it.
STORING = {
    "incident_watch": lambda *source: jobs._found_incidents(*source, jobs.D.start, jobs.D.end),
    "abuse_watch": lambda *source: jobs._abuse_events(*source, jobs.D.start, jobs.D.end),
    "flow_backfill": jobs.provider_hourly,
}


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, data_root, name):
    df = STORING.get(name, getattr(jobs, name))(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "PythonEval" not in plan and "MapInPandas" not in plan and "EvalPython" not in plan


def test_flow_scans_read_only_needed_columns(spark, data_root):
    df = jobs.flow_traffic_series(spark, os.path.join(data_root, "sf0.001"))
    df.count()
    plan = df._jdf.queryExecution().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "exporter_ip" in line and "src_addr" in line]
    assert schemas and all("in_if" not in s and "sampling_rate" not in s for s in schemas)
