"""Refused inputs of every source; all rows, tokens and senders are made up."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from netpulse import jobs

AT = datetime(2024, 3, 4, 12)


def test_refused_inputs_with_reason_and_sender(spark, tmp_path):
    metrics = {"router_id": "edge", "rx_bytes": 1, "tx_bytes": 2, "uptime": "1d"}
    report = {"router_id": "edge", "routeros_version": "7", "current_firmware": "7"}
    pushes = [
        (1, "metrics", "Bearer good", json.dumps(metrics)),
        (2, "metrics", "Bearer other", json.dumps(metrics)),
        (2, "metrics", "Bearer other", json.dumps(metrics)),
        (3, "metrics", "bearer good", json.dumps(metrics)),
        (4, "metrics", "Bearer good", json.dumps(metrics | {"rx_bytes": "x"})),
        (5, "metrics", "Bearer good", json.dumps(metrics)[:-2]),
        (6, "metrics", "Bearer good", json.dumps(metrics | {"router_id": 7})),
        (7, "firmware", "Bearer good", json.dumps(report)),
        (8, "firmware", "Bearer good", json.dumps({"router_id": "edge"})),
        (9, "firmware", None, json.dumps(report)),
        (10, "firmware", "Bearer good", json.dumps(report) + " x"),
    ]
    tables = {
        "router_pushes": spark.createDataFrame([(*row, AT) for row in pushes], "push_id long, endpoint string, authorization string, body string, received_at timestamp"),
        "routers": spark.createDataFrame([(1, "good")], "router_id long, auth_token string"),
        "config_uploads": spark.createDataFrame([(AT, name, b"x") for name in ("good.rsc", "old.rsc", "old.rsc", "notes.txt")], "received_at timestamp, file_name string, content binary"),
        "form_posts": spark.createDataFrame(
            [(1, 5, "sla_service", "2024-03", "a", "n", "1", "99", None, None), (2, 5, "sla_service", "2024-03", "a", "n", "1", "98", None, None),
             (3, 5, "sla_service", "March", "a", "n", "1", "99", None, None), (4, 6, "ticket", None, None, None, None, None, "T1", "2024-03-04"), (5, 6, "ticket", None, None, None, None, None, "", "2024-03-04")],
            "post_id long, customer_id long, form string, month string, service_id string, service_name string, node_count string, sla_pct string, ticket_no string, tanggal string",
        ).withColumns({name: F.lit(None).cast("string") for name in ("description", "action", "mttr", "status")} | {"received_at": F.lit(AT)}),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.input_rejects(spark, str(tmp_path), f"{tmp_path}/tables")
    assert {row.received_at for row in found.collect()} == {AT}
    assert sorted(((row.source, row.item, row.reason, row.sender) for row in found.collect()), key=str) == sorted([
        ("metrics", "2", "unknown_token", "edge"), ("metrics", "3", "missing_token", "edge"), ("metrics", "4", "invalid_payload", "edge"),
        ("metrics", "5", "invalid_json", None), ("metrics", "6", "invalid_payload", None),
        ("firmware", "8", "invalid_payload", "edge"), ("firmware", "9", "missing_token", "edge"), ("firmware", "10", "invalid_json", None),
        ("config", "old.rsc", "unknown_token", None), ("config", "old.rsc", "unknown_token", None),
        ("sla_service", "3", "sla_input", "5"), ("ticket", "5", "sla_input", "6"),
    ], key=str)
