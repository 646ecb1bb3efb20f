import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from netpulse.plans import report as RP
from netpulse.sources.storage import BatchTable, new_location


def apply(old_lines, rows):
    """Rebuild both texts from the diff rows and the unchanged lines."""
    new, i = [], 0
    by_hunk = {}
    for hunk, op, o, n, text in rows:
        by_hunk.setdefault(hunk, []).append((op, o, n, text))
    for hunk in sorted(by_hunk):
        items = by_hunk[hunk]
        first_old = min((o for op, o, n, t in items if o is not None), default=1)
        new.extend(old_lines[i:first_old - 1])
        i = first_old - 1
        for op, o, n, text in items:
            if op in (" ", "-"):
                assert old_lines[i] == text
                i += 1
            if op in (" ", "+"):
                new.append(text)
    new.extend(old_lines[i:])
    return new


def common_lines(a, b):
    """Length of the longest common subsequence, by comparing all positions."""
    row = [0] * (len(b) + 1)
    for x in a:
        above = 0
        for j, y in enumerate(b):
            above, row[j + 1] = row[j + 1], above + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def test_a_failing_customer_does_not_stop_the_others(spark):
    customers = spark.range(1, 41).withColumnRenamed("id", "customer_id")
    # Made-up readings, of which those of two customers aren't numbers.
    rows = customers.withColumn("reading", F.when(F.col("customer_id").isin(7, 30), "many").otherwise("5"))
    rows = rows.select("customer_id", F.col("reading").cast("int").alias("reading"))
    table = BatchTable(spark, new_location(spark, "reports"))
    assert sorted(RP.write_reports(rows, customers, table)) == [7, 30]
    assert {row.customer_id for row in table.read().collect()} == set(range(1, 41)) - {7, 30}
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        RP.write_reports(customers.withColumn("reading", F.lit("many").cast("int") + F.col("customer_id")), customers, table)


def test_report_status(spark):
    customers = spark.createDataFrame([(1, "a@example.org"), (2, ""), (3, None), (4, "b@example.org")], "customer_id long, report_email string")
    sla = spark.createDataFrame([(1, "99.00%", 2)], "customer_id long, sla_fmt string, tickets long")
    current = spark.createDataFrame([(1, 3, 1), (4, 0, 0)], "customer_id long, aps_online long, aps_offline long")
    period = spark.createDataFrame([(1, 5.0, 0.1)], "customer_id long, avg_latency double, avg_loss double")
    found = {row.customer_id: (row.status, [tuple(x) for x in row.headline]) for row in RP.report_run(customers, sla, current, period, [4]).collect()}
    headline = [("SLA Achievement", "99.00%"), ("Tickets This Period", "2"), ("Access Points Online", "3 / 4")]
    assert found == {1: ("built", headline), 2: ("skipped", []), 3: ("skipped", []), 4: ("failed", [])}
