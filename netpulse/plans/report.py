"""Per-customer report assembly: data coverage and the report run.

A report run builds every customer's datasets in one pass: each dataset is a
fleet-wide DataFrame keyed by customer_id (so one job per dataset, not one per
customer), and a customer without a report address is marked skipped.  If a
customer's data breaks a job, that customer is found and left out as failed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.functions.timecols import ts_lit
from netpulse.sources.storage import BatchTable


def _flag(keys: DataFrame, name: str) -> DataFrame:
    return keys.select("customer_id", F.lit(name).alias("kind"))


def _recent(df: DataFrame, as_of, hours: int) -> DataFrame:
    return df.filter((F.col("time") > ts_lit(as_of) - F.expr(f"INTERVAL {hours} HOURS")) & (F.col("time") <= ts_lit(as_of)))


def data_coverage(
    customers: DataFrame,
    routers: DataFrame,
    sites: DataFrame,
    uplinks: DataFrame,
    cores: DataFrame,
    pools: DataFrame,
    router_metrics: DataFrame,
    interfaces: DataFrame,
    health: DataFrame,
    pings: DataFrame,
    sla_rows: DataFrame,
    tickets: DataFrame,
    exporter_map: DataFrame,
    abuse: DataFrame,
    as_of,
    start,
    end,
) -> DataFrame:
    """Which kinds of data each customer has, for panel and report selection."""
    owner = routers.filter(F.col("customer_id").isNotNull()).select("router_id", "customer_id", "identity_name")

    def via_router(df):
        return df.select("router_id").distinct().join(owner, "router_id").select("customer_id")

    flags = [
        _flag(via_router(_recent(uplinks, as_of, 24)), "uplinks"),
        _flag(via_router(_recent(router_metrics, as_of, 24).filter(F.col("conntrack_max") > 0)), "conntrack"),
        _flag(via_router(_recent(cores, as_of, 24)), "cores"),
        _flag(via_router(_recent(pools, as_of, 24)), "dhcp"),
        _flag(via_router(_recent(interfaces, as_of, 2)), "interfaces"),
        _flag(via_router(_recent(health, as_of, 2)), "gauges"),
        _flag(sites.filter(F.col("customer_id").isNotNull()), "wireless"),
        _flag(
            sites.select("customer_id").unionByName(routers.select("customer_id")).filter(F.col("customer_id").isNotNull()),
            "inventory",
        ),
        _flag(sla_rows.select("customer_id").unionByName(tickets.select("customer_id")), "sla"),
        _flag(exporter_map.filter(F.col("customer_id").isNotNull()), "flows"),
        _flag(abuse.filter(F.col("customer_id").isNotNull()), "abuse"),
    ]
    path = (
        pings.filter((F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end)))
        .select("router_id")
        .distinct()
        .join(owner, "router_id")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("identity_name", "router_id"))).alias("_r"))
        .select("customer_id", F.transform(F.col("_r"), lambda r: r["router_id"]).alias("path_routers"))
    )
    # All evidence as (customer_id, kind) rows, folded into flags by one
    # aggregation instead of one join per kind.
    evidence = flags[0]
    for f in flags[1:]:
        evidence = evidence.unionByName(f)
    names = ["uplinks", "conntrack", "cores", "dhcp", "interfaces", "gauges",
             "wireless", "inventory", "sla", "flows", "abuse"]
    kinds = evidence.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *[F.max(F.col("kind") == n).alias(n) for n in names]
    )
    out = customers.select("customer_id").join(kinds, "customer_id", "left").join(path, "customer_id", "left")
    return out.select(
        "customer_id",
        *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names],
        F.coalesce(F.col("path_routers"), F.array().cast("array<bigint>")).alias("path_routers"),
    )


def _pair(label: str, value) -> F.Column:
    return F.struct(F.lit(label).alias("label"), value.alias("value"))


#: Customers that may fail in one dataset before the cause is taken to lie elsewhere.
MOST_FAILURES = 20


def failing_customers(rows: DataFrame, customers: DataFrame) -> list[int]:
    """Customers whose rows can't be computed, found by trying halves of the customers until those that fail are alone."""
    failed, parts = [], [(1, 0), (1, 1)]
    while parts and len(failed) <= MOST_FAILURES:
        halvings, number = parts.pop()
        mine = F.pmod(F.xxhash64("customer_id"), F.lit(1 << halvings)) == number
        try:
            rows.filter(mine).write.format("noop").mode("overwrite").save()
        except Exception:
            left = [row.customer_id for row in customers.filter(mine).select("customer_id").limit(2).collect()]
            if len(left) == 2:
                parts += [(halvings + 1, number), (halvings + 1, number + (1 << halvings))]
            failed += left if len(left) == 1 else []
    return failed


def write_reports(rows: DataFrame, customers: DataFrame, table: BatchTable) -> list[int]:
    """Write a dataset of all customers in one job, filed by customer; returns those left out as their data can't be computed."""
    failed = []
    while True:
        try:
            # One or few files per customer, however many tasks computed its rows.
            good = rows.filter(~F.col("customer_id").isin(failed)) if failed else rows
            table.write(good.repartition("customer_id"), 0, partition_by=("customer_id",))
            return failed
        except Exception:
            found = [] if failed else failing_customers(rows, customers)
            if not 0 < len(found) <= MOST_FAILURES:
                raise
            failed = found


def report_run(customers: DataFrame, sla_period: DataFrame, current: DataFrame, period: DataFrame, failed: Iterable[int] = ()) -> DataFrame:
    """Per customer: built, skipped or failed, with the headline figures of built reports."""
    s = sla_period.select("customer_id", "sla_fmt", "tickets", F.lit(True).alias("_sla"))
    c = current.select("customer_id", "aps_online", "aps_offline")
    p = period.select("customer_id", "avg_latency", "avg_loss")
    rows = customers.join(s, "customer_id", "left").join(c, "customer_id", "left").join(p, "customer_id", "left")
    has_sla = F.coalesce(F.col("_sla"), F.lit(False))
    online = F.coalesce(F.col("aps_online"), F.lit(0))
    total = online + F.coalesce(F.col("aps_offline"), F.lit(0))
    aps_text = F.concat(online.cast("string"), F.lit(" / "), total.cast("string"))
    latency = F.when(F.col("avg_latency").isNull(), F.lit("n/a")).otherwise(
        F.concat(F.col("avg_latency").cast("string"), F.lit(" ms"))
    )
    loss = F.when(F.col("avg_loss").isNull(), F.lit("n/a")).otherwise(F.concat(F.col("avg_loss").cast("string"), F.lit(" %")))
    empty = F.array().cast("array<struct<label:string,value:string>>")
    headline = F.concat(
        F.when(has_sla, F.array(_pair("SLA Achievement", F.col("sla_fmt")),
                                _pair("Tickets This Period", F.col("tickets").cast("string")))).otherwise(empty),
        F.when(aps_text != "0 / 0", F.array(_pair("Access Points Online", aps_text))).otherwise(empty),
        F.when(~has_sla, F.array(_pair("Average Latency", latency), _pair("Average Packet Loss", loss))).otherwise(empty),
    )
    skipped = F.col("report_email").isNull() | (F.col("report_email") == "")
    status = F.when(skipped, "skipped").when(F.col("customer_id").isin(list(failed)), "failed").otherwise("built")
    return rows.select("customer_id", status.alias("status"), F.when(status == "built", headline).otherwise(empty).alias("headline"))
