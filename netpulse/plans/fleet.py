"""Fleet tables for operators: summary counts, directories and configuration audit.

Directories carry a 1-based `position` in the console's default order so a
page of size n is positions (p-1)*n+1 .. p*n, and `total` where a search
narrows the list.  Text ordering is by Unicode code point (Spark compares
UTF-8 bytes, which orders the same way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netpulse.functions.timecols import ts_lit
from netpulse.operators.latest import latest_per_key
from netpulse.operators.ranking import global_position
from netpulse.plans.state import online_flag, router_online, site_label


def fleet_summary(accepted: DataFrame, routers: DataFrame, sites: DataFrame, as_of) -> DataFrame:
    """One row: routers online/critical/deploy results and sites collecting or not."""
    online = router_online(accepted, routers, as_of)
    r = routers.join(online, "router_id", "left").agg(
        F.count(F.lit(1)).alias("routers"),
        F.count_if(F.col("online")).alias("online"),
        F.count_if(F.col("priority") == "critical").alias("critical"),
        F.count_if(F.col("last_deploy_status") == "ok").alias("deploy_ok"),
        F.count_if(F.col("last_deploy_status") == "failed").alias("deploy_failed"),
    )
    n_sites = sites.agg(F.count(F.lit(1))).scalar()
    collecting = sites.agg(F.count_if(F.col("customer_id").isNotNull())).scalar()
    return r.select(
        "*", n_sites.alias("sites"), collecting.alias("collecting"), (n_sites - collecting).alias("not_collecting")
    )


def _contains_ci(col, needle: str):
    return F.coalesce(F.lower(col).contains(needle.lower()), F.lit(False))


def router_directory(accepted: DataFrame, routers: DataFrame, customers: DataFrame, as_of, search: str = "") -> DataFrame:
    """Routers with customer name and online flag, searched and in console order."""
    names = customers.select("customer_id", F.col("name").alias("customer_name"))
    seen = accepted.filter(F.col("time") <= ts_lit(as_of)).groupBy("router_id").agg(F.max("time").alias("_seen"))
    rows = routers.join(names, "customer_id", "left").join(seen, "router_id", "left")
    if search:
        rows = rows.filter(
            _contains_ci(F.col("identity_name"), search)
            | _contains_ci(F.col("customer_name"), search)
            | _contains_ci(F.col("mgmt_host"), search)
        )
    rows = rows.select(
        "router_id",
        "identity_name",
        "customer_id",
        "customer_name",
        "mgmt_host",
        "priority",
        online_flag(F.col("_seen"), as_of).alias("online"),
    )
    total = rows.agg(F.count(F.lit(1))).scalar()
    ranked = global_position(
        rows, [F.col("customer_name").asc_nulls_last(), F.col("identity_name").asc(), F.col("router_id").asc()]
    )
    return ranked.withColumn("total", total)


def customer_directory(customers: DataFrame, routers: DataFrame, sites: DataFrame) -> DataFrame:
    """Customers with router and site counts and whether they may be deleted."""
    rc = routers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("routers"))
    sc = sites.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("sites"))
    rows = customers.join(rc, "customer_id", "left").join(sc, "customer_id", "left")
    rows = rows.select(
        "customer_id",
        "name",
        "address",
        F.coalesce("routers", F.lit(0)).alias("routers"),
        F.coalesce("sites", F.lit(0)).alias("sites"),
        ((F.coalesce("routers", F.lit(0)) == 0) & (F.coalesce("sites", F.lit(0)) == 0)).alias("deletable"),
    )
    return global_position(rows, [F.col("name").asc(), F.col("customer_id").asc()])


def site_directory(sites: DataFrame, customers: DataFrame) -> DataFrame:
    """Every site with display label and customer, assigned first."""
    names = customers.select("customer_id", F.col("name").alias("customer_name"))
    rows = sites.join(names, "customer_id", "left").withColumn("label", site_label(sites))
    assigned = F.col("customer_id").isNotNull()
    rows = rows.select(
        "site_id",
        "controller_id",
        "vendor",
        "site_name",
        "label",
        "customer_id",
        "customer_name",
        assigned.alias("assigned"),
    )
    order = [
        F.when(F.col("assigned"), 0).otherwise(1),
        F.col("customer_name").asc_nulls_last(),
        F.col("label").asc_nulls_last(),
        F.col("site_id").asc(),
    ]
    return global_position(rows, order)


def fleet_audit(accepted: DataFrame, routers: DataFrame, as_of) -> DataFrame:
    """Per router, configuration findings that silently break monitoring."""
    reported = latest_per_key(
        accepted.select(
            "router_id",
            "time",
            "push_id",
            F.transform(F.col("payload.interfaces"), lambda e: e["interface"]).alias("ifaces"),
            F.col("payload.router_id").alias("reported_name"),
        ),
        ["router_id"],
        ["time", "push_id"],
        as_of=as_of,
    )
    rows = routers.join(reported.select("router_id", "ifaces", "reported_name", F.lit(True).alias("_pushed")),
                        "router_id", "left")
    pushed = F.coalesce(F.col("_pushed"), F.lit(False))
    ifaces = F.coalesce(F.col("ifaces"), F.array().cast("array<string>"))

    def has(c):
        return F.array_contains(ifaces, c)

    wan_missing = pushed & F.col("wan_interface").isNotNull() & ~has(F.col("wan_interface"))
    backup_missing = pushed & F.col("wan_interface_backup").isNotNull() & ~has(F.col("wan_interface_backup"))
    no_wan = (
        F.coalesce(F.col("flow_enabled"), F.lit(False))
        & pushed
        & ~F.coalesce(has(F.col("wan_interface")), F.lit(False))
        & ~F.coalesce(has(F.col("wan_interface_backup")), F.lit(False))
    )
    whitespace = F.coalesce(F.col("identity_name").rlike(r"(?U)\s"), F.lit(False))
    drift = pushed & ~F.col("reported_name").eqNullSafe(F.col("identity_name"))
    unmanaged = F.col("mgmt_host").isNull() | (F.regexp_replace(F.col("mgmt_host"), r"(?U)^\s+|\s+$", "") == "")
    checks = [
        ("wan_missing", wan_missing),
        ("backup_missing", backup_missing),
        ("flow_no_wan", no_wan),
        ("name_whitespace", whitespace),
        ("name_drift", drift),
        ("unmanaged", unmanaged),
    ]
    findings = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return rows.select("router_id", "customer_id", F.explode(findings).alias("finding")).select(
        "router_id", "finding", "customer_id"
    )
