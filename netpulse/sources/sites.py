"""Controller site discovery and router inventory import, as table upserts.

Site lists come either flat (`{"data": [{"name", "desc"}]}`) or as a group
tree in which sites are `BUILDING` nodes at any depth.  Sites upsert on
(controller_id, site_name); a discovered NULL label never overwrites a
stored one.  Router inventory rows upsert on identity_name with defaults for
port, WAN interface and priority; updates keep the stored token and customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.functions.text import strip
from netpulse.operators.ranking import global_position
from netpulse.sources.storage import computed_once

SITE_LIST_SCHEMA = T.StructType(
    [T.StructField("data", T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                                      T.StructField("desc", T.StringType())])))]
)


def flat_site_lists(lists: DataFrame) -> DataFrame:
    """(controller_id, site_name, site_desc, seen_at) from flat site-list bodies."""
    parsed = lists.select("controller_id", F.col("received_at").alias("seen_at"),
                          F.from_json("body", SITE_LIST_SCHEMA).alias("p"))
    return parsed.select("controller_id", "seen_at", F.inline(F.col("p.data"))).select(
        "controller_id", F.col("name").alias("site_name"), F.col("desc").alias("site_desc"), "seen_at"
    ).filter(F.col("site_name").isNotNull())


def building_nodes(trees: DataFrame) -> DataFrame:
    """(controller_id, site_name, site_desc, seen_at) for every BUILDING node of group trees.

    The tree is walked level by level with variant_explode: each level keeps
    the object and array children of the previous one, so the work is the
    size of the tree and no recursion runs in Python.  Each level is
    computed once; the loop stops at the first empty one, however deep it is.
    """
    frontier = trees.select("controller_id", F.col("received_at").alias("seen_at"),
                            F.parse_json("body").alias("v"))
    found = None
    while True:
        kind = F.expr("schema_of_variant(v)")
        is_obj = kind.startswith("OBJECT")
        gid = F.expr("try_variant_get(v, '$.groupId', 'string')")
        name = F.expr("try_variant_get(v, '$.name', 'string')")
        hits = frontier.filter(
            is_obj & (F.expr("try_variant_get(v, '$.type', 'string')") == "BUILDING") & gid.isNotNull() & (gid != "")
        ).select(
            "controller_id",
            gid.alias("site_name"),
            F.when(name.isNotNull() & (name != ""), name).otherwise(gid).alias("site_desc"),
            "seen_at",
        )
        found = hits if found is None else found.unionByName(hits)
        frontier = computed_once(_children(frontier))
        if frontier.isEmpty():
            break
    return found


def _children(frontier: DataFrame) -> DataFrame:
    """Object and array children of the frontier's object and array nodes."""
    return frontier.sparkSession.sql(
        "SELECT f.controller_id, f.seen_at, c.value AS v "
        "FROM {frontier} f, LATERAL variant_explode(f.v) AS c "
        "WHERE schema_of_variant(c.value) LIKE 'OBJECT%' OR schema_of_variant(c.value) LIKE 'ARRAY%'",
        frontier=frontier,
    )


def site_discovery(stored: DataFrame, discovered: DataFrame) -> DataFrame:
    """Upsert discovered (controller_id, site_name, site_desc, seen_at) into stored sites.

    Per key the latest discovery decides the label, but a NULL label keeps
    the stored one.  New sites get ids after the largest stored id and no
    customer (collection starts only once a site is assigned).
    """
    latest = discovered.groupBy("controller_id", "site_name").agg(
        F.max_by("site_desc", F.struct(F.col("site_desc").isNotNull(), "seen_at")).alias("_desc_any"),
        F.max_by("site_desc", "seen_at").alias("_desc_last"),
        F.min("seen_at").alias("_first_seen"),
    )
    # The newest discovery's label, unless it is NULL: then the newest non-NULL one.
    latest = latest.withColumn("new_desc", F.coalesce(F.col("_desc_last"), F.col("_desc_any")))
    key = ["controller_id", "site_name"]
    merged = stored.join(latest.select(*key, "new_desc"), key, "left").withColumn(
        "site_desc", F.coalesce(F.col("new_desc"), F.col("site_desc"))
    ).drop("new_desc")
    added = latest.join(stored.select(*key), key, "left_anti")
    base = stored.agg(F.coalesce(F.max("site_id"), F.lit(0))).scalar()
    numbered = global_position(added, [F.col("controller_id"), F.col("site_name")], "_n")
    vendor = stored.groupBy("controller_id").agg(F.max("vendor").alias("vendor"))
    inserted = (
        numbered.join(vendor, "controller_id", "left")
        .select(
            (base + F.col("_n")).cast("long").alias("site_id"),
            "controller_id", "vendor", "site_name",
            F.col("new_desc").alias("site_desc"),
            F.lit(None).cast("long").alias("customer_id"),
            F.col("_first_seen").alias("discovered_at"),
        )
    )
    return merged.select(*inserted.columns).unionByName(inserted)


# ------------------------------------------------------------------ inventory

INVENTORY_COLUMNS = [
    "identity_name", "mgmt_host", "mgmt_port", "admin_user", "admin_password", "customer_id",
    "wan_interface", "wan_interface_backup", "use_ssl", "priority",
]


def _blank_null(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit("")) != "", c)


def inventory_rows(csv_rows: DataFrame) -> DataFrame:
    """Typed inventory rows with the import defaults applied."""
    return csv_rows.select(
        F.col("identity_name"),
        F.col("mgmt_host"),
        F.coalesce(_blank_null(F.col("mgmt_port")).try_cast("int"), F.lit(8728)).alias("mgmt_port"),
        _blank_null(F.col("customer_id")).try_cast("long").alias("customer_id"),
        F.coalesce(_blank_null(F.col("wan_interface")), F.lit("ether1")).alias("wan_interface"),
        _blank_null(F.col("wan_interface_backup")).alias("wan_interface_backup"),
        F.lower(strip(F.coalesce(F.col("use_ssl"), F.lit("")))).isin("1", "true", "yes").alias("use_ssl"),
        F.when(F.lower(strip(F.coalesce(F.col("priority"), F.lit("")))) == "critical", "critical")
        .otherwise("standard").alias("priority"),
    ).filter(F.col("identity_name").isNotNull())


def inventory_import(stored: DataFrame, csv_rows: DataFrame, token_salt: str) -> DataFrame:
    """Upsert inventory rows into routers on identity_name.

    Updated routers keep their auth_token and customer; new routers get the
    row's customer and a token derived from `token_salt` and the name.  The
    last row of a name in the file wins.  Credentials are not carried into
    the result.
    """
    rows = inventory_rows(csv_rows).withColumn("_row", F.monotonically_increasing_id())
    fields = [c for c in rows.columns if c not in ("identity_name", "_row")]
    rows = (
        rows.groupBy("identity_name")
        .agg(F.max_by(F.struct(*fields), "_row").alias("_v"))
        .select("identity_name", "_v.*")
    )
    updatable = ["mgmt_host", "mgmt_port", "wan_interface", "wan_interface_backup", "use_ssl", "priority"]
    upd = rows.select("identity_name", *[F.col(c).alias(f"_new_{c}") for c in updatable])
    merged = stored.join(upd, "identity_name", "left")
    for c in updatable:
        merged = merged.withColumn(c, F.when(F.col("_new_mgmt_port").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)))
    merged = merged.drop(*[f"_new_{c}" for c in updatable])
    added = rows.join(stored.select("identity_name"), "identity_name", "left_anti")
    base = stored.agg(F.coalesce(F.max("router_id"), F.lit(0))).scalar()
    numbered = global_position(added, [F.col("identity_name")], "_n")
    token = F.substring(F.sha2(F.concat(F.lit(token_salt), F.col("identity_name")), 256), 1, 48)
    inserted = (
        numbered.select(
            (base + F.col("_n")).cast("long").alias("router_id"),
            "customer_id", "identity_name", token.alias("auth_token"),
            *updatable, F.lit(False).alias("flow_enabled"),
        )
    )
    for f in stored.schema.fields:
        if f.name not in inserted.columns:
            inserted = inserted.withColumn(f.name, F.lit(None).cast(f.dataType))
    return merged.select(*stored.columns).unionByName(inserted.select(*stored.columns))
