"""Router pushes: validation, attribution by bearer token and fan-out.

A router posts one JSON document about every five minutes (metrics) and one a
day (firmware).  A push is accepted only when the whole document validates and
its bearer token names a known router; the token alone identifies the router,
the name inside the payload is informational.  One accepted metrics push fans
out into seven tables that share the push's arrival time:

    router_metrics, path_metrics, dhcp_pool_metrics, uplink_metrics,
    cpu_core_metrics, interface_metrics, health_metrics

The JSON is parsed once with an explicit schema whose leaves are all strings;
each leaf is then checked against its declared type, so a counter written as
"1 234" or "" rejects the push instead of silently becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.sources.tables import Lake

INT_RE = r"^-?[0-9]+(\.0*)?$"
FLOAT_RE = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?$"
TRUE_WORDS = ["true", "1", "yes", "on", "t", "y"]
FALSE_WORDS = ["false", "0", "no", "off", "f", "n"]

INTERFACE_COUNTERS = [
    "rx_fcs_error", "rx_too_short", "rx_too_long", "rx_overflow",
    "tx_collision", "tx_late_collision", "tx_underrun",
]

# Declared payload model: field -> (kind, required).
TOP_FIELDS = {
    "router_id": ("str", True),
    "rx_bytes": ("int", True),
    "tx_bytes": ("int", True),
    "uptime": ("str", True),
    "cpu_load_pct": ("float", False),
    "ram_used_bytes": ("int", False),
    "ram_total_bytes": ("int", False),
    "disk_used_bytes": ("int", False),
    "disk_total_bytes": ("int", False),
    "conntrack_count": ("int", False),
    "conntrack_max": ("int", False),
}
ARRAY_FIELDS = {
    "pings": {
        "target_name": ("str", True), "target_host": ("str", True),
        "rtt_min_ms": ("float", False), "rtt_avg_ms": ("float", False),
        "rtt_max_ms": ("float", False), "packet_loss_pct": ("float", False),
        "jitter_ms": ("float", False),
    },
    "dhcp_pools": {
        "pool_name": ("str", True), "total_addresses": ("count", True), "active_leases": ("count", True),
    },
    "uplinks": {
        "label": ("str", True), "interface": ("str", True),
        "rx_bytes": ("int", True), "tx_bytes": ("int", True),
    },
    "cpu_cores": {"core": ("str", True), "load_pct": ("float", True)},
    "interfaces": {
        "interface": ("str", True), "running": ("bool", False), "disabled": ("bool", False),
        **{c: ("int", False) for c in INTERFACE_COUNTERS},
    },
    "health": {"name": ("str", True), "value": ("str", False), "unit": ("str", False)},
}
FIRMWARE_FIELDS = {
    "router_id": ("str", True),
    "routeros_version": ("str", True),
    "current_firmware": ("str", True),
    "upgrade_firmware": ("str", False),
    "architecture": ("str", False),
    "board_name": ("str", False),
    "update_channel": ("str", False),
    "latest_routeros_version": ("str", False),
    "update_status": ("str", False),
}

_S = T.StringType()
CORRUPT = "_corrupt_record"


def _text_struct(names) -> T.StructType:
    return T.StructType([T.StructField(n, _S) for n in names])


METRICS_SCHEMA = T.StructType(
    [T.StructField(n, _S) for n in TOP_FIELDS]
    + [T.StructField(a, T.ArrayType(_text_struct(f))) for a, f in ARRAY_FIELDS.items()]
)
_SEALED_SCHEMA = T.StructType([T.StructField("doc", METRICS_SCHEMA), T.StructField("end", _S), T.StructField(CORRUPT, _S)])

_CASTS = {"int": "long", "count": "int", "float": "double"}

# Text fields that hold something else than text, and lists that are null: the
# parsed document no longer shows either.  Bodies in which this pattern finds such a
# field anywhere are looked at field by field.
_TEXT_NAMES = {n for fields in (TOP_FIELDS, *ARRAY_FIELDS.values()) for n, (kind, _) in fields.items() if kind == "str"}
_INITIALS = "".join(sorted({n[0] for n in (*_TEXT_NAMES, *ARRAY_FIELDS)}))
WRONG_KIND = rf'"(?=[{_INITIALS}])(?:(?:{"|".join(sorted(_TEXT_NAMES))})"\s*:\s*[^"\sn]|(?:{"|".join(ARRAY_FIELDS)})"\s*:\s*null)'


def _seal(body: Column) -> Column:
    return F.xxhash64(body).cast("string")


def _sealed(body: Column) -> Column:
    """The body as a field of a document that ends with the body's checksum.

    Parsers stop at the end of a document, whatever follows; the checksum is only
    found if nothing but the document is in the body.
    """
    return F.concat(F.lit('{"doc":'), body, F.lit(',"end":"'), _seal(body), F.lit('"}'))


def named_sender(body: Column) -> Column:
    """The router_id that a body gives, if the body is a JSON object with a text there."""
    def sender(v: Column) -> Column:
        end, name = F.try_variant_get(v, "$.end", "string"), F.variant_get(v, "$.doc.router_id", "string")
        return F.when((end == _seal(body)) & (F.schema_of_variant(F.variant_get(v, "$.doc.router_id", "variant")) == "STRING"), name)

    return F.element_at(F.transform(F.array(F.try_parse_json(_sealed(body))), sender), 1)


def _kind(v: str, name: str) -> str:
    return f"schema_of_variant(variant_get({v}, '$.{name}'))"


def _kinds_ok() -> Column:
    """Whether the text fields of the payload model in `body` hold texts and its lists are lists, each at its own place."""

    def texts(v: str, fields: dict) -> str:
        return " and ".join([f"coalesce({_kind(v, n)}, 'VOID') in ('STRING', 'VOID')" for n, (kind, _) in fields.items() if kind == "str"] or ["true"])

    lists = [
        f"({_kind('v', name)} is null or {_kind('v', name)} like 'ARRAY%' and forall(variant_get(v, '$.{name}', 'array<variant>'), e -> {texts('e', fields)}))"
        for name, fields in ARRAY_FIELDS.items()
    ]
    checks = " and ".join([texts("v", TOP_FIELDS), *lists])
    return F.expr(f"element_at(transform(array(try_parse_json(body)), v -> {checks}), 1)")


def _number(c: Column, kind: str) -> Column:
    """The number a text stands for, else NULL; whole numbers may be written as 12.0."""
    if kind != "float":
        c = F.when(c.contains("."), F.regexp_replace(c, r"\.0*$", "")).otherwise(c)
    return c.try_cast(_CASTS[kind])


def _leaf_ok(c: Column, kind: str, required: bool) -> Column:
    if kind == "str":
        ok = F.lit(True)
    elif kind == "bool":
        ok = F.lower(c).isin(TRUE_WORDS + FALSE_WORDS)
    elif kind == "float":
        ok = c.rlike(FLOAT_RE) & _number(c, kind).isNotNull()
    else:
        # Most whole numbers are written as Spark writes them; only others need the pattern.
        ok = c.try_cast(_CASTS[kind]).cast("string").eqNullSafe(c) | (c.rlike(INT_RE) & _number(c, kind).isNotNull())
    return (c.isNotNull() & ok) if required else (c.isNull() | ok)


def _typed(c: Column, kind: str) -> Column:
    if kind == "str":
        return c
    if kind == "bool":
        return F.when(F.lower(c).isin(TRUE_WORDS), True).when(F.lower(c).isin(FALSE_WORDS), False)
    return _number(c, kind)


def _element_check(fields):
    def check(e):
        cond = F.lit(True)
        for name, (kind, req) in fields.items():
            cond = cond & _leaf_ok(e[name], kind, req)
        return cond

    return check


def _element_typed(fields):
    def typed(e):
        return F.struct(*[_typed(e[n], k).alias(n) for n, (k, _) in fields.items()])

    return typed


def _payload_ok(p: Column) -> Column:
    ok = F.lit(True)
    for name, (kind, req) in TOP_FIELDS.items():
        ok = ok & _leaf_ok(p[name], kind, req)
    for arr, fields in ARRAY_FIELDS.items():
        ok = ok & F.coalesce(F.forall(p[arr], _element_check(fields)), F.lit(True))
    return F.coalesce(ok, F.lit(False))


def bearer_token(authorization: Column) -> Column:
    """Token of an 'Authorization: Bearer <token>' header (case-sensitive prefix), else NULL."""
    return F.when(authorization.startswith("Bearer "), F.substring(authorization, 8, 1 << 30))


def _attribute(df: DataFrame, routers: DataFrame) -> DataFrame:
    """Join the token's router; rows keep an outcome column."""
    tokens = routers.select(F.col("auth_token").alias("_token"), F.col("router_id"))
    with_token = df.withColumn("_token", bearer_token(F.col("authorization")))
    return with_token.join(tokens, "_token", "left").withColumn(
        "outcome",
        F.when(F.col("outcome").isNotNull(), F.col("outcome"))
        .when(F.col("_token").isNull(), F.lit("missing_token"))
        .when(F.col("router_id").isNull(), F.lit("unknown_token"))
        .otherwise(F.lit("accepted")),
    ).withColumn("router_id", F.when(F.col("outcome") == "accepted", F.col("router_id"))).drop("_token")


def attributed_pushes(rows: DataFrame, routers: DataFrame) -> DataFrame:
    """Read pushes with the routers that their tokens name now; only accepted ones keep their payload."""
    found = _attribute(rows, routers)
    return found.withColumn("payload", F.when(F.col("outcome") == "accepted", F.col("payload"))).select(*METRICS_COLUMNS)


def parse_metrics_pushes(pushes: DataFrame, routers: DataFrame) -> DataFrame:
    """One row per metrics push_id: push_id, time, outcome, router_id, payload.

    `outcome` is 'accepted', 'invalid_json', 'invalid_payload', 'missing_token'
    or 'unknown_token' (checked in that order, body before credentials).
    `payload` holds the typed document for accepted pushes.
    """
    # Repeats go first: the shuffle by push_id moves short texts instead of
    # typed documents, and parsing runs on all cores however few files landed.
    rows = read_metrics_pushes(pushes.dropDuplicates(["push_id"]))
    return attributed_pushes(rows, routers)


METRICS_COLUMNS = ["push_id", "time", "outcome", "router_id", "payload"]


def read_metrics_pushes(pushes: DataFrame) -> DataFrame:
    """Typed documents of metrics pushes and what is wrong with them, before their tokens are looked up."""
    return (
        pushes.filter(F.col("endpoint") == "metrics")
        .select("push_id", F.col("received_at").alias("time"), "authorization", "body")
        .withColumn("whole", F.from_json(_sealed(F.col("body")), _SEALED_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}))
        .withColumn("p", F.col("whole.doc"))
        .withColumn(
            "outcome",
            F.when(
                F.col("p").isNull() | F.col(f"whole.{CORRUPT}").isNotNull() | ~F.col("whole.end").eqNullSafe(_seal(F.col("body"))),
                F.lit("invalid_json"),
            )
            .when(~_payload_ok(F.col("p")), F.lit("invalid_payload"))
            .when(F.when(F.col("body").rlike(WRONG_KIND), ~F.coalesce(_kinds_ok(), F.lit(False))).otherwise(False), F.lit("invalid_payload")),
        )
        .withColumn("payload", _typed_payload(F.col("p")))
        .drop("whole", "p", "body")
    )


def _typed_payload(p: Column) -> Column:
    return F.struct(
        *[_typed(p[n], k).alias(n) for n, (k, _) in TOP_FIELDS.items()],
        *[F.transform(p[a], _element_typed(f)).alias(a) for a, f in ARRAY_FIELDS.items()],
    )


def _read_pushes(lake: Lake) -> DataFrame:
    return lake.stored(
        "metrics_pushes", "router_pushes", lambda new: read_metrics_pushes(new.dropDuplicates(["push_id"])), "time", unique=("push_id",)
    )


def metrics_ingest(lake: Lake) -> DataFrame:
    """Metrics pushes of a lake, each with the router that has its token now."""
    return attributed_pushes(_read_pushes(lake), lake.routers)


def accepted_pushes(lake: Lake) -> DataFrame:
    """Accepted pushes only; their documents are read no further than a job needs."""
    tokens = lake.routers.select(F.col("auth_token").alias("_token"), "router_id")
    good = _read_pushes(lake).filter(F.col("outcome").isNull()).withColumn("_token", bearer_token(F.col("authorization")))
    return good.join(tokens, "_token").select("push_id", "time", F.lit("accepted").alias("outcome"), "router_id", "payload")


def metrics_ingest_outcomes(lake: Lake) -> DataFrame:
    """push_id, time, outcome, router_id for every metrics push."""
    return metrics_ingest(lake).select("push_id", "time", "outcome", "router_id")


# ---------------------------------------------------------------- fan-out


def router_metrics(accepted: DataFrame) -> DataFrame:
    p = F.col("payload")
    return accepted.select(
        "time",
        "router_id",
        "push_id",
        p["rx_bytes"].alias("rx_bytes"),
        p["tx_bytes"].alias("tx_bytes"),
        p["uptime"].alias("uptime"),
        p["cpu_load_pct"].alias("cpu_load_pct"),
        p["ram_used_bytes"].alias("ram_used_bytes"),
        p["ram_total_bytes"].alias("ram_total_bytes"),
        p["disk_used_bytes"].alias("disk_used_bytes"),
        p["disk_total_bytes"].alias("disk_total_bytes"),
        p["conntrack_count"].alias("conntrack_count"),
        p["conntrack_max"].alias("conntrack_max"),
        p["router_id"].alias("reported_name"),
    )


def _elements(accepted: DataFrame, array: str) -> DataFrame:
    return accepted.select("time", "router_id", "push_id", F.inline(F.col("payload")[array]))


def path_metrics(accepted: DataFrame) -> DataFrame:
    return _elements(accepted, "pings")


def dhcp_pool_metrics(accepted: DataFrame) -> DataFrame:
    e = _elements(accepted, "dhcp_pools")
    util = F.when(
        F.col("total_addresses") > 0,
        F.bround(F.lit(100.0) * F.col("active_leases") / F.col("total_addresses"), 1),
    ).otherwise(F.lit(0.0))
    return e.select(
        "time", "router_id", "push_id", "pool_name",
        "total_addresses",
        "active_leases",
        util.alias("utilization_pct"),
    )


def uplink_metrics(accepted: DataFrame) -> DataFrame:
    e = _elements(accepted, "uplinks")
    return e.select(
        "time", "router_id", "push_id",
        F.col("label").alias("uplink_label"),
        F.col("interface").alias("interface_name"),
        "rx_bytes", "tx_bytes",
    )


def cpu_core_metrics(accepted: DataFrame) -> DataFrame:
    e = _elements(accepted, "cpu_cores")
    return e.select("time", "router_id", "push_id", F.col("core").alias("core_name"), "load_pct")


def interface_metrics(accepted: DataFrame) -> DataFrame:
    e = _elements(accepted, "interfaces")
    return e.select(
        "time", "router_id", "push_id", F.col("interface").alias("interface_name"),
        "running", "disabled", *INTERFACE_COUNTERS,
    )


def health_metrics(accepted: DataFrame) -> DataFrame:
    e = _elements(accepted, "health")
    return e.select("time", "router_id", "push_id", F.col("name").alias("gauge_name"), "value", "unit")


FANOUT = {
    "router_metrics": router_metrics,
    "path_metrics": path_metrics,
    "dhcp_pool_metrics": dhcp_pool_metrics,
    "uplink_metrics": uplink_metrics,
    "cpu_core_metrics": cpu_core_metrics,
    "interface_metrics": interface_metrics,
    "health_metrics": health_metrics,
}


def metric_table(lake: Lake, name: str) -> DataFrame:
    """One of the seven fan-out tables, computed from the lake's pushes."""
    return FANOUT[name](accepted_pushes(lake))


# ---------------------------------------------------------------- firmware

_FW_SCHEMA = T.StructType([T.StructField(n, _S) for n in FIRMWARE_FIELDS] + [T.StructField(CORRUPT, _S)])


def parse_firmware_pushes(pushes: DataFrame, routers: DataFrame) -> DataFrame:
    """One row per firmware push_id with outcome and, when accepted, the report.

    A report needs string router_id, routeros_version and current_firmware; the
    other fields must be absent, NULL or strings.  Types are read from a
    Variant parse so a number where a string belongs rejects the report.
    """
    rows = (
        pushes.filter(F.col("endpoint") == "firmware")
        .select("push_id", "received_at", "authorization", "body")
        .dropDuplicates(["push_id"])
        .withColumn("whole", F.try_parse_json(_sealed(F.col("body"))))
        .withColumn("v", F.when(F.expr("variant_get(whole, '$.end', 'string')") == _seal(F.col("body")), F.expr("variant_get(whole, '$.doc')")))
    )
    is_object = F.expr("schema_of_variant(v)").startswith("OBJECT")
    ok = F.coalesce(is_object, F.lit(False))
    fields = []
    for name, (_, required) in FIRMWARE_FIELDS.items():
        sub = F.expr(f"variant_get(v, '$.{name}')")
        kind = F.expr(f"schema_of_variant(variant_get(v, '$.{name}'))")
        present = sub.isNotNull() & (kind != "VOID")
        is_text = kind == "STRING"
        cond = (present & is_text) if required else (~present | is_text)
        ok = ok & F.coalesce(cond, F.lit(not required))
        fields.append(F.when(present & is_text, F.expr(f"variant_get(v, '$.{name}', 'string')")).alias(name))
    rows = rows.select(
        "push_id",
        F.col("received_at").alias("time"),
        "authorization",
        F.when(F.col("v").isNull(), F.lit("invalid_json")).when(~ok, F.lit("invalid_payload")).alias("outcome"),
        F.struct(*fields).alias("fw"),
    )
    rows = _attribute(rows, routers)
    return rows.select("push_id", "time", "outcome", "router_id", "fw")


def firmware_ingest(pushes: DataFrame, routers: DataFrame) -> DataFrame:
    """Accepted firmware reports: one row per push_id, fields as given."""
    parsed = parse_firmware_pushes(pushes, routers)
    return parsed.filter(F.col("outcome") == "accepted").select(
        "push_id",
        "time",
        "router_id",
        *[F.col("fw")[n].alias(n) for n in FIRMWARE_FIELDS if n != "router_id"],
    )


def firmware_rejects(pushes: DataFrame, routers: DataFrame) -> DataFrame:
    """Quarantine: rejected firmware reports with their reason."""
    parsed = parse_firmware_pushes(pushes, routers)
    return parsed.filter(F.col("outcome") != "accepted").select("push_id", "time", F.col("outcome").alias("reason"))
