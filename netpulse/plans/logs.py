"""Log search and log-based alert rules.

Selectors filter by label equality, whole-value label patterns and
case-sensitive substrings.  Alert rules count a stream's matching lines over a
trailing window (t - range, t] evaluated at every whole minute; each line is
replicated into the minutes whose window holds it, so the work grows with the
lines, not with the number of evaluation points.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netpulse.functions.timecols import to_micros

STREAM_LABELS = ["job", "host", "container", "severity", "level"]


def _label_eq(name: str, value: str) -> Column:
    return F.coalesce(F.col(name) == value, F.lit(False))


def _label_match(name: str, pattern: str) -> Column:
    return F.coalesce(F.col(name).rlike(f"^(?:{pattern})$"), F.lit(False))


def log_search(
    logs: DataFrame,
    routers: DataFrame,
    equals: dict[str, str] | None = None,
    matches: dict[str, str] | None = None,
    contains: list[str] | None = None,
) -> DataFrame:
    """Matching log lines; router logs are linked to their router by exact host name."""
    cond = F.lit(True)
    for k, v in (equals or {}).items():
        cond = cond & _label_eq(k, v)
    for k, v in (matches or {}).items():
        cond = cond & _label_match(k, v)
    for s in contains or []:
        cond = cond & F.coalesce(F.col("message").contains(s), F.lit(False))
    names = routers.select(F.col("identity_name").alias("host"), "router_id")
    return (
        logs.filter(cond)
        .join(names, "host", "left")
        .select("ts", "host", "severity", "level", "message", "router_id")
    )


@dataclass(frozen=True)
class AlertRule:
    name: str
    window_minutes: int
    threshold: int
    equals: dict = field(default_factory=dict)
    matches: dict = field(default_factory=dict)
    contains: tuple = ()

    def predicate(self) -> Column:
        cond = F.lit(True)
        for k, v in self.equals.items():
            cond = cond & _label_eq(k, v)
        for k, v in self.matches.items():
            cond = cond & _label_match(k, v)
        for s in self.contains:
            cond = cond & F.coalesce(F.col("message").contains(s), F.lit(False))
        return cond


# The documented alert rules.
DEFAULT_RULES = (
    AlertRule("link_down", 5, 0, equals={"job": "mikrotik_syslog"}, contains=("link down",)),
    AlertRule("ppp_flap", 15, 5, equals={"job": "mikrotik_syslog"}, contains=("ppp", "terminating")),
    AlertRule(
        "collector_errors", 5, 0,
        equals={"job": "docker_containers"}, matches={"container": ".*collector.*"}, contains=("error",),
    ),
)


def _rule_hits(logs: DataFrame, rule: AlertRule) -> DataFrame:
    """Each matching line replicated into the evaluation minutes t with ts in (t - w, t]."""
    minute = 60_000_000
    ts = F.unix_micros(F.col("ts"))
    first_t = ts + F.pmod(F.lit(minute) - F.pmod(ts, F.lit(minute)), F.lit(minute))
    last_t = ts + F.lit(rule.window_minutes * minute) - F.lit(1)
    return logs.filter(rule.predicate()).select(
        F.lit(rule.name).alias("rule"),
        F.explode(F.sequence(first_t, last_t - F.pmod(last_t - first_t, F.lit(minute)), F.lit(minute))).alias("_t"),
        *STREAM_LABELS,
    )


def log_alerts(logs: DataFrame, start, end, rules=DEFAULT_RULES) -> DataFrame:
    """(rule, t, stream labels, count) where a rule's trailing count exceeds its threshold.

    Evaluation minutes run from `start` + 1 minute to `end`, inclusive.
    """
    lo = to_micros(start) + 60_000_000
    hi = to_micros(end)
    parts = []
    for rule in rules:
        hits = _rule_hits(logs, rule).filter(F.col("_t").between(lo, hi))
        counted = (
            hits.groupBy("rule", "_t", *STREAM_LABELS)
            .agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > rule.threshold)
        )
        parts.append(counted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.timestamp_micros(F.col("_t")).alias("t"), *STREAM_LABELS, "count")
