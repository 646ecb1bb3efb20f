"""Spark jobs against the DuckDB statements of what they return, over the sf0.01 tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from netpulse import jobs
from netpulse.plans.sql import available, sql_statement

TABLES = ["customers", "routers", "sites", "exporter_blocks", "ip_ranges", "router_pushes", "wifi_devices",
          "wifi_clients", "flow_records", "log_lines", "config_uploads", "form_posts"]


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = os.path.join(data_root, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("name", available())
def test_matches_statement(spark, duck, data_root, name):
    got_df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
    cols = got_df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in got_df.collect()), key=key)
    ref = duck.execute(sql_statement(name))
    ref_cols = [d[0] for d in ref.description]
    idx = [ref_cols.index(c) for c in cols]
    want = sorted((tuple(norm(r[i]) for i in idx) for r in ref.fetchall()), key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-6)
            else:
                assert a == b, (g, w)
