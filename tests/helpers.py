"""Comparison helpers: run expected-result SQL in DuckDB and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("netflow_v9", "event_logs", "snmp_traps", "metric_payloads", "flow_datagrams",
          "syslog_frames", "branch_flows")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "asDict"):
        return tuple(normal(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normal(v)) for k, v in value.items()))
    if value is not None and type(value).__name__ == "Decimal":
        return round(float(value), 6)
    return value


def rows_of_spark(df):
    return [tuple(normal(v) for v in row) for row in df.collect()]


def rows_of_sql(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        return [tuple(normal(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(got, want, ordered: bool = True):
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}\n{got[:5]}\n{want[:5]}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert same(g, w), f"row {i}: {g} != {w}"
