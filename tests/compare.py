"""Comparing Spark results with expected rows, order-insensitively."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ["fact_order_line", "order_extract", "drop_files", "arrival_events", "partition_status"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(spark_df):
    return [tuple(_norm(v) for v in r) for r in spark_df.collect()]


def duck_rows(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
        return False
    return a == b


def assert_same_rows(got, want, tol: float = 0.011, limit: int = 5):
    """Same multiset of rows; floats equal within ``tol``."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:limit]}"
