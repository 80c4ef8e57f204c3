"""Helpers that compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["device_log", "patients", "sites", "context_files", "forecast_log"]


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.3f}"
    if isinstance(x, tuple):
        return tuple(_coarse(v) for v in x)
    return x


def _sort_key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    cols = rel.columns
    idx = [cols.index(c) for c in columns]
    rows = rel.fetchall()
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_sort_key)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, int | float) and isinstance(b, int | float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(df, con, sql, tol=1e-6):
    columns = df.columns
    got = spark_rows(df)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if not _close(g, w, tol):
            detail = [(i, a, b) for i, (a, b) in enumerate(zip(g, w)) if not _close(a, b, tol)]
            raise AssertionError(f"row differs in columns {str(detail)[:600]}\n spark  {str(g)[:300]}")
