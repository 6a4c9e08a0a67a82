"""Comparing a job's DataFrame with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import importlib
import inspect
import math
import os

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}") if isinstance(x, float) else (1, str(x))
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, spark_cols, duck_rows, duck_cols) -> str | None:
    """None when both hold the same multiset of rows, else a short description."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return f"columns differ: {spark_cols} vs {duck_cols}"
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing row: {a} vs {b}"
    return None


def check(spark, fn, sql: str, folder: str) -> str | None:
    df = fn(spark, folder)
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck_connection(folder)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    return compare(spark_rows, df.columns, res.fetchall(), duck_cols)
