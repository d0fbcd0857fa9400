"""Comparing a Spark result with rows from DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["datasets", "services", "records", "uploads", "payloads", "endpoints", "samples", "lineitem", "orders", "customer", "nation", "region"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def as_multiset(rows, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_df, duck_rows, digits=9, show=5):
    """Empty string when equal as multisets, else a short description."""
    left = as_multiset(spark_df.collect(), digits)
    right = as_multiset(duck_rows, digits)
    if left == right:
        return ""
    only_l = list((left - right).items())[:show]
    only_r = list((right - left).items())[:show]
    return f"spark-only {sum((left - right).values())}: {only_l}\nduckdb-only {sum((right - left).values())}: {only_r}"
