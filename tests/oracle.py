"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["order_log", "fact_orders", "dim_customers", "dim_restaurants", "dim_riders", "order_items", "order_routes"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return _num(float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return _num(v)
    if isinstance(v, int):
        return _num(float(v)) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _num(x: float):
    if x == 0:
        return 0.0
    return float(f"{x:.9g}")


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(tables_dir, sql)
    assert s_names == d_names, f"columns differ: {s_names} vs {d_names}"
    a = Counter(tuple(canon(v) for v in r) for r in s_rows)
    b = Counter(tuple(canon(v) for v in r) for r in d_rows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}\nonly in spark: {only_s}\nonly in sql: {only_d}"
        )
