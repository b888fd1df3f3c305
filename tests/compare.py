"""Compare a Spark result with a DuckDB statement over the same exports."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "distribution_centers", "shop_products", "shop_users", "shop_orders",
    "order_items", "inventory_items", "web_events",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, [tuple(r) for r in cursor.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert equal column names and rows (as multisets unless ``ordered``); returns the row count."""
    names, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), (a, e)
    return len(actual)
