"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb

TABLE_NAMES = [
    "src_categories", "src_sellers", "src_users", "src_products", "src_orders", "src_order_items",
    "raw_orders", "raw_order_items", "raw_late_items", "csv_users", "csv_orders", "csv_order_items",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with one view per table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("d", value.normalize() if value == value else value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("d", decimal.Decimal(value).normalize())
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if value is None:
        return ("n", None)
    return ("s", value)


def _sort_key(row):
    return tuple((0, "") if v[1] is None else (1, str(v[1]) if v[0] != "f" else f"{round(v[1], 6):.6f}")
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a[0] == "f" or b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is None and b[1] is None
        x, y = float(a[1]), float(b[1])
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False) -> int:
    """Assert equal column names and equal rows (as a multiset unless ordered)."""
    names, expected = run_sql(folder, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    want = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if not all(_close(a, b) for a, b in zip(g, w)):
            raise AssertionError(f"row {i} differs:\n spark  {g}\n duckdb {w}")
    return len(got)


def strip_comments(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)
