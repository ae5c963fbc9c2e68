"""Comparing DataFrames with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

TABLES = ("supplier_extract", "employee_extract", "employee_history", "employee_changes", "receipts", "day_end_receipts")


def norm(v):
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def rows_of(df) -> collections.Counter:
    # collect(), not toPandas(): the year-9999 sentinel overflows pandas timestamps.
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, source_dir: str) -> collections.Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return collections.Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, sql: str, source_dir: str) -> None:
    got, want = rows_of(df), duck_rows(sql, source_dir)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
