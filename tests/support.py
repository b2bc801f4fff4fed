"""Helpers shared by the tests: DuckDB views over raw tables and multiset comparison."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

RAW_TABLES = ["src_brand", "src_category", "src_product", "src_stock", "src_stores", "src_transaction"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def duck_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """DuckDB views over pandas frames, one per raw table name."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(f"_{name}", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con


def norm(value):
    if isinstance(value, decimal.Decimal):
        return ("decimal", value.normalize())
    if isinstance(value, float):
        return ("float", round(value, 9))
    if isinstance(value, datetime.datetime):
        return ("ts", value.isoformat())
    if isinstance(value, datetime.date):
        return ("date", value.isoformat())
    return value


def rows(records) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in records)


def assert_same_rows(spark_rows, sql_rows, label=""):
    left, right = rows(spark_rows), rows(sql_rows)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_sql = list((right - left).elements())[:5]
        raise AssertionError(f"{label}: only in Spark {only_spark}; only in SQL {only_sql}")
