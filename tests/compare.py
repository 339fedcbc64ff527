"""Helpers that compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("video_init", "csv_files", "json_files", "change_events", "record_batches",
          "log_batches", "cursor_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return round(value, 4)
    if isinstance(value, _dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def sql_bag(folder: str, sql: str) -> Counter:
    return bag(duck(folder).execute(sql).fetchall())


def diff(a: Counter, b: Counter, n: int = 5):
    return list((a - b).items())[:n], list((b - a).items())[:n]
