"""Helpers for comparing Spark results with DuckDB statements and plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        rounded = round(value, 6)
        return 0.0 if rounded == 0 else rounded
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con.execute(sql).fetchall()


def assert_same_rows(got, want):
    g, w = as_multiset(got), as_multiset(want)
    assert g == w, f"extra={list((g - w).items())[:3]} missing={list((w - g).items())[:3]}"
