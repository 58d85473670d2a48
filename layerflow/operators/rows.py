"""Counting, previewing and ordering row sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key, as ``count`` (a partial count runs before the shuffle)."""
    return df.groupBy(*keys).agg(F.count("*").alias("count"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df`` as ``row_count``."""
    return df.agg(F.count("*").alias("row_count"))


def count_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [
        count_rows(df).select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def preview_rows(df: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows; with an ordering, the first ``n`` under it.

    An ordered preview is a top-k: every task keeps only its best ``n`` rows,
    so no task sorts the whole table.
    """
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


def sort_by_text(df: DataFrame, col: str) -> DataFrame:
    """Global ascending sort on a string column, NULL first, in code-point order.

    The order among equal values is open, so a hash of the whole row breaks
    ties: range partitioning can then split a value shared by many rows over
    several tasks instead of giving them all to one.
    """
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return df.orderBy(F.col(col).asc_nulls_first(), tie)


def sort_by_total(df: DataFrame, col: str) -> DataFrame:
    """Sort groups by an aggregate, largest first; ties are left open."""
    return df.orderBy(F.col(col).desc())


def filter_rows(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate is true; rows where it is NULL are dropped, as in ``WHERE``."""
    return df.filter(F.expr(predicate))


def flatten_record(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """Promote the fields of struct column ``col`` to columns, keeping only ``keep`` besides."""
    return df.select(*(keep or []), f"{col}.*")
