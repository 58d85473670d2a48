"""Generated item and sales tables for trying joins over a skewed key at any size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_items(spark: SparkSession, n: int, seed: int = 0, num_partitions: int | None = None) -> DataFrame:
    """``n`` items ``i_item_id`` 0..n-1 with a price 0-999 from a seeded random draw."""
    ids = spark.range(0, n, numPartitions=num_partitions)
    return ids.select(
        F.col("id").alias("i_item_id"),
        F.floor(F.rand(seed) * 1000).cast("int").alias("i_price"),
    )


def generate_skewed_sales(
    spark: SparkSession,
    n: int,
    n_items: int,
    hot_key: int = 100,
    hot_share: float = 0.8,
    as_of: dt.date | str = "2020-12-31",
    seed: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` sales rows, ``hot_share`` of them on ``hot_key``.

    Quantity is 0-99 and the date one of the 360 days ending at ``as_of``. The
    rows are drawn per row id on the executors, so the table can be as large
    as the cluster allows; the same seed gives the same rows.
    """
    ids = spark.range(0, n, numPartitions=num_partitions)
    item = F.when(F.rand(seed) < hot_share, F.lit(hot_key)).otherwise(F.floor(F.rand(seed + 1) * n_items))
    return ids.select(
        item.cast("int").alias("s_item_id"),
        F.floor(F.rand(seed + 2) * 100).cast("int").alias("s_quantity"),
        F.date_sub(F.lit(str(as_of)).cast("date"), F.floor(F.rand(seed + 3) * 360).cast("int")).alias("s_date"),
    )
