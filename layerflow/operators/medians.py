"""Exact medians per group, with any number of rows in a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerflow.session import run_folder


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys of which NULL equals NULL; the left side's key columns stay."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    return left.join(renamed, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys], how).drop(*[f"_right_{k}" for k in keys])


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The median of ``value`` per group of ``keys`` as ``median``; for an even number of rows, the mean of the middle two.

    Equal values are counted first, then sorted by group and value over many
    ranges, so one group's rows spread over tasks. Only how many rows each range
    has of a group is added up across ranges. NULL is a key of its own; ``value``
    has no NULLs.
    """
    spark, stored = df.sparkSession, run_folder(df.sparkSession, "medians")
    counted = df.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    counted.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id()).write.parquet(stored)
    values = spark.read.parquet(stored)
    in_order = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy(*keys, "_range").agg(F.sum("_n").alias("_of_range")).select(
        *keys, "_range", F.coalesce(F.sum("_of_range").over(in_order), F.lit(0)).alias("_before"),
        F.sum("_of_range").over(Window.partitionBy(*keys)).alias("_rows"),
    )
    placed = join_null_safe(values, ranges, [*keys, "_range"])
    within = Window.partitionBy(*keys, "_range").orderBy(value)
    last = F.col("_before") + F.sum("_n").over(within)
    placed = placed.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)
    low, high = F.floor((F.col("_rows") + 1) / 2), F.floor((F.col("_rows") + 2) / 2)
    middle = placed.filter((F.col("_first") <= high) & (F.col("_last") >= low))
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias("median"))
