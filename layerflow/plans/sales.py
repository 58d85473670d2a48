"""Sales jobs over the item dimension and the skewed sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators import join_plans, sales, tables
from layerflow.session import read_table


def daily_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per date, largest first."""
    return sales.daily_quantity(read_table(spark, data_dir, "product_sales"))


def cheap_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue from items priced below 10, largest first."""
    return sales.item_revenue(
        read_table(spark, data_dir, "product_sales"), read_table(spark, data_dir, "products"), max_price=10
    )


def skewed_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue over the whole sales-to-items join, largest first."""
    return sales.item_revenue(read_table(spark, data_dir, "product_sales"), read_table(spark, data_dir, "products"))


def cheap_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the Parquet table ``cheap_items`` from the items priced below 10."""
    return tables.create_table_as(spark, sales.cheap_items(read_table(spark, data_dir, "products")), "cheap_items")


def skewed_join_plan_report(spark: SparkSession, data_dir: str, parts: int = 16) -> DataFrame:
    """How the two revenue joins ran: which way each was joined, and into how many parts the hot item was split.

    Sales are joined row by row, without summing them per item first, so the
    item that most rows carry lands in one shuffle partition. The limits are set
    by the sales table's own size, so that a table of any size is treated as a
    large one is by default: items of up to an eighth of the sales' bytes may
    be broadcast once their size is known, and partitions larger than a
    ``parts``-th of the sales are split.
    """
    facts = read_table(spark, data_dir, "product_sales").select(F.col("s_item_id").cast("bigint").alias("i_item_id"), "s_quantity", "s_date")
    items = read_table(spark, data_dir, "products")
    n_bytes = 24 * facts.count()
    joins = {
        "cheap_item_revenue": (items.filter("i_price < 10"), str(n_bytes // 8)),
        "skewed_item_revenue": (items, "-1"),
    }
    rows = []
    for query, (dimension, broadcast_limit) in joins.items():
        with join_plans.settings(
            spark, autoBroadcastJoinThreshold="-1", adaptive__autoBroadcastJoinThreshold=broadcast_limit,
            adaptive__skewJoin__skewedPartitionThresholdInBytes=str(n_bytes // parts), shuffle__partitions=str(parts),
            adaptive__advisoryPartitionSizeInBytes=str(max(1, n_bytes // parts // 4)), adaptive__coalescePartitions__enabled="false",
        ):
            # Several map tasks, as a partition is split between the outputs of tasks.
            dealt = facts.repartition(parts)
            seen = join_plans.run_and_describe(dealt.join(dimension, "i_item_id").selectExpr("s_date", "s_quantity * i_price"))
        rows.append((query, n_bytes // 24, dimension.count(), *seen.values()))
    return spark.createDataFrame(
        rows, "query string, sales_rows bigint, item_rows bigint, planned_kind string, join_kind string, "
        "skewed_partitions bigint, splits bigint, joined_rows bigint",
    )
