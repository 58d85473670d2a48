"""Sales analytics over a fact table whose rows pile onto one hot item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.operators.rows import sort_by_total


def daily_quantity(sales: DataFrame) -> DataFrame:
    """``sum(s_quantity)`` as ``q`` per sale date, largest first."""
    daily = sales.groupBy("s_date").agg(F.sum("s_quantity").cast("bigint").alias("q"))
    return sort_by_total(daily, "q")


def item_revenue(
    sales: DataFrame,
    items: DataFrame,
    max_price: int | None = None,
) -> DataFrame:
    """Daily ``sum(s_quantity * i_price)`` over sales joined to their items.

    ``max_price`` keeps items priced strictly below it (NULL prices fail).
    Sales are first summed per date and item. The partial sums fold the hot
    item's rows to one row per date in each task before anything is shuffled,
    so the join that follows meets no hot key, whether Spark broadcasts the
    items or shuffles both sides.

    Because an item has one price, the sum of quantity times price over a
    (date, item) group is that price times the group's summed quantity, with
    the same NULL behaviour: NULL quantities are skipped and a NULL price makes
    the group's product NULL.
    """
    dim = items.select(F.col("i_item_id").cast("bigint").alias("_item"), "i_price")
    if max_price is not None:
        dim = dim.filter(F.col("i_price") < max_price)
    fact = sales.select(F.col("s_item_id").cast("bigint").alias("_item"), "s_quantity", "s_date")
    per_item_day = fact.groupBy("s_date", "_item").agg(F.sum("s_quantity").cast("bigint").alias("s_quantity"))
    joined = per_item_day.join(dim, "_item", "inner")
    revenue = F.col("s_quantity") * F.col("i_price")
    daily = joined.groupBy("s_date").agg(F.sum(revenue).cast("bigint").alias("total_sales"))
    return sort_by_total(daily, "total_sales")


def cheap_items(items: DataFrame, max_price: int = 10) -> DataFrame:
    """Items priced strictly below ``max_price``; NULL prices are excluded."""
    return items.filter(F.col("i_price") < max_price)
