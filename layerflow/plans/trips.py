"""Batch trip jobs over stored tables: each takes a session and the folder of tables.

The folder holds one Parquet file per table (``yellow_trips``, ``green_trips``,
``taxi_zones``, ``refined_trips`` ...). Every job reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.times import filter_time_range, parse_time_text, trip_minutes
from layerflow.operators import trips
from layerflow.operators.rows import count_by, count_tables, preview_rows, sort_by_text
from layerflow.session import read_table, use_utc


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.bronze_from_feeds(
        read_table(spark, data_dir, "yellow_trips"),
        read_table(spark, data_dir, "green_trips"),
    )


def trip_route_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow and green trips to route totals in one plan.

    Equals the streaming pipeline's gold table when all input arrives in one
    micro-batch and silver starts empty.
    """
    use_utc(spark)
    silver = trips.refine_trips(_bronze(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))
    return trips.route_totals(silver)


def trip_refine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips of both feeds refined to the silver layout."""
    use_utc(spark)
    return trips.refine_trips(_bronze(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))


def feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow landing rows tagged 'yellow' with shared time column names."""
    return trips.normalize_feed(read_table(spark, data_dir, "yellow_trips"), "yellow")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized yellow and green feeds appended by column name into bronze."""
    return _bronze(spark, data_dir)


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow pickup and dropoff text with their parsed timestamps and pickup date."""
    use_utc(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    pickup = parse_time_text(F.col("tpep_pickup_datetime"))
    dropoff = parse_time_text(F.col("tpep_dropoff_datetime"))
    return yellow.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        pickup.alias("pickup_time"),
        dropoff.alias("dropoff_time"),
        F.to_date(pickup).alias("pickup_date"),
    )


def trip_minutes_calc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-minute duration of every yellow trip from its raw time text."""
    use_utc(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    return yellow.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        trip_minutes(
            parse_time_text(F.col("tpep_pickup_datetime")), parse_time_text(F.col("tpep_dropoff_datetime"))
        ).alias("trip_minutes"),
    )


def pickup_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows whose parsed pickup lies strictly inside 2019 and 2020."""
    use_utc(spark)
    yellow = read_table(spark, data_dir, "yellow_trips")
    parsed = yellow.withColumn("_pickup", parse_time_text(F.col("tpep_pickup_datetime")))
    return filter_time_range(parsed, "_pickup").drop("_pickup")


def zone_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips with borough and zone name for both ends."""
    yellow = read_table(spark, data_dir, "yellow_trips").select(
        "file_name", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"
    )
    joined = trips.attach_zones(yellow, read_table(spark, data_dir, "taxi_zones"))
    return joined.select(
        "file_name",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "PULocationID",
        "pickup_borough",
        "pickup_zone_name",
        "DOLocationID",
        "dropoff_borough",
        "dropoff_zone_name",
    )


def route_totals_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route totals over the stored silver table."""
    return trips.route_totals(read_table(spark, data_dir, "refined_trips"))


def color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per feed color."""
    bronze = _bronze(spark, data_dir).select("color")
    return count_by(bronze, ["color"])


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per color, bronze rows that refining would drop or flag, and the rows it keeps."""
    use_utc(spark)
    return trips.feed_quality(_bronze(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))


def pickup_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All green trips in ascending order of the raw pickup text, NULL first."""
    green = read_table(spark, data_dir, "green_trips")
    return sort_by_text(green, "lpep_pickup_datetime")


def preview_rows_of_silver(
    spark: SparkSession, data_dir: str, n: int = 100, order_by: list[str] | None = None
) -> DataFrame:
    """At most ``n`` rows of the silver table: any, read from as few files as it takes, or the first in an order."""
    return preview_rows(read_table(spark, data_dir, "refined_trips"), n, order_by)


# Tables counted after a load.
LOADED_TABLES = [
    "yellow_trips",
    "green_trips",
    "green_messages",
    "taxi_zones",
    "refined_trips",
    "people",
    "products",
    "product_sales",
]


def row_count_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each loaded table."""
    return count_tables({name: read_table(spark, data_dir, name) for name in LOADED_TABLES})


def payment_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trips and amounts per color, payment description and rate description."""
    return trips.payment_rate_summary(
        _bronze(spark, data_dir), read_table(spark, data_dir, "payment_types"), read_table(spark, data_dir, "rate_codes")
    )
