"""Trips held aside while the zone lookup lacks their zones, and their way back into silver.

Silver is a folder of loads, each moved into place as a whole. A replay names its
load after the version of the held table that it empties. If it breaks off, the
next one finds that load, or the trips still held, and goes on from there: no
trip is lost and none comes in twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.functions.times import in_pickup_range, parse_time_text
from layerflow.operators import tables, trips
from layerflow.session import move_folder, own_folder, path_exists, run_folder
from layerflow.streaming.silver import load_folder


def listed_at_both_ends(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``listed``, whether the lookup has both of a trip's zones."""
    ids = zones.select("LocationID").dropna().distinct()
    for column, mark in (("PULocationID", "_from"), ("DOLocationID", "_to")):
        bronze = bronze.join(ids.select(F.col("LocationID").alias(mark)), F.col(column) == F.col(mark), "left")
    listed = F.col("_from").isNotNull() & F.col("_to").isNotNull()
    return bronze.withColumn("listed", listed).drop("_from", "_to")


def unknown_zone_trips(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Bronze trips that refining drops only because the lookup lacks a zone."""
    in_range = in_pickup_range(parse_time_text(F.col("pep_pickup_datetime")))
    return listed_at_both_ends(bronze.filter(in_range), zones).filter("not listed").drop("listed")


def grown_lookup(zones: DataFrame, more: DataFrame) -> DataFrame:
    """The lookup with further rows, except for ids that it lists already."""
    return zones.unionByName(more.join(zones.select("LocationID").distinct(), "LocationID", "left_anti").select(*zones.columns))


def replay_held(spark: SparkSession, held: str, silver_path: str, zones: DataFrame) -> None:
    """Refine the held trips whose zones the lookup lists now, add them to silver, and hold the others on."""
    version = tables.table_location(spark, held).rstrip("/").rsplit("/", 1)[-1]
    load = load_folder(silver_path, f"replay-{version}")
    # What stays held is written before the load appears, under a name that a repeated replay finds.
    rest = own_folder(f"{silver_path.rstrip('/')}-held/after-{version}")
    if not path_exists(spark, load):
        judged = listed_at_both_ends(tables.read_current(spark, held), zones)
        judged.filter("not listed").drop("listed").write.mode("overwrite").parquet(rest)
        staged = run_folder(spark, "replayed")
        refined = trips.refine_trips(judged.filter("listed").drop("listed"), zones)
        refined.select(*schemas.column_names(schemas.SILVER)).write.parquet(staged)
        move_folder(spark, staged, load)
    tables.show_files(spark, held, rest)
