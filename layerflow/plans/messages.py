"""Message jobs: decode, round-trip, route totals and publishing of green trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.functions.records import decode_column, encode_columns
from layerflow.operators import trips
from layerflow.session import log, read_table, run_folder, use_utc
from layerflow.sinks.messages import encode_green, publish_messages
from layerflow.sources.messages import MESSAGE_KEYS, decode_green, decoded_trips, read_message_log, undecodable


def green_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable green message as a typed trip keyed by its position.

    Undecodable messages are written to a quarantine folder with their
    position. The decode runs once: its result is checkpointed and both
    outputs read the checkpoint.
    """
    decoded = decode_green(read_table(spark, data_dir, "green_messages")).checkpoint()
    quarantine = run_folder(spark, "quarantine")
    undecodable(decoded).write.parquet(quarantine)
    log.info("undecodable messages are listed in %s", quarantine)
    return decoded_trips(decoded, keep=MESSAGE_KEYS)


def message_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every green trip, decode it again and count rows that changed.

    Each row carries its original values through the encode and decode, so
    the comparison needs no join.
    """
    green = read_table(spark, data_dir, "green_trips")
    names = schemas.column_names(schemas.GREEN)
    originals = [f"_orig_{c}" for c in names]
    doubles = {f.name for f in schemas.GREEN.fields if f.dataType.typeName() == "double"}

    def _exact(name: str) -> Column:
        # As numbers, -0.0 and 0.0 are equal; their texts differ.
        return F.col(name).cast("string") if name.removeprefix("_orig_") in doubles else F.col(name)

    staged = green.select(*[F.col(c).alias(o) for c, o in zip(names, originals)], *names)
    encoded = encode_columns(staged, names, "_payload", keep=originals)
    decoded = decode_column(encoded, "_payload", schemas.GREEN, keep=originals)
    same = reduce(lambda a, b: a & b, [_exact(o).eqNullSafe(_exact(c)) for c, o in zip(names, originals)])
    return decoded.agg(
        F.count("*").alias("rows"),
        F.count_if(~(same & F.col("_decoded"))).alias("mismatched"),
    )


def green_route_totals_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route totals of the green message feed: decode, refine with zones, sum per route."""
    use_utc(spark)
    decoded = decode_green(read_table(spark, data_dir, "green_messages"), keep=[])
    feed = decoded_trips(decoded, drop_null_payloads=True)
    bronze = trips.to_bronze(trips.normalize_feed(feed, "green"))
    return trips.route_totals(trips.refine_trips(bronze, read_table(spark, data_dir, "taxi_zones")))


def green_keyed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each green trip as a keyed message in pickup-text order; return what was sent."""
    sink = run_folder(spark, "green-keyed-topic")
    publish_messages(spark, encode_green(read_table(spark, data_dir, "green_trips")), sink, "green-trips")
    return read_message_log(spark, sink).orderBy("offset").select("key", "value")


def green_body_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each green trip as an unkeyed message body; return the bodies sent."""
    sink = run_folder(spark, "green-body-hub")
    publish_messages(spark, encode_green(read_table(spark, data_dir, "green_trips"), key_col=None), sink, "green-trips")
    return read_message_log(spark, sink).orderBy("offset").select(F.col("value").alias("body"))


def green_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions (topic, partition, offset) of green messages whose payload does not decode."""
    return undecodable(decode_green(read_table(spark, data_dir, "green_messages")))
