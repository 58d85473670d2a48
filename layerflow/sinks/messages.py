"""Publishing trips as messages: one encoded record per row, in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.functions.records import encode_columns
from layerflow.operators.rows import sort_by_text
from layerflow.session import log, path_exists


def encode_green(df: DataFrame, key_col: str | None = "lpep_pickup_datetime") -> DataFrame:
    """``key`` (a one-field record of ``key_col``) and ``value`` (all 20 green fields).

    With ``key_col`` None only ``value`` is produced. The pickup text is kept
    as ``_order`` so the messages can be sent in its order.
    """
    green = schemas.column_names(schemas.GREEN)
    staged = df.select(*green, F.col("lpep_pickup_datetime").alias("_order"))
    if key_col is None:
        return encode_columns(staged, green, "value", keep=["_order"])
    valued = encode_columns(staged.withColumn("_key_text", F.col(key_col)), green, "value", keep=["_order", "_key_text"])
    keyed = encode_columns(
        valued.withColumnRenamed("_key_text", key_col), [key_col], "key", keep=["_order", "value"]
    )
    return keyed.select("_order", "key", "value")


def publish_messages(
    spark: SparkSession,
    messages: DataFrame,
    sink: str,
    topic: str,
    order_col: str | None = "_order",
    kafka_options: dict[str, str] | None = None,
) -> int:
    """Send ``key``/``value`` rows to a topic in ascending ``order_col`` order; return the count.

    The rows are sorted globally (range partitioned, so no task sorts
    everything). With ``kafka_options`` they go to the broker; otherwise they
    are appended to the message log folder ``sink``, where offsets continue
    after the log's last offset and follow the sort order.
    """
    ordered = sort_by_text(messages, order_col) if order_col else messages
    payload = [c for c in ("key", "value") if c in messages.columns]
    if kafka_options:
        counted = Observation()
        rows = ordered.select(*payload).observe(counted, F.count(F.lit(1)).alias("sent"))
        rows.write.format("kafka").options(**kafka_options).option("topic", topic).save()
        sent = counted.get["sent"]
        log.info("sent %d messages to %s", sent, topic)
        return sent
    last = None
    if path_exists(spark, sink):
        last = spark.read.schema(schemas.MESSAGES).parquet(sink).agg(F.max("offset")).first()[0]
    base = -1 if last is None else last
    log_rows = ordered.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        (F.col("key") if "key" in payload else F.lit(None).cast("binary")).alias("key"),
        F.col("value"),
    )
    log_rows.write.mode("append").parquet(sink)
    sent = spark.read.schema(schemas.MESSAGES).parquet(sink).filter(F.col("offset") > base).count()
    log.info("sent %d messages to %s", sent, topic)
    return sent
