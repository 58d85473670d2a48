import os
import time
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.operators import tables
from layerflow.plans import streams
from layerflow.session import run_folder
from layerflow.streaming.runs import DRAIN, finish
from layerflow.streaming.tables import stream_table

GOLD_ROW = ("yellow", "B", "Z", "B", "Z", 1, 1.0, 1.0, 1.0)


def _gold_rows(spark, n, tag):
    return spark.createDataFrame([(*GOLD_ROW[:2], f"{tag}{i}", *GOLD_ROW[3:]) for i in range(n)], schemas.GOLD)


def _copy_stream(spark, source, out, checkpoint, max_files=None):
    finish(
        stream_table(spark, source, schemas.SILVER, max_files=max_files)
        .writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
        .trigger(**DRAIN).start()
    )


def test_table_stream_delivers_each_file_once_across_restarts(spark, small_dir):
    source = run_folder(spark, "stream-source")
    rows = spark.read.parquet(f"{small_dir}/refined_trips.parquet")
    rows.repartition(3).write.parquet(source)
    out, checkpoint = run_folder(spark, "stream-out"), run_folder(spark, "stream-ckpt")
    _copy_stream(spark, source, out, checkpoint, max_files=1)
    _copy_stream(spark, source, out, checkpoint, max_files=1)
    assert spark.read.parquet(out).count() == rows.count()
    rows.limit(5).write.mode("append").parquet(source)
    _copy_stream(spark, source, out, checkpoint, max_files=1)
    assert spark.read.parquet(out).count() == rows.count() + 5


def _silver_rows(spark, n):
    """Trips made up for the test, each on a route of its own."""
    when = datetime(2019, 3, 1, 12)
    trip = [("green", when.date(), when, when, i, "B", f"Z{i}", 1, "B", "Z", 1, 1.0, 1.0, 0.0, 5.0) for i in range(n)]
    return spark.createDataFrame(trip, schemas.SILVER)


def test_a_stored_table_streams_as_one_file_or_as_a_folder(spark, tmp_path):
    rows = _silver_rows(spark, 9)
    split, single = tmp_path / "split", tmp_path / "single"
    single.mkdir()
    rows.repartition(3).write.parquet(f"{split}/refined_trips.parquet")
    rows.limit(1).write.parquet(f"{split}/other_trips.parquet")
    pq.write_table(rows.toArrow(), single / "refined_trips.parquet")
    want = sorted(tuple(r) for r in rows.collect())
    for folder in (single, split):
        assert sorted(tuple(r) for r in streams.warehouse_detail_publish(spark, str(folder)).collect()) == want


def test_summary_is_refreshed_from_a_table_of_several_files(spark, tmp_path):
    _silver_rows(spark, 9).repartition(3).write.parquet(f"{tmp_path}/refined_trips.parquet")
    _gold_rows(spark, 2, "old").write.parquet(f"{tmp_path}/warehouse_route_totals.parquet")
    summary = streams.warehouse_summary_refresh(spark, str(tmp_path)).collect()
    assert sorted(r.pickup_zone_name for r in summary) == [f"Z{i}" for i in range(9)]


def test_filter_and_flatten(spark):
    from layerflow.operators.rows import filter_rows, flatten_record

    df = spark.createDataFrame([(1, 5), (2, None), (3, 60)], "id int, age int")
    assert sorted(r.id for r in filter_rows(df, "age >= 50").collect()) == [3]
    nested = df.select("id", F.struct("age").alias("rec"))
    assert flatten_record(nested, "rec").columns == ["age"]
    assert flatten_record(nested, "rec", keep=["id"]).columns == ["id", "age"]
