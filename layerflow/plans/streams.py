"""Streaming jobs over the stored silver and warehouse tables, drained to completion.

Each job runs its streams with the ``availableNow`` trigger, which processes
all input present at start in micro-batches and stops; a scheduled
deployment runs the same streams with processing-time triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerflow import schemas
from layerflow.operators import tables, trips
from layerflow.session import read_table, run_folder, use_utc
from layerflow.streaming import gold, layers, monitor, publish
from layerflow.streaming.runs import DRAIN, finish
from layerflow.streaming.tables import stream_stored_table, stream_table


def _silver_stream(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    return stream_stored_table(spark, data_dir, "refined_trips", schemas.SILVER, max_files)


def stream_table_rate_limited(spark: SparkSession, data_dir: str, max_files: int = 1) -> DataFrame:
    """Read the silver table as a stream, one file per trigger, into a new table."""
    out = run_folder(spark, "silver-copy")
    query = (
        _silver_stream(spark, data_dir, max_files)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", run_folder(spark, "silver-copy-checkpoint"))
        .trigger(**DRAIN)
        .start()
    )
    finish(query)
    return spark.read.schema(schemas.SILVER).parquet(out)


def _run_gold(spark: SparkSession, data_dir: str, gold_path: str, table: str | None = None) -> None:
    finish(
        gold.maintain_totals(
            _silver_stream(spark, data_dir, max_files=2),
            gold_path,
            run_folder(spark, "gold-checkpoint"),
            gold_table=table,
            trigger=DRAIN,
        )
    )


def gold_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route totals kept over the silver stream; the gold table after the last trigger."""
    use_utc(spark)
    gold_path = run_folder(spark, "gold")
    table = gold.ensure_gold_table(spark, "gold_live", gold_path)
    _run_gold(spark, data_dir, gold_path, table)
    return spark.table(table)


def warehouse_detail_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver into the warehouse detail, one file per trigger, each row once."""
    detail = run_folder(spark, "warehouse-detail")
    finish(
        publish.stream_to_warehouse(
            _silver_stream(spark, data_dir, max_files=1), detail, run_folder(spark, "detail-checkpoint"), trigger=DRAIN
        )
    )
    return publish.read_detail(spark, detail)


def warehouse_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the warehouse summary with the newest whole gold snapshot on each gold rewrite."""
    use_utc(spark)
    summary = tables.register_table(
        spark, "warehouse_summary", f"{data_dir.rstrip('/')}/warehouse_route_totals.parquet"
    )
    gold_path = run_folder(spark, "gold")
    _run_gold(spark, data_dir, gold_path)
    finish(
        publish.refresh_warehouse(
            gold.stream_snapshots(spark, gold_path), gold_path, summary, run_folder(spark, "summary-checkpoint"),
            trigger=DRAIN,
        )
    )
    return spark.table(summary)


def gold_snapshot_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered and rows current per gold snapshot, as gold is rewritten.

    Silver starts as the stored silver table; a second load appends the green
    trips refined from the raw feed, so gold is rewritten once more.
    """
    use_utc(spark)
    silver = run_folder(spark, "monitor-silver")
    read_table(spark, data_dir, "refined_trips").write.parquet(f"{silver}/load=0")
    gold_path = run_folder(spark, "monitor-gold")
    checkpoint = run_folder(spark, "monitor-gold-checkpoint")

    def rewrite_gold() -> None:
        stream = stream_table(spark, silver, schemas.SILVER)
        finish(gold.maintain_totals(stream, gold_path, checkpoint, trigger=DRAIN))

    rewrite_gold()
    green = trips.normalize_feed(read_table(spark, data_dir, "green_trips"), "green")
    trips.refine_trips(trips.to_bronze(green), read_table(spark, data_dir, "taxi_zones")).write.parquet(f"{silver}/load=1")
    rewrite_gold()
    seen = run_folder(spark, "monitor-seen")
    query = (
        gold.stream_snapshots(spark, gold_path)
        .writeStream.format("parquet")
        .option("path", seen)
        .option("checkpointLocation", run_folder(spark, "monitor-seen-checkpoint"))
        .trigger(**DRAIN)
        .start()
    )
    finish(query)
    return monitor.snapshot_report(spark.read.schema(gold.GOLD_STORED).parquet(seen))


def table_reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the pipeline's four named tables, reset them with files and checkpoints, and fill them again."""
    use_utc(spark)

    def stream(table: str, schema: StructType) -> DataFrame:
        return stream_stored_table(spark, data_dir, table, schema)

    bronze = trips.bronze_from_feeds(stream("yellow_trips", schemas.YELLOW), stream("green_trips", schemas.GREEN))
    silver = trips.refine_trips(bronze, read_table(spark, data_dir, "taxi_zones"))
    loads = {
        "bronze": (schemas.BRONZE, bronze), "silver": (schemas.SILVER, silver),
        "gold": (schemas.GOLD, trips.route_totals(silver)), "zones": (schemas.ZONES, stream("taxi_zones", schemas.ZONES)),
    }
    created = {name: layers.create_layer(spark, name, schema) for name, (schema, _) in loads.items()}

    def fill() -> dict[str, int]:
        return {n: layers.load_layer(spark, created[n], rows, totals=n == "gold") for n, (_, rows) in loads.items()}

    loaded = fill()
    for layer in created.values():
        layers.reset_layer(spark, layer)
    empty = {name: tables.read(spark, name).count() for name in loads}
    reloaded = fill()
    counts = [(name, loaded[name], empty[name], reloaded[name]) for name in loads]
    return spark.createDataFrame(
        counts, "table_name string, rows_loaded bigint, rows_after_reset bigint, rows_reloaded bigint"
    )
