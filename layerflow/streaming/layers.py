"""Named tables that are filled from streams and can be reset together with what their loads remember.

Each layer is a typed Parquet table at its own location, with the checkpoint of
its load beside it. A load takes the input that its checkpoint doesn't know yet.
A reset removes table, files and checkpoint, so the next load starts over.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerflow.operators import tables
from layerflow.session import remove_folder, run_folder
from layerflow.streaming.runs import DRAIN, finish


@dataclass(frozen=True)
class Layer:
    """A named table, its columns and where its files and its load's checkpoint lie."""

    table: str
    schema: StructType
    location: str
    checkpoint: str


def create_layer(spark: SparkSession, table: str, schema: StructType) -> Layer:
    """Create an empty table at a location of its own."""
    layer = Layer(table, schema, run_folder(spark, f"{table}-files"), run_folder(spark, f"{table}-load"))
    tables.provision_table(spark, table, schema, layer.location, reset=True)
    return layer


def reset_layer(spark: SparkSession, layer: Layer) -> None:
    """Remove the table with its files and checkpoint, if they are there, and create it again, empty."""
    remove_folder(spark, layer.checkpoint)
    tables.provision_table(spark, layer.table, layer.schema, layer.location, reset=True)


def load_layer(spark: SparkSession, layer: Layer, rows: DataFrame, totals: bool = False) -> int:
    """Add the rows of a stream that earlier loads didn't take; return the table's row count.

    ``totals`` is for a stream of aggregates, whose whole result replaces the
    table's rows each time.
    """
    selected = rows.select(*layer.schema.fieldNames())
    writer = selected.writeStream.option("checkpointLocation", layer.checkpoint).trigger(**DRAIN)
    name = tables.qualified(spark, layer.table)
    if totals:
        writer = writer.outputMode("complete").foreachBatch(lambda df, _: df.write.insertInto(name, overwrite=True))
    else:
        writer = writer.format("parquet").option("path", layer.location)
    finish(writer.start())
    spark.catalog.refreshTable(name)
    return spark.table(name).count()
