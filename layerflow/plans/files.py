"""File jobs over stored tables: the yellow landing export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerflow import schemas
from layerflow.session import read_table, run_folder
from layerflow.sinks.files import export_json_ranges, read_numbered_json


def yellow_landing_export(spark: SparkSession, data_dir: str, num_files: int = 10_000) -> DataFrame:
    """Write raw yellow trips as JSON landing files split by ranges of the pickup text.

    Returns the delivered rows with ``file_no``, the number of the file each
    row landed in.
    """
    yellow = read_table(spark, data_dir, "yellow_trips").drop("file_name")
    folder = run_folder(spark, "yellow-landing")
    export_json_ranges(spark, yellow, "tpep_pickup_datetime", f"{folder}/staging", f"{folder}/drop", num_files)
    return read_numbered_json(spark, f"{folder}/drop", schemas.YELLOW)
