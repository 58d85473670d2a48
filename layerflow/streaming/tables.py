"""Reading a stored table as a stream of its existing and newly appended files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerflow.streaming.runs import ANY_AGE


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    max_files: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Rows of the Parquet files at ``location`` (optionally matching ``pattern``) as a stream.

    Files present at start and files added later are each delivered once;
    ``max_files`` caps the files per trigger and changes only how many
    triggers it takes.
    """
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(location)


def stream_stored_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Rows of the stored table ``<data_dir>/<name>.parquet`` as a stream, be it one file or a folder of files.

    Spark streams a single file only if the path is a pattern.
    """
    return stream_table(spark, f"{data_dir.rstrip('/')}/{name}[.]parquet", schema, max_files=max_files)
