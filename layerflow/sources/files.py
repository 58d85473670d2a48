"""Readers for header CSV files and JSON landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerflow.operators import tables


def read_typed_csv(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None) -> DataFrame:
    """Header CSV files (gzip or plain) in ``folder`` matching ``pattern``, typed by position.

    The declared schema binds to the CSV columns by position and the header
    names are ignored. Field text that does not fit its type gives NULL
    rather than failing the read.
    """
    reader = spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE").option("enforceSchema", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.csv(folder)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """A small header CSV lookup with column types inferred from all of its values.

    Inference reads the file twice, so it is meant for lookups, not feeds.
    """
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def describe_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table name, column name, 1-based position, type and row count."""
    row_count = df.count()
    rows = [(table_name, f.name, i + 1, f.dataType.simpleString(), row_count) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, row_count bigint"
    )


def register_csv_table(spark: SparkSession, table: str, folder: str) -> str:
    """Expose header CSV files in ``folder`` as a catalog table of text columns.

    Values keep their blanks and case; an empty field reads as NULL.
    """
    name = tables.qualified(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} USING csv OPTIONS (header 'true', ignoreLeadingWhiteSpace 'false', "
        f"ignoreTrailingWhiteSpace 'false') LOCATION '{folder}'"
    )
    return name


def read_landing_json(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None) -> DataFrame:
    """JSON-lines landing files with a declared schema, as a batch."""
    reader = spark.read.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.json(folder)
