"""Tables partitioned by date, which jobs read, extend and replace date by date.

The table's name is a view over a Parquet table whose partitions each have a
folder. Appends add files to the partitions of their own dates. Replacing a range
of dates writes new folders for it, lists them in a new Parquet table together
with the folders of all other dates, and then turns the view over in one catalog
step: readers see all old dates or all new ones, and a job that fails before
that has changed nothing.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators import tables
from layerflow.operators.merges import new_rows_for_insert_only_merge

# View property that names the table behind it.
FILES = "layerflow.files"
PARTITIONS_AT_ONCE = 500


def files_table(spark: SparkSession, table: str) -> str:
    """The Parquet table behind a dated table."""
    return tables.table_properties(spark, table)[FILES]


def _write_partitions(spark: SparkSession, table: str, rows: DataFrame, by: str, gathered: bool = False) -> str:
    """Write rows to new folders, one for each date, and list them in a new table that nobody reads yet."""
    folder, name = tables.version_folder(spark, table), f"{tables.qualified(spark, table)}_{uuid.uuid4().hex[:12]}"
    (rows if gathered else rows.hint("rebalance", by)).write.partitionBy(by).parquet(folder)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{by}`) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def _publish(spark: SparkSession, table: str, files: str, columns: list[str]) -> None:
    selected = ", ".join(f"`{c}`" for c in columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {tables.qualified(spark, table)} TBLPROPERTIES ('{FILES}' = '{files}') "
        f"AS SELECT {selected} FROM {files}"
    )


def create_dated_table(spark: SparkSession, table: str, rows: DataFrame, by: str = "pickup_date") -> None:
    """Store ``rows`` as a table partitioned by the date column ``by``, which is never NULL."""
    _publish(spark, table, _write_partitions(spark, table, rows, by), rows.columns)


def append_to_dates(spark: SparkSession, table: str, rows: DataFrame, by: str = "pickup_date") -> None:
    """Add rows to the partitions of their dates. Files appear when all tasks have ended; a failed append leaves none."""
    files = files_table(spark, table)
    ordered = rows.select(*[F.col(f"`{c}`") for c in spark.table(files).columns])
    ordered.hint("rebalance", by).write.insertInto(files)


def replace_dates(
    spark: SparkSession, table: str, rows: DataFrame, first: date, last: date, by: str = "pickup_date", gathered: bool = False
) -> None:
    """Put ``rows`` in place of all rows dated from ``first`` to ``last``, both included, in one step.

    Rows dated outside the range are refused. Folders of other dates are taken
    over as they are; only their names are read. ``gathered`` rows lie together by
    date already, as those read from a dated table do, and are written without a shuffle.
    """
    in_range = F.col(by).between(F.lit(first), F.lit(last))
    columns, old = spark.table(tables.qualified(spark, table)).columns, spark.table(files_table(spark, table))
    # A row outside the range fails the write, before anything is published.
    checked = F.when(in_range, F.col(by)).otherwise(F.raise_error(F.lit(f"{by} lies outside the replaced range")).cast("date"))
    dated = rows.select(*[checked.alias(c) if c == by else F.col(c) for c in columns])
    files = _write_partitions(spark, table, dated, by, gathered)
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    kept = old.filter(~in_range).select(F.col(by).cast("string"), folder.alias("folder")).distinct().collect()
    for i in range(0, len(kept), PARTITIONS_AT_ONCE):
        listed = " ".join(f"PARTITION (`{by}` = '{day}') LOCATION '{place}'" for day, place in kept[i : i + PARTITIONS_AT_ONCE])
        spark.sql(f"ALTER TABLE {files} ADD {listed}")
    _publish(spark, table, files, columns)


def delete_from_dates(spark: SparkSession, table: str, gone: Column, by: str = "pickup_date") -> None:
    """Remove the rows for which ``gone`` is true, rewriting only the dates between the first and last of them."""
    current = spark.table(tables.qualified(spark, table))
    first, last = current.filter(gone).agg(F.min(by), F.max(by)).first()
    if first is not None:
        kept = current.filter(F.col(by).between(F.lit(first), F.lit(last))).filter(~F.coalesce(gone, F.lit(False)))
        replace_dates(spark, table, kept, first, last, by)


def merge_into_dates(
    spark: SparkSession, table: str, batch: DataFrame, keys: list[str], sequence: str | None = None
) -> None:
    """Insert the rows of a batch whose keys the table lacks, reading only the batch's own dates.

    Keys match as in ``new_rows_for_insert_only_merge``; ``sequence`` names a
    column that tells which of several batches, merged in its order, a row is in.
    """
    current = spark.table(tables.qualified(spark, table))
    append_to_dates(spark, table, new_rows_for_insert_only_merge(current, batch, keys, sequence).select(*current.columns))
