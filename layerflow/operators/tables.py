"""Catalog tables and the jobs that change them.

Tables are Parquet tables in the session catalog. A change that replaces rows
(delete, merge, upsert, compaction) writes a complete new version to a fresh
folder and then points the table at it with ``ALTER TABLE ... SET LOCATION``:
readers see the old files or the new ones, never a mix, a job never
overwrites the files it is reading, and a failed job leaves the table as it
was. Rules (required columns and named checks) live in table properties.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow.session import is_own, log, own_folder, own_folders, path_exists, remove_folder, same_folder, shared_root

DATABASE = "layerflow"

# Table properties that hold rules.
CHECK_PREFIX = "layerflow.check."
NOT_NULL_PROPERTY = "layerflow.not_null"

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024

# Table properties the catalog sets itself and a clone must not copy.
_RESERVED_PROPERTIES = {"owner", "provider", "location", "comment", "external", "is_managed_location"}


def ensure_database(spark: SparkSession, name: str = DATABASE) -> str:
    """Create the jobs' database below the shared root on first use.

    Its folder is named after the application that creates it, so a session
    with a fresh in-memory catalog never meets the managed-table folders of an
    earlier one; with a persistent metastore the database and folder are reused.
    """
    if not spark.catalog.databaseExists(name):
        app = spark.sparkContext.applicationId
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{shared_root(spark)}/layerflow/warehouse/{app}'")
    return name


def qualified(spark: SparkSession, table: str) -> str:
    return table if "." in table else f"{ensure_database(spark)}.{table}"


def version_folder(spark: SparkSession, table: str) -> str:
    """A new folder for one version of ``table``'s files."""
    return own_folder(f"{_versions(spark, table)}/v-{uuid.uuid4().hex[:12]}")


def _versions(spark: SparkSession, table: str) -> str:
    return f"{shared_root(spark)}/layerflow/tables/{qualified(spark, table).replace('.', '/')}"


def versions(spark: SparkSession, table: str) -> dict[str, bool]:
    """Folders this run wrote for versions of ``table``, oldest first, and whether their write was finished.

    Folders that are removed, or were never written to, are left out.
    """
    folders = [f for f in own_folders(_versions(spark, table)) if path_exists(spark, f)]
    return {f: path_exists(spark, f"{f}/_SUCCESS") for f in folders}


def remove_old_versions(spark: SparkSession, table: str, keep: int = 2) -> list[str]:
    """Remove the files of all but the newest ``keep`` versions of ``table``, and what failed writes left.

    The version that the table shows always stays. Only versions written in
    this run are known, and no other job may be writing the table meanwhile.
    Returns the removed folders; a second call finds none.
    """
    written = versions(spark, table)
    finished = [f for f, done in written.items() if done]
    current = table_location(spark, table)
    kept = {*finished[max(0, len(finished) - keep):], *[f for f in written if same_folder(f, current)]}
    removed = [f for f in written if f not in kept]
    for folder in removed:
        remove_folder(spark, folder)
    log.info("removed %d old versions of %s", len(removed), table)
    return removed


def _describe(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(spark, table)}").collect()
    return {r.col_name: r.data_type for r in rows}


def table_location(spark: SparkSession, table: str) -> str:
    return _describe(spark, table)["Location"]


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(spark, table)}").collect()
    return {r.key: r.value for r in rows}


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(qualified(spark, table))


def read(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(qualified(spark, table))


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """A table's rows as they are now, even if this session has read it before another one changed it."""
    spark.catalog.refreshTable(qualified(spark, table))
    return read(spark, table)


def register_table(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> str:
    """Expose files at ``location`` as ``table``, replacing an earlier registration."""
    name = qualified(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{location}'")
    return name


def provision_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    location: str | None = None,
    properties: dict[str, str] | None = None,
    reset: bool = False,
) -> str:
    """Create an empty typed Parquet table; ``reset`` drops an existing one first."""
    name = qualified(spark, table)
    return _create_empty(spark, name, schema, location or version_folder(spark, table), properties, reset)


def _create_empty(
    spark: SparkSession, name: str, schema: StructType, location: str | None, properties: dict[str, str] | None, reset: bool
) -> str:
    """Create a typed table. A reset one loses its files if this run made its location, else it starts in a new folder below."""
    if reset:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        if location and is_own(location):
            remove_folder(spark, location)
        elif location:
            location = own_folder(f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    props = ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in (properties or {}).items())
    props = f" TBLPROPERTIES ({props})" if props else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{where}{props}")
    return name


def provision_tables(
    spark: SparkSession,
    database: str,
    table_schemas: dict[str, StructType],
    locations: dict[str, str] | None = None,
    properties: dict[str, dict[str, str]] | None = None,
    reset: bool = False,
) -> list[str]:
    """Create a database and its empty typed Parquet tables; return their qualified names.

    Tables without a location are managed by the catalog, so a ``reset``
    drops them together with their data. Tables given a location start empty
    after a ``reset`` too: at the same location, with their old files removed, if
    this run made that folder; else in a new folder below it, and old files stay.
    """
    if not spark.catalog.databaseExists(database):
        app = spark.sparkContext.applicationId
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_root(spark)}/layerflow/{database}/{app}'")
    return [
        _create_empty(
            spark, f"{database}.{table}", schema, (locations or {}).get(table), (properties or {}).get(table), reset
        )
        for table, schema in table_schemas.items()
    ]


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def set_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    if properties:
        pairs = ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {qualified(spark, table)} SET TBLPROPERTIES ({pairs})")


def unset_properties(spark: SparkSession, table: str, keys: list[str]) -> None:
    if keys:
        spark.sql(f"ALTER TABLE {qualified(spark, table)} UNSET TBLPROPERTIES IF EXISTS ({', '.join(repr(k) for k in keys)})")


def _in_table_order(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    """Columns of ``df`` chosen by name, in the table's order (never by position)."""
    return df.select(*[F.col(f"`{c}`") for c in read(spark, table).columns])


def create_table_as(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Drop ``table`` with its files and recreate it as Parquet from a query."""
    name = qualified(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.format("parquet").saveAsTable(name)
    return spark.table(name)


def rewrite_table(spark: SparkSession, table: str, df: DataFrame, num_files: int | None = None) -> str:
    """Replace a table's rows with ``df`` in one step; properties are kept.

    ``df`` may read the table itself: it is written to a new folder first and
    the table is switched to that folder only when the write has finished.
    """
    out = _in_table_order(spark, table, df)
    if num_files is not None:
        out = out.repartition(num_files)
    folder = version_folder(spark, table)
    out.write.parquet(folder)
    show_files(spark, table, folder)
    return folder


def show_files(spark: SparkSession, table: str, folder: str) -> None:
    """Point a table to another folder, in one step."""
    spark.sql(f"ALTER TABLE {qualified(spark, table)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(qualified(spark, table))


def append_to_table(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Append rows to a table, binding columns by name."""
    _in_table_order(spark, table, df).write.insertInto(qualified(spark, table))


def delete_where(spark: SparkSession, table: str, predicate: str) -> int:
    """Remove the rows for which ``predicate`` is true; return how many were removed.

    A row where the predicate is NULL (unknown) stays, as in SQL ``DELETE``.
    """
    current = read(spark, table)
    hit = F.coalesce(F.expr(predicate), F.lit(False))
    removed = current.filter(hit).count()
    if removed:
        rewrite_table(spark, table, current.filter(~hit))
    log.info("deleted %d rows from %s where %s", removed, table, predicate)
    return removed


def deep_clone(spark: SparkSession, source: str, target: str) -> int:
    """Create or replace ``target`` as an independent copy of ``source``.

    The rows are copied to the clone's own folder and the source's table
    properties are carried over. Returns the clone's row count.
    """
    rows = read(spark, source)
    folder = version_folder(spark, target)
    rows.write.parquet(folder)
    register_table(spark, target, folder)
    props = {
        k: v
        for k, v in table_properties(spark, source).items()
        if not k.startswith("transient_") and k not in _RESERVED_PROPERTIES
    }
    set_properties(spark, target, props)
    cloned = spark.read.parquet(folder).count()
    log.info("cloned %s into %s: %d rows", source, target, cloned)
    return cloned


def data_files(spark: SparkSession, location: str) -> DataFrame:
    """``path`` and ``length`` of every Parquet data file below ``location``.

    The listing runs as a Spark scan of file metadata, so empty files count
    and no file content is read.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(location)
        .select("path", "length")
    )


def rules_text(properties: dict[str, str]) -> str:
    """Recorded check rules as ``name: predicate`` joined by ``; ``."""
    checks = sorted((k[len(CHECK_PREFIX):], v) for k, v in properties.items() if k.startswith(CHECK_PREFIX))
    return "; ".join(f"{name}: {pred}" for name, pred in checks)


def profile_table(spark: SparkSession, table: str) -> DataFrame:
    """One row: format, location, file count, bytes, rows and recorded rules.

    The file count and bytes come from one aggregate over the file listing and
    the row count from one over the rows; only those numbers reach the driver.
    """
    info = _describe(spark, table)
    location = info["Location"]
    files = data_files(spark, location).agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    num_rows = read(spark, table).count()
    row = (
        info.get("Provider", "parquet").lower(),
        location,
        int(files[0]),
        int(files[1]),
        int(num_rows),
        rules_text(table_properties(spark, table)),
    )
    return spark.createDataFrame(
        [row], "format string, location string, num_files bigint, size_bytes bigint, num_rows bigint, rules string"
    )


def compact_table(spark: SparkSession, table: str, target_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
    """Rewrite a table of many small files as ``ceil(bytes / target_bytes)`` files.

    Rows and properties are unchanged; the table switches to the new files in
    one step. Returns the number of files written.
    """
    total = data_files(spark, table_location(spark, table)).agg(F.sum("length")).first()[0] or 0
    num_files = max(1, math.ceil(total / target_bytes))
    rewrite_table(spark, table, read(spark, table), num_files=num_files)
    return num_files


# Assumed bytes per value by type, as Spark's planner assumes for size estimates.
_TYPE_BYTES = {"int": 4, "bigint": 8, "double": 8, "date": 4, "timestamp": 8, "boolean": 1, "string": 20, "binary": 100}


GENERATION = "generation"


def _generations(spark: SparkSession, table: str) -> list[int]:
    rows = spark.sql(f"SHOW PARTITIONS {qualified(spark, table)}").collect()
    return sorted(int(r[0].split("=", 1)[1]) for r in rows)


def compact_log(
    spark: SparkSession,
    log_rows: DataFrame,
    lineage: str,
    table: str,
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    cluster_by: tuple[str, ...] = (),
    bytes_per_row: float | None = None,
) -> int:
    """Add the rows of an append-only log that ``table`` does not cover yet as its next generation.

    ``table`` is partitioned by ``generation``; a log part (one value of the
    ``lineage`` column) is covered once a generation holds it. Each run writes
    only the uncovered rows, as ``ceil(bytes / target_bytes)`` files, into a
    folder that stays unread until ``ALTER TABLE ... ADD PARTITION`` registers
    it in one catalog step; readers see a generation whole or not at all.
    The log itself is never rewritten, so streams reading it see each file
    once. ``cluster_by`` range-partitions the files on columns so their
    statistics prune reads; ``bytes_per_row`` sizes the files (by default
    from per-type sizes). Returns the files written, 0 when all is covered.
    """
    name = qualified(spark, table)
    if not table_exists(spark, table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in log_rows.schema.fields)
        root = version_folder(spark, table)
        spark.sql(
            f"CREATE TABLE {name} ({columns}, `{GENERATION}` int) USING parquet "
            f"PARTITIONED BY ({GENERATION}) LOCATION '{root}'"
        )
        uncovered, generation = log_rows, 0
    else:
        root = table_location(spark, table)
        # A short list of log parts goes to the rows, so that the log isn't shuffled.
        covered = read(spark, table).select(lineage).distinct()
        uncovered = log_rows.join(F.broadcast(covered), lineage, "left_anti")
        known = _generations(spark, table)
        generation = (known[-1] + 1) if known else 0
    rows = uncovered.count()
    if rows == 0:
        return 0
    per_row = bytes_per_row or estimated_row_bytes(log_rows.schema)
    num_files = max(1, math.ceil(rows * per_row / target_bytes))
    if cluster_by:
        laid_out = uncovered.repartitionByRange(num_files, *cluster_by).sortWithinPartitions(*cluster_by)
    else:
        # Rows in any order are gathered as they are read, without a shuffle.
        laid_out = uncovered.coalesce(num_files)
    folder = f"{root.rstrip('/')}/{GENERATION}={generation}"
    laid_out.write.parquet(folder)
    spark.sql(f"ALTER TABLE {name} ADD PARTITION ({GENERATION}={generation}) LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return num_files


def estimated_row_bytes(schema: StructType) -> int:
    """Uncompressed bytes of one row, from per-type sizes."""
    return max(1, sum(_TYPE_BYTES.get(f.dataType.simpleString(), 16) for f in schema.fields))


def write_balanced(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> str:
    """Write ``df`` as a new table of fewer, evenly sized files.

    Spark first sizes the files by the bytes it shuffles. If they come out too
    large or too many for ``target_bytes``, their rows are dealt evenly over as
    many files as the written bytes need, whatever their keys or widths, and the
    first files are removed. Should mixing the rows make them compress so much
    worse that a file passes twice ``target_bytes``, they are dealt over more.
    """
    first = folder = version_folder(spark, table)
    df.hint("rebalance").write.parquet(first)
    rows = spark.read.schema(df.schema).parquet(first)

    def files(folder: str) -> tuple[int, int, int]:
        return tuple(data_files(spark, folder).agg(F.count("*"), F.sum("length"), F.max("length")).first())

    n_files, total, largest = files(first)
    wanted = math.ceil((total or 0) / target_bytes) or 1
    while n_files > wanted or (largest or 0) > 2 * target_bytes:
        if folder != first:
            remove_folder(spark, folder)
        folder = version_folder(spark, table)
        rows.repartition(wanted).write.parquet(folder)
        n_files, _, largest = files(folder)
        if n_files >= rows.count():
            break
        wanted = max(wanted, math.ceil(wanted * (largest or 0) / target_bytes)) if (largest or 0) > 2 * target_bytes else n_files
    if folder != first:
        remove_folder(spark, first)
    register_table(spark, table, folder)
    return folder


def write_hash_distributed(spark: SparkSession, df: DataFrame, table: str, key: str, num_buckets: int = 32) -> str:
    """Write ``df`` as a table bucketed on ``key``: all rows of a key share a bucket.

    The rows are rebalanced on the key first, so most tasks write one file
    per bucket; adaptive execution splits a key too large for one task over
    several tasks, each writing its own file of that bucket, so a hot key
    never makes one task write it all. The bucket count is recorded with the
    table, which lets later joins and aggregates on the key skip their shuffle.
    """
    name = qualified(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    folder = version_folder(spark, table)
    (
        df.hint("rebalance", key)
        .write.format("parquet")
        .bucketBy(num_buckets, key)
        .option("path", folder)
        .saveAsTable(name)
    )
    return folder


def with_bucket(df: DataFrame) -> DataFrame:
    """Add ``bucket``, the bucket number of the file each row is stored in."""
    return df.withColumn(
        "bucket", F.regexp_extract(F.col("_metadata.file_name"), r"_([0-9]{5})(\.c[0-9]+)?\.", 1).cast("int")
    )
