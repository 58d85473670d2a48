"""Table maintenance jobs over stored tables: merges, upserts, deletes, clones, rules, layout.

Input tables are registered in the catalog over their files; every change
writes new files elsewhere and switches the table, so inputs are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.operators import constraints, merges, tables, trips
from layerflow.session import path_exists, read_table, run_folder, use_utc
from layerflow.streaming.flow import TripFlow
from layerflow.streaming.gold import newest_snapshot


def _register(spark: SparkSession, data_dir: str, stored: str, table: str) -> str:
    return tables.register_table(spark, table, f"{data_dir.rstrip('/')}/{stored}.parquet")


def silver_insert_only_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one batch of refined green trips into silver, inserting only unseen keys."""
    use_utc(spark)
    silver = _register(spark, data_dir, "refined_trips", "silver")
    green = trips.normalize_feed(read_table(spark, data_dir, "green_trips"), "green")
    batch = trips.refine_trips(trips.to_bronze(green), read_table(spark, data_dir, "taxi_zones"))
    merged = merges.insert_only_merge(spark.table(silver), batch, schemas.SILVER_MERGE_KEYS)
    tables.rewrite_table(spark, silver, merged)
    return spark.table(silver)


def warehouse_route_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the route totals of silver into the warehouse summary."""
    summary = _register(spark, data_dir, "warehouse_route_totals", "warehouse_summary")
    # The upsert reads its source several times; the totals are small and are computed once.
    fresh = trips.route_totals(read_table(spark, data_dir, "refined_trips")).checkpoint()
    result = merges.upsert(spark.table(summary), fresh, schemas.ROUTE_KEYS, schemas.ROUTE_TOTALS)
    tables.rewrite_table(spark, summary, result)
    return spark.table(summary)


def zones_clone_and_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the zone table to ``zones2`` and delete one borough from the clone only."""
    source = _register(spark, data_dir, "taxi_zones", "taxi_zones")
    tables.deep_clone(spark, source, "zones2")
    tables.delete_where(spark, "zones2", "Borough = 'Riverside'")
    return tables.read(spark, source).select(F.lit("taxi_zones").alias("table_name"), "*").unionByName(
        tables.read(spark, "zones2").select(F.lit("zones2").alias("table_name"), "*")
    )


def people_delete_over_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every person aged 50 or more; unknown ages stay."""
    people = _register(spark, data_dir, "people", "people")
    tables.delete_where(spark, people, "age >= 50")
    return spark.table(people)


REQUIRED_NAMES = ["First", "Last"]
AGE_RULE = ("agefilter", "Age < 50")


def people_not_null_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer all people in one write to a table with required names; report each rule."""
    target = constraints.create_constrained_table(spark, "people_required", schemas.PEOPLE, REQUIRED_NAMES)
    offered = read_table(spark, data_dir, "people")
    try:
        constraints.checked_append(spark, target, offered)
        accepted = True
        counts = {constraints.not_null_rule(c): 0 for c in REQUIRED_NAMES}
    except constraints.ConstraintViolation as rejected:
        accepted = False
        counts = rejected.counts
    rows = [(rule, int(n), accepted) for rule, n in counts.items()]
    return spark.createDataFrame(rows, "rule string, violating_rows bigint, write_accepted boolean")


def people_add_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rule Age < 50 to a table of all people, delete ages 50 and over, add it again."""
    people = tables.provision_table(spark, "people_checked", schemas.PEOPLE, reset=True)
    tables.append_to_table(spark, people, read_table(spark, data_dir, "people"))
    name, predicate = AGE_RULE
    attempts = []
    for attempt in (1, 2):
        violating = constraints.add_check(spark, people, name, predicate)
        attempts.append((attempt, name, violating, violating == 0))
        if attempt == 1:
            tables.delete_where(spark, people, "age >= 50")
    return spark.createDataFrame(attempts, "attempt int, rule_name string, violating_rows bigint, added boolean")


def people_checked_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer each person as its own write to a table with required names and Age < 50.

    The rules look at single rows, so all one-row writes are judged in one pass
    and the accepted ones are appended together; then the age rule is dropped
    and the rows it rejected are offered again.
    """
    name, predicate = AGE_RULE
    target = constraints.create_constrained_table(
        spark, "people_inserted", schemas.PEOPLE, REQUIRED_NAMES, {name: predicate}
    )
    offered = constraints.write_outcomes(read_table(spark, data_dir, "people"), REQUIRED_NAMES, {name: predicate})
    checkpointed = offered.checkpoint()
    constraints.checked_append(spark, target, checkpointed.filter(F.col("broken_rule").isNull()).drop("broken_rule"))
    constraints.drop_check(spark, target, name)
    retry = checkpointed.filter(F.col("broken_rule") == name).drop("broken_rule")
    constraints.checked_append(spark, target, retry)
    outcome = (
        F.when(F.col("broken_rule").isNull(), "accepted")
        .when(F.col("broken_rule") == name, "accepted_after_drop")
        .otherwise("rejected_null")
    )
    return checkpointed.select("person_id", "First", "Last", "Age", outcome.alias("outcome"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format, location, files, bytes, rows and rules of the silver table."""
    silver = _register(spark, data_dir, "refined_trips", "silver")
    return tables.profile_table(spark, silver)


def balanced_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the skewed yellow trips as a table of evenly sized files."""
    tables.write_balanced(spark, read_table(spark, data_dir, "yellow_trips"), "yellow_balanced")
    return tables.read(spark, "yellow_balanced")


def hash_distributed_write(spark: SparkSession, data_dir: str, num_buckets: int = 32) -> DataFrame:
    """Lay out silver trips in hash buckets of ``pickup_zone_id``; report each row's bucket."""
    tables.write_hash_distributed(
        spark, read_table(spark, data_dir, "refined_trips"), "warehouse_detail_bucketed", "pickup_zone_id", num_buckets
    )
    return tables.with_bucket(tables.read(spark, "warehouse_detail_bucketed"))


def silver_delete_and_regold(
    spark: SparkSession, data_dir: str, predicate: str = "pickup_borough = 'Unknown'"
) -> DataFrame:
    """Delete silver trips while streams publish them; rebuild gold, warehouse detail and summary without them.

    The streams that read silver end, and start again on the table without the
    deleted trips.
    """
    use_utc(spark)
    summary = _register(spark, data_dir, "warehouse_route_totals", "warehouse_summary")
    root = run_folder(spark, "delete-and-regold")
    flow = TripFlow(
        spark, root, f"{root}/landing", f"{root}/messages", lambda s: read_table(s, data_dir, "taxi_zones"), summary_table=summary
    )
    flow.seed_silver(read_table(spark, data_dir, "refined_trips"))
    flow.publish_silver()
    without = flow.delete_from_silver(predicate)
    without.publish_silver()
    return newest_snapshot(spark, without.gold)


# Trips that silver loses one after another, each leaving a new version.
OUTDATED_TRIPS = ["pickup_borough = 'Unknown'", "dropoff_time IS NULL", "trip_minutes < 0"]


def table_history_cleanup(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Write several versions of silver and gold, remove all but the newest ones, and report which can still be read."""
    silver = tables.provision_table(spark, "silver_versions", schemas.SILVER, reset=True)
    gold = tables.provision_table(spark, "gold_versions", schemas.GOLD, reset=True)
    rows = read_table(spark, data_dir, "refined_trips")
    held = []
    for version, predicate in enumerate([None, *OUTDATED_TRIPS]):
        if predicate is not None:
            rows = spark.table(silver).filter(~F.coalesce(F.expr(predicate), F.lit(False)))
        folders = {"silver": tables.rewrite_table(spark, silver, rows)}
        folders["gold"] = tables.rewrite_table(spark, gold, trips.route_totals(spark.table(silver)))
        held += [(name, version, spark.read.parquet(folder).count(), folder) for name, folder in folders.items()]
    for table in (silver, gold):
        tables.remove_old_versions(spark, table, keep)
    report = [(name, version, n_rows, path_exists(spark, folder)) for name, version, n_rows, folder in held]
    return spark.createDataFrame(report, "table_name string, version int, row_count bigint, kept boolean")
