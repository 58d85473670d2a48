import pytest
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.operators import constraints, tables
from layerflow.session import run_folder

PEOPLE = "person_id bigint, First string, Last string, Age int"


def _offer(spark, table, person_id, first, last, age):
    rows = spark.createDataFrame([(person_id, first, last, age)], PEOPLE)
    try:
        constraints.checked_append(spark, table, rows)
        return True
    except constraints.ConstraintViolation:
        return False


def _ages(spark, table):
    return sorted(r.Age for r in tables.read(spark, table).collect())


def test_constraint_scenario(spark):
    table = constraints.create_constrained_table(spark, "people_rules", schemas.PEOPLE, ["First", "Last"])
    assert _offer(spark, table, 1, "Ann", "Lee", 49)
    assert not _offer(spark, table, 2, None, "Lee", 30)
    assert _ages(spark, table) == [49]
    assert _offer(spark, table, 3, "Bo", "Kim", 53)
    assert constraints.add_check(spark, table, "agefilter", "Age < 50") == 1
    assert constraints.checks(spark, table) == {}
    assert tables.delete_where(spark, table, "age >= 50") == 1
    assert _ages(spark, table) == [49]
    assert constraints.add_check(spark, table, "agefilter", "Age < 50") == 0
    assert _offer(spark, table, 4, "Cy", "Ng", 37)
    assert not _offer(spark, table, 5, "Di", "Ox", 65)
    assert _ages(spark, table) == [37, 49]
    constraints.drop_check(spark, table, "agefilter")
    assert "layerflow.check.agefilter" not in tables.table_properties(spark, table)
    assert _offer(spark, table, 5, "Di", "Ox", 65)
    assert _ages(spark, table) == [37, 49, 65]


def test_unknown_check_result_passes(spark):
    table = constraints.create_constrained_table(spark, "people_null_age", schemas.PEOPLE, ["First", "Last"], {"agefilter": "Age < 50"})
    assert _offer(spark, table, 1, "Ann", "Lee", None)


def test_delete_keeps_rows_where_predicate_is_unknown(spark):
    table = tables.provision_table(spark, "zones_delete", schemas.ZONES, reset=True)
    rows = [(1, "Riverside", "A", None), (2, None, "B", None), (3, "Northgate", "C", None)]
    tables.append_to_table(spark, table, spark.createDataFrame(rows, schemas.ZONES))
    assert tables.delete_where(spark, table, "Borough = 'Riverside'") == 1
    assert sorted(r.LocationID for r in tables.read(spark, table).collect()) == [2, 3]


def test_deep_clone_is_independent(spark):
    source = tables.provision_table(spark, "clone_source", schemas.ZONES, reset=True, properties={"layer": "bronze"})
    rows = [(1, "Riverside", "A", None), (1, "Riverside", "A2", None), (2, "Northgate", "B", None)]
    tables.append_to_table(spark, source, spark.createDataFrame(rows, schemas.ZONES))
    assert tables.deep_clone(spark, source, "clone_target") == 3
    assert tables.table_properties(spark, "clone_target")["layer"] == "bronze"
    tables.delete_where(spark, "clone_target", "Borough = 'Riverside'")
    assert tables.read(spark, source).count() == 3
    assert tables.read(spark, "clone_target").count() == 1


def test_rewrite_switches_location_and_keeps_properties(spark):
    table = tables.provision_table(spark, "rewritten", schemas.ZONES, reset=True, properties={"k": "v"})
    before = tables.table_location(spark, table)
    tables.rewrite_table(spark, table, spark.createDataFrame([(1, "X", "Y", None)], schemas.ZONES))
    assert tables.table_location(spark, table) != before
    assert tables.table_properties(spark, table)["k"] == "v"
    assert tables.read(spark, table).count() == 1


def test_compaction_and_profile(spark):
    df = spark.range(0, 2000).select(F.col("id").cast("int").alias("LocationID"), F.lit("B").alias("Borough"),
                                     F.lit("Z").alias("Zone"), F.lit(None).cast("string").alias("service_zone"))
    table = tables.provision_table(spark, "many_files", schemas.ZONES, reset=True)
    tables.append_to_table(spark, table, df.repartition(20))
    before = tables.profile_table(spark, table).first()
    assert before.num_files >= 20 and before.num_rows == 2000 and before.format == "parquet" and before.rules == ""
    written = tables.compact_table(spark, table, target_bytes=before.size_bytes // 3 + 1)
    after = tables.profile_table(spark, table).first()
    assert written == 3 and after.num_files <= 4 and after.num_rows == 2000


def test_create_table_as_replaces(spark):
    first = spark.createDataFrame([(1, 5)], "i_item_id bigint, i_price int")
    tables.create_table_as(spark, first, "ctas_items")
    second = spark.createDataFrame([(2, 3), (3, 4)], "i_item_id bigint, i_price int")
    assert tables.create_table_as(spark, second, "ctas_items").count() == 2


def test_hash_distributed_write_keeps_keys_together(spark, small_dir):
    silver = spark.read.parquet(f"{small_dir}/refined_trips.parquet")
    tables.write_hash_distributed(spark, silver, "bucketed_detail", "pickup_zone_id", 8)
    out = tables.with_bucket(tables.read(spark, "bucketed_detail"))
    assert out.count() == silver.count()
    per_key = out.groupBy("pickup_zone_id").agg(F.countDistinct("bucket").alias("n"), F.min("bucket"), F.max("bucket"))
    assert per_key.filter("n > 1").count() == 0
    assert out.agg(F.min("bucket"), F.max("bucket")).first() >= (0, 0)
    assert out.agg(F.max("bucket")).first()[0] <= 7


@pytest.mark.parametrize("width", [0, 40])
def test_balanced_files_lie_near_the_target(spark, small_dir, width):
    yellow = spark.read.parquet(f"{small_dir}/../sf0.01/yellow_trips.parquet")
    wide = F.concat_ws("", *[F.sha2(F.concat("tpep_pickup_datetime", F.lit(str(i))), 256) for i in range(width)])
    rows = yellow.withColumn("wide", wide)
    target = 1_000_000 if width else 200_000
    folder = tables.write_balanced(spark, rows, f"balanced_yellow_{width}", target_bytes=target)
    sizes = [r.length for r in tables.data_files(spark, folder).collect()]
    assert len(sizes) > 1 and max(sizes) <= 2 * target and min(sizes) >= target / 2
    assert tables.read(spark, f"balanced_yellow_{width}").count() == yellow.count()


def test_a_reset_empties_a_table_with_a_location(spark):
    place = run_folder(spark, "located")
    for _ in range(2):
        tables.provision_tables(spark, "resets", {"people": schemas.PEOPLE}, {"people": place}, reset=True)
        assert spark.table("resets.people").count() == 0
        spark.createDataFrame([(1, "A", "B", 3)], PEOPLE).write.insertInto("resets.people")
        assert spark.table("resets.people").count() == 1


def test_not_null_enforcement_reports_each_rule(spark):
    df = spark.createDataFrame([(1, None, "A", 3), (2, "B", None, 4), (3, None, None, 5)], PEOPLE)
    with pytest.raises(constraints.ConstraintViolation) as err:
        constraints.enforce_not_null(df, ["First", "Last"])
    assert err.value.counts == {"First IS NOT NULL": 2, "Last IS NOT NULL": 2}


def test_hot_key_bucket_is_split_over_several_files(spark):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB", "spark.sql.adaptive.enabled": "true"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 40_000).select(
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise((F.col("id") % 50).cast("int")).alias("zone"),
            F.col("id"),
        )
        folder = tables.write_hash_distributed(spark, rows.repartition(8), "hot_buckets", "zone", 4)
        out = tables.with_bucket(tables.read(spark, "hot_buckets"))
        assert out.groupBy("zone").agg(F.countDistinct("bucket").alias("k")).filter("k > 1").count() == 0
        hot_bucket = out.filter("zone = 7").select("bucket").first()[0]
        hot_files = out.filter(F.col("bucket") == hot_bucket).select(F.col("_metadata.file_name")).distinct().count()
        assert hot_files > 1
        assert out.count() == 40_000 and folder
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_people_jobs_leave_the_expected_tables(spark, odd_dir):
    from collections import Counter

    from layerflow.plans import tables as table_jobs

    people = spark.read.parquet(f"{odd_dir}/people.parquet")
    has_names = people.filter("First IS NOT NULL AND Last IS NOT NULL")
    outcomes = table_jobs.people_checked_insert(spark, odd_dir)
    stored = tables.read(spark, "people_inserted")
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, has_names.collect()))
    assert outcomes.filter("outcome = 'rejected_null'").count() == people.count() - has_names.count()
    assert "layerflow.check.agefilter" not in tables.table_properties(spark, "people_inserted")

    report = {r.rule: r for r in table_jobs.people_not_null_write(spark, odd_dir).collect()}
    accepted = all(r.violating_rows == 0 for r in report.values())
    assert all(r.write_accepted == accepted for r in report.values())
    assert tables.read(spark, "people_required").count() == (people.count() if accepted else 0)


def test_provision_tables_and_reset(spark):
    names = tables.provision_tables(
        spark, "trips_db", {"silver": schemas.SILVER, "gold": schemas.GOLD}, properties={"gold": {"layer": "gold"}}
    )
    assert names == ["trips_db.silver", "trips_db.gold"]
    assert spark.table("trips_db.silver").columns == schemas.column_names(schemas.SILVER)
    assert tables.table_properties(spark, "trips_db.gold")["layer"] == "gold"
    row = spark.createDataFrame([("yellow", "B", "Z", "B", "Z", 1, 1.0, 1.0, 1.0)], schemas.GOLD)
    tables.append_to_table(spark, "trips_db.gold", row)
    assert spark.table("trips_db.gold").count() == 1
    tables.provision_tables(spark, "trips_db", {"gold": schemas.GOLD}, reset=True)
    assert spark.table("trips_db.gold").count() == 0
