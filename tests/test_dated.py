"""Tables partitioned by date, and the silver jobs built on them. Trips are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from layerflow.operators import dated, tables
DAYS = [dt.date(2019, 1, 1) + dt.timedelta(d) for d in range(6)]
ROW = "color string, pickup_date date, pickup_time timestamp, dropoff_time timestamp, note string"


@pytest.fixture(scope="session")
def many_files(spark, small_dir, tmp_path_factory):
    """The small tables with yellow trips dealt over five landing files, some of them delivered twice."""
    folder = str(tmp_path_factory.mktemp("many-files"))
    for name in ("green_trips", "taxi_zones", "refined_trips", "warehouse_route_totals", "yellow_trips"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "yellow_trips":
            dealt = rows.withColumn("file_name", F.concat(F.lit("file-"), F.pmod(F.xxhash64("tpep_pickup_datetime"), F.lit(4))))
            late = dealt.filter(F.pmod(F.xxhash64("total_amount"), F.lit(5)) == 0)
            rows = dealt.unionByName(late.withColumn("file_name", F.lit("file-9"))).unionByName(
                late.limit(40).withColumns({"file_name": F.lit("file-95"), "total_amount": F.lit(-1.0)})
            )
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def query(folder, sql):
    from duckdb import connect

    con = connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("green_trips", "taxi_zones", "refined_trips", "warehouse_route_totals", "yellow_trips"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return con.execute(sql).fetchall()


def trips(spark, *rows):
    hour = dt.timedelta(hours=1)
    return spark.createDataFrame(
        [("green", d, dt.datetime.combine(d, dt.time(9)), dt.datetime.combine(d, dt.time(9)) + hour, n) for d, n in rows], ROW
    )


def notes(spark, table):
    return sorted((r.pickup_date, r.note) for r in tables.read(spark, table).collect())


def test_failed_changes_leave_the_table_as_it_was(spark):
    dated.create_dated_table(spark, "steady", trips(spark, *[(d, "old") for d in DAYS]))
    before = notes(spark, "steady")
    broken = trips(spark, (DAYS[1], "new"), (DAYS[2], "new")).withColumn(
        "note", F.when(F.col("pickup_date") == F.lit(DAYS[2]), F.raise_error(F.lit("broken row")).cast("string")).otherwise("new")
    )
    for change in (
        lambda: dated.append_to_dates(spark, "steady", broken),
        lambda: dated.replace_dates(spark, "steady", broken, DAYS[1], DAYS[2]),
        lambda: dated.replace_dates(spark, "steady", trips(spark, (DAYS[4], "outside")), DAYS[1], DAYS[2]),
    ):
        with pytest.raises(Exception, match="broken row|outside"):
            change()
        assert notes(spark, "steady") == before


def test_replacing_dates_keeps_the_files_of_others(spark):
    dated.create_dated_table(spark, "replaced", trips(spark, *[(d, "old") for d in DAYS]))
    files = set(tables.read(spark, "replaced").inputFiles())
    for _ in range(2):
        dated.replace_dates(spark, "replaced", trips(spark, (DAYS[2], "new"), (DAYS[2], "new")), DAYS[1], DAYS[3])
        want = [(DAYS[0], "old"), (DAYS[2], "new"), (DAYS[2], "new"), (DAYS[4], "old"), (DAYS[5], "old")]
        assert notes(spark, "replaced") == want
        assert len(files & set(tables.read(spark, "replaced").inputFiles())) == 3
    dated.append_to_dates(spark, "replaced", trips(spark, (DAYS[0], "late"), (DAYS[3], "late")))
    dated.delete_from_dates(spark, "replaced", F.col("note") == "new")
    assert [n for _, n in notes(spark, "replaced")] == ["late", "old", "late", "old", "old"]
