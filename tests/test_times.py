import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerflow.functions.times import filter_time_range, parse_time_text, trip_minutes


def parse_all(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r.t for r in df.select(parse_time_text(F.col("s")).alias("t")).collect()]


def test_accepted_time_shapes(spark):
    got = parse_all(
        spark,
        ["2019-01-05 03:04:05", " 2019-01-05T03:04:05 ", "2019-1-5 3:4", "2019-01-05", "2019-01-05 03:04:05.5"],
    )
    assert got == [
        dt.datetime(2019, 1, 5, 3, 4, 5),
        dt.datetime(2019, 1, 5, 3, 4, 5),
        dt.datetime(2019, 1, 5, 3, 4),
        dt.datetime(2019, 1, 5),
        dt.datetime(2019, 1, 5, 3, 4, 5, 500000),
    ]


def test_rejected_time_shapes(spark):
    texts = ["n/a", "", " ", "NULL", "00/00/0000 25:61", "2019-02-30 00:00:00", "2019-01-01 24:00:00",
             "2019-01-01 10", "2019-01-01T10:00:00Z", None]
    assert parse_all(spark, texts) == [None] * len(texts)


@pytest.mark.parametrize(
    "seconds,expected", [(29, 0.0), (30, 1.0), (150, 3.0), (-30, -1.0), (89, 1.0), (90, 2.0)]
)
def test_trip_minutes_round_half_away_from_zero(spark, seconds, expected):
    start = dt.datetime(2019, 1, 1, 12, 0, 0)
    df = spark.createDataFrame([(start, start + dt.timedelta(seconds=seconds))], "a timestamp, b timestamp")
    assert df.select(trip_minutes(F.col("a"), F.col("b"))).first()[0] == expected


def test_trip_minutes_cuts_to_whole_seconds_and_keeps_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 1, 1, 0, 0, 0, 900000), dt.datetime(2019, 1, 1, 0, 0, 30, 100000)),
         (dt.datetime(2019, 1, 1), None)],
        "a timestamp, b timestamp",
    )
    assert [r[0] for r in df.select(trip_minutes(F.col("a"), F.col("b"))).collect()] == [1.0, None]


def test_pickup_range_is_strict(spark):
    texts = ["2018-12-31 23:59:59", "2018-12-31 23:59:59.5", "2021-01-01 00:00:00", "2020-12-31 23:59:59", "n/a"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").withColumn("t", parse_time_text(F.col("s")))
    assert sorted(r.s for r in filter_time_range(df, "t").collect()) == ["2018-12-31 23:59:59.5", "2020-12-31 23:59:59"]
