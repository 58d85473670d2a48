"""Medians, forecasts, held trips and join plans against plain Python. Trips are made up for the tests."""

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from layerflow.operators import held, join_plans, tables, trips
from layerflow.operators.medians import exact_medians
from layerflow.plans import sales
from layerflow.session import read_table


def test_medians_are_exact_for_hot_and_small_groups(spark):
    rng = random.Random(1)
    rows = [("hot", rng.choice([1.5, 2.5, rng.random()])) for _ in range(3001)]
    rows += [(k, float(v)) for k in (None, "a", "b", "c") for v in rng.sample(range(100), rng.randint(1, 6))]
    rows += [("zeros", 0.0), ("zeros", -0.0), ("two", 1.0), ("two", 4.0)]
    values = defaultdict(list)
    for k, v in rows:
        values[k].append(v)
    found = exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(5), ["k"], "v").collect()
    assert {r.k: r.median for r in found} == {k: statistics.median(v) for k, v in values.items()}
    assert len(found) == len(values)


def pickups(spark, times):
    rows = [(zone, time) for zone, time in times]
    return spark.createDataFrame(rows, "pickup_zone_id int, pickup_time timestamp")


def test_join_report_tells_broadcast_and_split(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    cheap, skewed = sales.skewed_join_plan_report(spark, f"{small_dir}/../sf0.01").collect()
    assert (cheap.planned_kind, cheap.join_kind, cheap.splits) == ("sort merge", "broadcast", 0)
    assert (skewed.join_kind, skewed.skewed_partitions) == ("sort merge", 1) and skewed.splits > 1
    facts, items = (read_table(spark, f"{small_dir}/../sf0.01", t) for t in ("product_sales", "products"))
    joined = facts.join(items, F.col("s_item_id") == F.col("i_item_id"))
    assert (cheap.joined_rows, skewed.joined_rows) == (joined.filter("i_price < 10").count(), joined.count())
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
    assert join_plans.run_and_describe(spark.range(3))["join_kind"] is None
