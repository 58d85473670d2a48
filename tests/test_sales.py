import contextlib
from collections import defaultdict
from io import StringIO

from pyspark.sql import functions as F

from layerflow.operators.sales import item_revenue
from layerflow.sources.generators import generate_items, generate_skewed_sales


def brute_force(sales_rows, item_rows, max_price=None):
    price = {r.i_item_id: r.i_price for r in item_rows}
    totals = defaultdict(list)
    for s in sales_rows:
        if s.s_item_id not in price:
            continue
        p = price[s.s_item_id]
        if max_price is not None and (p is None or p >= max_price):
            continue
        totals[s.s_date].append(None if p is None or s.s_quantity is None else p * s.s_quantity)
    return {d: (sum(v for v in vals if v is not None) if any(v is not None for v in vals) else None) for d, vals in totals.items()}


def test_item_revenue_gives_the_brute_force_result(spark, odd_dir):
    sales = spark.read.parquet(f"{odd_dir}/product_sales.parquet")
    items = spark.read.parquet(f"{odd_dir}/products.parquet")
    want = brute_force(sales.collect(), items.collect())
    assert {r.s_date: r.total_sales for r in item_revenue(sales, items).collect()} == want
    cheap = {r.s_date: r.total_sales for r in item_revenue(sales, items, max_price=10).collect()}
    assert cheap == brute_force(sales.collect(), items.collect(), max_price=10)


def test_revenue_aggregates_before_the_join(spark, capsys):
    items = generate_items(spark, 500, seed=3)
    sales = generate_skewed_sales(spark, 20_000, 500, seed=4, num_partitions=8)
    item_revenue(sales, items).explain()
    plan = capsys.readouterr().out
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:]
    hot = sales.filter(F.col("s_item_id") == 100).count()
    assert 0.75 < hot / 20_000 < 0.85


def test_generated_sales_shape(spark):
    sales = generate_skewed_sales(spark, 5_000, 200, seed=1)
    stats = sales.agg(F.min("s_quantity"), F.max("s_quantity"), F.countDistinct("s_date"), F.max("s_date")).first()
    assert stats[0] >= 0 and stats[1] <= 99 and stats[2] <= 360
    assert str(stats[3]) <= "2020-12-31"
    assert generate_items(spark, 100, seed=2).agg(F.max("i_price")).first()[0] <= 999


def test_adaptive_execution_turns_the_shuffle_join_into_a_broadcast(spark, odd_dir):
    sales = spark.read.parquet(f"{odd_dir}/product_sales.parquet")
    items = spark.read.parquet(f"{odd_dir}/products.parquet")
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = item_revenue(sales, items, max_price=10)
        df.collect()
        out = StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        final, initial = out.getvalue().split("== Initial Plan ==")
        assert "isFinalPlan=true" in final and "BroadcastHashJoin" in final
        assert "SortMergeJoin" in initial
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_daily_quantity_shuffle_is_coalesced(spark, odd_dir):
    from layerflow.operators.sales import daily_quantity

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = daily_quantity(spark.read.parquet(f"{odd_dir}/product_sales.parquet"))
        df.collect()
        out = StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        final = out.getvalue().split("== Initial Plan ==")[0]
        assert "AQEShuffleRead" in final and "coalesced" in final
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
