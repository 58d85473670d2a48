"""Each batch job against the DuckDB statement that states its result."""

import pytest

from layerflow import schemas
from layerflow.plans import sales, streams, tables, trips
from layerflow.plans.sql import statement

from .support import as_multiset, assert_same_rows, duckdb_rows

JOBS = [
    (trips.trip_route_totals_batch, "route_totals_from_raw"),
    (trips.trip_refine_batch, "refined_trips_from_raw"),
    (trips.feed_normalize, "yellow_normalized"),
    (trips.union_feeds, "bronze_trips"),
    (trips.parse_trip_times, "yellow_parsed_times"),
    (trips.trip_minutes_calc, "yellow_trip_minutes"),
    (trips.pickup_range_filter, "yellow_in_pickup_range"),
    (trips.zone_attach, "yellow_with_zones"),
    (trips.route_totals_from_silver, "route_totals_of_silver"),
    (trips.color_counts, "bronze_color_counts"),
    (trips.feed_quality_report, "feed_quality"),
    (trips.pickup_sort, "green_by_pickup_text"),
    (trips.row_count_after_load, "loaded_table_counts"),
    (trips.payment_rate_summary, "payment_rate_summary"),
    (sales.daily_quantity, "daily_quantity"),
    (sales.cheap_item_revenue, "cheap_item_revenue"),
    (sales.skewed_item_revenue, "item_revenue"),
    (sales.cheap_items_table, "cheap_items"),
    (tables.silver_insert_only_merge, "silver_after_green_merge"),
    (tables.warehouse_route_upsert, "warehouse_after_upsert"),
    (tables.zones_clone_and_delete, "zones_and_trimmed_clone"),
    (tables.people_delete_over_age, "people_under_50"),
    (tables.people_not_null_write, "people_required_names"),
    (tables.people_add_check, "people_age_rule_attempts"),
    (tables.people_checked_insert, "people_write_outcomes"),
    (tables.balanced_write, "yellow_trips_rows"),
    (tables.silver_delete_and_regold, "route_totals_without_unknown_pickups"),
    (streams.stream_table_rate_limited, "refined_trips_rows"),
    (streams.gold_totals_stream, "route_totals_of_silver"),
    (streams.warehouse_detail_publish, "refined_trips_rows"),
    (streams.warehouse_summary_refresh, "route_totals_of_silver"),
]


def test_previews_show_rows_of_the_table(spark, odd_dir):
    table = as_multiset(spark.read.parquet(f"{odd_dir}/refined_trips.parquet").collect())
    shown = as_multiset(trips.preview_rows_of_silver(spark, odd_dir).collect())
    assert sum(shown.values()) == 100 and not shown - table
    assert as_multiset(trips.preview_rows_of_silver(spark, odd_dir, n=10**6).collect()) == table
    first = trips.preview_rows_of_silver(spark, odd_dir, order_by=schemas.column_names(schemas.SILVER))
    assert_same_rows(first.collect(), duckdb_rows(odd_dir, statement("silver_preview")))


def test_ordered_outputs_are_ordered(spark, small_dir):
    q = [r.q for r in sales.daily_quantity(spark, small_dir).collect()]
    assert q == sorted(q, key=lambda v: (v is None, -(v or 0)))
    texts = [r.lpep_pickup_datetime for r in trips.pickup_sort(spark, small_dir).collect()]
    nulls = [t for t in texts if t is None]
    assert texts[: len(nulls)] == nulls
    rest = texts[len(nulls):]
    assert rest == sorted(rest, key=lambda t: t.encode("utf-8"))
