"""Trip transforms shared by batch jobs and micro-batches.

Each function takes and returns a DataFrame, so the same logical plan serves a
one-off batch, a streaming DataFrame and a ``foreachBatch`` callback.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.functions.times import (
    PICKUP_AFTER,
    PICKUP_BEFORE,
    in_pickup_range,
    parse_time_text,
    trip_minutes,
)
from layerflow.operators.medians import exact_medians, join_null_safe

# Feed colors and the prefix of their time columns.
FEED_PREFIXES = {"yellow": "tpep_", "green": "lpep_"}


def normalize_feed(df: DataFrame, color: str, prefix: str | None = None) -> DataFrame:
    """Tag a raw feed with its color and rename ``<prefix>*`` time columns to ``pep_*``.

    Values are unchanged and every other column is kept in place, after ``color``.
    """
    prefix = prefix or FEED_PREFIXES[color]
    renames = {c: "pep_" + c[len(prefix):] for c in df.columns if c.startswith(prefix)}
    renamed = df.withColumnsRenamed(renames) if renames else df
    return renamed.select(F.lit(color).alias("color"), *[F.col(f"`{c}`") for c in renamed.columns])


def to_bronze(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a normalized feed onto the 21 bronze columns by name; absent ones are NULL.

    ``keep`` names extra columns (such as lineage) carried after them.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schemas.BRONZE.fields
        ],
        *keep,
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Append normalized feeds into one bronze row set, matching columns by name."""
    return reduce(lambda a, b: a.unionByName(b), [to_bronze(f) for f in feeds])


def bronze_from_feeds(yellow: DataFrame | None, green: DataFrame | None) -> DataFrame:
    """Bronze rows from the raw yellow and green feeds (either may be missing)."""
    parts = []
    if yellow is not None:
        parts.append(normalize_feed(yellow, "yellow"))
    if green is not None:
        parts.append(normalize_feed(green, "green"))
    return union_feeds(*parts)


def attach_zones(
    trips: DataFrame,
    zones: DataFrame,
    pickup_id: str = "PULocationID",
    dropoff_id: str = "DOLocationID",
) -> DataFrame:
    """Inner-join the zone lookup at both trip ends.

    Adds ``pickup_borough``, ``pickup_zone_name``, ``dropoff_borough`` and
    ``dropoff_zone_name``. An unknown or NULL id drops the trip; an id listed
    twice yields one row per listing. A lookup within Spark's broadcast
    limit leaves the trip side unshuffled.
    """
    lookup = zones.select(F.col("LocationID").alias("_zone_id"), "Borough", "Zone")
    pick = lookup.select(
        F.col("_zone_id").alias("_pu_id"),
        F.col("Borough").alias("pickup_borough"),
        F.col("Zone").alias("pickup_zone_name"),
    )
    drop = lookup.select(
        F.col("_zone_id").alias("_do_id"),
        F.col("Borough").alias("dropoff_borough"),
        F.col("Zone").alias("dropoff_zone_name"),
    )
    return (
        trips.join(pick, F.col(pickup_id) == F.col("_pu_id"), "inner")
        .join(drop, F.col(dropoff_id) == F.col("_do_id"), "inner")
        .drop("_pu_id", "_do_id")
    )


def refine_trips(
    bronze: DataFrame,
    zones: DataFrame,
    after: str = PICKUP_AFTER,
    before: str = PICKUP_BEFORE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Bronze to silver: parse times, keep in-range pickups, attach zones, add minutes.

    Only the pickup is filtered: negative durations, zero passengers and NULL
    dropoffs pass. The range filter runs before the zone joins. ``keep`` names
    extra bronze columns (such as lineage) carried after the silver columns.
    """
    timed = bronze.select(
        "color",
        parse_time_text(F.col("pep_pickup_datetime")).alias("pickup_time"),
        parse_time_text(F.col("pep_dropoff_datetime")).alias("dropoff_time"),
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "trip_distance",
        "tip_amount",
        "total_amount",
        *keep,
    ).filter(in_pickup_range(F.col("pickup_time"), after, before))
    joined = attach_zones(timed, zones)
    return joined.select(
        "color",
        F.to_date("pickup_time").alias("pickup_date"),
        "pickup_time",
        "dropoff_time",
        F.col("PULocationID").alias("pickup_zone_id"),
        "pickup_borough",
        "pickup_zone_name",
        F.col("DOLocationID").alias("dropoff_zone_id"),
        "dropoff_borough",
        "dropoff_zone_name",
        "passenger_count",
        "trip_distance",
        trip_minutes(F.col("pickup_time"), F.col("dropoff_time")).alias("trip_minutes"),
        "tip_amount",
        "total_amount",
        *keep,
    )


def route_totals(silver: DataFrame) -> DataFrame:
    """Sum passengers, distance, minutes and amount per color and route.

    A route is the pickup and dropoff borough and zone name; NULL is a group of
    its own and names compare exactly. The partial aggregate runs before the
    shuffle, so a busy route costs one row per task in the exchange.
    """
    return silver.groupBy(*schemas.ROUTE_KEYS).agg(
        F.sum("passenger_count").cast("bigint").alias("total_passengers"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("trip_minutes").alias("total_minutes"),
        F.sum("total_amount").alias("total_amount"),
    )


def feed_quality(bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Per color: rows, and the rows that refining would drop or flag.

    Counts are independent of each other. ``refined_rows`` is the number of
    silver rows refining yields for the color, zone duplicates multiplying.
    The zone ids are reduced to a per-id listing count with one aggregate over
    the lookup, joined once per trip end.
    """
    listings = zones.filter(F.col("LocationID").isNotNull()).groupBy("LocationID").agg(F.count("*").alias("n"))
    pu = listings.select(F.col("LocationID").alias("_pu"), F.col("n").alias("_pu_n"))
    do = listings.select(F.col("LocationID").alias("_do"), F.col("n").alias("_do_n"))
    timed = bronze.select(
        "color",
        parse_time_text(F.col("pep_pickup_datetime")).alias("pickup_time"),
        parse_time_text(F.col("pep_dropoff_datetime")).alias("dropoff_time"),
        "PULocationID",
        "DOLocationID",
    )
    joined = timed.join(pu, F.col("PULocationID") == F.col("_pu"), "left").join(
        do, F.col("DOLocationID") == F.col("_do"), "left"
    )
    in_range = in_pickup_range(F.col("pickup_time"))
    known = F.col("_pu_n").isNotNull() & F.col("_do_n").isNotNull()
    minutes = trip_minutes(F.col("pickup_time"), F.col("dropoff_time"))
    return joined.groupBy("color").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("pickup_time").isNull()).alias("bad_pickup"),
        F.count_if(F.col("pickup_time").isNotNull() & ~in_range).alias("out_of_range"),
        F.count_if(~known).alias("unknown_zone"),
        F.count_if(F.col("dropoff_time").isNull()).alias("null_dropoff"),
        F.count_if(minutes < 0).alias("negative_minutes"),
        F.coalesce(
            F.sum(F.when(in_range & known, F.col("_pu_n") * F.col("_do_n"))), F.lit(0)
        ).cast("bigint").alias("refined_rows"),
    )


def payment_rate_summary(bronze: DataFrame, payment_types: DataFrame, rate_codes: DataFrame) -> DataFrame:
    """Trips and amounts per color, payment description and rate description.

    Codes missing from a lookup (or NULL) keep the trip with a NULL
    description. Lookups within Spark's broadcast limit leave the
    trips to be shuffled only as partial aggregates.
    """
    payments = payment_types.select("payment_type", "payment_desc")
    rates = rate_codes.select(F.col("RatecodeID").alias("_rate"), "rate_desc")
    joined = bronze.join(payments, "payment_type", "left").join(rates, F.col("RatecodeID") == F.col("_rate"), "left")
    return joined.groupBy("color", "payment_desc", "rate_desc").agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("tip_amount").alias("total_tips"),
    )


def zone_hourly_balance(silver: DataFrame) -> DataFrame:
    """Cabs leaving and arriving per zone and hour, and the day's surplus of arrivals up to that hour.

    A trip leaves its pickup zone in the hour of its pickup and, if it has a
    dropoff time, arrives in its dropoff zone in that hour. Trips are counted
    per task before anything is shuffled; the running sum then has at most 24
    rows for a zone and day.
    """
    ends = F.array(
        F.struct(F.col("pickup_zone_id").alias("zone_id"), F.col("pickup_time").alias("time"), F.lit(1).alias("leaves")),
        F.struct(F.col("dropoff_zone_id").alias("zone_id"), F.col("dropoff_time").alias("time"), F.lit(0).alias("leaves")),
    )
    events = silver.select(F.inline(ends)).filter("time is not null")
    hourly = events.groupBy("zone_id", F.date_trunc("hour", "time").alias("hour_start")).agg(
        F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals")
    )
    day = Window.partitionBy("zone_id", F.to_date("hour_start")).orderBy("hour_start")
    return hourly.withColumn("day_balance", F.sum(F.col("arrivals") - F.col("departures")).over(day))


def reconcile_route_totals(silver: DataFrame, warehouse: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare a warehouse summary with the route totals of silver, one row per route on either side.

    Both sides are grouped together by route, where NULL equals NULL, so no row
    is lost to a join. ``status`` is the first that holds: ``missing`` (no
    warehouse row), ``left_over`` (no silver row), ``repeated`` (several
    warehouse rows), ``equal`` (all totals within ``tolerance``), ``different``.
    """
    sides = route_totals(silver).withColumn("_found", F.lit(0)).unionByName(warehouse.withColumn("_found", F.lit(1)))

    def total(column: str, found: int) -> Column:
        return F.sum(F.when(F.col("_found") == found, F.col(column)))

    routes = sides.groupBy(*schemas.ROUTE_KEYS).agg(
        F.sum("_found").alias("warehouse_rows"), F.count_if(F.col("_found") == 0).alias("_silver_rows"),
        *[total(c, found).alias(f"_{c}_{found}") for c in schemas.ROUTE_TOTALS for found in (0, 1)],
    )
    agree = reduce(lambda a, b: a & b, [
        F.coalesce(
            F.abs(F.col(f"_{c}_0") - F.col(f"_{c}_1")) < tolerance, F.col(f"_{c}_0").isNull() & F.col(f"_{c}_1").isNull()
        ) for c in schemas.ROUTE_TOTALS
    ])
    status = (
        F.when(F.col("warehouse_rows") == 0, "missing").when(F.col("_silver_rows") == 0, "left_over")
        .when(F.col("warehouse_rows") > 1, "repeated").when(agree, "equal").otherwise("different")
    )
    return routes.select(
        *schemas.ROUTE_KEYS, "warehouse_rows", F.col("_total_amount_0").alias("silver_amount"),
        F.col("_total_amount_1").alias("warehouse_amount"), status.alias("status"),
    )


PRICE_ROUTE = ["color", "pickup_borough", "dropoff_borough"]


def unusual_fares(silver: DataFrame, factor: float = 3.0) -> DataFrame:
    """Trips whose price per mile is over ``factor`` times the median of their route, or below that part of it.

    A route is a color with the boroughs at both ends. Trips without a distance
    above 0 or without an amount are left out, as are routes whose median is 0 or
    less.
    """
    finite = [F.abs(F.col(c)) < float("inf") for c in ("trip_distance", "total_amount")]
    priced = silver.filter((F.col("trip_distance") > 0) & finite[0] & finite[1]).withColumn(
        "price_per_mile", F.col("total_amount") / F.col("trip_distance")
    )
    usual = exact_medians(priced, PRICE_ROUTE, "price_per_mile").filter("median > 0")
    joined = join_null_safe(priced, usual, PRICE_ROUTE)
    price, median = F.col("price_per_mile"), F.col("median")
    return joined.filter((price > median * factor) | (price < median / factor)).select(
        "color", "pickup_time", "dropoff_time", "pickup_zone_id", "pickup_borough", "dropoff_zone_id",
        "dropoff_borough", "trip_distance", "total_amount", "price_per_mile", median.alias("usual_price"),
    )
