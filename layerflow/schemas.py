"""Table layouts of the trip pipeline and the sales and people tables.

Column order matters for CSV files and Avro records, which bind by position;
table writes in this package always bind by name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "binary": BinaryType(),
}

# Yellow feed columns in feed order.
YELLOW = _struct(
    "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

# Green feed columns in feed order; also the field order of a green message record.
GREEN = _struct(
    "VendorID int, lpep_pickup_datetime string, lpep_dropoff_datetime string, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type int, trip_type int, "
    "congestion_surcharge double"
)

# Raw trips of both feeds, times still text.
BRONZE = _struct(
    "color string, VendorID int, pep_pickup_datetime string, pep_dropoff_datetime string, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type int, trip_type int, "
    "congestion_surcharge double"
)

# Refined trips with zone names at both ends.
SILVER = _struct(
    "color string, pickup_date date, pickup_time timestamp, dropoff_time timestamp, "
    "pickup_zone_id int, pickup_borough string, pickup_zone_name string, "
    "dropoff_zone_id int, dropoff_borough string, dropoff_zone_name string, "
    "passenger_count int, trip_distance double, trip_minutes double, tip_amount double, "
    "total_amount double"
)

# Route totals.
GOLD = _struct(
    "color string, pickup_borough string, pickup_zone_name string, dropoff_borough string, "
    "dropoff_zone_name string, total_passengers bigint, total_distance double, "
    "total_minutes double, total_amount double"
)

ROUTE_KEYS = ["color", "pickup_borough", "pickup_zone_name", "dropoff_borough", "dropoff_zone_name"]
ROUTE_TOTALS = ["total_passengers", "total_distance", "total_minutes", "total_amount"]

# Default key of the insert-only silver merge: color and trip times.
SILVER_MERGE_KEYS = ["color", "pickup_date", "pickup_time", "dropoff_time"]

ZONES = _struct("LocationID int, Borough string, Zone string, service_zone string")

PEOPLE = _struct("person_id bigint, First string, Last string, Age int")

ITEMS = _struct("i_item_id bigint, i_price int")

SALES = _struct("s_item_id int, s_quantity int, s_date date")

# A message as a broker delivers it.
MESSAGES = _struct(
    "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"
)

# Landing files carry the yellow columns plus the name of the file they arrived in.
LANDED_YELLOW = StructType([StructField("file_name", StringType(), True), *YELLOW.fields])


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
