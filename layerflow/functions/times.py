"""Trip time parsing and trip duration, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted time text, after trimming blanks: year-month-day, optionally a space
# or 'T' and hour:minute[:second[.fraction]]. Month, day and hour may have one digit.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$"

# Pickups are kept strictly between these two instants (UTC).
PICKUP_AFTER = "2018-12-31 23:59:59"
PICKUP_BEFORE = "2021-01-01 00:00:00"


def parse_time_text(text: Column) -> Column:
    """Timestamp of a trip time string, or NULL when it is not a valid time.

    Spark's own cast accepts more shapes (a bare hour, a zone suffix), so the
    text is first checked against the accepted grammar; impossible dates and
    hours then fail the cast and give NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIME_TEXT_PATTERN), trimmed.try_cast("timestamp"))


def trip_minutes(pickup: Column, dropoff: Column) -> Column:
    """Whole minutes between two timestamps, rounded half away from zero.

    Each time is first cut to whole seconds; the result is a whole-valued double,
    NULL when either time is NULL, and negative for a dropoff before the pickup.
    """
    seconds = F.unix_seconds(dropoff) - F.unix_seconds(pickup)
    return F.round(seconds / F.lit(60.0))


def parse_trip_times(df: DataFrame, pickup_col: str, dropoff_col: str) -> DataFrame:
    """Add ``pickup_time``, ``dropoff_time`` and ``pickup_date`` parsed from text columns."""
    return (
        df.withColumn("pickup_time", parse_time_text(F.col(pickup_col)))
        .withColumn("dropoff_time", parse_time_text(F.col(dropoff_col)))
        .withColumn("pickup_date", F.to_date("pickup_time"))
    )


def in_pickup_range(ts: Column, after: str = PICKUP_AFTER, before: str = PICKUP_BEFORE) -> Column:
    """Strictly after ``after`` and strictly before ``before``; NULL is not in range."""
    return (ts > F.lit(after).cast("timestamp")) & (ts < F.lit(before).cast("timestamp"))


def filter_time_range(df: DataFrame, col: str, after: str = PICKUP_AFTER, before: str = PICKUP_BEFORE) -> DataFrame:
    """Keep rows whose timestamp column lies strictly between the two bounds."""
    return df.filter(in_pickup_range(F.col(col), after, before))
