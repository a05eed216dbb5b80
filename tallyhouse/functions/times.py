"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, make_dt_interval


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounded down."""
    since_epoch = time - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return floor(since_epoch.cast("decimal(18, 6)")).cast("bigint")


def time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(epoch_seconds(time) / bucket_seconds)


def clock_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))
