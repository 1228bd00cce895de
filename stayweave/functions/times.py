"""Timestamp arithmetic that is independent of the time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by elapsed time. Adding an interval would count days in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + microseconds(offset))
