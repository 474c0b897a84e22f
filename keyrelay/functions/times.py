"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + _to_micros(delta))


def span_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_to_micros(duration))))


def window_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of complete windows between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / duration.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def max_log_time(log_df: DataFrame) -> Column:
    """Return the maximum ``log_time`` as a scalar subquery."""
    return log_df.agg(F.max("log_time")).scalar()


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
