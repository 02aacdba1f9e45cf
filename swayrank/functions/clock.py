"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(offset))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch (midnight UTC)."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date as the number of days since the Unix epoch."""
    day = timedelta(days=1)
    return (unix_seconds(floor_timestamp(timestamp, day)) / day.total_seconds()).cast(
        "int"
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(date_from_unix_date(utc_day(timestamp)), "month")
