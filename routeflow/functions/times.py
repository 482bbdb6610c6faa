"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeflow.functions.dates import date_key

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Return microseconds since the epoch. ``dt`` must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return to_micros(dt - EPOCH)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(dt)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def window_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, counted from the epoch."""
    epoch_us = F.unix_micros(timestamp)
    window_us = F.lit(to_micros(duration))
    return F.call_function("div", epoch_us - F.pmod(epoch_us, window_us), window_us)


def window_floor(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing ``timestamp``."""
    epoch_us = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_us - F.pmod(epoch_us, F.lit(to_micros(duration))))


def date_in_zone(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the calendar date of ``timestamp`` in ``time_zone``."""
    local_time = (
        timestamp if time_zone == "UTC" else F.from_utc_timestamp(timestamp, time_zone)
    )
    return F.date_from_unix_date(window_index(local_time, DAY).cast("int"))


def hour_key(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp`` as a yyyyMMddHH integer, usable as a partition key."""
    return date_key(date_in_zone(timestamp)) * 100 + F.pmod(
        window_index(timestamp, HOUR), F.lit(24)
    )
