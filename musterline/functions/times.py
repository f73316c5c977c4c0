"""UTC time arithmetic on integer microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_WEEK = 168

# Microseconds summed over an entire outfit can overflow 64 bits, so they need a wider type.
WIDE_DECIMAL = "decimal(28, 0)"

# The Unix epoch, 1970-01-01, was a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3
# The last second of the year 9999.
_MAX_EPOCH_SECONDS = 253_402_300_799


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the period of `duration` containing `ts`, counted from the epoch."""
    return floor_div(F.unix_micros(ts), to_micros(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    return F.timestamp_micros(index.cast("bigint") * to_micros(duration))


def from_epoch_day(epoch_day: Column) -> Column:
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_day(ts: Column | str) -> Column:
    return from_epoch_day(period_index(ts, DAY))


def utc_hour(ts: Column | str) -> Column:
    return period_start(period_index(ts, HOUR), HOUR)


def utc_week(ts: Column | str) -> Column:
    """Return the date of the Monday on or before `ts`."""
    return F.trunc(utc_day(ts), "week")


def hour_of_day(ts: Column | str) -> Column:
    return F.pmod(period_index(ts, HOUR), F.lit(24))


def hour_of_week(ts: Column | str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.pmod(period_index(ts, HOUR) + 24 * _EPOCH_WEEKDAY, F.lit(HOURS_PER_WEEK))


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration. Adding an interval would follow DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return to_seconds(micros_between(start, end))


def to_seconds(microseconds: Column) -> Column:
    return microseconds.cast("double") / 1e6


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1970 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(0, _MAX_EPOCH_SECONDS), seconds))


def parse_event_seconds(event_time: Column) -> Column:
    """Parse the producer's event time as epoch seconds; null unless it is exactly ten digits."""
    return F.when(event_time.rlike(r"\A[0-9]{10}\z"), event_time.try_cast("bigint"))
