"""Epoch-based time arithmetic, so that periods align to UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
# 0000-01-01T00:00:00Z to 9999-12-31T23:59:59Z.
EPOCH_SECONDS_RANGE = (-62_167_219_200, 253_402_300_799)


def period_index(timestamp: Column | str, period_seconds: Column | int) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate `timestamp` to the start of its period."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in signed, fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
