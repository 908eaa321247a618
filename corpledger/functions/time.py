"""Time arithmetic. Timestamps are compared as integer microseconds, never as floating point."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, to_date, trunc, unix_micros, when

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH_OF_YEAR_10000 = 253_402_300_800


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def start_of_month(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def epoch_to_micros(epoch_seconds: Column) -> Column:
    """Convert fractional epoch seconds to integer microseconds; null for year 10000 or later."""
    seconds = epoch_seconds.try_cast("decimal(18,6)")
    return when(
        seconds < _EPOCH_OF_YEAR_10000, (seconds * MICROS_PER_SECOND).cast("bigint")
    )
