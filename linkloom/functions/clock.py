"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(time: Column, offset: timedelta) -> Column:
    """Shift ``time`` by exactly ``offset``, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


def truncate_to_period(time: Column, period: timedelta) -> Column:
    """Truncate ``time`` to the start of its period, with periods aligned to the Unix epoch."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def utc_date(time: Column) -> Column:
    """Return the UTC date of ``time``."""
    epoch_days = F.unix_seconds(truncate_to_period(time, DAY)) / DAY.total_seconds()
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_month(time: Column) -> Column:
    """Return the first day of the UTC month of ``time``."""
    return F.trunc(utc_date(time), "month")
