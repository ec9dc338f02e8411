"""Date and time expressions. ``timestamp_ntz`` values are never shifted by the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MONTH_KEY = 0


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return (
        F.year(date_col).cast("long") * 10000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def month_key(day_key: Column) -> Column:
    """Convert a date key to a ``yyyymm`` month key, or ``UNKNOWN_MONTH_KEY`` if it is null."""
    return F.coalesce(F.floor(day_key / 100).cast("int"), F.lit(UNKNOWN_MONTH_KEY))


def month_key_to_date(key: Column) -> Column:
    """Return the first day of the month ``yyyymm``, or null for ``UNKNOWN_MONTH_KEY``."""
    return F.when(
        key != UNKNOWN_MONTH_KEY, F.make_date(F.floor(key / 100), key % 100, F.lit(1))
    )


def timestamp_ntz_literal(timestamp: datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal; a plain literal would be tied to a time zone."""
    return F.lit(timestamp and str(timestamp)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two ``timestamp_ntz`` values, unaffected by daylight saving time."""
    return (end - start).cast("long")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to whole seconds since the Unix epoch."""
    return seconds_between(timestamp_ntz_literal("1970-01-01"), F.col(timestamp_col))
