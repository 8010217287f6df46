"""Date and duration expressions. Timestamps are interpreted in UTC regardless of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def date_array(dates: Iterable[date]) -> Column:
    """Return the dates as an array literal."""
    return lit(list(dates)).cast("array<date>")


def day_label(date_col: Column | str) -> Column:
    """Format a date for display to families, e.g. ``Tuesday 1/9``."""
    return date_format(date_col, "EEEE M/d")


def format_iso_date(date_col: Column | str) -> Column:
    """Format a date as ISO 8601, e.g. ``2024-01-09``."""
    return date_format(date_col, "yyyy-MM-dd")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def day_partition_bucket(day_number: Column | str) -> Column:
    """Return the 16-day partition bucket. Buckets wrap around, so outlier dates create at most 256 partitions."""
    return shiftright(day_number, 4).bitwiseAND(255)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_midnight(date_col: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_micros(unix_date(date_col) * MICROS_PER_DAY)


def days_late(recorded_at: Column, att_date: Column) -> Column:
    """Return the calendar days from the attendance date to when the mark was recorded; negative if recorded early."""
    return datediff(utc_date(recorded_at), att_date)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference between two timestamps in microseconds."""
    return unix_micros(end) - unix_micros(start)
