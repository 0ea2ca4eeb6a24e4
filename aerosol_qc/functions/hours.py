"""Helpers for timezone-naive hourly timestamps.

Station timestamps have no time zone. Spark's `date_format`, `date_trunc` and `timestamp_diff` convert them through
the session time zone, which shifts them at DST transitions, so this module avoids those functions.
"""

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerosol_qc.functions.values import ColumnOrName, as_column

HOUR = timedelta(hours=1)
HOUR_TEXT_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}:([01][0-9]|2[0-3])\z"


def parse_hour_text(text: ColumnOrName) -> Column:
    """Parse a strict `yyyy-MM-dd:HH` string, returning null for any other format or an invalid date."""
    timestamp = F.replace(text, F.lit(":"), F.lit(" ")).try_cast("timestamp_ntz")
    return F.when(as_column(text).rlike(HOUR_TEXT_PATTERN), timestamp)


def parse_hour_key(key: ColumnOrName) -> Column:
    """Parse a strict `yyyyMMddHH` string, returning null if it is invalid."""
    key = as_column(key)
    date = F.concat_ws("-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2))
    return F.when(
        F.length(key) == 10, parse_hour_text(F.concat_ws(":", date, key.substr(9, 2)))
    )


def format_hour_text(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd:HH`."""
    return F.replace(
        as_column(time).cast("string").substr(1, 13), F.lit(" "), F.lit(":")
    )


def hour_key(time: ColumnOrName) -> Column:
    """Format a timestamp as `yyyyMMddHH`."""
    return F.translate(format_hour_text(time), "-:", "")


def day_key(time: ColumnOrName) -> Column:
    """Format a timestamp or date as `yyyyMMdd`."""
    return F.lpad(
        (F.year(time) * 10000 + F.month(time) * 100 + F.dayofmonth(time)).cast(
            "string"
        ),
        8,
        "0",
    )


def month_key(time: ColumnOrName) -> Column:
    """Format a timestamp or date as `yyyyMM`."""
    return F.lpad((F.year(time) * 100 + F.month(time)).cast("string"), 6, "0")


def is_on_the_hour(time: ColumnOrName) -> Column:
    """Check whether a timestamp's minutes, seconds and fractional seconds are all zero."""
    return (F.minute(time) == 0) & (F.extract(F.lit("second"), time) == 0)


def epoch_hours(time: ColumnOrName) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00."""
    return F.unix_date(as_column(time).cast("date")).cast("long") * 24 + F.hour(time)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of hours from `start` to `end`, both truncated to the hour."""
    return epoch_hours(end) - epoch_hours(start)


def add_hours(time: ColumnOrName, hours: Column | int) -> Column:
    """Add a number of hours to a timestamp."""
    return F.timestamp_add("HOUR", F.lit(hours), time)


def hours_in_month(day: ColumnOrName) -> Column:
    """Return the number of hours in the calendar month of a timestamp or date."""
    return F.dayofmonth(F.last_day(day)).cast("long") * 24


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain `lit` would apply the Python process's time zone."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"station times have no zone, but {timestamp} has one")
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def in_time_range(time: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Check whether `start <= time < end`, in a form that supports predicate pushdown."""
    return (as_column(time) >= timestamp_ntz_literal(start)) & (
        as_column(time) < timestamp_ntz_literal(end)
    )


def hour_spine(start: datetime, end: datetime) -> Column:
    """Return an array of hourly timestamps from `start` (inclusive) to `end` (exclusive)."""
    if end <= start:
        raise ValueError(f"no hour lies from {start} to {end}")
    return F.sequence(
        timestamp_ntz_literal(start),
        timestamp_ntz_literal(end - timedelta.resolution),
        F.lit(HOUR),
    )


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """Return the start (inclusive) and end (exclusive) of a `yyyyMM` month."""
    if not re.fullmatch("[0-9]{6}", month):
        raise ValueError(f"a month is written as yyyyMM, not {month!r}")
    start = datetime(int(month[:4]), int(month[4:]), 1)
    return start, (start + timedelta(days=31)).replace(day=1)


def months_in_range(start: datetime, end: datetime) -> list[str]:
    """List the `yyyyMM` months that overlap the range `[start, end)`."""
    months = []
    while start < end:
        months.append(f"{start.year:04d}{start.month:02d}")
        start = month_bounds(months[-1])[1]
    return months
