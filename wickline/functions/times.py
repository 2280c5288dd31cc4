"""Helpers for timestamps, date parts and provider-specific time formats. All times are in UTC."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, column

Instant = str | date | datetime

QUARTER_HOUR = timedelta(minutes=15)
ONE_DAY = timedelta(days=1)

EPOCH_PATTERN = r"\A\d{1,10}\z"
TIME_PATTERN = r"\A\d\d:\d\d:\d\d\z"
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
DATE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?\z"
DAY_FIRST_PATTERN = r"\A(\d\d)-(\d\d)-((?!0000)\d{4})\z"

# Minimum and maximum epoch seconds for the years 1 to 9999.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def to_utc_datetime(value: Instant) -> datetime:
    """Convert an ISO string, date or datetime to a UTC datetime. A date without a time is treated as midnight."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def lookback_start(
    as_of: Instant, *, hours: int = 0, days: int = 0, years: int = 0
) -> datetime:
    """Return the start of a lookback window ending at `as_of`. Subtracting years from a leap day gives 28 February."""
    end = to_utc_datetime(as_of)
    day = 28 if years and (end.month, end.day) == (2, 29) else end.day
    return end.replace(year=end.year - years, day=day) - timedelta(
        days=days, hours=hours
    )


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert numeric epoch seconds to a timestamp, keeping fractional seconds; null outside the years 1 to 9999."""
    seconds = column(seconds)
    return F.timestamp_seconds(
        F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    )


def to_epoch(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole epoch seconds."""
    return F.unix_seconds(timestamp)


def parse_epoch(text: ColumnOrName) -> Column:
    """Parse one to ten digits as epoch seconds. Longer values are assumed to be milliseconds sent in error and give null."""
    text = column(text)
    return F.timestamp_seconds(
        F.when(text.rlike(EPOCH_PATTERN), text).try_cast("bigint")
    )


def parse_time_strict(text: ColumnOrName, pattern: str) -> Column:
    """Parse a year-first timestamp string, returning null if it is invalid or does not match the regex `pattern`."""
    text = column(text)
    return F.when(text.rlike(pattern), text).try_cast("timestamp")


def parse_time(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-dd (optionally with HH:mm:ss after a space or T) or dd-MM-yyyy. Anything else is null."""
    text = column(text)
    iso_date = F.regexp_replace(text, DAY_FIRST_PATTERN, "$3-$2-$1")
    return (
        F.when(text.rlike(YEAR_FIRST_PATTERN), text)
        .when(text.rlike(DAY_FIRST_PATTERN), iso_date)
        .try_cast("timestamp")
    )


def timestamp_from_parts(
    year: ColumnOrName = "year",
    month: ColumnOrName = "month",
    day: ColumnOrName = "day",
    time_of_day: ColumnOrName = "time",
) -> Column:
    """Build a timestamp from date parts and an HH:mm:ss string, returning null if they are invalid."""
    time_of_day = column(time_of_day)
    text = F.concat(F.concat_ws("-", year, month, day), F.lit(" "), time_of_day)
    return F.when(time_of_day.rlike(TIME_PATTERN), text).try_cast("timestamp")


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    return {
        "date": F.to_date(timestamp),
        "time": F.date_format(timestamp, "HH:mm:ss"),
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.day(timestamp),
    }


def bucket_start(timestamp: ColumnOrName, interval: timedelta = QUARTER_HOUR) -> Column:
    """Floor the timestamp to the start of its time bucket. Buckets are start-inclusive and end-exclusive."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(microseconds(interval))))


def month_starts(start: date, end: date) -> Column:
    """Return an array with the first day of each calendar month that overlaps the date range."""
    return F.sequence(
        F.lit(start.replace(day=1)), F.lit(end), F.expr("INTERVAL 1 MONTH")
    )
