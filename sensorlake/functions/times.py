"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_trunc` and `timestamp_diff` convert through the session time zone and shift timestamps that fall into one of its
daylight-saving gaps. These expressions use interval arithmetic, so they are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, timestamp_micros, trunc

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Midnight on a Monday before any reading, so hour, day and week buckets align with the calendar.
ORIGIN = datetime(1, 1, 1)
UNIX_EPOCH = datetime(1970, 1, 1)

# Supported partition granularities.
PERIODS = ("day", "month")

TimeLike = Column | str | datetime


def to_naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def now() -> datetime:
    """Return the current UTC time. Only entry points call this; all other code receives the time as `as_of`."""
    return to_naive_utc(datetime.now(timezone.utc))


def floor_datetime(dt: datetime, width: timedelta) -> datetime:
    """Truncate `dt` to the start of its bucket, such as the calendar hour, day or week (starting Monday)."""
    return ORIGIN + (to_naive_utc(dt) - ORIGIN) // width * width


def add_months(dt: datetime, months: int) -> datetime:
    """Add calendar months to `dt`, clamping to the last day of a shorter month."""
    year, month = divmod(dt.year * 12 + dt.month - 1 + months, 12)
    month_start = dt.replace(year=year, month=month + 1, day=1)
    same_day = month_start + (dt.day - 1) * DAY
    return (
        same_day
        if same_day.month == month_start.month
        else same_day - same_day.day * DAY
    )


def to_time_column(time: TimeLike) -> Column:
    """Convert a column, column name or datetime to a timestamp column."""
    if isinstance(time, datetime):
        return lit(to_naive_utc(time).isoformat()).cast("timestamp_ntz")
    return col(time) if isinstance(time, str) else time


def in_time_range(
    time: TimeLike, since: datetime | None = None, until: datetime | None = None
) -> Column:
    """Check whether `since <= time < until`. None leaves that side unbounded."""
    condition = lit(True)
    if since is not None:
        condition &= to_time_column(time) >= to_time_column(since)
    if until is not None:
        condition &= to_time_column(time) < to_time_column(until)
    return condition


def in_last_days(time: TimeLike, days: float, as_of: datetime) -> Column:
    """Check whether `time` is at most `days` before `as_of`. Timestamps after `as_of` also match."""
    return in_time_range(time, since=as_of - days * DAY)


def intervals_between(
    start: TimeLike, end: TimeLike, width: timedelta | Column
) -> Column:
    """Count the whole intervals of length `width` between two timestamps, rounding toward zero."""
    return call_function("div", to_time_column(end) - to_time_column(start), lit(width))


def period_number(time: TimeLike, width: timedelta | Column) -> Column:
    """Return the index of the calendar period containing `time`. Consecutive periods have consecutive indices."""
    return intervals_between(ORIGIN, time, width)


def floor_time(
    time: TimeLike, width: timedelta | Column, origin: TimeLike = ORIGIN
) -> Column:
    """Truncate `time` to a bucket of size `width` aligned to `origin`, which must not be after `time`."""
    return to_time_column(origin) + lit(width) * intervals_between(origin, time, width)


def to_utc_date(time: TimeLike) -> Column:
    """Return the UTC date of a timestamp."""
    return to_time_column(time).cast("date")


def date_column_name(time_col: str, period: str) -> str:
    """Return the name of the partition column that stores the `period_start_date` of `time_col`."""
    return f"{time_col}_{period}"


def period_start_date(time: TimeLike, period: str) -> Column:
    """Return the start date of the day or month containing `time`."""
    return trunc(to_utc_date(time), "month") if period == "month" else to_utc_date(time)


def period_start_date_of(dt: datetime, period: str) -> date:
    """Return the start date of the day or month containing `dt`."""
    return (
        to_naive_utc(dt).date().replace(day=1)
        if period == "month"
        else to_naive_utc(dt).date()
    )


def elapsed(start: TimeLike, end: TimeLike, unit: timedelta = SECOND) -> Column:
    """Return the elapsed time from `start` to `end` in fractional units."""
    return intervals_between(start, end, MICROSECOND) / (unit / MICROSECOND)


def boundaries_crossed(start: TimeLike, end: TimeLike, unit: timedelta) -> Column:
    """Count the `unit` boundaries in (`start`, `end`]. For example, 10:59 to 11:01 crosses one hour boundary."""
    return period_number(end, unit) - period_number(start, unit)


def to_zoned_timestamp(time: TimeLike) -> Column:
    """Convert `time` to the same instant as a zoned timestamp, the only type that watermarks accept."""
    return timestamp_micros(intervals_between(UNIX_EPOCH, time, MICROSECOND))
