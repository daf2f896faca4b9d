"""Date and naive timestamp helpers, independent of the session and system time zones."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, lit

TimeLike = str | date | datetime

ONE_DAY = timedelta(days=1)

_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d")


def as_time(value: TimeLike) -> datetime:
    """Parse `YYYY-MM-DD HH:MM:SS` (24-hour) as a naive datetime; a date alone means midnight."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"expected a wall-clock time without a zone, got {value}")
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    for pattern in _FORMATS:
        try:
            return datetime.strptime(value, pattern)
        except (TypeError, ValueError):
            continue
    raise ValueError(f"expected YYYY-MM-DD or YYYY-MM-DD HH:MM:SS, got {value!r}")


def as_day(value: TimeLike) -> date:
    """Parse a date, rejecting a non-midnight time instead of truncating it."""
    timestamp = as_time(value)
    if timestamp.time() != time():
        raise ValueError(f"expected a date, got {value!r}")
    return timestamp.date()


def parse_day_range(
    begin: TimeLike | None, end: TimeLike | None
) -> tuple[date | None, date | None]:
    """Parse the date range `[begin, end)`, where None leaves that side unbounded."""
    begin, end = (None if bound is None else as_day(bound) for bound in (begin, end))
    if begin and end and end < begin:
        raise ValueError(f"the range ends on {end}, before it begins on {begin}")
    return begin, end


def shift_days(days: Iterable[str], offsets: range) -> set[str]:
    """Shift each of `days` by each of `offsets`. All dates are `YYYY-MM-DD` strings."""
    return {
        str(date.fromisoformat(day) + timedelta(offset))
        for day in days
        for offset in offsets
    }


def timestamp_ntz_literal(value: TimeLike) -> Column:
    """Build a `timestamp_ntz` literal; `F.lit(datetime)` would apply the local time zone."""
    return lit(as_time(value).isoformat(sep=" ")).cast("timestamp_ntz")


def in_time_range(
    column: str, begin: TimeLike | None = None, end: TimeLike | None = None
) -> Column:
    """Build `begin <= column < end` on the raw column, to allow predicate pushdown."""
    predicate = col(column).isNotNull()
    if begin is not None:
        predicate &= col(column) >= timestamp_ntz_literal(begin)
    if end is not None:
        predicate &= col(column) < timestamp_ntz_literal(end)
    return predicate


def to_day(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(column).cast("date")


def day_after(column: str) -> Column:
    """Return the date after a timestamp, which is when an order's candidates are generated."""
    return date_add(to_day(column), 1)


def timestamp_on_day(day_column: str, time_of_day: time) -> Column:
    """Combine the date in `day_column` with `time_of_day` into a timestamp."""
    since_midnight = datetime.combine(date.min, time_of_day) - datetime.min
    return col(day_column).cast("timestamp_ntz") + lit(since_midnight)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the seconds from `earlier` to `later`, truncated to an integer."""
    return (later - earlier).cast("long")
