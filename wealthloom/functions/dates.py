"""Date arithmetic. Operates on dates, so results do not depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    greatest,
    lit,
    next_day,
    sequence,
    transform,
    trunc,
    unix_date,
    weekday,
)

from wealthloom.domain import Period

MONDAY = 0
FRIDAY = 4


def in_period(day: str, period: Period) -> Column:
    """Check whether the date is in the period, using a range filter for predicate pushdown."""
    return col(day).between(period.start, period.end)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; a plain literal would use the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def monday_after(day: Column | str) -> Column:
    """Return the first Monday strictly after the date."""
    return next_day(day, "Mon")


def monday_on_or_after(day: Column | str) -> Column:
    """Return the first Monday on or after the date."""
    return monday_after(date_sub(day, 1))


def is_weekday(day: Column | str) -> Column:
    """Check whether the date falls on Monday through Friday."""
    return weekday(day) <= FRIDAY


def weekday_on_or_before(day: Column | str) -> Column:
    """Roll weekend dates back to the preceding Friday, leaving weekdays unchanged."""
    return date_sub(day, greatest(weekday(day) - FRIDAY, lit(0)))


def date_sequence(start: Column | str, end: Column | str, step: int = 1) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, ``step`` days apart."""
    epoch_days = sequence(unix_date(start), unix_date(end), lit(step))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))
