"""Date arithmetic on columns.

The warehouse stores months as yyyymm, days as yyyymmdd and timestamps as local time without a time zone. These
functions never add offsets directly to those keys or convert through the session time zone, so results are
correct across month boundaries, year boundaries and DST transitions.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    hour,
    lit,
    make_date,
    month,
    try_divide,
    unix_date,
    year,
)

from linecycle.functions.columns import ColumnOrName, as_column

HOURS_PER_DAY = 24
SECONDS_PER_DAY = 86_400
DAYS_PER_MONTH = 30
SECONDS_PER_MONTH = DAYS_PER_MONTH * SECONDS_PER_DAY


def moment(value: date) -> Column:
    """Convert a date (at 00:00) or datetime to a ``timestamp_ntz`` literal comparable with warehouse timestamps."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def month_key(ts: ColumnOrName) -> Column:
    """Return the yyyymm key of a date or timestamp."""
    return year(ts) * 100 + month(ts)


def day_key(ts: ColumnOrName) -> Column:
    """Return the yyyymmdd key of a date or timestamp."""
    return month_key(ts) * 100 + dayofmonth(ts)


def date_from_key(ymd: ColumnOrName) -> Column:
    """Convert a yyyymmdd key to a date."""
    ymd = as_column(ymd)
    return make_date((ymd / 10_000).cast("int"), month_from_key(ymd) % 100, ymd % 100)


def month_from_key(ymd: ColumnOrName) -> Column:
    """Convert a yyyymmdd key to a yyyymm key."""
    return (as_column(ymd) / 100).cast("int")


def day_index(ts: ColumnOrName) -> Column:
    """Return a sequential index of calendar days, counted from the Unix epoch."""
    return unix_date(to_calendar_date(ts))


def hour_index(ts: ColumnOrName) -> Column:
    """Return a sequential index of wall-clock hours."""
    return day_index(ts) * HOURS_PER_DAY + hour(ts)


def month_index(period: ColumnOrName) -> Column:
    """Convert a yyyymm period to a sequential month index."""
    period = as_column(period)
    return (period / 100).cast("int") * 12 + period % 100 - 1


def month_from_index(index: ColumnOrName) -> Column:
    """Convert a ``month_index`` value back to a yyyymm period."""
    index = as_column(index)
    return (index / 12).cast("int") * 100 + index % 12 + 1


def add_periods(period: ColumnOrName, months: Column | int) -> Column:
    """Add ``months`` calendar months to a yyyymm period."""
    return month_from_index(month_index(period) + months)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``, unlike ``datediff``, which counts date boundaries."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def rounded_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the days from ``start`` to ``end`` as an integer, rounded half away from zero."""
    return F.round(days_between(start, end)).cast("int")


def rounded_months_between(
    start: ColumnOrName, end: ColumnOrName, parts: Column | int = 1
) -> Column:
    """Return the elapsed time divided by ``parts``, in 30-day months rounded to one decimal place.

    Uses a single division so that floating-point error can't round an exact x.x5 the wrong way.
    """
    return (
        F.round(
            try_divide(seconds_between(start, end), lit(SECONDS_PER_MONTH / 10) * parts)
        )
        / 10
    )
