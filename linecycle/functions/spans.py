"""Calendar arithmetic on job parameters, and date ranges that build filter predicates on raw columns."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit

from linecycle.functions.columns import ColumnOrName, as_column
from linecycle.functions.dates import moment


def to_period(day: date) -> int:
    """Convert a date to a yyyymm period."""
    return day.year * 100 + day.month


def to_ymd(day: date) -> int:
    """Convert a date to a yyyymmdd key."""
    return to_period(day) * 100 + day.day


def first_day(period: int) -> date:
    """Return the first day of a yyyymm period. Raise ``ValueError`` if the period is invalid."""
    return date(period // 100, period % 100, 1)


def last_day(period: int) -> date:
    """Return the last day of a yyyymm period."""
    return first_day(shift_period(period, 1)) - timedelta(days=1)


def shift_period(period: int, months: int) -> int:
    """Add ``months`` calendar months to a yyyymm period."""
    start = first_day(period)
    years, month = divmod(start.month - 1 + months, 12)
    return (start.year + years) * 100 + month + 1


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``; ``None`` leaves that end unbounded.

    Its predicates compare the raw column with literals. This enables data skipping on integer columns but not on
    timestamps, so event tables are requested by date range through ``Warehouse.table``.
    """

    first: date | None = None
    last: date | None = None

    @classmethod
    def around(cls, day: date, start_offset: int | None, end_offset: int) -> DateRange:
        """Return the inclusive range between two day offsets from ``day``; negative offsets are in the past."""
        return cls(
            None if start_offset is None else day + timedelta(days=start_offset),
            day + timedelta(days=end_offset),
        )

    @classmethod
    def before(cls, day: date, num_days: int) -> DateRange:
        """Return the ``num_days`` days before ``day``, excluding ``day`` itself."""
        return cls.around(day, -num_days, -1)

    @classmethod
    def of_months(cls, last_period: int, num_months: int = 1) -> DateRange:
        """Return the ``num_months`` full months ending with ``last_period``."""
        return cls(
            first_day(shift_period(last_period, 1 - num_months)), last_day(last_period)
        )

    def contain(self, ts: ColumnOrName) -> Column:
        """Check whether a timestamp falls within the range."""
        ts = as_column(ts)
        start_condition = ts >= moment(self.first) if self.first else ts.isNotNull()
        return start_condition & (
            ts < moment(self.last + timedelta(days=1)) if self.last else lit(True)
        )

    def contain_key(self, ymd: ColumnOrName) -> Column:
        """Check whether a yyyymmdd key falls within the range."""
        return as_column(ymd).between(
            to_ymd(self.first or date.min), to_ymd(self.last or date.max)
        )

    def touch_period(self, period: ColumnOrName) -> Column:
        """Check whether a yyyymm period overlaps the range."""
        return as_column(period).between(
            to_period(self.first or date.min), to_period(self.last or date.max)
        )
