"""Aggregates with fixed-size state, so even hot keys are partially aggregated before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    count_distinct,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_date,
    when,
)

from linecycle.functions.columns import ColumnOrName, as_column
from linecycle.functions.dates import date_from_key
from linecycle.functions.numbers import BYTES_PER_MEGABYTE, flag, or_zero

_BITMAP_WIDTH = 64


def only(value: ColumnOrName, where: Column | None) -> Column:
    """Null out the value on rows that don't match ``where``, so aggregates skip them."""
    return as_column(value) if where is None else when(where, as_column(value))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Return the sum, or 0 if there are no non-null values to add."""
    return or_zero(F.sum(only(value, where)))


def total_megabytes(byte_count: ColumnOrName) -> Column:
    """Sum bytes and convert to megabytes. Summing as a double avoids overflow and is exact up to 9 PB."""
    return total(as_column(byte_count).cast("double")) / BYTES_PER_MEGABYTE


def any_flag(condition: Column) -> Column:
    """Return 1 if any row in the group matches the condition, else 0."""
    return F.max(flag(condition))


def last_by(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Return the value from the last row sorted by ``order_by`` (nulls first), even if that value is null."""
    return max_by(value, _sort_key(order_by, where))


def first_by(
    value: ColumnOrName, *order_by: ColumnOrName, where: Column | None = None
) -> Column:
    """Return the value from the first row sorted by ``order_by`` (nulls first), even if that value is null."""
    return min_by(value, _sort_key(order_by, where))


def count_distinct_in_range(
    index: Column, width: int, where: Column | None = None
) -> Column:
    """Return the exact distinct count of integers that fall within a range of ``width`` consecutive values.

    Ranges of up to 64 values use a single long as a bitmap, avoiding the second shuffle of ``count_distinct``.
    """
    index = only(index, where)
    if width > _BITMAP_WIDTH:
        return count_distinct(index).cast("int")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(index, lit(_BITMAP_WIDTH))
    )
    return or_zero(bit_count(bit_or(bit)))


def count_distinct_days(
    ymd: ColumnOrName, width: int, where: Column | None = None
) -> Column:
    """Count the distinct yyyymmdd days in a group that spans at most ``width`` days."""
    return count_distinct_in_range(unix_date(date_from_key(ymd)), width, where)


def _sort_key(order_by: tuple[ColumnOrName, ...], where: Column | None) -> Column:
    return only(struct(*order_by), where)
