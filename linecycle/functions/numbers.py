"""Flags, ratios and unit conversions that tolerate nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    shiftrightunsigned,
    signum,
    try_divide,
    when,
    xxhash64,
)

from linecycle.functions.columns import ColumnOrName, as_column

BYTES_PER_MEGABYTE = 1024 * 1024
BYTES_PER_GIGABYTE = 10**9


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return or_zero(safe_divide(100.0 * as_column(numerator), denominator))


def gigabyte_hundredths(byte_count: ColumnOrName) -> Column:
    """Convert bytes to integer hundredths of a gigabyte, rounded half away from zero.

    Integers keep sums and comparisons exact. The arithmetic also avoids ``round``, which allocates a decimal
    object for every row.
    """
    byte_count = as_column(byte_count)
    unit = BYTES_PER_GIGABYTE // 100
    return ((byte_count + signum(byte_count) * (unit // 2)) / unit).cast("long")


def deterministic_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the keys.

    Unlike ``rand``, the result is unaffected by row order, partitioning or task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), *keys), 11) / float(
        2**53
    )
