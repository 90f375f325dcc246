"""Data quality checks that fail a job before it publishes invalid data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from linecycle.functions.columns import Names, as_names


class ExpectationError(ValueError):
    """Raised when a data quality check fails."""


def require_schema(rows: DataFrame, expected: str, what: str) -> None:
    """Check that every expected column exists with the expected type. Extra columns are allowed."""
    actual_types = dict(rows.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in StructType.fromDDL(expected)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ExpectationError(f"{what}: {'; '.join(mismatches)}")


def require_unique(rows: DataFrame, key: Names, what: str) -> int:
    """Check that there are no duplicate keys and return the row count."""
    key_counts = rows.groupBy(*as_names(key)).count()
    num_keys, num_duplicate_keys = key_counts.agg(
        count("*"), count_if(col("count") > 1)
    ).first()
    if num_duplicate_keys:
        raise ExpectationError(
            f"{what}: {num_duplicate_keys} of {num_keys} values of {key} occur more than once"
        )
    return num_keys


def require_same_keys(
    rows: DataFrame, expected: DataFrame, key: Names, what: str
) -> None:
    """Check that every key has the same row count in ``rows`` and ``expected``."""
    key = as_names(key)
    signed = rows.select(*key, lit(1).alias("_sign")).union(
        expected.select(*key, lit(-1))
    )
    num_mismatches = (
        signed.groupBy(*key)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter("_surplus != 0")
        .count()
    )
    if num_mismatches:
        raise ExpectationError(
            f"{what}: {num_mismatches} values of {', '.join(key)} were lost, added or repeated"
        )


def require_count(rows: DataFrame, expected: int, what: str) -> None:
    """Check that the row count equals ``expected``."""
    actual = rows.count()
    if actual != expected:
        raise ExpectationError(f"{what}: {actual} rows, expected {expected}")
