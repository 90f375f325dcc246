"""Filters for migration rows. A migration is a prepaid migration-out and a postpaid migration-in in the same month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from linecycle.functions.dates import rounded_days_between
from linecycle.plans.lines import deduplicate_by_line_month
from linecycle.sources.warehouse import Warehouse
from linecycle.vocabulary import MIGRATION_IN, MIGRATION_OUT, POSTPAID, PREPAID


def is_migration_out() -> Column:
    """Return a predicate matching migrations out of prepaid."""
    return (col("service") == PREPAID) & (col("movement_type") == MIGRATION_OUT)


def is_migration_in() -> Column:
    """Return a predicate matching migrations into postpaid."""
    return (col("service") == POSTPAID) & (col("movement_type") == MIGRATION_IN)


def get_migrations_out(warehouse: Warehouse) -> DataFrame:
    """Return all prepaid migration-out rows, including reload duplicates, with their prepaid ``tenure_days``."""
    migrations_out = warehouse.movements().filter(is_migration_out())
    return migrations_out.withColumn(
        "tenure_days", rounded_days_between("start_date", "end_date")
    )


def get_migrations_in(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return postpaid migration-in rows with ``columns``, deduplicated by line and month."""
    return deduplicate_by_line_month(
        warehouse.movements().filter(is_migration_in()), *columns
    )
