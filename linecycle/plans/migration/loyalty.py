"""Postpaid retention of migrated lines, and lines that migrate repeatedly between prepaid and postpaid."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, count, explode

from linecycle.functions.aggregates import only
from linecycle.functions.dates import add_periods, moment, rounded_months_between
from linecycle.functions.numbers import flag
from linecycle.functions.spans import to_period
from linecycle.operators.joins import semi_join, left_join_all
from linecycle.operators.picks import latest_per_key
from linecycle.operators.shares import count_by
from linecycle.plans import defaults
from linecycle.plans.lines import ROW_ORDER, is_present, tenure_histogram
from linecycle.plans.migration.moves import is_migration_out
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, MIGRATION_IN, MSISDN, POSTPAID, RETAINED

SWITCHER_MIN_MIGRATIONS = 3


def migration_survivors(
    spark: SparkSession, source: Source, months: int = 4, out: str | None = None
) -> DataFrame:
    """Export postpaid retention flags for each migrated line, from 1 to ``months`` months after migration."""
    is_retained = (col("service") == POSTPAID) & (col("movement_type") == RETAINED)
    # Both sets hold distinct months, so their size is bounded regardless of how many rows a line has.
    line_periods = (
        Warehouse(spark, source)
        .movements()
        .filter(is_migration_out() | is_retained)
        .groupBy(LINE_ID)
        .agg(
            collect_set(only("period", is_migration_out())).alias("cohorts"),
            collect_set(only("period", is_retained)).alias("stayed"),
        )
    )
    retention_flags = [
        flag(array_contains("stayed", add_periods("cohort", offset))).alias(
            f"month_{offset}"
        )
        for offset in range(1, months + 1)
    ]
    retention = line_periods.withColumn("cohort", explode("cohorts")).select(
        LINE_ID, "cohort", *retention_flags
    )
    return export_csv(
        retention, resolve_output_folder(spark, out), "migration_survivors"
    )


def migration_recurrence(
    spark: SparkSession,
    source: Source,
    day: date = defaults.REPORT_DAY,
    min_migrations: int = SWITCHER_MIN_MIGRATIONS,
) -> DataFrame:
    """Find lines that migrated repeatedly in either direction, with their migration frequency and latest status."""
    warehouse = Warehouse(spark, source)
    switchers = (
        warehouse.movements(of_type=MIGRATION_IN)
        .groupBy(LINE_ID)
        .agg(
            count("*").alias("migrations"),
            F.min("start_date").alias("first_migration"),
            F.max("start_date").alias("last_migration"),
        )
        .filter(col("migrations") >= min_migrations)
    )
    histories = semi_join(warehouse.movements(), switchers, LINE_ID)
    latest_status = latest_per_key(
        histories, LINE_ID, ROW_ORDER, MSISDN, flag(is_present()).alias("active")
    )
    return left_join_all(switchers, LINE_ID, latest_status).select(
        LINE_ID,
        MSISDN,
        "migrations",
        "first_migration",
        "last_migration",
        rounded_months_between("last_migration", moment(day)).alias("months_since"),
        rounded_months_between(
            "first_migration", "last_migration", col("migrations") - 1
        ).alias("mean_gap"),
        "active",
    )


def switcher_tenure_histogram(
    spark: SparkSession,
    source: Source,
    day: date = defaults.REPORT_DAY,
    min_migrations: int = SWITCHER_MIN_MIGRATIONS,
    bins: int = 10,
) -> DataFrame:
    """Build a histogram of repeat switchers' months in their current service, as of the start of ``day``."""
    warehouse = Warehouse(spark, source)
    active_rows = warehouse.movements(period=to_period(day - timedelta(days=1))).filter(
        is_present()
    )
    migration_counts = count_by(
        warehouse.movements(of_type=MIGRATION_IN), LINE_ID, name="migrations"
    )
    active_switchers = semi_join(
        active_rows,
        migration_counts.filter(col("migrations") >= min_migrations),
        LINE_ID,
    )
    return tenure_histogram(active_switchers, "service", moment(day), bins)
