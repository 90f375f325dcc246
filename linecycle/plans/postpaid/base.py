"""Base population of a postpaid snapshot: active lines, activation types and churn labels."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, datediff, desc, lit

from linecycle.functions.dates import to_calendar_date, moment
from linecycle.functions.numbers import flag, or_zero
from linecycle.functions.spans import DateRange, to_period, shift_period
from linecycle.operators.joins import lookup, left_join_all
from linecycle.operators.picks import latest_per_key
from linecycle.operators.ranking import with_row_number
from linecycle.operators.shares import count_by, percent_within
from linecycle.plans import defaults
from linecycle.plans.lines import has_known_client, deduplicate_by_line
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import (
    CHURN_PREFIX,
    CLIENT_KEY,
    ACTIVATION,
    DISCONNECTION,
    LINE_ID,
    MIGRATION_IN,
    MSISDN,
    PORT_OUT,
    POSTPAID,
    RETAINED,
    TERMINATED,
)

QUICK_CHURN_DAYS = 15

# When a line has several rows in a month, keep the one with the latest start date.
LINE_START_ORDER = ("start_date", "row_id")


def postpaid_base(
    spark: SparkSession, source: Source, day: date = defaults.POSTPAID_SNAPSHOT_DAY
) -> DataFrame:
    """Select the postpaid lines active on ``day``, with their activation type and next-month churn labels."""
    warehouse = Warehouse(spark, source)
    lines = get_live_postpaid_lines(
        warehouse, day, "row_id", MSISDN, "client_flagged", "start_date", "plan_key"
    )
    enriched_lines = warehouse.with_plan(
        with_activation_and_exit(warehouse, lines, day)
    )
    return enriched_lines.select(
        LINE_ID, "row_id", MSISDN, *base_features(day), "activation", *churn_labels(day)
    )


def postpaid_churn_calendar(
    spark: SparkSession, source: Source, day: date = defaults.POSTPAID_SNAPSHOT_DAY
) -> DataFrame:
    """Count postpaid lines active on ``day`` by churn type and exit date, to check the labels before modelling."""
    warehouse = Warehouse(spark, source)
    lines = with_activation_and_exit(
        warehouse, get_live_postpaid_lines(warehouse, day, MSISDN, "start_date"), day
    )
    labelled = lines.select(
        *churn_labels(day), to_calendar_date("exit_date").alias("exit_day")
    )
    line_counts = count_by(labelled, "churn_type", "exit_day", name="lines")
    return line_counts.withColumn("pct_of_type", percent_within("lines", "churn_type"))


def line_number_in_client(
    spark: SparkSession, source: Source, period: int = defaults.CLOSED_PERIOD
) -> DataFrame:
    """Number each known client's postpaid lines from oldest to newest, with no limit on lines per client."""
    movements = Warehouse(spark, source).movements(POSTPAID, period)
    lines = latest_per_key(
        movements, LINE_ID, ["movement", "row_id"], CLIENT_KEY, "start_date", "movement"
    )
    oldest_first = [asc_nulls_last("start_date"), desc("movement"), LINE_ID]
    numbered = with_row_number(
        lines.filter(has_known_client()),
        CLIENT_KEY,
        oldest_first,
        "line_number",
        "client_lines",
    )
    return numbered.select(LINE_ID, CLIENT_KEY, "line_number", "client_lines")


def not_ended_before(day: date) -> Column:
    """Match rows whose ``end_date`` is null or falls on or after ``day``."""
    return col("end_date").isNull() | (col("end_date") >= moment(day))


def get_live_postpaid_lines(
    warehouse: Warehouse, day: date, *columns: str
) -> DataFrame:
    """Return one row per postpaid line active on ``day``, with ``columns`` from its latest active row that month."""
    movements = warehouse.movements(POSTPAID, to_period(day))
    active_rows = movements.filter(
        (col("movement") != DISCONNECTION) & not_ended_before(day)
    )
    return latest_per_key(active_rows, LINE_ID, LINE_START_ORDER, *columns)


def with_activation_and_exit(
    warehouse: Warehouse, lines: DataFrame, day: date
) -> DataFrame:
    """Add each active line's ``activation``, plus ``exit_type`` and ``exit_date`` if it churns next month.

    An activation matches the current subscription if it has the same start date or MSISDN. A line with no match
    is assumed to have migrated from prepaid.
    """
    period = to_period(day)
    subscriptions = lines.select(
        LINE_ID, col("start_date").alias("stay_start"), col(MSISDN).alias("stay_number")
    )
    activations = warehouse.movements(POSTPAID).filter(
        (col("movement") == ACTIVATION) & (col("period") <= period)
    )
    matched_activations = lookup(activations, subscriptions, LINE_ID, "inner").filter(
        (col("start_date") == col("stay_start")) | (col(MSISDN) == col("stay_number"))
    )
    churn_rows = warehouse.movements(POSTPAID, shift_period(period, 1)).filter(
        (col("state") == TERMINATED) & col("movement_type").contains(CHURN_PREFIX)
    )
    exit_cols = [
        col("movement_type").alias("exit_type"),
        col("end_date").alias("exit_date"),
    ]
    return left_join_all(
        lines,
        LINE_ID,
        deduplicate_by_line(
            matched_activations, col("movement_type").alias("activation")
        ),
        latest_per_key(churn_rows, LINE_ID, LINE_START_ORDER, *exit_cols),
    ).fillna({"activation": MIGRATION_IN})


def base_features(day: date) -> list[Column]:
    """Return the ``flagged``, ``tenure_days`` and ``plan_price`` features of active lines. Requires plan columns."""
    return [
        or_zero("client_flagged").alias("flagged"),
        datediff(lit(day), to_calendar_date("start_date")).alias("tenure_days"),
        or_zero("plan_price").alias("plan_price"),
    ]


def churn_labels(day: date) -> list[Column]:
    """Return the target labels for churn models. Requires the ``exit_type`` and ``exit_date`` columns."""
    return [
        coalesce("exit_type", lit(RETAINED)).alias("churn_type"),
        flag(col("exit_type").isNotNull()).alias("churn"),
        flag(col("exit_type") == PORT_OUT).alias("port_churn"),
        flag(DateRange.around(day, None, QUICK_CHURN_DAYS).contain("exit_date")).alias(
            "churn_15d"
        ),
    ]
