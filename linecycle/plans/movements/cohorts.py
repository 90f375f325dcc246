"""Monthly subscriber base totals and cohort analysis of activations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    struct,
)

from linecycle.functions.aggregates import only
from linecycle.functions.dates import add_periods, to_calendar_date
from linecycle.operators.joins import lookup
from linecycle.operators.picks import top_n_per_key
from linecycle.operators.shares import count_by, percent_within
from linecycle.plans.lines import (
    ROW_ORDER,
    deduplicate_by_line_month,
    origin,
    get_prepaid_activations,
)
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, MIGRATION_IN, NEW_LINE, PORT_IN, PREPAID

# The quality model scores an activation based on its first week of usage.
SCORING_DELAY_DAYS = 8


def movement_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and lines per month, service and movement type, with their share of the month and movement."""
    month_keys = ["period", "service"]
    return (
        Warehouse(spark, source)
        .movements()
        .groupBy(*month_keys, "movement", "movement_type")
        .agg(count("*").alias("total"), count_distinct(LINE_ID).alias("lines"))
        .withColumn("pct_of_month", percent_within("total", *month_keys))
        .withColumn("pct_of_movement", percent_within("total", *month_keys, "movement"))
    )


def gross_cohort_followup(
    spark: SparkSession, source: Source, months: int = 4
) -> DataFrame:
    """Track cohorts of new, ported-in and migrated prepaid lines over their entry month and the next ``months``."""
    movements = Warehouse(spark, source).movements(PREPAID)
    cohort_months = (
        movements.filter(col("movement_type").isin(NEW_LINE, PORT_IN, MIGRATION_IN))
        .select(
            LINE_ID,
            col("period").alias("cohort"),
            col("movement_type").alias("entry_type"),
        )
        .distinct()
        .withColumn("month_offset", explode(sequence(lit(0), lit(months))))
        .withColumn("period", add_periods("cohort", col("month_offset")))
    )
    cohort_movements = lookup(movements, cohort_months, [LINE_ID, "period"], "inner")
    return count_by(
        cohort_movements,
        "cohort",
        "entry_type",
        "month_offset",
        "movement_type",
        "state",
        name="total",
    )


def activation_states(spark: SparkSession, source: Source) -> DataFrame:
    """List every prepaid activation with its point of sale, its scoring date and its line's last two states."""
    warehouse = Warehouse(spark, source)
    activations = deduplicate_by_line_month(
        get_prepaid_activations(warehouse),
        "start_date",
        date_add(to_calendar_date("start_date"), SCORING_DELAY_DAYS).alias("score_day"),
        origin().alias("origin"),
        "dealer_key",
    )
    enriched = warehouse.with_dealer(
        activations, "channel", "subchannel", "store", "dealer_name"
    ).drop("dealer_key")
    return _with_last_two_states(
        warehouse, enriched.withColumnRenamed("period", "cohort")
    )


def activation_state_transition(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between the last two recorded states for each monthly cohort of prepaid activations."""
    warehouse = Warehouse(spark, source)
    cohort_lines = (
        get_prepaid_activations(warehouse)
        .select(LINE_ID, col("period").alias("cohort"))
        .distinct()
    )
    transitions = _with_last_two_states(warehouse, cohort_lines).filter(
        col("last_period").isNotNull()
    )
    return count_by(
        transitions,
        "cohort",
        "previous_state",
        "last_state",
        "last_movement",
        name="lines",
    )


def _with_last_two_states(warehouse: Warehouse, cohort_lines: DataFrame) -> DataFrame:
    """Add state columns from each line's last two prepaid rows after its ``cohort`` month, or null if missing.

    Those rows are always among the line's last two overall, so they are computed once per line, not per cohort.
    """
    last_record = struct(
        col("period").alias("last_period"),
        col("state").alias("last_state"),
        col("movement_type").alias("last_movement"),
        "end_date",
    )
    movements = warehouse.movements(PREPAID).select(
        LINE_ID, *ROW_ORDER, "state", "movement_type", "end_date"
    )
    latest_states = (
        top_n_per_key(movements, LINE_ID, [desc(column) for column in ROW_ORDER], 2)
        .groupBy(LINE_ID)
        .agg(
            F.max(only(struct("period", "state"), col("place") == 2)).alias("previous"),
            F.max(only(last_record, col("place") == 1)).alias("last"),
        )
    )
    post_cohort_cols = {
        "previous_state": only(
            "previous.state", col("previous.period") > col("cohort")
        ),
        "last": only("last", col("last.last_period") > col("cohort")),
    }
    enriched = cohort_lines.join(latest_states, LINE_ID, "left").withColumns(
        post_cohort_cols
    )
    return enriched.select(*cohort_lines.columns, "previous_state", "last.*")
