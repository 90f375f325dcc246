"""Observed outcomes of activations scored by the quality model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, struct

from linecycle.functions.aggregates import last_by, only
from linecycle.functions.dates import month_from_index, month_index, month_key
from linecycle.functions.labels import confusion_matrix_cell, recode
from linecycle.functions.numbers import flag
from linecycle.functions.spans import shift_period
from linecycle.ml.metrics import classification_report, confusion_counts
from linecycle.operators.picks import latest_per_key
from linecycle.operators.shares import count_by, percent_within
from linecycle.operators.timeline import SLOT, Latest, compute_measures_at_anchors
from linecycle.plans import defaults
from linecycle.plans.lines import ROW_ORDER, SCORE_ORDER
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import ACTIVATION, LINE_ID, PREPAID

EARLY_CHURN_MONTHS = 3


def quality_model_followup(
    spark: SparkSession, source: Source, period: int = defaults.CURRENT_PERIOD
) -> DataFrame:
    """Evaluate the quality model's predictions against churn within three months of activation.

    Confusion matrix counts are broken down by each line's latest status. Only cohorts whose three-month
    observation window is complete by ``period`` are included.
    """
    outcomes = _get_activation_outcomes(Warehouse(spark, source), period)
    counts = count_by(
        outcomes,
        "cohort",
        "cell",
        "last_movement",
        "last_state",
        "churn_period",
        name="lines",
    )
    return counts.withColumns(
        {
            "pct_of_cohort": percent_within("lines", "cohort"),
            "pct_of_cell": percent_within("lines", "cohort", "cell"),
        }
    )


def quality_classification_report(
    spark: SparkSession, source: Source, period: int = defaults.CURRENT_PERIOD
) -> DataFrame:
    """Report the quality model's precision, recall and F1 per cohort; label 1 is early churn."""
    return classification_report(
        confusion_counts(
            _get_activation_outcomes(Warehouse(spark, source), period), "cohort"
        )
    )


def quality_exit_crosstab(
    spark: SparkSession, source: Source, period: int = defaults.CURRENT_PERIOD
) -> DataFrame:
    """Cross-tabulate confusion matrix cells by last movement and months to churn, across all cohorts."""
    month_labels = {
        months: f"month_{months}" for months in range(1, EARLY_CHURN_MONTHS + 1)
    }
    return (
        _get_activation_outcomes(Warehouse(spark, source), period)
        .withColumn(
            "ended",
            recode("months_stayed", {**month_labels, None: "not_ended"}, "other_month"),
        )
        .groupBy("cell", "last_movement")
        .pivot("ended", [*month_labels.values(), "other_month", "not_ended"])
        .count()
        .fillna(0)
    )


def scored_last_movement(
    spark: SparkSession, source: Source, months: int = 4
) -> DataFrame:
    """Count each month's scored lines by their latest movement and segment as of ``months`` months later."""
    warehouse = Warehouse(spark, source)
    snapshots = compute_measures_at_anchors(
        warehouse.scores("quality").withColumn(SLOT, month_index("period") + months),
        warehouse.movements(PREPAID).withColumn(SLOT, month_index("period")),
        LINE_ID,
        last=Latest(struct("row_id", "movement_type", "rfm_segment")),
    ).filter(col("last").isNotNull())
    cohort_lines = snapshots.select(
        month_from_index(col(SLOT) - months).alias("cohort"), "last.*"
    )
    return count_by(
        cohort_lines, "cohort", "movement_type", "rfm_segment", name="lines"
    )


def _get_activation_outcomes(warehouse: Warehouse, period: int) -> DataFrame:
    """Return one row per scored line and activation month, with its ``prediction``, true ``label`` and ``cell``."""
    status = struct(
        "period",
        col("movement_type").alias("last_movement"),
        col("state").alias("last_state"),
        month_key("end_date").alias("churn_period"),
    )
    lines = (
        warehouse.movements(PREPAID)
        .groupBy(LINE_ID)
        .agg(
            collect_set(only("period", col("movement") == ACTIVATION)).alias(
                "activation_months"
            ),
            last_by(status, *ROW_ORDER).alias("last"),
        )
    )
    scores = warehouse.scores("quality").filter(
        col("period") <= shift_period(period, -EARLY_CHURN_MONTHS)
    )
    predictions = latest_per_key(
        scores.withColumnRenamed("period", "cohort"),
        [LINE_ID, "cohort"],
        SCORE_ORDER,
        "prediction",
    )
    return (
        predictions.join(lines, LINE_ID)
        .filter(array_contains("activation_months", col("cohort")))
        .withColumn("last", only("last", col("last.period") > col("cohort")))
        .select(
            "cohort",
            "prediction",
            "last.last_movement",
            "last.last_state",
            "last.churn_period",
        )
        .withColumn(
            "months_stayed", month_index("churn_period") - month_index("cohort")
        )
        .withColumn("label", flag(col("months_stayed").between(1, EARLY_CHURN_MONTHS)))
        .withColumn(
            "cell", confusion_matrix_cell(col("prediction") == 1, col("label") == 1)
        )
    )
