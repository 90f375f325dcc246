"""Performance reports on the production top-up model, for campaign managers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from linecycle.functions.aggregates import first_by, total
from linecycle.functions.labels import case_when
from linecycle.functions.numbers import flag, percent
from linecycle.ml.metrics import (
    CONFUSION_CELLS,
    classification_report,
    confusion_counts,
    confusion_matrix,
)
from linecycle.operators.distribution import histogram
from linecycle.operators.shares import count_by, percent_within
from linecycle.operators.timeline import SLOT
from linecycle.plans import defaults
from linecycle.plans.lines import SCORE_ORDER
from linecycle.plans.monitoring.outcomes import (
    aggregate_window_packages,
    predictions,
    get_outcome_date_range,
    with_next_topup,
    with_outcome,
)
from linecycle.sources.folders import materialize
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID


def topup_campaign_review(
    spark: SparkSession, source: Source, version: str = defaults.TOPUP_MODEL_VERSION
) -> DataFrame:
    """Aggregate a model version's outcomes by day, previous top-up amount band and confusion matrix cell."""
    warehouse = Warehouse(spark, source)
    return (
        with_outcome(warehouse, predictions(warehouse, version))
        .groupBy("pred_ymd", _amount_band(col("previous_amount")).alias("band"), "cell")
        .agg(
            count("*").alias("scores"),
            F.sum("recharges").alias("recharges"),
            F.sum("amount").alias("amount"),
        )
        .withColumn("pct", percent_within("scores", "pred_ymd"))
    )


def topup_outcome_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the confusion matrix per prediction day and model version, as counts and percentages."""
    warehouse = Warehouse(spark, source)
    scores = with_outcome(warehouse, predictions(warehouse)).withColumn(
        "label", flag(col("recharges") > 0)
    )
    return confusion_matrix(confusion_counts(scores, ["pred_ymd", "version"]))


def topup_classification_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report precision, recall, F1 and accuracy for all predictions and for each line's first prediction."""
    warehouse = Warehouse(spark, source)
    line_counts = (
        with_outcome(warehouse, predictions(warehouse))
        .groupBy(LINE_ID)
        .agg(
            first_by("cell", *SCORE_ORDER).alias("first_cell"),
            *[count_if(col("cell") == cell).alias(cell) for cell in CONFUSION_CELLS],
        )
    )
    scopes = {
        "all": [total(cell).alias(cell) for cell in CONFUSION_CELLS],
        "first": [
            count_if(col("first_cell") == cell).alias(cell) for cell in CONFUSION_CELLS
        ],
    }
    by_scope = array(
        *[
            struct(lit(scope).alias("scope"), *counts)
            for scope, counts in scopes.items()
        ]
    )
    return classification_report(
        line_counts.agg(by_scope.alias("scopes")).select(inline("scopes"))
    ).drop("hits_pct")


def topup_package_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate package purchases in prediction windows by confusion matrix cell and package.

    Predictions with the same line, day and cell share a window, so its sales are weighted by their count.
    """
    warehouse = Warehouse(spark, source)
    scores = predictions(warehouse)
    score_counts = materialize(
        count_by(with_outcome(warehouse, scores), LINE_ID, SLOT, "cell", name="alike")
    )
    package_sales = (
        score_counts.join(
            aggregate_window_packages(
                warehouse, score_counts, get_outcome_date_range(scores)
            ),
            [LINE_ID, SLOT],
        )
        .groupBy("cell", "package")
        .agg(
            F.sum("alike").alias("scores"),
            F.sum(col("alike") * col("purchases")).alias("purchases"),
            F.sum(col("alike") * col("package_amount")).alias("amount"),
        )
    )
    totals = score_counts.groupBy("cell").agg(F.sum("alike").alias("in_cell"))
    return package_sales.join(totals, "cell").select(
        *package_sales.columns, percent("scores", "in_cell").alias("pct")
    )


def topup_days_to_recharge(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of days from a prediction to the next top-up; null means no top-up followed."""
    warehouse = Warehouse(spark, source)
    return (
        with_next_topup(warehouse, predictions(warehouse))
        .groupBy("prediction", "days_to_next")
        .agg(count("*").alias("scores"), avg("next_amount").alias("mean_next_amount"))
        .withColumn("pct", percent_within("scores", "prediction"))
        .select("prediction", "days_to_next", "scores", "pct", "mean_next_amount")
    )


def topup_probability_histogram(
    spark: SparkSession, source: Source, bins: int = 10
) -> DataFrame:
    """Build a histogram of the predicted probability for each confusion matrix cell."""
    warehouse = Warehouse(spark, source)
    scores = with_outcome(
        warehouse, predictions(warehouse).filter(col("probability").between(0, 100))
    )
    return histogram(scores, "cell", "probability", bins).withColumnRenamed(
        "total", "scores"
    )


def topup_amount_histogram(
    spark: SparkSession, source: Source, bins: int = 20
) -> DataFrame:
    """Build a histogram of the top-up amount per window, for true positives (TP) and false negatives (FN)."""
    warehouse = Warehouse(spark, source)
    actual_positives = with_outcome(warehouse, predictions(warehouse)).filter(
        col("recharges") > 0
    )
    return histogram(actual_positives, "cell", "amount", bins).withColumnRenamed(
        "total", "scores"
    )


def _amount_band(amount: Column) -> Column:
    """Bucket a top-up amount, with a separate band for each of the three standard denominations."""
    return case_when(
        [
            (amount > 10_000, "MAYOR 10000"),
            (amount == 10_000, "10000"),
            (amount > 5_000, "5001-9999"),
            (amount == 5_000, "5000"),
            (amount > 1_000, "1001-4999"),
            (amount == 1_000, "1000"),
        ]
    )
