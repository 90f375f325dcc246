"""Prepaid port-out mart and model selection."""

from pyspark.sql import DataFrame, SparkSession

from linecycle.ml.comparison import compare_classifiers
from linecycle.operators.expectations import require_same_keys
from linecycle.operators.joins import left_join_all
from linecycle.plans import defaults
from linecycle.plans.prepaid.features import (
    WEEKDAYS,
    compute_dealer_churn_ratios,
    build_labelled_lines,
    prepaid_usage_signals,
    recharge_package_history,
    recharge_time_profile,
    get_shared_movements,
)
from linecycle.session import run_concurrently
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.tables import replace_table
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID

USAGE_SIGNAL_COLUMNS = [
    "complaints",
    "rival_calls",
    "rival_seconds",
    "rival_mean_seconds",
    "rival_offers",
    "mb",
    "data_days",
]


def prepaid_churn_mart(
    spark: SparkSession,
    source: Source,
    period: int = defaults.PREPAID_MART_PERIOD,
    out: str | None = None,
) -> DataFrame:
    """Build a month's port-out mart: one labelled row per line with 25 non-null features.

    Each feature group is also written to its own table alongside the mart.
    """
    folder = f"{resolve_output_folder(spark, out)}/prepaid_churn/{period}"
    warehouse = Warehouse(spark, source)
    filtered_warehouse = warehouse.narrowed(
        subscriber_month=get_shared_movements(warehouse, period)
    )
    builders = {
        "base": lambda: build_labelled_lines(
            filtered_warehouse, period, compute_dealer_churn_ratios(warehouse, period)
        ),
        "signals": lambda: prepaid_usage_signals(
            spark, filtered_warehouse.tables, period
        ).select(LINE_ID, *USAGE_SIGNAL_COLUMNS),
        "timing": lambda: recharge_time_profile(
            spark, filtered_warehouse.tables, period
        ).drop(*WEEKDAYS),
        "spending": lambda: recharge_package_history(
            spark, filtered_warehouse.tables, period, spans=["all"]
        ).drop("span"),
    }
    base, *features = run_concurrently(
        spark, lambda name: replace_table(builders[name](), folder, name), builders
    )
    mart = left_join_all(base, LINE_ID, *features).fillna(0)
    return replace_table(
        mart,
        folder,
        "mart",
        lambda df: require_same_keys(df, base, LINE_ID, "prepaid churn mart"),
    )


def prepaid_churn_model_comparison(
    spark: SparkSession,
    source: Source,
    period: int = defaults.PREPAID_MART_PERIOD,
    folds: int = 3,
    seed: int = defaults.SEED,
    out: str | None = None,
) -> DataFrame:
    """Cross-validate several classifiers on the port-out mart and rank them by AUC."""
    mart = prepaid_churn_mart(spark, source, period, out)
    feature_columns = [
        column for column in mart.columns if column not in (LINE_ID, "label")
    ]
    return compare_classifiers(
        mart, [LINE_ID], feature_columns, folds, seed
    ).withColumnRenamed("rows", "lines")
