"""Join all postpaid feature groups into the churn mart, and derive the modelling table and port-out risk ranking."""

from collections import ChainMap
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from linecycle.functions.dates import DAYS_PER_MONTH
from linecycle.functions.labels import case_when
from linecycle.functions.numbers import flag, or_zero, safe_divide
from linecycle.functions.spans import DateRange, to_period, shift_period
from linecycle.ml.encoding import target_encode
from linecycle.ml.folds import score_out_of_fold
from linecycle.operators.joins import lookup, left_join_all
from linecycle.operators.ranking import with_row_number
from linecycle.plans import defaults
from linecycle.plans.postpaid.accounts import billing_summary, postpaid_risk_flags
from linecycle.plans.postpaid.base import (
    get_live_postpaid_lines,
    base_features,
    churn_labels,
    line_number_in_client,
    with_activation_and_exit,
)
from linecycle.plans.postpaid.categories import (
    NOT_PORTED,
    OTHER,
    plan_categories,
    sale_categories,
)
from linecycle.plans.postpaid.contacts import (
    PORT_CODE_DAYS,
    RECENT_DAYS,
    RECURRENCE_DAYS,
    complaint_recurrence,
    port_code_activity,
    rival_calls,
    aggregate_competitor_messages,
)
from linecycle.plans.postpaid.usage import (
    NO_TRAFFIC,
    dominant_network,
    postpaid_usage_30d,
    voice_history_13m,
)
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.tables import replace_table
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import (
    ACTIVATION,
    LINE_ID,
    MIGRATION_IN,
    NEW_LINE,
    MSISDN,
    OWN,
    PORT_IN,
    POSTPAID,
)

CATEGORICAL_COLUMNS = [
    "activation",
    "origin",
    "plan_family",
    "plan_type",
    "channel",
    "gender",
    "region",
    "main_network",
    "recurrence",
    "credit_risk",
]

# Default categories for lines with no row or a null value in a feature group.
CATEGORY_FILL_VALUES = {
    "main_network": NO_TRAFFIC,
    "recurrence": "SIN PQRS",
    "credit_risk": "SIN RIESGO",
}

_ROW_COLUMNS = [
    MSISDN,
    "start_date",
    "dealer_key",
    "plan_key",
    "bill_cycle",
    "port_origin",
    "client_region",
    "client_gender",
    "client_flagged",
]


def postpaid_churn_mart(
    spark: SparkSession,
    source: Source,
    day: date = defaults.POSTPAID_SNAPSHOT_DAY,
    out: str | None = None,
) -> DataFrame:
    """Build the postpaid churn mart: one row per active line with its labels, categorical and numeric features.

    Missing numeric values are filled with 0 and missing categories with a default label; only MSISDN may be null.
    """
    full_warehouse = Warehouse(spark, source)
    period = to_period(day)
    warehouse = _prefilter_warehouse(full_warehouse, day)
    tables_with_all_events = ChainMap(
        {"line_event": full_warehouse.table("line_event")}, warehouse.tables
    )
    lines = with_activation_and_exit(
        warehouse, get_live_postpaid_lines(warehouse, day, *_ROW_COLUMNS), day
    )
    base = warehouse.with_dealer(
        warehouse.with_plan(lines), "channel", "region"
    ).select(
        LINE_ID,
        MSISDN,
        *base_features(day),
        *churn_labels(day),
        "activation",
        *sale_categories(),
        *plan_categories(),
    )
    features = left_join_all(
        base,
        LINE_ID,
        postpaid_usage_30d(spark, warehouse.tables, day),
        dominant_network(spark, warehouse.tables, day).drop("months"),
        voice_history_13m(spark, warehouse.tables, day),
        complaint_recurrence(spark, warehouse.tables, day),
        line_number_in_client(spark, warehouse.tables, period).select(
            LINE_ID, "line_number"
        ),
        billing_summary(spark, warehouse.tables, day),
        postpaid_risk_flags(spark, tables_with_all_events, period),
        rival_calls(warehouse, day),
    )
    port_codes = port_code_activity(spark, warehouse.tables, day).drop(
        "code_day", "order_day"
    )
    features = lookup(
        features,
        aggregate_competitor_messages(warehouse, day).join(port_codes, MSISDN, "full"),
        MSISDN,
    )
    dimension_cols = [LINE_ID, MSISDN, "churn_type", *CATEGORICAL_COLUMNS]
    numeric_cols = [
        column for column in features.columns if column not in dimension_cols
    ]
    filled = (
        features.select(*dimension_cols, *numeric_cols)
        .fillna(0, numeric_cols)
        .fillna(CATEGORY_FILL_VALUES)
    )
    mart = filled.withColumns(
        {"origin": _origin_by_activation(), **_derived_features()}
    )
    return replace_table(mart, _get_daily_output_folder(spark, out, day), "mart")


def postpaid_model_table(
    spark: SparkSession,
    source: Source,
    day: date = defaults.POSTPAID_SNAPSHOT_DAY,
    out: str | None = None,
) -> DataFrame:
    """Export the modelling table: the mart with its categorical columns target-encoded on port churn.

    Known churners (lines with a high risk score or a port order) are excluded. The exported file also contains
    the mart's numeric features; only the line ID, encoded columns and labels are returned.
    """
    out = resolve_output_folder(spark, out)
    lines = _exclude_known_churners(postpaid_churn_mart(spark, source, day, out)).drop(
        "churn_type", "churn_15d"
    )
    encoded = target_encode(lines, CATEGORICAL_COLUMNS, "port_churn")
    exported = export_csv(
        encoded, _get_daily_output_folder(spark, out, day), "model_table"
    )
    return exported.select(LINE_ID, *CATEGORICAL_COLUMNS, "churn", "port_churn")


def postpaid_port_risk_ranking(
    spark: SparkSession,
    source: Source,
    day: date = defaults.POSTPAID_SNAPSHOT_DAY,
    folds: int = 5,
    seed: int = defaults.SEED,
    out: str | None = None,
) -> DataFrame:
    """Export the retention list: lines ranked by port-out risk, excluding known churners.

    Lines are scored out of fold, so a line's own label never leaks into its ``probability``. ``place`` is the
    rank by descending risk, with ties broken by ascending line ID.
    """
    out = resolve_output_folder(spark, out)
    lines = _exclude_known_churners(postpaid_churn_mart(spark, source, day, out))
    feature_cols = [
        name
        for name in lines.columns
        if name not in (LINE_ID, MSISDN, "tenure_days") and "churn" not in name
    ]
    labelled = lines.withColumnRenamed("port_churn", "label")
    scored = score_out_of_fold(
        labelled,
        [LINE_ID],
        feature_cols,
        CATEGORICAL_COLUMNS,
        _risk_learner,
        folds,
        seed,
    )
    ranked = with_row_number(
        scored.withColumnRenamed("label", "port_churn"),
        (),
        [desc("probability"), LINE_ID],
        "place",
    )
    return export_csv(
        ranked, _get_daily_output_folder(spark, out, day), "port_risk_ranking"
    )


def _exclude_known_churners(mart: DataFrame) -> DataFrame:
    """Filter out lines with a high risk score or a port order, and drop the related columns."""
    return mart.filter("high_risk = 0 AND port_created = 0").drop(
        "high_risk", "port_created", "days_to_order"
    )


def _risk_learner() -> Estimator:
    """Build an elastic net logistic regression.

    Port-outs are rare and there are many correlated features, so regularisation keeps only the predictive ones.
    """
    return LogisticRegression(regParam=0.05, elasticNetParam=0.5, maxIter=30, tol=1e-4)


def _prefilter_warehouse(warehouse: Warehouse, day: date) -> Warehouse:
    """Filter the warehouse to the movements and recent events the feature groups share, to avoid repeated scans."""
    period = to_period(day)
    is_activation = (col("movement") == ACTIVATION) & (col("period") <= period)
    lookback = DateRange.around(
        day, -max(RECURRENCE_DAYS, PORT_CODE_DAYS, RECENT_DAYS), 0
    )
    movements = warehouse.movements(POSTPAID).filter(
        is_activation | col("period").isin(period, shift_period(period, 1))
    )
    return warehouse.narrowed(
        subscriber_month=movements,
        line_event=warehouse.table("line_event", lookback).drop("note"),
    )


def _get_daily_output_folder(spark: SparkSession, out: str | None, day: date) -> str:
    return f"{resolve_output_folder(spark, out)}/postpaid_churn/{day:%Y%m%d}"


def _origin_by_activation() -> Column:
    """Override ``origin`` based on the activation type, since the row's value may be from an earlier subscription."""
    activation = col("activation")
    origin = col("origin")
    return case_when(
        [
            (activation == NEW_LINE, NOT_PORTED),
            (activation == MIGRATION_IN, OWN),
            ((activation == PORT_IN) & (origin == NOT_PORTED), OTHER),
        ],
        origin,
    )


def _derived_features() -> dict[str, Column]:
    months_active = F.round(col("tenure_days") / DAYS_PER_MONTH, 1)
    recent_gb = col("gb_30d")
    mean_gb = col("mean_gb")
    daily_fee = col("plan_price") / DAYS_PER_MONTH
    return {
        "months_active": months_active,
        "gb_change": or_zero(safe_divide(recent_gb - mean_gb, mean_gb)),
        "gb_dropped": flag(recent_gb < mean_gb),
        "attracted": flag((col("sms_total") > 0) & (col("called_rival") == 1)),
        "gb_per_fee_30d": or_zero(safe_divide(recent_gb, daily_fee)),
        "gb_per_fee_usual": or_zero(safe_divide(mean_gb, daily_fee)),
        "gb_per_fee_change": or_zero(safe_divide(recent_gb - mean_gb, daily_fee)),
        "lifetime_spend": col("plan_price") * months_active,
    }
