"""Customer 360 tables for campaign management: point-in-time features for each prepaid line."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    current_timestamp,
    datediff,
    lit,
    max_by,
    struct,
    substring,
    when,
)

from linecycle.functions.aggregates import first_by, only, total
from linecycle.functions.columns import ColumnOrName
from linecycle.functions.dates import date_from_key, day_key, to_calendar_date, moment
from linecycle.functions.numbers import or_zero
from linecycle.functions.spans import DateRange, to_period, shift_period
from linecycle.operators.expectations import require_unique
from linecycle.operators.joins import semi_join, stack, left_join_all
from linecycle.operators.picks import latest_per_key
from linecycle.plans import defaults
from linecycle.plans.campaigns.habits import (
    HABIT_LOOKBACK_DAYS,
    LOCATION_COLUMNS,
    get_top_sales_channels,
    get_top_data_locations,
    traffic_kind,
    get_most_frequent_topup_hours,
)
from linecycle.plans.lines import deduplicate_by_line, get_latest_quality_scores, origin
from linecycle.plans.prepaid.activity import fake_user_types
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.tables import replace_table
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, NOT_GROSS, MSISDN, PREPAID

LOOKBACK_DAYS = (30, 90)
TRAFFIC_TYPE_LOOKBACK_DAYS = 30

# Default idle days for a line with no traffic, and the maximum package name length that campaign tools accept.
DEFAULT_IDLE_DAYS = 91
MAX_NAME_LENGTH = 30

# Columns that the campaign table adds to the customer 360 table, in output order.
_CAMPAIGN_DETAIL_COLUMNS = [
    "movement_type",
    "user_type",
    "last_package",
    "favourite_package_30",
    "favourite_count_30",
    "favourite_count_90",
    "active_from",
    "active_until",
    "spend_channel",
    "channel_spend",
    "count_channel",
    "channel_sales",
    "recharge_hour",
    *LOCATION_COLUMNS,
    "traffic_kind",
]


def prepaid_customer_360(
    spark: SparkSession,
    source: Source,
    at: datetime = defaults.RUN_TIME,
    out: str | None = None,
) -> DataFrame:
    """Refresh the customer 360 table: one row per prepaid line with its state, dealer, activity, spend and score.

    Only events before ``at`` are included. The new data is fully computed and validated before it replaces the
    table. Stored rows also include a ``refreshed_at`` timestamp.
    """
    customers = _build_customer_features(Warehouse(spark, source), at).drop(
        *_CAMPAIGN_DETAIL_COLUMNS
    )
    return _refresh_table(
        customers, resolve_output_folder(spark, out), "prepaid_customer_360"
    )


def prepaid_campaign_table(
    spark: SparkSession,
    source: Source,
    at: datetime = defaults.RUN_TIME,
    out: str | None = None,
) -> DataFrame:
    """Refresh the campaign table: the customer 360 columns plus behavioural features, user type and package details.

    Package details are the last package purchased, the 30-day favourite, purchase counts for the 30- and 90-day
    favourites, and the active package's start and end dates. The user type comes from the month before ``at`` and is
    null for newer lines. Top channels, top-up hour and location use a 90-day lookback: null channels and incomplete
    locations are ignored, and ties resolve to the smallest value. ``traffic_kind`` indicates which traffic tables
    contain the line in the last 30 days. Missing counts and sums default to 0.
    """
    warehouse = Warehouse(spark, source)
    prepaid_sales = semi_join(
        _read_events_before(warehouse, "package_sale", at),
        warehouse.movements(PREPAID, to_period(at)),
        LINE_ID,
    )
    traffic = warehouse.table("data_day").filter(
        _lookback_range(at, HABIT_LOOKBACK_DAYS).contain_key("ymd")
    )
    customers = _build_customer_features(warehouse, at)
    enriched = left_join_all(
        customers,
        LINE_ID,
        latest_per_key(
            prepaid_sales,
            LINE_ID,
            ["ts", "sale_id"],
            _truncate_name("package").alias("last_package"),
        ),
        fake_user_types(
            spark, warehouse.tables, shift_period(to_period(at), -1)
        ).select(LINE_ID, "user_type"),
        get_top_sales_channels(
            _read_events_before(warehouse, "package_sale", at, HABIT_LOOKBACK_DAYS)
        ),
        get_most_frequent_topup_hours(
            _read_events_before(warehouse, "recharge", at, HABIT_LOOKBACK_DAYS)
        ),
        get_top_data_locations(traffic.dropna(subset=LOCATION_COLUMNS)),
    ).fillna(0, ["channel_spend", "channel_sales"])
    result = enriched.select(
        *customers.drop(*_CAMPAIGN_DETAIL_COLUMNS).columns, *_CAMPAIGN_DETAIL_COLUMNS
    )
    return _refresh_table(
        result, resolve_output_folder(spark, out), "prepaid_campaign_table"
    )


def _refresh_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    timestamped = df.withColumn("refreshed_at", current_timestamp())
    return replace_table(
        timestamped, folder, name, lambda staged: require_unique(staged, LINE_ID, name)
    ).drop("refreshed_at")


def _lookback_range(at: datetime, days: int | None = None) -> DateRange:
    """Return the date range covering the ``days`` before ``at``, with no lower bound by default."""
    return DateRange(
        None if days is None else (at - timedelta(days=days)).date(),
        (at - timedelta.resolution).date(),
    )


def _read_events_before(
    warehouse: Warehouse, table: str, at: datetime, days: int | None = None
) -> DataFrame:
    """Read top-ups or sales from the ``days`` before ``at``, or all earlier events by default."""
    events = warehouse.table(table, _lookback_range(at, days)).filter(
        col("ts") < moment(at)
    )
    return (
        events
        if days is None
        else events.filter(col("ts") >= moment(at - timedelta(days=days)))
    )


def _build_customer_features(warehouse: Warehouse, at: datetime) -> DataFrame:
    """Build the customer 360 columns, plus the campaign detail columns that come from the same scans."""
    is_pre_sale = col("movement_type").isin(*NOT_GROSS)
    lines = deduplicate_by_line(
        warehouse.movements(PREPAID, to_period(at)),
        MSISDN,
        "state",
        origin().alias("origin"),
        "dealer_key",
        "movement_type",
        datediff(lit(at.date()), to_calendar_date("start_date")).alias("tenure_days"),
        when(is_pre_sale, "0.Activacion")
        .otherwise(col("rfm_segment"))
        .alias("segment"),
    )
    quality = get_latest_quality_scores(
        warehouse, among=_lookback_range(at).contain_key("pred_ymd")
    )
    features = left_join_all(
        lines,
        LINE_ID,
        _aggregate_traffic(warehouse, at),
        _aggregate_topups(warehouse, at),
        _aggregate_packages(warehouse, at),
        quality,
    )
    measures = ("recharges", "amount", "packages", "spend", "favourite_count")
    measure_columns = [
        f"{measure}_{days}" for measure in measures for days in LOOKBACK_DAYS
    ]
    return warehouse.with_dealer(features, "dealer_name", "region").select(
        LINE_ID,
        MSISDN,
        "state",
        "origin",
        "dealer_name",
        col("region").alias("dealer_region"),
        "tenure_days",
        "segment",
        coalesce("idle_days", lit(DEFAULT_IDLE_DAYS)).alias("idle_days"),
        *[or_zero(name).alias(name) for name in measure_columns],
        "last_recharge",
        col("favourite_package_90").alias("favourite_package"),
        "active_package",
        "quality",
        "movement_type",
        "favourite_package_30",
        "active_from",
        "active_until",
        traffic_kind(col("talks"), col("surfs")).alias("traffic_kind"),
    )


def _aggregate_traffic(warehouse: Warehouse, at: datetime) -> DataFrame:
    """Compute each line's ``idle_days`` and flags for recent voice (``talks``) and data (``surfs``) usage."""
    voice, data = (
        warehouse.table(name).select(LINE_ID, "ymd")
        for name in ("voice_day", "data_day")
    )
    is_voice = col("spoken")
    is_recent = _lookback_range(at, TRAFFIC_TYPE_LOOKBACK_DAYS).contain_key("ymd")
    return (
        stack(
            voice.withColumn("spoken", lit(True)), data.withColumn("spoken", lit(False))
        )
        .filter(_lookback_range(at).contain_key("ymd"))
        .groupBy(LINE_ID)
        .agg(
            datediff(lit(at.date()), date_from_key(F.max("ymd"))).alias("idle_days"),
            bool_or(is_recent & is_voice).alias("talks"),
            bool_or(is_recent & ~is_voice).alias("surfs"),
        )
    )


def _lookback_aggregates(
    at: datetime, count_prefix: str, value_column: str, sum_prefix: str
) -> dict[str, Column]:
    aggregates = {}
    for days in LOOKBACK_DAYS:
        is_recent = col("ts") >= moment(at - timedelta(days=days))
        aggregates[f"{count_prefix}_{days}"] = count_if(is_recent)
        aggregates[f"{sum_prefix}_{days}"] = total(value_column, is_recent)
    return aggregates


def _aggregate_topups(warehouse: Warehouse, at: datetime) -> DataFrame:
    aggregates = _lookback_aggregates(at, "recharges", "amount", "amount")
    return (
        _read_events_before(warehouse, "recharge", at)
        .groupBy(LINE_ID)
        .agg(
            F.max("ts").alias("last_recharge"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )


def _aggregate_packages(warehouse: Warehouse, at: datetime) -> DataFrame:
    """Compute each line's totals, favourite and active package in one scan by pre-aggregating per line and package."""
    aggregates = _lookback_aggregates(at, "packages", "price", "spend")
    max_lookback_days = max(LOOKBACK_DAYS)
    is_unexpired = col("expires") >= moment(at)
    return (
        _read_events_before(warehouse, "package_sale", at)
        .filter(
            (col("ts") >= moment(at - timedelta(days=max_lookback_days))) | is_unexpired
        )
        .groupBy(LINE_ID, "package")
        .agg(
            F.max(only(struct("expires", "sale_id", "ts"), is_unexpired)).alias(
                "last_to_expire"
            ),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .groupBy(LINE_ID)
        .agg(
            *[
                column
                for days in LOOKBACK_DAYS
                for column in _favourite_package_columns(days)
            ],
            _truncate_name(max_by("package", "last_to_expire")).alias("active_package"),
            day_key(F.max("last_to_expire")["ts"]).alias("active_from"),
            day_key(F.max("last_to_expire")["expires"]).alias("active_until"),
            *[F.sum(name).alias(name) for name in aggregates],
        )
    )


def _favourite_package_columns(days: int) -> list[Column]:
    """Return aggregates for the most purchased non-null package in the last ``days`` and its purchase count."""
    purchase_count = col(f"packages_{days}")
    is_eligible = (purchase_count > 0) & col("package").isNotNull()
    return [
        _truncate_name(
            first_by("package", -purchase_count, "package", where=is_eligible)
        ).alias(f"favourite_package_{days}"),
        F.max(only(purchase_count, is_eligible)).alias(f"favourite_count_{days}"),
    ]


def _truncate_name(name: ColumnOrName) -> Column:
    return substring(name, 1, MAX_NAME_LENGTH)
