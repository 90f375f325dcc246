"""Postpaid data and voice usage over the last 30 days and the 13 months before the snapshot month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest

from linecycle.functions.aggregates import (
    count_distinct_days,
    count_distinct_in_range,
    total,
)
from linecycle.functions.dates import month_from_key, month_index
from linecycle.functions.labels import case_when
from linecycle.functions.numbers import gigabyte_hundredths, or_zero, safe_divide
from linecycle.functions.spans import DateRange, to_period, shift_period
from linecycle.plans import defaults
from linecycle.plans.postpaid.base import not_ended_before
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import ACTIVE, INCOMING, LINE_ID, OUTGOING, POSTPAID

RECENT_DAYS = 30
HISTORY_MONTHS = 13

# Byte count columns in data_day, grouped by network type.
OWN_NETWORKS = ("own_3g", "own_4g")
ROAMING_NETWORKS = ("alfa_3g", "beta_3g", "beta_4g", "gama_3g", "other_3g")
NETWORKS_3G = ("own_3g", "alfa_3g", "beta_3g", "gama_3g", "other_3g")

# A line's most used fallback network is dominant if it carries at least 20% of its data. List order breaks ties.
FALLBACK_NETWORKS = ("own_3g", "beta_4g", "beta_3g", "alfa_3g", "gama_3g", "other_3g")
NETWORK_DEPENDENCE_PERCENT = 20
NO_TRAFFIC = "SIN TRAFICO"

DIRECTIONS = {"out": OUTGOING, "in": INCOMING}


def postpaid_usage_30d(
    spark: SparkSession, source: Source, day: date = defaults.POSTPAID_SNAPSHOT_DAY
) -> DataFrame:
    """Aggregate gigabytes by network type and voice usage per postpaid line over the 30 days before ``day``."""
    warehouse = Warehouse(spark, source)
    recent_filter = (
        DateRange.before(day, RECENT_DAYS).contain_key("ymd") & col(LINE_ID).isNotNull()
    )
    byte_columns_by_metric = {
        "gb_30d": ("bytes_total",),
        "gb_3g_30d": NETWORKS_3G,
        "gb_roaming_30d": ROAMING_NETWORKS,
        "gb_own_30d": OWN_NETWORKS,
    }
    gigabyte_aggs = [
        (total(gigabyte_hundredths(sum(map(col, columns)))) / 100).alias(name)
        for name, columns in byte_columns_by_metric.items()
    ]
    direction_filters = {
        suffix: col("direction") == direction
        for suffix, direction in DIRECTIONS.items()
    }
    minute_aggs = [
        total("duration", cond).alias(f"minutes_{suffix}_30d")
        for suffix, cond in direction_filters.items()
    ]
    call_day_aggs = [
        count_distinct_days("ymd", RECENT_DAYS, cond & (col("duration") > 0)).alias(
            f"days_{suffix}_30d"
        )
        for suffix, cond in direction_filters.items()
    ]
    data = (
        warehouse.of_service("data_day", POSTPAID)
        .filter(recent_filter)
        .groupBy(LINE_ID)
        .agg(*gigabyte_aggs)
    )
    voice = (
        warehouse.of_service("voice_day", POSTPAID)
        .filter(recent_filter)
        .groupBy(LINE_ID)
        .agg(*minute_aggs, *call_day_aggs)
    )
    return data.join(voice, LINE_ID, "full").fillna(0)


def dominant_network(
    spark: SparkSession, source: Source, day: date = defaults.POSTPAID_SNAPSHOT_DAY
) -> DataFrame:
    """Return each active postpaid line's dominant network and mean data usage over months with traffic."""
    warehouse = Warehouse(spark, source)
    byte_columns = ["bytes_total", *OWN_NETWORKS, *ROAMING_NETWORKS]
    history = (
        warehouse.of_service("data_day", POSTPAID)
        .filter(_get_history_range(day).contain_key("ymd"))
        .groupBy(LINE_ID, month_from_key("ymd"))
        .agg(
            *[
                gigabyte_hundredths(F.sum(col(name).cast("double"))).alias(name)
                for name in byte_columns
            ]
        )
        .filter(col("bytes_total") > 0)
        .groupBy(LINE_ID)
        .agg(
            count("*").cast("int").alias("months"),
            *[F.sum(name).alias(name) for name in byte_columns],
        )
    )

    def mean_monthly_gigabytes(*networks: str) -> Column:
        return sum(map(or_zero, networks)) / (100 * col("months"))

    return _filter_active_lines(warehouse, history, day).select(
        LINE_ID,
        "months",
        mean_monthly_gigabytes("bytes_total").alias("mean_gb"),
        mean_monthly_gigabytes(*NETWORKS_3G).alias("mean_gb_3g"),
        mean_monthly_gigabytes(*OWN_NETWORKS).alias("mean_gb_own"),
        _main_network().alias("main_network"),
    )


def voice_history_13m(
    spark: SparkSession, source: Source, day: date = defaults.POSTPAID_SNAPSHOT_DAY
) -> DataFrame:
    """Compute each active postpaid line's mean outgoing and incoming minutes per month and per call."""
    warehouse = Warehouse(spark, source)
    mean_aggs = []
    for suffix, direction in DIRECTIONS.items():
        cond = col("direction") == direction
        month_count = count_distinct_in_range(
            month_index(month_from_key("ymd")), HISTORY_MONTHS, cond
        )
        mean_aggs.append(
            safe_divide(total("duration", cond), month_count).alias(
                f"minutes_{suffix}_per_month"
            )
        )
        mean_aggs.append(
            safe_divide(total("duration", cond), total("calls", cond)).alias(
                f"minutes_{suffix}_per_call"
            )
        )
    calls = warehouse.table("voice_day").filter(
        _get_history_range(day).contain_key("ymd")
        & col("direction").isin(*DIRECTIONS.values())
    )
    return _filter_active_lines(warehouse, calls.groupBy(LINE_ID).agg(*mean_aggs), day)


def _get_history_range(day: date) -> DateRange:
    return DateRange.of_months(shift_period(to_period(day), -1), HISTORY_MONTHS)


def _filter_active_lines(
    warehouse: Warehouse, line_metrics: DataFrame, day: date
) -> DataFrame:
    movements = warehouse.movements(POSTPAID, to_period(day))
    active_lines = (
        movements.filter((col("state") == ACTIVE) & not_ended_before(day))
        .select(LINE_ID)
        .distinct()
    )
    return line_metrics.join(active_lines, LINE_ID, "left_semi")


def _main_network() -> Column:
    """Return the dominant network, or ``NO_TRAFFIC`` if a null fallback volume prevents comparing shares."""
    volumes = [col(network) for network in FALLBACK_NETWORKS]
    max_volume = greatest(*volumes)
    return case_when(
        [
            (sum(volumes).isNull(), NO_TRAFFIC),
            (
                100 * max_volume < NETWORK_DEPENDENCE_PERCENT * col("bytes_total"),
                "OWN_4G",
            ),
            *[
                (col(network) == max_volume, network.upper())
                for network in FALLBACK_NETWORKS
            ],
        ]
    )
