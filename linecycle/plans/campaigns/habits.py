"""Behavioural features for targeting prepaid lines by location, time of day and sales channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit, struct

from linecycle.functions.aggregates import first_by, total, total_megabytes
from linecycle.functions.labels import case_when
from linecycle.functions.spans import DateRange, to_period
from linecycle.operators.joins import left_join_all
from linecycle.operators.picks import mode_per_key
from linecycle.plans import defaults
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, PREPAID

HABIT_LOOKBACK_DAYS = 90
LOCATION_COLUMNS = ("department", "municipality")


def prepaid_line_habits(
    spark: SparkSession,
    source: Source,
    day: date = defaults.RUN_DAY,
    days: int = HABIT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return each prepaid line's traffic type, top location, most frequent top-up hour and top sales channels.

    Features are computed over the ``days`` before ``day``. Null locations and channels are ignored, and ties resolve
    to the smallest value.
    """
    warehouse = Warehouse(spark, source)
    lookback = DateRange.before(day, days)
    voice_traffic = warehouse.table("voice_day").filter(
        lookback.contain_key("ymd") & (col("calls") > 0)
    )
    data_traffic = warehouse.table("data_day").filter(
        lookback.contain_key("ymd") & (col("bytes_total") > 0)
    )
    channels = get_top_sales_channels(warehouse.table("package_sale", lookback)).select(
        LINE_ID,
        col("count_channel").alias("channel_by_purchases"),
        col("spend_channel").alias("channel_by_spend"),
    )
    features = left_join_all(
        warehouse.movements(PREPAID, to_period(day)).select(LINE_ID).distinct(),
        LINE_ID,
        voice_traffic.select(LINE_ID).distinct().withColumn("talks", lit(True)),
        get_top_data_locations(data_traffic).withColumn("surfs", lit(True)),
        get_most_frequent_topup_hours(warehouse.table("recharge", lookback)),
        channels,
    )
    return features.withColumn(
        "traffic_type", traffic_kind(col("talks"), col("surfs"))
    ).drop("talks", "surfs")


def traffic_kind(has_voice: Column, has_data: Column) -> Column:
    """Classify usage as 'both', 'voice', 'data' or 'none', treating null flags as false."""
    return case_when(
        [(has_voice & has_data, "both"), (has_voice, "voice"), (has_data, "data")],
        "none",
    )


def get_top_data_locations(traffic: DataFrame) -> DataFrame:
    """Return the ``department`` and non-null ``municipality`` with the highest data volume for each line."""
    return (
        traffic.groupBy(LINE_ID, *LOCATION_COLUMNS)
        .agg(total_megabytes("bytes_total").alias("mb"))
        .groupBy(LINE_ID)
        .agg(
            _top_value_by(
                "mb", struct(*LOCATION_COLUMNS), known=col("municipality").isNotNull()
            ).alias("place")
        )
        .select(LINE_ID, "place.*")
    )


def get_most_frequent_topup_hours(topups: DataFrame) -> DataFrame:
    """Return each line's most frequent top-up hour of day as ``recharge_hour``."""
    return mode_per_key(
        topups.select(LINE_ID, hour("ts").alias("recharge_hour")),
        LINE_ID,
        "recharge_hour",
    )


def get_top_sales_channels(sales: DataFrame) -> DataFrame:
    """Return each line's top non-null channels by spend and by sales count, with their respective totals."""
    channel = col("channel")
    return (
        sales.filter(channel.isNotNull())
        .groupBy(LINE_ID, channel)
        .agg(total("price").alias("spend"), count("*").alias("sales"))
        .groupBy(LINE_ID)
        .agg(
            _top_value_by("spend", channel).alias("spend_channel"),
            F.max("spend").alias("channel_spend"),
            _top_value_by("sales", channel).alias("count_channel"),
            F.max("sales").alias("channel_sales"),
        )
    )


def _top_value_by(measure: str, value: Column, known: Column | None = None) -> Column:
    return first_by(value, -col(measure), value, where=known)
