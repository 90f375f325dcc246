"""Lightweight data profiling to check the largest tables before downstream jobs use them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from linecycle.functions.dates import month_from_key
from linecycle.functions.numbers import safe_divide
from linecycle.functions.spans import DateRange
from linecycle.operators.distribution import QUARTILES
from linecycle.operators.joins import stack
from linecycle.operators.picks import random_sample
from linecycle.plans import defaults
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import CLIENT_KEY, DISCONNECTION, LINE_ID, MSISDN, POSTPAID

OPTIONAL_COLUMNS = (
    "state",
    MSISDN,
    CLIENT_KEY,
    "dealer_key",
    "plan_key",
    "start_date",
    "end_date",
    "port_origin",
    "port_destination",
    "revenue",
    "bill_cycle",
    "rfm_segment",
)

# A sketch of 2^14 hashes has a standard error of 0.8%; quantiles have a relative rank error of at most 1/2000.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2_000


def column_fill_rates(
    spark: SparkSession, source: Source, columns: Sequence[str] = OPTIONAL_COLUMNS
) -> DataFrame:
    """Compute non-null counts and fill rates for the optional ``subscriber_month`` columns by month and service."""
    group_keys = ["period", "service"]
    return (
        Warehouse(spark, source)
        .movements()
        .groupBy(*group_keys)
        .agg(count("*").alias("total"), *[count(name).alias(name) for name in columns])
        .unpivot([*group_keys, "total"], list(columns), "column_name", "filled")
        .select(
            *group_keys,
            "column_name",
            "total",
            "filled",
            safe_divide("filled", "total").alias("fill_rate"),
            safe_divide(
                "filled", F.sum("filled").over(Window.partitionBy("column_name"))
            ).alias("share_of_filled"),
        )
    )


def line_sample(
    spark: SparkSession,
    source: Source,
    period: int = defaults.CLOSED_PERIOD,
    size: int = 3,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``size`` rows from a month's postpaid subscriber base."""
    subscribers = (
        Warehouse(spark, source)
        .movements(POSTPAID, period)
        .filter(col("movement") != DISCONNECTION)
    )
    return random_sample(
        subscribers.select("row_id", LINE_ID, MSISDN, "movement_type", "state"),
        "row_id",
        size,
        seed,
    )


def active_lines_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct lines using voice, data or either ('any') by month and service.

    Only sketches are shuffled, and the 'any' sketch is the union of the other two. Theta sketches are used because
    their estimate depends only on the set of lines, whereas the ``hll_sketch_agg`` estimate varies with row order.
    """
    warehouse = Warehouse(spark, source)
    traffic = stack(
        *[
            warehouse.table(f"{usage}_day").select(
                LINE_ID, "ymd", "service", lit(usage).alias("usage")
            )
            for usage in ("voice", "data")
        ]
    )
    return (
        traffic.filter(col(LINE_ID).isNotNull())
        .groupBy(month_from_key("ymd").alias("period"), "service", "usage")
        .agg(
            count("*").alias("traffic_rows"),
            theta_sketch_agg(LINE_ID, SKETCH_BITS).alias("sketch"),
        )
        .withColumn("usage", explode(array("usage", lit("any"))))
        .groupBy("period", "service", "usage")
        .agg(
            F.sum("traffic_rows").alias("traffic_rows"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "lines"
            ),
        )
    )


def data_usage_quantiles_approx(
    spark: SparkSession, source: Source, since: date = defaults.DAILY_TRAFFIC_START
) -> DataFrame:
    """Compute summary statistics of daily data volume per line by month and service; only quartiles are approximate."""
    traffic = (
        Warehouse(spark, source)
        .table("data_day")
        .filter(DateRange(since).contain_key("ymd"))
    )
    quartiles = percentile_approx("bytes", list(QUARTILES.values()), QUANTILE_ACCURACY)
    return (
        traffic.dropna(subset=[LINE_ID, "bytes_total"])
        .groupBy(LINE_ID, "ymd", "service")
        .agg(F.sum("bytes_total").alias("bytes"))
        .groupBy(month_from_key("ymd").alias("period"), "service")
        .agg(
            count("*").alias("n"),
            avg("bytes").alias("mean"),
            stddev_samp("bytes").alias("stddev"),
            F.min("bytes").alias("minimum"),
            *[
                quartiles[position].alias(name)
                for position, name in enumerate(QUARTILES)
            ],
            F.max("bytes").alias("maximum"),
        )
    )
