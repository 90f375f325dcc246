"""Reports on prepaid lines that ported out to another operator."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from linecycle.functions.aggregates import total, total_megabytes
from linecycle.functions.dates import (
    day_key,
    to_calendar_date,
    days_between,
    month_key,
    rounded_days_between,
)
from linecycle.functions.labels import case_when
from linecycle.functions.numbers import flag
from linecycle.functions.spans import DateRange, first_day
from linecycle.operators.distribution import describe, histogram
from linecycle.operators.joins import (
    semi_join,
    lookup,
    explode_by_conditions,
    left_join_all,
)
from linecycle.operators.shares import count_by, percent_within
from linecycle.operators.timeline import with_trailing_totals
from linecycle.plans import defaults
from linecycle.plans.lines import (
    deduplicate_by_line_month,
    get_latest_quality_scores,
    get_previous_month_segments,
    rfm_class,
    with_quality,
)
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import materialize, resolve_output_folder
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, LINE_MONTH_KEY, MSISDN, PORT_OUT, PREPAID

LAST_MONTH_DAYS = 30
LOCATION_LOOKBACK_DAYS = 28


def port_out_profile(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Export every port-out with its tenure, operators, dealer, quality, segment and top-ups, split by month."""
    warehouse = Warehouse(spark, source)
    detail_columns = [
        "row_id",
        LINE_ID,
        MSISDN,
        "period",
        "port_origin",
        "port_destination",
    ]
    cohort = materialize(
        _get_port_outs(warehouse).select(
            *detail_columns, "dealer_key", "end_date", "tenure_days"
        )
    )
    topups = materialize(
        semi_join(warehouse.of_service("recharge", PREPAID), cohort, LINE_ID).select(
            LINE_ID, "ts", "amount"
        )
    )
    lifetime_totals = topups.groupBy(LINE_ID).agg(
        count("*").alias("recharges"), total("amount").alias("amount")
    )
    port_outs = with_trailing_totals(
        cohort,
        topups,
        LINE_ID,
        "end_date",
        LAST_MONTH_DAYS,
        recharges_30=lit(1),
        amount_30="amount",
    )
    # Each line has at most one row per month here, so only the last of these joins can be skewed by a hot key.
    line_months = left_join_all(
        cohort.select(*LINE_MONTH_KEY).distinct(),
        LINE_MONTH_KEY,
        get_previous_month_segments(warehouse, cohort),
    )
    line_attributes = left_join_all(
        line_months, LINE_ID, lifetime_totals, get_latest_quality_scores(warehouse)
    )
    port_outs = lookup(port_outs, line_attributes, LINE_MONTH_KEY).fillna(
        0, ["recharges", "amount", "quality"]
    )
    profile = warehouse.with_dealer(port_outs, "dealer_name", "region", "city").select(
        *detail_columns,
        "dealer_name",
        "region",
        "city",
        "tenure_days",
        "recharges",
        "amount",
        "recharges_30",
        "amount_30",
        "quality",
        rfm_class().alias("rfm_class"),
    )
    return export_csv(
        profile,
        resolve_output_folder(spark, out),
        "port_out_profile",
        split_by="period",
    )


def port_out_recharge_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for port-out tenure and last-month top-ups by quality score and destination."""
    return describe(
        _unpivot_port_out_metrics(Warehouse(spark, source)),
        ["quality", "port_destination", "measure"],
        "value",
    )


def port_out_histograms(
    spark: SparkSession, source: Source, bins: int = 20
) -> DataFrame:
    """Build histograms of the tenure and last-month top-ups of port-outs, for each quality score."""
    return histogram(
        _unpivot_port_out_metrics(Warehouse(spark, source)),
        ["quality", "measure"],
        "value",
        bins,
    )


def port_out_destinations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each destination operator's monthly count and share of good, bad and unscored port-outs."""
    warehouse = Warehouse(spark, source)
    port_outs = with_quality(warehouse, _get_port_outs(warehouse), unscored=None)
    counts = count_by(port_outs, "period", "quality", "port_destination", name="total")
    return counts.withColumn("pct", percent_within("total", "period", "quality"))


def bad_sale_port_outs(
    spark: SparkSession, source: Source, dealer: str | None = None
) -> DataFrame:
    """List port-outs of lines flagged as bad sales with their point of sale, optionally filtered by dealer."""
    warehouse = Warehouse(spark, source)
    bad_sales = with_quality(warehouse, _get_port_outs(warehouse), unscored=0).filter(
        col("quality") == 1
    )
    dealer_columns = ["dealer_name", "channel", "city", "store"]
    report = warehouse.with_dealer(bad_sales, *dealer_columns).select(
        "row_id",
        LINE_ID,
        MSISDN,
        "period",
        *dealer_columns,
        "port_origin",
        "port_destination",
        "tenure_days",
    )
    return report if dealer is None else report.filter(col("dealer_name") == dealer)


def port_out_score_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly port-outs by quality score, joining scores on line and activation date.

    ``total`` is the number of (port-out, score) pairs, computed by multiplying their counts per join key.
    """
    warehouse = Warehouse(spark, source)
    start_ymd = day_key("start_date").alias("start_ymd")
    port_out_counts = count_by(
        _get_port_outs(warehouse), LINE_ID, start_ymd, "period", name="endings"
    )
    score_counts = count_by(
        warehouse.scores("quality"), LINE_ID, "start_ymd", "prediction", name="scores"
    )
    return (
        port_out_counts.join(score_counts, [LINE_ID, "start_ymd"])
        .groupBy("period", "prediction")
        .agg(
            F.sum(col("endings") * col("scores")).alias("total"),
            count_distinct(LINE_ID).alias("lines"),
        )
    )


def port_churn_by_tenure(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly port-outs by tenure band, activation month, and origin and destination operator."""
    tenure_days = days_between("start_date", "end_date")
    band = case_when(
        [
            (tenure_days > 90, "MAYOR A 3 MESES"),
            (tenure_days > 60, "3 MESES"),
            (tenure_days >= 30, "2 MESES"),
        ],
        "1 MES",
    )
    return count_by(
        _get_port_outs(Warehouse(spark, source)),
        "period",
        band.alias("band"),
        month_key("start_date").alias("start_period"),
        "port_origin",
        "port_destination",
        name="total",
    )


def port_churn_by_start_day(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly port-outs by activation date to detect lines sold in bulk."""
    port_outs = _get_port_outs(Warehouse(spark, source))
    counts = count_by(
        port_outs,
        "period",
        to_calendar_date("start_date").alias("start_day"),
        name="total",
    )
    return counts.withColumn("pct", percent_within("total", "period"))


def geo_port_out(
    spark: SparkSession,
    source: Source,
    periods: Sequence[int] = (defaults.CLOSED_PERIOD, defaults.CURRENT_PERIOD),
) -> DataFrame:
    """Aggregate port-outs by data usage location in the four weeks before the port-out month."""
    warehouse = Warehouse(spark, source)
    movements = _get_port_outs(warehouse).filter(col("period").isin(*periods))
    port_outs = materialize(deduplicate_by_line_month(movements, "port_destination"))
    lookback_filters = {
        p: DateRange.before(first_day(p), LOCATION_LOOKBACK_DAYS).contain_key("ymd")
        for p in periods
    }
    traffic = explode_by_conditions(
        warehouse.table("data_day"), "period", lookback_filters
    )
    return (
        lookup(traffic, port_outs, LINE_MONTH_KEY, "inner")
        .groupBy("period", "department", "municipality", "port_destination")
        .agg(
            count_distinct(LINE_ID).alias("lines"),
            total_megabytes("bytes_total").alias("mb"),
        )
    )


def _get_port_outs(warehouse: Warehouse) -> DataFrame:
    port_outs = warehouse.movements(PREPAID, of_type=PORT_OUT)
    return port_outs.withColumn(
        "tenure_days", rounded_days_between("start_date", "end_date")
    )


def _unpivot_port_out_metrics(warehouse: Warehouse) -> DataFrame:
    """Return three rows per port-out: tenure, and the count and sum of top-ups in its last 30 days."""
    port_outs = with_trailing_totals(
        materialize(
            _get_port_outs(warehouse).select(
                LINE_ID, "end_date", "port_destination", "tenure_days"
            )
        ),
        warehouse.of_service("recharge", PREPAID),
        LINE_ID,
        "end_date",
        LAST_MONTH_DAYS,
        recharges=flag(col("amount").isNotNull()),
        amount="amount",
    )
    scored = with_quality(warehouse, port_outs, unscored=None)
    return scored.unpivot(
        ["quality", "port_destination"],
        ["tenure_days", "recharges", "amount"],
        "measure",
        "value",
    )
