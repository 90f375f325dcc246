"""Breakdowns of activations flagged as bad by day, plan, channel and dealer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, grouping, when

from linecycle.functions.aggregates import first_by, total
from linecycle.functions.dates import to_calendar_date
from linecycle.functions.numbers import percent
from linecycle.operators.picks import top_n_per_key
from linecycle.operators.shares import count_by, percent_within
from linecycle.plans.lines import get_prepaid_activations, with_quality
from linecycle.sources.warehouse import Source, Warehouse

SALES_HIERARCHY = ("channel", "subchannel", "region", "dealer_name")


def gross_by_day_and_score(spark: SparkSession, source: Source) -> DataFrame:
    """Count prepaid activations by day, plan and quality score to detect spikes in bad sales."""
    warehouse = Warehouse(spark, source)
    activations = warehouse.with_plan(_get_scored_activations(warehouse))
    return count_by(
        activations, "period", "start_day", "plan_name", "quality", name="activations"
    )


def top_bad_dealers(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Rank each month's dealers by bad activations, including their count on the month's overall peak day."""
    warehouse = Warehouse(spark, source)
    bad_sales = warehouse.with_dealer(
        _get_scored_activations(warehouse).filter(col("quality") == 1), "dealer_name"
    )
    peak_day = first_by(
        "start_day", -col("on_day"), "start_day", where=col("start_day").isNotNull()
    )
    dealer_totals = (
        count_by(bad_sales, "period", "dealer_name", "start_day", name="sold")
        .withColumn(
            "on_day", F.sum("sold").over(Window.partitionBy("period", "start_day"))
        )
        .withColumn("peak_day", peak_day.over(Window.partitionBy("period")))
        .filter(col("dealer_name").isNotNull())
        .groupBy("period", "dealer_name", "peak_day")
        .agg(
            F.sum("sold").alias("bad_activations"),
            total("sold", col("start_day") == col("peak_day")).alias("on_peak_day"),
        )
    )
    ranked = top_n_per_key(
        dealer_totals, "period", [desc("bad_activations"), "dealer_name"], top
    )
    return ranked.select(
        "period", "place", "dealer_name", "bad_activations", "peak_day", "on_peak_day"
    )


def quality_channel_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly quality scores over the channel, sub-channel, region and dealer hierarchy.

    ``depth`` is the number of hierarchy levels a row is grouped by. It distinguishes subtotal nulls
    from missing values.
    """
    depth = len(SALES_HIERARCHY) - sum(
        grouping(level).cast("int") for level in SALES_HIERARCHY
    )
    grouping_sets = [
        ["period", *SALES_HIERARCHY[:num_levels]]
        for num_levels in range(len(SALES_HIERARCHY) + 1)
    ]
    parent_keys = [
        when(col("depth") > level_depth, col(level))
        for level_depth, level in enumerate(SALES_HIERARCHY, 1)
    ]
    return (
        _count_scores_by_point_of_sale(Warehouse(spark, source))
        .groupingSets(grouping_sets, "period", *SALES_HIERARCHY)
        .agg(
            depth.alias("depth"),
            F.sum("scores").alias("scores"),
            F.sum("bad").alias("bad"),
        )
        .select(
            "period",
            "depth",
            *SALES_HIERARCHY,
            "scores",
            "bad",
            percent("bad", "scores").alias("bad_pct"),
            percent_within("scores", "period", "depth", *parent_keys).alias(
                "pct_of_parent"
            ),
        )
    )


def quality_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each dealer region's share of monthly scores and its bad sale rate, across all channels."""
    return (
        _count_scores_by_point_of_sale(Warehouse(spark, source))
        .groupBy("period", "region")
        .agg(F.sum("scores").alias("scores"), F.sum("bad").alias("bad"))
        .withColumns(
            {
                "bad_pct": percent("bad", "scores"),
                "pct_of_month": percent_within("scores", "period"),
            }
        )
    )


def _get_scored_activations(warehouse: Warehouse) -> DataFrame:
    activations = get_prepaid_activations(warehouse).withColumn(
        "start_day", to_calendar_date("start_date")
    )
    return with_quality(warehouse, activations, unscored=None)


def _count_scores_by_point_of_sale(warehouse: Warehouse) -> DataFrame:
    counts = (
        warehouse.scores("quality")
        .groupBy("period", "dealer_key")
        .agg(count("*").alias("scores"), count_if(col("prediction") == 1).alias("bad"))
    )
    return warehouse.with_dealer(counts, *SALES_HIERARCHY)
