"""Attribution of migrations to sales campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, when

from linecycle.functions.aggregates import any_flag, last_by
from linecycle.functions.dates import add_periods, month_index, month_key
from linecycle.functions.labels import Bins
from linecycle.functions.numbers import or_zero
from linecycle.operators.joins import semi_join, lookup
from linecycle.operators.shares import count_by, percent_within
from linecycle.operators.timeline import SLOT, Sum, with_measures
from linecycle.plans.lines import get_previous_month_segments
from linecycle.plans.migration.moves import get_migrations_in, get_migrations_out
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import materialize, resolve_output_folder
from linecycle.sources.tables import replace_table
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, LINE_MONTH_KEY, MSISDN, PREPAID

SPEND_MONTHS = 3

# Bands of mean monthly top-up amount; a negative mean has no band.
SPEND_BANDS = Bins(
    [0, 1_000, 3_000, 5_000, 7_000, 11_000, 21_000],
    [
        None,
        "0-1000",
        "1000-3000",
        "3000-5000",
        "5000-7000",
        "7000-11000",
        "11000-21000",
        ">=21000",
    ],
)


def assisted_migration(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Attribute migrations to lead lists and answered campaign calls, and add spend, channel and segment.

    Counts by assistance status and channel are exported alongside the table.
    """
    warehouse = Warehouse(spark, source)
    folder = resolve_output_folder(spark, out)
    month_slot = month_index("period").alias(SLOT)
    migrations_out = materialize(
        get_migrations_out(warehouse).select(
            "row_id", *LINE_MONTH_KEY, MSISDN, month_slot
        )
    )
    topups = semi_join(
        warehouse.of_service("recharge", PREPAID), migrations_out, LINE_ID
    )
    topups = topups.withColumn(SLOT, month_index(month_key("ts")))
    channels = warehouse.with_dealer(
        get_migrations_in(warehouse, "dealer_key"), "channel"
    ).drop("dealer_key")

    migrations = with_measures(
        migrations_out, topups, LINE_ID, spend=Sum("amount", 1 - SPEND_MONTHS, 0)
    )
    migrations = lookup(
        migrations,
        get_previous_month_segments(warehouse, migrations_out),
        LINE_MONTH_KEY,
    )
    migrations = lookup(migrations, channels, LINE_MONTH_KEY)
    migrations = lookup(
        migrations, _get_sales_touchpoints(warehouse), [MSISDN, "period"]
    )
    mean_amount = F.round(col("spend") / SPEND_MONTHS)
    result = migrations.select(
        "row_id",
        *LINE_MONTH_KEY,
        mean_amount.alias("mean_amount"),
        SPEND_BANDS.of(mean_amount).alias("band"),
        when(col("campaign").isNotNull(), "ASISTIDO")
        .otherwise("NO_ASISTIDO")
        .alias("assisted"),
        "campaign",
        or_zero("on_lead_list").alias("on_lead_list"),
        "channel",
        "rfm_segment",
    )
    saved_table = replace_table(result, folder, "assisted_migrations")
    export_csv(
        count_by(saved_table, "assisted", "channel", name="migrations"),
        folder,
        "assisted_migration_counts",
    )
    return saved_table


def migrant_campaign_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Count answered calls by monthly migration cohort and campaign, from the month before migration onwards."""
    warehouse = Warehouse(spark, source)
    cohorts = (
        get_migrations_out(warehouse)
        .select(MSISDN, col("period").alias("cohort"))
        .distinct()
    )
    answered_calls = warehouse.events("campaign_call").filter(
        col("detail").isin("Si", "Yes")
    )
    return (
        lookup(answered_calls, cohorts, MSISDN, "inner")
        .filter(month_key("ts") >= add_periods("cohort", -1))
        .groupBy("cohort", col("topic").alias("campaign"))
        .agg(count("*").alias("calls"), count_distinct(MSISDN).alias("numbers"))
    )


def migration_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of each month's migrations by sales channel and sub-channel."""
    warehouse = Warehouse(spark, source)
    migrations = warehouse.with_dealer(
        get_migrations_in(warehouse, "dealer_key"), "channel", "subchannel"
    )
    channel_counts = count_by(
        migrations, "period", "channel", "subchannel", name="lines"
    )
    return channel_counts.withColumn("pct", percent_within("lines", "period"))


def _get_sales_touchpoints(warehouse: Warehouse) -> DataFrame:
    """Return the last answered migration campaign and a lead list flag for each MSISDN and month.

    A call is attributed to its own month and the next; a lead is attributed only to its own month.
    """
    is_answered_call = (
        (col("kind") == "campaign_call")
        & (col("detail") == "Si")
        & col("topic").contains("migra")
    )
    is_lead = (col("kind") == "lead") & (col("topic") == "MIGRAS")
    month = month_key("ts")
    attribution_periods = when(
        is_answered_call, array(month, add_periods(month, 1))
    ).otherwise(array(month))
    return (
        warehouse.table("line_event")
        .filter(is_answered_call | is_lead)
        .withColumn("period", explode(attribution_periods))
        .groupBy(MSISDN, "period")
        .agg(
            last_by("topic", "ts", "entry_id", where=is_answered_call).alias(
                "campaign"
            ),
            any_flag(is_lead).alias("on_lead_list"),
        )
    )
