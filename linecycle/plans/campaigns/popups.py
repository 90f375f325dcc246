"""Audiences for in-app pop-ups, split into delivery batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    format_string,
    least,
    lit,
)

from linecycle.operators.joins import semi_join, anti_join
from linecycle.operators.ranking import with_batch_number
from linecycle.plans import defaults
from linecycle.plans.lines import has_known_client, explode_line_ids
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import (
    CLIENT_KEY,
    DISCONNECTION,
    LINE_ID,
    MISSING_CLIENT,
    MSISDN,
    PREPAID,
    RETAINED,
)

BATCH_SIZE = 90_000

# Campaign IDs in the app.
PROTECTION_CAMPAIGN = 15
MIGRATION_CAMPAIGN = 16
UPSELL_CAMPAIGN = 17

MIGRATION_GROUPS = 4

# Price protection applies to this range of plan codes, for clients at or below the line count threshold.
PROTECTED_PLAN_CODES = (7001, 7018)
SMALL_CLIENT_LINE_THRESHOLD = 4


def popup_migration_audience(
    spark: SparkSession,
    source: Source,
    period: int = defaults.LIST_PERIOD,
    batch_size: int = BATCH_SIZE,
    out: str | None = None,
) -> DataFrame:
    """Export prepaid migration leads in groups G1 to G4, with any overflow assigned to G4."""
    warehouse = Warehouse(spark, source)
    retained_lines = warehouse.movements(PREPAID, period).filter(
        (col("movement") == RETAINED) & has_known_client()
    )
    audience = _build_batched_audience(
        _get_lead_recipients(warehouse, retained_lines, "MIGRAS"),
        MIGRATION_CAMPAIGN,
        batch_size,
    )
    grouped = audience.withColumn(
        "batch", format_string("G%d", least("batch", lit(MIGRATION_GROUPS)))
    )
    return export_csv(
        grouped, resolve_output_folder(spark, out), f"popup_migration_{period}"
    )


def popup_protected_audience(
    spark: SparkSession,
    source: Source,
    period: int = defaults.POPUP_PERIOD,
    batch_size: int = BATCH_SIZE,
    out: str | None = None,
) -> DataFrame:
    """Export the price protection audience: small clients' lines on eligible plans that have no benefit yet."""
    warehouse = Warehouse(spark, source)
    client_lines = (
        _get_mobile_movements(warehouse, period)
        .groupBy(CLIENT_KEY, LINE_ID, MSISDN)
        .agg(bool_or(col("plan_code").between(*PROTECTED_PLAN_CODES)).alias("listed"))
    )
    line_counts = client_lines.groupBy(CLIENT_KEY).agg(
        count_distinct(LINE_ID).alias("lines")
    )
    lines_with_benefit = warehouse.events("protected", "second_line").select(
        explode_line_ids().alias(LINE_ID)
    )
    eligible_lines = client_lines.filter(col("listed") & col(MSISDN).isNotNull())
    small_client_lines = semi_join(
        eligible_lines,
        line_counts.filter(col("lines") <= SMALL_CLIENT_LINE_THRESHOLD),
        CLIENT_KEY,
    )
    audience = _build_batched_audience(
        _select_distinct_recipients(
            anti_join(small_client_lines, lines_with_benefit, LINE_ID)
        ),
        PROTECTION_CAMPAIGN,
        batch_size,
    )
    return export_csv(
        audience, resolve_output_folder(spark, out), f"popup_protected_{period}"
    )


def popup_upsell_audience(
    spark: SparkSession,
    source: Source,
    period: int = defaults.POPUP_PERIOD,
    batch_size: int = BATCH_SIZE,
    out: str | None = None,
) -> DataFrame:
    """Export the mobile lines on the upsell lead list."""
    warehouse = Warehouse(spark, source)
    prospects = _get_lead_recipients(
        warehouse, _get_mobile_movements(warehouse, period), "UPSELLING"
    )
    audience = _build_batched_audience(prospects, UPSELL_CAMPAIGN, batch_size)
    return export_csv(
        audience, resolve_output_folder(spark, out), f"popup_upsell_{period}"
    )


def _get_mobile_movements(warehouse: Warehouse, period: int) -> DataFrame:
    return warehouse.with_plan(warehouse.movements(period=period)).filter(
        (col("movement") != DISCONNECTION)
        & (col(CLIENT_KEY) != MISSING_CLIENT)
        & (col("commercial_type") == "Mobile")
    )


def _select_distinct_recipients(df: DataFrame) -> DataFrame:
    return df.select(MSISDN, CLIENT_KEY).distinct()


def _get_lead_recipients(warehouse: Warehouse, df: DataFrame, topic: str) -> DataFrame:
    return semi_join(
        _select_distinct_recipients(df),
        warehouse.events("lead").filter(col("topic") == topic),
        MSISDN,
    )


def _build_batched_audience(
    recipients: DataFrame, campaign_id: int, batch_size: int
) -> DataFrame:
    """Add the campaign ID and batch recipients in MSISDN and client key order, so reruns are deterministic."""
    return with_batch_number(recipients, [MSISDN, CLIENT_KEY], batch_size).select(
        lit(campaign_id).alias("campaign"), "*"
    )
