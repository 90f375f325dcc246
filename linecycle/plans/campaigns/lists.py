"""Line-level exports for commercial teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from linecycle.functions.identifiers import extract_national_number
from linecycle.functions.spans import DateRange, first_day, shift_period
from linecycle.operators.joins import (
    semi_join,
    anti_join,
    lookup,
    stack,
    left_join_all,
    join_group_aggregates,
)
from linecycle.operators.picks import earliest_per_key, latest_per_key
from linecycle.operators.shares import count_by
from linecycle.plans import defaults
from linecycle.plans.lines import ROW_ORDER
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import materialize, resolve_output_folder
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import CLIENT_KEY, ACTIVATION, LINE_ID, MSISDN, POSTPAID

ONLINE_CHANNELS = ("E-Dealers", "Ventas Online")


def retention_campaign_followup(
    spark: SparkSession,
    source: Source,
    period: int = defaults.LIST_PERIOD,
    out: str | None = None,
) -> DataFrame:
    """Export the lines on a month's retention list with their latest postpaid state and first discount.

    Lines are deduplicated by MSISDN, keeping the smallest line ID. The export has upper-case headers.
    """
    warehouse = Warehouse(spark, source)
    retention_lines = warehouse.events(
        "retention", during=DateRange.of_months(period)
    ).select(LINE_ID)
    status_columns = ["period", MSISDN, "state", "movement_type", "port_destination"]
    movements = warehouse.movements(POSTPAID).filter(col("period") >= period)
    lines = left_join_all(
        retention_lines.dropna().distinct(),
        LINE_ID,
        latest_per_key(movements, LINE_ID, ROW_ORDER, *status_columns),
    )
    # Fall back to the line ID so that lines with a null MSISDN are not treated as duplicates of each other.
    dedup_key = struct(MSISDN, when(col(MSISDN).isNull(), col(LINE_ID)))
    lines = earliest_per_key(
        lines.withColumn("holder", dedup_key),
        "holder",
        [LINE_ID],
        LINE_ID,
        *status_columns,
    )

    offers = warehouse.events("discount", during=DateRange(first_day(period)))
    discounts = earliest_per_key(
        offers, MSISDN, ["ts", "entry_id"], col("topic").alias("discount")
    )
    enriched = materialize(
        lookup(lines, discounts, MSISDN).select(LINE_ID, *status_columns, "discount")
    )
    result = join_group_aggregates(
        enriched, count_by(enriched, "state", name="lines_in_state"), "state"
    )
    export_df = result.toDF(*[name.upper() for name in result.columns])
    return export_csv(
        export_df, resolve_output_folder(spark, out), f"retention_followup_{period}"
    ).toDF(*result.columns)


def app_login_lines(
    spark: SparkSession,
    source: Source,
    period: int = defaults.LIST_PERIOD,
    out: str | None = None,
) -> DataFrame:
    """Export a month's subscriber records whose MSISDN logged in to the app in the following month."""
    warehouse = Warehouse(spark, source)
    logins = warehouse.events(
        "app_login", during=DateRange.of_months(shift_period(period, 1))
    )
    login_msisdns = logins.select(extract_national_number("detail").alias(MSISDN))
    users = semi_join(warehouse.movements(period=period), login_msisdns, MSISDN)
    export_df = users.select(
        "row_id", LINE_ID, MSISDN, CLIENT_KEY, "service", "movement"
    )
    return export_csv(
        export_df, resolve_output_folder(spark, out), f"app_login_lines_{period}"
    )


def online_device_sales(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Export online-channel activations joined to each line's device purchases, split by month."""
    warehouse = Warehouse(spark, source)
    activations = warehouse.with_dealer(
        warehouse.movements().filter(col("movement") == ACTIVATION), "channel"
    )
    devices = warehouse.events("device").select(
        LINE_ID, "entry_id", col("topic").alias("product")
    )
    online_activations = activations.filter(col("channel").isin(*ONLINE_CHANNELS))
    online_activations = materialize(
        online_activations.select("row_id", LINE_ID, MSISDN, "period", "service")
    )
    # A left join would send all devices for a skewed line ID to one task; an inner join can be split on both sides.
    sales = stack(
        online_activations.join(devices, LINE_ID),
        anti_join(online_activations, devices, LINE_ID),
    )
    export_df = sales.select(
        "row_id", "entry_id", LINE_ID, MSISDN, "period", "service", "product"
    )
    return export_csv(
        export_df,
        resolve_output_folder(spark, out),
        "online_device_sales",
        split_by="period",
    )
