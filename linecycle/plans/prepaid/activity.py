"""Activity and spending metrics for prepaid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, greatest, lit, when

from linecycle.functions.aggregates import total, total_megabytes
from linecycle.functions.dates import (
    moment,
    month_index,
    month_key,
    rounded_days_between,
)
from linecycle.functions.labels import case_when
from linecycle.functions.numbers import flag
from linecycle.functions.spans import DateRange, last_day
from linecycle.operators.distribution import box_plot
from linecycle.operators.joins import stack, left_join_all
from linecycle.operators.shares import count_by
from linecycle.operators.timeline import with_trailing_totals
from linecycle.plans import defaults
from linecycle.plans.lines import (
    is_present,
    deduplicate_by_line,
    deduplicate_by_line_month,
    rfm_class,
    with_quality,
)
from linecycle.sources.folders import materialize
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import INACTIVITY, DISCONNECTION, LINE_ID, OUTGOING, PREPAID

# Monthly megabytes or minutes up to the threshold count as no usage; a gift balance above the limit suggests fraud.
NEGLIGIBLE_USAGE_THRESHOLD = 1
GIFT_BALANCE_LIMIT = 20

NO_CHURN_TYPE = "<--->"


def last_traffic_day(
    spark: SparkSession,
    source: Source,
    period: int = defaults.CURRENT_PERIOD,
    months: int = 3,
) -> DataFrame:
    """Return the latest data or voice usage day in the last ``months`` for each prepaid line present in ``period``."""
    warehouse = Warehouse(spark, source)
    is_recent = DateRange.of_months(period, months).contain_key("ymd")
    present_lines = warehouse.movements(PREPAID, period).filter(is_present())
    return left_join_all(
        deduplicate_by_line(
            present_lines, month_key("start_date").alias("start_period")
        ),
        LINE_ID,
        warehouse.table("data_day")
        .filter(is_recent)
        .groupBy(LINE_ID)
        .agg(F.max("ymd").alias("last_data")),
        warehouse.table("voice_day")
        .filter(is_recent)
        .groupBy(LINE_ID)
        .agg(F.max("ymd").alias("last_voice")),
    ).withColumn("last_traffic", greatest("last_data", "last_voice"))


def fake_user_types(
    spark: SparkSession, source: Source, period: int = defaults.CLOSED_PERIOD
) -> DataFrame:
    """Classify prepaid lines as fake, unused, fraudulent or normal by identity check, traffic and gift balance."""
    warehouse = Warehouse(spark, source)
    in_month = DateRange.of_months(period).contain_key("ymd")
    calls = warehouse.table("voice_day").filter(
        in_month & (col("direction") == OUTGOING)
    )
    lines = left_join_all(
        deduplicate_by_line(
            warehouse.movements(PREPAID, period), "id_kind", "free_wallet"
        ),
        LINE_ID,
        warehouse.table("data_day")
        .filter(in_month)
        .groupBy(LINE_ID)
        .agg(total_megabytes("bytes_total").alias("mb")),
        calls.groupBy(LINE_ID).agg(total("duration").alias("minutes_out")),
    ).fillna(0)
    no_data = col("mb") <= NEGLIGIBLE_USAGE_THRESHOLD
    no_calls = col("minutes_out") <= NEGLIGIBLE_USAGE_THRESHOLD
    user_type = case_when(
        [
            ((col("id_kind") == "CEDULAS_FAKE") & (no_data | no_calls), "USUARIO FAKE"),
            (
                (col("id_kind") == "CEDULAS_NORMAL") & no_data & no_calls,
                "USUARIO FAKE TRAFICO",
            ),
            (
                ~no_data & ~no_calls & (col("free_wallet") > GIFT_BALANCE_LIMIT),
                "USUARIO FAKE FRAUDE",
            ),
        ],
        "USUARIO NORMAL",
    )
    return lines.select(LINE_ID, "mb", "minutes_out", user_type.alias("user_type"))


def spend_before_leaving(
    spark: SparkSession, source: Source, period: int = defaults.CLOSED_PERIOD
) -> DataFrame:
    """Return a month's prepaid movements with churn flag, tenure and spend in the 30 days up to ``end_date``."""
    warehouse = Warehouse(spark, source)
    is_churned = col("movement") == DISCONNECTION
    tenure = rounded_days_between(
        "start_date", coalesce("end_date", moment(last_day(period)))
    )
    movements = warehouse.movements(PREPAID, period).select(
        "row_id",
        LINE_ID,
        flag(is_churned).alias("churn"),
        when(is_churned, col("movement_type"))
        .otherwise(NO_CHURN_TYPE)
        .alias("churn_type"),
        tenure.alias("tenure_days"),
        "end_date",
    )
    # Most rows have a null end_date and can skip the joins.
    has_end_date = col("end_date").isNotNull()
    ended_with_spend = with_last_month_spend(
        warehouse, materialize(movements.filter(has_end_date))
    )
    spend_columns = ended_with_spend.drop(*movements.columns).columns
    return (
        stack(movements.filter(~has_end_date), ended_with_spend)
        .drop("end_date")
        .fillna(0, spend_columns)
    )


def segment_recharge_boxplot(
    spark: SparkSession, source: Source, period: int = defaults.CURRENT_PERIOD
) -> DataFrame:
    """Compute box plot quartiles and whiskers of the mean monthly top-up per line, by RFM class."""
    warehouse = Warehouse(spark, source)
    tenure_months = month_index(lit(period)) - month_index(month_key("start_date"))
    lines = deduplicate_by_line(
        warehouse.movements(PREPAID, period),
        rfm_class().alias("rfm_class"),
        tenure_months.alias("months"),
    )
    topups = warehouse.of_service("recharge", PREPAID, DateRange(last=last_day(period)))
    spending = lines.join(
        topups.groupBy(LINE_ID).agg(F.sum("amount").alias("amount")), LINE_ID
    ).dropna()
    monthly_mean = when(col("months") < 1, col("amount")).otherwise(
        F.round(col("amount") / col("months"))
    )
    return box_plot(spending, "rfm_class", monthly_mean).withColumnRenamed("n", "lines")


def inactivity_churn_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines disconnected for inactivity by month, dealer region, day of the month and quality score."""
    warehouse = Warehouse(spark, source)
    disconnections = deduplicate_by_line_month(
        warehouse.movements(PREPAID, of_type=INACTIVITY),
        "dealer_key",
        dayofmonth("end_date").alias("day_of_month"),
    )
    enriched = warehouse.with_dealer(
        with_quality(warehouse, disconnections, unscored=0), "region"
    )
    return count_by(
        enriched, "period", "region", "day_of_month", "quality", name="lines"
    )


def with_last_month_spend(
    warehouse: Warehouse, df: DataFrame, days: int = 30
) -> DataFrame:
    """Add top-up and package counts and totals, across all services, for the ``days`` up to ``end_date``."""
    return with_trailing_totals(
        df,
        stack(warehouse.table("recharge"), warehouse.table("package_sale")),
        LINE_ID,
        "end_date",
        days,
        recharges=flag(col("event_id").isNotNull()),
        amount="amount",
        packages=flag(col("sale_id").isNotNull()),
        package_amount="price",
    )
