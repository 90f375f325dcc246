"""Account features for postpaid lines: bills, payments, benefits and credit risk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit

from linecycle.functions.aggregates import any_flag, last_by
from linecycle.functions.labels import label_by_substring, recode
from linecycle.functions.numbers import flag
from linecycle.functions.spans import DateRange
from linecycle.operators.joins import left_join_all
from linecycle.operators.picks import latest_per_key
from linecycle.plans import defaults
from linecycle.plans.lines import deduplicate_by_line, explode_line_ids
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, POSTPAID

BILL_ORDER = ("bill_ts", "bill_id")
HIGH_RISK_PERCENT = 85

# Lookback window for device purchases: the reporting month and the previous six.
DEVICE_MONTHS = 7

# Maps credit bureau classes to short labels; all high-risk classes share one label.
CREDIT_CLASSES = {
    "01 Riesgo Bajo": "BAJO",
    "02 Riesgo Medio": "MEDIO",
    "03 Riesgo Medio-Alto": "MEDIO-ALTO",
    "Sin Buro": "SIN RIESGO",
}
HIGH_CREDIT_RISK = {"Riesgo Alto": "ALTO"}


def billing_summary(
    spark: SparkSession, source: Source, day: date = defaults.POSTPAID_SNAPSHOT_DAY
) -> DataFrame:
    """Summarise each line's charges and payment behaviour for bills up to and including ``day``."""
    bills = Warehouse(spark, source).table("bill", DateRange(last=day))
    return bills.groupBy(LINE_ID).agg(
        last_by("debt", *BILL_ORDER).alias("last_bill"),
        avg("debt").alias("mean_bill"),
        F.sum("debt").alias("billed"),
        (0 - F.sum("paid")).alias("paid"),
        count_if(col("debt") > 0).alias("bills"),
        count_if(col("paid") < 0).alias("payments"),
        count_if(col("days_late") <= 0).alias("on_time"),
        count_if(col("days_late") > 0).alias("late"),
    )


def postpaid_risk_flags(
    spark: SparkSession, source: Source, period: int = defaults.CLOSED_PERIOD
) -> DataFrame:
    """Flag lines for early-churn risk, a recent device, a two-line offer and a discount; add their credit class.

    A line is discounted if its monthly fee exceeds its last bill of the month, excluding long-distance charges.
    """
    warehouse = Warehouse(spark, source)
    high_risk_scores = warehouse.scores("gross_churn").filter(
        (col("period") == period) & (col("probability") > HIGH_RISK_PERCENT)
    )
    bills = warehouse.table("bill", DateRange.of_months(period))
    lines = left_join_all(
        deduplicate_by_line(warehouse.movements(POSTPAID, period), "revenue"),
        LINE_ID,
        high_risk_scores.select(LINE_ID).distinct().withColumn("high_risk", lit(1)),
        latest_per_key(
            bills,
            LINE_ID,
            BILL_ORDER,
            (col("debt") - col("long_distance")).alias("charged"),
        ),
        _aggregate_line_events(warehouse, period),
    )
    discounted = flag(col("revenue") > col("charged")).alias("discounted")
    return lines.select(
        LINE_ID, "high_risk", "bought_device", "second_line", discounted, "credit_risk"
    ).fillna(0)


def _aggregate_line_events(warehouse: Warehouse, period: int) -> DataFrame:
    """Compute ``bought_device``, ``second_line`` and ``credit_risk`` per line in a single scan of the event log."""
    is_recent_device = (col("kind") == "device") & DateRange.of_months(
        period, DEVICE_MONTHS
    ).contain("ts")
    is_second_line_offer = col("kind") == "second_line"
    is_credit_check = col("kind") == "bureau"
    credit_risk = recode(
        "topic", CREDIT_CLASSES, label_by_substring("topic", HIGH_CREDIT_RISK, "NA")
    )
    return (
        warehouse.table("line_event")
        .filter(is_recent_device | is_second_line_offer | is_credit_check)
        .withColumn(LINE_ID, explode_line_ids())
        .groupBy(LINE_ID)
        .agg(
            any_flag(is_recent_device).alias("bought_device"),
            any_flag(is_second_line_offer).alias("second_line"),
            last_by(credit_risk, "ts", "entry_id", where=is_credit_check).alias(
                "credit_risk"
            ),
        )
    )
