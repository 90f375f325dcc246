"""Early churn signals from the customer care and marketing log: competitor contacts, complaints and porting codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit

from linecycle.functions.aggregates import any_flag, total
from linecycle.functions.dates import to_calendar_date
from linecycle.functions.labels import case_when
from linecycle.functions.numbers import flag, safe_divide
from linecycle.functions.spans import DateRange, to_period
from linecycle.operators.joins import lookup, left_join_all
from linecycle.plans import defaults
from linecycle.plans.lines import is_sales_pitch
from linecycle.plans.postpaid.base import get_live_postpaid_lines
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, MSISDN, OWN

RECENT_DAYS = 30
RECURRENCE_DAYS = 90
PORT_CODE_DAYS = 60
PORT_ORDER_MONTHS = 2

# Ticket topics (complaint, request, question) and the subtypes for porting and for a transferred call.
TICKET_TOPICS = ("QUEJA", "PETICIÓN", "CONSULTAS")
PORTING_TICKET = "PORTABILIDAD"
TRANSFERRED_CALL = "LLAMADA TRANSFERIDA A OTRA ÁREA"


def competitor_exposure(
    spark: SparkSession, source: Source, day: date = defaults.POSTPAID_SNAPSHOT_DAY
) -> DataFrame:
    """Summarise inbound and outbound competitor contact for each active postpaid line over the last 30 days."""
    warehouse = Warehouse(spark, source)
    lines = left_join_all(
        get_live_postpaid_lines(warehouse, day, MSISDN),
        LINE_ID,
        rival_calls(warehouse, day),
    )
    return (
        lookup(lines, aggregate_competitor_messages(warehouse, day), MSISDN)
        .drop(MSISDN)
        .fillna(0)
    )


def complaint_recurrence(
    spark: SparkSession, source: Source, day: date = defaults.POSTPAID_SNAPSHOT_DAY
) -> DataFrame:
    """Count each line's tickets over the last 30 days and classify their recurrence over the last 90.

    A line is 'REINCIDENTE' if it raised the same topic repeatedly, 'RECURRENTE' if it raised several topics
    once each, and 'PQRS_UNICO' if it raised a single topic once.
    """
    tickets = Warehouse(spark, source).events(
        "ticket", during=DateRange.before(day, RECURRENCE_DAYS)
    )
    is_recent = DateRange.before(day, RECENT_DAYS).contain("ts")
    topic_counts = [count_if(col("topic") == topic) for topic in TICKET_TOPICS]
    recurrence = case_when(
        [
            (greatest(*topic_counts) > 1, "REINCIDENTE"),
            (sum(topic_counts) > 1, "RECURRENTE"),
            (sum(topic_counts) == 1, "PQRS_UNICO"),
        ]
    )
    return (
        tickets.filter(col(LINE_ID).isNotNull())
        .groupBy(LINE_ID)
        .agg(
            count_if(is_recent & (col("detail") != PORTING_TICKET)).alias("complaints"),
            count_if(is_recent & (col("detail") == TRANSFERRED_CALL)).alias(
                "transfers"
            ),
            recurrence.alias("recurrence"),
        )
    )


def port_code_activity(
    spark: SparkSession, source: Source, day: date = defaults.POSTPAID_SNAPSHOT_DAY
) -> DataFrame:
    """Find MSISDNs sent a porting code in the last 60 days; flag those whose latest port was ordered by that date."""
    warehouse = Warehouse(spark, source)
    port_codes = warehouse.events(
        "port_code", during=DateRange.around(day, -PORT_CODE_DAYS, 0)
    ).filter(col(MSISDN).isNotNull())
    port_orders = warehouse.table("port_event").filter(
        (col("donor") == OWN)
        & DateRange.of_months(to_period(day), PORT_ORDER_MONTHS).contain("created")
    )
    return left_join_all(
        port_codes.groupBy(MSISDN).agg(to_calendar_date(F.max("ts")).alias("code_day")),
        MSISDN,
        port_orders.groupBy(MSISDN).agg(
            to_calendar_date(F.max("created")).alias("order_day")
        ),
    ).withColumns(
        {
            "code_sent": lit(1),
            "port_created": flag(col("order_day") <= col("code_day")),
            "days_to_order": datediff("order_day", "code_day"),
        }
    )


def rival_calls(warehouse: Warehouse, day: date) -> DataFrame:
    """Aggregate recent competitor sales calls per line (minutes to two decimals) and flag calls to competitors."""
    is_sales_call = is_sales_pitch()
    call_count = count_if(is_sales_call)
    return (
        warehouse.events(
            "rival_call", "called_rival", during=DateRange.before(day, RECENT_DAYS)
        )
        .groupBy(LINE_ID)
        .agg(
            call_count.alias("rival_calls"),
            (total(F.round(100.0 * col("seconds") / 60), is_sales_call) / 100).alias(
                "rival_minutes"
            ),
            (
                F.round(
                    safe_divide(100 * total("seconds", is_sales_call), 60 * call_count)
                )
                / 100
            ).alias("rival_mean_minutes"),
            any_flag(col("kind") == "called_rival").alias("called_rival"),
        )
    )


def aggregate_competitor_messages(warehouse: Warehouse, day: date) -> DataFrame:
    """Count recent competitor SMS messages per MSISDN, up to and including ``day``."""
    return (
        warehouse.events("rival_sms", during=DateRange.around(day, -RECENT_DAYS, 0))
        .groupBy(MSISDN)
        .agg(
            count("*").alias("sms_total"),
            count_if(col("topic") == "OFERTA").alias("sms_offers"),
        )
    )
