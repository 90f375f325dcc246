"""Audiences of active prepaid lines, selected by their package purchases in the last 90 days."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from linecycle.functions.dates import moment
from linecycle.functions.spans import DateRange, to_period
from linecycle.operators.picks import mode_per_key
from linecycle.plans import defaults
from linecycle.plans.lines import is_active, deduplicate_by_line
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, MSISDN, PREPAID

LOOKBACK = timedelta(days=90)

# Lag used to select the subscriber base month, because the current month is not fully loaded yet.
BASE_LAG = timedelta(days=30)

DIGITAL_CHANNELS = ("APP", "eCommerce", "PORTAL")


def mixed_package_audience(
    spark: SparkSession,
    source: Source,
    at: datetime = defaults.RUN_TIME,
    longer_than_days: int = 3,
) -> DataFrame:
    """Return lines that bought a mixed package valid for more than ``longer_than_days``."""
    warehouse = Warehouse(spark, source)
    has_long_validity = col("expires") > col("ts") + lit(
        timedelta(days=longer_than_days)
    )
    buyers = _get_recent_sales(warehouse, at).filter(
        upper("package").contains("MIXTO") & has_long_validity
    )
    return _get_active_prepaid_lines(warehouse, at).join(
        buyers.select(LINE_ID).distinct(), LINE_ID, "left_semi"
    )


def favourite_package_audience(
    spark: SparkSession,
    source: Source,
    at: datetime = defaults.RUN_TIME,
    package: str = "Mixto 3 dias 600MB",
    price: float = 3500,
) -> DataFrame:
    """Return lines whose most frequent package or price matches and whose most frequent channel is not digital."""
    warehouse = Warehouse(spark, source)
    mode_columns = ["package", "price", "channel"]
    buyers = (
        mode_per_key(_get_recent_sales(warehouse, at), LINE_ID, *mode_columns)
        .filter((col("package") == package) | (col("price") == price))
        .filter(~col("channel").isin(*DIGITAL_CHANNELS))
        .withColumnsRenamed({name: f"favourite_{name}" for name in mode_columns})
    )
    return _get_active_prepaid_lines(warehouse, at).join(buyers, LINE_ID)


def _get_active_prepaid_lines(warehouse: Warehouse, at: datetime) -> DataFrame:
    return deduplicate_by_line(
        warehouse.movements(PREPAID, to_period(at - BASE_LAG)).filter(is_active()),
        MSISDN,
    )


def _get_recent_sales(warehouse: Warehouse, at: datetime) -> DataFrame:
    sales = warehouse.of_service(
        "package_sale", PREPAID, DateRange((at - LOOKBACK).date(), at.date())
    )
    return sales.filter(col("ts").between(moment(at - LOOKBACK), moment(at)))
