"""Report on prepaid balance lost to expiry. A line that never spends its initial balance suggests a suspicious sale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from linecycle.functions.aggregates import total
from linecycle.functions.labels import Bins, case_when
from linecycle.operators.joins import lookup
from linecycle.operators.picks import latest_per_key
from linecycle.plans.balances.loading import repair_subscriber_ids
from linecycle.plans.lines import ROW_ORDER, get_prepaid_activations, with_quality
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.tables import replace_table
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID

# Bins for the percentage of a balance left unspent at expiry, and for the balance amount.
REMAINING_BINS = Bins(
    [1, 20, 50, 95, 100], [None, "1%-20%", "20%-50%", "50%-95%", "95%-100%", None]
)
BALANCE_BINS = Bins(
    [1_000, 5_000, 10_000],
    ["0-1000", "1000-5000", "5000-10000", "Mayor 10000"],
    upper_included=True,
)


def balance_expiry_report(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Count and sum expiries by month, selling dealer, quality score, balance bin and unspent percentage bin.

    The row-level detail is written to ``expired_balances_enriched``.
    """
    warehouse = Warehouse(spark, source)
    line_dealers = latest_per_key(
        get_prepaid_activations(warehouse), LINE_ID, ROW_ORDER, "dealer_key"
    )
    expiries = with_quality(
        warehouse, repair_subscriber_ids(warehouse.table("balance_expiry")), unscored=0
    )
    balance = 0 - col("pre_balance")
    enriched = warehouse.with_dealer(
        lookup(expiries, line_dealers, LINE_ID), "dealer_name"
    ).withColumns(
        {
            "category": BALANCE_BINS.of(F.abs(balance)),
            "remaining": _bin_remaining_percent(balance, col("charge")),
            "consumed": balance - col("charge"),
        }
    )
    return (
        replace_table(
            enriched, resolve_output_folder(spark, out), "expired_balances_enriched"
        )
        .groupBy("period", "dealer_name", "quality", "category", "remaining")
        .agg(
            count("*").alias("expiries"),
            total("charge").alias("expired"),
            total("consumed").alias("consumed"),
        )
    )


def _bin_remaining_percent(balance: Column, expired_amount: Column) -> Column:
    return case_when(
        [
            (expired_amount == balance, "100%"),
            (expired_amount == 0, "0%"),
            (balance > 0, REMAINING_BINS.of(100 * expired_amount / balance)),
        ]
    )
