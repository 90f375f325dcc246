"""Prepaid spend and postpaid payments of migrated lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, count_if, isnull, lit

from linecycle.functions.aggregates import total
from linecycle.functions.dates import day_index, month_index, month_key
from linecycle.functions.labels import Bins
from linecycle.functions.numbers import or_zero
from linecycle.operators.distribution import describe
from linecycle.operators.joins import (
    semi_join_aggregated,
    semi_join,
    lookup,
    stack,
    left_join_all,
)
from linecycle.operators.picks import earliest_per_key, latest_per_key
from linecycle.operators.timeline import (
    SLOT,
    Sum,
    filter_to_anchor_range,
    with_measures,
)
from linecycle.plans.lines import (
    deduplicate_by_line_month,
    get_previous_month_segments,
    with_quality,
)
from linecycle.plans.migration.moves import (
    get_migrations_in,
    get_migrations_out,
    is_migration_in,
    is_migration_out,
)
from linecycle.plans.prepaid.activity import with_last_month_spend
from linecycle.session import run_concurrently
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import materialize, resolve_output_folder
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID, LINE_MONTH_KEY, PREPAID

# Monthly prepaid spend bands, with separate labels for the migration table and the value report.
SPEND_EDGES = [5_000, 10_000, 15_000, 20_000]
MEAN_SPEND_BANDS = Bins(
    SPEND_EDGES, ["1. 0-5K", "2. 5k-10k", "3. 10k-15k", "4. 15k-20k", "5. >20k"]
)
LAST_SPEND_BANDS = Bins(SPEND_EDGES, ["0-5K", "5K-10K", "10K-15K", "15K-20K", ">=20K"])

LAST_MONTH_WINDOW = timedelta(days=30)
LOOKBACK_DAYS = (30, 60, 90)


def migration_table(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Export every migration with the line's pre-migration top-ups and its postpaid plan, dealer and latest bill.

    The output is pipe-delimited. A second export counts the prepaid and postpaid migration rows per month, which
    should be approximately equal.
    """
    unfiltered = Warehouse(spark, source)
    output_folder = resolve_output_folder(spark, out)
    warehouse = unfiltered.narrowed(
        subscriber_month=unfiltered.movements().filter(
            is_migration_out() | is_migration_in()
        )
    )
    detail_cols = ["row_id", *LINE_MONTH_KEY, "rfm_segment", "tenure_days"]
    migrations_out = get_migrations_out(warehouse).select(
        *detail_cols, day_index("end_date").alias(SLOT)
    )
    all_topups = warehouse.table("recharge").withColumn(SLOT, day_index("ts"))
    topups = filter_to_anchor_range(
        all_topups, migrations_out, LINE_ID, 1 - max(LOOKBACK_DAYS), 0
    )
    lookback_sums = {
        f"amount_{days}": Sum("amount", 1 - days, 30 - days) for days in LOOKBACK_DAYS
    }
    prepaid_metrics = with_measures(
        migrations_out, topups, LINE_ID, **lookback_sums
    ).fillna(0, list(lookback_sums))
    prepaid_metrics = with_quality(warehouse, prepaid_metrics, unscored=0).withColumn(
        "mean_amount", bround(sum(map(col, lookback_sums)) / len(lookback_sums))
    )
    postpaid_details = _get_migrant_postpaid_details(warehouse)
    migrations = lookup(prepaid_metrics, postpaid_details, LINE_MONTH_KEY).select(
        *detail_cols,
        "quality",
        *lookback_sums,
        "mean_amount",
        MEAN_SPEND_BANDS.of("mean_amount").alias("band"),
        *postpaid_details.drop(*LINE_MONTH_KEY).columns,
    )
    monthly_counts = (
        warehouse.movements()
        .groupBy("period")
        .agg(
            count_if(is_migration_out()).alias("prepaid_rows"),
            count_if(is_migration_in()).alias("postpaid_rows"),
        )
    )
    exports = {"migrations": migrations, "migration_counts": monthly_counts}
    exported, _ = run_concurrently(
        spark,
        lambda name: export_csv(exports[name], output_folder, name, sep="|"),
        exports,
    )
    return exported


def migration_value_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Compare migrated lines' top-ups in their last prepaid month with their postpaid fee and first payment.

    Migrations are deduplicated by line and month, which bounds the join fan-out of each top-up or bill.
    """
    warehouse = Warehouse(spark, source)
    migrations = materialize(
        semi_join(
            get_migrations_in(warehouse, "start_date", "revenue"),
            get_migrations_out(warehouse),
            LINE_MONTH_KEY,
        )
    )
    start_date = col("start_date")
    prepaid_spend = (
        lookup(warehouse.of_service("recharge", PREPAID), migrations, LINE_ID, "inner")
        .filter(col("ts").between(start_date - lit(LAST_MONTH_WINDOW), start_date))
        .groupBy(*LINE_MONTH_KEY)
        .agg(total("amount").alias("spend"), F.max("revenue").alias("revenue"))
    )
    initial_bills = lookup(
        warehouse.table("bill").filter(col("bill_no") == 1),
        migrations,
        LINE_ID,
        "inner",
    )
    first_bills = earliest_per_key(
        initial_bills.filter(col("bill_ts") >= start_date),
        LINE_MONTH_KEY,
        ["bill_ts", "bill_id"],
        "paid",
        "balance",
    )
    line_count = count("*")
    payer_count = count_if(col("balance") == 0)
    return (
        left_join_all(prepaid_spend, LINE_MONTH_KEY, first_bills)
        .groupBy("period", LAST_SPEND_BANDS.of("spend").alias("band"))
        .agg(
            line_count.alias("lines"),
            total("spend").alias("prepaid_total"),
            avg("spend").alias("prepaid_mean"),
            total("revenue").alias("revenue_total"),
            (0 - total("paid")).alias("first_paid"),
            (total("spend") + total("paid")).alias("difference"),
            payer_count.alias("payers"),
            (F.round(100 * payer_count / line_count) / 100).alias("payer_share"),
        )
    )


def migration_payback(
    spark: SparkSession, source: Source, months_before: int = 2, months_after: int = 4
) -> DataFrame:
    """Compare pre-migration top-ups with post-migration settled bills, by cohort and segment.

    Both windows include the migration month.
    """
    warehouse = Warehouse(spark, source)
    migrations = materialize(
        deduplicate_by_line_month(get_migrations_out(warehouse), "tenure_days")
    )
    topups = warehouse.of_service("recharge", PREPAID).select(LINE_ID, "ts", "amount")
    settled = warehouse.table("bill").filter(col("balance") == 0)
    payments = stack(
        topups,
        settled.select(
            LINE_ID, col("pay_ts").alias("ts"), "paid", lit(1).alias("settled")
        ),
    )
    payment_totals = with_measures(
        migrations.withColumn(SLOT, month_index("period")),
        semi_join(payments, migrations, LINE_ID).withColumn(
            SLOT, month_index(month_key("ts"))
        ),
        LINE_ID,
        spend=Sum("amount", -months_before, 0),
        settled=Sum("settled", 0, months_after),
        paid=Sum("paid", 0, months_after),
    )
    return (
        left_join_all(
            payment_totals,
            LINE_MONTH_KEY,
            get_previous_month_segments(warehouse, migrations),
        )
        .groupBy(col("period").alias("cohort"), "rfm_segment")
        .agg(
            count("*").alias("lines"),
            F.round(avg("tenure_days")).alias("mean_tenure_days"),
            total("spend").alias("prepaid_amount"),
            count_if(or_zero("spend") == 0).alias("without_spend"),
            total("settled").alias("settled_bills"),
            (0 - total("paid")).alias("postpaid_paid"),
        )
    )


def migrant_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly and cumulative settled bill payments per migration cohort, from the migration month onward."""
    warehouse = Warehouse(spark, source)
    cohort_lines = (
        get_migrations_out(warehouse)
        .select(LINE_ID, col("period").alias("cohort"))
        .distinct()
    )
    monthly_payments = (
        warehouse.table("bill")
        .filter(col("balance") == 0)
        .groupBy(LINE_ID, month_key("pay_ts").alias("period"))
        .agg(count("*").alias("settled_bills"), (0 - total("paid")).alias("paid"))
    )
    return (
        monthly_payments.join(cohort_lines, LINE_ID)
        .filter(col("period") >= col("cohort"))
        .groupBy(
            "cohort",
            (month_index("period") - month_index("cohort")).alias("month_offset"),
        )
        .agg(
            count("*").alias("payers"),
            F.sum("settled_bills").alias("settled_bills"),
            F.sum("paid").alias("paid"),
        )
        .withColumn(
            "paid_to_date",
            F.sum("paid").over(Window.partitionBy("cohort").orderBy("month_offset")),
        )
    )


def migrant_spend_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics per migration cohort for prepaid tenure and final-month top-ups and packages."""
    warehouse = Warehouse(spark, source)
    measures = ["tenure_days", "recharges", "amount", "packages", "package_amount"]
    migrations = materialize(
        get_migrations_out(warehouse).select(*LINE_MONTH_KEY, "end_date", "tenure_days")
    )
    unpivoted = with_last_month_spend(warehouse, migrations).unpivot(
        "period", measures, "measure", "value"
    )
    return describe(unpivoted, ["period", "measure"], "value")


def _get_migrant_postpaid_details(warehouse: Warehouse) -> DataFrame:
    """Return each migration-in's plan and dealer and the line's last paid bill; unpaid bills take precedence."""
    bill_order = [isnull("pay_ts"), "pay_ts", "bill_id"]
    bills = latest_per_key(
        warehouse.table("bill"),
        LINE_ID,
        bill_order,
        col("state").alias("bill_state"),
        "pay_ts",
    )
    migrant_bills = semi_join_aggregated(
        bills, warehouse.movements().filter(is_migration_in()), LINE_ID
    )
    migrations_in = get_migrations_in(warehouse, "plan_key", "dealer_key").join(
        migrant_bills, LINE_ID, "left"
    )
    return warehouse.with_dealer(
        warehouse.with_plan(migrations_in), "channel", "dealer_name"
    ).select(
        *LINE_MONTH_KEY,
        "plan_name",
        "plan_price",
        "channel",
        "dealer_name",
        "bill_state",
        "pay_ts",
    )
