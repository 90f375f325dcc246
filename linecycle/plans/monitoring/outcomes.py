"""Join each top-up prediction to the line's observed top-ups and package purchases.

The outcome window is the prediction day and the next five days. An event counts in every window that contains it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from linecycle.functions.aggregates import total
from linecycle.functions.dates import date_from_key, day_index
from linecycle.functions.labels import confusion_matrix_cell
from linecycle.functions.numbers import or_zero, safe_divide
from linecycle.functions.spans import DateRange
from linecycle.operators.joins import semi_join, lookup, stack
from linecycle.operators.ranking import with_row_number
from linecycle.operators.timeline import SLOT, Next, Sum, with_measures
from linecycle.plans.lines import SCORE_ORDER
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.tables import replace_table
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import LINE_ID

WINDOW_DAYS = 5


def topup_outcome_table(
    spark: SparkSession, source: Source, out: str | None = None
) -> DataFrame:
    """Write every prediction with the top-ups and packages in its window, and the line's next top-up.

    ``nth`` is the prediction's sequence number within its line, and ``cell`` is its confusion matrix cell.
    """
    warehouse = Warehouse(spark, source)
    scores = predictions(warehouse)
    dates = get_outcome_date_range(scores)
    purchases = stack(
        _get_topup_timeline(warehouse, dates),
        get_timeline_events(warehouse, "package_sale", dates),
    )
    numbered = with_row_number(
        scores.select(LINE_ID, SLOT, "prediction", *SCORE_ORDER),
        LINE_ID,
        SCORE_ORDER,
        "nth",
    )
    window_sums = {
        **_topup_window_sums(),
        "packages": Sum(when(col("sale_id").isNotNull(), 1), 0, WINDOW_DAYS),
        "package_amount": Sum("price", 0, WINDOW_DAYS),
    }
    enriched = with_measures(
        numbered, purchases, LINE_ID, prune=True, **window_sums, next=_next_topup()
    )
    outcomes = enriched.fillna(0, list(window_sums)).select(
        "score_id",
        LINE_ID,
        "pred_ymd",
        col("nth").cast("int"),
        _confusion_matrix_cell().alias("cell"),
        "recharges",
        "amount",
        or_zero(safe_divide("amount", "recharges")).alias("mean_amount"),
        "packages",
        "package_amount",
        *_next_topup_columns(),
    )
    return replace_table(outcomes, resolve_output_folder(spark, out), "topup_outcomes")


def topup_package_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the purchase count and amount for each package bought in each prediction's window."""
    warehouse = Warehouse(spark, source)
    scores = predictions(warehouse)
    joined = lookup(
        scores,
        aggregate_window_packages(warehouse, scores, get_outcome_date_range(scores)),
        [LINE_ID, SLOT],
        "inner",
    )
    return joined.select(
        "score_id",
        LINE_ID,
        "pred_ymd",
        "prediction",
        "package",
        "purchases",
        "package_amount",
    )


def prediction_window_topups(
    spark: SparkSession, source: Source, version: str | None = None
) -> DataFrame:
    """List the top-ups in each prediction's window, optionally filtered by model version."""
    warehouse = Warehouse(spark, source)
    scores = predictions(warehouse, version).select(
        "score_id", LINE_ID, "pred_ymd", "version", "prediction"
    )
    return pairs_in_windows(
        scores, warehouse.table("recharge", get_outcome_date_range(scores))
    )


def topup_window_recharges(spark: SparkSession, source: Source) -> DataFrame:
    """Join predictions from all model versions to the top-ups in their windows, for reviewing a line's history.

    ``nth`` is the sequence number within a line. Predictions without a top-up are numbered but produce no rows.
    """
    warehouse = Warehouse(spark, source)
    scores = predictions(warehouse).select(
        "score_id", LINE_ID, "version", "pred_ymd", "prediction", "probability"
    )
    numbered = with_row_number(scores, LINE_ID, SCORE_ORDER, "nth").withColumn(
        "nth", col("nth").cast("int")
    )
    joined = pairs_in_windows(
        numbered, warehouse.table("recharge", get_outcome_date_range(scores)), "service"
    )
    score_cols = [LINE_ID, "version", "pred_ymd", "nth", "prediction", "probability"]
    return joined.select("score_id", "event_id", *score_cols, "ts", "amount", "service")


def pairs_in_windows(
    scores: DataFrame, topups: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each score to the top-ups in its window, adding ``event_id``, ``ts``, ``amount`` and ``extra_cols``.

    The join key is line and day, so a top-up joins only to matching predictions. The hint forces a sort-merge join,
    which can spill to disk. Without it, Spark estimates the exploded windows (one row per day) at the size of the
    compressed scores and broadcasts a hash table many times larger.
    """
    window_start = day_index(date_from_key("pred_ymd"))
    topup_cols = ["event_id", "ts", "amount", *extra_cols]
    windows = scores.withColumn(
        SLOT, explode(sequence(window_start, window_start + WINDOW_DAYS))
    )
    topup_events = topups.select(LINE_ID, day_index("ts").alias(SLOT), *topup_cols)
    return lookup(topup_events, windows.hint("merge"), [LINE_ID, SLOT], "inner").select(
        *scores.columns, *topup_cols
    )


def predictions(warehouse: Warehouse, version: str | None = None) -> DataFrame:
    """Return published top-up scores with their day index in ``SLOT``, optionally filtered by model version."""
    scores = warehouse.scores("topup")
    scores = scores if version is None else scores.filter(col("version") == version)
    return scores.withColumnRenamed("amount", "previous_amount").withColumn(
        SLOT, day_index(date_from_key("pred_ymd"))
    )


def with_outcome(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Add ``recharges`` and ``amount`` for each prediction's window, and its confusion matrix ``cell``."""
    topups = get_timeline_events(warehouse, "recharge", get_outcome_date_range(scores))
    sums = _topup_window_sums()
    return (
        with_measures(scores, topups, LINE_ID, prune=True, **sums)
        .fillna(0, list(sums))
        .withColumn("cell", _confusion_matrix_cell())
    )


def with_next_topup(warehouse: Warehouse, scores: DataFrame) -> DataFrame:
    """Add ``next_ts``, ``next_amount`` and ``days_to_next`` for the first top-up on or after the prediction day."""
    enriched = with_measures(
        scores,
        _get_topup_timeline(warehouse, get_outcome_date_range(scores)),
        LINE_ID,
        prune=True,
        next=_next_topup(),
    )
    return enriched.select(*scores.columns, *_next_topup_columns())


def aggregate_window_packages(
    warehouse: Warehouse, scores: DataFrame, dates: DateRange
) -> DataFrame:
    """Aggregate ``purchases`` and ``package_amount`` per package for each line and window start day in ``scores``.

    Sales are pre-aggregated by line and day before the join to avoid row explosion on high-volume lines.
    """
    daily_sales = (
        get_timeline_events(warehouse, "package_sale", dates)
        .groupBy(LINE_ID, SLOT, "package")
        .agg(count("*").alias("purchases"), total("price").alias("package_amount"))
    )
    window_sales = daily_sales.withColumn(
        SLOT, explode(sequence(col(SLOT) - WINDOW_DAYS, SLOT))
    )
    return (
        semi_join(window_sales, scores, [LINE_ID, SLOT])
        .groupBy(LINE_ID, SLOT, "package")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("package_amount").alias("package_amount"),
        )
    )


def get_outcome_date_range(scores: DataFrame) -> DateRange:
    """Return the date range from the first prediction to the end of the last prediction's window.

    Predictions span weeks while events span years, so filtering on this range prunes most event partitions.
    """
    start, end = scores.agg(
        date_from_key(F.min("pred_ymd")), date_from_key(F.max("pred_ymd")) + WINDOW_DAYS
    ).first()
    return DateRange(start, end)


def get_timeline_events(
    warehouse: Warehouse, table: str, dates: DateRange
) -> DataFrame:
    """Return the top-ups or package sales in a date range, with their day index in ``SLOT``."""
    return warehouse.table(table, dates).withColumn(SLOT, day_index("ts"))


def _get_topup_timeline(warehouse: Warehouse, dates: DateRange) -> DataFrame:
    """Return all top-ups from the start of ``dates`` onward.

    After the range, only a line's first top-up matters. Those rows share one slot to allow map-side aggregation.
    """
    max_slot = unix_date(lit(dates.last).cast("date")) + 1
    return get_timeline_events(
        warehouse, "recharge", DateRange(dates.first)
    ).withColumn(SLOT, least(SLOT, max_slot))


def _topup_window_sums() -> dict[str, Sum]:
    return {
        "recharges": Sum(when(col("event_id").isNotNull(), 1), 0, WINDOW_DAYS),
        "amount": Sum("amount", 0, WINDOW_DAYS),
    }


def _confusion_matrix_cell() -> Column:
    return confusion_matrix_cell(col("prediction") == 1, col("recharges") > 0)


def _next_topup() -> Next:
    return Next(when(col("event_id").isNotNull(), struct("ts", "event_id", "amount")))


def _next_topup_columns() -> list[Column]:
    return [
        col("next.ts").alias("next_ts"),
        col("next.amount").alias("next_amount"),
        (day_index("next.ts") - col(SLOT)).alias("days_to_next"),
    ]
