"""Features for the top-up model: usage of prepaid lines that end a five-day cycle without a top-up.

Each extract takes a list of run days and returns one row per line and day, so a multi-day training set
still scans each table only once.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    make_dt_interval,
    when,
)
from pyspark.sql.types import StructType

from linecycle.functions.aggregates import (
    any_flag,
    count_distinct_days,
    total,
    total_megabytes,
)
from linecycle.functions.dates import (
    date_from_key,
    to_calendar_date,
    days_between,
    moment,
    rounded_days_between,
)
from linecycle.functions.spans import DateRange, to_period, to_ymd
from linecycle.operators.expectations import require_unique
from linecycle.operators.joins import semi_join, explode_by_conditions, left_join_all
from linecycle.operators.picks import latest_per_key
from linecycle.plans import defaults
from linecycle.plans.lines import is_active, get_latest_quality_scores
from linecycle.session import run_concurrently
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import materialize, resolve_output_folder
from linecycle.sources.warehouse import Source, Warehouse
from linecycle.vocabulary import ACTIVATION, LINE_ID, OUTGOING, PREPAID

log = logging.getLogger(__name__)

CYCLE_DAYS = 5
MAX_CYCLES = 6
DEFAULT_PACKAGE_DAYS = 3

LINE_DAY_KEY = [LINE_ID, "pred_ymd"]
FEATURES = [
    "last_amount",
    "is_new",
    "cycles",
    "calls",
    "call_duration",
    "call_days",
    "mb",
    "data_days",
    "days_expired",
]
INPUT_TABLES = [
    "subscriber_month",
    "model_score",
    "recharge",
    "voice_day",
    "data_day",
    "package_sale",
    "offer_catalog",
]

# Schemas of the intermediate files passed between the stages of a daily run.
STAGE_SCHEMAS = {
    "base": "subscriber_id bigint, last_amount double, is_new int, cycles int",
    "voice": "subscriber_id bigint, calls bigint, call_duration double, call_days int",
    "data": "subscriber_id bigint, mb bigint, data_days int",
    "packages": "subscriber_id bigint, days_expired int",
    "features": """subscriber_id bigint, last_amount double, is_new int, cycles int, calls bigint,
        call_duration double, call_days int, mb bigint, data_days int, days_expired int""",
}


def topup_feature_table(
    spark: SparkSession,
    source: Source,
    day: date = defaults.RUN_DAY,
    max_cycles: int | None = MAX_CYCLES,
    out: str | None = None,
) -> DataFrame:
    """Build the feature table for one day, with one row of nine features per line that ends a cycle.

    The base extract, the voice, data and package extracts for its lines, and the joined table are all written as
    CSV to the daily output folder, so any score can be traced back to its input.
    """
    warehouse = Warehouse(spark, source)
    warehouse.check_schemas(*INPUT_TABLES)
    folder = get_daily_output_folder(resolve_output_folder(spark, out), day)

    def write_stage(stage: str, df: DataFrame) -> DataFrame:
        def validate_output(written_df: DataFrame) -> None:
            row_count = (
                require_unique(written_df, LINE_ID, "feature table")
                if stage == "features"
                else written_df.count()
            )
            log.info("%s: %d rows in %s.csv", day, row_count, stage)

        return export_csv(
            df.to(StructType.fromDDL(STAGE_SCHEMAS[stage])),
            folder,
            stage,
            check=validate_output,
        )

    base_df = write_stage("base", build_cycle_base(warehouse, [day], max_cycles))
    extracts = _extract_usage_features(warehouse, [day], base_df)
    usage_dfs = run_concurrently(
        spark,
        lambda stage: write_stage(
            stage, extracts[stage].join(base_df, LINE_ID, "left_semi")
        ),
        extracts,
    )
    return write_stage(
        "features", left_join_all(base_df, LINE_ID, *usage_dfs).fillna(0)
    )


def topup_training_set(
    spark: SparkSession,
    source: Source,
    days: Sequence[date] = defaults.TRAINING_DAYS,
    max_cycles: int | None = MAX_CYCLES,
) -> DataFrame:
    """Build features for multiple days and label each line by whether it topped up in the next cycle."""
    warehouse = Warehouse(spark, source)
    next_cycle_topups_df = _get_events_in_window(
        warehouse, "recharge", days, 1, CYCLE_DAYS
    )
    labels_df = (
        next_cycle_topups_df.select(*LINE_DAY_KEY)
        .distinct()
        .withColumn("label", lit(1))
    )
    base_df = materialize(build_cycle_base(warehouse, days, max_cycles))
    labelled_df = left_join_all(
        base_df,
        LINE_DAY_KEY,
        *_extract_usage_features(warehouse, days, base_df).values(),
        labels_df,
    )
    return labelled_df.select(*LINE_DAY_KEY, *FEATURES, "label").fillna(0)


def recharge_cycle_position(
    spark: SparkSession, source: Source, at: datetime = defaults.CYCLE_CHECK_TIME
) -> DataFrame:
    """Compute each eligible line's top-up cycle count and cycle start date, with no lookback limit."""
    warehouse = Warehouse(spark, source)
    latest_topups_df = latest_per_key(
        warehouse.table("recharge", DateRange(last=at.date())).filter(
            col("ts") <= moment(at)
        ),
        LINE_ID,
        ["ts", "event_id"],
        col("ts").alias("last_ts"),
        col("amount").alias("last_amount"),
    )
    elapsed_days = days_between("last_ts", moment(at))
    cycles = F.round(elapsed_days / CYCLE_DAYS).cast("int")
    cycle_start = date_add(
        to_calendar_date("last_ts"),
        when(elapsed_days > CYCLE_DAYS, cycles * CYCLE_DAYS).otherwise(0),
    )
    eligible_df = latest_topups_df.join(
        get_eligible_lines(warehouse, [at.date()]), LINE_ID, "left_semi"
    )
    return eligible_df.withColumns({"cycles": cycles, "cycle_start": cycle_start})


def get_eligible_lines(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Return prepaid lines that are active in each run day's month and whose latest quality score is a good sale."""
    active_df = warehouse.movements(PREPAID).filter(is_active())
    lines_df = (
        _explode_by_run_day(
            active_df, days, lambda day: col("period") == to_period(day)
        )
        .groupBy(*LINE_DAY_KEY)
        .agg(any_flag(col("movement") == ACTIVATION).alias("is_new"))
    )
    return lines_df.join(
        get_latest_quality_scores(warehouse).filter(col("quality") == 0),
        LINE_ID,
        "left_semi",
    )


def build_cycle_base(
    warehouse: Warehouse, days: Sequence[date], max_cycles: int | None = MAX_CYCLES
) -> DataFrame:
    """Return eligible lines whose latest top-up was a whole number of cycles before the run day.

    ``cycles`` is the number of cycles completed before the one now ending. ``max_cycles`` caps it and also limits
    how far back top-ups are scanned, if they are partitioned by day or month.
    """
    start_offset = None if max_cycles is None else -CYCLE_DAYS * (max_cycles + 1)
    topups_df = _get_events_in_window(warehouse, "recharge", days, start_offset, 0)
    days_since_topup = datediff(date_from_key("pred_ymd"), to_calendar_date("ts"))
    cycle_end_df = (
        latest_per_key(
            topups_df,
            LINE_DAY_KEY,
            ["ts", "event_id"],
            "ts",
            col("amount").alias("last_amount"),
        )
        .filter((days_since_topup > 0) & (days_since_topup % CYCLE_DAYS == 0))
        .withColumn("cycles", (days_since_topup / CYCLE_DAYS - 1).cast("int"))
    )
    base_df = cycle_end_df.join(get_eligible_lines(warehouse, days), LINE_DAY_KEY)
    return base_df.select(*LINE_DAY_KEY, "last_amount", "is_new", "cycles")


def extract_voice_features(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Aggregate outgoing prepaid calls per line over the cycle before each run day."""
    calls_df = warehouse.of_service("voice_day", PREPAID).filter(
        col("direction") == OUTGOING
    )
    return (
        _filter_to_last_cycle(calls_df, days)
        .groupBy(*LINE_DAY_KEY)
        .agg(
            total("calls").alias("calls"),
            total("duration").alias("call_duration"),
            count_distinct_days("ymd", CYCLE_DAYS).alias("call_days"),
        )
    )


def extract_data_features(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Aggregate prepaid data traffic per line over the cycle before each run day."""
    return (
        _filter_to_last_cycle(warehouse.of_service("data_day", PREPAID), days)
        .groupBy(*LINE_DAY_KEY)
        .agg(
            F.round(total_megabytes("bytes_total")).cast("long").alias("mb"),
            count_distinct_days("ymd", CYCLE_DAYS).alias("data_days"),
        )
    )


def extract_package_features(
    warehouse: Warehouse, days: Sequence[date], lines_df: DataFrame
) -> DataFrame:
    """Compute days since expiry of the latest catalog package bought before the cycle (negative if still valid).

    The lookback is unbounded, so sales are filtered to ``lines_df`` before they are exploded and sorted.
    """
    catalog_df = warehouse.table("offer_catalog").select(
        col("offer_key").alias("package_key"), "duration"
    )
    history_df = warehouse.of_service(
        "package_sale", PREPAID, DateRange.around(max(days), None, -CYCLE_DAYS)
    )
    matched_df = semi_join(history_df, lines_df, LINE_ID).join(
        catalog_df, "package_key"
    )
    sales_df = _explode_by_run_day(
        matched_df,
        days,
        lambda day: DateRange.around(day, None, -CYCLE_DAYS).contain("ts"),
    )
    latest_sales_df = latest_per_key(
        sales_df, LINE_DAY_KEY, ["ts", "sale_id"], "ts", "duration"
    )
    expiry_ts = col("ts") + make_dt_interval(
        coalesce("duration", lit(DEFAULT_PACKAGE_DAYS))
    )
    day_start_ts = date_from_key("pred_ymd").cast("timestamp_ntz")
    return latest_sales_df.select(
        *LINE_DAY_KEY,
        rounded_days_between(expiry_ts, day_start_ts).alias("days_expired"),
    )


def get_daily_output_folder(out: str, day: date) -> str:
    """Return the output folder for a run day."""
    return f"{out}/topup_runs/{to_ymd(day)}"


def _extract_usage_features(
    warehouse: Warehouse, days: Sequence[date], base_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "voice": extract_voice_features(warehouse, days),
        "data": extract_data_features(warehouse, days),
        "packages": extract_package_features(warehouse, days, base_df),
    }


def _filter_to_last_cycle(traffic_df: DataFrame, days: Sequence[date]) -> DataFrame:
    valid_df = traffic_df.filter(col(LINE_ID).isNotNull())
    return _explode_by_run_day(
        valid_df, days, lambda day: DateRange.before(day, CYCLE_DAYS).contain_key("ymd")
    )


def _get_events_in_window(
    warehouse: Warehouse,
    table: str,
    days: Sequence[date],
    start_offset: int | None,
    end_offset: int,
) -> DataFrame:
    """Return the events from ``start_offset`` to ``end_offset`` days (inclusive) relative to each run day."""
    date_ranges = {day: DateRange.around(day, start_offset, end_offset) for day in days}
    return _explode_by_run_day(
        warehouse.table(table, list(date_ranges.values())),
        days,
        lambda day: date_ranges[day].contain("ts"),
    )


def _explode_by_run_day(
    df: DataFrame, days: Sequence[date], predicate: Callable[[date], Column]
) -> DataFrame:
    """Emit each row once per run day for which ``predicate`` holds, with that day in ``pred_ymd``."""
    return explode_by_conditions(
        df, "pred_ymd", {to_ymd(day): predicate(day) for day in days}
    )
