"""Streaming top-up aggregates. There is no watermark, so late top-ups are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from linecycle.functions.aggregates import total
from linecycle.functions.dates import day_key, to_calendar_date
from linecycle.streaming.live_table import UpsertTable
from linecycle.streaming.plumbing import start
from linecycle.vocabulary import LINE_ID

DAILY_TOTALS = UpsertTable(
    "recharge_daily_totals",
    "recharge_day date, service string, recharges bigint, amount double, late_rows bigint",
    key=("recharge_day", "service"),
)
LAST_RECHARGES = UpsertTable(
    "last_recharges",
    "subscriber_id bigint, event_id bigint, last_ts timestamp_ntz, last_amount double, recharges bigint",
    key=(LINE_ID,),
)


def keep_daily_totals(
    recharge: DataFrame,
    out: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_TOTALS`` by day and service. Late top-ups update the totals for their event date."""
    totals = recharge.groupBy(
        to_calendar_date("ts").alias("recharge_day"), "service"
    ).agg(
        count("*").alias("recharges"),
        total("amount").alias("amount"),
        count_if(col("load_ymd") > day_key("ts")).alias("late_rows"),
    )
    return _start_upsert_stream(totals, DAILY_TOTALS, out, every, state_partitions)


def keep_last_recharges(
    recharge: DataFrame,
    out: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain each line's latest top-up and top-up count in ``LAST_RECHARGES``."""
    topup = struct(
        col("ts").alias("last_ts"), "event_id", col("amount").alias("last_amount")
    )
    lines = recharge.groupBy(LINE_ID).agg(
        F.max(topup).alias("last"), count("*").alias("recharges")
    )
    return _start_upsert_stream(
        lines.select(LINE_ID, "last.*", "recharges"),
        LAST_RECHARGES,
        out,
        every,
        state_partitions,
    )


def _start_upsert_stream(
    aggregates: DataFrame,
    table: UpsertTable,
    out: str,
    every: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    """Upsert each micro-batch into ``table``. Batches hold the new values of changed keys, so writes are idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, out, batch_id)

    return start(aggregates, upsert_batch, out, table.name, every, state_partitions)
