"""Match live top-up predictions to subsequent top-ups during a campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from linecycle.functions.dates import date_from_key, day_index
from linecycle.operators.joins import stack
from linecycle.plans import defaults
from linecycle.plans.monitoring.outcomes import WINDOW_DAYS, pairs_in_windows
from linecycle.sources.tables import PartitionedTable
from linecycle.streaming.day_log import APPEND_SETTINGS, DailyAppendLog
from linecycle.streaming.plumbing import start
from linecycle.vocabulary import LINE_ID

PREDICTION_HITS = PartitionedTable(
    "prediction_hits",
    """score_id bigint, event_id bigint, subscriber_id bigint, pred_ymd int, prediction int, ts timestamp_ntz,
    amount double, batch bigint""",
    stored_by=("batch",),
)
SEEN_SCORES = DailyAppendLog(
    "seen_scores", "score_id bigint, subscriber_id bigint, pred_ymd int, prediction int"
)
SEEN_TOPUPS = DailyAppendLog(
    "seen_topups",
    "event_id bigint, subscriber_id bigint, ts timestamp_ntz, amount double",
)

_SCORE_COLUMNS = ["score_id", LINE_ID, "pred_ymd", "prediction"]
_TOPUP_COLUMNS = ["event_id", LINE_ID, "ts", "amount"]


def start_prediction_hits_stream(
    model_score: DataFrame,
    recharge: DataFrame,
    out: str,
    version: str = defaults.TOPUP_MODEL_VERSION,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row for each pair of a prediction and a top-up in its window, regardless of arrival order.

    The query is stateless. Both inputs are stored by day and each micro-batch is joined to the stored days it can
    match, so arbitrarily late rows still match. This is a regular batch join, so AQE can handle skewed lines.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for key, value in APPEND_SETTINGS.items():
            batch_df.sparkSession.conf.set(key, value)
        try:
            _join_and_write_batch(batch_df.persist(), out, batch_id)
        finally:
            batch_df.unpersist()

    scores = model_score.filter((col("model") == "topup") & (col("version") == version))
    events = stack(
        scores.select(
            *_SCORE_COLUMNS,
            day_index(date_from_key("pred_ymd")).alias("day"),
            lit(True).alias("is_score")
        ),
        recharge.select(
            *_TOPUP_COLUMNS, day_index("ts").alias("day"), lit(False).alias("is_score")
        ),
    )
    return start(
        events.dropna(subset="day"), process_batch, out, PREDICTION_HITS.name, every
    )


def prediction_hits(spark: SparkSession, out: str) -> DataFrame:
    """Read the matches written so far, excluding files from uncommitted batches."""
    return PREDICTION_HITS.read(spark, out).drop("batch")


def _join_and_write_batch(batch_df: DataFrame, out: str, batch_id: int) -> None:
    """Store the batch's scores and top-ups, then write the matches whose later-arriving row is in this batch.

    Only rows from earlier batches are read back, so a replayed batch never joins to its own previous output.
    """
    spark = batch_df.sparkSession
    day_offsets = range(WINDOW_DAYS + 1)
    scores = batch_df.filter("is_score").select(*_SCORE_COLUMNS, "day")
    topups = batch_df.filter("NOT is_score").select(*_TOPUP_COLUMNS, "day")

    topup_days = SEEN_TOPUPS.append(topups, out, batch_id)
    lookback_days = {day - offset for day in topup_days for offset in day_offsets}
    # List stored days before appending the new scores, whose days would needlessly widen the second join.
    stored_score_days = SEEN_SCORES.stored_days(spark, out, lookback_days)
    new_score_days = SEEN_SCORES.append(scores, out, batch_id)
    new_window_days = {day + offset for day in new_score_days for offset in day_offsets}
    stored_window_days = {
        day + offset for day in stored_score_days for offset in day_offsets
    }
    stored_scores = SEEN_SCORES.rows_before(spark, out, batch_id, stored_score_days)
    stored_topups = SEEN_TOPUPS.rows_before(spark, out, batch_id, new_window_days)
    # Both joins shuffle, so pre-filter the top-ups to the days covered by each join's score windows.
    hits = stack(
        pairs_in_windows(
            scores,
            stack(topups.filter(col("day").isin(new_window_days)), stored_topups),
        ),
        pairs_in_windows(
            stored_scores, topups.filter(col("day").isin(stored_window_days))
        ),
    )
    PREDICTION_HITS.replace_partitions(hits.withColumn("batch", lit(batch_id)), out)
