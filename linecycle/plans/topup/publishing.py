"""Ingestion of delivered result files into the published score table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linecycle.functions.dates import month_from_key
from linecycle.operators.joins import stack
from linecycle.operators.picks import latest_per_key
from linecycle.sources.delimited import read_csv
from linecycle.sources.folders import delete_materialized, materialize
from linecycle.sources.tables import PartitionedTable
from linecycle.vocabulary import LINE_ID

log = logging.getLogger(__name__)

RESULT_FILE_SCHEMA = """score_id bigint, subscriber_id bigint, pred_ymd int, version string, prediction int,
    probability double, amount double"""

PUBLISHED_SCORES = PartitionedTable(
    "topup_published_scores",
    """subscriber_id bigint, pred_ymd int, version string, period int, score_id bigint, prediction int,
    probability double, amount double""",
    stored_by=("pred_ymd",),
)


def publish_result_files(
    spark: SparkSession, files: Sequence[str], out: str, multiline: bool = False
) -> DataFrame:
    """Upsert result files (files, folders or glob patterns) into the published table and return that table.

    The row with the highest ``score_id`` is kept per line, day and version, so loads are idempotent and
    independent of arrival order. Only the affected daily partitions are read and overwritten.

    Files are parsed once, with large files split across tasks. A line break inside a value fails the load unless
    ``multiline`` is set, which limits parallelism to one task per file.
    """
    incoming_df = materialize(
        read_csv(spark, files, RESULT_FILE_SCHEMA, multiline=multiline)
    )
    rows_per_day = dict(incoming_df.groupBy("pred_ymd").count().collect())
    existing_df = PUBLISHED_SCORES.read(spark, out).filter(
        col("pred_ymd").isin(list(rows_per_day))
    )
    merged_df = latest_per_key(
        stack(existing_df, incoming_df),
        [LINE_ID, "pred_ymd", "version"],
        ["score_id"],
        "score_id",
        "prediction",
        "probability",
        "amount",
    )
    PUBLISHED_SCORES.replace_partitions(
        merged_df.withColumn("period", month_from_key("pred_ymd")), out
    )
    delete_materialized(incoming_df)
    log.info(
        "%d rows loaded for %d days", sum(rows_per_day.values()), len(rows_per_day)
    )
    return PUBLISHED_SCORES.read(spark, out)
