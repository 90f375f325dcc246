"""Daily production job that computes top-up scores from warehouse data and publishes them."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit

from linecycle.functions.spans import to_period, to_ymd
from linecycle.operators.expectations import require_unique
from linecycle.plans import defaults
from linecycle.plans.topup.features import get_daily_output_folder, topup_feature_table
from linecycle.plans.topup.model import load_model
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import resolve_output_folder
from linecycle.sources.tables import PartitionedTable
from linecycle.sources.warehouse import Source
from linecycle.vocabulary import LINE_ID

log = logging.getLogger(__name__)

DAILY_SCORES = PartitionedTable(
    "topup_daily_scores",
    """subscriber_id bigint, period int, pred_ymd int, prediction int, probability int, amount double,
    version string, cycles int, days_expired int""",
    stored_by=("pred_ymd", "version"),
)


def topup_daily_scoring(
    spark: SparkSession,
    source: Source,
    day: date = defaults.RUN_DAY,
    version: str = defaults.TOPUP_MODEL_VERSION,
    *,
    out: str,
) -> DataFrame:
    """Build a day's features, predict each line's probability of topping up within five days, and publish the scores.

    Stages exchange intermediate files through the day's folder. Publishing runs last, so a failed stage leaves
    the published table unchanged. A rerun overwrites only the partition for its day and model version.
    """
    model = load_model(spark, version, out)
    folder = resolve_output_folder(spark, out)
    scores = model.score(topup_feature_table(spark, source, day, out=folder)).select(
        LINE_ID,
        lit(to_period(day)).alias("period"),
        lit(to_ymd(day)).alias("pred_ymd"),
        "prediction",
        bround(100 * col("probability")).cast("int").alias("probability"),
        col("last_amount").alias("amount"),
        lit(version).alias("version"),
        "cycles",
        "days_expired",
    )
    results = export_csv(
        scores, get_daily_output_folder(folder, day), f"results_{version}"
    )
    log.info(
        "%s: %d rows scored by model %s",
        day,
        require_unique(results, LINE_ID, "scores"),
        version,
    )

    partition = {"pred_ymd": to_ymd(day), "version": version}
    DAILY_SCORES.replace_partition(results, folder, **partition)
    published = DAILY_SCORES.read_partition(spark, folder, **partition)
    log.info("%s: %d rows published", day, published.count())
    return published
