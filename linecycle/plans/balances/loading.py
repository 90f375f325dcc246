"""Load the monthly CSV exports of expired balances, repairing line ids corrupted by spreadsheet formatting."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linecycle.functions.identifiers import repair_id
from linecycle.session import run_concurrently
from linecycle.sources.delimited import read_csv
from linecycle.sources.folders import (
    delete_materialized,
    materialize,
    resolve_output_folder,
)
from linecycle.sources.schemas import TABLES
from linecycle.sources.tables import replace_table
from linecycle.vocabulary import LINE_ID

log = logging.getLogger(__name__)

SHEET_SEPARATOR = ";"


def load_expiry_sheets(
    spark: SparkSession,
    paths: Sequence[str],
    out: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load the monthly CSV exports at ``paths`` (files, folders or globs) into the ``expired_balances`` table.

    Rows with a missing or unrepairable id are quarantined unchanged in ``expired_balances_set_aside``. Every run
    overwrites both tables, so the load is idempotent. Each file is parsed once, and large files are split across tasks.
    A line break inside a value fails the load unless ``multiline`` is set, which limits parsing to one task per file.
    """
    folder = resolve_output_folder(spark, out)
    raw = materialize(
        read_csv(
            spark, paths, TABLES["balance_expiry"], SHEET_SEPARATOR, multiline=multiline
        )
    )
    tables = {
        "expired_balances": repair_subscriber_ids(raw),
        "expired_balances_set_aside": raw.filter(repair_id("subs_id").isNull()),
    }

    def write_table(name: str) -> DataFrame:
        written = replace_table(tables[name], folder, name)
        log.info("%d rows in %s", written.count(), name)
        return written

    loaded, _ = run_concurrently(spark, write_table, tables)
    delete_materialized(raw)
    return loaded


def repair_subscriber_ids(df: DataFrame) -> DataFrame:
    """Repair ``subs_id`` into ``subscriber_id``, dropping rows whose id is missing or unrepairable."""
    repaired = df.select(
        "period", repair_id("subs_id").alias(LINE_ID), "pre_balance", "charge"
    )
    return repaired.filter(col(LINE_ID).isNotNull())
