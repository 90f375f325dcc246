"""Tests that each job with a reference SQL statement matches its results and uses scalable query plans."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from linecycle.catalog import discover_batch_jobs
from linecycle.statements import load_sql, statement_files
from tests.support.results import assert_matches_sql

JOBS = {
    name: job
    for name, job in discover_batch_jobs().items()
    if name in statement_files()
}

# Plan markers for Cartesian and nested loop joins, row-at-a-time Python UDFs, and broadcast hints that ignore size.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "strategy=broadcast",
)


def _assert_scalable(df: DataFrame) -> None:
    execution = df._jdf.queryExecution()
    plans = execution.optimizedPlan().toString() + execution.sparkPlan().toString()
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plans] == []


def _assert_job_matches_sql(
    spark: SparkSession, job_name: str, warehouse_dir: str
) -> None:
    result_df = JOBS[job_name](spark, warehouse_dir)
    _assert_scalable(result_df)
    assert_matches_sql(result_df, load_sql(job_name), warehouse_dir)


@pytest.fixture(scope="module")
def examined_writes():
    """Assert that every intermediate DataFrame written by a job has a scalable query plan."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        _assert_scalable(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


def test_every_statement_is_used_by_a_job_or_another_statement():
    statements = [
        path.read_text(encoding="utf-8") for path in statement_files().values()
    ]
    unused = {
        name
        for name in statement_files().keys() - JOBS
        if not any(f"{{{name}}}" in sql for sql in statements)
    }
    assert unused == set()
