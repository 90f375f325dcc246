"""Tasks that are lost and run again must neither drop nor double rows."""

import pytest
from pyspark import TaskContext

from linecycle.plans.campaigns.popups import popup_upsell_audience
from linecycle.plans.exploration.adhoc import table_csv_export
from linecycle.plans.ports.snapshot import port_recurrence_snapshot
from linecycle.sources.schemas import TABLES
from linecycle.sources.warehouse import Warehouse
from linecycle.statements import load_sql
from tests.support.results import assert_matches_sql


@pytest.mark.parametrize(
    "job", [popup_upsell_audience, table_csv_export, port_recurrence_snapshot]
)
def test_a_job_is_right_although_every_scan_fails_once(spark, rough, job):
    if "," not in spark.sparkContext.master:
        pytest.skip("this session was started without retries")

    def lost_at_the_end(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    whole = {name: Warehouse(spark, rough).table(name) for name in TABLES}
    flaky = {
        name: rows.mapInArrow(lost_at_the_end, rows.schema)
        for name, rows in whole.items()
    }
    assert_matches_sql(job(spark, flaky), load_sql(job.__name__), rough)
