"""Tests for ad hoc SQL, sampling and approximate profiling."""

from datetime import date

import numpy as np
import pytest

from linecycle.operators.distribution import QUARTILES
from linecycle.operators.joins import stack
from linecycle.plans.exploration.adhoc import (
    adhoc_sql_extract,
    preview_table,
    table_columns,
    warehouse_columns,
)
from linecycle.plans.exploration.profiles import (
    active_lines_approx,
    data_usage_quantiles_approx,
    line_sample,
)
from linecycle.sources.warehouse import Warehouse
from linecycle.vocabulary import LINE_ID
from tests.support.results import assert_rows, collect_sorted_rows, run_sql


def test_adhoc_sql_binds_date_and_period_parameters(spark, rough):
    sql = "SELECT :day, :ymd, count(*) FROM SUBSCRIBER_MONTH WHERE period = :period"
    row_count = Warehouse(spark, rough).movements(period=202312).count()
    assert_rows(
        adhoc_sql_extract(spark, rough, sql, date(2023, 12, 31)),
        [(date(2023, 12, 31), 20231231, row_count)],
    )


def test_adhoc_sql_runs_as_written_without_leaking_temp_views(spark, rough):
    sql = """WITH keyed AS (SELECT dealer_key, '{x}' AS braces FROM dealer WHERE dealer_key RLIKE '^[0-9]{1}$')
        SELECT * FROM keyed ORDER BY dealer_key DESC -- largest first"""
    assert list(map(tuple, adhoc_sql_extract(spark, rough, sql).collect())) == [
        (n, "{x}") for n in range(9, 1, -1)
    ]
    assert not spark.catalog.tableExists("dealer")
    assert_rows(
        adhoc_sql_extract(spark, rough, "SELECT '{', :period;", period=202401),
        [("{", 202401)],
    )


def test_tables_can_be_previewed_and_described(spark, rough):
    assert preview_table(spark, rough, "bill").count() == 10
    assert ("created", "timestamp_ntz") in collect_sorted_rows(
        table_columns(spark, rough, "port_event")
    )
    with pytest.raises(KeyError, match="unknown table"):
        preview_table(spark, rough, "../bill")


@pytest.mark.parametrize(
    "sql", ["DESCRIBE recharge", "desc table RECHARGE ;", "SHOW COLUMNS FROM recharge"]
)
def test_adhoc_sql_lists_table_columns(spark, rough, sql):
    assert_rows(
        adhoc_sql_extract(spark, rough, sql),
        Warehouse(spark, rough).table("recharge").dtypes,
    )


def test_warehouse_columns_uses_file_schema_not_declared_schema(spark, frame, out):
    frame("Region string, dealer_key bigint, opened date").write.parquet(
        f"{out}/dealer.parquet"
    )
    columns_df = warehouse_columns(spark, out, ["dealer", "dealer"])
    assert_rows(
        columns_df,
        [("dealer", "Region", 1), ("dealer", "dealer_key", 2), ("dealer", "opened", 3)],
    )
    with pytest.raises(KeyError, match="unknown table"):
        warehouse_columns(spark, out, ["../dealer"])


def test_line_sample_is_drawn_from_postpaid_base(spark, rough):
    _, base = run_sql(
        """SELECT row_id, subscriber_id, msisdn, movement_type, state FROM subscriber_month
        WHERE service = 'Postpaid' AND period = 202402 AND movement <> 'DESCONEXION'""",
        rough,
    )
    sampled_rows = collect_sorted_rows(line_sample(spark, rough))
    assert [row[0] for row in sampled_rows] == [1, 2, 3] and {
        row[1:] for row in sampled_rows
    } < set(base)
    assert_rows(line_sample(spark, rough, size=len(base) + 1).drop("sample_no"), base)


@pytest.mark.parametrize("warehouse", ["rough", "large_sample"])
def test_approx_line_count_is_close_to_exact_count(spark, request, warehouse):
    warehouse_dir = request.getfixturevalue(warehouse)
    _, exact = run_sql(
        """SELECT ymd // 100, service, usage, count(*), count(DISTINCT subscriber_id)
        FROM (SELECT *, unnest(['voice', 'any']) AS usage FROM voice_day
              UNION ALL BY NAME SELECT *, unnest(['data', 'any']) AS usage FROM data_day)
        WHERE subscriber_id IS NOT NULL GROUP BY ALL""",
        warehouse_dir,
    )
    estimates = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(active_lines_approx(spark, warehouse_dir))
    }
    assert estimates == pytest.approx({row[:-1]: row[-1] for row in exact}, rel=0.03)


def test_approx_line_count_ignores_duplicates_at_high_cardinality(spark):
    calls = spark.range(150_000).selectExpr(
        f"id AS {LINE_ID}", "20240101 AS ymd", "'Prepaid' AS service"
    )
    estimates = [
        active_lines_approx(spark, {"voice_day": df, "data_day": df}).select("lines")
        for df in (calls, calls.union(calls).repartition(5))
    ]
    assert collect_sorted_rows(stack(*estimates).distinct()) == [
        (pytest.approx(150_000, rel=0.03),)
    ]


@pytest.mark.parametrize("warehouse", ["rough", "large_sample"])
def test_approx_quartiles_are_within_rank_error_tolerance(spark, request, warehouse):
    warehouse_dir = request.getfixturevalue(warehouse)
    _, groups = run_sql(
        """SELECT ymd // 100, service, list(bytes ORDER BY bytes)
        FROM (SELECT ymd, service, sum(bytes_total) AS bytes FROM data_day
              WHERE ymd >= 20240101 AND subscriber_id IS NOT NULL AND bytes_total IS NOT NULL
              GROUP BY subscriber_id, ymd, service)
        GROUP BY ALL""",
        warehouse_dir,
    )
    stats = {
        (row.period, row.service): row
        for row in data_usage_quantiles_approx(spark, warehouse_dir).collect()
    }
    assert len(stats) == len(groups)
    for period, service, values in groups:
        row = stats[period, service]
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        assert row.mean == pytest.approx(np.mean(values))
        assert row.stddev == (
            pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None
        )
        for name, quantile in QUARTILES.items():
            ranks = np.flatnonzero(np.array(values) == row[name]) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.002 * row.n + 1
