"""Tests for streaming jobs with out-of-order input, failures and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, spark_partition_id

from linecycle.functions.spans import to_ymd
from linecycle.operators.expectations import ExpectationError
from linecycle.plans.monitoring.outcomes import pairs_in_windows
from linecycle.sources.schemas import TABLES
from linecycle.sources.tables import PartitionedTable
from linecycle.sources.warehouse import Warehouse
from linecycle.streaming.day_log import DailyAppendLog
from linecycle.streaming.live_table import UpsertTable
from linecycle.streaming.plumbing import read_table_stream
from linecycle.streaming.predictions import (
    start_prediction_hits_stream,
    prediction_hits,
)
from linecycle.streaming.riders import RIDER_ALERTS, keep_rider_alerts
from linecycle.streaming.topups import (
    DAILY_TOTALS,
    LAST_RECHARGES,
    keep_daily_totals,
    keep_last_recharges,
)
from linecycle.vocabulary import LINE_ID, MSISDN
from tests.support.results import assert_rows
from tests.support.settings import LARGE_TABLE_CONF

NUM_BATCHES = 3


@pytest.fixture
def deliver(spark, rough, tmp_path):
    """``deliver(table_name, batch_index)`` appends one batch to the table's input directory and returns its stream."""

    def append_batch(table_name, batch_index):
        df = Warehouse(spark, rough).table(table_name)
        input_dir = str(tmp_path / table_name)
        df.where(col("_metadata.row_index") % NUM_BATCHES == batch_index).write.mode(
            "append"
        ).parquet(input_dir)
        return read_table_stream(spark, input_dir, table_name)

    return append_batch


@pytest.fixture
def match(spark, frame, out, tmp_path):
    """``match(scores, topups)`` appends the rows to the input directories and runs the prediction stream."""

    def run_stream(scores, topups):
        rows_by_table = {"model_score": scores, "recharge": topups}
        for table_name, rows in rows_by_table.items():
            frame(TABLES[table_name], *rows).write.mode("append").parquet(
                str(tmp_path / table_name)
            )
        streams = [
            read_table_stream(spark, str(tmp_path / table_name), table_name)
            for table_name in rows_by_table
        ]
        start_prediction_hits_stream(*streams, out).awaitTermination()

    return run_stream


@pytest.fixture
def run_with_a_crash(spark, deliver, monkeypatch, configure):
    """Run a job once per input batch. The second run fails after writing its rows but before committing the batch."""
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})

    def run_job(job, table_name, out):
        original_upsert = UpsertTable.upsert

        def upsert_then_fail(*args):
            original_upsert(*args)
            raise RuntimeError("stopped by the test")

        first_query = job(deliver(table_name, 0), out, state_partitions=2)
        first_query.awaitTermination()
        assert (
            first_query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
        )
        assert (
            "rocksdbGetCount"
            in first_query.lastProgress["stateOperators"][0]["customMetrics"]
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8" and not list(
            Path(out).rglob("_SUCCESS")
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(UpsertTable, "upsert", upsert_then_fail)
            job(deliver(table_name, 1), out).awaitTermination()
        job(deliver(table_name, 2), out).awaitTermination()

    return run_job


def _group_rows(rows, key):
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups.items()


def _make_score_row(score_id, line_id, day):
    return score_id, "topup", line_id, 202401, day and 20240100 + day, 1, "V2.1"


def _make_topup_row(event_id, line_id, day):
    return event_id, line_id, day and datetime(2024, 1, day)


def test_daily_totals_count_each_row_exactly_once(spark, rough, out, run_with_a_crash):
    run_with_a_crash(keep_daily_totals, "recharge", out)
    topups = Warehouse(spark, rough).table("recharge").collect()
    expected = [
        (
            *key,
            len(rows),
            sum(row.amount or 0.0 for row in rows),
            sum(row.load_ymd > to_ymd(row.ts) for row in rows),
        )
        for key, rows in _group_rows(topups, lambda row: (row.ts.date(), row.service))
    ]
    assert_rows(DAILY_TOTALS.read(spark, out), expected)


def test_late_topup_does_not_overwrite_newer_record(
    spark, rough, out, run_with_a_crash
):
    run_with_a_crash(keep_last_recharges, "recharge", out)
    expected = []
    for line_id, rows in _group_rows(
        Warehouse(spark, rough).table("recharge").collect(), lambda row: row[LINE_ID]
    ):
        latest = max(rows, key=lambda row: (row.ts, row.event_id))
        expected.append((line_id, latest.event_id, latest.ts, latest.amount, len(rows)))
    assert_rows(LAST_RECHARGES.read(spark, out), expected)


def test_rider_alerts_handle_duplicate_and_late_port_events(
    spark, rough, out, run_with_a_crash
):
    run_with_a_crash(keep_rider_alerts, "port_event", out)
    ports_df = (
        Warehouse(spark, rough)
        .table("port_event")
        .dropna(subset="created")
        .distinct()
        .sort("created", "port_id")
    )
    expected = [
        (msisdn, len(rows), rows[2].created, rows[-1].created, rows[-1].holder)
        for msisdn, rows in _group_rows(ports_df.collect(), lambda row: row[MSISDN])
        if len(rows) >= 3
    ]
    assert_rows(RIDER_ALERTS.read(spark, out), expected)


def test_predictions_join_topups_exactly_once_in_any_arrival_order(
    spark, rough, out, deliver, monkeypatch
):
    original_append = DailyAppendLog.append

    def run_batch(index):
        start_prediction_hits_stream(
            deliver("model_score", index), deliver("recharge", index), out
        ).awaitTermination()

    def append_then_fail(log, df, *args):
        original_append(log, df, *args)
        raise RuntimeError(
            f"stopped by the test; adaptive: {df.sparkSession.conf.get('spark.sql.adaptive.enabled')}"
        )

    run_batch(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="adaptive: true"
    ):
        patch.setattr(DailyAppendLog, "append", append_then_fail)
        run_batch(1)
    run_batch(2)
    warehouse = Warehouse(spark, rough)
    topups_by_line = dict(
        _group_rows(warehouse.table("recharge").collect(), lambda row: row[LINE_ID])
    )
    expected = [
        (
            score.score_id,
            topup.event_id,
            score[LINE_ID],
            score.pred_ymd,
            score.prediction,
            topup.ts,
            topup.amount,
        )
        for score in warehouse.scores("topup").where("version = 'V2.1'").collect()
        for topup in topups_by_line.get(score[LINE_ID], [])
        if 0 <= (topup.ts - datetime.strptime(str(score.pred_ymd), "%Y%m%d")).days <= 5
    ]
    assert_rows(prediction_hits(spark, out), expected)


def test_rows_arriving_months_late_join_with_partition_pruning(
    spark, frame, out, tmp_path
):
    def run_batch(score_month, topup_month):
        score = (
            score_month,
            "topup",
            1,
            202400 + score_month,
            20240001 + 100 * score_month,
            1,
            "V2.1",
        )
        row_by_table = {
            "model_score": score,
            "recharge": (topup_month, 1, datetime(2024, topup_month, 6, 23)),
        }
        for table_name, row in row_by_table.items():
            frame(TABLES[table_name], row).write.mode("append").parquet(
                str(tmp_path / table_name)
            )
        streams = [
            read_table_stream(spark, str(tmp_path / table_name), table_name)
            for table_name in row_by_table
        ]
        start_prediction_hits_stream(*streams, out).awaitTermination()

    run_batch(9, 9)
    # Corrupt September's log files so that any batch that reads them fails.
    for path in Path(out).glob("seen_*/day=*/batch=0/*.parquet"):
        path.write_bytes(b"unreadable")
    run_batch(1, 2)
    run_batch(2, 1)
    assert_rows(
        prediction_hits(spark, out).select("score_id", "event_id"),
        [(1, 1), (2, 2), (9, 9)],
    )


def test_skewed_join_key_is_split_across_tasks(
    spark, out, tmp_path, configure, monkeypatch
):
    configure(LARGE_TABLE_CONF)
    rows_per_task = []

    def make_stream(table_name, num_rows, **exprs):
        schema = spark.createDataFrame([], TABLES[table_name]).schema
        columns = [
            expr(exprs.get(field.name, "NULL")).cast(field.dataType).alias(field.name)
            for field in schema
        ]
        spark.range(0, num_rows, numPartitions=12).select(*columns).write.parquet(
            str(tmp_path / table_name)
        )
        return read_table_stream(spark, str(tmp_path / table_name), table_name)

    def count_rows_per_task(table, df, folder):
        rows_per_task.extend(
            df.withColumn("task", spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
            .value_counts()
        )

    monkeypatch.setattr(PartitionedTable, "replace_partitions", count_rows_per_task)
    scores_df = make_stream(
        "model_score",
        5_000,
        subscriber_id="id",
        model="'topup'",
        version="'V2.1'",
        pred_ymd="20240110",
    )
    skewed_id_expr = "if(id % 3 = 0, 0, id % 5000)"
    topups_df = make_stream(
        "recharge",
        120_000,
        event_id="xxhash64(id)",
        subscriber_id=skewed_id_expr,
        ts="'2024-01-12'",
    )
    start_prediction_hits_stream(scores_df, topups_df, out).awaitTermination()
    assert sum(rows_per_task) == 120_000
    assert max(rows_per_task) < 120_000 / 8


def test_pairs_in_windows_uses_sort_merge_join_even_for_small_inputs(frame):
    scores_df = frame(
        "score_id bigint, subscriber_id bigint, pred_ymd int",
        (1, 1, 20240110),
        (2, 2, 20240110),
    )
    topups_df = frame(
        TABLES["recharge"],
        *[(day, 1, datetime(2024, 1, day)) for day in (9, 10, 15, 16)],
    )
    pairs_df = pairs_in_windows(scores_df, topups_df).select("score_id", "event_id")
    assert_rows(pairs_df, [(1, 10), (1, 15)])
    plan = pairs_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "HashJoin" not in plan


def test_topups_outside_all_windows_are_not_joined_until_prediction_arrives(
    spark, frame, out, tmp_path, monkeypatch
):
    def run_and_get_joined_ids(score_day, *topup_days):
        joined_ids = set()

        def record_and_join(scores_df, topups_df):
            joined_ids.update(topup.event_id for topup in topups_df.collect())
            return pairs_in_windows(scores_df, topups_df)

        monkeypatch.setattr(
            "linecycle.streaming.predictions.pairs_in_windows", record_and_join
        )
        rows_by_table = {
            "model_score": [
                (score_day, "topup", 1, 202401, 20240100 + score_day, 1, "V2.1")
            ],
            "recharge": [(day, 1, datetime(2024, 1, day)) for day in topup_days],
        }
        for table_name, rows in rows_by_table.items():
            frame(TABLES[table_name], *rows).write.mode("append").parquet(
                str(tmp_path / table_name)
            )
        streams = [
            read_table_stream(spark, str(tmp_path / table_name), table_name)
            for table_name in rows_by_table
        ]
        start_prediction_hits_stream(*streams, out).awaitTermination()
        return joined_ids

    assert run_and_get_joined_ids(10, 9, 10, 16, 25) == {10}
    assert run_and_get_joined_ids(20, 8, 15, 17, 26) == {15, 25}
    assert_rows(
        prediction_hits(spark, out).select("score_id", "event_id"),
        [(10, 10), (10, 15), (20, 25)],
    )


def test_daily_log_writes_batch_and_returns_days_in_single_pass(spark, out):
    log = DailyAppendLog("log", "id bigint")
    rows_read = spark.sparkContext.accumulator(0)
    rows = [(i, i % 3) for i in range(90)]
    counting_rdd = spark.sparkContext.parallelize(rows, 2).map(
        lambda row: rows_read.add(1) or row
    )
    days = log.append(counting_rdd.toDF("id bigint, day int"), out, 0)
    assert (rows_read.value, days) == (90, {0, 1, 2})
    assert_rows(log.rows_before(spark, out, 1, days), rows)


def test_daily_log_coalesces_small_partitions_and_splits_large_ones(
    spark, out, configure
):
    configure(LARGE_TABLE_CONF)
    df = spark.range(0, 120_000, numPartitions=12).selectExpr(
        "xxhash64(id) AS id", "int(id % 1000 = 0) AS day"
    )
    assert DailyAppendLog("log", "id bigint").append(df, out, 0) == {0, 1}
    large_day_files, small_day_files = (
        list(Path(out).glob(f"log/day={day}/*/*.parquet")) for day in (0, 1)
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in large_day_files) < 120_000 / 8
    )
    assert len(small_day_files) == 1


def test_small_batch_spanning_many_days_is_written_by_multiple_tasks(
    spark, out, match, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionNum": "4"})
    original_conf = spark.conf.getAll
    match([], [_make_topup_row(i, i, i % 31 + 1) for i in range(20_000)])
    files = list(Path(out).glob("seen_topups/*/*/*.parquet"))
    assert len({path.name.split("-")[1] for path in files}) > 1
    assert spark.conf.getAll == original_conf


def test_empty_inputs_null_keys_and_duplicate_ids_follow_inner_join_semantics(
    spark, out, match
):
    match([], [])
    match(
        [
            _make_score_row(1, 1, 10),
            _make_score_row(1, 1, 10),
            _make_score_row(2, None, 10),
            _make_score_row(3, 1, None),
        ],
        [],
    )
    match(
        [],
        [
            _make_topup_row(1, 1, 12),
            _make_topup_row(2, None, 12),
            _make_topup_row(3, 1, None),
            _make_topup_row(4, 2, 12),
            _make_topup_row(4, 2, 12),
        ],
    )
    match(
        [_make_score_row(4, 2, 12), _make_score_row(5, None, 12)],
        [_make_topup_row(5, 2, None)],
    )
    assert_rows(
        prediction_hits(spark, out).select("score_id", "event_id"),
        [(1, 1), (1, 1), (4, 4), (4, 4)],
    )


def test_replaying_batch_that_failed_after_writes_is_idempotent(
    spark, out, match, monkeypatch
):
    original_replace_partitions = PartitionedTable.replace_partitions

    def write_then_fail(*args):
        original_replace_partitions(*args)
        raise RuntimeError("stopped by the test")

    match([_make_score_row(1, 1, 10)], [_make_topup_row(1, 1, 12)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(PartitionedTable, "replace_partitions", write_then_fail)
        match([_make_score_row(2, 1, 11)], [_make_topup_row(2, 1, 12)])
    match([_make_score_row(3, 1, 11)], [_make_topup_row(3, 1, 13)])
    expected = [
        (score_id, event_id) for score_id in (1, 2, 3) for event_id in (1, 2, 3)
    ]
    assert_rows(prediction_hits(spark, out).select("score_id", "event_id"), expected)


def test_query_with_trigger_interval_keeps_processing_new_data(
    spark, rough, out, deliver
):
    query = keep_last_recharges(
        deliver("recharge", 0), out, every="1 second", state_partitions=2
    )
    try:
        for batch_index in range(1, NUM_BATCHES):
            deliver("recharge", batch_index)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    total_recharges = (
        LAST_RECHARGES.read(spark, out).groupBy().sum("recharges").first()[0]
    )
    assert total_recharges == Warehouse(spark, rough).table("recharge").count()


def test_upsert_table_reads_from_latest_snapshot_and_expires_old_versions(
    spark, frame, out
):
    table = UpsertTable("live", "key int, value int", key=("key",), whole_every=2)
    for batch_id in range(7):
        table.upsert(
            frame(
                table.schema, (None, batch_id), (0, batch_id), (batch_id + 1, batch_id)
            ),
            out,
            batch_id,
        )
    table.upsert(frame(table.schema), out, 7)
    assert_rows(
        table.read(spark, out),
        [(None, 6), (0, 6), *[(batch_id + 1, batch_id) for batch_id in range(7)]],
    )
    assert {
        Path(path).parents[1].name for path in table.read(spark, out).inputFiles()
    } == {"batch=6"}
    assert len(list(Path(out, "live").iterdir())) == 4
    assert_rows(
        table.rows_before(6, out, keys=frame("key int", (0,), (1,), (7,))),
        [(0, 5), (1, 0)],
    )


def test_upsert_table_read_fails_on_missing_batch(spark, frame, out):
    table = UpsertTable("live", "key int, value int", key=("key",))
    for batch_id in (0, 2):
        table.upsert(frame(table.schema, (batch_id, batch_id)), out, batch_id)
    with pytest.raises(ExpectationError, match=r"lacks the batches \[1\]"):
        table.read(spark, out)


def test_key_lookup_reads_only_matching_buckets(frame, out):
    table = UpsertTable("live", "key int, value int", key=("key",), buckets=8)
    table.upsert(frame(table.schema, *[(key, -key) for key in range(100)]), out, 0)
    # Corrupt every bucket without the lookup key so that the read fails unless they are pruned.
    for bucket_dir in Path(out).glob("live/*/*/bucket=*"):
        if 7 not in pq.read_table(bucket_dir)["key"].to_pylist():
            for path in bucket_dir.glob("*.parquet"):
                path.write_bytes(b"unreadable")
    assert_rows(table.rows_before(1, out, keys=frame("key int", (7,))), [(7, -7)])
