"""Tests for warehouse reads and for writing CSV files, tables and intermediate results."""

import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from linecycle.functions.spans import DateRange
from linecycle.operators.expectations import ExpectationError, require_count
from linecycle.plans.exploration.profiles import line_sample
from linecycle.plans.postpaid.accounts import billing_summary
from linecycle.plans.postpaid.contacts import complaint_recurrence
from linecycle.plans.prepaid.activity import last_traffic_day
from linecycle.plans.topup.features import build_cycle_base, topup_training_set
from linecycle.sources.delimited import export_csv, read_csv
from linecycle.sources.folders import (
    SHARED_FOLDER_SETTING,
    VERSIONS_FOLDER,
    delete_materialized,
    exists,
    materialize,
    cleanup_scratch_folders,
    new_scratch_path,
    get_shared_folder,
    staged,
)
from linecycle.sources.schemas import (
    EVENT_PERIOD,
    EVENT_TIME_COLUMNS,
    EVENT_YMD,
    TABLES,
)
from linecycle.sources.tables import PartitionedTable, replace_table
from linecycle.sources.warehouse import Warehouse
from linecycle.vocabulary import LINE_ID
from tests.support.results import assert_rows, collect_sorted_rows

HISTORY_TABLE = PartitionedTable(
    "history", "name string, period int", stored_by=("period",)
)


@pytest.mark.parametrize("sep", [",", ";", "|", "\t"])
def test_csv_round_trip_preserves_arbitrary_text(frame, out, sep):
    # Fuzz with the characters that delimited formats are most likely to drop or corrupt.
    rng, tokens = random.Random(6), [
        *",;|\t\"\\\n\r #'aé📵\ufeff\x00",
        "NULL",
        "\r\n",
        '""',
    ]
    random_texts = [
        "".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(900)
    ]
    texts = [None, "", *tokens, "x" * 50_000, *random_texts]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        (text, 2**63 - 1 - i, timestamp, 0.1 * i, rng.choice(texts))
        for i, text in enumerate(texts)
    ]
    df = frame(
        "first string, id bigint, ts timestamp_ntz, amount double, last string",
        *rows,
        (None,) * 5,
    )
    assert collect_sorted_rows(
        export_csv(df, out, "notes", sep)
    ) == collect_sorted_rows(df)


def test_export_csv_overwrites_only_its_previous_output(frame, out):
    other_df = export_csv(frame("name string", ("kept",)), out, "other")
    export_csv(
        frame("period int, name string", (1, "old"), (2, "old")),
        out,
        "list",
        split_by="period",
    )
    assert_rows(
        export_csv(
            frame("period int, name string", (2, "new")), out, "list", split_by="period"
        ),
        [(2, "new")],
    )
    assert [path.name for path in Path(out, "list.csv").glob("period=*")] == [
        "period=2"
    ]
    assert_rows(other_df, [("kept",)])


@pytest.mark.parametrize(
    "text",
    ["amount,id\n1,2\n", "id,amount\n1,much\n"],
    ids=["wrong header", "wrong type"],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "sheet.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "id int, amount double").collect()


def test_read_csv_splits_large_file_without_losing_rows(spark, tmp_path, configure):
    rows = [(row_id, f"line {row_id}") for row_id in range(20_000)]
    (tmp_path / "sheet.csv").write_text(
        "id,name\r\n" + "".join(f"{row_id},{name}\r\n" for row_id, name in rows)
    )
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    df = read_csv(spark, str(tmp_path), "id int, name string")
    assert df.rdd.getNumPartitions() > 4 and collect_sorted_rows(df) == rows


def test_read_csv_requires_multiline_for_embedded_newlines(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text('name,id\n"a\nb",1\n')
    assert_rows(
        read_csv(spark, str(tmp_path), "name string, id int", multiline=True),
        [("a\nb", 1)],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "name string, id int").collect()


@pytest.mark.parametrize("publish", [replace_table, export_csv])
def test_failed_write_or_validation_preserves_published_data(spark, out, publish):
    published_df = publish(spark.range(3), out, "result")
    with pytest.raises(Exception, match="lost"):
        publish(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
            out,
            "result",
        )
    with pytest.raises(ExpectationError):
        publish(
            spark.range(5),
            out,
            "result",
            check=lambda staged_df: require_count(staged_df, 4, "result"),
        )
    assert_rows(published_df, [(0,), (1,), (2,)])
    assert_rows(publish(spark.range(1), out, "result"), [(0,)])
    assert len(list(Path(out, VERSIONS_FOLDER).glob("*.replaced"))) == 1


def test_failed_swap_restores_published_table(spark, out):
    replace_table(spark.range(3), out, "result")
    # Nothing is written to the staging path, so the rename fails after the existing table has been moved to its backup.
    with pytest.raises(Exception, match="draft"), staged(spark, f"{out}/result"):
        pass
    assert_rows(spark.read.parquet(f"{out}/result"), [(0,), (1,), (2,)])


def test_delete_materialized_only_deletes_intermediate_results(spark, out):
    materialized_df = materialize(spark.range(5))
    published_df = replace_table(spark.range(3), out, "result")
    delete_materialized(materialized_df)
    assert not exists(spark, materialized_df.inputFiles()[0])
    with pytest.raises(KeyError):
        delete_materialized(published_df)


def test_replace_partition_overwrites_or_empties_partition(spark, frame, out):
    assert HISTORY_TABLE.read(spark, out).isEmpty()
    HISTORY_TABLE.replace_partitions(
        frame("name string, period int", ("a", 1), ("b", 2), ("c", 3)), out
    )
    HISTORY_TABLE.replace_partition(
        frame("name string, period int", ("new", 2)), out, period=2
    )
    HISTORY_TABLE.replace_partition(frame("name string, period int"), out, period=3)
    assert_rows(HISTORY_TABLE.read(spark, out), [("a", 1), ("new", 2)])
    assert [
        HISTORY_TABLE.has_partition(spark, out, period=period) for period in (3, 4)
    ] == [True, False]


def test_failed_write_leaves_partition_unchanged(spark, frame, out):
    HISTORY_TABLE.replace_partitions(frame("name string, period int", ("old", 1)), out)
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, 'new', raise_error('lost')) AS name", "1 AS period"
    )
    with pytest.raises(Exception, match="lost"):
        HISTORY_TABLE.replace_partitions(failing_df, out)
    assert_rows(HISTORY_TABLE.read(spark, out), [("old", 1)])


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_cleanup_preserves_published_tables(spark, out):
    scratch_path = new_scratch_path(spark)
    replace_table(spark.range(1), scratch_path, "trial")
    published_df = replace_table(spark.range(3), out, "result")
    cleanup_scratch_folders(spark)
    assert not exists(spark, scratch_path)
    assert exists(spark, get_shared_folder(spark))
    assert published_df.count() == 3


def test_job_accepts_tables_as_dataframes(spark, rough):
    tables = {"bill": spark.read.parquet(f"{rough}/bill.parquet")}
    assert_rows(
        billing_summary(spark, tables),
        collect_sorted_rows(billing_summary(spark, Path(rough))),
    )


def test_tables_bucketed_by_line_id_join_without_shuffle(
    spark, rough, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bucketed_tables = {}
    for name in ("subscriber_month", "voice_day", "data_day"):
        writer = Warehouse(spark, rough).table(name).write.bucketBy(4, LINE_ID)
        writer.saveAsTable(f"bucketed_{name}", path=str(tmp_path / name))
        bucketed_tables[name] = spark.table(f"bucketed_{name}")
    last_traffic_day(spark, bucketed_tables).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows(
        last_traffic_day(spark, bucketed_tables),
        collect_sorted_rows(last_traffic_day(spark, rough)),
    )


def test_scans_use_date_filter_pushdown_and_column_pruning(spark, rough, capsys):
    topup_training_set(spark, rough, [date(2024, 3, 2)]).explain("formatted")
    build_cycle_base(Warehouse(spark, rough), [date(2024, 3, 2)]).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ymd,20240226), LessThanOrEqual(ymd,20240301)" in plan
    assert (
        "GreaterThanOrEqual(ts,2024-01-27T00:00), LessThan(ts,2024-03-03T00:00)" in plan
    )
    assert (
        "ReadSchema: struct<subscriber_id:bigint,ymd:int,service:string,bytes_total:bigint>"
        in plan
    )


@pytest.mark.parametrize("stored_by", [EVENT_PERIOD, EVENT_YMD])
def test_date_range_prunes_event_partitions(spark, rough, tmp_path, stored_by):
    unpartitioned = Warehouse(spark, rough)
    date_range = DateRange(date(2024, 2, 27), date(2024, 3, 2))
    start, end = (202402, 202403) if stored_by == EVENT_PERIOD else (20240227, 20240302)
    for name in EVENT_TIME_COLUMNS:
        _write_partitioned_by_date(rough, name, stored_by, tmp_path)
        # Corrupt every partition outside the date range so that the read fails unless they are pruned.
        files = tmp_path.glob(f"{name}.parquet/*/*")
        corrupt_files = [
            path
            for path in files
            if not start <= int(path.parent.name.partition("=")[2]) <= end
        ]
        for path in corrupt_files:
            path.write_bytes(b"unreadable")
        assert (
            corrupt_files
            and collect_sorted_rows(Warehouse(spark, tmp_path).table(name, date_range))
            == collect_sorted_rows(unpartitioned.table(name, date_range))
            != []
        )


def test_jobs_return_same_results_on_date_partitioned_events(spark, rough, tmp_path):
    for name in TABLES:
        if name in EVENT_TIME_COLUMNS:
            _write_partitioned_by_date(rough, name, EVENT_PERIOD, tmp_path)
        else:
            (tmp_path / f"{name}.parquet").symlink_to(f"{rough}/{name}.parquet")
    # The top-up feature lookback starts in late December, so corrupt November's file to verify that it is pruned.
    (november_file,) = tmp_path.glob(f"recharge.parquet/{EVENT_PERIOD}=202311/*")
    november_file.write_bytes(b"unreadable")
    for job in (topup_training_set, billing_summary, complaint_recurrence):
        assert_rows(job(spark, tmp_path), collect_sorted_rows(job(spark, rough)))


def _write_partitioned_by_date(
    source_dir: str, table_name: str, partition_col: str, output_dir: Path
) -> None:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    dates = pc.strftime(
        table[EVENT_TIME_COLUMNS[table_name]],
        "%Y%m" if partition_col == EVENT_PERIOD else "%Y%m%d",
    )
    pq.write_to_dataset(
        table.append_column(partition_col, dates),
        output_dir / f"{table_name}.parquet",
        [partition_col],
    )


def test_check_schemas_detects_missing_column(spark, rough, tmp_path):
    Warehouse(spark, rough).check_schemas(*TABLES)
    Warehouse(spark, rough).table("recharge").drop("amount").write.parquet(
        str(tmp_path / "recharge.parquet")
    )
    with pytest.raises(ExpectationError, match="recharge: amount is missing"):
        Warehouse(spark, tmp_path).check_schemas("recharge")


def test_warehouse_reads_table_partitioned_by_month(spark, rough, tmp_path):
    Warehouse(spark, rough).movements().write.partitionBy("period").parquet(
        str(tmp_path / "subscriber_month.parquet")
    )
    Warehouse(spark, tmp_path).check_schemas("subscriber_month")
    assert (
        Warehouse(spark, tmp_path).movements().columns
        == Warehouse(spark, rough).movements().columns
    )
    assert_rows(
        line_sample(spark, tmp_path, size=50),
        collect_sorted_rows(line_sample(spark, rough, size=50)),
    )
