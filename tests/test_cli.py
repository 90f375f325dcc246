"""Tests for running jobs from the command line."""

from datetime import date, datetime
from pathlib import Path

import pytest

from linecycle.catalog import (
    discover_batch_jobs,
    get_job_summary,
    discover_streaming_jobs,
)
from linecycle.cli import build_parser, main
from linecycle.plans import defaults
from linecycle.sources.warehouse import Warehouse
from linecycle.streaming.topups import DAILY_TOTALS


def test_every_job_has_a_summary():
    jobs = {**discover_batch_jobs(), **discover_streaming_jobs()}
    assert {
        "topup_daily_scoring",
        "load_expiry_sheets",
        "keep_rider_alerts",
    } <= jobs.keys()
    assert [
        name
        for name, job in jobs.items()
        if not get_job_summary(job).endswith((".", "?"))
    ] == []


def test_readme_lists_every_job():
    readme = (
        Path(__file__).parent.parent.joinpath("README.md").read_text(encoding="utf-8")
    )
    assert [
        name
        for name in {**discover_batch_jobs(), **discover_streaming_jobs()}
        if f"| `{name}`" not in readme
    ] == []


def test_options_are_parsed_using_job_parameter_types():
    def parse(command):
        return build_parser().parse_args(
            [*command.split(), "--source", "in", "--out", "out"]
        )

    args = parse(
        "topup_model_training --days 2023-12-31 2024-01-01 --oversample --seed 7"
    )
    assert (args.days, args.oversample, args.seed) == (
        [date(2023, 12, 31), date(2024, 1, 1)],
        True,
        7,
    )
    assert args.version == defaults.TOPUP_MODEL_VERSION
    assert parse("prepaid_customer_360 --at 2024-01-02T03:04").at == datetime(
        2024, 1, 2, 3, 4
    )
    assert parse("topup_feature_table --max-cycles 2").max_cycles == 2


def test_out_option_is_required_for_jobs_that_write(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["migration_table", "--source", "in"])
    assert "--out" in capsys.readouterr().err


@pytest.mark.parametrize("month", ["202413", "20240131", "2024-01"])
def test_rejects_invalid_period(capsys, month):
    assert build_parser().parse_args(
        ["geo_port_out", "--source", "in", "--periods", "202312"]
    ).periods == [202312]
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["dealer_history", "--source", "in", "--period", month]
        )
    assert "invalid yyyymm value" in capsys.readouterr().err


def test_result_is_printed_or_saved(spark, rough, out, capsys):
    assert main(["table_columns", "--source", rough, "--table", "dealer"]) == 0
    assert "subchannel" in capsys.readouterr().out
    assert main(["line_sample", "--source", rough, "--size", "4", "--save", out]) == 0
    assert spark.read.parquet(out).count() == 4


def test_streaming_job_reads_source_directory_from_table_option(
    spark, rough, out, tmp_path
):
    topups_df = Warehouse(spark, rough).table("recharge")
    topups_df.write.parquet(str(tmp_path / "inbox"))
    assert (
        main(["keep_daily_totals", "--recharge", str(tmp_path / "inbox"), "--out", out])
        == 0
    )
    assert (
        DAILY_TOTALS.read(spark, out).groupBy().sum("recharges").first()[0]
        == topups_df.count()
    )


def test_validation_failure_returns_exit_code_one(spark, out, tmp_path, caplog):
    spark.range(1).write.parquet(str(tmp_path / "subscriber_month.parquet"))
    assert main(["topup_feature_table", "--source", str(tmp_path), "--out", out]) == 1
    assert "row_id is missing" in caplog.text
