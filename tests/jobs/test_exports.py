"""Tests for the files and tables that jobs write."""

from pathlib import Path

import pandas as pd
import pytest

from linecycle.plans.balances.loading import load_expiry_sheets
from linecycle.plans.balances.report import balance_expiry_report
from linecycle.plans.campaigns.customer_view import prepaid_customer_360
from linecycle.plans.campaigns.lists import (
    online_device_sales,
    retention_campaign_followup,
)
from linecycle.plans.campaigns.popups import popup_migration_audience
from linecycle.plans.migration.assistance import assisted_migration
from linecycle.plans.migration.value import migration_table
from linecycle.plans.ports.riders import flagged_client_export, rider_client_profile
from linecycle.plans.ports.snapshot import (
    RIDER_SNAPSHOTS,
    port_recurrence_snapshot,
    rider_call_lists,
)
from linecycle.plans.prepaid.port_outs import port_out_profile
from linecycle.sources.warehouse import Warehouse
from linecycle.statements import load_sql
from linecycle.vocabulary import LINE_ID
from tests.support.results import assert_matches_sql, assert_rows, collect_sorted_rows


def _read_export(out: str, name: str, sep: str = ",") -> pd.DataFrame:
    """Read a CSV export with pandas, as a non-Spark consumer would."""
    parts = [
        pd.read_csv(path, sep=sep) for path in Path(out, f"{name}.csv").rglob("part-*")
    ]
    return pd.concat([part for part in parts if len(part)])


def test_expiry_sheet_load_quarantines_invalid_rows_and_is_idempotent(
    spark, tmp_path, out
):
    header = "period;subs_id;pre_balance;charge"
    (tmp_path / "january.csv").write_bytes(
        f"{header}\r\n202401;12.0;-5;5\r\n202401;12.0;-5;5\r\n".encode()
    )
    (tmp_path / "february.csv").write_text(
        f"{header}\n202402;13 ;;\n202402;TOTAL;-9;1\n202402;;-1;1\n"
    )
    for _ in range(2):
        loaded = load_expiry_sheets(spark, [f"{tmp_path}/*.csv"], out)
    assert_rows(
        loaded,
        [(202401, 12, -5.0, 5.0), (202401, 12, -5.0, 5.0), (202402, 13, None, None)],
    )
    quarantined = spark.read.parquet(f"{out}/expired_balances_set_aside")
    assert_rows(quarantined, [(202402, "TOTAL", -9.0, 1.0), (202402, None, -1.0, 1.0)])


def test_expiry_report_writes_enriched_detail_rows(spark, rough, out):
    expiry_count = (
        balance_expiry_report(spark, rough, out).groupBy().sum("expiries").first()[0]
    )
    assert (
        spark.read.parquet(f"{out}/expired_balances_enriched").count() == expiry_count
    )


def test_customer_360_is_fully_overwritten_with_refresh_timestamp(
    spark, rough, sample, out
):
    prepaid_customer_360(spark, sample, out=out)
    line_ids = collect_sorted_rows(
        prepaid_customer_360(spark, rough, out=out).select(LINE_ID)
    )
    stored = spark.read.parquet(f"{out}/prepaid_customer_360")
    assert_rows(stored.select(LINE_ID), line_ids)
    assert stored.select("refreshed_at").dropna().distinct().count() == 1


def test_rider_snapshots_are_overwritten_per_month_and_feed_call_lists(
    spark, rough, out
):
    january = collect_sorted_rows(
        port_recurrence_snapshot(spark, rough, 202401, out=out)
    )
    port_recurrence_snapshot(spark, rough, 202402, min_ports=2, out=out)
    february = collect_sorted_rows(
        port_recurrence_snapshot(spark, rough, 202402, out=out)
    )
    assert_rows(RIDER_SNAPSHOTS.read(spark, out), january + february)

    tables_without_ports = {"subscriber_month": Warehouse(spark, rough).movements()}
    assert_matches_sql(
        rider_call_lists(spark, tables_without_ports, out=out),
        load_sql("rider_call_lists"),
        rough,
    )


def test_flagged_client_export_reconciles_with_profile(spark, rough, out):
    export = flagged_client_export(spark, rough, out)
    keys = ["service", "movement", "region"]
    assert _read_export(out, "flagged_clients").columns.tolist() == export.columns
    assert_rows(
        export.groupBy(keys).count(),
        collect_sorted_rows(
            rider_client_profile(spark, rough).groupBy(keys).sum("total")
        ),
    )


def test_last_audience_batch_contains_remaining_rows(spark, sample, out):
    audience_size = popup_migration_audience(
        spark, sample, batch_size=20, out=out
    ).count()
    batch_sizes = (
        _read_export(out, "popup_migration_202312")["batch"].value_counts().to_dict()
    )
    assert (
        batch_sizes == {"G1": 20, "G2": 20, "G3": 20, "G4": audience_size - 60}
        and audience_size > 80
    )


def test_migration_exports_are_pipe_delimited_and_counts_reconcile(spark, rough, out):
    migrations = migration_table(spark, rough, out)
    assert _read_export(out, "migrations", "|").columns.tolist() == migrations.columns
    assert (
        _read_export(out, "migration_counts", "|")["prepaid_rows"].sum()
        == migrations.count()
    )


def test_assisted_migrations_are_counted_by_channel(spark, rough, out):
    expected = (
        assisted_migration(spark, rough, out).where("assisted = 'ASISTIDO'").count()
    )
    assert (
        _read_export(out, "assisted_migration_counts")
        .groupby("assisted")["migrations"]
        .sum()["ASISTIDO"]
        == expected
    )


def test_retention_export_has_uppercase_headers(spark, rough, out):
    columns = retention_campaign_followup(spark, rough, out=out).columns
    assert _read_export(out, "retention_followup_202312").columns.tolist() == [
        name.upper() for name in columns
    ]


@pytest.mark.parametrize("job", [port_out_profile, online_device_sales])
def test_small_monthly_export_writes_one_file_per_partition(spark, rough, out, job):
    partitions = [
        f"period={period}"
        for (period,) in collect_sorted_rows(
            job(spark, rough, out).select("period").distinct()
        )
    ]
    assert (
        sorted(
            path.parent.name
            for path in Path(out, f"{job.__name__}.csv").glob("*/part-*")
        )
        == partitions
    )
