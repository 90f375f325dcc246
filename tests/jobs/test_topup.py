"""Tests for the top-up model, from training to score publishing."""

import logging
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, raise_error

from linecycle.ml.classifier import Classifier
from linecycle.ml.metrics import CONFUSION_CELLS
from linecycle.plans import defaults
from linecycle.plans.topup.daily import DAILY_SCORES, topup_daily_scoring
from linecycle.plans.topup.features import (
    FEATURES,
    INPUT_TABLES,
    MAX_CYCLES,
    topup_training_set,
)
from linecycle.plans.topup.model import (
    load_model,
    topup_feature_importance,
    topup_model_training,
    topup_model_validation,
    topup_smote_rows,
    topup_validation_by_cycle,
)
from linecycle.plans.topup.publishing import PUBLISHED_SCORES, publish_result_files
from linecycle.sources.warehouse import Warehouse
from linecycle.statements import load_sql
from linecycle.vocabulary import LINE_ID
from tests.support.results import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
)

RESULT_HEADER = (
    "score_id,subscriber_id,pred_ymd,version,prediction,probability,amount\n"
)


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return str(tmp_path_factory.mktemp("topup"))


@pytest.fixture(scope="module")
def trained(spark, large_sample, home):
    """Train a model, save it under ``home`` and return the scored train and test rows."""
    return topup_model_training(spark, large_sample, out=home).toPandas()


def _compute_auc(scored: pd.DataFrame) -> float:
    is_positive = scored["label"] == 1
    rank_sum = scored["probability"].rank()[is_positive].sum()
    return (rank_sum / is_positive.sum() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_features_match_sql_across_year_end_and_leap_day(spark, rough):
    days = [date(2023, 12, 30), date(2024, 1, 2), date(2024, 3, 1)]
    run_days = ", ".join(f"(DATE '{day}')" for day in days)
    sql = f"WITH run_days (d) AS (VALUES {run_days}) FROM ({load_sql('labelled_topup_features')})"
    assert_matches_sql(topup_training_set(spark, rough, days), sql, rough)


def test_disabling_max_cycles_only_adds_rows_above_limit(spark, sample):
    uncapped = topup_training_set(spark, sample, max_cycles=None)
    assert not uncapped.where(col("cycles") > MAX_CYCLES).isEmpty()
    assert_matches_sql(
        uncapped.where(col("cycles") <= MAX_CYCLES),
        load_sql("topup_training_set"),
        sample,
    )


def test_training_returns_every_labelled_row_once(trained, large_sample, home):
    sql = (
        f"SELECT subscriber_id, pred_ymd, label FROM ({load_sql('topup_training_set')})"
    )
    _, labelled = run_sql(sql, large_sample)
    assert sorted(
        trained[[LINE_ID, "pred_ymd", "label"]].itertuples(index=False)
    ) == sorted(labelled)
    assert (trained["split"] == "train").mean() == pytest.approx(0.7, abs=0.04)
    assert trained["probability"].between(0, 1).all()
    assert (trained["prediction"] == (trained["probability"] > 0.5)).all()

    report = pd.concat(
        map(pd.read_csv, Path(home).glob("models/topup/V2.1/test_confusion.csv/*.csv"))
    )
    test_df = trained[trained["split"] == "test"]
    assert report.set_index("cell").loc["TP", "pct"] == pytest.approx(
        100 * (test_df.label & test_df.prediction).mean()
    )


def test_saved_model_meets_auc_threshold_on_out_of_time_data(
    spark, large_sample, home, trained
):
    holdout_df = topup_training_set(
        spark, large_sample, [date(2024, 3, day) for day in range(16, 21)]
    )
    scored = load_model(spark, "V2.1", home).score(holdout_df).toPandas()
    assert len(scored) > 2_000 and _compute_auc(scored) > 0.62
    assert _compute_auc(trained[trained["split"] == "test"]) > 0.6


def test_training_refuses_to_overwrite_existing_version(
    spark, large_sample, home, trained
):
    with pytest.raises(FileExistsError):
        topup_model_training(spark, large_sample, out=home)


def test_scoring_raises_for_unknown_version(spark, large_sample, home, trained):
    with pytest.raises(FileNotFoundError):
        topup_daily_scoring(spark, large_sample, version="V9", out=home)


def test_validation_reports_both_classes_per_day(spark, large_sample, home, trained):
    days = [*defaults.VALIDATION_DAYS, date(2030, 1, 1)]
    report = topup_model_validation(spark, large_sample, days, out=home).toPandas()
    per_day = report.groupby("pred_ymd")
    assert per_day["label"].apply(sorted).tolist() == [[0, 1]] * 3
    assert per_day["support"].sum().tolist() == per_day["predicted"].sum().tolist()
    assert (per_day["recall"].mean() > 0.54).tolist() == [True, True, False]
    assert not report.isna().any(axis=None)


def test_validation_by_cycle_counts_every_scored_line(spark, rough, home, trained):
    validation_df = topup_training_set(
        spark, rough, defaults.VALIDATION_DAYS, max_cycles=None
    )
    scored = load_model(spark, "V2.1", home).score(validation_df).toPandas()
    expected = []
    for cycles, lines in scored.groupby("cycles"):
        for cell, (label, prediction) in CONFUSION_CELLS.items():
            cell_mask = (lines["label"] == label) & (lines["prediction"] == prediction)
            expected.append((cycles, cell, cell_mask.sum(), 100 * cell_mask.mean()))
    assert len(expected) > len(CONFUSION_CELLS)
    assert_rows(topup_validation_by_cycle(spark, rough, out=home), expected)


def test_feature_importances_are_ranked_and_sum_to_one(spark, home, trained):
    ranked = topup_feature_importance(spark, out=home).toPandas().sort_values("place")
    assert sorted(ranked["feature"]) == sorted(FEATURES) and ranked[
        "place"
    ].tolist() == list(range(1, 10))
    assert ranked["importance"].is_monotonic_decreasing and ranked[
        "importance"
    ].sum() == pytest.approx(1)


def test_partially_saved_model_is_ignored_and_retraining_is_deterministic(
    spark, large_sample, home, trained, out
):
    def fail_during_save(_, path):
        Path(path, "metadata").mkdir(parents=True)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Classifier, "save", fail_during_save)
        topup_model_training(spark, large_sample, out=out)
    with pytest.raises(FileNotFoundError):
        topup_feature_importance(spark, out=out)
    topup_model_training(spark, large_sample, out=out)
    assert_rows(
        topup_feature_importance(spark, out=out),
        collect_sorted_rows(topup_feature_importance(spark, out=home)),
    )


def test_daily_scoring_is_incremental_and_idempotent(
    spark, sample, home, trained, caplog
):
    caplog.set_level(logging.INFO, "linecycle")
    previous_day_rows = collect_sorted_rows(
        topup_daily_scoring(spark, sample, date(2024, 3, 19), out=home)
    )
    first_run = collect_sorted_rows(topup_daily_scoring(spark, sample, out=home))
    second_run = topup_daily_scoring(spark, sample, out=home)
    assert_rows(second_run, first_run)
    assert_rows(DAILY_SCORES.read(spark, home), previous_day_rows + first_run)
    assert f"{len(first_run)} rows published" in caplog.text

    sql = f"SELECT {LINE_ID}, last_amount AS amount, cycles, days_expired FROM ({load_sql('topup_feature_table')})"
    assert_matches_sql(
        second_run.select(LINE_ID, "amount", "cycles", "days_expired"), sql, sample
    )
    assert second_run.where(
        "probability != 50 AND prediction != int(probability > 50)"
    ).isEmpty()
    scored = load_model(spark, "V2.1", home).score(
        topup_training_set(spark, sample, [defaults.RUN_DAY])
    )
    expected = [
        (line_id, round(100 * prob))
        for line_id, prob in collect_sorted_rows(scored.select(LINE_ID, "probability"))
    ]
    assert_rows(second_run.select(LINE_ID, "probability"), expected)
    stages = {
        path.name.removesuffix(".csv")
        for path in Path(home, "topup_runs", "20240320").glob("*.csv")
    }
    assert stages == {"base", "voice", "data", "packages", "features", "results_V2.1"}

    tables = {name: Warehouse(spark, sample).table(name) for name in INPUT_TABLES}
    tables["voice_day"] = tables["voice_day"].withColumn(
        "calls", raise_error("unreadable").cast("int")
    )
    with pytest.raises(Exception, match="unreadable"):
        topup_daily_scoring(spark, tables, out=home)
    assert_rows(DAILY_SCORES.read(spark, home), previous_day_rows + first_run)


def test_training_with_oversampling_returns_no_synthetic_rows(
    spark, large_sample, trained
):
    scored = topup_model_training(spark, large_sample, oversample=True).toPandas()
    assert (
        len(scored.merge(trained, on=[LINE_ID, "pred_ymd", "label", "split"]))
        == len(scored)
        == len(trained)
    )
    assert _compute_auc(scored[scored["split"] == "test"]) > 0.6


def test_empty_warehouse_produces_no_scores(spark, empty, out):
    topup_model_training(spark, empty, out=out)
    assert topup_daily_scoring(spark, empty, out=out).isEmpty()


def test_smote_interpolates_between_nearest_neighbours_and_balances_classes(
    spark, large_sample
):
    original = (
        topup_training_set(spark, large_sample)
        .toPandas()
        .set_index([LINE_ID, "pred_ymd"])
    )
    synthetic = topup_smote_rows(spark, large_sample).toPandas()
    assert pd.concat([original["label"], synthetic["label"]]).mean() == 0.5
    assert sorted(synthetic["synthetic_no"]) == list(range(1, len(synthetic) + 1))

    minority = original.loc[
        original["label"] == synthetic["label"][0], FEATURES
    ].astype(float)
    parents, neighbours = (
        list(zip(synthetic[f"{role}_id"], synthetic[f"{role}_ymd"]))
        for role in ("parent", "neighbour")
    )
    assert all(parent != neighbour for parent, neighbour in zip(parents, neighbours))
    start = minority.loc[parents].to_numpy()
    end = minority.loc[neighbours].to_numpy()
    assert np.allclose(
        synthetic[FEATURES], start + synthetic[["weight"]].to_numpy() * (end - start)
    )
    fifth_nearest_sq_dist = np.sort(
        ((start[:, None] - minority.to_numpy()) ** 2).sum(axis=2), axis=1
    )[:, 5]
    assert (((end - start) ** 2).sum(axis=1) <= fifth_nearest_sq_dist).all()


@pytest.mark.parametrize("runs", [["first", "second"], ["second", "first", "second"]])
def test_publishing_is_order_independent_and_idempotent(spark, tmp_path, out, runs):
    result_files = {
        "first": "1,7,20231231,V2,0,10,500\n2,7,20240101,V2,0,20,500\n5,8,20240101,V2,1,999,\n",
        "second": "3,7,20240101,V2,1,,600\n4,8,20240101,V2,0,30,500\n6,8,20240101,v2,0,40,500\n",
    }
    for name, rows in result_files.items():
        (tmp_path / name).write_text(RESULT_HEADER + rows)
    for name in runs:
        published = publish_result_files(spark, [str(tmp_path / name)], out)
    expected = [
        (7, 20231231, "V2", 202312, 1, 0, 10.0, 500.0),
        (7, 20240101, "V2", 202401, 3, 1, None, 600.0),
        (8, 20240101, "V2", 202401, 5, 1, 999.0, None),
        (8, 20240101, "v2", 202401, 6, 0, 40.0, 500.0),
    ]
    assert_rows(published, expected)


def test_publishing_rewrites_only_affected_partitions_and_only_on_success(
    spark, tmp_path, out
):
    result_file = tmp_path / "delivery"
    result_file.write_text(
        RESULT_HEADER + "1,7,20231231,V2,0,10,500\n2,7,20240101,V2,0,20,500\n"
    )
    december_file, january_file = sorted(
        publish_result_files(spark, [str(result_file)], out).inputFiles()
    )

    # Simulate a truncated result file.
    result_file.write_text(RESULT_HEADER + "3,8,20240101,V2,1,90,500\n4,9,20240101,V2")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish_result_files(spark, [str(result_file)], out)
    assert sorted(PUBLISHED_SCORES.read(spark, out).inputFiles()) == [
        december_file,
        january_file,
    ]

    result_file.write_text(
        RESULT_HEADER + "3,8,20240101,V2,1,90,500\n4,9,20240101,V2,0,5,500\n"
    )
    published = publish_result_files(spark, [str(result_file)], out)
    assert december_file in published.inputFiles()
    assert_rows(published.select("score_id"), [(1,), (2,), (3,), (4,)])
