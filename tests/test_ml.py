"""Tests for training, scoring, evaluation, encoding and oversampling on synthetic data with a known signal."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import avg, col, expr, lit

from linecycle.functions.numbers import flag, deterministic_uniform
from linecycle.ml.classifier import (
    Classifier,
    count_by_label,
    fit_balanced,
    repartition_deterministically,
    random_forest,
)
from linecycle.ml.comparison import ESTIMATORS, compare_classifiers
from linecycle.ml.encoding import target_encode
from linecycle.ml.folds import score_out_of_fold, with_fold
from linecycle.ml.metrics import (
    classification_report,
    confusion_counts,
    confusion_matrix,
)
from linecycle.ml.oversampling import generate_synthetic_rows
from tests.support.results import assert_rows, collect_sorted_rows

FEATURE_COLUMNS = ["noise", "signal", "constant"]


@pytest.fixture(scope="module")
def planted(spark):
    """Return a dataset with about 10% positive labels, where ``signal`` tends to be higher for positives."""
    label = flag(deterministic_uniform(1, "id") < 0.1)
    signal = label + 2 * deterministic_uniform(2, "id")
    columns = {
        "label": label,
        "signal": signal,
        "noise": deterministic_uniform(3, "id"),
        "constant": lit(7),
    }
    return spark.range(3_000).withColumns(columns)


def _fit(df):
    class_counts = count_by_label(df)
    return fit_balanced(
        repartition_deterministically(df, ["id"], sum(class_counts.values())),
        FEATURE_COLUMNS,
        random_forest(1, 10, 4),
        class_counts,
    )


@pytest.fixture(scope="module")
def model(planted):
    return _fit(planted.where("id < 2000"))


def test_holdout_recall_exceeds_threshold_for_both_classes(planted, model):
    report_df = classification_report(
        confusion_counts(model.score(planted.where("id >= 2000")))
    )
    recalls = dict(report_df.select("label", "recall").collect())
    assert min(recalls.values()) > 0.55 and sum(recalls.values()) / 2 > 0.7


@pytest.mark.parametrize("learner", ESTIMATORS)
def test_uninformative_feature_gives_equal_class_probabilities(planted, learner):
    baseline_model = fit_balanced(
        planted, ["constant"], ESTIMATORS[learner](1), count_by_label(planted)
    )
    assert baseline_model.score(planted).first()["probability"] == pytest.approx(
        0.5, abs=0.01
    )


def test_signal_feature_has_highest_importance(model):
    importances = model.importances()
    assert importances["signal"] > 0.8 and importances["constant"] == 0
    assert sum(importances.values()) == pytest.approx(1)


def test_scores_are_unchanged_by_save_load_or_repartitioning(planted, model, out):
    expected = collect_sorted_rows(model.score(planted))
    model.save(out)
    assert_rows(Classifier.load(out).score(planted), expected)
    assert_rows(
        _fit(planted.where("id < 2000").repartition(7)).score(planted), expected
    )


@pytest.mark.parametrize(
    "kept, chance", [("label = 1", 1.0), ("label = 0", 0.0), ("false", 0.0)]
)
def test_predictions_are_constant_with_fewer_than_two_classes(
    planted, out, kept, chance
):
    _fit(planted.where(kept)).save(out)
    constant_model = Classifier.load(out)
    assert_rows(
        constant_model.score(planted).select("probability", "prediction").distinct(),
        [(chance, int(chance))],
    )
    assert constant_model.importances() == dict.fromkeys(FEATURE_COLUMNS, 0.0)


def test_metrics_include_class_with_zero_support(frame):
    counts = confusion_counts(
        frame("label int, prediction int", (1, 1), (1, 1), (1, 1), (1, 0))
    )
    assert_rows(
        confusion_matrix(counts),
        [("TP", 3, 75.0), ("FN", 1, 25.0), ("FP", 0, 0.0), ("TN", 0, 0.0)],
    )
    expected = [
        (0, 0, 1, 0, 0.0, 0.0, 0.0, 0.0, 0.75),
        (1, 4, 3, 3, 1.0, 0.75, 6 / 7, 75.0, 0.75),
    ]
    assert_rows(classification_report(counts), expected)


def test_single_class_folds_are_skipped(planted):
    single_positive_df = planted.withColumn("label", flag(col("id") == 0))
    expected = [
        (name, 3_000, 1, *[None] * 5, rank)
        for rank, name in enumerate(sorted(ESTIMATORS), 1)
    ]
    assert_rows(
        compare_classifiers(
            single_positive_df, ["id"], FEATURE_COLUMNS, folds=3, seed=1
        ),
        expected,
    )


def test_target_encode_replaces_categories_with_target_mean(frame):
    df = frame(
        "id int, a string, b string, y int",
        (1, "x", None, 1),
        (2, "x", "x", 0),
        (3, "X", None, 0),
    )
    expected = [(1, 0.5, 0.5, 1), (2, 0.5, 0.0, 0), (3, 0.0, 0.5, 0)]
    assert_rows(target_encode(df, ["a", "b"], "y"), expected)
    encoded_df = target_encode(df, ["a"], "y", learn_from=df.where("id = 1"))
    assert_rows(encoded_df.select("id", "a"), [(1, 1.0), (2, 1.0), (3, None)])


def test_oversampling_is_deterministic_and_covers_minority_rows(planted):
    synthetic_pdf = (
        generate_synthetic_rows(planted, ["id"], FEATURE_COLUMNS, seed=1)
        .selectExpr("parent.id", "weight", "signal")
        .toPandas()
    )
    repartitioned_pdf = (
        generate_synthetic_rows(planted.repartition(5), ["id"], FEATURE_COLUMNS, seed=1)
        .select("signal")
        .toPandas()
    )
    assert np.array_equal(
        np.sort(synthetic_pdf["signal"]), np.sort(repartitioned_pdf["signal"])
    )
    assert synthetic_pdf["id"].nunique() > 0.98 * count_by_label(planted)[1]
    assert synthetic_pdf["weight"].quantile([0.1, 0.5, 0.9]).tolist() == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.04
    )


@pytest.mark.parametrize("rare_rows, made_up", [(0, 0), (1, 0), (2, 6), (5, 0)])
def test_oversampling_requires_at_least_two_minority_rows(planted, rare_rows, made_up):
    df = planted.where("id < 10").withColumn("label", flag(col("id") >= rare_rows))
    assert (
        len(
            generate_synthetic_rows(df, ["id"], FEATURE_COLUMNS, seed=1)
            .dropna()
            .collect()
        )
        == made_up
    )


def _compute_out_of_fold(df):
    """Return out-of-fold scores indexed by ID. Half the rows get a unique ``kind`` category unseen in other folds."""
    features_df = df.withColumn("kind", expr("string(if(id % 2 = 0, id % 6, id))"))
    scored_df = score_out_of_fold(
        features_df,
        ["id"],
        [*FEATURE_COLUMNS, "kind"],
        ["kind"],
        LogisticRegression,
        folds=3,
        seed=5,
    )
    return scored_df.toPandas().set_index("id").sort_index()


def test_out_of_fold_scoring_has_no_label_leakage(planted):
    folds_df = with_fold(planted, ["id"], 3, 5)
    flipped_df = (
        folds_df.withColumn("label", expr("if(fold = 2, 1 - label, label)"))
        .drop("fold")
        .repartition(5)
    )
    before = _compute_out_of_fold(planted)
    after = _compute_out_of_fold(flipped_df)
    assert before["fold"].equals(after["fold"]) and set(before["fold"]) == {1, 2, 3}
    assert before["probability"].between(0, 1).all()
    max_diff_by_fold = (
        (before["probability"] - after["probability"])
        .abs()
        .groupby(before["fold"])
        .max()
    )
    assert (
        max_diff_by_fold[2] < 1e-6
        and min(max_diff_by_fold[1], max_diff_by_fold[3]) > 0.1
    )


def test_mean_out_of_fold_probability_matches_base_rate(planted):
    scored_df = score_out_of_fold(
        planted, ["id"], FEATURE_COLUMNS, [], LogisticRegression, folds=3, seed=5
    )
    base_rate, mean_probability = scored_df.agg(
        avg("label"), avg("probability")
    ).first()
    assert mean_probability == pytest.approx(base_rate, abs=0.02)


@pytest.mark.parametrize(
    ("kept", "probabilities"),
    [("label = 1", {1.0}), ("label = 0", {0.0}), ("id = 0", {0.0}), ("false", set())],
)
def test_out_of_fold_scoring_handles_single_class_or_empty_training_data(
    planted, kept, probabilities
):
    assert (
        set(_compute_out_of_fold(planted.where(kept))["probability"]) == probabilities
    )
