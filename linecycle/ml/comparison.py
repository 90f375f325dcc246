"""Model selection for classifiers using cross-validation."""

from collections import Counter
from collections.abc import Callable, Mapping
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linecycle.ml.classifier import (
    fit_balanced,
    repartition_deterministically,
    random_forest,
)
from linecycle.ml.folds import count_labels_by_fold, with_fold
from linecycle.ml.metrics import classification_report, confusion_counts
from linecycle.session import run_concurrently
from linecycle.sources.tables import literal_table

ESTIMATORS: dict[str, Callable[[int], Estimator]] = {
    "logistic_regression": lambda seed: LogisticRegression(
        regParam=0.01, maxIter=50, tol=1e-4
    ),
    "random_forest": lambda seed: random_forest(seed, trees=50, depth=6),
    "gradient_boosting": lambda seed: GBTClassifier(
        maxIter=15, maxDepth=3, stepSize=0.2, seed=seed
    ),
}
METRICS = ("auc", "accuracy", "precision", "recall", "f1")
RESULT_SCHEMA = """model string, rows bigint, positives bigint, auc double, accuracy double, precision double,
    recall double, f1 double, place int"""


def compare_classifiers(
    df: DataFrame,
    key_cols: list[str],
    feature_cols: list[str],
    folds: int,
    seed: int,
    estimators: Mapping[str, Callable[[int], Estimator]] = ESTIMATORS,
) -> DataFrame:
    """Return one row per estimator with its mean cross-validation metrics and its AUC rank in ``place``.

    All estimators use the same folds, assigned from the seed and the unique key ``key_cols``. Class balancing applies
    only to the training split, which Spark's ``CrossValidator`` cannot do. A fold is skipped if its training or
    validation split has only one class; if all folds are skipped, the metrics are null.
    """
    folds_df = with_fold(df, key_cols, folds, seed)
    fold_counts = count_labels_by_fold(folds_df)
    totals = sum(fold_counts.values(), Counter())
    train_counts = {
        fold: totals - counts
        for fold, counts in fold_counts.items()
        if len(counts) == len(totals - counts) == 2
    }
    cv_metrics = _cross_validate(
        repartition_deterministically(folds_df, key_cols, totals.total()),
        feature_cols,
        train_counts,
        estimators,
        seed,
    )

    def average_metric(name: str, metric: str) -> float | None:
        return (
            fmean(cv_metrics[name, fold][metric] for fold in train_counts)
            if train_counts
            else None
        )

    ranking = sorted(
        estimators, key=lambda name: (-(average_metric(name, "auc") or 0), name)
    )
    results = [
        (
            name,
            totals.total(),
            totals[1],
            *[average_metric(name, metric) for metric in METRICS],
            rank,
        )
        for rank, name in enumerate(ranking, 1)
    ]
    return literal_table(df.sparkSession, results, RESULT_SCHEMA)


def _cross_validate(
    df: DataFrame,
    feature_cols: list[str],
    train_counts: Mapping[int, Counter],
    estimators: Mapping[str, Callable[[int], Estimator]],
    seed: int,
) -> dict[tuple[str, int], dict[str, float]]:
    """Return the metrics of each estimator on each fold in ``train_counts``, training on the remaining folds."""

    def run_trial(trial: tuple[str, int]) -> dict[str, float]:
        name, fold = trial
        model = fit_balanced(
            df.filter(col("fold") != fold),
            feature_cols,
            estimators[name](seed),
            train_counts[fold],
        )
        scored_df = model.score(df.filter(col("fold") == fold))
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scored_df
        )
        return {
            "auc": auc,
            **classification_report(confusion_counts(scored_df))
            .filter(col("label") == 1)
            .first()
            .asDict(),
        }

    trials = list(product(estimators, train_counts))
    df.persist()
    try:
        return dict(zip(trials, run_concurrently(df.sparkSession, run_trial, trials)))
    finally:
        df.unpersist()
