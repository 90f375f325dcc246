"""Cross-validation fold assignment and out-of-fold scoring."""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from linecycle.functions.numbers import deterministic_uniform
from linecycle.ml.classifier import fit_balanced, repartition_deterministically
from linecycle.ml.encoding import target_encode
from linecycle.operators.joins import stack
from linecycle.session import run_concurrently
from linecycle.sources.folders import materialize


def with_fold(df: DataFrame, key_cols: list[str], folds: int, seed: int) -> DataFrame:
    """Add ``fold``, uniform from 1 to ``folds`` and determined only by the seed and the unique key ``key_cols``."""
    return df.withColumn(
        "fold", (floor(deterministic_uniform(seed, *key_cols) * folds) + 1).cast("int")
    )


def count_labels_by_fold(df: DataFrame) -> defaultdict[int, Counter]:
    """Return the row count for each label in each fold."""
    fold_counts = defaultdict(Counter)
    for fold, label, count in df.groupBy("fold", "label").count().collect():
        fold_counts[fold][label] = count
    return fold_counts


def score_out_of_fold(
    df: DataFrame,
    key_cols: list[str],
    feature_cols: list[str],
    categorical_cols: Sequence[str],
    estimator_factory: Callable[[], Estimator],
    folds: int,
    seed: int,
) -> DataFrame:
    """Return each row's key columns, ``label``, ``fold`` and out-of-fold positive-class ``probability``.

    Features in ``categorical_cols`` are target-encoded on the training folds, and unseen categories get the mean
    training label, so a fold's labels never leak into its own predictions. If the training folds contain one class,
    the probability equals that label; if they are empty, it is 0. The input is scanned several times, so it should be
    backed by files.
    """
    if folds < 2:
        raise ValueError("scoring a fold by the others takes at least two folds")
    folds_df = with_fold(
        df.select(*key_cols, "label", *feature_cols), key_cols, folds, seed
    )
    fold_counts = count_labels_by_fold(folds_df)
    totals = sum(fold_counts.values(), Counter())
    train_counts = {fold: totals - fold_counts[fold] for fold in range(1, folds + 1)}

    def score_fold(fold: int) -> DataFrame:
        is_holdout = col("fold") == fold
        label_counts = train_counts[fold]
        base_rate = label_counts[1] / max(label_counts.total(), 1)
        encoded_df = (
            target_encode(
                folds_df, categorical_cols, "label", folds_df.filter(~is_holdout)
            )
            if categorical_cols
            else folds_df
        )
        cached_df = repartition_deterministically(
            encoded_df.fillna(base_rate, list(categorical_cols)),
            key_cols,
            totals.total(),
        ).persist()
        try:
            scored_df = fit_balanced(
                cached_df.filter(~is_holdout),
                feature_cols,
                estimator_factory(),
                label_counts,
            ).score(cached_df.filter(is_holdout))
            return materialize(
                scored_df.select(
                    *key_cols,
                    "label",
                    "fold",
                    _calibrate_to_base_rate(base_rate).alias("probability")
                )
            )
        finally:
            cached_df.unpersist()

    return stack(*run_concurrently(df.sparkSession, score_fold, train_counts))


def _calibrate_to_base_rate(base_rate: float) -> Column:
    """Use Bayes' rule to adjust ``probability`` from a balanced prior to a positive-class prior of ``base_rate``."""
    positive = col("probability") * base_rate
    negative = (1 - col("probability")) * (1 - base_rate)
    return positive / (positive + negative)
