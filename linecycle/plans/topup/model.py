"""Training and evaluation of the top-up model.

Models are versioned under ``<out>/models/topup``. Jobs load them from there and fail if the requested
version was never trained. A version only becomes visible once the model is fully saved.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from linecycle.functions.numbers import deterministic_uniform
from linecycle.functions.spans import to_ymd
from linecycle.ml.classifier import (
    Classifier,
    count_by_label,
    fit_balanced,
    repartition_deterministically,
    random_forest,
)
from linecycle.ml.metrics import (
    classification_report,
    confusion_counts,
    confusion_matrix,
)
from linecycle.ml.oversampling import generate_synthetic_rows
from linecycle.operators.joins import stack, left_join_all
from linecycle.plans import defaults
from linecycle.plans.topup.features import (
    FEATURES,
    LINE_DAY_KEY,
    MAX_CYCLES,
    topup_training_set,
)
from linecycle.sources.delimited import export_csv
from linecycle.sources.folders import exists, materialize, resolve_output_folder, staged
from linecycle.sources.tables import literal_table
from linecycle.sources.warehouse import Source
from linecycle.vocabulary import LINE_ID

log = logging.getLogger(__name__)

TRAIN_FRACTION = 0.7


def topup_model_training(
    spark: SparkSession,
    source: Source,
    days: Sequence[date] = defaults.TRAINING_DAYS,
    version: str = defaults.TOPUP_MODEL_VERSION,
    oversample: bool = False,
    seed: int = defaults.SEED,
    out: str | None = None,
) -> DataFrame:
    """Train a random forest on 70% of the labelled rows, save it under a new version, and score all rows.

    The training split is balanced with class weights or, if ``oversample`` is set, with synthetic minority
    class rows. The confusion matrix of the test split is logged and exported alongside the model.
    Scoring uses the reloaded model, so the scores match what downstream jobs will get.
    """
    folder = resolve_output_folder(spark, out)
    if exists(spark, _get_model_path(folder, version)):
        raise FileExistsError(
            f"top-up model {version} exists and scores may refer to it; choose a new version"
        )
    dataset_df = _build_train_test_split(spark, source, days, seed)
    with staged(spark, _get_model_path(folder, version)) as staging_path:
        _fit(dataset_df, seed, oversample).save(staging_path)

    reloaded_model = load_model(spark, version, folder)
    scored_df = reloaded_model.score(dataset_df).select(
        *LINE_DAY_KEY, "label", "split", "probability", "prediction"
    )
    confusion_df = confusion_matrix(
        confusion_counts(scored_df.filter(col("split") == "test"))
    )
    cells = export_csv(
        confusion_df, _get_model_folder(folder, version), "test_confusion"
    ).collect()
    log.info(
        "model %s on the test rows: %s",
        version,
        ", ".join(f"{c.cell} {c.pct:.1f}%" for c in cells),
    )
    return scored_df


def topup_model_validation(
    spark: SparkSession,
    source: Source,
    days: Sequence[date] = defaults.VALIDATION_DAYS,
    version: str = defaults.TOPUP_MODEL_VERSION,
    max_cycles: int | None = MAX_CYCLES,
    *,
    out: str,
) -> DataFrame:
    """Evaluate the saved model on held-out days, reporting hits, precision, recall and F1 by day and class."""
    model = load_model(spark, version, out)
    counts_df = confusion_counts(
        model.score(topup_training_set(spark, source, days, max_cycles)), "pred_ymd"
    )
    date_spine_df = literal_table(
        spark, [(to_ymd(day),) for day in set(days)], "pred_ymd int"
    )
    return classification_report(
        left_join_all(date_spine_df, "pred_ymd", counts_df).fillna(0)
    ).drop("accuracy")


def topup_validation_by_cycle(
    spark: SparkSession,
    source: Source,
    days: Sequence[date] = defaults.VALIDATION_DAYS,
    version: str = defaults.TOPUP_MODEL_VERSION,
    *,
    out: str,
) -> DataFrame:
    """Return the saved model's confusion matrix on held-out days, by number of cycles without a top-up.

    Lines above the daily job's cycle cap are included, to show whether the cap matches the point where the model
    stops detecting top-ups.
    """
    scored_df = load_model(spark, version, out).score(
        topup_training_set(spark, source, days, max_cycles=None)
    )
    return confusion_matrix(confusion_counts(scored_df, "cycles"))


def topup_feature_importance(
    spark: SparkSession, version: str = defaults.TOPUP_MODEL_VERSION, *, out: str
) -> DataFrame:
    """Rank the nine features by their importance in the saved random forest."""
    importances = load_model(spark, version, out).importances()
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = [
        (feature, importances[feature], rank)
        for rank, feature in enumerate(ranked_features, 1)
    ]
    return literal_table(spark, rows, "feature string, importance double, place int")


def topup_smote_rows(
    spark: SparkSession,
    source: Source,
    days: Sequence[date] = defaults.TRAINING_DAYS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Generate enough synthetic minority class rows with SMOTE to balance the training set."""
    synthetic_df = generate_synthetic_rows(
        materialize(topup_training_set(spark, source, days)),
        LINE_DAY_KEY,
        FEATURES,
        seed,
    )
    return synthetic_df.select(
        "synthetic_no",
        "label",
        col(f"parent.{LINE_ID}").alias("parent_id"),
        col("parent.pred_ymd").alias("parent_ymd"),
        col(f"neighbour.{LINE_ID}").alias("neighbour_id"),
        col("neighbour.pred_ymd").alias("neighbour_ymd"),
        "weight",
        *FEATURES,
    )


def load_model(spark: SparkSession, version: str, out: str) -> Classifier:
    """Load a version of the model from ``out``."""
    path = _get_model_path(resolve_output_folder(spark, out), version)
    if not exists(spark, path):
        raise FileNotFoundError(
            f"no top-up model {version} under {out}; run topup_model_training first"
        )
    return Classifier.load(path)


def _build_train_test_split(
    spark: SparkSession, source: Source, days: Sequence[date], seed: int
) -> DataFrame:
    """Return the labelled rows, assigned deterministically to 'train' or 'test' by line and day."""
    split = when(
        deterministic_uniform(seed, *LINE_DAY_KEY) < TRAIN_FRACTION, "train"
    ).otherwise("test")
    return materialize(
        topup_training_set(spark, source, days).withColumn("split", split)
    )


def _fit(dataset_df: DataFrame, seed: int, oversample: bool = False) -> Classifier:
    """Fit the model on the training split. Classes are balanced after the split to avoid test data leakage."""
    train_df = dataset_df.filter(col("split") == "train")
    key_columns = LINE_DAY_KEY
    if oversample:
        synthetic_df = generate_synthetic_rows(
            train_df, LINE_DAY_KEY, FEATURES, seed
        ).select("synthetic_no", "label", *FEATURES)
        train_df = materialize(stack(train_df, synthetic_df))
        key_columns = [*LINE_DAY_KEY, "synthetic_no"]
    class_counts = count_by_label(train_df)
    return fit_balanced(
        repartition_deterministically(
            train_df, key_columns, sum(class_counts.values())
        ),
        FEATURES,
        random_forest(seed),
        class_counts,
    )


def _get_model_folder(out: str, version: str) -> str:
    return f"{out}/models/topup/{version}"


def _get_model_path(out: str, version: str) -> str:
    return f"{_get_model_folder(out, version)}/model"
