"""Train, save and apply a binary classifier with balanced class weights."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from linecycle.functions.numbers import flag

ROWS_PER_PARTITION = 100_000
MIN_PARTITIONS = 4


@dataclass(frozen=True)
class Classifier:
    """A fitted two-stage pipeline: a feature assembler followed by a model."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, path: str) -> Classifier:
        """Load a model written by ``save``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model. Fails if the path exists: scores reference a model version, so it must be immutable."""
        self.pipeline.write().save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the positive-class ``probability`` and a ``prediction`` that is 1 when it exceeds 0.5."""
        is_constant = isinstance(self.pipeline.stages[-1], SQLTransformer)
        probability = (
            col("probability") if is_constant else vector_to_array("probability")[1]
        )
        scored_df = self.pipeline.transform(df).select(
            *df.columns, probability.alias("probability")
        )
        return scored_df.withColumn("prediction", flag(col("probability") > 0.5))

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances; all are 0 if the model has no splits."""
        assembler, model = self.pipeline.stages
        feature_cols = assembler.getInputCols()
        values = (
            [0.0] * len(feature_cols)
            if isinstance(model, SQLTransformer)
            else model.featureImportances.toArray()
        )
        return {
            feature: float(importance)
            for feature, importance in zip(feature_cols, values)
        }


def random_forest(
    seed: int, trees: int = 100, depth: int = 7
) -> RandomForestClassifier:
    """Create a random forest with at least ten rows per leaf, so that no single row determines a probability."""
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=10, seed=seed
    )


def count_by_label(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present."""
    return dict(df.groupBy("label").count().collect())


def repartition_deterministically(
    df: DataFrame, key_cols: list[str], row_count: int
) -> DataFrame:
    """Repartition and sort so that partitioning and row order depend only on the keys and ``row_count``.

    Spark ML generates random numbers per partition, so a seed alone does not make training reproducible.
    """
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def fit_balanced(
    df: DataFrame,
    feature_cols: list[str],
    estimator: Estimator,
    counts: Mapping[int, int],
) -> Classifier:
    """Fit ``estimator`` with balanced class weights derived from the per-label row ``counts``.

    If only one class is present, return a constant classifier that predicts it. For empty input, it predicts class 0.
    """
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    if len(counts) < 2:
        constant = SQLTransformer(
            statement=f"SELECT *, double({max(counts, default=0)}) AS probability FROM __THIS__"
        )
        return Classifier(PipelineModel([assembler, constant]))
    avg_count = (counts[0] + counts[1]) / 2
    weighted_df = df.withColumn(
        "weight",
        when(col("label") == 1, avg_count / counts[1]).otherwise(avg_count / counts[0]),
    )
    model = estimator.fit(
        assembler.transform(weighted_df), {estimator.weightCol: "weight"}
    )
    return Classifier(PipelineModel([assembler, model]))
