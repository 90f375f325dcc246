"""Mean target encoding for categorical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from linecycle.operators.joins import join_group_aggregates
from linecycle.sources.folders import materialize


def target_encode(
    df: DataFrame,
    columns: Sequence[str],
    target_col: str,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """Replace each category in the given string columns with its mean target, treating null as a category.

    Means for all columns are computed in one pass over ``learn_from``, which defaults to ``df``. Pass the training
    set to avoid target leakage into test features. Categories not seen in ``learn_from`` are encoded as null.
    """
    train_df = df if learn_from is None else learn_from
    unpivoted_df = train_df.unpivot(target_col, list(columns), "_column", "_value")
    means_df = materialize(
        unpivoted_df.groupBy("_column", "_value").agg(avg(target_col).alias("_mean"))
    )
    encoded_df = df
    for column in columns:
        lookup_df = means_df.filter(col("_column") == column).select(
            col("_value").alias(column), "_mean"
        )
        encoded_df = (
            join_group_aggregates(encoded_df, lookup_df, column)
            .withColumn(column, col("_mean"))
            .drop("_mean")
        )
    return encoded_df
