"""Select rows or values per key. Rows are reduced map-side first to keep the shuffle small.

An ordering should end in a unique column; otherwise ties are broken nondeterministically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, isnull, struct

from linecycle.functions.aggregates import first_by, last_by
from linecycle.functions.columns import ColumnOrName, Names, as_names
from linecycle.functions.numbers import deterministic_uniform


def latest_per_key(
    df: DataFrame, key: Names, order_by: Sequence[ColumnOrName], *columns: ColumnOrName
) -> DataFrame:
    """Return the key and ``columns`` of each key's last row, sorted by ``order_by`` with nulls first."""
    key = as_names(key)
    return (
        df.groupBy(*key)
        .agg(last_by(struct(*columns), *order_by).alias("_row"))
        .select(*key, "_row.*")
    )


def earliest_per_key(
    df: DataFrame, key: Names, order_by: Sequence[ColumnOrName], *columns: ColumnOrName
) -> DataFrame:
    """Return the key and ``columns`` of each key's first row, sorted by ``order_by`` with nulls first."""
    key = as_names(key)
    return (
        df.groupBy(*key)
        .agg(first_by(struct(*columns), *order_by).alias("_row"))
        .select(*key, "_row.*")
    )


def top_n_per_key(
    df: DataFrame, key: Names, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle. To number all rows of large groups, use
    ``ranking.with_row_number``.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_names(key)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def mode_per_key(df: DataFrame, key: Names, *columns: str) -> DataFrame:
    """Return the most frequent value per key for each of ``columns``, computed independently in one scan.

    Null counts as a value. Ties resolve to the smallest value, with nulls last.
    """
    key = as_names(key)
    value_counts = df.groupingSets(
        [[*key, column] for column in columns], *key, *columns
    ).agg(
        count("*").alias("_rows"),
        *[(grouping(column) == 0).alias(f"_counts_{column}") for column in columns],
    )
    modes = [
        first_by(
            name, -col("_rows"), isnull(name), name, where=col(f"_counts_{name}")
        ).alias(name)
        for name in columns
    ]
    return value_counts.groupBy(*key).agg(*modes)


def random_sample(df: DataFrame, key: Names, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, with a 1-based row number in ``sample_no``.

    Sampling is uniform and deterministic: it depends only on the seed and the unique ``key``.
    """
    order_by = ["_draw", *as_names(key)]
    sampled = (
        df.withColumn("_draw", deterministic_uniform(seed, *as_names(key)))
        .orderBy(*order_by)
        .limit(size)
    )
    return sampled.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("sample_no"), *df.columns
    )
