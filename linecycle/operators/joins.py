"""Equi-joins on named key columns. Null join keys never match.

No broadcast hints are used: Spark broadcasts a side when its measured size allows, and shuffles
otherwise.
"""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, greatest, lit, struct, when

from linecycle.functions.columns import Names, as_names


def left_join_all(base: DataFrame, on: Names, *tables: DataFrame) -> DataFrame:
    """Left-join ``tables`` to ``base``. Every input, including ``base``, must be unique on the join key.

    Unique keys rule out skew, and inputs already grouped by the key are joined without another shuffle.
    """
    return reduce(
        lambda acc, table: acc.join(table, as_names(on), "left"), tables, base
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Names, how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with one row, or a small bounded number, per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A table that was just grouped by the key violates the
    first condition, and a later join on the key violates the second. This function restores both.
    """
    key = as_names(on)
    return _forget_partitioning(
        rows.join(_forget_partitioning(table, key), key, how), key
    )


def semi_join(rows: DataFrame, other: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose join key exists in ``other``. Both sides may be skewed."""
    return lookup(rows, other.select(*as_names(on)).distinct(), on, "left_semi")


def semi_join_aggregated(
    aggregated: DataFrame, other: DataFrame, on: Names
) -> DataFrame:
    """Semi-join the direct output of an aggregation, with a small bounded number of rows per key, to ``other``.

    If ``other`` is small enough to broadcast, Spark pushes this join below the aggregation. Otherwise only the
    aggregated rows are shuffled, whereas ``semi_join`` before the aggregation would shuffle every input row.
    """
    return aggregated.join(
        other.select(*as_names(on)).distinct(), as_names(on), "left_semi"
    )


def anti_join(rows: DataFrame, other: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``. Both sides may be skewed."""
    return lookup(rows, other.select(*as_names(on)).distinct(), on, "left_anti")


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, by: Names
) -> DataFrame:
    """Add each group's aggregates to its rows with a null-safe join.

    This replaces a window over the group, which would shuffle all of the group's rows to one task.
    """
    by = as_names(by)
    group_key = struct(*by)
    keyed_aggregates = aggregates.withColumn("_group", group_key).drop(*by)
    return lookup(
        rows.withColumn("_group", group_key), keyed_aggregates, "_group"
    ).drop("_group")


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_by_conditions(
    rows: DataFrame, output_col: str, conditions: Mapping[int | str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with that condition's key in ``output_col``.

    Equivalent to a join to a few literal values, such as run days, but in one scan and without a shuffle.
    """
    if not conditions:
        raise ValueError(f"at least one value of {output_col} is needed")
    matches = array(
        *[when(condition, value) for value, condition in conditions.items()]
    )
    filtered = rows.filter(reduce(operator.or_, conditions.values()))
    return filtered.withColumn(output_col, explode(matches)).filter(
        col(output_col).isNotNull()
    )


def _forget_partitioning(rows: DataFrame, key: list[str]) -> DataFrame:
    """Wrap the key columns in a no-op expression so that Spark no longer treats the data as partitioned by them."""
    return rows.withColumns({name: greatest(name, lit(None)) for name in key})
