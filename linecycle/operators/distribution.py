"""Exact descriptive statistics by group, for summaries, box plots and histograms.

All statistics are computed from value counts. Quartiles use a distributed cumulative count,
because Spark's exact ``percentile`` keeps all distinct values of a group in one task's memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from linecycle.functions.aggregates import only, total
from linecycle.functions.columns import ColumnOrName, Names, as_column, as_names
from linecycle.functions.numbers import safe_divide
from linecycle.operators.joins import join_group_aggregates
from linecycle.operators.ranking import running_total
from linecycle.operators.shares import count_by
from linecycle.sources.folders import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, by: Names, value: ColumnOrName) -> DataFrame:
    """Compute ``n``, ``zeros``, ``mean``, sample ``stddev``, ``minimum``, quartiles and ``maximum`` per group.

    Null values are ignored, and undefined statistics are null.
    """
    by = as_names(by)
    x, weight = col("_value"), col("_rows")
    counts = _value_counts(df, by, value).withColumn(
        "_rows", when(x.isNull(), 0).otherwise(weight)
    )
    cumulative = running_total(counts, by, ["_value"], "_rows")
    # Use two-pass variance: the naive sum-of-squares formula loses precision for large values with a small spread.
    means = cumulative.groupBy(*by).agg(
        safe_divide(F.sum(x * weight), F.sum(weight)).alias("mean")
    )
    sum_squared_deviations = F.sum(weight * F.pow(x - col("mean"), 2))
    return (
        join_group_aggregates(cumulative, means, by)
        .groupBy(*by)
        .agg(
            F.sum(weight).alias("n"),
            total(weight, x == 0).alias("zeros"),
            F.max("mean").alias("mean"),
            sqrt(safe_divide(sum_squared_deviations, F.sum(weight) - 1)).alias(
                "stddev"
            ),
            F.min(x).alias("minimum"),
            *_quartiles(),
            F.max(x).alias("maximum"),
        )
    )


def box_plot(df: DataFrame, by: Names, value: ColumnOrName) -> DataFrame:
    """Compute ``n``, quartiles, ``whisker_low``, ``whisker_high`` and ``outliers`` per group with non-null values.

    Whiskers extend to the most extreme values within 1.5 interquartile ranges (IQR) of the box.
    """
    by = as_names(by)
    x = col("_value")
    cumulative = running_total(
        _value_counts(df, by, value).filter(x.isNotNull()), by, ["_value"], "_rows"
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = x.between(col("q1") - fence_offset, col("q3") + fence_offset)
    return (
        join_group_aggregates(
            cumulative, cumulative.groupBy(*by).agg(*_quartiles()), by
        )
        .groupBy(*by)
        .agg(
            F.sum("_rows").alias("n"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(only(x, is_inlier)).alias("whisker_low"),
            F.max(only(x, is_inlier)).alias("whisker_high"),
            total("_rows", ~is_inlier).alias("outliers"),
        )
    )


def histogram(
    df: DataFrame, by: Names, value: ColumnOrName, bins: int = 10
) -> DataFrame:
    """Compute equal-width bins per group with non-null values: 1-based ``bin``, ``low``, ``high`` and ``total``.

    The bins span the group's minimum to its maximum, padded by 0.5 on each side if the two are
    equal. Bins are left-closed and right-open, except the last, which also includes the maximum.
    """
    by = as_names(by)
    x = col("_value")
    start = col("_start")
    width = col("_width")
    counts = materialize(_value_counts(df, by, value).filter(x.isNotNull()))
    padding = when(F.min(x) == F.max(x), 0.5).otherwise(0.0)
    ranges = counts.groupBy(*by).agg(
        (F.min(x) - padding).alias("_start"),
        (F.max(x) - F.min(x) + 2 * padding).alias("_width"),
    )
    # Round so that floating-point error cannot push a value on a bin edge, such as 0.3, into the wrong bin.
    bin_number = least(
        floor(F.round((x - start) * bins / width, 10)) + 1, lit(bins)
    ).cast("int")
    binned = join_group_aggregates(counts, ranges, by).select(
        *ranges.columns, bin_number.alias("bin"), "_rows"
    )
    empty_bins = ranges.select("*", explode(sequence(lit(1), lit(bins))), lit(0))
    return (
        binned.union(empty_bins)
        .groupBy(
            *by,
            "bin",
            (start + width * (col("bin") - 1) / bins).alias("low"),
            (start + width * col("bin") / bins).alias("high"),
        )
        .agg(F.sum("_rows").alias("total"))
    )


def _value_counts(df: DataFrame, by: list[str], value: ColumnOrName) -> DataFrame:
    return count_by(
        df, *by, as_column(value).cast("double").alias("_value"), name="_rows"
    )


def _quartiles() -> list[Column]:
    """Build quartile aggregates over cumulative counts, interpolating linearly at 0-based position p * (n - 1)."""
    quartiles = []
    for name, probability in QUARTILES.items():
        position = probability * (col("group_total") - 1)
        lower = F.min(only("_value", col("running") > floor(position)))
        upper = F.min(only("_value", col("running") > ceil(position)))
        quartiles.append((lower + (upper - lower) * F.max(position % 1)).alias(name))
    return quartiles
