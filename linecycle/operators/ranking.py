"""Running totals and row numbers for groups of any size.

A plain window would sort each group in one task. Instead, rows are range-partitioned by group and sort order, so
a large group spans consecutive partitions. Each partition computes a local running total and adds the total of the
preceding partitions as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from linecycle.functions.columns import ColumnOrName, Names, as_names
from linecycle.functions.numbers import or_zero
from linecycle.sources.folders import materialize


def running_total(
    df: DataFrame, by: Names, order_by: Sequence[ColumnOrName], weight: ColumnOrName
) -> DataFrame:
    """Add ``running``, the group's cumulative sum of ``weight`` including the current row, and ``group_total``.

    ``order_by`` must be unique within each group. Null keys form their own group. If ``by`` is empty, all rows
    form one group.
    """
    by = as_names(by)
    partition_cols = {
        "_group": struct(*by) if by else lit(0),
        "_slice": spark_partition_id(),
    }
    # Range bounds are sampled, so materialize to ensure both branches of the plan see the same partition ids.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(partition_cols)
    )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only groups that cross a partition boundary need an offset, so this has at most two rows per partition.
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *partition_cols,
            F.sum("_weight").over(preceding_window).alias("_before"),
            F.sum("_weight").over(group_window).alias("_whole"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )

    local_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    local_running_total = F.sum(weight).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_total = F.sum(weight).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return partitioned.join(offsets, list(partition_cols), "left").select(
        *df.columns,
        (local_running_total + or_zero("_before")).alias("running"),
        coalesce("_whole", local_total).alias("group_total"),
    )


def with_row_number(
    df: DataFrame,
    by: Names,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col`` and, optionally, the group's row count as ``size_col``."""
    numbered = running_total(df, by, order_by, lit(1)).withColumnRenamed(
        "running", output_col
    )
    return (
        numbered.withColumnRenamed("group_total", size_col)
        if size_col
        else numbered.drop("group_total")
    )


def with_batch_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], batch_size: int
) -> DataFrame:
    """Add a 1-based ``batch`` number. Every batch has exactly ``batch_size`` rows, except possibly the last."""
    if batch_size < 1:
        raise ValueError("a batch needs room for at least one row")
    numbered = with_row_number(df, (), order_by, "batch")
    return numbered.withColumn("batch", ceil(col("batch") / batch_size).cast("int"))
