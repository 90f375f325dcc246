"""Counts and percentages by category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    explode,
    first,
    map_from_entries,
    struct,
    try_element_at,
)

from linecycle.functions.columns import ColumnOrName, Names, as_names
from linecycle.functions.numbers import or_zero, percent


def count_by(df: DataFrame, *group_cols: ColumnOrName, name: str) -> DataFrame:
    """Group by ``group_cols`` and return each group's row count in column ``name``."""
    return df.groupBy(*group_cols).agg(count("*").alias(name))


def percent_within(value: str, *group_cols: ColumnOrName) -> Column:
    """Return ``value`` as a percentage of its group's total.

    This uses a window function, so apply it only to aggregated counts with small groups, never to raw rows.
    """
    return percent(value, F.sum(value).over(Window.partitionBy(*group_cols)))


def flow_matrix(
    flows: DataFrame, by: Names, origin: str, destination: str, volume: str
) -> DataFrame:
    """Build a dense origin-destination matrix per group in long format, with ``pct`` of the origin's volume.

    ``flows`` must have one row per group, origin and destination, with no null origins or destinations. The result
    has a row for every combination of a group's origins and destinations, with missing volumes filled with 0.
    """
    by = as_names(by)
    origins = (
        flows.withColumn(
            "_destinations", collect_set(destination).over(Window.partitionBy(*by))
        )
        .groupBy(*by, origin)
        .agg(
            first("_destinations").alias("_destinations"),
            map_from_entries(collect_list(struct(destination, volume))).alias(
                "_volumes"
            ),
            F.sum(volume).alias("_outflow"),
        )
    )
    pair_volume = or_zero(try_element_at("_volumes", destination))
    return origins.withColumn(destination, explode("_destinations")).select(
        *by,
        origin,
        destination,
        pair_volume.alias(volume),
        percent(pair_volume, "_outflow").alias("pct")
    )
