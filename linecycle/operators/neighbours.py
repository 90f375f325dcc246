"""Exact k-nearest-neighbour search using a distributed k-d tree instead of an all-pairs comparison.

The feature space is recursively split at per-cell medians into cells of bounded size. A point's neighbours within
its own cell give an upper bound on its search radius. Only cells within that radius are searched, and the nearest
candidates across them are kept. The tree is a list of DataFrames, one per level, and is never collected to the driver.
"""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_sort,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    length,
    lit,
    percentile_approx,
    struct,
    when,
)

from linecycle.operators import space
from linecycle.operators.joins import lookup, stack
from linecycle.operators.picks import top_n_per_key
from linecycle.sources.folders import delete_materialized, materialize

# Pickle this small module with the UDFs so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(space)

POINTS_PER_CELL = 1_000

# Widens the search radius enough to cover floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9

# The ``reach`` value that distinguishes a cell's own points from the query points routed to it.
_HOME_CELL_SENTINEL = -1.0


def nearest_neighbours(
    rows: DataFrame,
    key: str,
    features: list[str],
    k: int,
    cell_size: int = POINTS_PER_CELL,
) -> DataFrame:
    """Add ``neighbours``: the keys of each row's ``k`` nearest other rows, ordered by Euclidean distance.

    ``key`` must be a unique bigint and is also the tie-breaker. Features must be finite numbers.
    """
    rows = rows.withColumn(
        "_point", array(*[col(name).cast("double") for name in features])
    )
    wanted = k + 1
    # Among rows with identical coordinates, only the first k + 1 can be nearest neighbours of any row.
    candidates = top_n_per_key(
        rows.select(col(key).alias("id"), "_point"), "_point", ["id"], wanted
    )
    points, levels = divide_into_cells(
        candidates, len(features), max(cell_size, wanted)
    )
    nearest = (
        top_n_per_key(
            _find_neighbour_candidates(points, levels, len(features), wanted),
            "asker",
            ["distance", "id"],
            wanted,
        )
        .groupBy("asker")
        .agg(array_sort(collect_list(struct("place", "id")))["id"].alias("_nearest"))
        .join(candidates.select(col("id").alias("asker"), "_point"), "asker")
    )
    neighbour_ids = F.slice(array_remove("_nearest", col(key)), 1, k)
    return (
        lookup(rows, nearest, "_point")
        .withColumn("neighbours", neighbour_ids)
        .drop(*nearest.columns)
    )


def divide_into_cells(
    points: DataFrame, ndim: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Build the k-d tree and return the rows with the ``cell`` of their ``_point``, and the bounding boxes per level.

    A cell's id is its binary path from the root. Each leaf cell holds at most ``cell_size`` rows, so no more than
    ``cell_size`` input rows may have identical coordinates.
    """
    assigned = materialize(points.withColumn("cell", lit("")))
    levels = []
    while True:
        levels.append(
            materialize(
                _compute_bounding_boxes(
                    assigned.where(length("cell") == len(levels)), ndim, cell_size
                )
            )
        )
        splits = levels[-1].select("cell", "cut").dropna()
        if splits.isEmpty():
            return assigned, levels
        value = col("_point")[col("cut.axis")]
        split = col("cut")
        is_above = (value > split["median"]) | (
            (value == split["median"]) & split["ties_above"]
        )
        reassigned = lookup(assigned, splits, "cell").withColumn(
            "cell", concat_ws("", "cell", is_above.cast("int"))
        )
        previous = assigned
        assigned = materialize(reassigned.drop("cut"))
        delete_materialized(previous)


def _compute_bounding_boxes(points: DataFrame, ndim: int, cell_size: int) -> DataFrame:
    """Compute each cell's bounding box (``low``, ``high``) and, if it exceeds ``cell_size``, its split (``cut``).

    The split uses the axis with the largest spread, excluding outliers, and leaves neither child cell empty.
    """
    values = [col("_point")[axis] for axis in range(ndim)]
    candidate_splits = []
    for axis, value in enumerate(values):
        lower, median, upper = (
            percentile_approx(value, [0.05, 0.5, 0.95], 200)[i] for i in range(3)
        )
        ties_above = ((median == upper) & (median > F.min(value))).alias("ties_above")
        spread = (upper - lower).alias("spread"), (F.max(value) - F.min(value)).alias(
            "range"
        )
        candidate_splits.append(
            struct(*spread, lit(axis).alias("axis"), median.alias("median"), ties_above)
        )
    return points.groupBy("cell").agg(
        array(*map(F.min, values)).alias("low"),
        array(*map(F.max, values)).alias("high"),
        when(count("*") > cell_size, array_max(array(*candidate_splits))).alias("cut"),
    )


def _find_neighbour_candidates(
    points: DataFrame, levels: list[DataFrame], ndim: int, wanted: int
) -> DataFrame:
    """Return candidates (``id``, squared ``distance``) that include the ``wanted`` nearest rows to each query point.

    ``asker`` identifies the query point by the id of the first row at its coordinates.
    """

    def compute_search_radius(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        queries = cell_pdf.loc[cell_pdf["place"] == 1, ["id", "_point"]]
        _, distances = space.find_k_nearest(
            np.stack(queries["_point"]), np.stack(cell_pdf["_point"]), wanted
        )
        return queries.assign(
            reach=(
                distances.max(axis=1) * _TOLERANCE_FACTOR
                if len(cell_pdf) >= wanted
                else np.inf
            )
        )

    def search_cell(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        is_cell_point = cell_pdf["reach"] == _HOME_CELL_SENTINEL
        queries = cell_pdf[~is_cell_point]
        cell_points = cell_pdf[is_cell_point].sort_values("id")
        indices, distances = space.find_k_nearest(
            np.stack(queries["_point"]), np.stack(cell_points["_point"]), wanted
        )
        in_radius = distances <= queries[["reach"]].to_numpy()
        query_ids = queries["id"].to_numpy().repeat(in_radius.sum(axis=1))
        ids = cell_points["id"].to_numpy()[indices[in_radius]]
        return pd.DataFrame(
            {"asker": query_ids, "id": ids, "distance": distances[in_radius]}
        )

    queries = points.groupBy("cell").applyInPandas(
        compute_search_radius, "id bigint, _point array<double>, reach double"
    )
    combined = stack(
        points.drop("place").withColumn("reach", lit(_HOME_CELL_SENTINEL)),
        _route_queries_to_cells(queries, levels, ndim),
    )
    return combined.groupBy("cell").applyInPandas(
        search_cell, "asker bigint, id bigint, distance double"
    )


def _route_queries_to_cells(
    queries: DataFrame, levels: list[DataFrame], ndim: int
) -> DataFrame:
    """Emit each query once per leaf cell whose bounding box intersects its squared search radius, ``reach``."""
    point, low, high, cell = map(col, ("_point", "low", "high", "cell"))
    deltas = [
        greatest(low[axis] - point[axis], point[axis] - high[axis], lit(0.0))
        for axis in range(ndim)
    ]
    children = array(concat(cell, lit("0")), concat(cell, lit("1")))
    next_cell = explode(when(col("cut").isNotNull(), children).otherwise(array(cell)))
    routed = queries.withColumn("cell", lit(""))
    for boxes in levels:
        # A query already at a leaf matches no bounding box at deeper levels and passes through unchanged.
        in_radius = lookup(routed, boxes, "cell").where(
            sum(delta * delta for delta in deltas) <= col("reach")
        )
        routed = in_radius.select(*queries.columns, next_cell.alias("cell"))
    return routed
