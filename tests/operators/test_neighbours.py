"""Tests for nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecycle.operators import neighbours
from linecycle.operators.neighbours import (
    POINTS_PER_CELL,
    divide_into_cells,
    nearest_neighbours,
)
from tests.support.results import assert_rows

FEATURE_NAMES = ["a", "b", "c", "d"]


def _generate_edge_case_points(count: int) -> np.ndarray:
    """Generate points with very different feature scales, a constant feature, an outlier and one-third duplicates."""
    rng = np.random.default_rng(5)
    features = [
        rng.choice([1e3, 5e3, 1e4], count),
        rng.integers(0, 6, count),
        rng.lognormal(4, 1, count).round(),
    ]
    points = np.column_stack([*features, np.zeros(count)])
    points[::3] = points[0]
    points[1] = 1e9
    return points


@pytest.mark.parametrize(
    "count, cell_size", [(2, 1_000), (4, 1_000), (900, 1_000), (900, 25)]
)
def test_neighbours_match_brute_force(frame, count, cell_size):
    points = _generate_edge_case_points(count)
    distances = ((points[:, None] - points[None, :]) ** 2).sum(axis=2)
    expected = [
        (
            key,
            [
                candidate
                for candidate in np.argsort(distances[key], kind="stable").tolist()
                if candidate != key
            ][:5],
        )
        for key in range(count)
    ]
    df = frame(
        "key bigint, a double, b double, c double, d double",
        *[(k, *p) for k, p in enumerate(points)],
    )
    assert_rows(
        nearest_neighbours(df, "key", FEATURE_NAMES, 5, cell_size).select(
            "key", "neighbours"
        ),
        expected,
    )


def test_search_on_large_input_is_exact_with_bounded_cell_size(frame, monkeypatch):
    points = _generate_edge_case_points(50_000)
    max_cell_sizes = []
    points[2::3, 3] = np.arange(len(points[2::3])) % 97

    def divide_and_record_max_size(*args):
        assigned_df, levels = divide_into_cells(*args)
        max_cell_sizes.append(
            assigned_df.groupBy("cell").count().agg(F.max("count")).first()[0]
        )
        return assigned_df, levels

    monkeypatch.setattr(neighbours, "divide_into_cells", divide_and_record_max_size)
    df = frame(
        "key bigint, a double, b double, c double, d double",
        *[(k, *p) for k, p in enumerate(points)],
    )
    result_df = (
        nearest_neighbours(df, "key", FEATURE_NAMES, 5)
        .filter("key % 250 = 1")
        .select("key", "neighbours")
    )
    query_keys = range(1, len(points), 250)
    rankings = {
        key: np.argsort(((points - points[key]) ** 2).sum(axis=1), kind="stable")
        for key in query_keys
    }
    assert_rows(
        result_df,
        [
            (key, ranking[ranking != key][:5].tolist())
            for key, ranking in rankings.items()
        ],
    )
    assert max_cell_sizes[0] <= POINTS_PER_CELL
