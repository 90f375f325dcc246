"""Tests for summary statistics, box plots, histograms and percentage shares."""

import random

import numpy as np
import pytest

from linecycle.operators.distribution import box_plot, describe, histogram
from linecycle.operators.shares import flow_matrix
from tests.support.results import assert_rows


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return {
        "skewed": [round(rng.lognormvariate(3, 1)) for _ in range(301)],
        "large and close": [1e12 + rng.randrange(5) for _ in range(50)],
        None: [0, 0, -7.5, 2],
    }


@pytest.fixture
def values(frame, configure, groups):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return frame(
        "name string, x double",
        *[(name, x) for name, samples in groups.items() for x in [*samples, None]]
    )


def test_summary_statistics_match_numpy(values, groups):
    expected = [
        (
            name,
            len(x),
            x.count(0),
            np.mean(x),
            np.std(x, ddof=1),
            *np.percentile(x, [0, 25, 50, 75, 100]),
        )
        for name, x in groups.items()
    ]
    assert_rows(describe(values, "name", "x"), expected)


def test_undefined_statistics_are_null(frame):
    summary = describe(
        frame("name string, x double", ("one", 4.0), ("none", None)), "name", "x"
    )
    assert_rows(
        summary, [("one", 1, 0, 4.0, None, *[4.0] * 5), ("none", 0, 0, *[None] * 7)]
    )


def test_whiskers_end_at_most_extreme_non_outliers(values, groups):
    expected = []
    for name, samples in groups.items():
        q1, median, q3 = np.percentile(samples, [25, 50, 75])
        inliers = [
            float(x)
            for x in samples
            if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
        ]
        expected.append(
            (
                name,
                len(samples),
                q1,
                median,
                q3,
                min(inliers),
                max(inliers),
                len(samples) - len(inliers),
            )
        )
    assert_rows(box_plot(values, "name", "x"), expected)


def test_histogram_includes_empty_bins(values, groups):
    expected = []
    for name, samples in groups.items():
        counts, edges = np.histogram(samples, bins=8)
        expected += [
            (name, i + 1, edges[i], edges[i + 1], count)
            for i, count in enumerate(counts)
        ]
    assert_rows(histogram(values, "name", "x", bins=8), expected)


def test_fractional_value_on_bin_edge_is_assigned_to_upper_bin(frame):
    df = frame(
        "start int, x double",
        *[(start, (start + step) / 10) for start in range(60) for step in range(11)]
    )
    assert_rows(
        histogram(df, "start", "x").select("bin", "total").distinct(),
        [*zip(range(1, 10), [1] * 9), (10, 2)],
    )


def test_histogram_range_is_padded_by_half_unit_for_constant_values(frame):
    bins = histogram(
        frame("name string, x double", ("a", 5.7), ("a", 5.7)), "name", "x", bins=2
    )
    assert_rows(bins, [("a", 1, 5.2, 5.7, 0), ("a", 2, 5.7, 6.2, 2)])


def test_flow_matrix_is_dense_within_each_group(frame):
    flows = frame(
        "g int, a string, b string, n bigint",
        (1, "x", "y", 3),
        (1, "y", "x", 2),
        (2, "x", "z", 1),
    )
    expected = [
        (1, "x", "x", 0, 0.0),
        (1, "x", "y", 3, 100.0),
        (1, "y", "x", 2, 100.0),
        (1, "y", "y", 0, 0.0),
    ]
    assert_rows(
        flow_matrix(flows, "g", "a", "b", "n"), [*expected, (2, "x", "z", 1, 100.0)]
    )
