"""Tests for per-key row selection, mode calculation and random sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc, isnull

from linecycle.operators.joins import stack
from linecycle.operators.picks import (
    earliest_per_key,
    latest_per_key,
    mode_per_key,
    random_sample,
    top_n_per_key,
)
from tests.support.results import assert_rows, collect_sorted_rows


@pytest.fixture
def events(frame):
    rows = [
        (1, 5, 1, "old"),
        (1, 7, 2, "tied"),
        (1, 7, 3, None),
        (1, None, 4, "undated"),
        (None, 1, 5, "keyless"),
    ]
    return frame("key int, at int, id int, value string", *rows).repartition(3)


def test_last_order_column_breaks_ties(events):
    assert_rows(
        latest_per_key(events, "key", ["at", "id"], "id", "value"),
        [(1, 3, None), (None, 5, "keyless")],
    )
    assert_rows(
        earliest_per_key(events, "key", ["at", "id"], "value"),
        [(1, "undated"), (None, "keyless")],
    )


def test_latest_per_key_supports_nulls_last_ordering(events):
    assert_rows(
        latest_per_key(events, "key", [isnull("at"), "at", "id"], "id"),
        [(1, 4), (None, 5)],
    )


def test_top_n_per_key_assigns_ranks(events):
    top_df = top_n_per_key(events, "key", [desc("at"), "id"], 2)
    assert_rows(
        top_df.select("key", "place", "id"), [(1, 1, 2), (1, 2, 3), (None, 1, 5)]
    )


def test_mode_is_computed_per_column_and_breaks_ties_by_smallest_value(frame):
    sales_df = frame(
        "key int, name string, price int",
        *[(1, "b", 9), (1, "B", None), (1, None, None)],
        *[(2, None, 5), (2, None, 3), (2, "a", None)],
    )
    assert_rows(
        mode_per_key(sales_df, "key", "name", "price"), [(1, "B", None), (2, None, 3)]
    )


def test_random_sample_is_deterministic_for_a_given_seed(spark):
    df = spark.range(500)
    sampled_rows = collect_sorted_rows(random_sample(df, "id", 7, seed=3))
    assert [row_number for row_number, _ in sampled_rows] == list(range(1, 8))
    assert len({key for _, key in sampled_rows}) == 7
    assert (
        collect_sorted_rows(
            random_sample(df.orderBy(desc("id")).repartition(13), "id", 7, seed=3)
        )
        == sampled_rows
    )
    assert collect_sorted_rows(random_sample(df, "id", 7, seed=4)) != sampled_rows
    assert random_sample(df, "id", 600, seed=3).count() == 500


def test_random_sample_is_uniform(spark):
    samples_df = stack(
        *[
            random_sample(spark.range(0, 2_000, numPartitions=2), "id", 200, seed)
            for seed in range(10)
        ]
    )
    quartile_counts = Counter(key // 500 for _, key in collect_sorted_rows(samples_df))
    assert quartile_counts == pytest.approx(dict.fromkeys(range(4), 500), rel=0.15)
