"""Tests for join operators and their handling of skewed keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from linecycle.operators.joins import (
    semi_join_aggregated,
    semi_join,
    anti_join,
    lookup,
    explode_by_conditions,
    stack,
    left_join_all,
    join_group_aggregates,
)
from linecycle.operators.shares import count_by
from tests.support.results import assert_rows
from tests.support.settings import LARGE_TABLE_CONF


@pytest.fixture
def rows(frame):
    return frame("key int, name string", (1, "a"), (1, "b"), (2, "c"), (None, "d"))


def test_null_join_key_never_matches(frame, rows):
    lookup_df = frame("key int, value int", (1, 10), (3, 30), (None, 99))
    assert_rows(
        lookup(rows, lookup_df, "key"),
        [(1, "a", 10), (1, "b", 10), (2, "c", None), (None, "d", None)],
    )
    assert_rows(
        semi_join(rows, stack(lookup_df, lookup_df), "key"), [(1, "a"), (1, "b")]
    )
    assert_rows(anti_join(rows, lookup_df, "key"), [(2, "c"), (None, "d")])


def test_join_group_aggregates_is_null_safe(rows):
    joined_df = join_group_aggregates(rows, count_by(rows, "key", name="size"), "key")
    assert_rows(joined_df, [(1, "a", 2), (1, "b", 2), (2, "c", 1), (None, "d", 1)])


def test_left_join_all_preserves_base_rows(frame):
    joined_df = left_join_all(
        frame("key int", (1,), (2,)),
        "key",
        frame("key int, a int", (1, 5)),
        frame("key int, b int", (3, 6)),
    )
    assert_rows(joined_df, [(1, 5, None), (2, None, None)])


@pytest.mark.parametrize(
    "broadcast_limit, joined_first", [("10m", True), ("-1", False)]
)
def test_semi_join_is_pushed_below_aggregate_only_when_broadcastable(
    frame, rows, configure, broadcast_limit, joined_first
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    matched_df = semi_join_aggregated(
        rows.groupBy("key").count(), frame("key int", (1,), (1,), (3,), (None,)), "key"
    )
    # The plan string lists operators in reverse execution order.
    plan = matched_df._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.index("count(1)") < plan.index("LeftSemi")) == joined_first
    assert_rows(matched_df, [(1, 2)])


def test_stack_unions_by_column_name(frame):
    assert_rows(
        stack(frame("a int, b int", (1, 2)), frame("c int, a int", (3, 4))),
        [(1, 2, None), (4, None, 3)],
    )


def test_explode_emits_one_row_per_matching_condition(rows):
    exploded_df = explode_by_conditions(
        rows, "list", {"low": col("key") < 2, "named b": col("name") == "b"}
    )
    assert_rows(exploded_df, [(1, "a", "low"), (1, "b", "low"), (1, "b", "named b")])
    with pytest.raises(ValueError):
        explode_by_conditions(rows, "list", {})


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skewed_key_is_split_across_partitions(spark, configure, how):
    configure(LARGE_TABLE_CONF)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000).alias("key")
    events = spark.range(0, 120_000, numPartitions=12).select(
        key, xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(10_000).groupBy((col("id") % 5_000).alias("key")).count()

    joined_df = lookup(events, lookup_df, "key", how).withColumn(
        "task", spark_partition_id()
    )
    aggregated_df = joined_df.groupBy("key", "task").agg(
        count("*").alias("size"), F.max("payload")
    )
    partition_sizes = aggregated_df.toPandas().groupby("task")["size"].sum()
    assert partition_sizes.sum() == 120_000
    assert partition_sizes.max() < 120_000 / 8
