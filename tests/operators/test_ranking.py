"""Tests for row numbering, running totals and batch assignment."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import desc

from linecycle.operators.ranking import (
    with_batch_number,
    with_row_number,
    running_total,
)
from tests.support.results import assert_rows


@pytest.fixture(params=[1, 7], autouse=True)
def slices(request, configure):
    """Set the shuffle partition count and disable AQE coalescing so groups in small inputs can span partitions."""
    configure(
        {
            "spark.sql.shuffle.partitions": str(request.param),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_running_total_accumulates_across_partitions(frame):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, None, rng.randrange(30)]), row_id, rng.randrange(4))
        for row_id in range(400)
    ]
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group_rows = list(group_rows)
        running_sums = list(accumulate(weight for *_, weight in group_rows))
        expected += [
            (*row, running_sum, running_sums[-1])
            for row, running_sum in zip(group_rows, running_sums)
        ]
    assert_rows(
        running_total(
            frame("key int, id int, weight int", *rows), "key", [desc("id")], "weight"
        ),
        expected,
    )


def test_row_numbers_are_consecutive(spark):
    numbered_df = with_row_number(
        spark.range(300).repartition(5), (), ["id"], "number", "size"
    )
    assert_rows(numbered_df, [(key, key + 1, 300) for key in range(300)])


def test_every_batch_but_the_last_is_full(spark):
    assert_rows(
        with_batch_number(spark.range(250), ["id"], 100).groupBy("batch").count(),
        [(1, 100), (2, 100), (3, 50)],
    )
    assert with_batch_number(spark.range(0), ["id"], 100).isEmpty()
    with pytest.raises(ValueError):
        with_batch_number(spark.range(1), ["id"], 0)
