"""Tests for range aggregations and as-of lookups relative to each row's anchor time."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, least, lit, make_dt_interval, struct

from linecycle.functions.dates import moment
from linecycle.operators.timeline import (
    SLOT,
    Latest,
    Next,
    Sum,
    filter_to_anchor_range,
    with_measures,
    with_trailing_totals,
)
from tests.support.results import assert_rows


@pytest.mark.parametrize("prune", [False, True])
def test_measures_match_brute_force_scan(frame, prune):
    rng = random.Random(2)

    def generate_key_and_slot():
        return rng.choice([1, 1, None, rng.randrange(12)]), rng.choice(
            [None, *range(25)]
        )

    anchors = [generate_key_and_slot() for _ in range(150)]
    events = [
        (*generate_key_and_slot(), event_id, rng.choice([None, 1, -4, 20]))
        for event_id in range(200)
    ]
    expected = []
    for key, slot in anchors:
        key_events = sorted(
            event[1:]
            for event in events
            if event[0] == key and None not in (key, slot, event[1])
        )
        values = [
            value
            for event_slot, _, value in key_events
            if slot - 2 <= event_slot <= slot + 3 and value is not None
        ]
        following = [
            event_id for event_slot, event_id, _ in key_events if event_slot >= slot
        ]
        preceding = [
            event_id for event_slot, event_id, _ in key_events if event_slot <= slot
        ]
        expected.append(
            (
                key,
                slot,
                sum(values) if values else None,
                [*following, None][0],
                [None, *preceding][-1],
            )
        )

    result_df = with_measures(
        frame("key int, slot int", *anchors),
        frame("key int, slot int, id int, value int", *events),
        "key",
        prune,
        around=Sum("value", -2, 3),
        next=Next(struct("id")),
        latest=Latest(struct("id")),
    )
    assert_rows(
        result_df.select(
            "key", SLOT, "around", "next.id", col("latest.id").alias("latest")
        ),
        expected,
    )


def test_anchor_range_bounds_are_inclusive(frame):
    anchors_df = frame(
        "key int, slot int", (1, 5), (1, 7), (1, None), (2, None), (None, 5)
    )
    events_df = frame(
        "key int, slot int",
        *[(key, slot) for key in (1, 2, 3, None) for slot in (2, 3, 8, 9, None)],
    )
    assert_rows(
        filter_to_anchor_range(events_df, anchors_df, "key", -2, 1), [(1, 3), (1, 8)]
    )


@pytest.mark.parametrize("days", [1, 3])
def test_trailing_window_bounds_are_inclusive_at_microsecond_precision(frame, days):
    rng = random.Random(days)

    def generate_key_and_timestamp():
        hours = 24 * rng.randrange(6) + rng.choice([0, 0.5, 1, 2.5])
        offset = timedelta(hours=hours, microseconds=rng.randint(-1, 1))
        return rng.choice([1, 1, 1, 2, 3, None]), datetime(2024, 3, 8) + offset

    anchors = [
        *[generate_key_and_timestamp() for _ in range(150)],
        (1, None),
        (4, datetime(2024, 3, 9)),
    ]
    events = [
        (*generate_key_and_timestamp(), rng.choice([None, 1.5, -4.0, 20.0]))
        for _ in range(400)
    ]
    expected = []
    for key, window_end in anchors:
        key_events = [
            event
            for event in events
            if event[0] == key and None not in (key, window_end)
        ]
        values = [
            value or 0.0
            for _, ts, value in key_events
            if window_end - timedelta(days=days) <= ts <= window_end
        ]
        expected.append((key, window_end, len(values), float(sum(values))))

    anchors_df = frame("key int, until timestamp_ntz", *anchors)
    events_df = frame("key int, ts timestamp_ntz, value double", *events)
    assert_rows(
        with_trailing_totals(
            anchors_df, events_df, "key", "until", days, n=lit(1), value="value"
        ),
        expected,
    )


def test_trailing_totals_avoid_join_explosion_on_hot_key(spark):
    """A naive join on this single hot key would produce ten billion rows."""
    minute_ts = moment(datetime(2024, 1, 1)) + make_dt_interval(
        mins=col("id").cast("int")
    )
    df = spark.range(100_000).withColumns({"key": lit(1), "ts": minute_ts})
    counts_df = with_trailing_totals(
        df.withColumnRenamed("ts", "until"), df, "key", "until", 30, n=lit(1)
    )
    assert (
        counts_df.filter(col("n") == least("id", lit(30 * 24 * 60)) + 1).count()
        == 100_000
    )
