"""Windowed aggregates and as-of lookups over a key's events, relative to each row's reference time (its anchor).

Joining anchors to events by key would produce a Cartesian product per key, which is expensive for hot keys. Instead,
both are unioned and aggregated into a timeline with one row per key and time slot (an hour, a day or a month). Its
size per key is bounded by the date range regardless of skew. Window functions then run over that timeline.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, posexplode, when

from linecycle.functions.aggregates import total
from linecycle.functions.columns import ColumnOrName, as_column
from linecycle.functions.dates import HOURS_PER_DAY, hour_index
from linecycle.functions.numbers import or_zero
from linecycle.operators.joins import semi_join_aggregated, lookup, stack
from linecycle.sources.folders import materialize

SLOT = "slot"


@dataclass(frozen=True, eq=False)
class Sum:
    """The sum over events from ``first`` through ``last`` slots after the anchor, or null if there are none."""

    value: ColumnOrName
    first: int
    last: int

    def in_slot(self) -> Column:
        return F.sum(self.value)

    def at_anchor(self, name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(
            window.orderBy(SLOT).rangeBetween(self.first, self.last)
        )


@dataclass(frozen=True, eq=False)
class Next:
    """The first event in or after the anchor's slot. ``value`` must be a struct that sorts by time."""

    value: ColumnOrName

    def in_slot(self) -> Column:
        return F.min(self.value)

    def at_anchor(self, name: str, window: WindowSpec) -> Column:
        return F.last(name, ignorenulls=True).over(window.orderBy(desc(SLOT)))


@dataclass(frozen=True, eq=False)
class Latest:
    """The last event in or before the anchor's slot. ``value`` must be a struct that sorts by time."""

    value: ColumnOrName

    def in_slot(self) -> Column:
        return F.max(self.value)

    def at_anchor(self, name: str, window: WindowSpec) -> Column:
        return F.last(name, ignorenulls=True).over(window.orderBy(SLOT))


# ``in_slot`` aggregates the events in one slot, and ``at_anchor`` applies a window function to those aggregates.
Measure = Sum | Next | Latest


def compute_measures_at_anchors(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    prune: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Return one row per distinct key and slot in ``anchors``, with the measures computed over that key's events.

    Both DataFrames must have the ``key`` column and an integer ``slot``. ``prune`` drops keys without an anchor
    before the window functions run. It does not affect the result, and is appropriate when many keys have anchors.
    When few do, pre-filter the events with ``filter_to_anchor_range`` instead.
    """
    combined = stack(
        anchors.select(key, SLOT, lit(True).alias("_anchor")),
        events.select(
            key,
            SLOT,
            *[
                as_column(measure.value).alias(name)
                for name, measure in measures.items()
            ],
        ),
    )
    aliased_measures = {
        name: replace(measure, value=name) for name, measure in measures.items()
    }
    return _compute_slot_measures(
        combined, key, aliased_measures, keys=anchors if prune else None
    )


def with_measures(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    prune: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add the measures from ``compute_measures_at_anchors`` to each row. They are null if the key or slot is null."""
    return lookup(
        rows,
        compute_measures_at_anchors(rows, events, key, prune, **measures),
        [key, SLOT],
    )


def filter_to_anchor_range(
    events: DataFrame, anchors: DataFrame, key: str, start: int, end: int
) -> DataFrame:
    """Keep events from ``start`` slots after their key's earliest anchor through ``end`` slots after its latest."""
    bounds = anchors.groupBy(key).agg(
        (F.min(SLOT) + start).alias("_from"), (F.max(SLOT) + end).alias("_to")
    )
    in_range = col(SLOT).between(col("_from"), col("_to"))
    return lookup(events, bounds, key, "inner").filter(in_range).select(*events.columns)


def with_trailing_totals(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    end_col: str,
    days: int,
    **values: ColumnOrName,
) -> DataFrame:
    """Add sums over the key's events with ``ts`` in the trailing window of ``days`` days ending at ``end_col``.

    Both bounds are inclusive, with microsecond precision. A sum is 0 if there are no events or ``end_col`` is null.
    Full hours inside the window use hourly aggregates; only the two boundary hours are evaluated by exact timestamp.
    """
    if days < 1:
        raise ValueError("the stretch must be at least one day long")
    lookback = lit(timedelta(days=days))
    names = list(values)
    anchors = rows.select(
        key, col(end_col).alias("ts"), lit(True).alias("_anchor")
    ).dropna()
    bounds = anchors.groupBy(key).agg(
        (F.min("ts") - lookback).alias("_from"), F.max("ts").alias("_to")
    )
    events_in_range = (
        lookup(events, bounds, key, "inner")
        .filter(col("ts").between(col("_from"), col("_to")))
        .select(
            key, "ts", *[as_column(value).alias(name) for name, value in values.items()]
        )
    )
    combined = materialize(stack(events_in_range, anchors))

    full_hour_sums = {
        f"_inside_{name}": Sum(name, 1 - days * HOURS_PER_DAY, -1) for name in names
    }
    hourly = combined.withColumn(SLOT, hour_index("ts"))
    totals = lookup(
        _sum_boundary_hours(combined, key, lookback, names),
        _compute_slot_measures(hourly, key, full_hour_sums),
        [key, SLOT],
    ).select(
        key,
        col("ts").alias(end_col),
        *[(col(name) + or_zero(f"_inside_{name}")).alias(name) for name in names],
    )
    return lookup(rows, totals, [key, end_col]).fillna(0, names)


def _compute_slot_measures(
    combined: DataFrame,
    key: str,
    measures: Mapping[str, Measure],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Compute the measures for every slot that has an anchor. ``combined`` is the union of events and anchors."""
    slot_aggs = [measure.in_slot().alias(name) for name, measure in measures.items()]
    slots = (
        combined.dropna(subset=[key, SLOT])
        .groupBy(key, SLOT)
        .agg(F.max("_anchor").alias("_anchor"), *slot_aggs)
    )
    if keys is not None:
        slots = semi_join_aggregated(slots, keys, key)
    window = Window.partitionBy(key)
    windowed = slots.withColumns(
        {name: measure.at_anchor(name, window) for name, measure in measures.items()}
    )
    return windowed.filter("_anchor").drop("_anchor")


def _sum_boundary_hours(
    combined: DataFrame, key: str, lookback: Column, names: list[str]
) -> DataFrame:
    """Sum the events in the partial first and last hours of each distinct anchor's trailing window.

    An event enters the window at its timestamp and exits ``lookback`` later. Within its own hour, each anchor sums
    the events that enter at or before its timestamp and those that exit at or after it.
    """
    transition_times = when(col("_anchor"), array("ts")).otherwise(
        array("ts", col("ts") + lookback)
    )
    transitions = (
        combined.select(
            key, "_anchor", posexplode(transition_times).alias("_leaves", "ts"), *names
        )
        .groupBy(key, "ts")
        .agg(
            F.max("_anchor").alias("_anchor"),
            *[
                total(name, col("_leaves") == 0).alias(f"_enters_{name}")
                for name in names
            ],
            *[
                total(name, col("_leaves") == 1).alias(f"_leaves_{name}")
                for name in names
            ],
        )
        .withColumn(SLOT, hour_index("ts"))
    )
    hour_window = Window.partitionBy(key, SLOT)
    preceding = hour_window.orderBy("ts")
    following = hour_window.orderBy(desc("ts"))
    sums = [
        (
            F.sum(f"_enters_{name}").over(preceding)
            + F.sum(f"_leaves_{name}").over(following)
        ).alias(name)
        for name in names
    ]
    return (
        transitions.select(key, SLOT, "ts", "_anchor", *sums)
        .filter("_anchor")
        .drop("_anchor")
    )
