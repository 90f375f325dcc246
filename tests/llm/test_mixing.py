"""Test source targets against iterative budget redistribution, and the schedule against a sequential golden-ratio reference."""

import bisect
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from linecycle.llm import mixing
from linecycle.llm.mixing import MixConfig, mix_sources
from linecycle.llm.queries import source_mix, default_mix_config
from tests.llm.support import collect_by_id, get_physical_plan, read_records, words_of
from tests.support.results import collect_sorted_rows

DOCUMENT_SIZES_SCHEMA = "doc_id bigint, source string, words bigint"
BLOCK_SIZE = 50


def compute_expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([3, 1, 2]),
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes.keys() - capped)
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes.keys() - capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "a", "é", "\uffff", "😀", None]
    return [
        (doc_id, rng.choice(sources), rng.choice([1, 7, 30, 50, 400]))
        for doc_id in range(600)
    ]


@pytest.fixture(scope="module")
def recipe(spark):
    return MixConfig(
        default_mix_config().weight, budget=1.5, max_epochs=2, block_words=BLOCK_SIZE
    )


@pytest.fixture(scope="module")
def mix(frame, rows, recipe):
    return mix_sources(frame(DOCUMENT_SIZES_SCHEMA, *rows), "words", recipe)


def assert_meets_targets(allocations: list[dict]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in allocations:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes)
    for row in allocations:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        epochs = row["target"] / max(row["source_size"], 1)
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= min(math.ceil(epochs), 2) * row["size"]
        )
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 for source in targets
    )


def test_query_meets_all_targets_without_python_udfs(spark, sample):
    result_df = source_mix(spark, sample)
    allocations = collect_by_id(result_df)
    sizes = {
        row["doc_id"]: len(words_of(row["text"]))
        for row in read_records(sample, "documents")
    }
    assert {doc_id: row["size"] for doc_id, row in allocations.items()} == sizes
    assert_meets_targets(list(allocations.values()))
    assert [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if node in get_physical_plan(result_df)
    ] == []


def test_assigns_source_weights_in_code_point_order_with_nulls_last(mix):
    assert_meets_targets(mix.accounts().toArrow().to_pylist())


def test_slots_follow_golden_ratio_sequence_with_fixed_size_blocks(mix):
    slots, word_counts = defaultdict(list), Counter()
    for row in mix.readings().toArrow().to_pylist():
        word_counts[row["source"]] += row["taken"]
        end_offsets = itertools.accumulate(piece["n_words"] for piece in row["pieces"])
        assert [0, *end_offsets] == [
            *[piece["first_word"] for piece in row["pieces"]],
            row["taken"],
        ]
        for piece in row["pieces"]:
            slots[piece["slot"], row["source"]] += range(
                piece["offset"], piece["offset"] + piece["n_words"]
            )

    sources = sorted(word_counts, key=lambda source: (source is None, source))
    cumulative_blocks = list(
        itertools.accumulate(
            math.ceil(word_counts[source] / BLOCK_SIZE) for source in sources
        )
    )
    expected = {}
    for slot in range(2 * cumulative_blocks[-1]):
        source = sources[
            bisect.bisect(
                cumulative_blocks, slot * (5**0.5 - 1) / 2 % 1 * cumulative_blocks[-1]
            )
        ]
        if block_words := min(word_counts[source], BLOCK_SIZE):
            expected[slot, source] = list(range(block_words))
            word_counts[source] -= block_words
    assert {slot: sorted(offsets) for slot, offsets in slots.items()} == expected


def test_output_is_independent_of_row_order_and_partitioning(
    frame, rows, recipe, mix, configure
):
    expected = collect_sorted_rows(mix.readings().drop("pieces"))
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    repartitioned_mix = mix_sources(
        frame(DOCUMENT_SIZES_SCHEMA, *reversed(rows)).repartition(5), "words", recipe
    )
    assert collect_sorted_rows(repartitioned_mix.readings().drop("pieces")) == expected


def test_handles_nulls_duplicates_long_documents_and_column_collisions(frame, recipe):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", None),
        (None, None, 0),
        (2, "b", 100_000),
        (3, "c", -4),
    ]
    documents_df = frame(
        f"{DOCUMENT_SIZES_SCHEMA}, key string, taken string",
        *[(*row, "mine", "mine") for row in rows],
    )
    allocations = (
        mix_sources(documents_df, "words", recipe).accounts().toArrow().to_pylist()
    )
    assert [row["key"] for row in allocations] == ["mine"] * 6
    assert sorted(row["taken"] for row in allocations) == [0, 0, 0, 20, 20, 149_990]
    assert_meets_targets(allocations)


def test_skips_unweighted_sources_and_caps_excess_budget_at_max_epochs(frame):
    config = MixConfig(when(col("source") != "b", 1), budget=9.0, max_epochs=3)
    allocations_df = mix_sources(
        frame(DOCUMENT_SIZES_SCHEMA, (1, "a", 5), (2, "b", 6), (3, "c", 7)),
        "words",
        config,
    ).accounts()
    assert collect_sorted_rows(allocations_df.select("doc_id", "target", "taken")) == [
        (1, 15, 15),
        (2, 0, 0),
        (3, 21, 21),
    ]


def test_handles_empty_input(frame, recipe):
    empty_mix = mix_sources(frame(DOCUMENT_SIZES_SCHEMA), "words", recipe)
    assert (
        collect_sorted_rows(empty_mix.accounts())
        == collect_sorted_rows(empty_mix.readings())
        == []
    )


def test_rejects_too_many_sources(frame, rows, recipe, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="sources"):
        mix_sources(frame(DOCUMENT_SIZES_SCHEMA, *rows), "words", recipe)
