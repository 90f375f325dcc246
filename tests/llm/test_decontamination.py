"""Test greedy string tiling against the cubic brute-force algorithm, and detection of injected synthetic benchmark items."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linecycle.llm import decontamination
from linecycle.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contaminated,
)
from linecycle.llm.queries import benchmark_contamination
from linecycle.llm.tiling import greedy_string_tiling
from linecycle.llm.words import splitmix64
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    generate_words,
    read_records,
)
from tests.support.results import collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEM_WORDS = generate_words(1, 24)


def find_tiles_brute_force(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []
    while True:
        longest_tile = (0, 0, 0)
        for item_start, text_start in itertools.product(
            range(len(item)), range(len(text))
        ):
            matches = itertools.takewhile(
                lambda pair: pair[0] == pair[1],
                zip(item[item_start:], text[text_start:]),
            )
            longest_tile = max(
                longest_tile,
                (item_start, text_start, len(list(matches))),
                key=lambda tile: tile[2],
            )
        item_start, text_start, length = longest_tile
        if length < min_match:
            return tiles
        tiles.append(longest_tile)
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = ["marked"] * length, [None] * length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=20),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force(item, text, min_match):
    tiles = greedy_string_tiling(
        splitmix64(np.array(item, int)), splitmix64(np.array(text, int)), min_match
    )
    assert tiles == find_tiles_brute_force(item, text, min_match)


def test_contamination_search_matches_brute_force(frame):
    rng = random.Random(1)
    items, texts = (
        [rng.choices("abcd", k=rng.randint(3, max_words)) for _ in range(40)]
        for max_words in (16, 25)
    )
    items = sorted(set(map(tuple, items)))
    doc_rows, item_rows = (
        [(i, " ".join(words)) for i, words in enumerate(dataset)]
        for dataset in (texts, items)
    )
    results = collect_by_id(
        flag_contaminated(
            frame(DOCUMENTS_SCHEMA, *doc_rows),
            frame(BENCHMARK_SCHEMA, *item_rows),
            OverlapConfig(3, 0.7),
        )
    )
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(tile[2] for tile in find_tiles_brute_force(item, text, 3)) / len(item)
            for item in items
        ]
        matches = [coverage for coverage in coverages if coverage >= 0.7]
        assert (results[doc_id]["n_items"], results[doc_id]["coverage"]) == (
            len(matches),
            max(matches, default=None),
        )


def test_coverage_of_reordered_edited_and_partial_items(frame):
    filler = generate_words(2, 30)
    texts = {
        1: BENCHMARK_ITEM_WORDS[16:]
        + filler[:5]
        + BENCHMARK_ITEM_WORDS[8:16]
        + filler[5:]
        + BENCHMARK_ITEM_WORDS[:8],
        2: [f'"{word.upper()}", -' for word in BENCHMARK_ITEM_WORDS],
        3: BENCHMARK_ITEM_WORDS[:10] + ["other"] + BENCHMARK_ITEM_WORDS[11:],
        4: filler + BENCHMARK_ITEM_WORDS[:12],
        5: BENCHMARK_ITEM_WORDS[:11] + filler + BENCHMARK_ITEM_WORDS[:11],
        6: BENCHMARK_ITEM_WORDS[::-1],
        7: generate_words(3, 300_000) + BENCHMARK_ITEM_WORDS,
    }
    documents_df = frame(
        DOCUMENTS_SCHEMA,
        *[(doc_id, " ".join(words)) for doc_id, words in texts.items()],
    )
    results = collect_by_id(
        flag_contaminated(
            documents_df, frame(BENCHMARK_SCHEMA, (9, " ".join(BENCHMARK_ITEM_WORDS)))
        )
    )
    assert [results[doc_id]["coverage"] for doc_id in texts] == [
        1,
        1,
        23 / 24,
        0.5,
        None,
        None,
        1,
    ]
    assert [tuple(tile.values()) for tile in results[1]["tiles"]] == [
        (0, 46, 8),
        (8, 13, 8),
        (16, 0, 8),
    ]


def test_handles_nulls_ties_duplicates_and_column_collisions(frame):
    item = " ".join(BENCHMARK_ITEM_WORDS)
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        (None, item),
        (8, item),
        (8, item),
        (7, item.upper()),
        (1, None),
        (2, "too short"),
    )
    rows = [
        (*row, "x", "x")
        for row in [(1, item), (1, item), (1, "too short"), (2, None), (None, "")]
    ]
    documents_df = frame(f"{DOCUMENTS_SCHEMA}, key string, item_id string", *rows)
    flagged_df = flag_contaminated(documents_df, benchmark_df).select(
        "contaminated", "key", "n_items", "item_id"
    )
    assert (
        collect_sorted_rows(flagged_df)
        == [(False, "x", 0, None)] * 3 + [(True, "x", 2, 7)] * 2
    )
    assert (
        collect_sorted_rows(drop_contaminated(documents_df, benchmark_df)) == rows[2:]
    )


def test_handles_empty_inputs(frame):
    assert (
        collect_sorted_rows(
            flag_contaminated(
                frame(DOCUMENTS_SCHEMA),
                frame(BENCHMARK_SCHEMA, (1, " ".join(BENCHMARK_ITEM_WORDS))),
            )
        )
        == []
    )
    assert collect_sorted_rows(
        drop_contaminated(
            frame(DOCUMENTS_SCHEMA, (1, "a b c d")), frame(BENCHMARK_SCHEMA)
        )
    ) == [(1, "a b c d")]


def test_query_flags_all_verbatim_matches_with_few_false_positives(spark, sample):
    items = [row["text"] for row in read_records(sample, "benchmark")]
    verbatim_ids = {
        row["doc_id"]
        for row in read_records(sample, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_id(benchmark_contamination(spark, sample)).items()
        if row["contaminated"]
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def test_rejects_invalid_min_coverage():
    with pytest.raises(ValueError, match="coverage"):
        OverlapConfig(min_coverage=0)


def test_boilerplate_causes_no_join_explosion_or_missed_matches(frame, monkeypatch):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}x{index}" for index in range(count))

    def lookup_spy(df, lookup_df, on, *how):
        joined_df = original_lookup(df, lookup_df, on, *how)
        if on == "seed" and {"key", "item_key"} <= set(joined_df.columns):
            join_row_counts.append(joined_df.count())
        return joined_df

    join_row_counts = []
    original_lookup = decontamination.lookup
    monkeypatch.setattr(decontamination, "lookup", lookup_spy)
    # Forty items share the instruction (16 of 40 words), and another twenty share the story (20 of 24 words).
    instruction = make_text("instruction", 16)
    story = make_text("story", 20)
    items = [
        (item_id, f"{instruction} {make_text(f'question{item_id}', 24)}")
        for item_id in range(40)
    ]
    items += [
        (item_id, f"{story} {make_text(f'question{item_id}', 4)}")
        for item_id in range(40, 60)
    ]
    texts = [
        f"{make_text('question7', 4)} and {instruction}",
        f"{instruction} {make_text('question8', 3)}",
        story,
    ]
    texts += [f"{instruction} {make_text(f'text{index}', 30)}" for index in range(200)]
    documents_df = frame("doc_id int, text string", *enumerate(texts))
    benchmark_df = frame("item_id int, text string", *items)
    flagged_df = (
        flag_contaminated(documents_df, benchmark_df)
        .filter("contaminated")
        .sort("doc_id")
    )
    assert flagged_df.select("doc_id", "item_id", "n_items").collect() == [
        (0, 7, 1),
        (2, 40, 20),
    ]
    assert join_row_counts == [1 + 3 + 20 * 17]
