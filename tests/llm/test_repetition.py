"""Tests for repetition coverage against hand-computed, brute-force and SQL references."""

import random
from collections import Counter

import pytest

from linecycle.llm.queries import document_repetition
from linecycle.llm.repetition import (
    RepetitionLimits,
    drop_repetitive,
    measure_repetition,
)
from linecycle.llm.statements import DOCUMENT_REPETITION
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    get_physical_plan,
    generate_words,
    words_of,
)
from tests.support.results import assert_matches_sql, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def find_covered_words(words: list[str], n: int) -> list[str]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[position] for position in positions]


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(document_repetition(spark, sample), DOCUMENT_REPETITION, sample)


def test_metrics_match_hand_computed_values(frame):
    text = "a b c d é😀\n \na b c d é😀\n \n<x>#\na b c d é😀 "
    metrics = collect_by_id(measure_repetition(frame(DOCUMENTS_SCHEMA, (1, text))))[1]
    assert [metrics[name] for name in COUNT_COLUMNS] == [16, 22, 3, 1, 15]
    assert (
        metrics["dup_line_share"],
        metrics["dup_5gram_share"],
        metrics["dup_6gram_share"],
    ) == (10 / 35, 18 / 22, 0)


def test_coverage_matches_brute_force_on_small_vocabulary(frame):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "bb ", "ccc\n"], k=rng.randrange(120)))
        for _ in range(300)
    ]
    limits = RepetitionLimits(ngram_shares={1: 1.0, 2: 1.0, 5: 1.0, 8: 1.0})
    metrics = collect_by_id(
        measure_repetition(frame(DOCUMENTS_SCHEMA, *enumerate(texts)), limits)
    )
    for doc_id, words in enumerate(map(words_of, texts)):
        assert metrics[doc_id]["n_repeat_words"] == len(find_covered_words(words, 5))
        for n in limits.ngram_shares:
            chars = (
                metrics[doc_id][f"dup_{n}gram_share"] * metrics[doc_id]["word_chars"]
            )
            assert chars == pytest.approx(len("".join(find_covered_words(words, n))))


def test_filter_flags_at_threshold_boundaries(frame):
    short = list("abcde")
    long = [letter * 20 for letter in "abcde"]
    texts = {
        1: generate_words(1, 9),
        2: generate_words(1, 10),
        3: short + generate_words(1, 40) + short,
        4: short + generate_words(1, 39) + short,
        5: long + generate_words(1, 90) + long,
    }
    metrics_df = measure_repetition(
        frame(
            DOCUMENTS_SCHEMA,
            *[(doc_id, " ".join(words)) for doc_id, words in texts.items()],
        )
    )
    expected = [
        (1, True, False),
        (2, False, True),
        (3, False, True),
        (4, True, False),
        (5, False, False),
    ]
    assert (
        collect_sorted_rows(metrics_df.select("doc_id", "base_failed", "kept"))
        == expected
    )


def test_null_empty_and_blank_texts_have_zero_counts_and_are_rejected(frame):
    metrics_df = measure_repetition(
        frame(DOCUMENTS_SCHEMA, (1, None), (None, ""), (3, " \n \n"), (3, " \n \n"))
    )
    assert (
        collect_sorted_rows(
            metrics_df.select(*COUNT_COLUMNS, "dup_5gram_share", "kept")
        )
        == [(0, 0, 0, 0, 0, 0.0, False)] * 4
    )


def test_detects_repetition_at_end_of_long_text(frame):
    words = generate_words(2, 400_000)
    assert (
        collect_by_id(
            measure_repetition(
                frame(DOCUMENTS_SCHEMA, (1, " ".join(words + words[:7])))
            )
        )[1]["n_repeat_words"]
        == 14
    )


def test_colliding_columns_are_overwritten_by_metrics_and_preserved_by_filter(frame):
    valid_text = " ".join(generate_words(1, 20))
    documents = frame(
        f"{DOCUMENTS_SCHEMA}, kept string",
        (1, valid_text, "mine"),
        (2, "short", "mine"),
    )
    assert collect_sorted_rows(
        measure_repetition(documents).select("doc_id", "kept")
    ) == [(1, True), (2, False)]
    assert collect_sorted_rows(drop_repetitive(documents)) == [(1, valid_text, "mine")]


def test_empty_input_returns_no_rows(frame):
    assert (
        collect_sorted_rows(measure_repetition(frame(DOCUMENTS_SCHEMA)))
        == collect_sorted_rows(drop_repetitive(frame(DOCUMENTS_SCHEMA)))
        == []
    )


def test_query_evaluates_udf_once_without_shuffle(spark, sample):
    plan = get_physical_plan(document_repetition(spark, sample))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
