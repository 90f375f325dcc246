"""Tests for ProbMinHash against its definition, and for duplicate clustering against a brute-force reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linecycle.llm import near_duplicates
from linecycle.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from linecycle.llm.probminhash import (
    Shingles,
    generate_arrivals,
    probability_jaccard,
    compute_signatures,
)
from linecycle.llm.queries import near_duplicate_classes
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    generate_words,
    read_records,
    words_of,
)
from tests.support.results import collect_sorted_rows


def count_shingles(text: str | None, length: int = 5) -> Counter:
    words = words_of((text or "").lower())
    return Counter(
        " ".join(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    )


def compute_reference_similarity(x: Counter, y: Counter) -> float:
    """Compute probability Jaccard similarity, grouping shared shingles by weight pair and unshared ones by text."""
    shared = Counter((x[i], y[i]) for i in x.keys() & y.keys())
    x_only_weight = x.total() - sum(a * n for (a, _), n in shared.items())
    y_only_weight = y.total() - sum(b * n for (_, b), n in shared.items())
    groups = [*shared.items(), ((x_only_weight, 0), 1), ((0, y_only_weight), 1)]
    return sum(
        m / sum(n * max(a / x_i, b / y_i) for (a, b), n in groups)
        for (x_i, y_i), m in shared.items()
    )


def find_classes_brute_force(texts: dict[int, str]) -> dict[int, int]:
    shingles = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    shingle_sets = {doc_id: set(counts) for doc_id, counts in shingles.items()}
    classes = {doc_id: doc_id for doc_id in texts}
    for left, right in itertools.combinations(texts, 2):
        if classes[left] == classes[right] or shingle_sets[left].isdisjoint(
            shingle_sets[right]
        ):
            continue
        if compute_reference_similarity(shingles[left], shingles[right]) >= 0.8 - 1e-9:
            low, high = sorted((classes[left], classes[right]))
            classes = {
                doc_id: low if label == high else label
                for doc_id, label in classes.items()
            }
    return classes


def collect_duplicate_classes(documents) -> dict[int, int]:
    return dict(
        collect_sorted_rows(
            find_duplicate_clusters(documents).select("doc_id", "class_id")
        )
    )


def replace_random_words(
    words: list[str], rng: random.Random, num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random()}" if position in positions else word
        for position, word in enumerate(words)
    ]


@settings(deadline=None)
@given(st.text("ab ", max_size=60), st.text("ab ", max_size=60))
def test_probability_jaccard_matches_reference(left, right):
    shingles = Shingles.of(pa.array([left, right]), 2)
    expected = compute_reference_similarity(
        count_shingles(left, 2), count_shingles(right, 2)
    )
    assert probability_jaccard(
        shingles.of_text(0), shingles.of_text(1)
    ) == pytest.approx(expected)


def test_early_stopping_does_not_change_signatures():
    shingles = Shingles.of(
        pa.array(["", "a", "a a a b c", " ".join(generate_words(1, 300) + ["a"] * 50)]),
        1,
    )
    signatures = compute_signatures(shingles, 16)
    for text_index in range(4):
        hashes, weights = shingles.of_text(text_index)
        gaps, slots = generate_arrivals(hashes, np.arange(1000)[:, None], 16)
        times = np.cumsum(gaps, axis=0) / weights
        expected = [
            hashes[np.where(slots == slot, times, np.inf).min(axis=0).argmin()]
            for slot in range(16)
        ]
        assert signatures[text_index].tolist() == expected


@pytest.mark.parametrize(
    "pair", [("a b c d", "c d e"), ("a a a a a a a b", "a b b b c"), ("a b", "a a b b")]
)
def test_signature_match_rate_approximates_similarity(pair):
    left, right = compute_signatures(Shingles.of(pa.array(pair), 1), 4000)
    expected = compute_reference_similarity(*[count_shingles(text, 1) for text in pair])
    assert np.mean(left == right) == pytest.approx(expected, abs=0.03)


def test_query_matches_brute_force(spark, sample):
    expected = find_classes_brute_force(
        {row["doc_id"]: row["text"] for row in read_records(sample, "documents")}
    )
    sizes = Counter(expected.values())
    rows = [
        (doc_id, label, sizes[label], doc_id == label)
        for doc_id, label in sorted(expected.items())
    ]
    assert collect_sorted_rows(near_duplicate_classes(spark, sample)) == rows


def test_finds_links_between_non_centre_documents(frame):
    # Build trees of edits: most texts are below the similarity threshold for the root, but similar to their parent.
    rng, texts = random.Random(1), []
    for root in (
        generate_words(1, 120),
        generate_words(2, 100) + generate_words(3, 10) * 4,
    ):
        variants = [root]
        for _ in range(100):
            variants.append(
                replace_random_words(rng.choice(variants), rng, rng.randint(1, 4))[
                    rng.randrange(4) :
                ]
            )
        texts += [" ".join(words) for words in variants]
    expected = find_classes_brute_force(dict(enumerate(texts)))
    assert 20 < len(set(expected.values())) < 150
    assert (
        collect_duplicate_classes(frame(DOCUMENTS_SCHEMA, *enumerate(texts)))
        == expected
    )


def test_comparisons_per_document_are_bounded_for_large_groups(frame, monkeypatch):
    rng = random.Random(2)
    original_verify = near_duplicates._verified
    pair_counts = []
    variants = [
        " ".join(replace_random_words(generate_words(1, 150), rng, 1))
        for _ in range(1000)
    ]
    templated = [
        " ".join(generate_words(2, 100) + generate_words(seed, 20))
        for seed in range(10, 1010)
    ]
    texts = variants + templated + [" ".join(generate_words(3, 50))] * 1000

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    actual = collect_duplicate_classes(frame(DOCUMENTS_SCHEMA, *enumerate(texts)))
    assert [actual[doc_id] for doc_id in range(3000)] == [0] * 1000 + list(
        range(1000, 2000)
    ) + [2000] * 1000
    assert sum(pair_counts) < 10 * 2000


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(frame):
    words = generate_words(1, 104)
    long = generate_words(2, 200_000)
    texts = [
        words,
        words[:84],
        generate_words(3, 104),
        generate_words(3, 83),
        long,
        long[1000:],
        long[:100_000] + generate_words(4, 100_000),
    ]
    actual = collect_duplicate_classes(
        frame(DOCUMENTS_SCHEMA, *enumerate(map(" ".join, texts)))
    )
    assert [actual[doc_id] for doc_id in range(7)] == [0, 0, 2, 3, 4, 4, 6]


def test_handles_nulls_ties_duplicate_rows_and_column_collisions(frame):
    text = " ".join(generate_words(1, 30))
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, text.upper()),
        (5, "two words"),
        (None, "other words"),
    ]
    rows += [(9, None), (8, ""), (7, " \n")]
    documents = frame(
        f"{DOCUMENTS_SCHEMA}, key string, place string",
        *[(*row, "x", "y") for row in rows],
    )
    classes = [
        (5, 5, 1, True),
        *[(5, 5, 4, True)] * 2,
        (6, 5, 4, False),
        (7, 7, 3, True),
        (8, 7, 3, False),
    ]
    classes += [(9, 7, 3, False), (None, 5, 4, False), (None, None, 1, True)]
    assert collect_sorted_rows(find_duplicate_clusters(documents)) == classes
    deduplicated = {(5, text), (5, "two words"), (7, " \n"), (None, "other words")}
    assert Counter(collect_sorted_rows(drop_near_duplicates(documents))) == Counter(
        (*row, "x", "y") for row in deduplicated
    )


def test_handles_empty_input_and_rejects_invalid_threshold(frame):
    assert (
        collect_by_id(find_duplicate_clusters(frame(DOCUMENTS_SCHEMA)))
        == collect_by_id(drop_near_duplicates(frame(DOCUMENTS_SCHEMA)))
        == {}
    )
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
