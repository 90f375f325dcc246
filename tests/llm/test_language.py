"""Test CRF inference against brute-force enumeration, and language identification on held-out and code-switched text."""

import itertools
import zlib

import numpy as np
import pytest

from linecycle.llm.crf import Posterior
from linecycle.llm.language import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from linecycle.llm.queries import document_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    generate_words,
    read_records,
)
from tests.support.results import collect_sorted_rows

LABELLED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"
# Three synthetic languages whose alphabets share the letter "a".
ALPHABETS = {"north": "akstø", "south": "aeilm", "east": "aжзюя"}


def generate_text(language: str, seed: int, word_count: int) -> str:
    return " ".join(generate_words(seed, word_count, ALPHABETS[language]))


@pytest.fixture(scope="module")
def labelled(frame):
    rows = [
        (seed, f"{generate_text(language, seed, 40)} aaa", language)
        for language in ALPHABETS
        for seed in range(30)
    ]
    return frame(
        LABELLED_DOCUMENTS_SCHEMA,
        *rows,
        *rows[:5],
        (None, None, "north"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 3, 3, 8, 9, 12])
    scores = rng.normal(size=(12, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(bounds, bounds[1:]):
        positions = np.arange(start, end)
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=end - start)
        ]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = Posterior(scores, transitions, bounds)
    np.testing.assert_allclose(posterior.marginals(), marginals)
    np.testing.assert_allclose(posterior.expected_transitions(), transition_counts)


def test_held_out_accuracy(spark, sample):
    predictions = collect_by_id(document_languages(spark, sample))
    documents = read_records(sample, "documents")
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        >= 0.98
    )
    assert len(predictions) == len(documents) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


def test_model_favours_same_language_transitions(model):
    assert model.languages == ("east", "north", "south")
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_detects_code_switches_and_labels_ambiguous_words_from_context(frame, model):
    north_text = (
        f"{generate_text('north', 100, 10)} aaa 42 {generate_text('north', 101, 8)}"
    )
    south_text = (
        f"{generate_text('south', 100, 10)} aaa 42 {generate_text('south', 101, 28)}"
    )
    prediction = collect_by_id(
        identify_languages(
            frame(DOCUMENTS_SCHEMA, (1, f"{north_text}\n{south_text}")), model
        )
    )[1]
    assert [tuple(span.values()) for span in prediction["spans"]] == [
        ("north", 0, 20),
        ("south", 20, 40),
    ]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "south",
        pytest.approx(39 / 58, abs=0.02),
    )


def test_classifies_long_text_without_truncation(frame, model):
    text = f"{generate_text('north', 1, 20_000)} {generate_text('east', 1, 30_000)}"
    prediction = collect_by_id(
        identify_languages(frame(DOCUMENTS_SCHEMA, (1, text)), model)
    )[1]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "east",
        pytest.approx(0.6, abs=0.01),
    )


def test_texts_without_letters_are_undetermined(frame, model):
    documents_df = frame(
        DOCUMENTS_SCHEMA,
        (1, None),
        (2, ""),
        (None, "12 + 3 \u0301 😀"),
        (4, " "),
        (4, " "),
    )
    assert (
        collect_sorted_rows(
            identify_languages(documents_df, model).select(
                "lang_pred", "score", "spans"
            )
        )
        == [("und", 0, [])] * 5
    )


def test_filtering_preserves_row_values_and_labelling_overwrites_colliding_columns(
    frame, model
):
    mixed_text = " ".join(generate_text(language, 7, 20) for language in ALPHABETS)
    rows = [
        (1, generate_text("north", 7, 20), "x"),
        (2, generate_text("east", 7, 20), "x"),
        (3, mixed_text, "x"),
        (4, None, "x"),
    ]
    documents_df = frame(f"{DOCUMENTS_SCHEMA}, score string", *rows)
    assert collect_sorted_rows(filter_by_language(documents_df, model)) == rows[:2]
    assert (
        collect_sorted_rows(filter_by_language(documents_df, model, wanted=["east"]))
        == rows[1:2]
    )
    assert collect_by_id(identify_languages(documents_df, model))[1]["score"] > 0.9


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled, model):
    small_model, repartitioned_model = (
        fit_language_model(df, 4, 50) for df in (labelled, labelled.repartition(5))
    )
    assert np.array_equal(small_model.weights, repartitioned_model.weights)
    assert np.count_nonzero(small_model.weights) < np.count_nonzero(model.weights) / 2


def test_handles_single_language_and_empty_training_sets(frame):
    documents_df = frame(LABELLED_DOCUMENTS_SCHEMA, (1, "some words", "only"))
    assert (
        collect_by_id(
            identify_languages(documents_df, fit_language_model(documents_df))
        )[1]["lang_pred"]
        == "only"
    )
    empty_model = fit_language_model(frame(LABELLED_DOCUMENTS_SCHEMA))
    assert (
        collect_by_id(identify_languages(documents_df, empty_model))[1]["lang_pred"]
        == "und"
    )
    assert collect_sorted_rows(filter_by_language(documents_df, empty_model)) == []


def test_handles_empty_input(frame, model):
    assert collect_sorted_rows(identify_languages(frame(DOCUMENTS_SCHEMA), model)) == []


def test_rejects_too_many_languages(frame):
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            frame(
                LABELLED_DOCUMENTS_SCHEMA,
                *[(1, "word", str(label)) for label in range(MAX_LANGUAGES + 1)],
            )
        )
