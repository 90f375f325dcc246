"""Word-level language identification with support for code-switching."""

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_list,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substr,
    xxhash64,
)

from linecycle.functions.numbers import deterministic_uniform
from linecycle.llm.batches import Fields, computed, build_list_array, build_struct_array
from linecycle.llm.language_model import LanguageModel, extract_normalised_words, train
from linecycle.llm.words import offsets_to_group_ids

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_SPANS_TYPE = "array<struct<lang: string, first_word: bigint, n_words: bigint>>"


def fit_language_model(
    labelled_documents: DataFrame,
    texts_per_language: int = 500,
    chars_per_text: int = 2000,
    seed: int = 0,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a language identification model on a bounded sample of the texts, stratified by ``label``.

    Samples up to ``texts_per_language`` distinct texts per language, taking a passage of up to ``chars_per_text``
    characters from a random offset in each. Rows with a null label or no letters are ignored; if no rows remain,
    the model has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    rows = labelled_documents.select(
        col(label).alias("label"), col(text).alias("text")
    ).dropna()
    n_offsets = greatest(length("text") - chars_per_text, lit(0)) + 1
    passage = substr(
        "text", pmod(xxhash64("text"), n_offsets).cast("int") + 1, lit(chars_per_text)
    )
    rows = rows.select(
        "label",
        deterministic_uniform(seed, "text").alias("draw"),
        passage.alias("passage"),
    )
    rows = rows.filter(col("passage").rlike(_LETTER_PATTERN))

    label_counts = (
        rows.groupBy("label").agg(approx_count_distinct("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"column {label} names more than {MAX_LANGUAGES} languages")
    if not label_counts:
        return train({}, seed)
    # Downsample during the scan so only about twice the sample size is shuffled, however many texts a language has.
    fractions = create_map(
        *[
            lit(value)
            for name, count in label_counts
            for value in (name, 2 * texts_per_language / count)
        ]
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "passage")
    )
    candidates = (
        rows.filter(col("draw") < fractions[col("label")])
        .distinct()
        .withColumn("place", row_number)
    )
    sample = (
        candidates.filter(col("place") <= texts_per_language)
        .groupBy("label")
        .agg(collect_list("passage"))
    )
    return train({name: sorted(passages) for name, passages in sample.collect()}, seed)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Predict the language of each word and add document-level prediction columns, without a shuffle.

    - ``lang_pred``: the language with the highest expected fraction of the words that contain a letter. Ties are
      broken by name.
    - ``score``: that fraction, from 0 to 1.
    - ``spans``: runs of words with the same most likely language, as ``lang``, 0-based ``first_word``, ``n_words``.

    Texts that are null or contain no letters get ``und``, a score of 0 and no spans. The same applies to all texts
    if the model has no languages.
    """
    return documents.withColumns(_prediction_columns(model, text))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted as a ``wanted`` language (default: any known one) with a score of at least ``min_score``."""
    predictions = _prediction_columns(model, text)
    is_wanted = predictions["lang_pred"].isin(
        *(model.languages if wanted is None else wanted)
    )
    return documents.filter(is_wanted & (predictions["score"] >= min_score))


def _prediction_columns(model: LanguageModel, text: str) -> dict[str, Column]:
    if not model.languages:
        return {
            "lang_pred": lit(UNDETERMINED),
            "score": lit(0.0),
            "spans": array().cast(_SPANS_TYPE),
        }
    return computed(
        partial(_predict_languages, model),
        f"lang_pred string, score double, spans {_SPANS_TYPE}",
        text,
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> Fields:
    words = extract_normalised_words(texts)
    text_ids = offsets_to_group_ids(words.bounds)
    has_letter = pc.match_substring_regex(words.vocabulary, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )[words.ids]
    alpha_word_counts = words.totals(has_letter)
    marginals = model.posterior(words).marginals()
    expected_counts = np.array(
        [
            np.bincount(text_ids, column * has_letter, len(texts))
            for column in marginals.T
        ]
    )

    labels = marginals.argmax(axis=1)
    starts = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(text_ids, prepend=-1))
    lengths = np.diff(starts, append=len(labels))
    is_determined = alpha_word_counts[text_ids[starts]] > 0
    starts = starts[is_determined]
    lengths = lengths[is_determined]
    languages = pa.array([*model.languages, UNDETERMINED])
    first_words = starts - words.bounds[text_ids[starts]]
    spans = build_struct_array(
        lang=languages.take(labels[starts]), first_word=first_words, n_words=lengths
    )
    return {
        "lang_pred": languages.take(
            np.where(
                alpha_word_counts > 0,
                expected_counts.argmax(axis=0),
                len(model.languages),
            )
        ),
        # Round off floating-point noise, which depends on how many sequences were batched together.
        "score": np.round(
            expected_counts.max(axis=0) / np.maximum(alpha_word_counts, 1), 9
        ),
        "spans": build_list_array(spans, np.searchsorted(starts, words.bounds)),
    }
