"""Quality filters based on duplicate lines and duplicate word n-grams within a text."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest

from linecycle.functions.numbers import or_zero, safe_divide
from linecycle.llm.batches import Fields, computed
from linecycle.llm.words import (
    HASH_BASE,
    Words,
    counts_to_offsets,
    offsets_to_group_ids,
    splitmix64,
)

# Maximum fraction of characters in duplicate n-grams, keyed by n, from Rae et al., "Scaling Language Models" (2021).
DUPLICATE_NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a text must meet to be kept. ``min_words`` and ``repeat_words_percent`` define the base rule."""

    min_words: int = 10
    repeat_words_percent: int = 20
    line_share: float = 0.2
    ngram_shares: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_THRESHOLDS.copy
    )


def measure_repetition(
    documents: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text: str = "text",
) -> DataFrame:
    """Add repetition metrics and filter flags to each row, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words and ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``dup_line_share``: fraction of the characters in non-blank lines that belong to those duplicates.
    - ``n_repeat_words``: number of words in 5-grams that occur at least twice, including the first occurrence.
    - ``dup_<n>gram_share``, for each n in ``limits``: fraction of ``word_chars`` in n-grams that occur at least twice.
      A word covered by overlapping n-grams counts once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``kept``: whether every limit is met. Limits are inclusive.

    Null, empty and blank texts score zero on every metric, so they fail the minimum word count.
    """
    return documents.withColumns(_repetition_columns(text, limits))


def drop_repetitive(
    documents: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``measure_repetition`` flags as ``kept``, without adding the metric columns."""
    return documents.filter(_repetition_columns(text, limits)["kept"])


def _repetition_columns(text: str, limits: RepetitionLimits) -> dict[str, Column]:
    field_names = [
        *_COUNT_COLUMNS,
        "line_chars",
        "dup_line_chars",
        *[f"dup_{n}gram_chars" for n in limits.ngram_shares],
    ]
    compute_counts = partial(
        _compute_repetition_counts, max([_REPEAT_WINDOW, *limits.ngram_shares])
    )
    counts = computed(
        compute_counts, ", ".join(f"{name} bigint" for name in field_names), text
    )

    ratios = {
        "dup_line_share": or_zero(
            safe_divide(counts["dup_line_chars"], counts["line_chars"])
        )
    }
    for n in limits.ngram_shares:
        ratios[f"dup_{n}gram_share"] = or_zero(
            safe_divide(counts[f"dup_{n}gram_chars"], counts["word_chars"])
        )
    too_short = counts["n_words"] < limits.min_words
    base_failed = too_short | (
        100 * counts["n_repeat_words"] > limits.repeat_words_percent * counts["n_words"]
    )
    thresholds = [limits.line_share, *limits.ngram_shares.values()]
    failed = greatest(
        base_failed,
        *[ratio > threshold for ratio, threshold in zip(ratios.values(), thresholds)],
    )
    return {
        **{name: counts[name] for name in _COUNT_COLUMNS},
        "base_failed": base_failed,
        "kept": ~failed,
        **ratios,
    }


def _compute_repetition_counts(longest: int, texts: pa.Array) -> Fields:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    char_offsets = counts_to_offsets(lengths)
    counts = {
        "n_words": words.counts(),
        "word_chars": words.totals(lengths),
        "n_symbols": words.totals(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN).to_numpy()[
                words.ids
            ]
        ),
        **_count_duplicate_lines(texts),
    }
    for n, starts in _find_duplicate_ngrams(words, longest):
        # Clip each n-gram at the start of the next to avoid double-counting overlaps.
        ends = np.minimum(starts + n, np.append(starts[1:], len(words.ids)))
        text_offsets = np.searchsorted(starts, words.bounds)
        counts[f"dup_{n}gram_chars"] = np.diff(
            counts_to_offsets(char_offsets[ends] - char_offsets[starts])[text_offsets]
        )
        if n == _REPEAT_WINDOW:
            counts["n_repeat_words"] = np.diff(
                counts_to_offsets(ends - starts)[text_offsets]
            )
    return counts


def _find_duplicate_ngrams(
    words: Words, longest: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n up to ``longest`` with the start positions of n-grams that occur at least twice in the same text.

    The rolling hash is extended by one word per iteration. Only a duplicate n-gram can be the prefix of a longer
    duplicate, so unique n-grams are pruned. In typical prose, few candidates remain after the first few iterations.
    """
    hashes = words.hashes()
    text_ids = offsets_to_group_ids(words.bounds)
    text_ends = words.bounds[1:][text_ids]
    starts = np.arange(len(hashes))
    ngram_hashes = splitmix64(text_ids)
    for n in range(1, longest + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        ngram_hashes = ngram_hashes[in_bounds] * HASH_BASE + hashes[starts + n - 1]
        _, ngram_ids, occurrences = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        is_duplicate = occurrences[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_hashes = ngram_hashes[is_duplicate]
        yield n, starts


def _count_duplicate_lines(texts: pa.Array) -> Fields:
    lines = Words.from_lists(pc.split_pattern(texts, "\n")).without_blanks()
    lengths = pc.utf8_length(lines.vocabulary).to_numpy()[lines.ids]
    is_duplicate = np.ones(len(lines.ids), bool)
    is_duplicate[
        np.unique(
            offsets_to_group_ids(lines.bounds) * len(lines.vocabulary) + lines.ids,
            return_index=True,
        )[1]
    ] = False
    return {
        "n_dup_lines": lines.totals(is_duplicate),
        "line_chars": lines.totals(lengths),
        "dup_line_chars": lines.totals(lengths * is_duplicate),
    }
