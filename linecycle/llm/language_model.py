"""Features, training and inference for a conditional random field (CRF) that tags each word with a language."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linecycle.llm.crf import Posterior
from linecycle.llm.words import (
    RollingHash,
    Words,
    counts_to_offsets,
    offsets_to_group_ids,
    splitmix64,
    sliding_windows,
)

NGRAM_LENGTHS = (1, 2, 3)
AFFIX_LENGTHS = (1, 2, 3, 4)
LEXICON_WORDS = 500
HASHED_FEATURES = 2**18

# Each training step samples a new batch of sequences, built by concatenating monolingual runs of words.
_STEPS = 150
_CHAINS_PER_STEP = 48
_WORDS_PER_CHAIN = 40
_MEAN_RUN_WORDS = 12
_LEARNING_RATE, _WEIGHT_DECAY = 0.1, 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A CRF where ``weights[k, f]`` scores feature ``f`` for language ``k`` and ``transitions`` scores label pairs."""

    languages: tuple[str, ...]
    lexicons: tuple[pa.Array, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel word and feature ids for character n-grams, prefixes, suffixes and lexicon membership."""
        word_lengths = pc.utf8_length(vocabulary).to_numpy()
        offsets = counts_to_offsets(word_lengths)
        code_points = np.frombuffer(
            "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"),
            np.uint32,
        )
        rolling_hash = RollingHash(splitmix64(code_points))

        spans = [
            (*sliding_windows(offsets, length), length) for length in NGRAM_LENGTHS
        ]
        for length in AFFIX_LENGTHS:
            word_ids = np.flatnonzero(word_lengths >= length)
            spans += [
                (word_ids, offsets[word_ids], length),
                (word_ids, offsets[word_ids + 1] - length, length),
            ]
        pairs = [
            (
                word_ids,
                (rolling_hash.of(starts, length).view(np.int64) + feature_type)
                & (HASHED_FEATURES - 1),
            )
            for feature_type, (word_ids, starts, length) in enumerate(spans)
        ]
        for language_id, lexicon in enumerate(self.lexicons):
            word_ids = np.flatnonzero(pc.is_in(vocabulary, lexicon))
            pairs.append(
                (word_ids, np.full(len(word_ids), HASHED_FEATURES + language_id))
            )
        word_ids, feature_ids = zip(*pairs)
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def posterior(
        self, words: Words, features: tuple[np.ndarray, np.ndarray] | None = None
    ) -> Posterior:
        """Return the posterior over per-word language labels, treating each text as one sequence."""
        word_ids, feature_ids = features or self.features(words.vocabulary)
        scores = [
            np.bincount(word_ids, weights[feature_ids], len(words.vocabulary))[
                words.ids
            ]
            for weights in self.weights
        ]
        return Posterior(np.array(scores, float).T, self.transitions, words.bounds)


def extract_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, keeping only letters and combining marks. Words left empty are retained."""
    return Words.of(texts).lower(without=r"[^\p{L}\p{M}]+")


def train(texts_by_language: Mapping[str, Sequence[str]], seed: int) -> LanguageModel:
    """Fit a model by maximising the conditional likelihood with AdaGrad. Each text must contain a letter.

    The texts have one label each and no language switches, so the model is trained on synthetic code-switched
    sequences built from them. Languages are sampled uniformly, regardless of class imbalance in the input.
    """
    languages = tuple(sorted(texts_by_language))
    corpus = extract_normalised_words(
        pa.array([" ".join(texts_by_language[name]) for name in languages], pa.string())
    ).without_blanks()
    n_languages = len(languages)
    lexicons = tuple(
        _build_lexicon(corpus, language_id) for language_id in range(n_languages)
    )
    model = LanguageModel(
        languages,
        lexicons,
        np.zeros((n_languages, HASHED_FEATURES + n_languages), np.float32),
        np.zeros((n_languages, n_languages)),
    )
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    rng = np.random.default_rng(seed)
    for _ in range(_STEPS if n_languages > 1 else 0):
        active_features, weight_grad, transition_grad = _compute_gradient(
            model, *_sample_mixed_language_sequences(corpus, rng)
        )
        weight_grad_sq_sum[:, active_features] += weight_grad**2
        model.weights[:, active_features] += (
            _LEARNING_RATE
            * weight_grad
            / np.sqrt(weight_grad_sq_sum[:, active_features])
        )
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] += (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return model


def _build_lexicon(corpus: Words, language_id: int) -> pa.Array:
    """Return the language's most frequent words, excluding those that occur only once."""
    counts = np.bincount(
        corpus.ids[corpus.bounds[language_id] : corpus.bounds[language_id + 1]]
    )
    top_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return corpus.vocabulary.take(top_ids[counts[top_ids] > 1])


def _sample_mixed_language_sequences(
    corpus: Words, rng: np.random.Generator
) -> tuple[Words, np.ndarray]:
    """Return sequences built from runs of consecutive words in random languages, with a label for each word."""
    n_words = _CHAINS_PER_STEP * _WORDS_PER_CHAIN
    run_ids = offsets_to_group_ids(
        counts_to_offsets(rng.geometric(1 / _MEAN_RUN_WORDS, n_words))
    )[:n_words]
    labels = rng.integers(len(corpus.counts()), size=n_words)[run_ids]
    positions = (
        rng.integers(2**40, size=n_words)[run_ids] + np.arange(n_words)
    ) % corpus.counts()[labels]
    unique_ids, word_ids = np.unique(
        corpus.ids[corpus.bounds[labels] + positions], return_inverse=True
    )
    return (
        Words(
            corpus.vocabulary.take(unique_ids),
            word_ids,
            np.arange(0, n_words + 1, _WORDS_PER_CHAIN),
        ),
        labels,
    )


def _compute_gradient(
    model: LanguageModel, sequences: Words, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the active feature ids and the weight and transition gradients (observed minus expected counts)."""
    word_ids, feature_ids = features = model.features(sequences.vocabulary)
    posterior = model.posterior(sequences, features)
    observed = np.eye(len(model.languages))[labels]
    active_features, inverse_indices = np.unique(feature_ids, return_inverse=True)
    residuals = [
        np.bincount(sequences.ids, column)
        for column in (observed - posterior.marginals()).T
    ]
    weight_grad = np.array(
        [np.bincount(inverse_indices, residual[word_ids]) for residual in residuals]
    )
    _, bigram_starts = sliding_windows(sequences.bounds, 2)
    transition_grad = (
        observed[bigram_starts].T @ observed[bigram_starts + 1]
        - posterior.expected_transitions()
    )
    return (
        active_features,
        weight_grad - _WEIGHT_DECAY * model.weights[:, active_features],
        transition_grad,
    )
