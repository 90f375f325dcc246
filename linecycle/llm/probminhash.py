"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

The sketch implements the first algorithm in Ertl, "ProbMinHash" (2020). It estimates the similarity defined in Moulton
and Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions" (2018), which reduces to
the standard Jaccard index when no shingle repeats within a text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linecycle.llm.batches import CHUNK_ROWS
from linecycle.llm.words import (
    HASH_BASE,
    RollingHash,
    Words,
    offsets_to_group_ids,
    splitmix64,
    sliding_windows,
)

# Pack the text's index within its chunk and the shingle hash into 64 bits, so a single sort counts all shingles.
_HASH_BITS = np.uint64(64 - (CHUNK_ROWS - 1).bit_length())
_HASH_MASK = np.uint64(2 ** int(_HASH_BITS) - 1)
_MAX_ARRIVALS_PER_BATCH = 128


@dataclass(frozen=True)
class Shingles:
    """Shingles per text: text ``i`` has the sorted ``hashes[bounds[i]:bounds[i + 1]]``, with counts in ``weights``."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "Shingles":
        """Build shingles of ``length`` lowercased words for a chunk. A shorter or empty text yields one shingle."""
        words = Words.of(texts).lower()
        text_ids, starts = sliding_windows(words.bounds, length, at_least=1)
        hashes = RollingHash(words.hashes()).of(
            starts, np.minimum(words.counts(), length)[text_ids]
        )
        keys, weights = np.unique(
            (text_ids.astype(np.uint64) << _HASH_BITS) | (hashes & _HASH_MASK),
            return_counts=True,
        )
        offsets = np.searchsorted(
            (keys >> _HASH_BITS).view(np.int64), np.arange(len(texts) + 1)
        )
        return cls(keys & _HASH_MASK, weights, offsets)

    def of_text(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        span = slice(self.bounds[text_id], self.bounds[text_id + 1])
        return self.hashes[span], self.weights[span]


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a signature of ``size`` shingle hashes per text.

    Two signatures match in each slot independently, with probability equal to the similarity of their texts.

    Each shingle generates a Poisson process, seeded by its hash, with its weight as the rate. Each arrival is assigned
    to a random slot, and each slot keeps the shingle that arrives first. A shingle stops once its time exceeds the
    earliest arrival in every slot of its text, which for a long text happens after the first arrival.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    text_ids = offsets_to_group_ids(shingles.bounds)
    hashes = shingles.hashes
    weights = shingles.weights
    last_times, n_arrivals = np.zeros(len(hashes)), 0
    while len(hashes):
        # Short texts have few shingles that each need many arrivals, so generate them in growing batches.
        batch_size = min(n_arrivals // 2 + 1, _MAX_ARRIVALS_PER_BATCH)
        intervals, slots = generate_arrivals(
            hashes, np.arange(n_arrivals, n_arrivals + batch_size)[:, None], size
        )
        times = last_times + np.cumsum(intervals, axis=0) / weights
        slots = text_ids * size + slots
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_earliest = min_times[slots] == times
        signatures[slots[is_earliest]] = np.broadcast_to(hashes, is_earliest.shape)[
            is_earliest
        ]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, size).max(axis=1)[text_ids]
        )
        text_ids = text_ids[active]
        hashes = hashes[active]
        weights = weights[active]
        last_times = times[-1, active]
        n_arrivals += batch_size
    return signatures.reshape(n_texts, size)


def generate_arrivals(
    hashes: np.ndarray, arrival_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit-rate exponential interarrival time and signature slot for each shingle and arrival index."""
    bits = splitmix64(hashes + arrival_indices.astype(np.uint64) * HASH_BASE).view(
        np.int64
    )
    return (
        -np.log(((bits & (2**40 - 1)) + 0.5) / 2**40),
        (((bits >> 40) & (2**24 - 1)) * size) >> 24,
    )


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the sum of ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared shingles ``i``, for weights ``x``, ``y``.

    With shingles sorted by ``x / y``, the maximum is the second term before ``i`` and the first term from ``i`` onward,
    so two cumulative sums replace the inner loop.
    """
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_indices] / right[1][right_indices])
    x = left[1][left_indices[order]]
    y = right[1][right_indices[order]]
    x_suffix_sum = left[1].sum() - (np.cumsum(x) - x)
    y_prefix_sum = right[1].sum() - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
