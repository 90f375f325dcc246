"""Dictionary-encoded word arrays for batches of texts, and rolling hashes over word sequences."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Base of the polynomial hash. It must be odd to be invertible modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_HASH_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` is ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``.

    Per-word values are computed once per vocabulary entry, then mapped to each occurrence through ``ids``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts)).without_blanks()

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode texts that are already split into words."""
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts_to_offsets(word_lists.value_lengths().to_numpy()),
        )

    def without_blanks(self) -> "Words":
        """Drop empty and whitespace-only words."""
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(self.vocabulary)).to_numpy() > 0
        )[self.ids]
        return (
            self
            if non_blank.all()
            else Words(
                self.vocabulary,
                self.ids[non_blank],
                counts_to_offsets(non_blank)[self.bounds],
            )
        )

    def lower(self, without: str | None = None) -> "Words":
        """Lowercase the words and remove any substrings that match the regex ``without``."""
        lowercased = pc.utf8_lower(self.vocabulary)
        encoded = (
            pc.replace_substring_regex(lowercased, without, "")
            if without
            else lowercased
        ).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.bounds
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(counts_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches and processes."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.ids]


class RollingHash:
    """A Rabin-Karp rolling hash over a sequence of hashes, with constant-time lookup for any window."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), HASH_BASE)), out=self._sums[1:]
        )
        self._shifts = np.cumprod(np.full(len(hashes) + 1, _INVERSE_HASH_BASE))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash the given windows. Windows with equal contents have equal hashes regardless of position."""
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[starts]
        )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to pseudorandom 64-bit values using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + HASH_BASE
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sliding_windows(
    offsets: np.ndarray, window_size: int, at_least: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group ID and start index of each sliding window, with a minimum of ``at_least`` windows per group."""
    window_offsets = counts_to_offsets(
        np.maximum(np.diff(offsets) - window_size + 1, at_least)
    )
    group_ids = offsets_to_group_ids(window_offsets)
    return group_ids, np.arange(len(group_ids)) + (offsets - window_offsets)[group_ids]
