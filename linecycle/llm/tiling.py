"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from linecycle.llm.words import RollingHash, counts_to_offsets


class Tile(NamedTuple):
    """A match of ``n_words`` words, starting at ``item_word`` in the item and ``text_word`` in the text."""

    item_word: int
    text_word: int
    n_words: int


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two word hash sequences with common substrings of at least ``min_match`` words, longest first.

    Tiles never overlap and may appear in any order. Ties are broken by earliest position in the item, then in the text.
    """
    sequences = _MarkedSequence(item), _MarkedSequence(text)
    tiles, max_length = [], min(len(item), len(text))
    while (
        length := _longest_match_length(*sequences, min_match, max_length)
    ) >= min_match:
        tiles += _mark_matches(*sequences, length)
        max_length = min(length - 1, len(item) - int(sequences[0].marked.sum()))
    return tiles


class _MarkedSequence:
    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._rolling = RollingHash(words)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all ``length``-word windows that contain no marked word."""
        marked_prefix_sum = counts_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sum[length:] == marked_prefix_sum[:-length]
        )
        return starts, self._rolling.of(starts, length)


def _longest_match_length(
    item: _MarkedSequence, text: _MarkedSequence, min_length: int, max_length: int
) -> int:
    """Return the length of the longest unmarked match in the given range, or less than ``min_length`` if there is none.

    Binary search over the length takes a few passes on any input, whereas extending every match would be quadratic on
    repetitive text. The maximum length is tried first because items are usually copied in full.
    """
    length = max_length
    while min_length <= max_length:
        if np.isin(item.free_runs(length)[1], text.free_runs(length)[1]).any():
            min_length = length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return max_length


def _mark_matches(
    item: _MarkedSequence, text: _MarkedSequence, length: int
) -> Iterator[Tile]:
    (item_starts, item_hashes), (text_starts, text_hashes) = item.free_runs(
        length
    ), text.free_runs(length)
    text_starts_by_hash = defaultdict(deque)
    for index in np.flatnonzero(np.isin(text_hashes, item_hashes)):
        text_starts_by_hash[int(text_hashes[index])].append(int(text_starts[index]))
    for item_start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        item_span = slice(item_start, item_start + length)
        while text_starts_by_hash.get(window_hash) and not item.marked[item_span].any():
            text_start = text_starts_by_hash[window_hash].popleft()
            text_span = slice(text_start, text_start + length)
            if not text.marked[text_span].any() and np.array_equal(
                item.words[item_span], text.words[text_span]
            ):
                item.marked[item_span] = text.marked[text_span] = True
                yield Tile(item_start, text_start, length)
