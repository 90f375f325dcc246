"""Batched exact inference in a linear-chain conditional random field (Lafferty et al., 2001)."""

import numpy as np

from linecycle.llm.words import counts_to_offsets, offsets_to_group_ids, sliding_windows


class Posterior:
    """The posterior distribution over label sequences, computed with the forward-backward algorithm.

    ``emissions[i, k]`` is the log potential of label ``k`` at element ``i``, and ``transitions[j, k]`` is that of label
    ``k`` following label ``j``. Sequence ``s`` spans elements ``offsets[s]:offsets[s + 1]``. Messages are rescaled at
    every timestep to prevent underflow on sequences of any length.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._bounds = offsets
        self._moves = np.exp(transitions - transitions.max())
        self._potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))

        packed_indices, step_offsets = _pack_by_timestep(offsets)
        potentials = np.empty_like(self._potentials, order="C")
        potentials[packed_indices] = self._potentials
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:]
        ):
            forward_messages = (
                forward[prev_start : prev_start + end - start] @ self._moves
            )
            forward[start:end] = _normalise_rows(
                forward_messages * potentials[start:end]
            )
        for end, start, prev_start in zip(
            step_offsets[::-1], step_offsets[-2::-1], step_offsets[-3::-1]
        ):
            backward_messages = _normalise_rows(
                potentials[start:end] * backward[start:end]
            )
            backward[prev_start : prev_start + end - start] = (
                backward_messages @ self._moves.T
            )
        self._forward = forward[packed_indices]
        self._backward = backward[packed_indices]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each element."""
        return _normalise_rows(self._forward * self._backward)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each label pair, summed over all sequences."""
        _, pair_starts = sliding_windows(self._bounds, 2)
        forward_messages = self._forward[pair_starts]
        backward_messages = (self._potentials * self._backward)[pair_starts + 1]
        normalisers = ((forward_messages @ self._moves) * backward_messages).sum(
            axis=1, keepdims=True
        )
        return self._moves * ((forward_messages / normalisers).T @ backward_messages)


def _pack_by_timestep(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each element's index in a packed, time-major layout, along with the timestep offsets.

    Longer sequences come first within a timestep, so the active sequences are always a prefix of the previous one.
    """
    sequence_ids = offsets_to_group_ids(offsets)
    timesteps = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    step_offsets = counts_to_offsets(np.bincount(timesteps))
    length_ranks = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
    return step_offsets[timesteps] + length_ranks[sequence_ids], step_offsets.tolist()


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]
