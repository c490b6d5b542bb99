"""A hidden Markov model over integer symbols, with batched likelihoods and expected counts.

The forward and backward passes are vectorized across all sequences in a chunk, so the work per
symbol is a small matrix product rather than a Python statement.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from buslane.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, concat_ranges


class PackedSequences:
    """Sequences in time-major order, longest first, so those active at each step form a prefix."""

    def __init__(self, sequences: Sequence[np.ndarray]) -> None:
        lengths = np.array([len(sequence) for sequence in sequences])
        self.count = len(lengths)
        rank = np.argsort(np.argsort(-lengths, kind="stable"))
        sequence_ids = lengths_to_segment_ids(lengths)
        timesteps = concat_ranges(0, lengths)
        offsets = lengths_to_offsets(np.bincount(timesteps))
        self.steps = list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist()))

        positions = offsets[timesteps] + rank[sequence_ids]
        self.symbols, self.owners = np.empty((2, len(positions)), np.int64)
        self.symbols[positions], self.owners[positions] = (
            np.concatenate(sequences),
            sequence_ids,
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with ``start[state]``, ``transition[state, next]`` and ``emission[symbol, state]``.

    Expected counts are stored in one matrix with a column per state: one row of start counts, one
    transition row per source state, and one emission row per symbol. They sum across partitions.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, emission_prior: np.ndarray
    ) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step. The prior and add-one smoothing avoid zero probabilities."""
        n_states = counts.shape[1]
        transitions = counts[: n_states + 1] + 1
        transitions /= transitions.sum(axis=1, keepdims=True)
        emissions = counts[n_states + 1 :] + emission_prior[:, None]
        return cls(transitions[0], transitions[1:], emissions / emissions.sum(axis=0))

    def log_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return the natural log of each sequence's probability, summed over all state paths."""
        _, scales = self._forward(sequences)
        return np.bincount(sequences.owners, np.log(scales[:, 0]), sequences.count)

    def expected_counts(self, sequences: PackedSequences) -> np.ndarray:
        """Compute expected start, transition and emission counts using forward-backward."""
        posterior, scales = self._forward(sequences)
        transitions = np.zeros_like(self.transition)
        beta = np.ones((sequences.count, len(self.start)))
        for step, prev_step in zip(sequences.steps[:0:-1], sequences.steps[-2::-1]):
            n_active = step.stop - step.start
            weighted_beta = self.emission.take(sequences.symbols[step], axis=0)
            weighted_beta *= beta[:n_active]
            weighted_beta /= scales[step]
            alpha = posterior[prev_step.start : prev_step.start + n_active]
            transitions += alpha.T @ weighted_beta
            alpha *= np.matmul(weighted_beta, self.transition.T, out=beta[:n_active])
        emissions = [
            np.bincount(sequences.symbols, weights, len(self.emission))
            for weights in posterior.T
        ]
        starts = posterior[sequences.steps[0]].sum(axis=0)
        return np.vstack(
            [starts, transitions * self.transition, np.column_stack(emissions)]
        )

    def _forward(self, sequences: PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Run the scaled forward pass, returning P(state | symbols so far) and P(symbol | past)."""
        alpha = self.emission.take(sequences.symbols, axis=0)
        scales = np.empty((len(alpha), 1))
        ones = np.ones((len(self.start), 1))
        predicted = np.tile(self.start, (sequences.count, 1))
        for step in sequences.steps:
            current = alpha[step]
            current *= predicted[: len(current)]
            current /= np.matmul(current, ones, out=scales[step])
            predicted = current @ self.transition
        return alpha, scales
