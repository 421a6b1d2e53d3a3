"""The scaled forward-backward algorithm (Rabiner, 1989), vectorized over a batch of sequences."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from axlecast.llm.common.batches import lengths_to_offsets

# Accumulate counts in blocks that fit in the CPU cache.
_CACHED_TOKENS = 2_048


def split_parameter_table(
    table: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the start, transition and emission sections of a parameter or count table.

    The table has one column per state. Row 0 holds the start values. It is followed by one transition row per
    source state, then one emission row per symbol.
    """
    num_states = table.shape[1]
    return table[0], table[1 : num_states + 1], table[num_states + 1 :]


class Trellis:
    """A batch of non-empty symbol sequences, packed in time-major order with the longest sequence first.

    This layout makes each recursion step a single matrix product over the sequences that are still active.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        self._firsts = lengths_to_offsets(lengths)[:-1]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_starts = lengths_to_offsets(active_counts)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        time_steps = np.arange(len(symbols)) - np.repeat(self._firsts, lengths)
        self._places = step_starts[time_steps] + np.repeat(length_ranks, lengths)
        self._step_starts = step_starts.tolist()
        self._symbols = np.empty(len(symbols), np.intp)
        self._symbols[self._places] = symbols

    def log10_likelihoods(self, table: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood, marginalized over all state paths.

        A sequence's likelihood is the product of its scale factors.
        """
        scale = self._forward(table, self._emitted(table))
        return np.add.reduceat(np.log10(scale[self._places, 0]), self._firsts)

    def add_expected_counts(self, table: np.ndarray, counts: np.ndarray) -> float:
        """Add each parameter's expected count to ``counts`` in place and return the total log10 likelihood."""
        start_counts, transition_counts, emission_counts = split_parameter_table(counts)
        transition = split_parameter_table(table)[1]
        evidence = self._emitted(table)
        posterior = evidence.copy()
        scale = self._forward(table, posterior)
        evidence /= scale
        backward_message = evidence[:0]
        transition_sums = np.zeros_like(transition)
        for step_end, step_start in pairwise(reversed(self._step_starts)):
            active_posterior = posterior[
                step_start : step_start + len(backward_message)
            ]
            transition_sums += active_posterior.T.dot(backward_message)
            beta = backward_message.dot(transition.T)
            active_posterior *= beta
            backward_message = evidence[step_start:step_end]
            backward_message[: len(beta)] *= beta
        start_counts += posterior[: len(self._firsts)].sum(axis=0)
        transition_counts += transition_sums * transition
        for offset in range(0, len(posterior), _CACHED_TOKENS):
            block = slice(offset, offset + _CACHED_TOKENS)
            flat_indices = self._symbols[block, None] * len(start_counts) + np.arange(
                len(start_counts)
            )
            np.add.at(
                emission_counts.reshape(-1),
                flat_indices.ravel(),
                posterior[block].astype(counts.dtype).ravel(),
            )
        return float(np.log10(scale).sum(dtype=np.float64))

    def _emitted(self, table: np.ndarray) -> np.ndarray:
        return split_parameter_table(table)[2].take(self._symbols, axis=0)

    def _forward(self, table: np.ndarray, emission_probs: np.ndarray) -> np.ndarray:
        """Overwrite ``emission_probs`` with the scaled forward probabilities and return the scale factors."""
        start, transition, _ = split_parameter_table(table)
        scale = np.empty((len(emission_probs), 1), table.dtype)
        ones = np.ones((len(start), 1), table.dtype)
        prior = start[None, :]
        for step_start, step_end in pairwise(self._step_starts):
            alpha = emission_probs[step_start:step_end]
            alpha *= prior[: step_end - step_start]
            alpha /= alpha.dot(ones, scale[step_start:step_end])
            prior = alpha.dot(transition)
        return scale
