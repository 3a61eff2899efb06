"""The forward-backward algorithm for hidden Markov models, vectorised across sequences.

Long sequences are split into spans so that they vectorise as well as many short ones. The result is still exact:
each span's steps are first multiplied into one transfer matrix, and propagating through these matrices gives the
forward vector at the start of each span and the backward vector at its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from featureloom.llm.texts import chunk_bounds, concat_ranges

LONGEST_UNCUT, SPAN = 4096, 512
SYMBOLS_AT_ONCE = 1 << 19
ROWS_IN_CACHE = 4096


class _Spans(NamedTuple):
    """A batch of spans sorted by descending length, so each time step's `symbols` covers a prefix of the spans."""

    symbols: list[np.ndarray]
    sequence: np.ndarray
    is_first: np.ndarray
    is_last: np.ndarray
    entering: np.ndarray
    leaving: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with initial, transition (state by next state) and emission (symbol by state) probabilities.

    Methods take the concatenated `symbols` of several sequences and their `lengths`, which must all be positive.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, of any length, using the scaled forward algorithm."""
        log_likelihoods = np.zeros(len(lengths))
        for spans in self._spans(symbols, lengths):
            span_log_likelihoods = np.zeros(len(spans.sequence))
            for _, _, scale in self._forward(spans):
                span_log_likelihoods[: len(scale)] += np.log10(scale)
            log_likelihoods += np.bincount(
                spans.sequence, span_log_likelihoods, len(lengths)
            )
        return np.minimum(log_likelihoods, 0)

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the expected counts for `initial`, `transitions` and `emissions`, stacked vertically."""
        n_states = len(self.initial)
        counts = np.zeros((1 + n_states + len(self.emissions), n_states))
        self.add_expected_counts(symbols, lengths, counts)
        return counts

    def add_expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Add `expected_counts` to `counts` in place, and return the emission counts of symbols beyond its last row."""
        n_states = len(self.initial)
        initial_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + n_states]
        )
        overflow_counts = np.zeros(
            (len(self.emissions) - len(emission_counts), n_states)
        )
        max_batch_symbols = min(
            len(symbols), SYMBOLS_AT_ONCE + max(LONGEST_UNCUT, SPAN)
        )
        buffers = np.empty((2, max_batch_symbols, n_states), self.initial.dtype)
        for spans in self._spans(symbols, lengths):
            posteriors, transition_weights = self._posteriors(spans, buffers)
            initial_counts += (
                np.ascontiguousarray(posteriors[: len(spans.sequence)].T)
                @ spans.is_first
            )
            transition_counts += transition_weights * self.transitions
            observed = np.concatenate(spans.symbols)
            if len(overflow_counts):
                overflows = observed >= len(emission_counts)
                _scatter_add_rows(
                    overflow_counts,
                    observed[overflows] - len(emission_counts),
                    posteriors[overflows],
                )
                observed = observed[~overflows]
                posteriors = posteriors[~overflows]
            _scatter_add_rows(emission_counts, observed, posteriors)
        return overflow_counts

    def _forward(
        self, spans: _Spans
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the scaled emission probabilities, forward vectors and scaling factors for each time step."""
        prior = spans.entering
        ones = np.ones_like(self.initial)
        for symbols in spans.symbols:
            emission_probs = self.emissions.take(symbols, axis=0).astype(
                ones.dtype, copy=False
            )
            scale = (prior[: len(symbols)] * emission_probs) @ ones
            emission_probs /= scale.repeat(len(ones)).reshape(emission_probs.shape)
            alpha = prior[: len(symbols)] * emission_probs
            yield emission_probs, alpha, scale
            prior = alpha @ self.transitions

    def _posteriors(
        self, spans: _Spans, buffers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return state posteriors in time-major order, and expected transition counts divided by their probabilities.

        `buffers` holds two matrices with one row per observed symbol. Posteriors overwrite the forward vectors there.
        """
        steps = [
            slice(*bounds)
            for bounds in pairwise(accumulate(map(len, spans.symbols), initial=0))
        ]
        scaled_emissions, state_probs = buffers[:, : steps[-1].stop]
        for step, (emission_probs, alpha, _) in zip(
            steps, self._forward(spans), strict=True
        ):
            scaled_emissions[step], state_probs[step] = emission_probs, alpha

        transition_weights = np.zeros(self.transitions.shape)
        message = self.transitions[:0]
        for step in reversed(steps):
            emission_probs = scaled_emissions[step]
            alpha = state_probs[step]
            transition_weights += alpha[: len(message)].T @ message
            if len(message) < len(alpha):
                ending = slice(len(message), len(alpha))
                boundary = spans.leaving[ending]
                end_message = boundary / (
                    alpha[ending] @ self.transitions * boundary
                ).sum(axis=1, keepdims=True)
                transition_weights += alpha[ending].T @ (
                    end_message * ~spans.is_last[ending, None]
                )
                message = np.concatenate([message, end_message])
            beta = message @ self.transitions.T
            alpha *= beta
            message = emission_probs * beta
        return state_probs, transition_weights

    def _spans(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[_Spans]:
        """Split sequences into spans and yield them in batches of similar length, about `SYMBOLS_AT_ONCE` per batch."""
        n_spans = np.where(lengths > LONGEST_UNCUT, -(-lengths // SPAN), 1)
        seq_ids = np.repeat(np.arange(len(lengths)), n_spans)
        positions = concat_ranges(n_spans)
        is_first = positions == 0
        is_last = positions == n_spans[seq_ids] - 1
        sizes = np.where(is_last, lengths[seq_ids] - positions * SPAN, SPAN)
        starts = np.cumsum(sizes) - sizes
        longest_first = np.argsort(-sizes, kind="stable")

        def to_time_major(span_ids: np.ndarray) -> list[np.ndarray]:
            active_counts = len(span_ids) - np.cumsum(np.bincount(sizes[span_ids]))[:-1]
            offsets = starts[span_ids]
            return [
                symbols[step:].take(offsets[:n_active])
                for step, n_active in enumerate(active_counts.tolist())
            ]

        chained = longest_first[~(is_first & is_last)[longest_first]]
        transfers = dict(
            zip(
                chained.tolist(),
                self._transfers(to_time_major(chained), len(chained)),
                strict=True,
            )
        )
        forward = np.tile(self.initial, (len(sizes), 1))
        backward = np.ones_like(forward)
        non_final_spans = np.flatnonzero(~is_last).tolist()
        for span in non_final_spans:
            forward[span + 1] = _normalize(forward[span] @ transfers[span])
        for span in reversed(non_final_spans):
            backward[span] = _normalize(transfers[span + 1] @ backward[span + 1])

        for start, stop in chunk_bounds(sizes[longest_first], SYMBOLS_AT_ONCE):
            idx = longest_first[start:stop]
            yield _Spans(
                to_time_major(idx),
                seq_ids[idx],
                is_first[idx],
                is_last[idx],
                forward[idx],
                backward[idx],
            )

    def _transfers(self, steps: list[np.ndarray], n_spans: int) -> np.ndarray:
        """Return each span's transfer matrix: its probability by start state and following state, up to scale."""
        n_states = len(self.initial)
        products = np.tile(
            np.eye(n_states, dtype=self.transitions.dtype), (n_spans, 1, 1)
        )
        ones = np.ones(n_states**2, products.dtype)
        for symbols in steps:
            active = products[: len(symbols)]
            scale = active.reshape(len(symbols), -1) @ ones
            emission_probs = (
                self.emissions.take(symbols, axis=0) / scale[:, None]
            ).repeat(n_states, axis=0)
            rows = active.reshape(-1, n_states)
            np.matmul(
                np.multiply(emission_probs, rows, out=emission_probs),
                self.transitions,
                out=rows,
            )
        return products


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to `table` at `indices`, which may repeat. `np.add.at` is fast only on 1-D arrays of equal dtype."""
    for start in range(0, len(indices), ROWS_IN_CACHE):
        chunk = slice(start, start + ROWS_IN_CACHE)
        chunk_indices = indices[chunk].astype(np.intp)
        for column, values in zip(
            table.T, rows[chunk].astype(table.dtype).T, strict=True
        ):
            np.add.at(column, chunk_indices, values)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()
