"""The gap-weighted subsequence kernel on sentences (Lodhi et al., 2002), and a support vector machine that uses it.

Two strings are similar if they share character subsequences, including spaces, and each skipped character
lowers a subsequence's weight. The SVM is trained in the span of a set of landmarks (the Nystrom method). Its decision
function, a weighted sum of kernels with the landmarks, is collapsed into one weight per subsequence, so the cost
of scoring a text does not depend on the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from featureloom.llm.texts import mix64, concat_ranges

# Subsequences never contain this character and cannot skip over a run of more than `max_skip` of them.
SEPARATOR = "\0"
# Small enough for the keys of one skip pattern to fit in the CPU cache.
CHARACTERS_AT_ONCE = 1 << 15
EXAMPLE_BATCH_SIZE = 512
_SLOTS_PER_KEY = 16
# Upper bound on the residual weights from examples outside the margin.
_ROUNDING_TOLERANCE = 1e-6


class SparseMatrix(NamedTuple):
    """The non-zero entries of a matrix, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of `length` characters, with gaps of at most `max_skip` between consecutive ones."""

    length: int = 5
    max_skip: int = 1
    decay: float = 0.95

    @property
    def reach(self) -> int:
        """The maximum offset from the first character of a subsequence to its last."""
        return (self.length - 1) * (self.max_skip + 1)

    @property
    def barrier(self) -> str:
        """The sentence delimiter, which no subsequence can cross."""
        return SEPARATOR * (self.max_skip + 1)

    def patterns(
        self, characters: np.ndarray
    ) -> list[tuple[tuple[int, ...], np.ndarray]]:
        """Return the offsets of each skip pattern and the hash of its subsequence at every start position."""
        padded = np.pad(characters, (0, self.reach)).astype(np.uint64)
        mixed = mix64(padded + np.uint64(1))
        hashes = [
            (mixed * multiplier >> np.uint64(32)).astype(np.uint32)
            for multiplier in self._multipliers
        ]
        patterns = [((0,), hashes[0][: len(characters)])]
        for char_hashes in hashes[1:]:
            extensions = [
                (offsets, keys, offsets[-1] + step)
                for offsets, keys in patterns
                for step in range(1, self.max_skip + 2)
            ]
            patterns = [
                ((*offsets, pos), keys ^ char_hashes[pos : pos + len(keys)])
                for offsets, keys, pos in extensions
            ]
        return patterns

    def weight(self, offsets: tuple[int, ...]) -> float:
        """Return the gap-decayed weight of a subsequence with these offsets."""
        return self.decay ** (offsets[-1] + 1 - self.length)

    def embed(self, strings: Sequence[str]) -> SparseMatrix:
        """Map strings to sparse vectors indexed by subsequence hash, whose inner products give the kernel."""
        characters = code_points("".join(string + self.barrier for string in strings))
        row_ids = np.repeat(
            np.arange(len(strings)),
            [len(string) + len(self.barrier) for string in strings],
        )
        is_content = np.pad(characters != ord(SEPARATOR), (0, self.reach))
        cells = []
        weights = []
        for offsets, keys in self.patterns(characters):
            is_valid = np.logical_and.reduce(
                [is_content[offset : offset + len(keys)] for offset in offsets]
            )
            cells.append(row_ids[is_valid] << 32 | keys[is_valid])
            weights.append(np.full(len(cells[-1]), self.weight(offsets)))
        cells, inverse = np.unique(np.concatenate(cells), return_inverse=True)
        return SparseMatrix(
            cells >> 32,
            cells.astype(np.uint32),
            np.bincount(inverse, np.concatenate(weights)),
        )

    def matrix(
        self, strings: Sequence[str], other_strings: Sequence[str]
    ) -> np.ndarray:
        """Compute the kernel matrix between `strings` and `other_strings`."""
        return _inner_products(
            self.embed(strings),
            _sum_and_sort_by_column(self.embed(other_strings)),
            (len(strings), len(other_strings)),
        )

    @property
    def _multipliers(self) -> np.ndarray:
        return mix64(np.arange(1, self.length + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class KernelMachine:
    """A trained decision function: `bias` plus the `weights` of a string's subsequences, indexed by sorted `keys`."""

    kernel: SubsequenceKernel
    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def evidence(self, characters: np.ndarray) -> np.ndarray:
        """Return the contribution to the decision value of the subsequences starting at each position."""
        contributions, (is_occupied, _) = (
            np.zeros(len(characters), np.float32),
            self._slots,
        )
        for start in range(0, len(characters), CHARACTERS_AT_ONCE):
            chunk = contributions[start : start + CHARACTERS_AT_ONCE]
            for offsets, keys in self.kernel.patterns(
                characters[start : start + len(chunk) + self.kernel.reach]
            ):
                positions = np.flatnonzero(
                    is_occupied.take(self._slot_of(keys[: len(chunk)]))
                )
                np.add.at(
                    chunk,
                    positions,
                    self._weights_of(keys.take(positions))
                    * self.kernel.weight(offsets),
                )
        return contributions

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return the decision value of each string."""
        rows, keys, values = self.kernel.embed(strings)
        return self.bias + np.bincount(
            rows, values * self._weights_of(keys), len(strings)
        )

    @cached_property
    def accusing(self) -> KernelMachine:
        """The model restricted to its few positive weights: an upper bound that is much cheaper to compute."""
        return replace(
            self,
            keys=self.keys[self.weights > 0],
            weights=self.weights[self.weights > 0],
        )

    def _weights_of(self, query_keys: np.ndarray) -> np.ndarray:
        keys, weights = self._with_sentinel
        indices = self._slots[1].take(self._slot_of(query_keys))
        pending = np.flatnonzero(keys.take(indices) < query_keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[keys.take(indices[pending]) < query_keys[pending]]
        return weights.take(indices) * (keys.take(indices) == query_keys)

    @cached_property
    def _with_sentinel(self) -> tuple[np.ndarray, np.ndarray]:
        return np.append(self.keys, np.uint32(2**32 - 1)), np.append(
            self.weights, np.float32(0)
        )

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash index on the keys' leading bits: whether each slot is occupied, and its start offset in `keys`."""
        sizes = np.bincount(
            self._slot_of(self.keys), minlength=self._slot_of(2**32 - 1) + 1
        )
        return sizes > 0, (np.cumsum(sizes) - sizes).astype(np.int32)

    def _slot_of(self, keys: np.ndarray | int) -> np.ndarray | int:
        return keys >> 32 - ((len(self.keys) + 1) * _SLOTS_PER_KEY).bit_length()


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    examples: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    n_landmarks: int,
) -> KernelMachine:
    """Fit an SVM by minimising the squared norm, including the bias, plus the cost-weighted squared hinge loss.

    `labels` are +1 and -1. With at most `n_landmarks` examples, each is its own landmark, giving the full-kernel
    SVM. Otherwise a landmark is the sum of several examples with the same label, so no subsequences are lost.
    """
    rows, keys, values = kernel.embed(examples)
    n = min(n_landmarks, len(examples))
    landmark_ids = np.argsort(np.lexsort((costs, labels))) * n // len(examples)
    # Normalise, since a long example spreads its weight over more subsequences than a short one in the same landmark.
    scale = labels / np.maximum(np.bincount(rows, values**2, len(examples)), 1)
    landmarks = _sum_and_sort_by_column(
        SparseMatrix(landmark_ids[rows], keys, values * scale[rows])
    )

    similarities = np.ones((len(examples), n + 1), np.float32)
    gram = np.zeros((n + 1, n + 1))
    for start in range(0, len(examples), EXAMPLE_BATCH_SIZE):
        batch = slice(start, min(start + EXAMPLE_BATCH_SIZE, len(examples)))
        entry_slice = slice(*np.searchsorted(rows, [batch.start, batch.stop]))
        batch_features = SparseMatrix(
            rows[entry_slice] - start, keys[entry_slice], values[entry_slice]
        )
        similarities[batch, :n] = products = _inner_products(
            batch_features, landmarks, (batch.stop - start, n)
        )
        np.add.at(gram[:, :n], landmark_ids[batch], products * scale[batch, None])
    gram[n, n] = 1

    solution = _fit_primal_newton(similarities, gram, labels, costs)
    unique_keys, inverse = np.unique(landmarks.columns, return_inverse=True)
    weights = np.bincount(
        inverse, landmarks.values * solution[landmarks.rows], len(unique_keys)
    ).astype(np.float32)
    # In the full-kernel SVM, only positive examples can increase a weight. Enforce the same for summed landmarks.
    keep_mask = (weights < -_ROUNDING_TOLERANCE) | (
        (weights > _ROUNDING_TOLERANCE) & np.isin(unique_keys, keys[labels[rows] > 0])
    )
    return KernelMachine(
        kernel, unique_keys[keep_mask], weights[keep_mask], float(solution[-1])
    )


def _sum_and_sort_by_column(entries: SparseMatrix) -> SparseMatrix:
    cells, inverse = np.unique(
        entries.columns.astype(np.int64) << 31 | entries.rows, return_inverse=True
    )
    return SparseMatrix(
        cells % 2**31,
        (cells >> 31).astype(np.uint32),
        np.bincount(inverse, entries.values, len(cells)),
    )


def _inner_products(
    left: SparseMatrix, right: SparseMatrix, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the inner product of each left row with each right row. `right` must be sorted by column."""
    starts, stops = (
        np.searchsorted(right.columns, left.columns, side) for side in ("left", "right")
    )
    left_idx = np.repeat(np.arange(len(starts)), stops - starts)
    right_idx = starts[left_idx] + concat_ranges(stops - starts)
    cells = left.rows[left_idx] * shape[1] + right.rows[right_idx]
    return np.bincount(
        cells, left.values[left_idx] * right.values[right_idx], shape[0] * shape[1]
    ).reshape(shape)


def _fit_primal_newton(
    similarities: np.ndarray, gram: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Train in the primal (Chapelle, 2007), taking Newton steps on the margin violators until the loss converges."""

    def margins(solution: np.ndarray) -> np.ndarray:
        return labels * (similarities @ solution.astype(np.float32))

    def loss(solution: np.ndarray) -> float:
        return (
            solution @ gram @ solution
            + costs @ np.maximum(1 - margins(solution), 0) ** 2
        )

    solution = np.zeros(len(gram))
    while True:
        hessian = gram + 1e-9 * np.eye(len(gram))
        rhs = np.zeros(len(gram))
        active_idx = np.flatnonzero(margins(solution) < 1)
        for batch in np.array_split(
            active_idx, len(active_idx) // EXAMPLE_BATCH_SIZE + 1
        ):
            scaled = similarities[batch] * np.sqrt(costs[batch, None])
            hessian += scaled.T @ scaled
            rhs += (labels * np.sqrt(costs))[batch] @ scaled
        target = np.linalg.solve(hessian, rhs)
        candidate = min(
            (solution + step * (target - solution) for step in (1, 0.5, 0.2, 0.05, 0)),
            key=loss,
        )
        if loss(candidate) >= (1 - 1e-6) * loss(solution):
            return candidate
        solution = candidate
