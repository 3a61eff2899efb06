"""Word shingling, MinHash LSH banding and exact Jaccard similarity on NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import xxhash

from featureloom.llm.texts import mix64

_HASH_BASE = 0x9E3779B97F4A7C15
SHARED_SHINGLES_PER_BATCH = 8192


@dataclass(frozen=True)
class Banding:
    """LSH banding with `bands` keys per set, each built from `rows` MinHash values. Sets sharing a key collide."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 96) -> Banding:
        """Return the most selective banding where a pair at `threshold` collides with probability at least `recall`."""
        for rows in range(max_hashes, 0, -1):
            bands = (
                1
                if threshold == 1
                else ceil(log(1 - recall) / np.log1p(-(threshold**rows)))
            )
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity collide."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return LSH keys of shape (sets, bands) for concatenated shingle hash sets with offsets `starts`."""
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
        keys = np.repeat(
            np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32),
            len(starts),
            axis=1,
        )
        for row in multipliers.reshape(self.rows, self.bands):
            keys = mix64(
                keys
                ^ np.array(
                    [
                        np.minimum.reduceat(high_bits * multiplier, starts)
                        for multiplier in row
                    ]
                )
            )
        return keys.T.view(np.int64)


def hash_words(text: bytes) -> np.ndarray:
    """ASCII-lowercase the text, split it on ASCII whitespace and hash each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)


class RollingHash:
    """A polynomial rolling hash that uses prefix sums to hash any word range in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        self.sums = np.append(
            np.uint64(0),
            np.cumsum(words * np.cumprod(np.full(len(words), _HASH_BASE, np.uint64))),
        )
        self.rewind = np.cumprod(
            np.full(len(words) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def hashes(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of each half-open word range [start, stop)."""
        return mix64((self.sums[stops] - self.sums[starts]) * self.rewind[starts])

    def shingles(self, length: int) -> np.ndarray:
        """Return the hash of every shingle of `length` words."""
        return self.hashes(slice(None, -length), slice(length, None))


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct shingle hashes of a text."""
    return np.unique(RollingHash(hash_words(text)).shingles(shingle_words))


def meets_jaccard_threshold(
    overlap: np.ndarray | int, sizes: np.ndarray | int, threshold: float
) -> np.ndarray | bool:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return overlap / (sizes - overlap) >= threshold


def similar_pairs(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the left and right indices of all set pairs whose exact Jaccard similarity meets the threshold."""
    sets = [*left, *right]
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]

    overlap = np.zeros((len(left), len(right)))
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, SHARED_SHINGLES_PER_BATCH):
        incidence = np.zeros(
            (len(sets), min(n_columns - start, SHARED_SHINGLES_PER_BATCH)), np.float32
        )
        in_batch = (start <= columns) & (columns < start + SHARED_SHINGLES_PER_BATCH)
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        overlap += incidence[: len(left)] @ incidence[len(left) :].T
    return np.nonzero(
        meets_jaccard_threshold(
            overlap, sizes[: len(left), None] + sizes[len(left) :], threshold
        )
    )
