"""Array-backed random-projection trees: a router that partitions a table into regions, and a forest per shard.

Trees are balanced. Node 1 is the root, and node `n` has children `2n` and `2n + 1`. Each node's splitting hyperplane
is stored as a unit normal followed by its offset.

The search budgets of the router and the forests are calibrated against brute-force search on a sample of their
training vectors. Searches therefore probe few leaves on clustered data and many on data without cluster structure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice, takewhile
from math import ceil, log2

import numpy as np

CALIBRATION_QUERIES, ROUTING_QUERIES = 32, 512
MIN_SAMPLE_PER_REGION = 8
# Region for outliers with a larger norm than any sampled vector. They can rank first for any query, so all probe it.
OUTSIZED, OUTSIZED_FROM = -1, 1.01
# Rounding error can put a vector this close to a hyperplane on either side of it.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ForestSettings:
    """Index parameters and recall targets for the `k` nearest neighbours.

    `route_recall` is the fraction of true neighbours in the regions a query probes, and `recall` is the fraction of
    those that a forest finds. The router is fitted on a sample of about `sample_values` scalar values.
    """

    k: int = 20
    recall: float = 0.95
    route_recall: float = 0.99
    n_trees: int = 16
    leaf_size: int = 128
    shard_rows: int = 16_384
    sample_values: int = 1 << 20


def iter_nearest_leaves(
    planes: np.ndarray, query: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Yield `(distance, leaf)` across all trees, ordered by the summed margins of the hyperplanes crossed."""
    n_trees, n_leaves, _ = planes.shape
    point = np.append(_normalise_vectors(query[None]), -1).astype(np.float32)
    queue = [(0.0, tree, 1) for tree in range(n_trees)]
    while queue:
        distance, tree, node = heappop(queue)
        while node < n_leaves:
            margin = float(point.dot(planes[tree, node]))
            node = 2 * node + (margin > 0)
            heappush(queue, (distance + abs(margin), tree, node ^ 1))
        yield distance, (tree - 1) * n_leaves + node


@dataclass
class Router:
    """The top levels shared by all trees. Each leaf is a region, and a query probes those within distance `reach`."""

    planes: np.ndarray
    longest: float
    reach: float = 0.0

    @classmethod
    def grow(cls, sample: np.ndarray, n_rows: int, settings: ForestSettings) -> Router:
        """Fit a router that partitions `n_rows` rows into regions of about one shard each, sample size permitting."""
        rng = np.random.default_rng(len(sample))
        depth = min(
            ceil(log2(n_rows / settings.shard_rows)),
            int(log2(len(sample) / MIN_SAMPLE_PER_REGION)),
        )
        points = np.pad(_normalise_vectors(sample), ((0, 0), (0, 1))).astype(np.float32)
        router = cls(
            _build_tree(points, max(depth, 0), rng)[0],
            np.linalg.norm(sample, axis=1).max(),
        )

        # Scale k by the sampling fraction so that neighbour distances are comparable to those in the full table.
        regions = router.regions(sample)
        k = ceil(settings.k * len(sample) / n_rows)
        distances = [0.0]
        for query_idx in rng.permutation(len(sample))[:ROUTING_QUERIES]:
            neighbours = np.argpartition(
                -(sample @ sample[query_idx]), min(k, len(sample) - 1)
            )[: k + 1]
            missing = regions[neighbours[neighbours != query_idx]].tolist()
            for distance, region in takewhile(
                lambda _: missing,
                iter_nearest_leaves(router.planes[None], sample[query_idx]),
            ):
                distances += [distance] * missing.count(region)
                missing = [other for other in missing if other != region]
        router.reach = float(
            np.quantile(distances, settings.route_recall, method="higher")
        )
        return router

    def regions(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to exactly one region."""
        points = np.insert(_normalise_vectors(vectors), vectors.shape[1], -1, axis=1)
        nodes = np.ones(len(vectors), int)
        for _ in range(len(self.planes).bit_length() - 1):
            nodes = 2 * nodes + (np.einsum("ij,ij->i", points, self.planes[nodes]) > 0)
        is_outsized = np.linalg.norm(vectors, axis=1) > OUTSIZED_FROM * self.longest
        return np.where(is_outsized, OUTSIZED, nodes - len(self.planes))

    def visits(
        self, query: np.ndarray, region_sizes: dict[int, int], k: int
    ) -> list[int]:
        """Return the regions to probe: all within `reach`, then the next nearest until they hold over `k` vectors."""
        visited, n_vectors = [OUTSIZED], 0
        for distance, region in iter_nearest_leaves(self.planes[None], query):
            if distance > self.reach + _ROUNDING_TOLERANCE and n_vectors > k:
                break
            visited.append(region)
            n_vectors += region_sizes.get(region, 0)
        return [region for region in visited if region in region_sizes]


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass
class Forest:
    """Random-projection forest for one shard. `leaves` holds indices into `vectors`, ordered by tree and leaf."""

    ids: np.ndarray
    vectors: np.ndarray
    planes: np.ndarray
    leaves: np.ndarray
    leaves_to_open: int = 0

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> Forest:
        """Build the trees and calibrate how many leaves to probe for the target recall."""
        rng = np.random.default_rng(len(ids))
        # An extra dimension maps vectors onto a sphere, reducing maximum inner product to nearest-neighbour search.
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        points = np.column_stack(
            [scaled, np.sqrt(sq_norms.max() - sq_norms)]
        ) / np.sqrt(sq_norms.max())
        points = points.astype(np.float32)
        depth = max(ceil(log2(len(ids) / settings.leaf_size)), 0)
        planes, leaves = zip(
            *(_build_tree(points, depth, rng) for _ in range(settings.n_trees)),
            strict=True,
        )
        forest = cls(ids, vectors, np.stack(planes), np.concatenate(leaves))

        query_indices = rng.permutation(len(ids))[:CALIBRATION_QUERIES]
        probe_counts = np.concatenate(
            [forest.leaves_until_found(idx, settings.k) for idx in query_indices]
            + [[1]]
        )
        forest.leaves_to_open = int(
            np.quantile(probe_counts, settings.recall, method="higher")
        )
        return forest

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top `k` vectors in the probed leaves, excluding `query_id`."""
        probed = np.zeros(len(self.ids), bool)
        probed[
            self.leaves[
                [
                    leaf
                    for _, leaf in islice(
                        iter_nearest_leaves(self.planes, query),
                        int(self.leaves_to_open),
                    )
                ]
            ]
        ] = True
        return self.best_of(np.flatnonzero(probed & (self.ids != query_id)), query, k)

    def best_of(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact top `k` candidates and scores. Unlike matmul, `einsum` scores equal vectors identically."""
        scores = np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query)
        if len(scores) > k:
            in_top_k = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[in_top_k]
            scores = scores[in_top_k]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return candidates[top_k], scores[top_k]

    def leaves_until_found(self, query_idx: int, k: int) -> np.ndarray:
        """Return the number of leaves probed to find each true neighbour of the vector at `query_idx`."""
        neighbours, _ = self.best_of(
            np.delete(np.arange(len(self.ids)), query_idx), self.vectors[query_idx], k
        )
        missing = np.isin(np.arange(len(self.ids)), neighbours)
        probe_counts = []
        for n_probed, (_, leaf) in enumerate(
            iter_nearest_leaves(self.planes, self.vectors[query_idx]), 1
        ):
            members = self.leaves[leaf]
            probe_counts += [n_probed] * len(set(members[missing[members]]))
            missing[members] = False
            if len(probe_counts) == len(neighbours):
                break
        return np.array(probe_counts)


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Median-split each node along the line between two random members. Duplicates split too, bounding leaf size."""
    n, order = len(points), np.arange(len(points))
    planes = np.zeros((2**depth, points.shape[1]), np.float32)
    for node in range(1, 2**depth):
        level = node.bit_length() - 1
        start, middle, stop = (
            (2 * (node - 2**level) + half) * n >> (level + 1) for half in range(3)
        )
        members = points[order[start:stop]]
        normal = np.subtract(*members[rng.choice(len(members), 2, replace=False)])
        normal /= np.linalg.norm(normal) or 1
        projections = members @ normal
        sort_idx = np.argsort(projections, kind="stable")
        order[start:stop] = order[start:stop][sort_idx]
        planes[node] = np.append(
            normal[:-1],
            projections[sort_idx[middle - start - 1 : middle - start + 1]].mean(),
        )
    # Pad each shorter leaf with a member of the next leaf so that all leaves have the same size.
    leaf_positions = (np.arange(2**depth) * n >> depth)[:, None] + np.arange(
        ceil(n / 2**depth)
    )
    return planes, order[leaf_positions].astype(np.int32)
