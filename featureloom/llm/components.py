"""Distributed connected components for graphs too large for a single task.

Each pass shuffles every edge to the partitions of both endpoints. Each task runs a local union-find and links
every node directly to its root (the minimum node), which roughly halves every path. To avoid skew on the root of
a large component, nodes are hashed into buckets (lanes): they link to the minimum node of their bucket, and
only those link to the root (based on Kim, Lee and Park, "UniCon", 2022).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, greatest, least

from featureloom.llm.joins import stored
from featureloom.llm.texts import mix64
from featureloom.session import get_shuffle_partitions, estimate_task_count
from featureloom.sources.workspace import checkpoint_with_metrics

EDGES_PER_TASK = 250_000
PASSES_PER_CHECKPOINT = 3

_COMPRESSED_PATHS_SCHEMA = "node long, parent long, component long, moved boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for edges given as two long columns. A component's ID is its minimum node.

    The minimum node itself has no row in the result.
    """
    spark = edges.sparkSession
    edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    edges, n_edges, _ = stored(edges.filter("node > parent"))
    if not n_edges:
        return edges.toDF("node", "component")

    n_tasks = estimate_task_count(spark, n_edges, EDGES_PER_TASK)
    repartition_args = (
        (n_tasks, "end") if n_tasks > get_shuffle_partitions(spark) else ("end",)
    )
    compress_paths = partial(_compress_paths, n_lanes=isqrt(n_edges // n_tasks) + 1)
    # All input edges may point to one node, so bucket them within each partition before the first shuffle.
    edges = edges.selectExpr("parent AS end", "node AS other").mapInArrow(
        compress_paths, _COMPRESSED_PATHS_SCHEMA
    )
    while True:
        for _ in range(PASSES_PER_CHECKPOINT):
            adjacency = edges.selectExpr(
                "stack(2, node, parent, parent, node) AS (end, other)"
            ).repartition(*repartition_args)
            edges = adjacency.mapInArrow(compress_paths, _COMPRESSED_PATHS_SCHEMA)
        edges, metrics = checkpoint_with_metrics(edges, moved=bool_or("moved"))
        if not metrics["moved"]:
            return edges.filter("component IS NOT NULL").select("node", "component")


def find_min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node reachable from each of the nodes `0..n_nodes-1`."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return the `left, right` edges of a forest with the same connected components as the input edges."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[find_min_reachable_nodes(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch(
        {"left": nodes[nodes != roots], "right": roots[nodes != roots]}
    )


def _compress_paths(
    batches: Iterator[pa.RecordBatch], n_lanes: int
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, node_indices = np.unique(
        np.concatenate([edges["end"], edges["other"]]), return_inverse=True
    )
    n = len(nodes)
    src, dst = np.divmod(
        np.unique(node_indices[: len(edges)] * n + node_indices[len(edges) :]), n
    )
    degree = np.bincount(src, minlength=n)
    # Defer a leaf's only edge to its parent's partition, which sees more of the graph.
    keep_mask = (degree[src] > 1) | (dst > src)
    src, dst = src[keep_mask], dst[keep_mask]

    roots = find_min_reachable_nodes(n, src, dst)
    bucket = (mix64(nodes.view(np.uint64)) % np.uint64(n_lanes)).astype(np.int64)
    _, bucket_roots, bucket_indices = np.unique(
        roots * n_lanes + bucket, return_index=True, return_inverse=True
    )
    parent = bucket_roots[bucket_indices]
    parent[bucket_roots] = roots[bucket_roots]

    changed = (parent[np.maximum(src, dst)] != np.minimum(src, dst)).any()
    child = np.flatnonzero(parent != np.arange(n))
    # At convergence, the parent's partition has a node's full path to the root, so only it emits the component ID.
    component = pa.array(nodes[roots[child]], mask=degree[parent[child]] == 0)
    columns = [
        nodes[child],
        nodes[parent[child]],
        component,
        np.full(len(child), changed),
    ]
    yield pa.record_batch(columns, names=["node", "parent", "component", "moved"])
