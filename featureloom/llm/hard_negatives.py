"""Mine hard negatives for contrastive training: rows with a different label that score slightly below a positive.

Each positive of an anchor defines a score window, and these windows overlap. Their upper bounds split the score
range into disjoint buckets (slots), so a row belongs to one slot no matter how many windows contain it. Only a
slot's top `k` rows can be in the top `k` of any window. Tasks therefore keep only those, and each window is
resolved by scanning from its own slot down through the lower ones.

The search is exact. Anchor blocks are scored against row shards in tiles of bounded size. Both sides are
hash-partitioned by id, so frequent labels and heavily duplicated vectors do not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_prepend,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from featureloom.llm.texts import concat_ranges
from featureloom.llm.vectors import as_matrix, select_integer_vectors
from featureloom.session import get_shuffle_partitions, estimate_task_count
from featureloom.sources.workspace import checkpoint, stage

# Approximate number of values on each side of a tile, and number of scores computed per batch.
VALUES_PER_SIDE = 1 << 21
SCORES_AT_ONCE = 1 << 20
# Each shard emits its own top-k rows, so very small shards would prune nothing.
MIN_SHARD_ROWS = 2048

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_TILE_KEYS = ("dimensions", "block", "shard")


@dataclass(frozen=True)
class MiningRule:
    """Positives per anchor, negatives per positive, and negative score bounds as percentages of the positive score."""

    n_positives: int = 5
    n_negatives: int = 10
    lower_percent: int = 30
    upper_percent: int = 90

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.lower_percent <= self.upper_percent <= 100
        ):
            raise ValueError(
                "the counts must be positive, and the percentages must rise from 0 to at most 100"
            )


DEFAULT_RULE = MiningRule()


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, rule: MiningRule = DEFAULT_RULE
) -> DataFrame:
    """Return `anchor_id, positive_id, rank, negative_id, positive_score, negative_score` for integer embeddings.

    `vectors` must have `vec_id, label, embedding`, which `is_anchor` may reference; other columns are ignored. Rows
    are ranked by descending inner product with the anchor, with ties broken by the smaller id. Positives are the
    top rows with the anchor's label, excluding the anchor. Negatives are the top rows with a different label whose
    score is within the rule's percentages of a positive's score, inclusive. A positive with no negatives, such as
    one that scores below 0, produces no output.

    Rows with a null in any of the three columns are dropped, and only vectors of equal length are compared.
    Duplicate ids are resolved by keeping the smallest row. Empty input returns an empty result. The job fails if a
    score could overflow a long.
    """
    min_row = F.min(struct("label", "embedding", "dimensions")).alias("row")
    rows = stage(
        select_integer_vectors(vectors, "label")
        .groupBy("vec_id")
        .agg(min_row)
        .select("vec_id", "row.*"),
        "vectors",
    )
    tiling = _Tiling.of(rows, is_anchor)
    anchors = rows.filter(is_anchor)

    full_range = array(lit(_LOWEST), lit(_HIGHEST))
    positives = tiling.best_per_slot(
        anchors.withColumn("edges", full_range), rule.n_positives, same_label=True
    )
    windows = checkpoint(_build_score_windows(positives, rule))

    edges = array_prepend(
        array_sort(array_distinct("windows.upper")), array_min("windows.lower") - 1
    )
    anchors_with_edges = anchors.join(
        windows.select(col("anchor_id").alias("vec_id"), edges.alias("edges")), "vec_id"
    )
    return _select_window_negatives(
        windows,
        tiling.best_per_slot(anchors_with_edges, rule.n_negatives, same_label=False),
        rule.n_negatives,
    )


def _build_score_windows(positives: DataFrame, rule: MiningRule) -> DataFrame:
    """Return `anchor_id, windows`, listing each positive with the `lower` and `upper` score bounds for its negatives."""

    def floor_percent_of_score(percent: int) -> Column:
        return expr(
            f"(score - pmod(score, 100)) div 100 * {percent} + floor(pmod(score, 100) * {percent} / 100)"
        )

    bounds = {
        "lower": -floor_percent_of_score(-rule.lower_percent),
        "upper": floor_percent_of_score(rule.upper_percent),
    }
    window = expr(
        "struct(vec_id AS positive_id, score AS positive_score, lower, upper)"
    )
    valid_windows = positives.withColumns(bounds).filter("lower <= upper")
    return valid_windows.groupBy("anchor_id").agg(collect_list(window).alias("windows"))


def _select_window_negatives(windows: DataFrame, kept: DataFrame, k: int) -> DataFrame:
    """Select each window's top `k` negatives from its own and lower slots. Slots are disjoint, so they just concatenate."""
    sorted_candidates = array_sort(
        collect_list(struct(-col("score"), "vec_id", "score", "slot"))
    )
    slots = kept.groupBy("anchor_id").agg(sorted_candidates.alias("slots"))
    joined = slots.join(windows, "anchor_id").select(
        "anchor_id", "slots", inline("windows")
    )
    top_k = F.slice(F.filter("slots", lambda entry: entry.slot <= col("upper")), 1, k)
    negatives = joined.select("*", posexplode(top_k).alias("place", "negative")).filter(
        "negative.score >= lower"
    )
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "place + 1 AS rank",
        "negative.vec_id AS negative_id",
        "positive_score",
        "negative.score AS negative_score",
    )


@dataclass(frozen=True)
class _Tiling:
    """The rows to search, with the number of row shards and anchor blocks to partition the search into."""

    rows: DataFrame
    n_shards: int
    n_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, is_anchor: Column) -> _Tiling:
        row_size = col("dimensions") + 2
        n_rows, row_values, anchor_values = rows.agg(
            count("*"), F.sum(row_size), F.sum(when(is_anchor, row_size))
        ).first()
        min_shards = min(
            get_shuffle_partitions(rows.sparkSession), n_rows // MIN_SHARD_ROWS
        )
        n_shards, n_blocks = (
            ceil((n_values or 1) / VALUES_PER_SIDE)
            for n_values in (row_values, anchor_values)
        )
        return cls(rows, max(n_shards, min_shards), n_blocks)

    def best_per_slot(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return `anchor_id, slot, vec_id, score` for the top `k` rows in each (lower, upper] interval of `edges`."""
        n_tasks = estimate_task_count(
            self.rows.sparkSession, self.n_shards * self.n_blocks, 1
        )

        def partition_by_tile(
            df: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            bucketed = df.withColumn(
                bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
            )
            replicated = bucketed.withColumn(
                replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            return replicated.repartition(n_tasks, *_TILE_KEYS)

        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_tile(block, shard, k, same_label)

        # Re-alias the columns so that Spark can disambiguate the two sides of the cogroup.
        anchors = anchors.toDF(*anchors.columns)
        blocks = partition_by_tile(
            anchors, "block", self.n_blocks, "shard", self.n_shards
        ).groupBy(*_TILE_KEYS)
        shards = partition_by_tile(
            self.rows, "shard", self.n_shards, "block", self.n_blocks
        ).groupBy(*_TILE_KEYS)
        candidates = blocks.cogroup(shards).applyInArrow(
            search, "anchor_id long, slot long, vec_id long, score long"
        )
        # Spark also applies the row_number limit before the shuffle, which merges the tile results within each task.
        rank = row_number().over(
            Window.partitionBy("anchor_id", "slot").orderBy(desc("score"), "vec_id")
        )
        return (
            candidates.withColumn("place", rank).filter(col("place") <= k).drop("place")
        )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, same_label: bool
) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if len(block) and len(shard):
        block, shard = block.sort_by("label"), shard.sort_by("vec_id")
        anchor_ids = block["vec_id"].to_numpy()
        all_ids = shard["vec_id"].to_numpy()
        unique_labels = pc.unique(shard["label"])
        anchor_labels, labels = (
            pc.index_in(side["label"], unique_labels).fill_null(-1).to_numpy()
            for side in (block, shard)
        )
        n_dims = shard["dimensions"][0].as_py()
        anchors, vectors = _cast_for_exact_products(
            *(as_matrix(side["embedding"], n_dims) for side in (block, shard))
        )
        edges = _pad_edges(block["edges"].to_pylist())

        batch_size = max(SCORES_AT_ONCE // len(shard), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(block), batch_size)
        ):
            # Anchors are sorted by label, so a batch has few labels, and only rows with those can be positives.
            row_filter = (
                np.isin(labels, anchor_labels[batch]) if same_label else slice(None)
            )
            if not len(ids := all_ids[row_filter]):
                continue
            eligible = (
                (anchor_labels[batch, None] == labels[row_filter]) == same_label
            ) & (anchor_ids[batch, None] != ids)
            scores = np.where(
                eligible,
                (anchors[batch] @ vectors[row_filter].T).astype(np.int64),
                _LOWEST,
            )
            sorted_scores = np.sort(scores, axis=1)
            for lower, upper in zip(edges[batch].T, edges[batch].T[1:], strict=False):
                anchor_idx, row_idx = _top_k_in_range(
                    scores, sorted_scores, lower, upper, k
                )
                results.append(
                    np.array(
                        [
                            anchor_ids[batch][anchor_idx],
                            upper[anchor_idx],
                            ids[row_idx],
                            scores[anchor_idx, row_idx],
                        ]
                    )
                )
    return pa.table(
        list(np.hstack(results)), names=["anchor_id", "slot", "vec_id", "score"]
    )


def _top_k_in_range(
    scores: np.ndarray,
    sorted_scores: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top `k` scores in (`lower`, `upper`], breaking ties by lowest column index."""
    within_upper = scores <= upper[:, None]
    kth_score = sorted_scores[
        np.arange(len(scores)),
        np.maximum(np.count_nonzero(within_upper, axis=1) - k, 0),
    ]
    candidates = np.flatnonzero(
        within_upper & (scores >= np.maximum(kth_score, lower + 1)[:, None])
    )
    row_idx, col_idx = np.divmod(candidates, scores.shape[1])
    top_k = np.lexsort((-scores[row_idx, col_idx], row_idx))[
        concat_ranges(np.bincount(row_idx)) < k
    ]
    return row_idx[top_k], col_idx[top_k]


def _cast_for_exact_products(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both to the fastest dtype that keeps partial sums exact. The product of the max row norms bounds the sums."""
    bound = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    for dtype, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if bound < 0.999 * 2**bits:
            return left.astype(dtype), right.astype(dtype)
    raise OverflowError("the inner products may not fit a long; quantise more coarsely")


def _pad_edges(edges: list[list[int]]) -> np.ndarray:
    """Pad the lists to equal length by repeating their last edge, which only adds empty slots."""
    max_length = max(map(len, edges))
    return np.array(
        [row + row[-1:] * (max_length - len(row)) for row in edges], np.int64
    )
