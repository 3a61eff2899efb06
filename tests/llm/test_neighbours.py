"""Tests for projection forest nearest neighbour search against brute force."""

from math import inf, nan

import numpy as np
from pyspark.sql.functions import lit

from featureloom.llm import jobs
from featureloom.llm.neighbours import build_index, nearest_neighbours
from featureloom.llm.projection_trees import Forest, ForestSettings
from featureloom.sources.tables import read_table
from tests.comparing import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result_df, vectors, k):
    """Return the mean recall@k, asserting that scores and ranks are exact."""
    result_pdf = result_df.orderBy("query_id", "rank").toArrow().to_pandas()
    recalls = []
    for query_id, rows in result_pdf.groupby("query_id"):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -inf
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        recalls.append(np.isin(np.argsort(-scores)[:k], rows.vec_id).mean())
    assert len(recalls) == len(vectors) // 20
    return np.mean(recalls)


def test_recall_across_shards_with_widely_varying_norms(table):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.lognormal(size=(3000, 1))
    vectors_df = table(SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, ForestSettings(k=10, leaf_size=16, shard_rows=1000))
    result_df = nearest_neighbours(index, vectors_df.where("vec_id % 20 = 0"))
    assert index.n_shards == 4 and compute_recall(result_df, vectors, 10) >= 0.9


def test_clustered_vectors_require_few_leaf_probes():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32)).repeat(40, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    forest = Forest.grow(np.arange(4000), vectors, ForestSettings(leaf_size=32))
    assert forest.leaves_to_open * 32 < 400
    assert all(len(np.unique(tree)) == 4000 for tree in np.split(forest.leaves, 16))


def test_probes_per_query_stay_bounded_as_clustered_table_grows(table):
    probes_per_query = {}
    for n_clusters in (50, 400):
        rng = np.random.default_rng(0)
        n_vectors = 40 * n_clusters
        vectors = rng.normal(size=(n_clusters, 32)).repeat(40, axis=0) + rng.normal(
            0, 0.03, (n_vectors, 32)
        )
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        vectors_df = table(SCHEMA, enumerate(vectors.tolist()))
        index = build_index(
            vectors_df,
            ForestSettings(
                k=10, leaf_size=32, n_trees=4, shard_rows=250, sample_values=1 << 17
            ),
        )
        queries_df = vectors_df.where("vec_id % 20 = 0")
        probes_per_query[index.n_shards] = index.visits(queries_df).count() / (
            n_vectors / 20
        )
        assert compute_recall(nearest_neighbours(index, queries_df), vectors, 10) >= 0.9
    assert probes_per_query[8] < 2 and probes_per_query[64] < 2


def test_duplicates_are_sharded_and_high_norm_outlier_always_ranks_first(table):
    vectors = np.abs(np.random.default_rng(0).normal(size=(1500, 8)))
    vectors[::3], vectors[7] = vectors[0], 1000 * np.eye(8)[0] + 50
    vectors_df = table(SCHEMA, enumerate(vectors.tolist()))
    index = build_index(
        vectors_df, ForestSettings(k=5, shard_rows=100, sample_values=1200)
    )
    regions = {row.region: row for row in index.regions.table.collect()}
    assert (
        -1 in regions
        and max(row.n_rows / row.n_shards for row in regions.values()) <= 150
    )
    result_df = nearest_neighbours(index, vectors_df.where("vec_id % 20 = 0"))
    assert result_df.count() == 75 * 5 and {
        row.vec_id for row in result_df.where("rank = 1").collect()
    } == {7}


def test_job_meets_recall_target(spark, small_dir):
    rows = read_table(spark, small_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert compute_recall(jobs.nearest_embeddings(spark, small_dir), vectors, 20) >= 0.9


def test_handles_edge_case_rows(table):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (5, [1, 0, 0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    vectors_df = table(
        SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 6), (None, [9.0, 9.0])]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("shard", "block", "dimensions", "score"), lit("theirs"))
    )
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id NOT IN (2, 3, 4)")
    )
    assert_rows(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])


def test_ties_between_identical_vectors_resolve_to_smallest_ids():
    forest = Forest.grow(np.arange(1000), np.ones((1000, 4)), ForestSettings(k=3))
    assert forest.search(1, np.ones(4), 3)[0].tolist() == [0, 2, 3]


def test_handles_empty_input(table):
    assert nearest_neighbours(
        build_index(table(SCHEMA, [])), table(SCHEMA, [])
    ).isEmpty()
