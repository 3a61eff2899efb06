"""Tests for hard negative mining against a brute-force search of every score window."""

import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from featureloom.llm import hard_negatives
from featureloom.llm.hard_negatives import MiningRule, mine_hard_negatives
from featureloom.llm.vectors import quantise_embeddings
from tests.comparing import assert_rows, get_physical_plan

SCHEMA = "vec_id long, label string, embedding array<long>"


def brute_force_hard_negatives(rows, anchor_ids, rule):
    triplets = []
    for anchor_id, label, anchor in (row for row in rows if row[0] in anchor_ids):
        candidates = [
            row for row in rows if row[0] != anchor_id and len(row[2]) == len(anchor)
        ]
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, vec_label)
            for vec_id, vec_label, vector in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == label
        ][: rule.n_positives]:
            low, high = (
                rule.lower_percent * positive_score,
                rule.upper_percent * positive_score,
            )
            negatives = [
                row for row in scored if row[2] != label and low <= 100 * row[0] <= high
            ][: rule.n_negatives]
            triplets += [
                (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return triplets


def make_random_rows(n, max_abs, width=4):
    rng = random.Random(n)
    return [
        (
            i - 20,
            rng.choice("aabc"),
            [rng.randint(-max_abs, max_abs) for _ in range(width)],
        )
        for i in range(n)
    ]


@pytest.mark.parametrize(
    "reach", [2, 40, 10**6, 10**9], ids=["ties", "single", "double", "long"]
)
@pytest.mark.parametrize(
    "rule", [MiningRule(), MiningRule(60, 3, 0, 100)], ids=["usual", "wide"]
)
def test_mining_with_small_tiles_matches_brute_force(table, monkeypatch, reach, rule):
    monkeypatch.setattr(hard_negatives, "VALUES_PER_SIDE", 100)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 64)
    rows = make_random_rows(200, reach)
    expected = brute_force_hard_negatives(rows, range(-20, 200, 5), rule)
    assert len(expected) > 500
    assert_rows(
        mine_hard_negatives(table(SCHEMA, rows), col("vec_id") % 5 == 0, rule), expected
    )


def test_handles_labels_missing_from_most_shards(table, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VALUES_PER_SIDE", 200)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 64)
    rows = [
        (i, "common" if i % 3 == 0 else f"rare {i % 70}", vector)
        for i, _, vector in make_random_rows(300, 9)
    ]
    result_df = mine_hard_negatives(table(SCHEMA, rows), col("vec_id") % 4 == 0)
    assert_rows(
        result_df, brute_force_hard_negatives(rows, range(-20, 300, 4), MiningRule())
    )


def test_score_windows_are_inclusive_and_span_lower_buckets(table):
    positives = [(1, "a", [100]), (2, "a", [50]), (3, "a", [-10])]
    negatives = [
        (10 + score, "b", [score]) for score in (91, 90, 46, 45, 30, 29, 15, 14, -5)
    ]
    vectors_df = table(SCHEMA, [(0, "a", [1]), *positives, *negatives])
    result_df = mine_hard_negatives(vectors_df, col("vec_id") == 0).select(
        "positive_id", "rank", "negative_score"
    )
    windows = {1: (90, 46, 45, 30), 2: (45, 30, 29, 15)}
    assert_rows(
        result_df,
        [
            (positive_id, rank, score)
            for positive_id in windows
            for rank, score in enumerate(windows[positive_id], 1)
        ],
    )


def test_handles_heavily_duplicated_vector_without_cross_join(table):
    rows = [
        (i, label, [5, 5, 5, 5] if i % 3 == 0 else vector)
        for i, label, vector in make_random_rows(6000, 9)
    ]
    result_df = mine_hard_negatives(table(SCHEMA, rows), col("vec_id") % 500 == 0)
    assert_rows(
        result_df, brute_force_hard_negatives(rows, range(0, 6000, 500), MiningRule())
    )
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_handles_edge_case_rows(table):
    valid_rows = [
        *make_random_rows(40, 5),
        (50, "a", [0, 0, 0, 0]),
        (51, "a", [1, 2]),
        (52, "z", [1, 1, 1, 1]),
    ]
    valid_rows += [(53, "a", []), (54, "a", []), (55, "b", [])]
    invalid_rows = [
        (None, "a", [1, 1, 1, 1]),
        (60, None, [1, 1, 1, 1]),
        (61, "a", None),
        (62, "b", [1, None, 1, 1]),
    ]
    duplicate_rows = [*valid_rows[:10], (valid_rows[0][0], "zz", [9, 9, 9, 9])]
    conflicting_columns = dict.fromkeys(
        ("score", "slot", "edges", "shard", "block", "dimensions", "row", "rank"),
        lit("theirs"),
    )
    vectors_df = table(SCHEMA, valid_rows + invalid_rows + duplicate_rows).withColumns(
        conflicting_columns
    )
    assert_rows(
        mine_hard_negatives(vectors_df, lit(True)),
        brute_force_hard_negatives(valid_rows, range(-20, 60), MiningRule()),
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, "a", [1])], [(0, "a", [1]), (1, "a", [2])]], ids=len
)
def test_returns_empty_result_without_negatives(table, rows):
    result_df = mine_hard_negatives(table(SCHEMA, rows), lit(True))
    assert result_df.collect() == [] and dict(result_df.dtypes)["rank"] == "int"


def test_quantisation_rounds_down_and_drops_invalid_vectors(table):
    vectors = [
        [0.26, -0.01],
        None,
        [1.0, None],
        [float("nan"), 0.0],
        [float("-inf"), 0.0],
    ]
    embeddings_df = table("vec_id long, embedding array<float>", enumerate(vectors))
    assert_rows(quantise_embeddings(embeddings_df, 4), [(0, [1, -1])])


def test_rejects_overflow_float_embeddings_and_invalid_bounds(table):
    with pytest.raises(PythonException, match="may not fit a long"):
        mine_hard_negatives(
            table(SCHEMA, [(0, "a", [2**40]), (1, "a", [2**40])]), lit(True)
        )
    with pytest.raises(TypeError):
        mine_hard_negatives(
            table("vec_id long, label int, embedding array<float>", []), lit(True)
        )
    with pytest.raises(ValueError):
        MiningRule(lower_percent=95)
