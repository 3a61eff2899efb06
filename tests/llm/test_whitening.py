"""Tests for embedding whitening against direct matrix products and a reference SVD."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import explode, lit

from featureloom.llm.whitening import Whitening, fit_whitening, scatter, whiten
from tests.comparing import assert_rows, get_physical_plan

SCHEMA = "vec_id long, embedding array<long>"


def make_correlated_vectors(n_rows, width, offset=0):
    rng = np.random.default_rng(n_rows)
    return (
        rng.normal(size=(n_rows, width)) @ rng.normal(0, 30, (width, width))
    ).astype(np.int64) + offset


@settings(max_examples=60, deadline=None)
@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2, max_side=5)))
def test_scatter_matrix_is_exact_for_any_int64_input(vectors):
    assert (scatter(vectors) == vectors.astype(object).T @ vectors.astype(object)).all()


@pytest.mark.parametrize("n_rows", [63, 64, 65, 1000])
def test_scatter_matrix_across_64_bit_word_boundaries(n_rows):
    vectors = make_correlated_vectors(n_rows, 7, offset=-500)
    assert (scatter(vectors) == vectors.T @ vectors).all()


def test_matches_svd_of_deduplicated_vectors(table):
    vectors = make_correlated_vectors(300, 8)
    df = table(SCHEMA, enumerate([*vectors.tolist(), *[vectors[0].tolist()] * 150]))
    model = fit_whitening(df, n_components=5)
    result_df = whiten(df, model)
    rows = result_df.orderBy("vec_id").collect()

    u, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    whitened = np.array([row.whitened for row in rows[:300]])
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * u[0, :5]), u[:, :5] * 300**0.5, atol=1e-9
    )
    np.testing.assert_allclose(
        model.explained, singular_values[:5] ** 2 / (singular_values**2).sum()
    )
    assert [row.deviation for row in rows[:300]] == (
        (300 * vectors - vectors.sum(axis=0)) ** 2
    ).sum(axis=1).tolist()
    assert all(row[1:] == rows[0][1:] for row in rows[300:]) and len(rows) == 450
    assert model.n == 300 and model.identity_error < 1e-12
    assert "Exchange" not in get_physical_plan(result_df)


def test_results_are_identical_regardless_of_mean_offset_and_partitioning(
    table, setting
):
    base_df, shifted_df = (
        table(SCHEMA, enumerate(make_correlated_vectors(200, 6, offset).tolist()))
        for offset in (0, 10**15)
    )
    base_model = fit_whitening(base_df)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    shifted_model = fit_whitening(shifted_df)
    assert (base_model.axes == shifted_model.axes).all() and (
        base_model.variances == shifted_model.variances
    ).all()
    assert sorted(whiten(base_df, base_model).collect()) == sorted(
        whiten(shifted_df, shifted_model).collect()
    )


def test_edge_case_rows_and_zero_variance_components(table):
    valid_rows = [(1, [0, 7, 0]), (2, [6, 7, 8]), (2, [6, 7, 8]), (3, [0, 7, 0])]
    invalid_rows = [
        (None, [1, 2, 3]),
        (4, None),
        (5, [1, None, 3]),
        (6, [1, 2]),
        (7, []),
    ]
    conflicting_columns = dict.fromkeys(
        ("whitened", "deviation", "dimensions", "result", "cell", "total"),
        lit("theirs"),
    )
    df = table(SCHEMA, valid_rows + invalid_rows).withColumns(conflicting_columns)
    model = fit_whitening(df)
    assert (model.n, model.sums) == (
        2,
        (6, 14, 8),
    ) and model.explained == pytest.approx([1.0])
    result_df = whiten(df, model).select("vec_id", explode("whitened"), "deviation")
    assert_rows(
        result_df, [(1, -1.0, 100), (2, 1.0, 100), (2, 1.0, 100), (3, -1.0, 100)]
    )


def test_whitens_components_with_equal_variance(table):
    model = fit_whitening(table(SCHEMA, enumerate([[1, 0], [-1, 0], [0, 1], [0, -1]])))
    assert model.explained == pytest.approx([0.5, 0.5]) and model.identity_error < 1e-12


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [3, 4]), (2, [3, 4])], [(1, [])]],
    ids=["empty", "one", "no entries"],
)
def test_degenerate_input_yields_empty_vectors(table, rows):
    df = table(SCHEMA, rows)
    assert_rows(whiten(df, fit_whitening(df)), [(vec_id, [], 0) for vec_id, _ in rows])


def test_deviation_is_null_on_int64_overflow():
    model = Whitening(1, (0,), np.ones((1, 1)), np.ones(1), 1.0)
    sqrt_int64_max = 3_037_000_499
    assert model.deviations(
        np.array([[sqrt_int64_max], [sqrt_int64_max + 1], [2**32]])
    ).to_pylist() == [sqrt_int64_max**2, None, None]
