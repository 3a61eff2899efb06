"""Tests for the quality classifier: feature hashing, FTRL updates, sampling and accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from featureloom.llm import jobs, quality
from featureloom.llm.quality import (
    FollowTheRegularisedLeader,
    HashedNgrams,
    score_quality,
    train_quality_model,
)
from featureloom.llm.training import sample_labelled_documents
from featureloom.sources.tables import read_table
from tests.llm.conftest import collect_edge_case_rows, make_random_words

LABELS_SCHEMA = "doc_id long, label int"


def test_unigram_and_bigram_counts_do_not_cross_document_boundaries():
    vector = HashedNgrams().as_columns(pa.array(["buy buy buy!!"]))[0]
    assert (
        HashedNgrams().as_columns(pa.array(["before", "buy buy buy!!", ""]))[1]
        == vector
    )
    counts = np.array([1, 1, 1, 1, 1, 1, 2, 3])
    assert sorted(vector["values"].as_py()) == pytest.approx(
        counts / np.linalg.norm(counts)
    )


def test_repetitive_texts_have_similar_features_regardless_of_word():
    vectors = (
        HashedNgrams().as_columns(pa.array(["buy " * 30, "now. " * 30])).to_pylist()
    )
    first, second = (dict(zip(vector["slots"], vector["values"])) for vector in vectors)
    assert sum(value * second.get(index, 0) for index, value in first.items()) > 0.9


def test_single_ftrl_update_matches_manual_calculation():
    learner = FollowTheRegularisedLeader(3, alpha=1, beta=1, l1=0.1, l2=0.5)
    learner.learn(np.array([0, 1]), np.array([1.0, 0.1]), label=1)
    assert learner.weights(slice(None)) == pytest.approx(
        [(0.5 - 0.1) / (1 + 0.5 + 0.5), 0, 0]
    )


def test_training_in_small_batches_matches_dense_updates(table, monkeypatch):
    monkeypatch.setattr(quality, "VALUES_PER_PORTION", 200)
    rows = [
        (n, " ".join(make_random_words(n, 12, "abc" if n % 2 else "cde")), n % 2)
        for n in range(40)
    ]
    train_df = table("doc_id long, text string, label int", rows)
    features = HashedNgrams(bits=8)
    model = train_quality_model(train_df, train_df, epochs=2, features=features)

    def compute_weights():
        return np.where(
            abs(z) <= 0.02,
            0,
            -(z - np.sign(z) * 0.02) / ((0.2 + np.sqrt(n)) / 4 + 0.002),
        )

    z, n = np.zeros((2, 257))
    for row in sorted(sample_labelled_documents(train_df, train_df, 100).collect()) * 2:
        _, indices, values = features.vectors(pa.array([row.text]))
        x = np.append(np.bincount(indices, values, 256), 1)
        gradient = (1 / (1 + np.exp(-compute_weights() @ x)) - row.label) * x
        z, n = (
            z
            + gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / 4 * compute_weights(),
            n + gradient**2,
        )
    np.testing.assert_allclose(
        [*np.bincount(model.slots, model.weights, 256), model.bias],
        compute_weights(),
        atol=1e-9,
    )


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    labelled_df = spark.range(1010).selectExpr(
        "id AS doc_id", "'text' AS text", "int(id < 10) AS label"
    )
    first, second = (
        sorted(
            sample_labelled_documents(
                labelled_df, labelled_df.repartition(n), 50
            ).collect()
        )
        for n in (1, 3)
    )
    assert first == second and {(row.label, row.weight) for row in first} == {
        (0, 20.0),
        (1, 1.0),
    }
    assert sum(row.label for row in first) == 10 and 40 < len(first) <= 60


def test_held_out_accuracy(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    held_out_df = (
        jobs.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recalls = (
        held_out_df.selectExpr("quality", "int(predicted = quality) AS right")
        .groupBy("quality")
        .avg("right")
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)


def test_handles_edge_case_rows(odd, table):
    model = train_quality_model(
        odd,
        table(LABELS_SCHEMA, [(1, 0), (5, 1), (6, 1), (4, None), (None, 1), (99, 0)]),
    )
    rows = collect_edge_case_rows(score_quality(odd, model))
    assert 0 <= rows[1].score == rows[2].score < 0.5 < rows[6].score <= 1


def test_handles_empty_input(corpus, table):
    model = train_quality_model(corpus([]), table(LABELS_SCHEMA, []))
    assert score_quality(corpus([]), model).isEmpty() and score_quality(
        corpus(["text"]), model
    ).collect() == [(0, 0.5)]
