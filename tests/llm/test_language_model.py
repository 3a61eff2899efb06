"""Tests for the hidden Markov model against a sum over all state paths, and the unigram baseline against raw counts."""

import tracemalloc
import zlib
from collections import Counter
from itertools import product
from math import log10, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from featureloom.llm import jobs, language_model, markov
from featureloom.llm.language_model import score_texts
from featureloom.llm.markov import HiddenMarkovModel
from featureloom.sources.tables import read_table
from tests.llm.conftest import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_edge_case_rows,
    make_random_words,
)

MODEL = HiddenMarkovModel(
    np.array([0.6, 0.4]),
    np.array([[0.7, 0.3], [0.2, 0.8]]),
    np.array([[0.5, 0.1], [0.4, 0.3], [0.1, 0.6]]),
)
SEQUENCES = [[0, 2], [1], [2, 2, 0, 1, 0], [1, 0, 2]]


def paths(symbols):
    """Yield each hidden state path and its joint probability with ``symbols``."""
    for states in product(range(2), repeat=len(symbols)):
        transition_prob = prod(
            MODEL.transitions[step] for step in zip(states, states[1:])
        )
        yield states, MODEL.initial[states[0]] * transition_prob * prod(
            MODEL.emissions[step] for step in zip(symbols, states)
        )


@pytest.mark.parametrize("span", [1, 2, 1024])
def test_likelihoods_and_expected_counts_match_sum_over_all_paths(monkeypatch, span):
    monkeypatch.setattr(markov, "SPAN", span)
    monkeypatch.setattr(markov, "LONGEST_UNCUT", span)
    monkeypatch.setattr(markov, "SYMBOLS_AT_ONCE", 3 * span)
    likelihoods = [sum(prob for _, prob in paths(symbols)) for symbols in SEQUENCES]
    counts = np.zeros((6, 2))
    for symbols, likelihood in zip(SEQUENCES, likelihoods):
        for states, prob in paths(symbols):
            row_indices = [
                0,
                *(1 + state for state in states[:-1]),
                *(3 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (row_indices, states * 2), prob / likelihood)
    inputs = np.concatenate(SEQUENCES), np.array(
        [len(symbols) for symbols in SEQUENCES]
    )
    np.testing.assert_allclose(MODEL.log10_likelihoods(*inputs), np.log10(likelihoods))
    np.testing.assert_allclose(MODEL.expected_counts(*inputs), counts)


def test_long_sequence_matches_reference_forward_backward():
    symbols = np.random.default_rng(0).integers(3, size=5000)
    emission_probs = MODEL.emissions[symbols]
    forward = []
    scales = []
    for row in emission_probs:
        alpha = (forward[-1] @ MODEL.transitions if forward else MODEL.initial) * row
        scales.append(alpha.sum())
        forward.append(alpha / alpha.sum())
    backward, counts = np.ones(2), np.zeros((6, 2))
    for t in reversed(range(5000)):
        counts[3 + symbols[t]] += forward[t] * backward
        weighted_backward = emission_probs[t] * backward / scales[t]
        if t:
            counts[1:3] += (
                np.outer(forward[t - 1], weighted_backward) * MODEL.transitions
            )
            backward = MODEL.transitions @ weighted_backward
    counts[0] = forward[0] * backward
    np.testing.assert_allclose(MODEL.expected_counts(symbols, np.array([5000])), counts)
    np.testing.assert_allclose(
        MODEL.log10_likelihoods(symbols, np.array([5000])), np.log10(scales).sum()
    )


def test_add_expected_counts_updates_in_place_and_returns_overflow_rows(monkeypatch):
    inputs = np.concatenate(SEQUENCES), np.array(
        [len(symbols) for symbols in SEQUENCES]
    )
    expected = MODEL.expected_counts(*inputs)
    counts = np.ones((4, 2))
    monkeypatch.setattr(markov, "ROWS_IN_CACHE", 3)
    np.testing.assert_allclose(MODEL.add_expected_counts(*inputs, counts), expected[4:])
    np.testing.assert_allclose(counts, 1 + expected[:4])


def test_training_task_counts_all_tokens_with_bounded_peak_memory():
    n_rows = 1 << 20
    n_states = 8
    n_texts = 4000
    n_batches = 2
    emissions = np.full((n_rows, n_states), 1 / n_rows, np.float32)
    transitions = np.full((n_states, n_states), 1 / n_states, np.float32)
    model = HiddenMarkovModel(transitions[0], transitions, emissions)
    codes = np.random.default_rng(0).integers(
        n_rows, size=(n_texts, 300), dtype=np.int32
    )
    joined_type = pa.list_(
        pa.struct(
            {"place": pa.int32(), "row": pa.int64(), "emission": pa.list_(pa.float32())}
        )
    )
    batch = pa.record_batch(
        {
            "codes": [text.tobytes() for text in codes],
            "joined": pa.nulls(n_texts, joined_type),
        }
    )
    row_totals = np.zeros(1 + n_states + n_rows)

    tracemalloc.start()
    try:
        for blocks in language_model._compute_expected_counts(
            [batch.slice(1)] * n_batches, model, tuple("abcdefgh")
        ):
            for start_row, block in zip(blocks["row"].to_pylist(), blocks["block"]):
                sums = (
                    np.frombuffer(block.as_buffer(), np.float32)
                    .reshape(-1, n_states)
                    .sum(axis=1)
                )
                row_totals[start_row : start_row + len(sums)] += sums
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    np.testing.assert_allclose(
        row_totals[-n_rows:],
        n_batches * np.bincount(codes[1:].ravel(), None, n_rows),
        rtol=1e-5,
    )
    assert peak_bytes < 2 * n_states * row_totals.nbytes


def test_encoding_small_batch_uses_less_memory_than_vocabulary():
    vocabulary = pa.array(
        [language_model.END_TOKEN, *(f"word{n}" for n in range(200_000))]
    )
    batch = pa.record_batch(
        {
            "doc_id": [1, 2],
            "learn": [True, False],
            "text": ["word7 other WORD199999 word7", ""],
        }
    )
    default_pool = pa.default_memory_pool()
    pa.set_memory_pool(proxy_pool := pa.proxy_memory_pool(default_pool))
    try:
        rows = [
            row
            for encoded in language_model._encode([batch], vocabulary)
            for row in encoded.to_pylist()
        ]
    finally:
        pa.set_memory_pool(default_pool)
    assert [np.frombuffer(row["codes"], "<i4").tolist() for row in rows] == [
        [9, 0, 200_001, 9, 1],
        [1],
    ]
    assert [row["other_words"] for row in rows] == [["other"], []]
    assert proxy_pool.max_memory() < vocabulary.nbytes


@pytest.mark.parametrize("min_count", [1, 3])
def test_scores_match_for_broadcast_and_joined_emissions(corpus, min_count):
    documents_df = corpus(
        [
            " ".join(make_random_words(n, 150, "abc" if n % 2 else "xyz"))
            for n in range(30)
        ]
        + ["unseen " * 500]
    )
    broadcast_scores, joined_scores = (
        sorted(
            score_texts(
                documents_df,
                col("doc_id") < 25,
                iterations=2,
                min_count=min_count,
                n_frequent=n,
            ).collect()
        )
        for n in (10**6, 20)
    )
    np.testing.assert_allclose(joined_scores, broadcast_scores, rtol=1e-5)
    assert all(row.score > row.base_score for row in joined_scores[:25])


def assert_baseline(rows, texts, training_ids):
    tokens = {
        doc_id: [*(text or "").encode().lower().split(), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(token for doc_id in training_ids for token in tokens[doc_id])
    total = counts.total()
    for doc_id, row in rows.items():
        token_counts = [counts[token] for token in tokens[doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(log10((n + 1) / (total + len(counts) + 1)) for n in token_counts),
            rel=1e-9,
        )
        assert -np.inf < row.score < 0


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = collect_by_id(jobs.language_model_scores(spark, medium_dir))
    assert rows.keys() == texts.keys()
    assert_baseline(
        rows,
        texts,
        [doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2],
    )
    assert (
        np.mean([row.score > row.base_score for row in rows.values() if row.held_out])
        > 0.9
    )


@pytest.mark.parametrize("n_frequent", [0, 100])
def test_handles_edge_case_rows_regardless_of_frequent_word_limit(
    odd, as_if_large, n_frequent
):
    is_training = when(col("doc_id") != 4, True)
    rows = collect_edge_case_rows(
        score_texts(odd, is_training, iterations=1, n_frequent=n_frequent)
    )
    assert_baseline(
        rows, EDGE_CASE_TEXTS, [doc_id for doc_id in EDGE_CASE_IDS if doc_id != 4]
    )


def test_handles_empty_input(corpus):
    assert score_texts(corpus([]), lit(True), iterations=1).isEmpty()
    (row,) = score_texts(corpus(["some words"]), lit(False), iterations=1).collect()
    assert tuple(row) == pytest.approx((0, 3, 0, 0, 0, 0))
