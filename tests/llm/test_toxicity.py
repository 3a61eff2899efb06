"""Test the string kernel against its definition and the toxicity classifier on synthetic obfuscated insults."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from featureloom.llm import jobs, string_kernel
from featureloom.llm.string_kernel import (
    SubsequenceKernel,
    code_points,
    fit_kernel_machine,
)
from featureloom.llm.toxicity import (
    CLEAN_MARGIN,
    score_toxicity,
    train_toxicity_model,
    worst_phrases,
)
from featureloom.sources.tables import read_table, create_small_dataframe
from tests.llm.conftest import (
    LONG_ID,
    EDGE_CASE_TEXTS,
    collect_edge_case_rows,
    make_random_words,
)

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    words = [
        *make_random_words(0, 150),
        *"you are a studio idea student more morning".split(),
    ]
    insults = [[], [], [], ["idiot"], [], [], ["stupid"], [], [], ["moron"]] * 20
    rows = [
        (n, " ".join(rng.sample(words, 8) + insult), len(insult))
        for n, insult in enumerate(insults)
    ]
    train_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, label int"
    )
    return train_toxicity_model(train_df, train_df)


def test_kernel_matches_explicit_feature_map():
    def extract_features(sentence):
        weights = Counter()
        for indices in combinations(range(len(sentence)), 5):
            if all(right - left <= 2 for left, right in pairwise(indices)):
                weights["".join(sentence[i] for i in indices)] += 0.95 ** (
                    indices[-1] - indices[0] - 4
                )
        return weights

    sentences = ["you idiot", "you i d i o t", "a", "bananana banana", "un été idiiot"]
    vectors = list(map(extract_features, sentences))
    gram_matrix = [
        [sum(weight * b[key] for key, weight in a.items()) for b in vectors]
        for a in vectors
    ]
    np.testing.assert_allclose(
        SubsequenceKernel().matrix(sentences, sentences), gram_matrix
    )


def test_matches_exact_kernel_svm_when_all_examples_are_landmarks(monkeypatch):
    kernel = SubsequenceKernel()
    sentences = [" ".join(make_random_words(n, 4, "abc")) for n in range(70)]
    train_texts = sentences[:50]
    test_texts = sentences[50:]
    labels = np.resize([1, -1, -1], 50)
    costs = np.linspace(0.5, 20, 50)
    dual_coefs = np.zeros(50)
    hessian = (kernel.matrix(train_texts, train_texts) + 1) * np.outer(
        labels, labels
    ) + np.diag(1 / costs)
    for i in np.resize(np.arange(50), 50_000):
        dual_coefs[i] = max(
            dual_coefs[i] + (1 - hessian[i] @ dual_coefs) / hessian[i, i], 0
        )

    svm = fit_kernel_machine(kernel, train_texts, labels, costs, n_landmarks=50)
    expected = (kernel.matrix(test_texts, train_texts) + 1) @ (dual_coefs * labels)
    np.testing.assert_allclose(svm.margins(test_texts), expected, atol=1e-3)
    monkeypatch.setattr(string_kernel, "CHARACTERS_AT_ONCE", 7)
    chunked_margins = [
        svm.bias + svm.evidence(code_points(sentence)).sum() for sentence in test_texts
    ]
    np.testing.assert_allclose(chunked_margins, expected, atol=1e-3)


def test_text_margin_equals_max_phrase_margin():
    words = make_random_words(0, 60, "abcde")
    kernel = SubsequenceKernel()
    train_texts = ["", *(f" {word} " for word in words)]
    costs = np.append(1000, np.ones(60))
    svm = fit_kernel_machine(
        kernel, train_texts, np.resize([-1, 1, -1, -1], 61), costs, n_landmarks=61
    )
    rng = random.Random(0)
    short_words = [
        word for word in words + make_random_words(1, 200, "abcde") if len(word) < 8
    ]
    texts = [
        [" ".join(rng.sample(short_words, 4)) for _ in range(2)] for _ in range(100)
    ]

    def compute_phrase_margins(sentence):
        contributions = svm.evidence(code_points(f" {sentence} "))
        boundaries = [
            i for i, character in enumerate(f" {sentence} ") if character == " "
        ]
        return [
            svm.bias + contributions[start:end].sum()
            for start, end in combinations(boundaries, 2)
            if end - start <= 16
        ]

    expected = [
        max(
            CLEAN_MARGIN,
            *compute_phrase_margins(first),
            *compute_phrase_margins(second),
        )
        for first, second in texts
    ]
    actual = worst_phrases(svm, pa.array(map(". ".join, texts))).field("margin")
    np.testing.assert_allclose(actual, expected, atol=1e-5)
    assert len(set(expected)) > 50


def test_learns_more_distinct_insults_than_landmarks(table):
    rng = random.Random(0)
    words = make_random_words(0, 150)
    suffixes = [[f"{stem}q"] for stem in make_random_words(1, 1000)] * 3 + [[]] * 1000
    rows = [
        (n, " ".join(rng.sample(words, 8) + suffix), len(suffix))
        for n, suffix in enumerate(suffixes)
    ]
    train_df = table("doc_id long, text string, label int", rows)
    scores = train_toxicity_model(train_df, train_df, n_landmarks=256).scores(
        pa.array([row[1] for row in rows])
    )
    flagged = scores.to_numpy() >= 0.3
    assert flagged[:3000].mean() >= 0.99 and flagged[3000:].mean() <= 0.01


def test_detects_insult_at_end_of_long_token(model):
    assert model.scores(pa.array(["x" * 1000 + "stupid"]))[0].as_py() >= 0.3


@pytest.mark.parametrize(
    "insult",
    [
        *("IDIOT!", "i.d.i.o.t", "m o r o n", "stuupid", "stu_pid", "idiiot", "morons"),
        *("stu pid", "id iot", "ixdxixoxt", "you,idiot,you", "s7t8u9p1i2d"),
    ],
)
def test_detects_obfuscated_insults(model, insult):
    toxic_score, clean_score = model.scores(
        pa.array([f"you are more {insult} morning", "you are a studio student"])
    ).to_pylist()
    assert toxic_score >= 0.3 > clean_score


@pytest.mark.parametrize(
    "text",
    ["an idiom", "more on that", "a patriot", "studio tea", "in a stupor", "stu. Pid"],
)
def test_benign_text_resembling_insults_is_not_flagged(model, text):
    assert model.scores(pa.array([text]))[0].as_py() < 0.3


def test_held_out_accuracy(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.6 and positive_rate_by_label[0] <= 0.1


def test_held_out_accuracy_with_a_few_hundred_toxic_examples(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.02


def test_edge_case_rows(odd, corpus, model):
    rows = collect_edge_case_rows(score_toxicity(odd, model))
    assert (
        0
        < rows[1].score
        == rows[2].score
        == rows[3].score
        == min(row.score for row in rows.values())
        < 0.05
    )
    assert (
        score_toxicity(corpus([f"{EDGE_CASE_TEXTS[LONG_ID]} idiot"]), model)
        .first()
        .score
        > 0.9
    )


def test_training_on_edge_case_rows_and_empty_input(odd, corpus, table):
    model = train_toxicity_model(
        odd,
        table(LABELS_SCHEMA, [(1, 1), (2, 0), (4, 1), (6, 0), (7, None), (None, 1)]),
    )
    assert score_toxicity(corpus([]), model).isEmpty()
    assert (
        train_toxicity_model(corpus([]), table(LABELS_SCHEMA, []))
        .scores(pa.array(["idiot"]))[0]
        .as_py()
        < 0.3
    )
