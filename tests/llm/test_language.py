"""Tests for the byte-level language classifier: gradients, held-out accuracy and unsupported input."""

import base64
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from featureloom.llm import jobs, language
from featureloom.llm.language import (
    compute_gradients,
    identify_languages,
    keep_languages,
    train_language_network,
)
from featureloom.sources.tables import read_table, create_small_dataframe
from tests.llm.conftest import (
    LONG_ID,
    collect_by_id,
    collect_doc_ids,
    collect_edge_case_rows,
    make_random_words,
)

ALPHABETS_BY_LANGUAGE = {"aa": "abcdefghijklmnop", "zz": "ijklmnopqrstuvwxyzé"}


@pytest.fixture(scope="module")
def network(spark):
    labels = [*ALPHABETS_BY_LANGUAGE] * 20
    rows = [
        (n, " ".join(make_random_words(n, 60, ALPHABETS_BY_LANGUAGE[label])), label)
        for n, label in enumerate(labels)
    ]
    rows += [(98, "no label", None), (99, None, "qq")]
    train_df = create_small_dataframe(
        spark, rows, "doc_id long, text string, label string"
    )
    return train_language_network(train_df, train_df, per_language=15, steps=150)


def test_gradients_match_finite_differences(network):
    weights = {
        name: getattr(network, name) * np.float64(0.3)
        for name in ("embedding", "filters", "output", "bias")
    }
    float64_network = replace(network, **weights)
    windows = np.random.default_rng(0).integers(1, 256, (4, 128), np.uint8)
    labels = np.array([0, 1, 1, 0])

    def compute_loss():
        return -np.log(
            float64_network.probabilities(windows)[np.arange(4), labels]
        ).mean()

    for values, gradients in zip(
        weights.values(), compute_gradients(float64_network, windows, labels)
    ):
        index = np.unravel_index(np.abs(gradients).argmax(), gradients.shape)
        base_loss = compute_loss()
        values[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradients[index], rel=1e-3
        )


def test_forward_pass_matches_naive_convolution(network):
    window = np.random.default_rng(1).integers(0, 256, 128, np.uint8)
    embedded = network.embedding[[*window, 0, 0, 0]]
    pooled = []
    for filter_index, width in enumerate(
        np.repeat(language.FILTER_WIDTHS, language.FILTERS_PER_WIDTH)
    ):
        kernel = network.filters[:, filter_index].reshape(-1, language.EMBEDDING_SIZE)
        pooled.append(
            max(
                sum(embedded[start + n] @ kernel[n] for n in range(width))
                for start in range(128)
            )
        )
    exp_logits = np.exp(np.array(pooled, float) @ network.output + network.bias)
    np.testing.assert_allclose(
        network.probabilities(window[None])[0],
        exp_logits / exp_logits.sum(),
        rtol=1e-3,
        atol=1e-9,
    )


def test_training_windows_are_sampled_across_entire_long_text():
    text = "".join(letter * 100_000 for letter in "abcdefghij")
    (batch,) = language.training_windows(
        [pa.record_batch({"label": ["aa"], "text": [text]})], per_text=300
    )
    assert {window[:1].decode() for window in batch["window"].to_pylist()} == set(
        "abcdefghij"
    )


def test_learns_language_from_single_long_text(corpus, table):
    rows = [
        (
            n,
            "- " * 2000
            + " ".join(make_random_words(n, 50_000, ALPHABETS_BY_LANGUAGE[label])),
            label,
        )
        for n, label in enumerate(ALPHABETS_BY_LANGUAGE)
    ]
    train_df = table("doc_id long, text string, label string", rows)
    held_out_df = corpus(
        [
            " ".join(make_random_words(9, 30, alphabet))
            for alphabet in ALPHABETS_BY_LANGUAGE.values()
        ]
    )
    predictions_df = identify_languages(
        held_out_df, train_language_network(train_df, train_df, steps=150)
    )
    assert [row.lang_pred for row in sorted(predictions_df.collect())] == [
        *ALPHABETS_BY_LANGUAGE
    ]


def test_ties_resolve_to_first_language(network):
    uniform_network = replace(network, output=network.output * 0, bias=network.bias * 0)
    (prediction,) = uniform_network.predict(pa.array(["xyz"])).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == ("aa", 0.5)


def test_filter_drops_unknown_languages_and_keeps_known_languages(
    spark, corpus, medium_dir
):
    documents_df = read_table(spark, medium_dir, "documents")
    network = train_language_network(
        documents_df,
        documents_df.filter("doc_id % 2 = 0").selectExpr("doc_id", "lang AS label"),
    )
    unknown_df = corpus(
        [
            "Сегодня утром мы долго гуляли по старому городу и разговаривали о книгах, которые прочитали летом.",
            "今天早上我们在老城区散步了很久，还聊了夏天读过的那些书，然后一起去河边的小饭馆吃午饭。",
            "Tänä aamuna kävelimme pitkään vanhassa kaupungissa ja puhuimme kirjoista, joita olimme lukeneet kesällä.",
            base64.b64encode(np.random.default_rng(0).bytes(300)).decode(),
        ]
    )
    assert keep_languages(unknown_df, network).collect() == []
    assert {
        row.lang_pred for row in identify_languages(unknown_df, network).collect()
    } <= set(network.languages)
    high_quality_df = read_table(spark, medium_dir, "labels").filter(
        "quality = 1 AND doc_id % 2 = 1"
    )
    held_out_df = documents_df.join(high_quality_df, "doc_id", "left_semi")
    assert keep_languages(held_out_df, network).count() >= 0.98 * held_out_df.count()


def test_prediction_uses_entire_text_not_just_prefix(corpus, network):
    text = " ".join(
        make_random_words(1, 1000, ALPHABETS_BY_LANGUAGE["aa"])
        + make_random_words(2, 3000, ALPHABETS_BY_LANGUAGE["zz"])
    )
    (row,) = identify_languages(corpus([text]), network).collect()
    assert (row.lang_pred, row.score) == ("zz", pytest.approx(0.75, abs=0.05))
    assert keep_languages(corpus([text]), network, min_score=0.9).isEmpty()
    assert keep_languages(corpus([text]), network, languages=["aa"]).isEmpty()


def test_held_out_accuracy(spark, small_dir):
    labels_by_id = collect_by_id(
        read_table(spark, small_dir, "documents").select("doc_id", "lang")
    )
    rows = [
        row
        for row in jobs.document_languages(spark, small_dir).collect()
        if row.held_out
    ]
    assert (
        len(rows) > 40
        and np.mean([row.lang_pred == labels_by_id[row.doc_id].lang for row in rows])
        >= 0.97
    )


def test_handles_edge_case_rows(odd, network):
    assert network.languages == ("aa", "zz")
    rows = collect_edge_case_rows(identify_languages(odd, network))
    assert [rows[doc_id][1:] for doc_id in (1, 2, 3)] == [("und", 0.0)] * 3 and rows[
        LONG_ID
    ].lang_pred == "aa"
    assert collect_doc_ids(keep_languages(odd.filter("doc_id != 4"), network)) == [
        5,
        6,
        6,
        7,
    ]
    filtered_df = keep_languages(odd, network, min_familiarity=0)
    assert filtered_df.columns == odd.columns and collect_doc_ids(filtered_df) == [
        4,
        5,
        6,
        6,
        7,
    ]


def test_handles_empty_input(corpus, network):
    assert identify_languages(corpus([]), network).isEmpty()
    untrained = train_language_network(
        corpus([]), corpus([]).selectExpr("doc_id", "text AS label")
    )
    assert identify_languages(corpus(["some words"]), untrained).collect() == [
        (0, "und", 0.0)
    ]
