"""Tests for exact and near-duplicate passage removal against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import batched

import numpy as np
import pytest
from pyspark.sql.functions import expr

from featureloom.llm import substring_dedup
from featureloom.llm.minhash import Banding
from featureloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.conftest import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    collect_by_id,
    collect_edge_case_rows,
    make_random_words,
)


def test_lsh_banding_meets_target_recall():
    banding = Banding.tuned(0.8, 0.999)
    assert (
        banding.collision_chance(0.8) >= 0.999 and banding.collision_chance(0.3) < 0.05
    )
    shingles = np.random.default_rng(0).integers(
        2**64, size=(3000, 100), dtype=np.uint64
    )
    left, right = (
        banding.keys(part.ravel(), np.arange(3000) * 90)
        for part in (shingles[:, :90], shingles[:, 10:])
    )
    assert (left == right).any(axis=1).mean() >= 0.997


def test_paragraph_clusters_match_brute_force_with_tiled_buckets(
    corpus, monkeypatch, as_if_large
):
    monkeypatch.setattr(substring_dedup, "TILE_SIDE", 4)
    rng = random.Random(0)
    paragraphs = [make_random_words(n, 100) for n in range(3)]
    for n in range(90):
        variant = list(rng.choice(paragraphs))
        for position in rng.sample(range(100), rng.randint(0, 4)):
            variant[position] = f"edit{n}"
        paragraphs.append(variant)
    rng.shuffle(paragraphs)
    shingles = [{tuple(words[i : i + 5]) for i in range(96)} for words in paragraphs]
    component_ids = brute_force_components(
        range(93),
        lambda a, b: len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        >= 0.8,
    )

    paragraph_rule = substring_dedup.PassageRule(min_words=100, window_words=100)
    rows = collect_by_id(
        remove_repeated_passages(
            corpus(list(map(" ".join, paragraphs))), paragraph_rule
        )
    )
    expected = {
        doc_id: " ".join(words) if component_ids[doc_id] == doc_id else ""
        for doc_id, words in enumerate(paragraphs)
    }
    assert (
        10 < len(set(component_ids.values())) < 60
        and {doc_id: row.text for doc_id, row in rows.items()} == expected
    )


def test_removes_embedded_duplicate_passages_unless_below_min_length(corpus):
    def make_document(seed, passage):
        return " ".join(
            [
                "été",
                *make_random_words(seed, 70),
                *passage[:20],
                "\n",
                *passage[20:],
                *make_random_words(-seed, 70),
            ]
        )

    passages = [make_random_words(1000 + n, 50 if n < 20 else 49) for n in range(30)]
    texts = [
        make_document(1 + 2 * n + copy, passage)
        for n, passage in enumerate(passages)
        for copy in range(2)
    ]
    for doc_id, row in collect_by_id(remove_repeated_passages(corpus(texts))).items():
        assert row.repeated == (doc_id < 40) and row.removed_chars == len(
            texts[doc_id]
        ) - len(row.text)
        if doc_id < 40 and doc_id % 2:
            ((start, end),), original = row.removed, texts[doc_id].encode()
            removed_words = original[start:end].decode().split()
            assert removed_words == passages[doc_id // 2]
            assert row.text.encode() == original[:start] + original[end:]
        else:
            assert row.text == texts[doc_id]


def test_removes_exactly_the_ngrams_seen_in_earlier_documents(corpus):
    rng = random.Random(1)
    sources = [
        make_random_words(0, 400),
        make_random_words(1, 400),
        ["round", "and"] * 200,
    ]
    documents = []
    for n in range(40):
        words = []
        for segment in range(2):
            start = rng.randrange(300)
            length = rng.randint(30, 90)
            words += rng.choice(sources)[start : start + length] + make_random_words(
                100 + 2 * n + segment, rng.randrange(4)
            )
        documents.append(words)
    doc_ids_by_ngram = defaultdict(set)
    ngrams = [
        [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        for words in documents
    ]
    for doc_id, doc_ngrams in enumerate(ngrams):
        for ngram in doc_ngrams:
            doc_ids_by_ngram[ngram].add(doc_id)

    # Lines are too short for paragraph matching, and whitespace varies between copies.
    texts = [
        "\n".join(rng.choice([" ", "  "]).join(line) for line in batched(words, 40))
        for words in documents
    ]
    rows = collect_by_id(remove_repeated_passages(corpus(texts)))
    for doc_id, words in enumerate(documents):
        removed_indices = {
            i + n
            for i, ngram in enumerate(ngrams[doc_id])
            if min(doc_ids_by_ngram[ngram]) < doc_id
            for n in range(50)
        }
        assert rows[doc_id].text.split() == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert rows[doc_id].repeated == any(
            len(doc_ids_by_ngram[ngram]) > 1 for ngram in ngrams[doc_id]
        )
    assert 10 < sum(row.removed_chars > 0 for row in rows.values()) < 39


def test_long_near_duplicate_keeps_only_edited_words(corpus):
    words = make_random_words(0, 400_000)
    edited = [f"edit{i}" if i % 80 == 0 else word for i, word in enumerate(words)]
    texts = [
        "\n".join(map(" ".join, batched(version, 20))) for version in (words, edited)
    ]
    rows = collect_by_id(remove_repeated_passages(corpus(texts)))
    assert (
        rows[0].text == texts[0]
        and rows[1].text.split() == edited[::80]
        and len(rows[1].removed) == 5000
    )


def test_keeps_next_occurrence_when_first_is_removed_with_near_duplicate_line(corpus):
    line = make_random_words(1, 1000)
    passage = make_random_words(2, 60)
    documents = [
        line,
        line + passage,
        *(
            make_random_words(n, 70) + passage + make_random_words(n + 10, 70)
            for n in (3, 4)
        ),
    ]
    rows = collect_by_id(
        remove_repeated_passages(corpus(list(map(" ".join, documents))))
    )
    assert [rows[n].text.split() for n in range(4)] == [
        line,
        [],
        documents[2],
        make_random_words(4, 70) + make_random_words(14, 70),
    ]


def test_finds_no_duplicates_without_lsh_band_collision(corpus, monkeypatch):
    def stage_without_collisions(
        paragraphs_df, label, original_stage=substring_dedup.stage
    ):
        return original_stage(
            paragraphs_df.withColumn(
                "buckets", expr("transform(buckets, b -> xxhash64(b, doc_id))")
            ),
            label,
        )

    monkeypatch.setattr(substring_dedup, "stage", stage_without_collisions)
    assert not any(
        row.repeated
        for row in remove_repeated_passages(corpus([EDGE_CASE_TEXTS[6]] * 2)).collect()
    )


def test_edge_case_rows(odd):
    rows = collect_edge_case_rows(remove_repeated_passages(odd))
    assert {doc_id: row.text for doc_id, row in rows.items()} == EDGE_CASE_TEXTS | {
        1: "",
        7: "",
    }
    assert {doc_id for doc_id, row in rows.items() if row.repeated} == {6, 7}


@pytest.mark.parametrize("texts", [[], [None, "two words"]])
def test_input_without_passages(corpus, texts):
    rows = remove_repeated_passages(corpus(texts)).collect()
    assert sorted(row.text for row in rows) == [text or "" for text in texts]
