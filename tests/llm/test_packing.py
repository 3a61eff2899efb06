"""Tests for tokenization and sequence packing: lossless round trips and packing efficiency."""

import os
import zlib
from collections import defaultdict
from itertools import combinations
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featureloom.llm import jobs
from featureloom.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from featureloom.llm.tokens import TextEncoder, WordEncoder, tokenize
from featureloom.sources.tables import read_table
from tests.llm.conftest import EDGE_CASE_IDS, EDGE_CASE_TEXTS, make_random_words

EDGE_CASE_FRAGMENTS = [
    *"aZsté ß\n\x1c\xa0\u0301İΣ中'.,!*<|1",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return WordEncoder(Path(tokenizer_file).read_text())


def assert_gapless(rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_replaces_smallest_chunk_with_better_fitting_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[index] for index in sequence] for sequence in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_packs_each_chunk_once_within_capacity(lengths):
    sequences = list(best_two_fit(lengths, 20))
    assert sorted(index for sequence in sequences for index in sequence) == list(
        range(len(lengths))
    )
    assert all(
        sum(lengths[index] for index in sequence) <= 20 for sequence in sequences
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30))
@example(["İ. \u0958."])
def test_word_encoder_matches_text_encoder(encoder, fragments):
    texts = pa.array(["".join(fragments)])
    assert encoder.encode(texts) == TextEncoder.encode(encoder, texts)


def test_word_encoding_rejects_whitespace_preserving_tokenizer(corpus):
    with pytest.raises(ValueError, match="word by word"):
        tokenize(
            corpus([]),
            f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
            10,
            1,
            by_words=True,
        )


def test_documents_round_trip_across_multiple_packing_groups(
    corpus, tokenizer_file, plain_ids
):
    texts = [" ".join(make_random_words(n, n)) for n in range(60)]
    packed_df = pack_pieces(
        tokenize(corpus(texts), tokenizer_file, 64, end_id=1), 64, pieces_per_group=40
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(restored[row.doc_id])
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == {
        doc_id: plain_ids(text).tolist() for doc_id, text in enumerate(texts)
    }


def split_token_chunks(texts, encode):
    for doc_id, text in texts:
        token_ids = encode(text)
        for chunk_index, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            yield doc_id, chunk_index, chunk_index * 4096, len(chunk), zlib.crc32(
                chunk.tobytes()
            )


def test_job_is_lossless_and_within_one_sequence_of_lower_bound(
    spark, small_dir, plain_ids
):
    rows = jobs.packing_layout(spark, small_dir).collect()
    texts = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert sorted(row[:5] for row in rows) == sorted(
        split_token_chunks(texts, plain_ids)
    )
    assert (
        assert_gapless(rows, 4096) <= ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_handles_edge_case_rows(odd, plain_ids, as_if_large):
    rows = pack_pieces(jobs.tokenize_documents(odd), 4096).collect()
    expected = split_token_chunks(
        ((doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id in EDGE_CASE_IDS), plain_ids
    )
    assert sorted((*row[:4], zlib.crc32(row.ids)) for row in rows) == sorted(expected)
    assert_gapless(rows, 4096)


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(corpus, table):
    assert pack_pieces(jobs.tokenize_documents(corpus([])), 4096).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                "doc_id long, piece int, length long",
                [(1, 0, 11), (2, 0, None), (3, 0, 10)],
            ),
            10,
        )


def naive_best_two_fit(lengths, capacity):
    remaining = sorted(lengths)
    while remaining:
        sequence = []
        while candidates := [
            length for length in remaining if sum(sequence) + length <= capacity
        ]:
            sequence.append(candidates[-1])
            remaining.remove(candidates[-1])
        free_capacity = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= free_capacity
        ]
        if pairs and len(sequence) > 1:
            shorter, longer = max(pairs, key=sum)
            remaining = sorted([*remaining, sequence.pop()])
            remaining.remove(shorter)
            remaining.remove(longer)
            sequence += [longer, shorter]
        yield sequence


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 60), max_size=40))
def test_best_two_fit_matches_naive_implementation(lengths):
    packed = [
        [lengths[index] for index in sequence]
        for sequence in best_two_fit(lengths, 100)
    ]
    assert packed == list(naive_best_two_fit(lengths, 100))
