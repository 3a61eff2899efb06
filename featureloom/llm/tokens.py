"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from featureloom.llm.texts import select_ids_and_texts, chunk_bounds, chunk_batches
from featureloom.sources.filesystem import read_text

ID_BYTES = 4
PORTION_BYTES = 4 << 20
CHARACTERS_PER_CALL = 1 << 14
STEMS_PER_TEXT = 64
MAX_CACHE_BYTES = 64 << 20
# Python's memory overhead per cached word, excluding the word's bytes and token ids.
CACHE_ENTRY_BYTES = 120

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
# All variants of a matching word share the ids of its stem. Uppercase letters outside A-Z are excluded: one of them
# lowercases to a letter plus a combining accent, and the accent would be tokenized with the punctuation.
_PLAIN_WORD = r"^(?P<stem>[A-Z\p{Ll}]+)(?P<marks>[.,;:!?#$%&*]*)$"
# Detects whether a tokenizer is sensitive to case, whitespace, or the characters following a word.
_PROBE_TEXT = "First words,  then MORE.\nIt's 12 o'clock... \tÉté, no?! The end. "


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    by_words: bool = False,
) -> DataFrame:
    """Tokenize rows into `doc_id, piece, start, length, ids`, appending `end_id` and packing as little-endian uint32.

    Only documents longer than `max_tokens` are split, into full pieces and a remainder. A null or empty text yields
    just `end_id`. Duplicate rows are each tokenized. `tokenizer_file` is a JSON file for the `tokenizers` library,
    given as a local path or a URL that Spark can read; its contents are serialised with the tasks.

    `by_words` encodes each distinct word once per task, which is many times faster. It produces the same ids if the
    tokenizer lowercases, drops whitespace and splits punctuation from letters; other tokenizers raise `ValueError`.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_url = (
        tokenizer_file
        if "://" in tokenizer_file
        else f"file://{os.path.abspath(tokenizer_file)}"
    )
    tokenizer_json = read_text(documents.sparkSession, tokenizer_url)
    if by_words:
        encoder = WordEncoder(tokenizer_json)
        probe = pa.array([_PROBE_TEXT])
        if encoder.encode(probe) != TextEncoder.encode(encoder, probe):
            raise ValueError(f"{tokenizer_file} does not encode a text word by word")
    new_encoder = partial(WordEncoder if by_words else TextEncoder, tokenizer_json)
    tokenize_partition = partial(
        _tokenize_batches, new_encoder=new_encoder, max_tokens=max_tokens, end_id=end_id
    )
    return select_ids_and_texts(documents).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return pa.array(self._packed_ids(texts.to_pylist()), pa.binary())

    def _packed_ids(self, texts: list[str]) -> Iterator[bytes]:
        for start, stop in chunk_bounds(
            np.fromiter(map(len, texts), int), CHARACTERS_PER_CALL
        ):
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start:stop], add_special_tokens=False
            ):
                yield pack(f"<{len(encoding)}I", *encoding.ids)


class WordEncoder(TextEncoder):
    """Encoder that concatenates cached per-word token ids, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[
            [
                token_id
                for token, token_id in self.tokenizer.get_vocab().items()
                if suffix and token.endswith(suffix)
            ]
        ] = 1
        self.remembered: dict[str, bytes] = {}
        self.remembered_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        distinct = words.values.dictionary_encode()
        stems, punctuation = pc.extract_regex(
            distinct.dictionary, _PLAIN_WORD
        ).flatten()
        stem_ids = self._looked_up(
            pc.ascii_lower(stems), self._packed_ids_of_stems
        ).fill_null(b"")
        remainder_ids = self._looked_up(
            pc.coalesce(punctuation, distinct.dictionary), self._packed_ids
        )
        ids = pc.binary_join_element_wise(stem_ids, remainder_ids, b"").take(
            distinct.indices
        )
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _looked_up(
        self, words: pa.Array, encode_misses: Callable[[list[str]], Iterable[bytes]]
    ) -> pa.Array:
        if self.remembered_bytes > MAX_CACHE_BYTES:
            self.remembered, self.remembered_bytes = {}, 0
        distinct = words.dictionary_encode()
        keys = distinct.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self.remembered.get, keys), object, len(keys))
        is_miss = np.equal(ids, None)
        ids[is_miss] = np.fromiter(encode_misses(keys[is_miss].tolist()), object)
        self.remembered.update(zip(keys[is_miss], ids[is_miss], strict=True))
        self.remembered_bytes += CACHE_ENTRY_BYTES * is_miss.sum() + (
            1 + ID_BYTES
        ) * sum(map(len, keys[is_miss]))
        return pa.array(ids, pa.binary()).take(distinct.indices)

    def _packed_ids_of_stems(self, stems: list[str]) -> Iterable[bytes]:
        """Encode many stems per text and split at end-of-word tokens, at half the cost of encoding each separately."""
        packed = b"".join(
            self._packed_ids(
                [" ".join(batch) for batch in batched(stems, STEMS_PER_TEXT)]
            )
        )
        ends = (
            np.flatnonzero(self.ends_word[np.frombuffer(packed, "<u4")]) + 1
        ) * ID_BYTES
        if len(ends) != len(stems):
            return self._packed_ids(stems)
        return [packed[start:end] for start, end in pairwise([0, *ends.tolist()])]


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    new_encoder: Callable[[], TextEncoder],
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Spark gives each task one core, so the library's own threads would only cause contention.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encode = new_encoder().encode
    packed_end_id = pack("<I", end_id)
    for batch in chunk_batches(batches, "text", PORTION_BYTES):
        rows = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist(), strict=True
        ):
            ids += packed_end_id
            for piece, start in enumerate(range(0, len(ids) // ID_BYTES, max_tokens)):
                piece_bytes = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                rows.append(
                    (doc_id, piece, start, len(piece_bytes) // ID_BYTES, piece_bytes)
                )
        yield pa.record_batch(
            [list(column) for column in zip(*rows, strict=True)], schema=_PIECE_SCHEMA
        )
