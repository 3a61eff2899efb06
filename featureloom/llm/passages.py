"""Split documents into paragraphs for substring deduplication and compute their MinHash band keys.

Each line with enough words is a paragraph. However, copied text often starts mid-line or spans several short lines,
so all text is also split into overlapping, content-defined windows called floating paragraphs. Every run of
`min_words` words selects a window within it by its minimum shingle hash, so all copies select the same window
regardless of the surrounding text (mod-minimizers, Groot Koerkamp and Pibiri, 2024). A paragraph's context is the
span covered by the runs that select it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from featureloom.llm.minhash import Banding, RollingHash, hash_words
from featureloom.llm.texts import mix64, chunk_batches, concat_ranges, encode_utf8

PARAGRAPH_SCHEMA = (
    "doc_id long, version long, floating boolean, digest long, buckets array<long>, start int, length int,"
    " context long, lead int, trail int"
)
RUN_SCHEMA = (
    "context long, first long, last long, source long, run long, before int, after int"
)
CHUNK_BYTES = 1 << 20
# One band is enough: floating paragraph matches are trimmed to exact matches, which always share every band.
FLOATING_BANDS = Banding(bands=1, rows=12)


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria for duplicate passages. Text is split on ASCII whitespace, and A-Z is lowercased.

    Paragraphs of at least `min_words` words are near-duplicates if their `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`; a pair exactly at the threshold is detected with probability `recall`. Exact
    matches of at least `min_words` words are always detected, and shorter ones never are. `window_words`, the length
    of a floating paragraph, affects the cost of exact matching but not its result.
    """

    min_words: int = 50
    window_words: int = 28
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.window_words <= self.min_words:
            raise ValueError(
                "shingle_words, window_words and min_words must be positive and must not fall"
            )


def cut_paragraphs(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Split `doc_id, version, text` rows into paragraphs, with leading and trailing context lengths in bytes."""
    line_bands = Banding.tuned(rule.threshold, rule.recall)
    for batch in chunk_batches(batches, "text", CHUNK_BYTES):
        words = _TokenizedBatch(batch["text"])
        shingles = words.runs.shingles(rule.shingle_words)
        lines = words.long_lines(rule.min_words)
        kinds = (False, line_bands, lines, lines), (
            True,
            FLOATING_BANDS,
            *words.floating(shingles, rule),
        )
        for is_floating, banding, (starts, stops), (ctx_starts, ctx_stops) in kinds:
            n_shingles = stops - starts - rule.shingle_words + 1
            paragraph_shingles = shingles[
                np.repeat(starts, n_shingles) + concat_ranges(n_shingles)
            ]
            band_keys = banding.keys(
                paragraph_shingles, np.cumsum(n_shingles) - n_shingles
            )
            (text_idx, begin, end), (_, ctx_begin, ctx_end) = words.placed(
                starts, stops
            ), words.placed(ctx_starts, ctx_stops)
            # Include spacing in the context hash, since offsets computed from one copy are applied to all copies.
            ctx_hashes = words.runs.hashes(
                ctx_starts, ctx_stops
            ) ^ words.spacing.hashes(ctx_starts, ctx_stops - 1)
            offsets = np.arange(len(text_idx) + 1, dtype=np.int32) * banding.bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "version": batch["version"].take(text_idx),
                    "floating": np.full(len(text_idx), is_floating),
                    "digest": words.runs.hashes(starts, stops).view(np.int64),
                    "buckets": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
                    "start": begin,
                    "length": end - begin,
                    "context": ctx_hashes.view(np.int64),
                    "lead": begin - ctx_begin,
                    "trail": ctx_end - end,
                }
            )


def cut_runs(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hash of each word n-gram in a context's `content`, with the byte counts before and after it."""
    for batch in chunk_batches(batches, "content", CHUNK_BYTES):
        words = _TokenizedBatch(batch["content"])
        starts = words.run_starts(n_words)
        text_idx, begin, end = words.placed(starts, starts + n_words)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(text_idx)
                    for name in ("context", "first", "last", "source")
                },
                "run": words.runs.hashes(starts, starts + n_words).view(np.int64),
                "before": begin,
                "after": words.text_bytes[text_idx] - end,
            }
        )


class _TokenizedBatch:
    """A batch of texts flattened into one word sequence, with each word's byte offsets, line index and text index."""

    def __init__(self, column: pa.Array) -> None:
        texts = encode_utf8(column)
        joined = b"\n".join(texts)
        content = np.frombuffer(joined, np.uint8)
        edges = np.flatnonzero(
            np.diff(
                (content == 32) | ((content >= 9) & (content <= 13)),
                prepend=True,
                append=True,
            )
        )
        self.runs = RollingHash(hash_words(joined))
        self.begin, self.end = edges[::2], edges[1::2]
        self.spacing = RollingHash(mix64(np.diff(self.begin).astype(np.uint64)))
        self.text_bytes = np.array([len(text) for text in texts], np.int32)
        self.text_begin = np.append(0, np.cumsum(self.text_bytes + 1))
        self.text = np.searchsorted(self.text_begin, self.begin, "right") - 1
        self.line = np.searchsorted(np.flatnonzero(content == 10), self.begin)

    def long_lines(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop word indices of lines with at least `min_words` words."""
        bounds = np.flatnonzero(np.diff(self.line, prepend=-1, append=-1))
        is_long = np.diff(bounds) >= min_words
        return bounds[:-1][is_long], bounds[1:][is_long]

    def run_starts(self, n_words: int) -> np.ndarray:
        """Return the start index of every run of `n_words` words that lies within a single text."""
        end_text_idx = self.text[n_words - 1 :]
        return np.flatnonzero(self.text[: len(end_text_idx)] == end_text_idx)

    def floating(
        self, shingles: np.ndarray, rule: PassageRule
    ) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Return the word ranges of floating paragraphs and their contexts. Each run maps to exactly one paragraph."""
        n_windows, n_shingles = (
            rule.min_words - size + 1
            for size in (rule.window_words, rule.shingle_words)
        )
        minimizers = shingles >> 32 << 32 | np.arange(len(shingles), dtype=np.uint64)
        width = 1
        while step := min(width, n_shingles - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        starts = self.run_starts(rule.min_words)
        window_starts = (
            starts + (minimizers[starts].astype(np.uint32) - starts) % n_windows
        )

        digests = self.runs.hashes(window_starts, window_starts + rule.window_words)
        boundaries = np.flatnonzero(
            (digests != np.roll(digests, 1))
            | (np.diff(self.text[starts], prepend=-1) > 0)
        )
        # Periodic text keeps selecting an identical paragraph, so also split after every `n_windows` runs.
        first_runs = np.flatnonzero(
            concat_ranges(np.diff(boundaries, append=len(starts))) % n_windows == 0
        )
        ctx_stops = (
            starts[first_runs]
            + np.diff(first_runs, append=len(starts))
            - 1
            + rule.min_words
        )
        return (
            window_starts[first_runs],
            window_starts[first_runs] + rule.window_words,
        ), (starts[first_runs], ctx_stops)

    def placed(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert each word range to a text index and begin and end byte offsets within that text."""
        text_idx = self.text[starts]
        begin, end = (
            np.array([self.begin[starts], self.end[stops - 1]])
            - self.text_begin[text_idx]
        ).astype(np.int32)
        return text_idx, begin, end
