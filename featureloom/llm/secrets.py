"""Detect and redact credentials in text, based on their format and the names they are assigned to."""

from __future__ import annotations

import re
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length
from pyspark.sql.pandas.types import from_arrow_type

from featureloom.llm.assignments import score_literals
from featureloom.llm.texts import drop_null_doc_ids, select_ids_and_texts, map_texts

# Known secret formats: (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*PATTERNS, "named", "propagated")
# Every pattern match and assignment contains one of these, so texts without any can be skipped.
_PREFILTER_PATTERN = r"[:=>]|AKIA|[0-9a-f]{32}"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "value_start": pa.int64(),
    }
)


class Secret(NamedTuple):
    """A detected secret with code point offsets (end exclusive). Pattern matches have a score of 1.

    A pattern's span covers the full match, which may include a key name. The secret value starts at `value_start`.
    """

    kind: str
    start: int
    end: int
    score: float
    value_start: int


def detect_secrets(text: str, min_score: float) -> list[Secret]:
    """Return all pattern matches, plus other assigned literals scoring at least `min_score`, by start and kind."""
    secrets = [
        Secret(kind, *match.span(), 1.0, match.start(group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    matched_spans = {(secret.value_start, secret.end) for secret in secrets}
    literals = (
        Secret(kind, start, end, score, start)
        for kind, start, end, score in score_literals(text)
    )
    secrets += [
        span
        for span in literals
        if span.score >= min_score and (span.start, span.end) not in matched_spans
    ]
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def find_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return `doc_id, secrets` for each row, including duplicates.

    `secrets` is an array of `Secret` structs without the secret values. Spans of different kinds may overlap.
    Texts are never truncated, and null or empty texts have no spans. Empty input gives empty output.
    """
    spans = map_texts(
        partial(_spans, min_score=min_score),
        f"array<{from_arrow_type(_SPAN_TYPE).simpleString()}>",
    )
    return select_ids_and_texts(documents).select("doc_id", spans.alias("secrets"))


def redact_secrets(
    documents: DataFrame,
    min_score: float = 0.5,
    mark: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with `mark` and update `length_column` if given.

    Rows with a null `doc_id` are dropped. Other rows without secrets, including those with null text, are unchanged.
    """
    redacted = map_texts(
        partial(_redact_texts, min_score=min_score, mark=mark), "string"
    )
    updates = {"text": redacted} | (
        {length_column: length(redacted)} if length_column else {}
    )
    return drop_null_doc_ids(documents).withColumns(
        {name: coalesce(expr, name) for name, expr in updates.items()}
    )


def _prefilter_texts(texts: pa.Array) -> list[str]:
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def _spans(texts: pa.Array, min_score: float) -> pa.Array:
    return pa.array(
        [
            detect_secrets(text, min_score) if text else []
            for text in _prefilter_texts(texts)
        ],
        pa.list_(_SPAN_TYPE),
    )


def _redact_texts(texts: pa.Array, min_score: float, mark: str) -> pa.Array:
    """Return the redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""

    def redact(text: str) -> str | None:
        parts, position = [], 0
        for start, end in sorted(
            (secret.value_start, secret.end)
            for secret in detect_secrets(text, min_score)
        ):
            if start >= position:
                parts.append(text[position:start])
            position = max(position, end)
        return mark.join([*parts, text[position:]]) if parts else None

    return pa.array(
        [redact(text) if text else None for text in _prefilter_texts(texts)],
        pa.string(),
    )
