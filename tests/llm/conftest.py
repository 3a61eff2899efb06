"""Fixtures and helpers for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "copy",
    "score",
    "label",
    "prediction",
    "fingerprint",
    "node",
    "seed",
    "words",
    "position",
    "version",
    "number",
    "learn",
    "length",
    "piece",
    "ids",
    "offset",
    "secrets",
    "removed",
    "_block",
    "_bits",
)
LONG_ID, REPEATED_ID = 5, 6
EDGE_CASE_IDS = [1, 2, 3, 4, LONG_ID, REPEATED_ID, REPEATED_ID, 7]


def make_random_words(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words deterministically from `seed`."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


EDGE_CASE_TEXTS = {
    1: None,
    2: "",
    3: " \t\n ",
    4: "Été 😀 ÀB c\x00 12 <|endoftext|> Don't!.",
    LONG_ID: " ".join(make_random_words(5, 70_000)),
    REPEATED_ID: " ".join(make_random_words(6, 80)),
    7: " ".join(make_random_words(6, 80)).upper(),
}


@pytest.fixture
def corpus(table):
    """Return a factory that builds a document DataFrame from texts, with IDs from 0 unless given as dict keys."""

    def build_corpus(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return table("doc_id long, text string", rows).coalesce(2)

    return build_corpus


@pytest.fixture
def odd(table):
    """Edge cases: null, empty, blank, very long and case-variant texts, a duplicate row, a null ID, column clashes."""
    rows = [
        *((doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id in EDGE_CASE_IDS),
        (None, "a text without an id"),
    ]
    return (
        table("doc_id long, text string", rows)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))
    )


def collect_by_id(df) -> dict:
    """Collect rows into a dict keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}


def collect_doc_ids(df) -> list[int]:
    """Collect every row's `doc_id` into a sorted list."""
    return sorted(row.doc_id for row in df.collect())


def collect_edge_case_rows(df) -> dict:
    """Like `collect_by_id`, but assert one row per edge-case input with an ID, and equal results for duplicates."""
    rows = df.collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    first, second = (row for row in rows if row.doc_id == REPEATED_ID)
    assert all(a == b or a == pytest.approx(b) for a, b in zip(first, second))
    return {row.doc_id: row for row in rows}


def brute_force_components(nodes, are_adjacent) -> dict:
    """Map each node to the smallest node in its connected component, with edges defined by `are_adjacent`."""
    component_ids = {}
    for start in sorted(nodes):
        stack = [] if start in component_ids else [start]
        component_ids.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbours = [
                other
                for other in nodes
                if other not in component_ids and are_adjacent(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbours, start))
            stack += neighbours
    return component_ids
