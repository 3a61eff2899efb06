"""Test that spaced seeds find exactly the same overlaps as a brute-force comparison of every alignment."""

import random
from itertools import combinations

import pytest

from featureloom.llm import decontamination
from featureloom.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    contamination_report,
    decontaminate,
)
from featureloom.operators.lookup import Lookup
from tests.llm.conftest import (
    LONG_ID,
    EDGE_CASE_TEXTS,
    collect_doc_ids,
    collect_edge_case_rows,
    make_random_words,
)

ITEMS_SCHEMA = "item_id long, text string"


def has_overlap(document, item):
    min_matches = 11 if len(item) >= 13 else len(item) - (len(item) >= 7)
    for offset in range(-len(item), len(document)):
        matches = [
            0 <= offset + i < len(document) and document[offset + i] == word
            for i, word in enumerate(item)
        ]
        if any(sum(matches[i : i + 13]) >= min_matches for i in range(len(item))):
            return True
    return False


def replace_words(words, positions):
    return [
        "changed" if position in positions else word
        for position, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(crowded_from=1)], ids=["compared", "refined"]
)
def test_overlaps_match_brute_force(corpus, table, as_if_large, rule):
    rng = random.Random(0)
    items = [
        make_random_words(100 + n, length)
        for n, length in enumerate((13, 40, 25, 9, 5))
    ]
    documents = [
        replace_words(items[0], positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    for n in range(150):
        item = rng.choice(items)
        mutated = replace_words(
            item, rng.sample(range(len(item)), rng.randint(0, len(item) // 3))
        )
        prefix, suffix = (
            make_random_words(seed, rng.randint(0, 9)) for seed in (n, -n)
        )
        documents.append(prefix + mutated[rng.randint(0, 3) :] + suffix)
    expected = {
        (d, i)
        for d, words in enumerate(documents)
        for i, item in enumerate(items)
        if has_overlap(words, item)
    }
    corpus_df = corpus(list(map(" ".join, documents)))
    benchmark_df = table(ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    overlaps_df = find_benchmark_overlaps(corpus_df, benchmark_df, rule)
    assert (
        100 < len(expected) < 250
        and {row[:2] for row in overlaps_df.collect()} == expected
    )


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(crowded_from=1)], ids=["compared", "refined"]
)
def test_short_item_overlaps_match_brute_force(corpus, table, rule):
    items = [make_random_words(200 + length, length) for length in range(1, 13)]
    edits = [
        (item, positions)
        for item in items
        for n in range(3)
        for positions in combinations(range(len(item)), n)
    ]
    documents = [
        ["lead"] * (n % 9) + replace_words(*edit) + ["tail"] * (n % 2)
        for n, edit in enumerate(edits)
    ]
    expected = {
        (d, i)
        for d, words in enumerate(documents)
        for i, item in enumerate(items)
        if has_overlap(words, item)
    }
    corpus_df = corpus(list(map(" ".join, documents)))
    benchmark_df = table(ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    assert {
        row[:2]
        for row in find_benchmark_overlaps(corpus_df, benchmark_df, rule).collect()
    } == expected
    assert len(expected) == 12 + sum(range(7, 13))


def test_detects_short_question_and_unsegmented_chinese_text(corpus, table):
    chinese = "请问澳大利亚的首都是哪一座城市并且说明它成为首都的年份"
    benchmark_df = table(
        ITEMS_SCHEMA, [(1, "What is the capital of Australia?"), (2, chinese)]
    )
    texts = [
        "Quiz: what is the capital of AUSTRALIA",
        "What is the capital of Austria?",
        f"今天{chinese}。谢谢",
        "请问首都",
    ]
    texts.append(chinese[:14].replace("首", "古"))
    assert sorted(find_benchmark_overlaps(corpus(texts), benchmark_df).collect())[
        :2
    ] == [(0, 1, 1, 6), (2, 2, 2, 28)]
    assert collect_doc_ids(decontaminate(corpus(texts), benchmark_df)) == [1, 3]


def test_common_phrase_does_not_cause_join_explosion(corpus, table, monkeypatch):
    join_row_counts = []

    def record_row_counts(join_fn):
        def wrapper(*args):
            join_row_counts.append((joined_df := join_fn(*args)).count())
            return joined_df

        return wrapper

    monkeypatch.setattr(
        decontamination, "matches", record_row_counts(decontamination.matches)
    )
    monkeypatch.setattr(Lookup, "attach", record_row_counts(Lookup.attach))
    texts = [
        " ".join(
            make_random_words(n, 8)
            + make_random_words(-1, 9, "xyz")
            + make_random_words(n + 5000, 8)
        )
        for n in range(1999)
    ]
    overlaps_df = find_benchmark_overlaps(
        corpus(texts[:1000]), table(ITEMS_SCHEMA, enumerate(texts[999:]))
    )
    assert [row[:2] for row in overlaps_df.collect()] == [(999, 0)] and max(
        join_row_counts
    ) < 50 * 1000


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        OverlapRule(masks=("1111011",))


def test_handles_edge_case_rows(odd, table, as_if_large):
    last_words = ", ".join(EDGE_CASE_TEXTS[LONG_ID].split()[-13:]).title()
    benchmark_df = table(
        ITEMS_SCHEMA,
        [
            (1, last_words),
            (1, last_words),
            (None, EDGE_CASE_TEXTS[7]),
            (3, None),
            (4, ""),
        ],
    )
    rows = collect_edge_case_rows(contamination_report(odd, benchmark_df))
    contaminated = {doc_id: row[2:] for doc_id, row in rows.items() if row.contaminated}
    assert contaminated == {5: (1, 1), 6: (1, None), 7: (1, None)}
    clean_df = decontaminate(odd, benchmark_df)
    assert clean_df.columns == odd.columns and collect_doc_ids(clean_df) == [1, 2, 3, 4]


def test_handles_empty_corpus_or_benchmark(corpus, table):
    assert contamination_report(
        corpus([]), table(ITEMS_SCHEMA, [(1, EDGE_CASE_TEXTS[7])])
    ).isEmpty()
    assert collect_doc_ids(
        decontaminate(corpus(["some words"]), table(ITEMS_SCHEMA, []))
    ) == [0]
