"""Tests for PII detection against reference regular expressions. All names, addresses and numbers are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.llm.jobs import personal_data_findings
from featureloom.llm.personal_data import (
    DEFAULT_MIN_SCORE,
    find_personal_data,
    redact_personal_data,
    detect_spans,
)
from tests.comparing import connect_duckdb, get_physical_plan
from tests.llm.conftest import EDGE_CASE_TEXTS, collect_by_id, collect_edge_case_rows


def passes_luhn_check(digits):
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


PLAIN = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn_check(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_@.- +()é😀٣\n",
    "0",
    "18",
    "255",
    "256",
    "4111",
    "1111",
    "4111111111111111",
    "1.2.",
    "b.c",
    "x@y.z",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]


def detect_pii(text, min_score=DEFAULT_MIN_SCORE):
    return [
        (span.kind, text[span.start : span.end])
        for span in detect_spans(pa.array([text]), min_score)[0]
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_common_pii_types_match_reference_patterns(text):
    (spans,) = detect_spans(pa.array([text]), 0.0)
    assert [span[:3] for span in spans if span.kind in PLAIN] == find_reference_spans(
        text
    )


@pytest.mark.parametrize(
    ("kind", "right", "wrong"),
    [
        ("card", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33"),
        ("iban", "DE89370400440532013000", "DE88370400440532013000"),
        ("fr_nir", "2 55 08 14 168 025 38", "2 55 08 14 168 025 37"),
        ("es_dni", "12345678Z", "12345678A"),
        ("us_ssn", "123-45-6789", "666-45-6789"),
        ("ip", "192.0.2.0255", "192.0.2.256"),
        ("ipv6", "2001:db8::8a2e:370:7334", "2001:db8::8a2e::7334"),
        ("phone", "+1 (202) 555-0143", "+1 555-0143"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_values(kind, right, wrong):
    assert (kind, right) in detect_pii(f"é😀 {right}, then")
    assert kind not in dict(detect_pii(f"é😀 {wrong}, then", min_score=0.0))


def test_iban_span_excludes_trailing_uppercase_word():
    assert ("iban", "BE68 5390 0754 7034") in detect_pii(
        "BE68 5390 0754 7034 BIC ABCDBEBB"
    )


@pytest.mark.parametrize(
    "card", ["4111 1111 1111 1111", "5555-5555-5555-4444", "3782 822463 10005"]
)
def test_detects_card_number_with_adjacent_digits(card):
    assert detect_pii(card) == [("card", card)]
    assert (
        detect_pii(f"{card} 12 2029 123")
        == detect_pii(f"4000 {card}")
        == [("card_in_digits", card)]
    )
    assert detect_pii(f"{card} {card}") == [("card_in_digits", card)] * 2


def test_ignores_non_pii_number_sequences():
    assert detect_pii(" ".join(map(str, range(1900, 2100)))) == []
    assert (
        detect_pii("4111 1111 1111 1112 12 2029")
        == detect_pii("+1 202 555 0143 1000000 2")
        == []
    )


def test_detects_phone_number_followed_by_digits():
    assert detect_pii("Call +1 202 555 0143. 1000000 did.") == [
        ("phone_in_digits", "+1 202 555 0143")
    ]
    assert detect_pii("Call +1 202 555 0143.") == [("phone", "+1 202 555 0143")]


@pytest.mark.parametrize(
    "address", ["ann.lee [at] example [dot] org", "ann(AT)mail.example.org"]
)
def test_detects_obfuscated_email_addresses(address):
    assert detect_pii(f"Ask {address}, who is (at) home.") == [
        ("spelled_email", address)
    ]


def test_context_keywords_adjust_confidence():
    assert detect_pii("It opened on 1984-03-12.") == []
    assert detect_pii("Née le 12/03/1984 à Lyon") == [("birth_date", "12/03/1984")]
    assert detect_pii("Part 202-555-0143") == []
    assert detect_pii("202-555-0143 (mobile)") == [("local_phone", "202-555-0143")]
    assert detect_pii("from 10.2.0.1") == [("ip", "10.2.0.1")]
    assert detect_pii("Version 10.2.0.1") == []


def test_context_matches_only_nearby_whole_words():
    assert all(
        detect_pii(f"stubborn{' ' * gap}1984-03-12") == [] for gap in range(1, 60)
    )
    assert detect_pii(f"born{' ' * 60}1984-03-12") == []


@pytest.mark.parametrize(
    "piece",
    ["a", "7", "0", "7 ", "a.", "a@", "1.", "+1", "AB12", "(", "4000 ", "a[at]"],
)
def test_scans_long_repetitive_input_in_linear_time(piece):
    text = f"+1{piece * 200_000}.1.1.1 ; ann@example.org 192.0.2.1 ; +44 20 7946 0958"
    start_time = time.process_time()
    assert {
        ("email", "ann@example.org"),
        ("ip", "192.0.2.1"),
        ("phone", "+44 20 7946 0958"),
    } <= set(detect_pii(text))
    assert time.process_time() - start_time < 10


def test_redaction_merges_overlapping_spans_and_removes_all_pii(corpus):
    texts = [
        "😀 mail ann@example.org or call +1 (202) 555-0143.",
        "192.0.2.1@example.org",
        "nothing here",
        None,
    ]
    redacted_df = redact_personal_data(corpus(texts))
    assert [row.text for _, row in sorted(collect_by_id(redacted_df).items())] == [
        "😀 mail <EMAIL> or call <PHONE>.",
        "<EMAIL>",
        "nothing here",
        None,
    ]
    assert not any(row.spans for row in find_personal_data(redacted_df).collect())


def test_handles_edge_case_rows(odd):
    findings_df = find_personal_data(odd)
    assert all(
        row.spans == [] for row in collect_edge_case_rows(findings_df).values()
    ) and "Exchange" not in get_physical_plan(findings_df)
    redacted_df = redact_personal_data(odd)
    assert {
        doc_id: row.text for doc_id, row in collect_edge_case_rows(redacted_df).items()
    } == EDGE_CASE_TEXTS
    assert redacted_df.columns == odd.columns
    assert (
        find_personal_data(odd.limit(0)).count()
        == redact_personal_data(odd.limit(0)).count()
        == 0
    )


def test_job_matches_reference_patterns(spark, medium_dir):
    findings = collect_by_id(personal_data_findings(spark, medium_dir))
    texts = dict(
        connect_duckdb(medium_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    assert findings.keys() == texts.keys() and any(
        row.spans for row in findings.values()
    )
    for doc_id, text in texts.items():
        spans = find_reference_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PLAIN]
        assert findings[doc_id][1:6] == (
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
        )
        assert findings[doc_id].spans.startswith(formatted_spans)
