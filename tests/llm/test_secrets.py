"""Tests for pattern-based and assignment-based secret detection. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.llm import jobs
from featureloom.llm.secrets import find_secrets, redact_secrets, detect_secrets
from tests.comparing import connect_duckdb
from tests.llm.conftest import EDGE_CASE_TEXTS, collect_by_id, collect_edge_case_rows

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 2
TEXT_FRAGMENTS = [
    *" =:\"'\n|()[]<>+\\éx",
    "Token",
    "api_key",
    "str",
    HEX[:16],
    FAKE_ACCESS_KEY[:8],
]


def extract_secrets(text):
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in detect_secrets(text, 0.5)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'😀 Token = "{HEX}"', [("assign", f'Token = "{HEX}'), ("hex", HEX)]),
        (
            f"{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} {HEX[:-1]}",
            [("access", FAKE_ACCESS_KEY)],
        ),
        ('{"API_KEY": "made/up+1"}', [("assign", 'API_KEY": "made/up+1')]),
        ('dbPwd := "q8!x zK#m2$Lw"', [("named", "q8!x zK#m2$Lw")]),
        ("settings['private_key'] => 'q8xzKm2Lw'", [("named", "q8xzKm2Lw")]),
        ('passphrase: str = "blue horse staple"', [("named", "blue horse staple")]),
        ("<credentials>q8xzKm2Lw</credentials>", [("named", "q8xzKm2Lw")]),
        ("db:\n  pwd: q8xzKm2Lw\n  host: db7.local9", [("named", "q8xzKm2Lw")]),
        (
            'a = "q8xzK"\nb = a\npassword = b + "m2Lw7"',
            [("propagated", "q8xzK"), ("named", "m2Lw7")],
        ),
        ('A=q8xzKm2Lw\nexport DB_PASS="${A}"', [("propagated", "q8xzKm2Lw")]),
        ('a = "q8xzKm2Lw"\na = read()\npassword = a', []),
        ('password_hint = "name of my first cat"\nmonkey = "q8xzKm2Lw"', []),
        ('pwd = "<your password>"\npwd = getpass()\npwd = request.form_value', []),
        (
            'sort_key = "created_at_desc"\ngroup_key = "created_at_desc"\npublicKey = "q8xzKm2Lw"',
            [],
        ),
        (
            'secret:\n  name: db7-local9\nauth:\n  "method9x": 1\nPASSWORD=\nHOST=db7.local9',
            [],
        ),
        ("He told me the secret: nobody knows. The key: patience.", []),
    ],
)
def test_detects_expected_secrets(text, expected):
    assert extract_secrets(text) == expected


DECLARATIONS = [
    'const char password[] = "{}";',
    'static char *pwd[MAX_LEN] = "{}";',
    'var password string = "{}"',
    'var password []byte = []byte("{}")',
    'var password Sealed = "{}"',
    'let password: &str = "{}";',
    'const PASSWORD: &\'static str = "{}";',
    'let password = String::from("{}");',
    'password: Optional[str] = "{}"',
    'password: str | None = "{}"',
    'val password: String? = "{}"',
    'Dim password As String = "{}"',
    "DECLARE @password VARCHAR(20) = '{}'",
    'Example: dbPwd = "{}"',
    'password =\n    "{}"',
    'password = \\\n    "{}"',
    'password = (\n    "{}"\n)',
    "password:\n  {}\nhost: db7",
    "password: |\n  {}\nhost: db7",
    "db:\r\n  password: >-\r\n    {}\r\n  host: db7",
    "x" * 300 + '_pwd = "{}"',
]


@pytest.mark.parametrize(
    "declaration", DECLARATIONS, ids=lambda declaration: declaration[-40:]
)
def test_detects_secrets_in_declarations(declaration):
    assert ("named", "q8x!Km2#Lw") in extract_secrets(declaration.format("q8x!Km2#Lw"))


def test_detects_concatenated_and_multiline_literals():
    assert extract_secrets('pwd = ("q8xzK"\n       "m2Lw7")\n"other9"') == [
        ("named", "q8xzK"),
        ("named", "m2Lw7"),
    ]
    assert extract_secrets("pwd = 'q8xzK' 'm2Lw7'") == [
        ("named", "q8xzK"),
        ("named", "m2Lw7"),
    ]
    assert extract_secrets("private_key: |\n  q8xzK\n\n  m2Lw7\nport: 80") == [
        ("named", "q8xzK\n\n  m2Lw7")
    ]
    assert extract_secrets('script: |\n  pwd="q8xzKm2Lw"') == [("named", "q8xzKm2Lw")]


def test_declarations_are_redacted(corpus):
    redacted_df = redact_secrets(
        corpus([declaration.format("q8x!Km2#Lw") for declaration in DECLARATIONS])
    )
    assert not any("Km2" in row.text for row in redacted_df.collect())


def find_reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
def test_pattern_spans_match_reference_regexes_for_arbitrary_syntax(text):
    assert [
        secret[:3]
        for secret in detect_secrets(text, 0.5)
        if secret.kind not in ("named", "propagated")
    ] == find_reference_spans(text)


def test_job_matches_reference_regexes(spark, medium_dir):
    rows = collect_by_id(jobs.secret_findings(spark, medium_dir))
    for doc_id, text in (
        connect_duckdb(medium_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    ):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_reference_spans(text)
        )
        assert (
            rows[doc_id].base_sha256
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )


def test_scales_to_long_assignment_chains_and_long_lines():
    assignment_chain = 'a = "q8xzKm2Lw"\n' + "a = a + a\n" * 20_000 + "secret = a"
    assert extract_secrets(assignment_chain) == [("propagated", "q8xzKm2Lw")]
    assert extract_secrets("x=" * 100_000) == extract_secrets("x: '" * 20_000) == []


def test_job_reports_counts_spans_and_digest(spark, corpus, tmp_path):
    corpus([f'é token={HEX} pwd="q8xzKm2Lw"', None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_spans = "assign:2:40,hex:8:40"
    assert collect_by_id(jobs.secret_findings(spark, str(tmp_path))) == {
        0: (
            0,
            1,
            0,
            1,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            f"{base_spans},named:46:55",
        ),
        1: (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    }


def test_assignment_span_includes_name_but_only_value_is_redacted(corpus):
    docs_df = corpus([f"😀 my_passwd : '{FAKE_ACCESS_KEY}'", f"{HEX}apikey=made/up+1"])
    spans = {
        row.doc_id: [secret[:3] for secret in row.secrets]
        for row in find_secrets(docs_df).collect()
    }
    assert spans == {
        0: [("assign", 5, 31), ("access", 15, 31)],
        1: [("hex", 0, 33), ("assign", 32, 48)],
    }
    redacted_texts = {row.doc_id: row.text for row in redact_secrets(docs_df).collect()}
    assert redacted_texts == {
        0: "😀 my_passwd : '[REDACTED]'",
        1: "[REDACTED]pikey=[REDACTED]",
    }


def test_no_secrets_are_detected_after_redaction(corpus):
    redacted_df = redact_secrets(
        corpus([f'{EDGE_CASE_TEXTS[5]} token = "{HEX}" and {FAKE_ACCESS_KEY}'])
    )
    assert (
        redacted_df.first().text
        == f'{EDGE_CASE_TEXTS[5]} token = "[REDACTED]" and [REDACTED]'
    )
    assert find_secrets(redacted_df).first().secrets == []


def test_edge_case_rows_and_empty_input(odd, corpus):
    assert all(
        row.secrets == [] for row in collect_edge_case_rows(find_secrets(odd)).values()
    )
    assert redact_secrets(odd).collect() == odd.filter("doc_id IS NOT NULL").collect()
    assert find_secrets(corpus([])).isEmpty()
