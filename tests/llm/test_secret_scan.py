"""Tests for secret scanning. All credentials are fake."""

import re

from marketlens.llm import queries
from marketlens.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    sha256,
    read_table_rows,
)
from tests.support import assert_same_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_TOKEN = "MadeUp/For+TheTest0123456789xyzXYZ"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_strong_findings(text):
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rank for span in spans) for rank in range(3)]
    return (*counts, sha256(",".join(span[2] for span in spans)))


def test_strong_findings_match_reference_regexes(spark, small_dir, tmp_path):
    texts = [
        text for (text,) in read_table_rows(small_dir, "documents", "text")
    ] + EDGE_CASE_TEXTS
    texts += [
        f"😀 SECRET': '{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:-1]} ApiKey={'ab12' * 6} {'f' * 23}",
        "token=token: abcdefg toKen=abcdefg passwd = abcde",
        "filler " * 300_000 + "password=made-up",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, *expected_strong_findings(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(queries.secret_scan(spark, str(tmp_path)).drop("spans"), expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        (f"😀 token={'ab12' * 6}", "assign:2:32,hex:8:32", "assign:2:32,hex:8:32"),
        ("user=ann password=made-up", "assign:9:25", "account:5:8,assign:9:25"),
        ("user=token=made-up", "assign:5:18", "assign:5:18,account:5:10"),
    ]
    documents(spark, [text for text, *_ in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.secret_scan(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )
    expected = [
        (doc_id, sha256(strong_spans), spans)
        for doc_id, (_, strong_spans, spans) in enumerate(cases)
    ]
    assert_same_rows(result, expected)


def test_weak_findings_require_nearby_complementary_match_in_same_scope(spark):
    expected = {
        FAKE_TOKEN: [],
        "user=ann host=db.example.org": [],
        "pwd=x1!": [],
        f"see https://example.org/watch?v={FAKE_TOKEN}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_TOKEN),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_TOKEN}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_TOKEN),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_TOKEN}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_TOKEN}": [("access", FAKE_ACCESS_KEY)],
        "db_user=ann\ndb_pwd=x1!": [("account", "ann"), ("password", "x1!")],
        "user=ann\n[other]\npwd=x1!": [],
        "user=ann password=made-up": [("account", "ann"), ("assign", "made-up")],
        "db://ann:x1!@example.org:5432/a": [
            ("url_user", "ann"),
            ("url_password", "x1!"),
            ("url", "example.org:5432"),
        ],
    }
    findings_by_doc = collect_by_doc_id(
        find_secrets(documents(spark, list(expected))), "secrets"
    )
    assert {
        text: [
            (finding.kind, text[finding.start : finding.end]) for finding in findings
        ]
        for text, findings in zip(expected, findings_by_doc)
    } == expected


def test_scans_credential_dump_without_all_pairs_comparison(spark):
    (findings,) = collect_by_doc_id(
        find_secrets(documents(spark, ["user=ann pwd=x1! " * 30_000])), "secrets"
    )
    assert len(findings) == 60_000


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    expected = {
        f'é token = "{"ab12" * 8}" end': 'é token = "[REDACTED]" end',
        "db://ann:x1!@example.org/a": "db://[REDACTED]:[REDACTED]@example.org/a",
        f"{FAKE_ACCESS_KEY} {FAKE_TOKEN}": "[REDACTED] [REDACTED]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted = redact_secrets(documents(spark, list(expected)))
    assert collect_by_doc_id(redacted, "text") == list(expected.values())
    assert not any(collect_by_doc_id(find_secrets(redacted), "secrets"))
