"""Tests for credential scanning and redaction. All credentials, users and hosts are fake."""

import hashlib
import re

from sluiceway.llm.credentials import redact_credentials, scan_credentials
from sluiceway.llm.queries import credential_findings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table
from tests.support.frames import count_row_occurrences

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_TOKEN = "MadeUp/0" * 5

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STRONG_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def find_strong_spans(text):
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, (pattern, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match.groups()[-1]) >= min_length
    ]
    return ",".join(span for *_, span in sorted(matches))


def assert_strong_findings(spark, snapshot_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table(snapshot_dir, "documents")
    }
    rows = credential_findings(spark, snapshot_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert any(row.spans for row in rows)
    for row in rows:
        spans = find_strong_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert all(row[f"n_{kind}"] == spans.count(kind) for kind in STRONG_PATTERNS)
        assert not spans or set(spans.split(",")) <= set(row.spans.split(","))


def test_corpus_findings_match_reference_regex_search(spark, medium_dir):
    assert_strong_findings(spark, medium_dir)


def test_strong_patterns_handle_boundary_cases(spark, tmp_path):
    texts = [
        "😀é API_KEY' : '0123456789abcdef0' " + "f" * 15,
        f"token=short_value token=twelve_chars {FAKE_ACCESS_KEY[:17]} {FAKE_ACCESS_KEY[:18]}",
        "to\N{KELVIN SIGN}en=twelve_chars token=token: twelve_chars",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_strong_findings(spark, str(tmp_path))


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "user=anna": [],
        "password=hunter2": [],
        f"see https://db.example.org and {FAKE_TOKEN}": [],
        "user=anna login=bert": [],
        "user=anna\npassword=hunter2": ["login", "password"],
        "host: db.example.org, passwd: hunter2": ["endpoint", "password"],
        f"{FAKE_ACCESS_KEY},{FAKE_TOKEN},https://s3.example.org": [
            "access",
            "token",
            "endpoint",
        ],
        "user=anna\n\npassword=hunter2": [],
        "[test]\nuser=anna\n[live]\npassword=hunter2": [],
        f"user=anna{' ' * 200}password=hunter2": ["login", "password"],
        f"user=anna{' ' * 201}password=hunter2": [],
        "user=anna password=hunter2\n" * 2000: ["login", "password"] * 2000,
    }
    scanned_df = scan_credentials(documents(spark, [*cases, *cases])).select(
        "text", "findings.kind"
    )
    assert sorted(map(tuple, scanned_df.collect())) == sorted([*cases.items()] * 2)


def test_redaction_masks_secrets_and_preserves_other_text(spark):
    cases = {
        '😀 token = "0123456789abcdef0123" ok': '😀 token = "[SECRET]" ok',
        f"{FAKE_ACCESS_KEY} {FAKE_TOKEN}.": "[SECRET] [SECRET].",
        "password=hunter2": "password=hunter2",
        None: None,
    }
    redacted_df = redact_credentials(documents(spark, cases))
    assert count_row_occurrences(redacted_df) == dict.fromkeys(
        enumerate(cases.values()), 1
    )


def test_edge_case_rows_pass_through_unchanged(odd_docs, no_docs):
    assert count_row_occurrences(redact_credentials(odd_docs)) == count_row_occurrences(
        odd_docs
    )
    assert count_row_occurrences(
        scan_credentials(odd_docs).selectExpr("size(findings)")
    ) == {(0,): len(EDGE_CASE_ROWS)}
    assert scan_credentials(no_docs).count() == 0
