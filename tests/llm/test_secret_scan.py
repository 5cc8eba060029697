"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from eventmart.llm.queries import find_document_secrets
from eventmart.llm.secret_scan import find_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, table

SCHEMA = "doc_id long, text string, repository string, owner string"

# Each rule is (kind, pattern, capture group to check, minimum length of that group).
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_secret_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "Token",
        "api_KEY",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\U0001f600",
    ]
    fragments += ["AKIA", "Q7Z2K9", "0123456789abcdef"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        "é password=hunter2hunter2 " * 20_000,
        "a1" * 200_000,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    docs_df = table(
        spark,
        [(i, text, None) for i, text in enumerate(texts)],
        "doc_id long, text string, source string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    results = find_document_secrets(spark, str(tmp_path)).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = reference_secret_spans(texts[row.doc_id])
        assert row[1:4] == tuple(
            sum(span.startswith(rule[0]) for span in spans) for rule in RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token = "zq_Fh3kL9xWm2Tb7RcY5vNd"
    live_token = "zq_Pn8sG4jUa6Ke1XoB3wHt"
    rows = [
        (i, f"token={example_token} and {example_token}", "repo", f"owner{i % 300}")
        for i in range(100, 1100)
    ]
    rows += [(i, f"use {live_token}", f"repo{i}", "alone") for i in range(30)]
    rows += [(50, "password: changeme-please", "repo", "alone"), (51, None, None, None)]
    rows += [(None, "db://me:k4Jx9Qw2Lp@host", None, None)] * 2
    results = find_secrets(table(spark, rows, SCHEMA)).collect()
    findings_by_doc = {
        doc_id: [
            (f.kind, f.start, f.status, f.owners, f.repositories) for f in findings
        ]
        for doc_id, findings in results
    }
    assert len(results) == len(rows)
    assert (
        findings_by_doc[100]
        == findings_by_doc[1099]
        == [("assign", 0, "example", 300, 300)]
    )
    assert findings_by_doc[0] == [("random", 4, "live", 1, 30)]
    assert findings_by_doc[50] == [("assign", 0, "placeholder", 1, 1)]
    assert findings_by_doc[51] == []
    assert findings_by_doc[None] == [("url", 2, "live", 1, 1)]


def test_empty_input(spark):
    assert find_secrets(table(spark, [], SCHEMA)).isEmpty()
