"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import re
from hashlib import sha256

from lintel.llm.credentials import SECRET_PATTERNS, find_secrets
from lintel.llm.jobs import secret_scan
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, generate_fuzz_texts

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0000000000"
FAKE_SECRET = "MadeUp0aaaaBBBBccccDDDD1111eeeeFFFF2222gg"
PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def reference_baseline_spans(text: str) -> list[tuple[str, int, int]]:
    length_rules = {"assign": (2, 8), "access": (0, 16), "hex": (0, 32)}
    spans = [
        (kind, *match.span())
        for kind, (group, min_length) in length_rules.items()
        for match in re.finditer(PATTERNS[kind], text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_linked_spans(text: str, max_distance: int) -> set[tuple[str, int, int]]:
    matches = [
        (rule, *match.span())
        for rule in SECRET_PATTERNS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[bool(rule.min_value)]) >= rule.min_value
    ]
    boundaries = [start for rule, start, _ in matches if rule.role == "boundary"]
    candidates = [
        (*m, sum(boundary <= m[1] for boundary in boundaries))
        for m in matches
        if m[0].role != "boundary"
    ]
    return {
        (rule.kind, start, end)
        for rule, start, end, scope in candidates
        for other_rule, other_start, other_end, other_scope in candidates
        if (rule.role == "secret") != (other_rule.role == "secret")
        and scope == other_scope
        if max(other_start - end, start - other_end) <= max_distance
        if not any(
            base.is_base and base_start <= start and end <= base_end
            for base, base_start, base_end, _ in candidates
        )
    }


def detect_credentials(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    return [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for text, row in zip(texts, rows)
    ]


def test_scan_matches_regex_reference(spark, corpus_dir, corpus_rows):
    expected = []
    for doc_id, text, *_ in corpus_rows:
        spans = reference_baseline_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(secret_scan(spark, corpus_dir), expected)


def test_baseline_and_linked_spans_match_brute_force(spark):
    fragments = [
        "token",
        "Api_Key",
        "=",
        ": ",
        '"',
        "abc",
        "0f" * 8,
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
    ]
    fragments += [" user=bob ", " pwd=hunter2 ", " https://a:b@db.example.com "]
    fragments += [" ", " ", "\U0001f600", "\n", "\n\n", "." * 19]
    texts = generate_fuzz_texts(fragments, 600, 30)
    for doc_id, spans in to_tuples(find_secrets(documents(spark, texts), reach=15)):
        baseline_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if s["is_base"]
        ]
        linked_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if not s["is_base"]
        ]
        assert baseline_spans == reference_baseline_spans(texts[doc_id])
        assert sorted(linked_spans) == sorted(reference_linked_spans(texts[doc_id], 15))


def test_weak_matches_require_complementary_match_in_scope(spark):
    texts = [
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}",
        "host: db7\nuser = ann\npwd = 1234",
        FAKE_SECRET,
        "user = ann on https://example.com",
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}",
        "user = ann\n[other]\npwd = 1234",
        "user = ann" + " and so on" * 30 + " pwd = 1234",
        f"https://example.com/files/{FAKE_SECRET}?id={FAKE_SECRET}",
    ]
    assert detect_credentials(spark, texts) == [
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_SECRET)],
        [
            ("endpoint", "host: db7"),
            ("identifier", "user = ann"),
            ("weak_assign", "pwd = 1234"),
        ],
        [],
        [],
        [("access", FAKE_ACCESS_KEY)],
        [],
        [],
        [],
    ]


def test_dense_matches_do_not_cause_quadratic_blowup(spark):
    (spans,) = detect_credentials(spark, ["user=ann pwd=1234 " * 20_000])
    assert len(spans) == 40_000


def test_empty_input(spark, empty_corpus_dir):
    assert secret_scan(spark, empty_corpus_dir).collect() == []
