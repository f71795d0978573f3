"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest

from lintel.errors import MissingInputError
from lintel.llm.boosting import fit_calibration, fit_trees, sigmoid
from lintel.llm.jobs import personal_data_scan
from lintel.llm.pii import detect_pii_spans, redact_text, redact_pii
from lintel.llm.pii_candidates import find_base_spans
from lintel.llm.pii_examples import generate_synthetic_texts
from lintel.llm.pii_model import default_model, fit_span_model
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import (
    documents,
    generate_fuzz_texts,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_baseline_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        luhn = sum(
            int(d) for i, n in enumerate(reversed(digits)) for d in str(n * (1 + i % 2))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    kinds = [kind for kind in PATTERNS if kind != "email" or "@" in text]
    matches = [
        (kind, match) for kind in kinds for match in re.finditer(PATTERNS[kind], text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_and_redact(text: str) -> str:
    return redact_text(text, detect_pii_spans([text], default_model())[0])


def test_base_spans_match_reference_on_fuzzed_texts():
    fragments = [
        *"@.._- +(aé01",
        "25",
        "256",
        "0000",
        "x.y",
        "4111111111111111",
        "1.2.3.4",
        "a@b.c",
    ]
    for text in generate_fuzz_texts(fragments, 20_000, 20):
        assert sorted(find_base_spans(text)) == sorted(
            reference_baseline_spans(text)
        ), text


def test_scan_reports_all_base_spans(spark, corpus_dir, corpus_rows):
    rows = to_tuples(personal_data_scan(spark, corpus_dir))
    reported = {row[0]: row[-1].split(",") for row in rows}
    expected = []
    for doc_id, text, *_ in corpus_rows:
        spans = reference_baseline_spans(text or "")
        serialized = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(",".join(serialized).encode()).hexdigest())
        )
        assert set(serialized) <= set(reported[doc_id])
        assert re.search("[0-9@]", text or "") or reported[doc_id] == [""]
    assert_same_rows([row[:-1] for row in rows], expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("you can call (415) 555-0132 after noon", "you can call [PHONE] after noon"),
        ("ask maria [at] example [dot] org first", "ask [EMAIL] first"),
        ("schreib jürgen.55@mail.example.com bald", "schreib [EMAIL] bald"),
        ("her SSN is 219-09-9999 it seems", "her SSN is [NATIONAL_ID] it seems"),
        ("pay to DE89 3704 0044 0532 0130 00 soon", "pay to [IBAN] soon"),
        ("he was born on 12.03.1984 at home", "he was born on [BIRTH_DATE] at home"),
        ("they met at 221B Baker Street today", "they met at [ADDRESS] today"),
        ("sie wohnt in der Gartenstraße 7 oben", "sie wohnt in der [ADDRESS] oben"),
        ("il habite 14, rue de la Paix ici", "il habite [ADDRESS] ici"),
        ("queda en Calle Mayor, 25 ahora", "queda en [ADDRESS] ahora"),
        ("seen from 2001:db8::8a2e:7334 again", "seen from [IP] again"),
        ("so 7536784127813051 4111111111111111 too", "so 7536784127813051 [CARD] too"),
        ("the +1 (487) 555-7209 4111111111111111 one", "the [PHONE] [CARD] one"),
        ("\U0001f600 a@10.0.0.1.", "\U0001f600 [EMAIL]."),
    ],
)
def test_model_detects_pii_missed_by_base_patterns(text, expected):
    assert detect_and_redact(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "it was published on 12.03.1984 in town",
        "your order 4155550132 has shipped",
        "after the 1929 Wall Street crash, on a 3.5 Floppy Drive",
        "the tracking number 7536784127813051 is late",
        "between 1990-2005 some 1 250 000 homes were built",
        "ISBN 978-3-161-48410-1, version 3.11.2, at 12:30:45",
    ],
)
def test_hard_negatives_are_not_redacted(text):
    assert detect_and_redact(text) == text


def test_held_out_precision_and_recall():
    texts, true_spans = zip(*generate_synthetic_texts(1500, seed=99))
    true_chars, predicted_chars = (
        {
            (text_idx, n)
            for text_idx, text_spans in enumerate(spans)
            for s in text_spans
            for n in range(*s[1:3])
        }
        for spans in (true_spans, detect_pii_spans(texts, default_model()))
    )
    assert len(true_chars & predicted_chars) > 0.95 * max(
        len(true_chars), len(predicted_chars)
    )


def test_long_character_runs_take_linear_time():
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "+1" + " " * 300_000,
        "0" * 5000 + "1.2.3.4",
    ]
    assert [len(spans) for spans in detect_pii_spans(texts, default_model())] == [
        0,
        0,
        0,
        1,
    ]


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(20, size=(12_000, 3))
    true_probs = np.where((features[:, 0] > 7) ^ (features[:, 1] > 11), 0.9, 0.2)
    labels = (rng.random(len(features)) < true_probs).astype(int)
    margins = fit_trees(features[:8000], labels[:8000], trees=4, depth=2).margins(
        features[8000:]
    )
    scale, shift = fit_calibration(margins, labels[8000:])
    assert np.abs(sigmoid(scale * margins + shift) - true_probs[8000:]).max() < 0.03


def test_model_trains_on_labelled_dataframe(spark):
    # In this corpus, only seven-digit numbers are labelled as phone numbers.
    texts = [
        f"{generate_text(n, 3)} {1_000_000 + n} and {10**9 + n}" for n in range(300)
    ]
    rows = [(text, [("phone", *re.search(r"\d+", text).span())]) for text in texts]
    model = fit_span_model(
        table(spark, [*rows, (None, None)], LABELLED_TEXT_SCHEMA), max_examples=500
    )
    (spans,) = detect_pii_spans(["a 7654321 and 9876543210"], model)
    assert [span[:3] for span in spans] == [("phone", 2, 9)]
    with pytest.raises(MissingInputError):
        fit_span_model(table(spark, [], LABELLED_TEXT_SCHEMA))


def test_redaction_only_changes_texts_with_pii(spark):
    pii_docs = with_conflicting_columns(documents(spark, ["é to kim@example.com now"]))
    docs = edge_case_documents(spark).unionByName(pii_docs)
    result = redact_pii(docs)
    *clean_rows, pii_row = to_tuples(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result, [*clean_rows, (0, "é to [EMAIL] now", "en", "web", 16, *pii_row[5:])]
    )


def test_empty_corpus(spark, empty_corpus_dir):
    assert personal_data_scan(spark, empty_corpus_dir).collect() == []
