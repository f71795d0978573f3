"""Tests for quality metrics, checked against a reference implementation, and host filtering."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from lintel.llm.jobs import quality_verdicts
from lintel.llm.quality import (
    QUALITY_METRICS,
    assess_quality,
    drop_low_quality,
    compute_host_verdicts,
)
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    edge_case_documents,
    generate_text,
    read_sample_rows,
    table,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference(spark, corpus_dir, corpus_rows):
    actual = quality_verdicts(spark, corpus_dir).select(
        "doc_id", *QUALITY_METRICS, "base_failed"
    )
    assert_same_rows(
        actual,
        [(row[0], *reference_quality_metrics(row[1] or "")) for row in corpus_rows],
    )


def test_verdicts_match_labels(spark, sample_dir):
    labels = {
        doc_id: quality for doc_id, quality, _ in read_sample_rows(sample_dir, "labels")
    }
    rows = quality_verdicts(spark, sample_dir).collect()
    assert not any(row.kept for row in rows if row.base_failed)
    labelled = [row for row in rows if row.doc_id in labels]
    is_correct = [
        row.kept == labels[row.doc_id] for row in labelled if not row.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0


def test_rules_trigger_independently_and_boundary_values_pass(spark):
    repeated_phrase = "a b c d e"
    texts = [
        generate_text(0, 9),
        f"{repeated_phrase} {generate_text(1, 39)} {repeated_phrase}",
        " | ".join(generate_text(2).split()),
        "\n".join(
            f"subscribe-to-our-newsletter\n{generate_text(n, 5)}" for n in range(9)
        ),
        generate_text(3).upper(),
        f"{repeated_phrase} {generate_text(1, 40)} {repeated_phrase}",
        generate_text(0, 10),
    ]
    rows = assess_quality(documents(spark, texts)).orderBy("doc_id").collect()
    rules = ["too_short", "repeated_words", "symbols", "repeated_lines", "capitals"]
    assert [row.failed_rules for row in rows] == [*([rule] for rule in rules), [], []]


def test_drops_entire_low_quality_host_but_not_host_with_small_sample(spark):
    host_stats = {f"site{n}": (n % 4, 30) for n in range(20)}
    host_stats |= {"farm": (45, 50), "tiny": (2, 3), None: (9, 10)}
    doc_specs = [
        (host, n < failures)
        for host, (failures, total) in host_stats.items()
        for n in range(total)
    ]
    rows = [
        (n, "buy" if is_spam else generate_text(n), "en", host, 0)
        for n, (host, is_spam) in enumerate(doc_specs)
    ]
    retained_counts = Counter(
        row[3]
        for row in to_tuples(drop_low_quality(table(spark, rows, DOCUMENT_SCHEMA)))
    )
    assert retained_counts == {
        host: total - failures
        for host, (failures, total) in host_stats.items()
        if host != "farm"
    }


@pytest.mark.parametrize("hosts", [1, 7])
def test_retains_good_documents_when_all_hosts_have_high_failure_rates(spark, hosts):
    rows = [
        (n, "buy" if n % 5 else generate_text(n), "en", f"site{n % hosts}", 0)
        for n in range(200)
    ]
    assert drop_low_quality(table(spark, rows, DOCUMENT_SCHEMA)).count() == 40


def test_shrinkage_reduces_failure_rate_estimation_error(spark):
    rng = Random(0)
    true_rates = {f"host{n}": rng.betavariate(4, 16) for n in range(400)}
    rows = [
        (host, ["symbols"] * (rng.random() < rate))
        for host, rate in true_rates.items()
        for _ in range(rng.choice([2, 5, 40]))
    ]
    hosts = compute_host_verdicts(
        table(spark, rows, "host string, failed_rules array<string>")
    ).collect()
    raw_error = sum(
        (host.failures / host.documents - true_rates[host.host]) ** 2 for host in hosts
    )
    shrunk_error = sum(
        (host.host_failure_rate - true_rates[host.host]) ** 2 for host in hosts
    )
    optimal_error = sum(
        ((h.failures + 4) / (h.documents + 20) - true_rates[h.host]) ** 2 for h in hosts
    )
    assert all((host.symbols, host.capitals) == (host.failures, 0) for host in hosts)
    assert shrunk_error < raw_error / 3
    assert shrunk_error == pytest.approx(optimal_error, rel=0.35)


def test_filters_edge_case_rows_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df,
        [row for row in to_tuples(docs) if row[0] in (6, 7, 8, 20, 21, None)],
    )


def test_empty_corpus(spark, empty_corpus_dir):
    assert quality_verdicts(spark, empty_corpus_dir).count() == 0
