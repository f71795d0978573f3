"""End-to-end tests of the corpus pipeline, checking that each stage's output feeds the next."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lintel.llm.pii_candidates import find_base_spans
from tests.comparing import read_parquet_rows


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, corpus_dir, corpus_rows, output, monkeypatch
):
    def fail_stage(*_):
        raise RuntimeError("stopped by the test")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], fail_stage)]
    )
    with pytest.raises(RuntimeError, match="stopped by the test"):
        corpus_pipeline.run(spark, corpus_dir, str(output))
    completed_stages = [(name, fail_stage) for name, _ in stages[:3]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[3:]])
    segments = corpus_pipeline.run(spark, corpus_dir, str(output)).collect()

    filtered, deduplicated, redacted, mixed = (
        read_parquet_rows(output / name) for name, _ in stages[:4]
    )
    columns = pq.read_table(f"{corpus_dir}/documents.parquet").column_names
    assert all(
        list(rows[0]) == columns for rows in (filtered, deduplicated, redacted, mixed)
    )
    assert (
        len(corpus_rows)
        > len(filtered)
        > len(deduplicated)
        == len(redacted)
        > len(mixed)
        > 0
    )
    assert len(filtered) > 0.75 * len(corpus_rows)
    assert len({row["text"] for row in deduplicated}) == len(deduplicated)
    assert any(find_base_spans(row["text"]) for row in deduplicated)
    assert not any(find_base_spans(row["text"]) for row in redacted + mixed)
    packed_counts = Counter(
        segment.doc_id for segment in segments if segment.start == 0
    )
    assert packed_counts == Counter(row["doc_id"] for row in mixed)


def test_empty_corpus(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).count() == 0
