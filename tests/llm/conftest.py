"""Shared corpus fixtures."""

from __future__ import annotations

import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_table,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_rows(sample_dir) -> list[tuple]:
    """Return sample documents, edge cases with remapped IDs, and progressively longer near-duplicates."""
    edge_cases = [
        (None if doc_id is None else -1 - doc_id, *rest)
        for doc_id, *rest in edge_case_rows()
    ]
    near_duplicates = [
        (-100 - n, generate_text(6, 3000 + 8 * n), "en", "wiki", 0) for n in range(12)
    ]
    return read_sample_rows(sample_dir) + edge_cases + near_duplicates


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus_rows, tmp_path_factory) -> str:
    """Write the corpus as a multi-file table with extra columns to test name collisions."""
    df = with_conflicting_columns(table(spark, corpus_rows, DOCUMENT_SCHEMA))
    return write_table(df.coalesce(3), tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    return write_table(documents(spark, []), tmp_path_factory.mktemp("empty_corpus"))
