"""Check token budgets against hand-computed values and sampled prefixes against a full sort."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from lintel.errors import ParameterError
from lintel.llm.jobs import DOMAIN_WEIGHTS, source_mix
from lintel.llm.mixing import Level, Mixture, compute_token_budgets, sample_mixture
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    generate_text,
    write_table,
    table,
)

SIZED_DOCUMENT_SCHEMA = (
    "doc_id bigint, domain string, lang string, source string, size bigint"
)
MIXTURE_LEVELS = [
    Level("domain", {"web": 3, "books": 1}),
    Level("lang"),
    Level("source"),
]
LEAF_ROWS = [
    (0, "web", "en", "big", 10_000),
    (1, "web", "en", "small", 50),
    (2, "web", "de", "only", 200),
    (3, "books", "en", "shelf", 5000),
]


def compute_leaf_budgets(spark, mixture: Mixture, rows=LEAF_ROWS) -> dict[str, int]:
    budgets_df = compute_token_budgets(
        table(spark, rows, SIZED_DOCUMENT_SCHEMA), mixture, "size"
    )
    return {row.leaf[-1]: row.budget for row in budgets_df.collect()}


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (160, {"big": 30, "small": 30, "only": 60, "shelf": 40}),
        # The shortfall in "small" is reallocated only to its sibling.
        (400, {"big": 100, "small": 50, "only": 150, "shelf": 100}),
        # German is exhausted, so its shortfall is reallocated to English, not to books.
        (4000, {"big": 2750, "small": 50, "only": 200, "shelf": 1000}),
        (15_000, {"big": 10_000, "small": 50, "only": 200, "shelf": 4750}),
        (99_000, {"big": 10_000, "small": 50, "only": 200, "shelf": 5000}),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, total, expected):
    assert (
        compute_leaf_budgets(spark, Mixture(MIXTURE_LEVELS, total, max_epochs=1))
        == expected
    )


def test_zero_weights_exclude_groups_and_size_exponent_scales_budgets(spark):
    levels = [Level("lang", {"de": 0}), Level("source", {"small": 0}, size_exponent=1)]
    expected = {"big": 2000, "small": 0, "only": 0, "shelf": 1000}
    assert compute_leaf_budgets(spark, Mixture(levels, 3000)) == expected
    with pytest.raises(ParameterError):
        Mixture([Level("lang", {"en": -1})])


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark, many_partitions):
    rng = Random(1)
    sources = ["hot"] * 10 + ["a", "b", None]
    rows = [
        (n, "web", rng.choice(["en", None]), rng.choice(sources), rng.randrange(60))
        for n in range(1500)
    ]
    docs_df = table(spark, rows, SIZED_DOCUMENT_SCHEMA)
    mixture = Mixture(MIXTURE_LEVELS, share=0.9, max_epochs=2.5, seed=7)
    hash_cols = [F.xxhash64(F.lit(7), F.lit(epoch), "doc_id") for epoch in range(3)]
    hashes_by_doc = {
        doc_id: hashes
        for doc_id, *hashes in docs_df.select("doc_id", *hash_cols).collect()
    }
    sampled_rows = to_tuples(sample_mixture(docs_df, mixture, "size"))
    assert {row[-1] for row in sampled_rows} == {0, 1, 2}
    for leaf in compute_token_budgets(docs_df, mixture, "size").collect():
        leaf_rows = [row for row in rows if list(row[1:4]) == leaf.leaf and row[4]]
        candidates = [(*row, epoch) for row in leaf_rows for epoch in range(3)]
        candidates.sort(
            key=lambda row: (row[-1], hashes_by_doc[row[0]][row[-1]] % 2**64)
        )
        leaf_sample = [row for row in sampled_rows if list(row[1:4]) == leaf.leaf]
        assert_same_rows(leaf_sample, candidates[: len(leaf_sample)])
        cumulative_sizes = list(accumulate((row[4] for row in candidates), initial=0))
        assert (
            cumulative_sizes[len(leaf_sample) - 1]
            < leaf.budget
            < cumulative_sizes[len(leaf_sample) + 1]
        )


def test_leaf_budgets_smaller_than_a_document_do_not_bias_mixture(spark):
    rows = [(n, "books", "en", f"author {n}", 1000) for n in range(2000)]
    rows += [(-1 - n, "web", "en", "crawl", 1000) for n in range(2000)]
    sampled_df = sample_mixture(
        table(spark, rows, SIZED_DOCUMENT_SCHEMA),
        Mixture(MIXTURE_LEVELS, 1_600_000),
        "size",
    )
    counts = dict(to_tuples(sampled_df.groupBy("domain").count()))
    assert counts == pytest.approx({"web": 1200, "books": 400}, rel=0.12)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_meets_budget_with_null_or_duplicate_ids(spark, tmp_path, doc_id):
    docs_df = table(
        spark,
        [(doc_id, generate_text(n, 20), "en", "web", 1) for n in range(300)],
        DOCUMENT_SCHEMA,
    )
    assert sample_mixture(docs_df, Mixture([Level("source")], share=0.5)).count() == 150
    assert source_mix(spark, write_table(docs_df, tmp_path), share=0.5).count() == 150


def test_default_mixture_matches_domain_weights(spark, sample_dir):
    sampled_df = source_mix(spark, sample_dir, share=0.5)
    token_counts = defaultdict(int)
    for row in sampled_df.collect():
        token_counts[row.domain] += row.tokens
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(DOMAIN_WEIGHTS, abs=0.05)
    assert "Python" not in sampled_df._jdf.queryExecution().executedPlan().toString()


def test_preserves_columns_and_drops_blank_documents(spark):
    docs_df = edge_case_documents(spark)
    sampled_df = sample_mixture(
        docs_df, Mixture([Level("lang"), Level("source")], 10**9, max_epochs=2)
    )
    assert sampled_df.dtypes == [*docs_df.dtypes, ("epoch", "int")]
    non_blank_rows = [row for row in to_tuples(docs_df) if row[0] not in (0, 1, 2)]
    assert Counter(to_tuples(sampled_df)) == Counter(
        (*row, epoch) for row in non_blank_rows for epoch in (0, 1)
    )


def test_empty_input_and_zero_budget(spark, empty_corpus_dir):
    assert source_mix(spark, empty_corpus_dir).count() == 0
    assert (
        sample_mixture(
            table(spark, LEAF_ROWS, SIZED_DOCUMENT_SCHEMA),
            Mixture(MIXTURE_LEVELS, 0),
            "size",
        ).count()
        == 0
    )
