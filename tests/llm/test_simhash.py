"""Tests for SimHash fingerprints and clustering against a brute-force pairwise reference."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lintel.llm.hamming import cluster_fingerprints, build_candidate_tile_pairs
from lintel.llm.jobs import simhash_groups
from lintel.llm.simhash import drop_near_duplicates
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    edge_case_documents,
    generate_text,
    table,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = [str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def reference_clusters(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset[int]]:
    clusters = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and clusters[
            left
        ] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def generate_fingerprint_chains(
    num_chains: int, max_steps: int, seed: int = 0
) -> set[int]:
    """Generate chains of signed fingerprints, flipping one to four bits at each step."""
    rng = Random(seed)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(num_chains):
        bits = rng.getrandbits(64)
        for _ in range(rng.randint(1, max_steps)):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(bits - 2**63)
    return fingerprints


def test_fingerprints_and_clusters_match_brute_force(spark, corpus_dir, corpus_rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in corpus_rows
    ]
    clusters = reference_clusters(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        ids = [
            doc_id
            for doc_id, other in doc_fingerprints
            if other in clusters[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (doc_id, f"{bits:016x}", get_min_doc_id(bits))
        for doc_id, bits in doc_fingerprints
    ]
    assert any(len(members) > 1 for members in clusters.values())
    assert_same_rows(simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 2), (3, 16), (1, 4096)])
def test_tiled_clustering_matches_brute_force(spark, radius, tile_size):
    # Many of these share the same bit counts, so a single cell spans several tiles.
    skewed_fingerprints = {(1 << i) | (1 << j) for i, j in combinations(range(14), 2)}
    fingerprints = generate_fingerprint_chains(80, 12) | skewed_fingerprints
    fingerprints_df = table(
        spark, [(bits,) for bits in fingerprints], "fingerprint bigint"
    )
    roots = dict(
        to_tuples(
            cluster_fingerprints(fingerprints_df, radius, tile_size, links_per_task=400)
        )
    )
    actual = {
        frozenset(f for f in roots if roots[f] == root) for root in roots.values()
    }
    assert actual == {
        c for c in reference_clusters(fingerprints, radius).values() if len(c) > 1
    }


def test_comparisons_per_fingerprint_grow_slower_than_sqrt_of_input_size(spark):
    def comparisons_per_fingerprint(count: int) -> float:
        fingerprints_df = spark.range(count).select(
            F.xxhash64("id").alias("fingerprint")
        )
        pairs = build_candidate_tile_pairs(fingerprints_df, radius=2, tile_size=128)
        return pairs.agg(F.sum(F.size("left") * F.size("right"))).first()[0] / count

    assert comparisons_per_fingerprint(
        64_000
    ) < 40**0.5 * comparisons_per_fingerprint(1600)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = to_tuples(deduplicated_df)
    # Documents 0, 1 and 2 all have no words, 7 duplicates 6, and 20 appears twice.
    assert Counter(row[0] for row in rows) == Counter(
        [0, 3, 4, 5, 6, 8, 9, 20, 21, None]
    )
    assert set(rows) <= set(to_tuples(docs))


def test_deduplication_prefers_non_null_id_and_drops_near_duplicates_sharing_an_id(
    spark,
):
    text = generate_text(9, 3000)
    texts = [(None, text), (7, text + " end"), (7, text), (7, generate_text(10))]
    docs = table(spark, [(*row, "en", "web", 0) for row in texts], DOCUMENT_SCHEMA)
    deduplicated = to_tuples(drop_near_duplicates(docs))
    assert sorted((row[0], row[1][:40]) for row in deduplicated) == sorted(
        [(7, text[:40]), (7, generate_text(10)[:40])]
    )


def test_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
