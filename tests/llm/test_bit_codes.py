"""Tests for binary-quantized nearest neighbour search, checked against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lintel.llm.bit_codes import (
    ERROR_SIGMAS,
    IndexBlock,
    BinaryQuantizer,
    build_index,
    search,
)
from lintel.llm.jobs import nearest_neighbours
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import read_sample_rows, table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int = 10) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, int(n), float(distances[n]))
            for rank, n in enumerate(nearest, 1)
        ]
    return rows


def assert_recall(actual: list[tuple], vectors: np.ndarray, query_ids: range) -> None:
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, query_ids)
    }
    assert sorted(row[:2] for row in actual) == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), abs=1e-12
        )
    assert sum((row[0], row[2]) in ground_truth for row in actual) >= 0.98 * len(
        ground_truth
    )


def test_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [row[1] for row in sorted(read_sample_rows(sample_dir, "embeddings"))]
    )
    actual = to_tuples(nearest_neighbours(spark, sample_dir))
    assert_recall(actual, vectors, range(0, len(vectors), 100))


def test_recall_on_uncentred_clusters_across_many_blocks(spark):
    rng = np.random.default_rng(0)
    centres = 50 + 3 * rng.standard_normal((6, 37))[rng.integers(6, size=4000)]
    vectors = rng.normal(centres).astype("f4")
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 10 = 0"),
        block_values=12_000,
    )
    assert_recall(to_tuples(result_df), vectors, range(0, 4000, 10))


def test_lower_bounds_are_rarely_violated_and_prune_most_vectors(spark):
    vectors = np.random.default_rng(1).standard_normal((4000, 256)).astype("f4")
    index = build_index(table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA))
    block = IndexBlock(
        index.rows.orderBy("vec_id").toArrow().combine_chunks().to_batches()[0]
    )
    assert block.codes.shape == (4000, 256 // 8)
    queries = BinaryQuantizer(index.centres[256], index.seed).directions(vectors[:20])
    bounds = block.lower_bounds(slice(None), *queries, ERROR_SIGMAS)
    squared_distances = np.stack(
        [((vectors - query) ** 2).sum(axis=1) for query in vectors[:20]]
    )
    assert np.mean(bounds > squared_distances) < 0.01
    assert np.mean(bounds > np.sort(squared_distances)[:, 10:11]) > 0.7


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 16)).astype("f4")
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result_df = search(build_index(vectors_df), vectors_df.filter("vec_id % 300 = 0"))
    assert_same_rows(result_df, brute_force_knn(vectors, range(0, 900, 300)))


def test_skips_invalid_vectors_and_only_compares_equal_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (None, [1.0, 1.0]),
        (2, [5.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows + list(enumerate(invalid_vectors, 3)), VECTOR_SCHEMA)
    )
    assert_same_rows(
        search(build_index(vectors_df), vectors_df), [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]
    )


def test_empty_input(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert search(build_index(empty_df), empty_df).collect() == []
