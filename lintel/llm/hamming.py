"""Exact clustering of 64-bit fingerprints by Hamming distance, using tiled comparisons.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. This
also holds per segment, so summing the per-segment differences gives a tighter bound. Each tile
holds fingerprints with equal segment popcounts, and tile pairs whose bound exceeds the radius are
never generated. The remaining pairs are compared exhaustively with XOR and popcount.

With one segment, a third of all pairs would be compared. The segment count increases with the input
size so that the work per fingerprint grows slowly. It does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.columns import typed_lit
from lintel.operators.graphs import connected_components
from lintel.operators.skew import skew_safe_lookup
from lintel.storage import materialise

TILE_SIZE = 1024
EDGES_PER_TASK = 500_000
_MAX_SEGMENTS = 16
_EDGE_SCHEMA = "node bigint, other bigint"


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``(fingerprint, root)`` for each fingerprint with a neighbour within ``radius`` bits.

    The input must be materialised and deduplicated on ``fingerprint``. Fingerprints share a root if
    they are connected by edges of Hamming distance at most ``radius``. Each task reduces its edges
    to a spanning forest, ``links_per_task`` at a time, to avoid shuffling every pair in a dense
    cluster.
    """

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compact_edges(_find_close_pairs(batches, radius), links_per_task)

    def merge_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compact_edges(
            (np.stack(batch.columns) for batch in batches), links_per_task
        )

    edges_df = materialise(
        build_candidate_tile_pairs(fingerprints_df, radius, tile_size).mapInArrow(
            compare_tiles, _EDGE_SCHEMA
        )
    )
    forests_df = edges_df.coalesce(edges_df.count() // links_per_task + 1).mapInArrow(
        merge_forests, _EDGE_SCHEMA
    )
    components_df = connected_components(forests_df)
    return components_df.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    ).distinct()


def build_candidate_tile_pairs(
    fingerprints_df: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return ``(left, right)`` arrays, one row per tile pair that may hold close fingerprints."""
    boundaries = _choose_segment_boundaries(fingerprints_df.count(), tile_size)
    popcounts_df = fingerprints_df.select(
        "fingerprint", _segment_popcounts(boundaries).alias("counts")
    )
    buckets_df = materialise(
        popcounts_df.groupBy("counts").agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
    )

    tile_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).alias(
        "tile"
    )
    tiles_df = skew_safe_lookup(
        popcounts_df, buckets_df.filter(F.col("tiles") > 1), ["counts"]
    )
    tiles_df = tiles_df.select("fingerprint", F.struct("counts", tile_id).alias("key"))
    tiles_df = tiles_df.groupBy("key").agg(F.collect_list("fingerprint"))

    # Generate pairs from the tile keys only. A skewed bucket is spread across many keys.
    num_segments = len(boundaries) - 1
    forward_deltas = [
        delta
        for delta in _enumerate_popcount_deltas(num_segments, radius)
        if delta >= (0,) * num_segments
    ]
    deltas = F.explode(typed_lit(forward_deltas, "array<array<int>>")).alias("step")
    neighbour_counts = F.zip_with(
        "counts", "step", lambda count, delta: count + delta
    ).alias("near")
    bucket_pairs_df = buckets_df.select("*", deltas).select(
        "counts", "tiles", neighbour_counts
    )
    bucket_pairs_df = bucket_pairs_df.join(
        buckets_df.toDF("near", "near_tiles"), "near"
    )
    key_pairs_df = bucket_pairs_df.withColumn(
        "left_key", _explode_tile_keys("counts", "tiles")
    )
    key_pairs_df = key_pairs_df.select(
        "left_key", _explode_tile_keys("near", "near_tiles").alias("right_key")
    )
    return (
        key_pairs_df.filter(F.col("left_key") <= F.col("right_key"))
        .join(tiles_df.toDF("left_key", "left"), "left_key")
        .join(tiles_df.toDF("right_key", "right"), "right_key")
        .select("left", "right")
    )


def _choose_segment_boundaries(num_fingerprints: int, tile_size: int) -> list[int]:
    """Split 64 bits into the fewest segments for which a typical popcount bucket fits one tile."""
    for num_segments in range(1, _MAX_SEGMENTS + 1):
        boundaries = [64 * index // num_segments for index in range(num_segments + 1)]
        widths = [high - low for low, high in pairwise(boundaries)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if num_fingerprints * collision_prob <= tile_size:
            break
    return boundaries


def _segment_popcounts(boundaries: list[int]) -> Column:
    segments = [
        F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)
        for low, high in pairwise(boundaries)
    ]
    return F.array(*map(F.bit_count, segments))


def _enumerate_popcount_deltas(num_segments: int, radius: int) -> list[tuple[int, ...]]:
    """Return all vectors of per-segment popcount deltas with an L1 norm of at most ``radius``."""
    if not num_segments:
        return [()]
    return [
        (first, *rest)
        for first in range(-radius, radius + 1)
        for rest in _enumerate_popcount_deltas(num_segments - 1, radius - abs(first))
    ]


def _explode_tile_keys(counts_col: str, num_tiles_col: str) -> Column:
    def build_key(tile_id: Column) -> Column:
        return F.struct(F.col(counts_col).alias("counts"), tile_id.alias("tile"))

    return F.explode(
        F.transform(F.sequence(F.lit(0), F.col(num_tiles_col) - 1), build_key)
    )


def _find_close_pairs(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for left, right in zip(*map(_iter_tiles, batch.columns)):
            match_idx = np.flatnonzero(
                np.bitwise_count(left[:, None] ^ right) <= radius
            )
            if len(match_idx):
                left_idx, right_idx = np.divmod(match_idx, len(right))
                yield np.stack([left[left_idx], right[right_idx]]).view(np.int64)


def _iter_tiles(lists: pa.ListArray) -> Iterator[np.ndarray]:
    # View as unsigned because NumPy counts the bits of a signed integer's absolute value.
    values = lists.values.to_numpy().view(np.uint64)
    return (values[start:end] for start, end in pairwise(lists.offsets.to_pylist()))


def _compact_edges(
    edge_chunks: Iterable[np.ndarray], max_buffered: int
) -> Iterator[pa.RecordBatch]:
    """Reduce the edge count while preserving connectivity, about ``max_buffered`` at a time."""
    buffer, num_buffered = [], 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        num_buffered += chunk.shape[1]
        if num_buffered >= max_buffered:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    src, dst = endpoints = endpoints.reshape(2, -1)
    while not np.array_equal(src, dst):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        src, dst = root[endpoints]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        [nodes[is_non_root], nodes[root][is_non_root]], ["node", "other"]
    )
