"""Approximate nearest-neighbour search for each series' most correlated peers.

To avoid an all-pairs comparison, series are sorted by random-projection signatures (Charikar,
2002), which puts similar series close together, and split into equal-sized blocks. This prevents
skew even when many series are alike. Each block yields its members' top peers. NN-Descent (Dong
et al., "Efficient k-nearest neighbor graph construction", 2011) then compares each series' peers
with one another, in iterations of equal cost, until recall reaches the target. Recall is measured
against an exact search for a fixed sample of series.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.errors import ParameterError
from lintel.operators.ordering import add_row_numbers
from lintel.operators.reshape import union_by_name
from lintel.operators.skew import salted_lookup
from lintel.session import register_pickle_by_value
from lintel.storage import checkpoint

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

BLOCK_SIZE = 128
RECALL_SAMPLE_SIZE = 256
INITIAL_ORDERINGS = 4
TARGET_RECALL = 0.92
# Oversampling factor: extra candidates are kept during the search because they lead to better peers.
LEADS = 3
_SIGNATURE_BITS = 62
# Lower than any correlation, so a series with this threshold accepts every candidate.
_NO_THRESHOLD = -2.0
_PEERS_SCHEMA = "key string, peer string, correlation double"


def find_most_correlated(
    profiles_df: DataFrame,
    num_peers: int,
    block_size: int = BLOCK_SIZE,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return ``(key, peer, correlation, rank_no)``, given one ``(key, profile)`` row per series.

    Profiles must be non-constant arrays of equal length. Each key gets ``num_peers`` peers, or all
    other keys if there are fewer. Correlations are exact, and a fraction of about ``target_recall``
    of the returned peers are true nearest neighbours.
    """
    if block_size < 2 * (num_peers + 1):
        raise ParameterError(
            f"blocks of {block_size} series cannot guarantee {num_peers} peers"
        )
    profiles_df = checkpoint(profiles_df.select("key", "profile"))
    num_series = max(profiles_df.count(), 1)
    num_blocks = math.ceil(num_series / block_size)
    num_candidates = LEADS * num_peers
    thresholds_df = checkpoint(_compute_sample_thresholds(profiles_df, num_peers))
    candidates_df = _search_blocks(
        _assign_blocks(profiles_df, range(INITIAL_ORDERINGS), num_series, num_blocks),
        num_candidates,
    )
    for ordering in count(INITIAL_ORDERINGS):
        neighbours_df = checkpoint(_select_top_peers(candidates_df, num_candidates))
        top_peers_df = neighbours_df.filter(F.col("rank_no") <= num_peers)
        estimated_recall = _estimate_recall(top_peers_df, thresholds_df)
        log.info("%.0f%% of the true peers are found", 100 * estimated_recall)
        if estimated_recall >= target_recall:
            return top_peers_df
        # Add a new random ordering to find series that are unreachable through current peers.
        new_blocks_df = _assign_blocks(
            profiles_df, range(ordering, ordering + 1), num_series, num_blocks
        )
        block_dfs = [
            _build_neighbour_blocks(neighbours_df, profiles_df, num_candidates),
            new_blocks_df,
        ]
        candidates_df = union_by_name(
            [
                neighbours_df.drop("rank_no"),
                *(_search_blocks(df, num_candidates) for df in block_dfs),
            ]
        )


def _build_neighbour_blocks(
    neighbours_df: DataFrame, profiles_df: DataFrame, num_peers: int
) -> DataFrame:
    """Build a ``block`` per series: itself, its peers and up to ``num_peers`` reverse neighbours.

    ``bar`` is the correlation threshold that a member's new peers must exceed.
    """
    thresholds_df = neighbours_df.filter(F.col("rank_no") == num_peers).select(
        "key", F.col("correlation").alias("bar")
    )
    lookup_df = profiles_df.join(thresholds_df, "key", "left").fillna(
        _NO_THRESHOLD, "bar"
    )
    peer_window = Window.partitionBy("peer").orderBy(
        F.desc("correlation"), F.xxhash64("key", "peer")
    )
    reverse_neighbours_df = neighbours_df.withColumn(
        "place", F.row_number().over(peer_window)
    )
    members_df = (
        neighbours_df.select("key", F.explode(F.array("key", "peer")))
        .union(
            reverse_neighbours_df.filter(F.col("place") <= num_peers).select(
                "peer", "key"
            )
        )
        .toDF("block", "key")
    )
    return salted_lookup(checkpoint(members_df.distinct()), lookup_df, ["key"])


def _assign_blocks(
    profiles_df: DataFrame, orderings: range, num_series: int, num_blocks: int
) -> DataFrame:
    """Return one row per profile and ordering, with its ``block`` ID."""

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _normalise_profiles(batch["profile"])
            for ordering in orderings:
                shape = vectors.shape[1], _SIGNATURE_BITS
                sign_bits = (
                    vectors @ np.random.default_rng(ordering).normal(size=shape) > 0
                )
                # In Gray-code order, adjacent signatures differ in only one sign bit.
                binary_digits = np.logical_xor.accumulate(sign_bits, axis=1)
                signature = binary_digits @ (1 << np.arange(_SIGNATURE_BITS)[::-1])
                with_ordering = batch.append_column(
                    "ordering", pa.repeat(ordering, len(batch))
                )
                yield with_ordering.append_column("signature", pa.array(signature))

    schema = "key string, profile array<double>, ordering bigint, signature bigint"
    signatures_df = profiles_df.mapInArrow(add_signatures, schema)
    numbered_df = add_row_numbers(
        signatures_df, ["ordering", "signature", "key"], "place"
    )
    block_offset = F.floor(F.col("place") % num_series * (num_blocks / num_series))
    block_id = F.col("ordering") * num_blocks + block_offset
    return numbered_df.select(
        "key", "profile", block_id.alias("block"), F.lit(_NO_THRESHOLD).alias("bar")
    )


def _search_blocks(blocks_df: DataFrame, num_peers: int) -> DataFrame:
    """Find each member's top peers within its block, keeping those above its ``bar`` threshold."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, profiles, thresholds = batch["members"].values.flatten()
            vectors = _normalise_profiles(profiles)
            thresholds = thresholds.to_numpy()
            for start, end in pairwise(batch["members"].offsets.to_pylist()):
                query_idx, peer_idx, scores = _find_top_k(
                    vectors[start:end], vectors[start:end], num_peers
                )
                mask = scores > thresholds[start + query_idx]
                block_keys = keys[start:end]
                yield _build_candidate_batch(
                    block_keys.take(query_idx[mask]),
                    block_keys.take(peer_idx[mask]),
                    scores[mask],
                )

    members = F.sort_array(F.collect_list(F.struct("key", "profile", "bar"))).alias(
        "members"
    )
    return (
        blocks_df.groupBy("block")
        .agg(members)
        .mapInArrow(search_batches, _PEERS_SCHEMA)
    )


def _select_top_peers(candidates_df: DataFrame, num_peers: int) -> DataFrame:
    """Deduplicate the few candidates from each ordering or partition; keep each key's top peers."""
    non_self_df = candidates_df.filter(F.col("key") != F.col("peer"))
    deduplicated_df = non_self_df.groupBy("key", "peer").agg(
        F.max("correlation").alias("correlation")
    )
    window = Window.partitionBy("key").orderBy(F.desc("correlation"), "peer")
    ranked_df = deduplicated_df.withColumn("rank_no", F.row_number().over(window))
    return ranked_df.filter(F.col("rank_no") <= num_peers)


def _compute_sample_thresholds(profiles_df: DataFrame, num_peers: int) -> DataFrame:
    """Return the lowest correlation among the exact top peers of each key in a fixed sample."""
    sample_rows = profiles_df.orderBy(F.xxhash64("key")).take(RECALL_SAMPLE_SIZE)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_keys, query_profiles = map(pa.array, zip(*sample_rows))
            vectors = _normalise_profiles(query_profiles), _normalise_profiles(
                batch["profile"]
            )
            query_idx, peer_idx, scores = _find_top_k(*vectors, num_peers)
            yield _build_candidate_batch(
                query_keys.take(query_idx), batch["key"].take(peer_idx), scores
            )

    exact_peers_df = _select_top_peers(
        profiles_df.mapInArrow(search_batches, _PEERS_SCHEMA), num_peers
    )
    return exact_peers_df.groupBy("key").agg(F.min("correlation").alias("threshold"))


def _estimate_recall(peers_df: DataFrame, thresholds_df: DataFrame) -> float:
    is_true_peer = F.col("correlation") >= F.col("threshold") - 1e-9
    sample_df = peers_df.join(F.broadcast(thresholds_df), "key")
    return sample_df.agg(
        F.coalesce(F.avg(is_true_peer.cast("double")), F.lit(1.0))
    ).first()[0]


def _find_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, candidate indices and correlations: top ``k``, plus one for a self-match."""
    # Rounding makes equal correlations tie exactly, and the stable sort breaks ties by position.
    scores = (queries @ candidates.T).round(12)
    top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
    query_idx = np.repeat(np.arange(len(queries)), top_idx.shape[1])
    return query_idx, top_idx.ravel(), scores[query_idx, top_idx.ravel()]


def _build_candidate_batch(
    keys: pa.Array, peers: pa.Array, correlations: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"key": keys, "peer": peers, "correlation": correlations})


def _normalise_profiles(profiles: pa.ListArray) -> np.ndarray:
    """Centre profiles and scale them to unit norm, so dot products are Pearson correlations."""
    values = profiles.flatten().to_numpy().reshape(len(profiles), -1)
    centred = values - values.mean(axis=1, keepdims=True)
    centred /= np.abs(centred).max(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)
