"""Approximate nearest neighbour search by binary quantization (Gao and Long, "RaBitQ", 2024).

Each vector is centred, normalised, randomly rotated and quantized to one sign bit per dimension.
Two scalars are stored with the code: the distance from the centroid, and the cosine similarity
between the code and the rotated vector. These give an unbiased inner product estimate with a known
error bound. Exact distances are computed only for candidates that the bound cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.errors import ParameterError
from lintel.llm.arrays import pack_binary, unpack_binary
from lintel.storage import materialise

DEFAULT_NUM_NEIGHBOURS = 10
# Error bound in standard deviations. A true neighbour exceeds it with probability below 1/160.
ERROR_SIGMAS = 2.5
# Maximum vector components per index or query block. Each block must fit in a task's memory.
VALUES_PER_BLOCK = 8_000_000
_MIN_BLOCKS = 8
_QUERY_TILE, _CODE_TILE = 512, 2048
_VALUES_PER_BATCH = 65_536
_MAX_ALIGNMENT = 1 - 1e-9
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BinaryQuantizedIndex:
    """Materialised ``(vec_id, vector, code, norm, alignment)`` rows and their quantizer parameters."""

    rows: DataFrame
    centres: dict[int, np.ndarray]
    seed: int


def build_index(vectors_df: DataFrame, seed: int = 0) -> BinaryQuantizedIndex:
    """Quantize each valid ``(vec_id, embedding)`` row, using one centroid per vector dimensionality.

    A row is valid if it has a non-null id and a non-zero vector with only finite components.
    Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    components_df = valid_df.select(
        F.size("vector").alias("length"), F.posexplode("vector")
    )
    centroids: dict[int, np.ndarray] = {}
    for dim, pos, mean in (
        components_df.groupBy("length", "pos").agg(F.avg("col")).collect()
    ):
        centroids.setdefault(dim, np.zeros(dim))[pos] = mean

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizers = {
            dim: BinaryQuantizer(centroid, seed) for dim, centroid in centroids.items()
        }
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(pa.array(dims == dim))
                codes, norms, alignments = quantizers[dim].encode(
                    _to_matrix(rows["vector"])
                )
                packed_codes = pack_binary(
                    codes.ravel(), np.arange(len(rows) + 1) * codes.shape[1]
                )
                column_names = [*rows.schema.names, "code", "norm", "alignment"]
                yield pa.record_batch(
                    [*rows.columns, packed_codes, norms, alignments], column_names
                )

    vector_field = f"vector {dict(valid_df.dtypes)['vector']}"
    schema = (
        f"vec_id bigint, {vector_field}, code binary, norm double, alignment double"
    )
    return BinaryQuantizedIndex(
        materialise(valid_df.mapInArrow(encode_batches, schema)), centroids, seed
    )


def search(
    index: BinaryQuantizedIndex,
    queries_df: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    sigmas: float = ERROR_SIGMAS,
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each valid query.

    Returns ``(query_id, rank, vec_id, score)``, where ``score`` is the exact Euclidean distance in
    double precision and ties are broken by the lower id. Each query is compared with all indexed
    vectors of the same dimensionality, excluding its own id, and returns fewer than ``k`` rows only
    if there are fewer candidates. Rows are deduplicated by id.

    The index and queries are hash-partitioned into blocks by id, and each task processes one pair
    of blocks. Neither side has to fit on one machine, and duplicate vectors do not cause skew.
    """
    if k < 1 or sigmas < 0:
        raise ParameterError(
            "a search needs a neighbour to find, and a bound of zero or more"
        )
    centroids, seed = index.centres, index.seed
    queries_df = materialise(_filter_valid_vectors(queries_df))
    num_index_blocks = max(_compute_num_blocks(index.rows, block_values), _MIN_BLOCKS)
    num_query_blocks = _compute_num_blocks(queries_df, block_values)

    def search_block(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not len(index_rows) or not len(query_rows):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        block = IndexBlock(_deduplicate_by_id(index_rows))
        quantizer, query_rows = BinaryQuantizer(
            centroids[block.vectors.shape[1]], seed
        ), _deduplicate_by_id(query_rows)
        tiles = [
            query_rows.slice(start, _QUERY_TILE)
            for start in range(0, len(query_rows), _QUERY_TILE)
        ]
        return pa.concat_tables(
            block.nearest(tile, quantizer, k, sigmas) for tile in tiles
        )

    def group_by_block(df: DataFrame, index_block: Column, query_block: Column):
        group_keys = {
            "length": F.size("vector"),
            "block": index_block,
            "query_block": query_block,
        }
        return df.withColumns(group_keys).groupBy(*group_keys)

    candidates_df = (
        group_by_block(
            index.rows,
            _hash_block_id(num_index_blocks),
            _explode_block_ids(num_query_blocks),
        )
        .cogroup(
            group_by_block(
                queries_df,
                _explode_block_ids(num_index_blocks),
                _hash_block_id(num_query_blocks),
            )
        )
        .applyInArrow(search_block, "query_id bigint, vec_id bigint, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class BinaryQuantizer:
    """Encodes vectors of one dimensionality using a centroid and a seeded random rotation."""

    def __init__(self, centroid: np.ndarray, seed: int):
        gaussian_matrix = np.random.default_rng(seed).standard_normal(
            (len(centroid), len(centroid))
        )
        q, r = np.linalg.qr(gaussian_matrix)
        self._centre = centroid
        self._rotation = q * np.sign(np.diag(r))

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated unit residuals and the distances from the centroid."""
        residuals = vectors - self._centre
        norms = np.linalg.norm(residuals, axis=1)
        return (
            residuals @ self._rotation / np.where(norms > 0, norms, 1)[:, None],
            norms,
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed sign bits, centroid distances and code-to-direction cosine similarities."""
        directions, norms = self.directions(vectors)
        alignments = np.abs(directions).sum(axis=1) / math.sqrt(len(self._centre))
        alignments = np.where(alignments > 0, np.minimum(alignments, 1), 1)
        return np.packbits(directions > 0, axis=1), norms, alignments


class IndexBlock:
    """An in-memory block of the index, sorted by id."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["vec_id"].to_numpy()
        self.vectors = _to_matrix(batch["vector"])
        self.codes = unpack_binary(batch["code"])[0].reshape(len(batch), -1)
        self.norms = batch["norm"].to_numpy()
        self.alignments = batch["alignment"].to_numpy()

    def lower_bounds(
        self,
        tile: slice,
        query_directions: np.ndarray,
        query_norms: np.ndarray,
        sigmas: float,
    ) -> np.ndarray:
        """Estimate a lower bound on the squared distance from each query to each vector in a tile.

        Computes ``a*a + b*b - 2*a*b*(cosine + error)`` as a single matrix product, where ``a`` and
        ``b`` are distances from the centroid. A small margin stops rounding errors from deciding ties.
        """
        dim = query_directions.shape[1]
        index_norms = self.norms[tile]
        alignments = self.alignments[tile]
        signs = 2.0 * np.unpackbits(self.codes[tile], axis=1, count=dim) - 1
        estimates = signs * (index_norms / (math.sqrt(dim) * alignments))[:, None]
        error_bounds = (
            sigmas * np.sqrt((1 - alignments**2) / max(dim - 1, 1)) / alignments
        )
        index_terms = [
            -2 * estimates,
            -2 * index_norms * error_bounds,
            index_norms**2,
            np.full(len(index_norms), _MAX_ALIGNMENT),
        ]
        query_terms = [
            query_directions * query_norms[:, None],
            query_norms,
            np.full(len(query_norms), _MAX_ALIGNMENT),
            query_norms**2,
        ]
        return np.column_stack(query_terms) @ np.column_stack(index_terms).T

    def nearest(
        self, queries: pa.RecordBatch, quantizer: BinaryQuantizer, k: int, sigmas: float
    ) -> pa.Table:
        """Find each query's top ``k`` tile by tile, pruning against its current k-th best distance."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _to_matrix(queries["vector"]).astype(float)
        directions, norms = quantizer.directions(query_vectors)
        top_k = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        thresholds = np.full(len(query_vectors), np.inf)
        start = 0
        while start < len(self.ids):
            # Start with small tiles, since little can be pruned until a threshold is established.
            tile = slice(start, start + min(max(start, k + 1), _CODE_TILE))
            is_candidate = (
                self.lower_bounds(tile, directions, norms, sigmas)
                <= thresholds[:, None] ** 2
            )
            query_idx, row_idx = np.divmod(
                np.flatnonzero(is_candidate), is_candidate.shape[1]
            )
            row_idx += start
            scores = self._distances(query_vectors, query_idx, row_idx)
            is_closer = (scores < thresholds[query_idx]) & (
                query_ids[query_idx] != self.ids[row_idx]
            )
            new_neighbours = (
                query_idx[is_closer],
                row_idx[is_closer],
                scores[is_closer],
            )
            query_idx, row_idx, scores = map(np.concatenate, zip(top_k, new_neighbours))
            order = np.lexsort((row_idx, scores, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_idx = order[rank < k]
            kth_idx = order[rank == k - 1]
            top_k, thresholds[query_idx[kth_idx]] = (
                query_idx[top_idx],
                row_idx[top_idx],
                scores[top_idx],
            ), scores[kth_idx]
            start = tile.stop
        return pa.table(
            [query_ids[top_k[0]], self.ids[top_k[1]], top_k[2]],
            schema=_SEARCH_RESULT_SCHEMA,
        )

    def _distances(
        self, query_vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        squared_distances = np.empty(len(row_idx))
        chunk_size = _VALUES_PER_BATCH // query_vectors.shape[1] + 1
        for start in range(0, len(row_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            diffs = query_vectors.take(query_idx[chunk], axis=0) - self.vectors.take(
                row_idx[chunk], axis=0
            )
            squared_distances[chunk] = np.einsum("ij,ij->i", diffs, diffs)
        return np.sqrt(squared_distances)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    vectors_df = df.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors_df.dropna().filter(
        is_finite & F.exists("vector", lambda value: value != 0)
    )


def _compute_num_blocks(df: DataFrame, block_values: int) -> int:
    return (df.agg(F.sum(F.size("vector"))).first()[0] or 0) // block_values + 1


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _deduplicate_by_id(table: pa.Table) -> pa.RecordBatch:
    """Deduplicate and sort rows by id, keeping the vector with the smallest component sum."""
    batch = table.combine_chunks().to_batches()[0]
    ids = batch["vec_id"].to_numpy()
    order = np.lexsort((_to_matrix(batch["vector"]).sum(axis=1), ids))
    return batch.take(order[np.unique(ids[order], return_index=True)[1]])
