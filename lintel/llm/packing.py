"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token counts are feature-hashed and randomly projected to a few dimensions.
Documents are sorted by their Hilbert curve key in that space and concatenated into one token
stream, which is split into fixed-length sequences. Only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lintel.errors import ParameterError
from lintel.functions.columns import typed_lit
from lintel.llm.arrays import pack_binary, split_batch_by_weight, unpack_binary
from lintel.llm.corpus import text_bytes
from lintel.llm.hilbert import compute_hilbert_keys
from lintel.llm.memory import release_memory
from lintel.llm.tokens import CachingEncoder, TokenizerSpec
from lintel.storage import materialise

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
CURVE_DIMENSIONS = 4
_NUM_HASH_FEATURES = 1024
_VECTORS_PER_BATCH = 512
_SLICE_BYTES = 8 * 1024 * 1024


def pack_by_hilbert_order(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    dimensions: int = CURVE_DIMENSIONS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and split them into segments at sequence boundaries.

    Each segment holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. ``ids`` stores them as little-endian uint32.

    ``end_id`` is appended to every document, so a null or empty text yields only that token. Ties
    on the curve key are broken by ``doc_id``, nulls first. Duplicate rows are each packed, and
    empty input gives empty output. Other columns are ignored. Texts are tokenized once and their
    token ids are shuffled once.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 63:
        raise ParameterError("a sequence needs a token, and a curve 1 to 63 dimensions")
    tokenizer_spec = TokenizerSpec(tokenizer_file)
    token_dtype = "<u2" if max(tokenizer_spec.size - 1, end_id) < 1 << 16 else "<u4"
    doc_id_ddl = f"doc_id {docs.select('doc_id').dtypes[0][1]}"

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_spec, token_dtype)
        projector = _HilbertProjector(tokenizer_spec.size, dimensions, seed)
        for batch in batches:
            byte_sizes = np.diff(unpack_binary(batch["bytes"])[1])
            for chunk in split_batch_by_weight(
                batch, byte_sizes + _NUM_HASH_FEATURES, _SLICE_BYTES
            ):
                ids, offsets = encoder.encode(chunk["bytes"])
                keys = projector.keys(ids, offsets)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + range(len(offsets))
                columns = [
                    chunk["doc_id"],
                    keys,
                    np.diff(offsets),
                    pack_binary(ids, offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "curve_key", "doc_tokens", "ids"]
                )
        encoder = batch = chunk = ids = columns = None
        release_memory()

    def split_into_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_weight(
                batch, 4 * batch["doc_tokens"].to_numpy(), _SLICE_BYTES
            ):
                yield _split_at_sequence_boundaries(chunk, token_dtype, sequence_length)
        release_memory()

    encoded = docs.select(
        F.col("doc_id").alias("doc_id"), text_bytes().alias("bytes")
    ).mapInArrow(
        encode_batches, f"{doc_id_ddl}, curve_key bigint, doc_tokens bigint, ids binary"
    )
    encoded = materialise(encoded.withColumn("row", F.monotonically_increasing_id()))
    return encoded.join(_compute_token_offsets(encoded.drop("ids")), "row").mapInArrow(
        split_into_segments,
        f"{doc_id_ddl}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, curve_key bigint, ids binary",
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids`` plus its segments' ``doc_ids`` and ``lengths``."""

    @F.arrow_udf("array<int>")
    def pad_udf(packed: pa.Array) -> pa.Array:
        ids, offsets = unpack_binary(packed, "<u4")
        padded = np.full((len(packed), sequence_length), pad_id, np.int32)
        padded[np.arange(sequence_length) < np.diff(offsets)[:, None]] = ids
        return pa.ListArray.from_arrays(
            np.arange(len(offsets)) * sequence_length, padded.ravel()
        )

    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    sequences = segments.groupBy("sequence_id").agg(sorted_segments.alias("parts"))
    return sequences.select(
        "sequence_id",
        pad_udf(concatenated_ids).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


class _HilbertProjector:
    """Map a document's token ids to a Hilbert key by seeded feature hashing and projection."""

    def __init__(self, vocabulary_size: int, dimensions: int, seed: int):
        rng = np.random.default_rng(seed)
        self._feature_of = rng.integers(
            _NUM_HASH_FEATURES, size=vocabulary_size, dtype=np.int16
        )
        # Integer-valued floats sum exactly, so a key does not depend on the rest of its batch.
        self._projection = rng.choice(
            [-1.0, 1.0], size=(_NUM_HASH_FEATURES, dimensions)
        )
        self._bits = min(63 // dimensions, 16)

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = range(0, len(offsets) - 1, _VECTORS_PER_BATCH)
        offset_chunks = (
            offsets[start : start + _VECTORS_PER_BATCH + 1] for start in starts
        )
        return np.concatenate(
            [self._keys(ids[chunk[0] : chunk[-1]], chunk) for chunk in offset_chunks]
        )

    def _keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        num_docs = len(offsets) - 1
        flat_indices = np.repeat(
            np.arange(num_docs) * _NUM_HASH_FEATURES, np.diff(offsets)
        )
        flat_indices += self._feature_of[ids]
        counts = np.bincount(
            flat_indices, minlength=num_docs * _NUM_HASH_FEATURES
        ).reshape(-1, _NUM_HASH_FEATURES)
        # Square-root scaling stops the most frequent tokens from dominating.
        vectors = np.rint(16 * np.sqrt(counts))
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        unit_coords = (1 + np.tanh(vectors @ self._projection / norms / 2)) / 2
        return compute_hilbert_keys(unit_coords * ((1 << self._bits) - 1), self._bits)


def _compute_token_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Return ``(row, position)``, the number of tokens before each document in curve order.

    Range partitioning includes the tie-breakers, so even a run of equal keys can be split. The
    partitions are materialised so that executor loss cannot change their boundaries, and only one
    total per partition is collected to the driver.
    """
    sort_columns = ["curve_key", "doc_id", "row"]
    partitioned = materialise(
        doc_sizes.repartitionByRange(*sort_columns).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_totals = dict(partitioned.groupBy("range").sum("doc_tokens").collect())
    partition_offsets = accumulate(
        (partition_totals.get(i, 0) for i in range(max(partition_totals, default=0))),
        initial=0,
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offset = F.sum("doc_tokens").over(cumulative_window) - F.col("doc_tokens")
    position = (
        F.get(typed_lit(list(partition_offsets), "array<bigint>"), "range")
        + local_offset
    )
    return partitioned.select("row", position.alias("position"))


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, token_dtype: str, sequence_length: int
) -> pa.RecordBatch:
    """Split each document into one segment per sequence that it spans in the token stream."""
    ids, offsets = unpack_binary(batch["ids"], token_dtype)
    positions = batch["position"].to_numpy()
    token_counts = np.diff(offsets)
    first_sequence_ids = positions // sequence_length
    segment_counts = (
        (positions + token_counts - 1) // sequence_length - first_sequence_ids + 1
    )
    doc_indices = np.repeat(np.arange(len(batch)), segment_counts)
    sequence_ids = (
        first_sequence_ids[doc_indices]
        + np.arange(len(doc_indices))
        - (np.cumsum(segment_counts) - segment_counts)[doc_indices]
    )
    start_in_stream = np.maximum(positions[doc_indices], sequence_ids * sequence_length)
    start_in_doc = start_in_stream - positions[doc_indices]
    segment_offsets = np.append(offsets[doc_indices] + start_in_doc, len(ids))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": start_in_doc,
            "length": np.diff(segment_offsets),
            "doc_tokens": token_counts[doc_indices],
            "sequence_id": sequence_ids,
            "offset": start_in_stream % sequence_length,
            "curve_key": batch["curve_key"].take(doc_indices),
            "ids": pack_binary(ids.astype("<u4"), segment_offsets),
        }
    )
