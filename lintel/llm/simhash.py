"""Near-duplicate detection with SimHash (Charikar, 2002) and exact Hamming distance clustering."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lintel.errors import ParameterError
from lintel.llm.corpus import PassthroughColumns, text_bytes
from lintel.llm.hamming import TILE_SIZE, cluster_fingerprints
from lintel.llm.memory import release_memory
from lintel.operators.sizing import broadcast_if_small
from lintel.operators.skew import skew_safe_lookup
from lintel.storage import materialise

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42
# Bit counts are summed as uint16, so shingles are batched to avoid overflow.
_MAX_SHINGLES_PER_BATCH = 65_535


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint of the bits set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with ASCII letters lowercased. A text shorter than a
    shingle is treated as one shingle, and a text without words hashes to zero.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _MAX_SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the connected component, where edges link fingerprints
    at most ``max_distance`` bits apart. Null and empty texts have fingerprint zero and are grouped
    like any other. Duplicate rows are preserved. Rows with a null id are grouped too, and a group
    with only null ids has a null ``component_id``. Other columns are ignored.
    """
    assignments = _assign_group_representatives(
        docs, shingle_words, max_distance, tile_size
    )
    return assignments.select(
        "member.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, with nulls last. Ties on id are broken by a content hash.
    """
    assignments = _assign_group_representatives(
        docs, shingle_words, max_distance, tile_size
    )
    member_counts = assignments.groupBy(
        "member", (F.col("member") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialise(
        member_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )

    passthrough = PassthroughColumns(docs, member=_member_sort_key())
    deduped_df = passthrough.rows.join(
        broadcast_if_small(duplicate_keys.select("member")), "member", "left_anti"
    )
    tied_keys = duplicate_keys.filter("leads").select("member")
    if not tied_keys.isEmpty():
        tied_df = passthrough.rows.join(
            broadcast_if_small(tied_keys), "member", "left_semi"
        )
        content_hash = F.xxhash64(F.struct(*passthrough.held).cast("string"))
        row_number = F.row_number().over(
            Window.partitionBy("member").orderBy(content_hash)
        )
        first_rows_df = (
            tied_df.withColumn("copy_no", row_number)
            .filter("copy_no = 1")
            .drop("copy_no")
        )
        deduped_df = deduped_df.unionByName(first_rows_df)
    return passthrough.restore(deduped_df)


def _member_sort_key() -> Column:
    """Build a sortable document key. The smallest key in a group is its representative."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _assign_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return ``(member, fingerprint, leader)`` per row, clustering only distinct fingerprints."""
    if shingle_words < 1 or max_distance < 0:
        raise ParameterError(
            "a shingle needs a word, and a distance cannot be negative"
        )

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = materialise(
        docs.select(
            _member_sort_key().alias("member"),
            simhash_udf(text_bytes()).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("n")
        )
    )
    roots = cluster_fingerprints(distinct_fingerprints, max_distance, tile_size)
    non_singletons = materialise(
        distinct_fingerprints.join(roots, "fingerprint", "left")
        .filter((F.col("n") > 1) | F.col("root").isNotNull())
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    representatives = non_singletons.groupBy("root").agg(F.min("first").alias("leader"))
    representatives = materialise(
        skew_safe_lookup(non_singletons, representatives, ["root"]).select(
            "fingerprint", "leader"
        )
    )
    assignments = skew_safe_lookup(fingerprints, representatives, ["fingerprint"])
    return assignments.withColumn("leader", F.coalesce("leader", "member"))
