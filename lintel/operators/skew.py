"""Hot key detection, and skew-safe repartitioning and joins.

Spark only splits a skewed join automatically if both sides come directly from a shuffle. That does
not hold when rows are joined to an aggregate of their own group, the usual case in this library.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.operators.sizing import MAX_BROADCAST_BYTES, fits_broadcast
from lintel.storage import checkpoint

# A key is hot if it has at least this many rows and at least half an average shuffle partition.
HOT_KEY_MIN_ROWS = 20_000
NUM_SALTS = 256
# Expected number of sampled rows for a key at the minimum hot key threshold.
_SIGHTINGS = 40
# Maximum rows that one key may send to a task, as a multiple of the hot key threshold.
_TASK_LOAD_FACTOR = 4
# Repartitioned rows take a few hundred bytes each in downstream sorts and windows.
ROWS_PER_TASK = 250_000
# Up to this many partitions, Spark writes shuffle output without buffering rows in memory.
_STREAMING_PARTITIONS = 200


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> Column | None:
    """Return a condition that matches the hot keys, or ``None`` if there are none.

    Use it only to choose an execution plan; results must not depend on it.
    """
    hot_hashes, *_ = _sample_hot_keys(rows, keys, min_rows)
    return F.xxhash64(*keys).isin(hot_hashes) if hot_hashes else None


def repartition_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Repartition by ``keys`` so that all aggregations and windows within a key share one shuffle.

    Rows with hot keys first pass through ``deduplicate``, an aggregation that preserves the schema.
    For other keys it would save little and cost a second shuffle. If a key is still too large for
    one task, the rows are not repartitioned, and each later step shuffles by its own finer-grained
    keys. ``rows`` should be cheap to recompute.

    For large inputs, the partition count is derived from the row count. Spark would coalesce
    partitions by compressed size, giving one task millions of highly compressible coded rows.
    """
    hot_hashes, hot_rows, num_tasks = _sample_hot_keys(rows, keys, hot_rows)
    repartition_args = (
        [num_tasks, *keys]
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else keys
    )
    if not hot_hashes:
        return rows.repartition(*repartition_args)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    deduplicated = checkpoint(deduplicate(rows.filter(is_hot)))
    oversized_keys = (
        deduplicated.groupBy(*keys)
        .count()
        .filter(F.col("count") > _TASK_LOAD_FACTOR * hot_rows)
    )
    combined = rows.filter(~is_hot).unionByName(deduplicated)
    return (
        combined.repartition(*repartition_args)
        if oversized_keys.isEmpty()
        else combined
    )


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Left-join ``rows`` to a lookup table of any size with few rows per key, salting hot keys.

    Lookup rows for hot keys are replicated, and each partition of ``rows`` joins to one replica.
    Salting by partition ID also spreads exact duplicates. ``rows`` should be cheap to read twice.
    """
    hot_hashes, *_ = _sample_hot_keys(rows, keys, hot_rows)
    if not hot_hashes:
        return rows.join(lookup, list(keys), "left")
    salt_count = F.when(F.xxhash64(*keys).isin(hot_hashes), NUM_SALTS).otherwise(1)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted = rows.withColumn("_salt", F.spark_partition_id() % salt_count)
    return salted.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")


def skew_safe_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a lookup table, using a broadcast join if it is small and a salted join if not."""
    if fits_broadcast(lookup, max_bytes):
        return rows.join(F.broadcast(lookup), list(keys), "left")
    return salted_lookup(rows, lookup.hint("merge"), keys)


def repartition_for_parallelism(
    rows: DataFrame, key: str, count: int, rows_per_task: int
) -> DataFrame:
    """Repartition about ``count`` expensive rows, such as files, across all cores by ``key``.

    Spark would size the partitions by compressed bytes and create far too few tasks.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(min(count, num_cores), count // rows_per_task, 1), key)


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> tuple[list[int], int, int]:
    """Return the hot key hashes, the hot key row threshold, and the task count for all rows.

    All three are estimated from a sample that is just large enough. The number of hot keys cannot
    exceed twice the number of partitions.
    """
    fraction = min(1.0, _SIGHTINGS / min_rows)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_tasks = max(num_partitions, _STREAMING_PARTITIONS)
    sampled = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("hash"))
    )
    is_total_or_frequent = F.col("hash").isNull() | (
        F.col("count") >= min_rows * fraction
    )
    frequent_keys = sampled.rollup("hash").count().filter(is_total_or_frequent)
    counts = dict(frequent_keys.orderBy(F.desc("count")).take(2 * max_tasks + 1))
    estimated_rows = counts.pop(None, 0) / fraction
    num_tasks = min(ceil(estimated_rows / ROWS_PER_TASK), max_tasks)
    hot_rows = max(
        min_rows, round(estimated_rows / (2 * max(num_partitions, num_tasks)))
    )
    hot_hashes = [
        key_hash for key_hash, count in counts.items() if count >= hot_rows * fraction
    ]
    return hot_hashes, hot_rows, num_tasks
