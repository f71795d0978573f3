"""Build a numbered version history (SCD Type 2) from timestamped values, even for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.functions.periods import truncate_to_hour
from lintel.operators.figures import get_latest_records
from lintel.storage import checkpoint


def build_version_history(
    deliveries: DataFrame, keys: Sequence[str], is_hot: Column | None = None
) -> DataFrame:
    """Return one row per key and run of equal ``obs_value``.

    Adds ``version_no``, ``valid_from`` and ``valid_to``. Deliveries with the same timestamp are
    deduplicated to the one with the highest ``obs_id``. Keys that match ``is_hot`` are too large
    for one task and are processed in hourly buckets, with the same result.
    """
    valid_from = F.col("published_at").alias("valid_from")
    records = deliveries.select(*keys, valid_from, "obs_id", "obs_value")

    def deduplicate(df: DataFrame) -> DataFrame:
        # Ordering by two columns forces a sort aggregate, and the windows reuse that sort.
        return get_latest_records(
            df, [*keys, "valid_from"], ["valid_from", "obs_id"], ["obs_value"]
        )

    non_hot_records = records if is_hot is None else records.filter(~is_hot)
    versions = _collapse_runs(deduplicate(non_hot_records.repartition(*keys)), keys)
    if is_hot is None:
        return versions
    hot_records = deduplicate(records.filter(is_hot)).withColumn(
        "_hour", truncate_to_hour("valid_from")
    )
    return versions.unionByName(
        _merge_hourly_runs(
            checkpoint(_collapse_runs(hot_records, [*keys, "_hour"])), keys
        )
    )


def _collapse_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("valid_from")
    is_first = F.lag("valid_from").over(window).isNull()
    has_changed = ~F.col("obs_value").eqNullSafe(F.lag("obs_value").over(window))
    run_starts = (
        df.withColumn("_starts", is_first | has_changed)
        .filter("_starts")
        .drop("_starts")
    )
    return run_starts.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
    )


def _merge_hourly_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs across hourly buckets, using one summary row per bucket.

    A bucket's first run is not a new version if it continues the previous bucket's last value.
    """
    bucket_keys = [*keys, "_hour"]
    version_no = F.col("version_no")
    summaries = runs.groupBy(*bucket_keys).agg(
        F.min_by("obs_value", version_no).alias("_opening"),
        F.max_by("obs_value", version_no).alias("_closing"),
        F.min("valid_from").alias("_first_start"),
        F.min("valid_to").alias("_second_start"),
        F.max(version_no).alias("_runs"),
    )
    window = Window.partitionBy(*keys).orderBy("_hour")
    is_unchanged = F.col("_opening").eqNullSafe(F.lag("_closing").over(window))
    summaries = summaries.withColumn(
        "_continues", F.lag("_hour").over(window).isNotNull() & is_unchanged
    )
    skipped_runs = F.col("_continues").cast("int")
    first_change = F.when(F.col("_continues"), F.col("_second_start")).otherwise(
        F.col("_first_start")
    )
    bucket_offsets = summaries.select(
        *bucket_keys,
        skipped_runs.alias("_skipped"),
        (F.sum(F.col("_runs") - skipped_runs).over(window) - F.col("_runs")).alias(
            "_offset"
        ),
        F.min(first_change)
        .over(
            window.orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_next_start"),
    )
    versions = runs.join(bucket_offsets, bucket_keys).filter(
        version_no > F.col("_skipped")
    )
    return versions.select(
        *keys,
        "valid_from",
        "obs_value",
        (version_no + F.col("_offset")).cast("int").alias("version_no"),
        F.coalesce("valid_to", "_next_start").alias("valid_to"),
    )
