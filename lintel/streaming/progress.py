"""Streaming progress metrics for releases of the approvals cube."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS
from lintel.functions.numbers import finite_or_null
from lintel.functions.periods import MONTHLY
from lintel.operators.counting import bitmap_word_agg, bitmap_word_index
from lintel.operators.figures import has_valid_period
from lintel.operators.reshape import union_by_name
from lintel.session import run_concurrently
from lintel.sinks.batch_tables import AppendTable, UpsertTable
from lintel.sinks.outputs import OutputStore
from lintel.sources.tables import stream_table
from lintel.storage import checkpoint
from lintel.streaming.runner import FILES_PER_BATCH, run_stream

_RELEASE_KEY = ("published_day", "region_type")
_REGION_KEY = (*_RELEASE_KEY, "region")
_RELEASE_SCHEMA = "published_day date, region_type string"
_PROGRESS_SCHEMA = (
    f"{_RELEASE_SCHEMA}, observations bigint, regions bigint, missing_values bigint, "
    "invalid_periods bigint, first_month string, last_month string"
)


def stream_release_progress(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Count distinct observations and regions per publication day and region type.

    Each row is counted once, under its publication day, even if it is late or duplicated. Two state
    tables track the rows and regions already seen, so a batch only increments the stored counts.
    Observation IDs are encoded as bitmaps, one bit per row, in both the shuffle and the state table.
    """
    source_df = stream_table(spark, input_dir, APPROVALS.table, files_per_batch)
    outputs = OutputStore(spark, output_dir)
    output_root = outputs.folder
    progress_table = UpsertTable(
        output_root / "release_progress", _PROGRESS_SCHEMA, _RELEASE_KEY
    )
    seen_regions_table = AppendTable(
        output_root / "counted_regions", f"{_RELEASE_SCHEMA}, region string"
    )
    seen_ids_table = AppendTable(
        output_root / "counted_observations", "word bigint, observations bigint"
    )

    def update_progress(batch_df: DataFrame, batch_id: int) -> None:
        bitmaps_df, regions_df = run_concurrently(
            spark,
            partial(checkpoint, _build_id_bitmaps(batch_df)),
            partial(checkpoint, batch_df.select(*_REGION_KEY).distinct()),
        )
        new_regions_df = seen_regions_table.without_known(regions_df, _REGION_KEY)
        existing_df = progress_table.matching(
            regions_df.select(*_RELEASE_KEY).distinct()
        )
        count_dfs = [
            existing_df,
            _count_new_ids(bitmaps_df, seen_ids_table),
            new_regions_df.withColumn("regions", F.lit(1)),
        ]
        progress_table.write(_aggregate_progress(union_by_name(count_dfs)), batch_id)
        # Write the state tables last, so a batch replayed after a restart sees the same rows as new.
        seen_regions_table.write(new_regions_df, batch_id)
        seen_ids_table.write(bitmaps_df, batch_id)

    observations_df = source_df.select(
        "obs_id",
        F.col("published_at").cast("date").alias("published_day"),
        "region_type",
        "region",
        finite_or_null("obs_value").isNull().alias("is_missing"),
        F.when(has_valid_period(APPROVALS), MONTHLY.parse_valid("time_period")).alias(
            "period"
        ),
    )
    run_stream(
        observations_df, outputs, "release_progress", update_progress, poll_seconds
    )
    return progress_table.read().drop("batch_no")


def _build_id_bitmaps(df: DataFrame) -> DataFrame:
    """Build ``obs_id`` bitmaps per release for all rows, missing values and invalid periods."""
    return df.groupBy(*_RELEASE_KEY, bitmap_word_index("obs_id").alias("word")).agg(
        bitmap_word_agg("obs_id").alias("observations"),
        bitmap_word_agg(F.when(F.col("is_missing"), F.col("obs_id"))).alias(
            "missing_values"
        ),
        bitmap_word_agg(F.when(F.col("period").isNull(), F.col("obs_id"))).alias(
            "invalid_periods"
        ),
        MONTHLY.label(F.min("period")).alias("first_month"),
        MONTHLY.label(F.max("period")).alias("last_month"),
    )


def _count_new_ids(bitmaps_df: DataFrame, seen_ids_table: AppendTable) -> DataFrame:
    """Replace each bitmap with the count of its IDs not seen in any earlier batch."""
    seen_mask = F.lit(0)
    if seen_ids_table.last_batch >= 0:
        seen_agg = F.bit_or("observations").alias("seen")
        seen_df = seen_ids_table.near(bitmaps_df, "word").groupBy("word").agg(seen_agg)
        bitmaps_df, seen_mask = bitmaps_df.join(
            seen_df.hint("merge"), "word", "left"
        ), F.coalesce("seen", seen_mask)
    bitmap_cols = ("observations", "missing_values", "invalid_periods")
    return bitmaps_df.withColumns(
        {
            name: F.bit_count(F.col(name).bitwiseAND(F.bitwise_not(seen_mask)))
            for name in bitmap_cols
        }
    )


def _aggregate_progress(counts_df: DataFrame) -> DataFrame:
    count_cols = ("observations", "regions", "missing_values", "invalid_periods")
    return counts_df.groupBy(*_RELEASE_KEY).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols],
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    )
