"""Streaming upserts of current figures and totals, handling revisions and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.datasets import ACTIVITY, APPROVALS
from lintel.functions.codes import state_code
from lintel.functions.periods import MONTHLY, QUARTERLY
from lintel.operators.figures import (
    DELIVERY_ORDER,
    newest_deliveries,
    filter_valid_deliveries,
)
from lintel.sinks.batch_tables import UpsertTable, bucket_partition, year_partition
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_regions
from lintel.sources.tables import (
    ACTIVITY_CODES_SCHEMA,
    APPROVALS_CODES_SCHEMA,
    stream_table,
)
from lintel.storage import checkpoint
from lintel.streaming.runner import FILES_PER_BATCH, run_stream

_DELIVERY_SCHEMA = "published_at timestamp_ntz, obs_id bigint, obs_value double"
_OBSERVATIONS_SCHEMA = f"{ACTIVITY_CODES_SCHEMA}, quarter string, first struct<{_DELIVERY_SCHEMA}>, last struct<{_DELIVERY_SCHEMA}>"
_MONTH_SCHEMA = f"period int, {_DELIVERY_SCHEMA}"
_TOTALS_SCHEMA = (
    f"{APPROVALS_CODES_SCHEMA}, latest_month string, latest_value double, months_reported int, "
    f"year_end double, months array<struct<{_MONTH_SCHEMA}>>"
)


def stream_current_figures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain the first and latest value per activity series and quarter, in any arrival order.

    The only state is the output table, which stores these two deliveries per key.
    """
    source_df = stream_table(spark, input_dir, ACTIVITY.table, files_per_batch)
    outputs = OutputStore(spark, output_dir)
    key_cols = [*ACTIVITY.series, "quarter"]
    table = UpsertTable(
        outputs.folder / "current_activity",
        _OBSERVATIONS_SCHEMA,
        key_cols,
        year_partition("quarter"),
    )
    first_last_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.groupBy(*key_cols).agg(*first_last_aggs)
        if table.last_batch >= 0:
            updates_df = checkpoint(updates_df)
            existing_df = table.matching(updates_df.select(*key_cols)).drop("batch_no")
            updates_df = (
                updates_df.unionByName(existing_df)
                .groupBy(*key_cols)
                .agg(*first_last_aggs)
            )
        table.write(updates_df, batch_id)

    delivery_struct = F.struct(*DELIVERY_ORDER, "obs_value")
    deliveries_df = filter_valid_deliveries(source_df, ACTIVITY).withColumns(
        {
            "quarter": QUARTERLY.label(),
            "first": delivery_struct,
            "last": delivery_struct,
        }
    )
    run_stream(deliveries_df, outputs, "current_figures", upsert_batch, poll_seconds)
    return table.read().select(
        *ACTIVITY.dimensions,
        "quarter",
        *[f"last.{name}" for name in ("obs_id", "published_at", "obs_value")],
        F.col("first.obs_value").alias("first_published_value"),
        (~F.col("first.obs_value").eqNullSafe(F.col("last.obs_value"))).alias(
            "revised"
        ),
    )


def stream_year_end_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Maintain the latest trailing twelve-month total for each approvals series.

    A series' latest month never decreases, so months that leave the window can be discarded. The
    only state is the output table, which stores the deliveries for each series' last twelve months.
    """
    source_df = stream_table(spark, input_dir, APPROVALS.table, files_per_batch)
    regions = read_regions(spark, input_dir)
    outputs = OutputStore(spark, output_dir)
    series_cols = APPROVALS.series
    partitioning = bucket_partition(state_code())
    table = UpsertTable(
        outputs.folder / "latest_approvals_totals",
        _TOTALS_SCHEMA,
        series_cols,
        partitioning,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = _aggregate_trailing_year(batch_df)
        if table.last_batch >= 0:
            totals_df = checkpoint(totals_df)
            existing_df = table.matching(totals_df.select(*series_cols)).drop(
                "batch_no"
            )
            totals_df = _aggregate_trailing_year(
                totals_df.unionByName(existing_df).select(
                    *series_cols, F.inline("months")
                )
            )
        table.write(totals_df, batch_id)

    run_stream(
        filter_valid_deliveries(source_df, APPROVALS),
        outputs,
        "year_end_totals",
        upsert_batch,
        poll_seconds,
    )
    return regions.with_label(table.read(), "region_label").select(
        *APPROVALS.dimensions,
        "region_label",
        "latest_month",
        "latest_value",
        "months_reported",
        "year_end",
    )


def _aggregate_trailing_year(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate each series over the twelve calendar months ending with its latest month."""
    series_cols = APPROVALS.series
    value_cols = [*DELIVERY_ORDER, "obs_value"]
    latest_df = newest_deliveries(
        deliveries_df, [*series_cols, "period"], by=series_cols, values=value_cols
    )
    age_in_months = F.max("period").over(Window.partitionBy(*series_cols)) - F.col(
        "period"
    )
    months_reported = F.count("obs_value").cast("int")
    return (
        latest_df.withColumn("age", age_in_months)
        .filter(F.col("age") < 12)
        .groupBy(*series_cols)
        .agg(
            MONTHLY.label(F.max("period")).alias("latest_month"),
            F.max_by("obs_value", "period").alias("latest_value"),
            months_reported.alias("months_reported"),
            F.when(months_reported == 12, F.sum("obs_value")).alias("year_end"),
            F.collect_list(F.struct("period", *value_cols)).alias("months"),
        )
    )
