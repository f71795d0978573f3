"""Revision history and revision analysis for published values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.datasets import ACTIVITY, APPROVALS
from lintel.functions.columns import typed_lit
from lintel.functions.periods import MONTHLY, QUARTERLY, start_of_day
from lintel.functions.releases import parse_release_month
from lintel.operators.figures import newest_deliveries
from lintel.operators.sheets import extract_series_headers, series_to_rows
from lintel.operators.sizing import broadcast_if_small
from lintel.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys
from lintel.operators.versions import build_version_history
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_deliveries
from lintel.sources.tables import read_table
from lintel.sources.workbooks import read_archived_cells
from lintel.storage import checkpoint

AS_OF_DATES = tuple(date(year, 1, 1) for year in range(2018, 2026))


def revision_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    hot_cell_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Build the version history of each approvals observation, with validity ranges (SCD Type 2).

    Redelivering an unchanged value does not create a new version. Keys with at least
    ``hot_cell_rows`` rows are split across several tasks to mitigate skew.
    """
    deliveries_df = read_deliveries(spark, input_dir, APPROVALS)
    key_cols = [*APPROVALS.series, "period"]
    versions_df = build_version_history(
        deliveries_df, key_cols, find_hot_keys(deliveries_df, key_cols, hot_cell_rows)
    )
    history_df = versions_df.select(
        *APPROVALS.dimensions,
        MONTHLY.label().alias("month"),
        "version_no",
        "obs_value",
        "valid_from",
        "valid_to",
    )
    return OutputStore(spark, output_dir).table("revision_history", history_df)


def year_end_as_published(
    spark: SparkSession, input_dir: str, *, run_dates: Sequence[date] = AS_OF_DATES
) -> DataFrame:
    """Return each activity series' latest rolling annual total as of each run date, and as of now.

    Both totals cover the same four quarters, so any difference is due to revisions.
    """
    as_of_dates = sorted(set(run_dates))
    series_cols = ACTIVITY.series
    # Run n sees the rows with first_run <= n, so only the latest record per key between two run
    # dates is needed. This avoids scanning the log once per date.
    missed_run_flags = [
        (F.col("published_at") >= start_of_day(run_date)).cast("int")
        for run_date in as_of_dates
    ]
    deliveries_df = read_deliveries(spark, input_dir, ACTIVITY).withColumn(
        "first_run", sum(missed_run_flags, F.lit(0))
    )
    latest_per_run_df = newest_deliveries(
        deliveries_df, [*series_cols, "period", "first_run"], by=series_cols
    )

    first_run = F.col("first_run")
    period = F.col("period")
    latest_period = F.col("latest")
    series_window = Window.partitionBy(*series_cols)
    end_periods = [
        F.max(F.when(first_run <= run, period)).over(series_window)
        for run in range(len(as_of_dates))
    ]
    # Replicate each row only for runs whose last four quarters include it; the copies need no sort.
    runs_df = (
        latest_per_run_df.withColumn("ends", F.array(*end_periods).cast("array<int>"))
        .select("*", F.posexplode("ends").alias("run", "latest"))
        .filter(period.between(latest_period - 3, latest_period))
    )
    values_df = runs_df.groupBy(*series_cols, "run", "latest", "period").agg(
        F.max_by("obs_value", F.when(first_run <= F.col("run"), first_run)).alias(
            "then"
        ),
        F.max_by("obs_value", first_run).alias("now"),
    )
    totals_df = values_df.groupBy(*series_cols, "run", "latest").agg(
        *[
            F.when(F.count(name) == 4, F.sum(name)).alias(f"year_end_{name}")
            for name in ("then", "now")
        ]
    )
    return totals_df.select(
        F.get(typed_lit(as_of_dates, "array<date>"), "run").alias("run_date"),
        *ACTIVITY.dimensions,
        QUARTERLY.label("latest").alias("latest_quarter"),
        "year_end_then",
        "year_end_now",
    )


def release_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the values added, removed or revised between consecutive archived releases.

    Values are matched on header and quarter. Duplicates within a release are treated as missing.
    """
    cells_df = read_archived_cells(spark, input_dir)
    archive_df = read_table(spark, input_dir, "sheet_cells")
    release_pairs_df = broadcast_if_small(checkpoint(_build_release_pairs(archive_df)))
    observations_df = series_to_rows(cells_df, extract_series_headers(cells_df)).filter(
        F.col("obs_value").isNotNull()
    )
    joined_df = observations_df.withColumnRenamed("release_name", "source").join(
        release_pairs_df, ["topic", "source"]
    )

    def unique_value_or_null(release_col: str) -> Column:
        value = F.when(F.col("source") == F.col(release_col), F.col("obs_value"))
        return F.when(F.count(value) == 1, F.max(value))

    key_cols = ["topic", "release_name", "previous_release", "header"]
    comparison_df = joined_df.groupBy(*key_cols, "period").agg(
        unique_value_or_null("previous_release").alias("old_value"),
        unique_value_or_null("release_name").alias("new_value"),
    )
    old, new = F.col("old_value"), F.col("new_value")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return comparison_df.filter(~old.eqNullSafe(new)).select(
        *key_cols,
        QUARTERLY.label().alias("quarter"),
        change_kind.alias("change_kind"),
        old,
        new,
    )


def _build_release_pairs(archive_df: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive releases, one with each release as ``source``."""
    release_month = parse_release_month("release_name")
    releases_df = (
        archive_df.select("topic", "release_name")
        .distinct()
        .filter(release_month.isNotNull())
    )
    # A topic has at most one release per month, so the window partitions are small.
    previous_release = F.lag("release_name").over(
        Window.partitionBy("topic").orderBy(release_month)
    )
    pairs_df = releases_df.withColumn("previous_release", previous_release).dropna()
    return pairs_df.withColumn(
        "source", F.explode(F.array("previous_release", "release_name"))
    )
