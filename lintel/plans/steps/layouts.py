"""Steps that reshape a cube: unpivot, pivot by period or measure, densify, union and merge."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import ACTIVITY, APPROVALS, SA2_REGION_TYPE, VINTAGES
from lintel.functions.columns import true_condition_names, quoted_col
from lintel.functions.periods import MONTHLY, QUARTERLY
from lintel.operators.figures import current_figures, newest_deliveries
from lintel.operators.grid import PeriodGrid, periods_in
from lintel.operators.reshape import (
    join_vintages,
    measures_to_columns,
    periods_to_columns,
    union_by_name,
)
from lintel.plans.ingest.slices import SMALL_AREA_TYPES
from lintel.plans.reports.cube_reports import ACTIVITY_MEASURES
from lintel.session import run_concurrently
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import (
    read_codebook,
    read_deliveries,
    read_latest_observations,
)
from lintel.sources.extracts import read_extract, read_extract_cells
from lintel.storage import checkpoint


def pivot_periods(
    spark: SparkSession,
    input_dir: str,
    *,
    first_quarter: str = "2012Q1",
    last_quarter: str = "2024Q2",
    published_headings: bool = False,
) -> DataFrame:
    """Pivot the activity cube to one row per series and one column per quarter."""
    latest_df = read_latest_observations(spark, input_dir, ACTIVITY)
    quarters = QUARTERLY.between(first_quarter, last_quarter)
    return periods_to_columns(
        latest_df, ACTIVITY.dimensions, QUARTERLY, quarters, published_headings
    )


def unpivot_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot both wide extracts to long format, keeping missing observations as explicit nulls."""
    return read_extract_cells(spark, input_dir).select(
        "vintage",
        *APPROVALS.dimensions,
        MONTHLY.label().alias("month"),
        MONTHLY.end_date().alias("month_end"),
        "obs_value",
    )


def pivot_measures(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """Pivot the labelled activity cube to one column for each of its eight measures.

    A value is null if several codes with the same label supply it; with ``strict`` the query fails.
    """
    label_cols = ACTIVITY.series_without("measure")
    latest_df = read_latest_observations(spark, input_dir, ACTIVITY, by=label_cols)
    labelled_df = read_codebook(spark, input_dir).decode(latest_df, label_cols)
    wide_df = measures_to_columns(
        labelled_df, [*label_cols, "period"], ACTIVITY_MEASURES, strict=strict
    )
    return wide_df.select(
        *label_cols, QUARTERLY.label().alias("quarter"), *ACTIVITY_MEASURES
    )


def densify_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand each approvals series to all months in the cube; ``observed`` flags the source rows."""
    deliveries = read_deliveries(spark, input_dir, APPROVALS)
    latest_df = current_figures(deliveries, APPROVALS)
    dense_df = PeriodGrid.of(deliveries).densify(latest_df, APPROVALS.series)
    return dense_df.select(
        *APPROVALS.dimensions, MONTHLY.label().alias("month"), "observed", "obs_value"
    )


def union_slices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union both wide extracts by column name. A series present in both produces two rows."""
    return union_by_name(
        read_extract(spark, input_dir, vintage).select(
            F.lit(vintage).alias("vintage"), "*"
        )
        for vintage in VINTAGES
    )


def merge_vintages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join both wide extracts on their labels, so that a recoded region's history is a single row.

    Within an extract, series with identical labels are merged month by month. If more than one of
    them has a value for a month, that month is set to null and the conflict is quarantined.
    """
    codebook = read_codebook(spark, input_dir)
    label_cols = APPROVALS.dimensions

    def aggregate_by_label(vintage: str) -> DataFrame:
        extract = read_extract(spark, input_dir, vintage).dropDuplicates(
            list(label_cols)
        )
        month_cols = {
            name: quoted_col(name) for name in extract.drop(*label_cols).columns
        }
        value_exprs = [
            F.when(F.count(c) == 1, F.max(c)).alias(name)
            for name, c in month_cols.items()
        ]
        conflicts = true_condition_names(
            {name: F.count(c) > 1 for name, c in month_cols.items()}
        )
        grouped = codebook.decode(extract, label_cols).groupBy(*label_cols)
        return checkpoint(
            grouped.agg(*value_exprs, conflicts.cast("array<string>").alias("clashes"))
        )

    vintage_dfs = run_concurrently(
        spark, *[partial(aggregate_by_label, vintage) for vintage in VINTAGES]
    )
    conflicts_df = union_by_name(
        df.select(*label_cols, F.explode("clashes").alias("month"))
        for df in vintage_dfs
    )
    outputs = OutputStore(spark, output_dir)
    outputs.quarantine("merge_vintages/clashing_cells", conflicts_df)
    old_df, new_df = (df.drop("clashes") for df in vintage_dfs)
    return outputs.table("merge_vintages", join_vintages(old_df, new_df, label_cols))


def small_area_approvals(
    spark: SparkSession,
    input_dir: str,
    *,
    first_month: str = "",
    last_month: str = "",
    published_headings: bool = False,
) -> DataFrame:
    """Return the labelled small-area slices of both vintages, with one column per month.

    A series present in both vintages produces two rows; ``small_area_report`` merges them.
    """
    deliveries = read_deliveries(
        spark,
        input_dir,
        APPROVALS,
        region_type=SA2_REGION_TYPE,
        building_type=SMALL_AREA_TYPES,
        vintage=VINTAGES,
    ).filter(MONTHLY.in_range(first_month, last_month))
    series_cols = [*APPROVALS.series, "vintage"]
    latest_df, periods = run_concurrently(
        spark,
        partial(
            newest_deliveries, deliveries, [*series_cols, "period"], by=series_cols
        ),
        partial(periods_in, deliveries),
    )
    wide_df = periods_to_columns(
        latest_df, series_cols, MONTHLY, periods, published_headings
    )
    codebook = read_codebook(spark, input_dir)
    return codebook.decode(wide_df, APPROVALS.dimensions).select(
        "vintage", *APPROVALS.dimensions, *wide_df.drop(*series_cols).columns
    )
