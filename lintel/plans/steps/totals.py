"""Standalone trailing-year totals for full cubes (by dimension code) and the workbook archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lintel.operators.figures import current_figures
from lintel.operators.grid import PeriodGrid
from lintel.operators.reshape import measures_to_columns
from lintel.plans.reports.backfill import sheet_totals
from lintel.plans.reports.cube_reports import (
    ACTIVITY_REPORT,
    APPROVALS_REPORT,
    CubeReport,
)
from lintel.sources.cubes import read_deliveries
from lintel.sources.workbooks import read_archived_cells


def trailing_4q_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute rolling four-quarter totals of the eight activity measures per code combination."""
    return _compute_totals_by_code(spark, input_dir, ACTIVITY_REPORT)


def trailing_12m_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute rolling twelve-month totals of approved dwellings and value per code combination."""
    return _compute_totals_by_code(spark, input_dir, APPROVALS_REPORT)


def trailing_4q_series(
    spark: SparkSession, input_dir: str, *, min_values: int = 4
) -> DataFrame:
    """Compute rolling four-quarter totals per archived series, given at least ``min_values`` values."""
    return sheet_totals(read_archived_cells(spark, input_dir), min_values)


def _compute_totals_by_code(
    spark: SparkSession, input_dir: str, report: CubeReport
) -> DataFrame:
    frequency = report.cube.frequency
    total_cols = report.layout.year_ends
    series_cols = report.cube.series_without("measure")
    deliveries = read_deliveries(spark, input_dir, report.cube)
    latest_df = current_figures(deliveries, report.cube, by=series_cols)
    wide_df = measures_to_columns(latest_df, [*series_cols, "period"], report.measures)
    dense_df = PeriodGrid.of(deliveries).densify_with_totals(
        wide_df, series_cols, total_cols, frequency.per_year
    )
    return dense_df.select(
        *series_cols, frequency.label().alias(frequency.unit), *total_cols
    )
