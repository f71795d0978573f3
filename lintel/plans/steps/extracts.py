"""Presentation steps: filtering by label, renaming columns, sorting and writing CSV."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import ACTIVITY, DEFAULT_RUN_DATE
from lintel.functions.codes import series_code
from lintel.functions.periods import QUARTERLY
from lintel.operators.figures import current_figures
from lintel.operators.ordering import add_row_numbers
from lintel.operators.presentation import rename_to_headings
from lintel.operators.sheets import CELL_KEY
from lintel.plans.reports.cube_reports import ACTIVITY_REPORT, ROW_INDEX
from lintel.plans.reports.sheet_reports import (
    DEMOLITIONS_REPORT,
    build_sheet_report_rows,
)
from lintel.plans.steps.sheets import unpivot_series
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_codebook
from lintel.sources.tables import read_table

_LABELS = ACTIVITY_REPORT.layout.labels


def filter_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return original (unadjusted) activity at current prices as a labelled long-format extract."""
    codebook = read_codebook(spark, input_dir)
    deliveries = ACTIVITY_REPORT.deliveries(
        read_table(spark, input_dir, ACTIVITY.table), codebook
    )
    latest_df = current_figures(deliveries, ACTIVITY, by=["region"])
    coded_df = latest_df.withColumn("series_code", series_code(ACTIVITY.dimensions))
    return codebook.decode(coded_df, ACTIVITY.dimensions).select(
        *[F.col(source).alias(name) for name, source in _LABELS.items()],
        "measure",
        "series_code",
        QUARTERLY.label().alias("quarter"),
        "obs_value",
    )


def rename_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename the activity extract's columns to the report headings, where one is defined."""
    return rename_to_headings(
        filter_labels(spark, input_dir), ACTIVITY_REPORT.layout.headings
    )


def sort_by_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort the activity extract by labels and quarter, nulls last, and add a zero-based index."""
    extract = filter_labels(spark, input_dir)
    sort_cols = [*_LABELS, "measure", "series_code", "quarter"]
    return add_row_numbers(extract, sort_cols, ROW_INDEX).select(
        ROW_INDEX, *extract.columns
    )


def sort_by_period(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort the unpivoted archived sheets by quarter and cell key, and add a zero-based index."""
    df = unpivot_series(spark, input_dir)
    return add_row_numbers(df, ["quarter", *CELL_KEY], ROW_INDEX).select(
        ROW_INDEX, *df.columns
    )


def project_report(
    spark: SparkSession, input_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the demolitions report with its output columns and headings, without publishing it."""
    headings = DEMOLITIONS_REPORT.layout.headings
    df = build_sheet_report_rows(spark, input_dir, DEMOLITIONS_REPORT, run_date)
    return rename_to_headings(df.select(*headings), headings)


def write_report_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the activity extract as CSV and return the data read back from it."""
    return OutputStore(spark, output_dir).csv(
        "activity_extract", filter_labels(spark, input_dir)
    )


def write_indexed_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the activity extract as a sorted, indexed CSV and return the data read back from it."""
    df = sort_by_series(spark, input_dir)
    return OutputStore(spark, output_dir).csv("activity_extract_numbered", df)
