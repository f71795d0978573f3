"""The three reports built from time-series workbooks.

Each report reads the single release that is due on its run date. If that release has not arrived,
the job fails rather than publish stale data under a new date.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import (
    DEFAULT_RUN_DATE,
    DEMOLITIONS_TOPIC,
    DWELLINGS_NOT_COMMENCED_TOPIC,
    VALUE_NOT_COMMENCED_TOPIC,
    Topic,
)
from lintel.functions.headers import TOTAL_WORK
from lintel.functions.periods import QUARTERLY
from lintel.operators.ordering import asc_nulls_last
from lintel.operators.presentation import with_constant_columns
from lintel.operators.reshape import resolve_unique_values, union_by_name
from lintel.operators.sheets import (
    labelled_headers,
    series_to_rows,
    find_invalid_content,
)
from lintel.operators.trailing import with_rolling_row_totals
from lintel.plans.reports.publishing import ReportResult, ReportLayout
from lintel.session import run_concurrently
from lintel.sinks.outputs import OutputStore
from lintel.sources.tables import read_table
from lintel.sources.workbooks import (
    decode_due_release,
    find_unreadable_files,
    workbook_cells,
)
from lintel.storage import checkpoint

log = logging.getLogger(__name__)

# Default labels for dimensions that are not specified in a sheet's headers.
IMPLIED_LABELS = {
    "region_type": "States and Territories",
    "building_work_type": TOTAL_WORK,
    "sector": "Total Sector",
    "price_adjustment": "Current Prices",
    "adjustment_type": "Original",
}

# Each report's columns in output order, mapped to the headings that downstream consumers expect.
DEMOLITIONS_HEADINGS = {
    "region": "Region",
    "region_type": "Region Type",
    "building_work_type": "Building Work Type",
    "sector": "Sector",
    "building_type": "Building Type",
    "quarter": "Quarter",
    "dwelling_units": "Dwelling Units Approved for Demolition",
    "year_end_dwelling_units": "Year-End Dwelling Units Approved for Demolition",
    "quarter_time": "Quarter Time",
}
VALUE_NOT_COMMENCED_HEADINGS = {
    "state": "State",
    "region_type": "Region Type",
    "building_work_type": "Building Work Type",
    "sector": "Sector",
    "building_type": "Building Type",
    "price_adjustment": "Price Adjustment",
    "adjustment_type": "Adjustment Type",
    "quarter": "Quarter",
    "work_value": "Value of work not yet commenced",
    "year_end_work_value": "Year-End Value of Work Not Yet Commenced",
    "quarter_time": "Quarter Time",
}
DWELLINGS_NOT_COMMENCED_HEADINGS = {
    "state": "State",
    "region_type": "Region Type",
    "building_work_type": "Building Work Type",
    "sector": "Sector",
    "building_type": "Building Type",
    "adjustment_type": "Adjustment Type",
    "quarter": "Quarter",
    "price_adjustment": "Price Adjustment",
    "dwelling_units": "Dwelling Units Not Yet Commenced",
    "year_end_dwelling_units": "Year-End Dwelling Units Not Yet Commenced",
    "quarter_time": "Quarter Time",
}


@dataclass(frozen=True)
class SheetReport:
    """A report built from one topic's workbooks, optionally filtered to a single ``measure``."""

    layout: ReportLayout
    topic: Topic
    measure: str | None = None

    @property
    def constants(self) -> Mapping[str, str]:
        """Constant values for the label columns that are not parsed from the headers."""
        return {
            name: label
            for name, label in IMPLIED_LABELS.items()
            if name in self.layout.headings and name not in self.layout.labels
        }

    def headers(self, cells: DataFrame) -> DataFrame:
        """Return the labelled headers of this report's series."""
        headers = labelled_headers(cells.filter(F.col("topic") == self.topic.name))
        return (
            headers
            if self.measure is None
            else headers.filter(F.col("measure") == self.measure)
        )

    def rows(self, cells: DataFrame) -> DataFrame:
        """Build unsorted report rows from one release's cells, including intermediate columns."""
        layout = self.layout
        series_cols = list(self.layout.labels)
        labels = [F.col(field).alias(name) for name, field in layout.labels.items()]
        long_df = series_to_rows(
            cells, self.headers(cells).select("file_id", "col_no", *labels)
        )
        values_df = resolve_unique_values(
            long_df, [*series_cols, "period"], F.max("file_id").alias("file_id")
        )
        renamed_df = values_df.withColumnRenamed("obs_value", layout.figures[0])
        totals_df = with_rolling_row_totals(
            renamed_df, series_cols, layout.year_ends, QUARTERLY.per_year
        )
        return layout.with_period_columns(
            with_constant_columns(totals_df, self.constants)
        )

    def edition(self, files: DataFrame, run_date: date) -> ReportResult:
        """Build the report, checkpointed so that the CSV and quarantine share one computation."""
        decoded_df = decode_due_release(files, self.topic, run_date)
        sort_cols = asc_nulls_last(["period", *self.layout.labels])
        cells = workbook_cells(decoded_df)
        report_df, invalid_df = run_concurrently(
            files.sparkSession,
            lambda: checkpoint(self.rows(cells).orderBy(*sort_cols)),
            lambda: checkpoint(_find_invalid_input(decoded_df)),
        )
        if report_df.isEmpty():
            log.warning(
                "%s is empty: no due workbook has a series for it", self.layout.name
            )
        errors = {"sheet_faults": self._faults(invalid_df, report_df)}
        return ReportResult(
            self.layout, report_df.select(*self.layout.headings), errors
        )

    def _faults(self, invalid_df: DataFrame, report_df: DataFrame) -> DataFrame:
        key_json = F.to_json(F.struct(*self.layout.labels, "quarter"))
        duplicates_df = report_df.filter(F.col("claims") > 1).select(
            "file_id", F.lit("given_twice").alias("fault"), key_json.alias("text")
        )
        errors_df = union_by_name([invalid_df, duplicates_df])
        return errors_df.select(
            "file_id", "row_no", "col_no", "fault", F.col("text").alias("detail")
        )


DEMOLITIONS_REPORT = SheetReport(
    ReportLayout(
        "demolitions_report",
        QUARTERLY,
        labels={"region": "region", "building_type": "building_type"},
        figures=("dwelling_units",),
        headings=DEMOLITIONS_HEADINGS,
    ),
    DEMOLITIONS_TOPIC,
)

VALUE_NOT_COMMENCED_REPORT = SheetReport(
    ReportLayout(
        "value_not_commenced_report",
        QUARTERLY,
        labels={"state": "region", "building_type": "building_type"},
        figures=("work_value",),
        headings=VALUE_NOT_COMMENCED_HEADINGS,
    ),
    VALUE_NOT_COMMENCED_TOPIC,
    measure="Value of work not yet commenced",
)

DWELLINGS_NOT_COMMENCED_REPORT = SheetReport(
    ReportLayout(
        "dwellings_not_commenced_report",
        QUARTERLY,
        labels={
            "state": "region",
            "building_work_type": "work_type",
            "building_type": "building_type",
        },
        figures=("dwelling_units",),
        headings=DWELLINGS_NOT_COMMENCED_HEADINGS,
    ),
    DWELLINGS_NOT_COMMENCED_TOPIC,
)

SHEET_REPORTS = (
    DEMOLITIONS_REPORT,
    VALUE_NOT_COMMENCED_REPORT,
    DWELLINGS_NOT_COMMENCED_REPORT,
)


def demolitions_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Publish quarterly dwellings approved for demolition, with trailing-year totals.

    Unreadable files, undated rows, non-numeric values and duplicate observations are quarantined;
    with ``strict`` they fail the run.
    """
    return _publish(DEMOLITIONS_REPORT, spark, input_dir, output_dir, run_date, strict)


def value_not_commenced_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Quarterly value of approved work not yet commenced, with trailing-year totals.

    Faults are handled as in :func:`demolitions_report`.
    """
    return _publish(
        VALUE_NOT_COMMENCED_REPORT, spark, input_dir, output_dir, run_date, strict
    )


def dwellings_not_commenced_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    strict: bool = False,
) -> DataFrame:
    """Publish quarterly approved dwellings not yet commenced by work type, with trailing-year totals.

    Invalid input is handled as in :func:`demolitions_report`.
    """
    return _publish(
        DWELLINGS_NOT_COMMENCED_REPORT, spark, input_dir, output_dir, run_date, strict
    )


def build_sheet_report_rows(
    spark: SparkSession, input_dir: str, report: SheetReport, run_date: date
) -> DataFrame:
    """Build a report's rows for downstream processing, without sorting or publishing them."""
    files = read_table(spark, input_dir, "workbook_files")
    return report.rows(
        workbook_cells(decode_due_release(files, report.topic, run_date))
    )


def _find_invalid_input(decoded_df: DataFrame) -> DataFrame:
    unreadable_df = find_unreadable_files(decoded_df).select(
        "file_id",
        F.lit("unreadable_file").alias("fault"),
        F.col("reason").alias("text"),
    )
    return union_by_name(
        [find_invalid_content(workbook_cells(decoded_df)), unreadable_df]
    )


def _publish(
    report: SheetReport,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_date: date,
    strict: bool,
) -> DataFrame:
    files = read_table(spark, input_dir, "workbook_files")
    return report.edition(files, run_date).publish(
        OutputStore(spark, output_dir), strict=strict
    )
