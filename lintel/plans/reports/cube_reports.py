"""The two reports built from coded cubes: building activity and building approvals.

Both key a series by its labels, so a region keeps its history when its code changes. As a result,
two codes can map to the same key; the value is then set to null and the conflict is quarantined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import ACTIVITY, APPROVALS, VINTAGES, Cube
from lintel.errors import MissingInputError
from lintel.functions.codes import matches_series_key
from lintel.functions.periods import MONTHLY, QUARTERLY
from lintel.operators.codebook import CodeBook
from lintel.operators.figures import (
    DELIVERY_ORDER,
    has_valid_period,
    filter_valid_deliveries,
)
from lintel.operators.grid import PeriodGrid
from lintel.operators.ordering import asc_nulls_last, add_row_numbers
from lintel.operators.reshape import measures_to_columns
from lintel.plans.reports.publishing import ReportResult, ReportLayout
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_codebook
from lintel.sources.extracts import read_extract_as_deliveries
from lintel.sources.replies import reply_deliveries, reply_faults, stage_replies
from lintel.sources.tables import read_all_messages, read_table
from lintel.storage import checkpoint

ROW_INDEX = "row_index"

# Output column name -> measure code.
ACTIVITY_MEASURES = {
    "work_done": "M1",
    "work_yet_to_be_done": "M2",
    "work_commenced": "M3",
    "work_completed": "M4",
    "work_under_construction": "M5",
    "dwelling_units_commenced": "M6",
    "dwelling_units_completed": "M7",
    "dwelling_units_under_construction": "M8",
}
APPROVALS_MEASURES = {
    "dwelling_units": "1",
    "building_jobs_value": "2",
    "building_jobs": "3",
}

# Each report's columns in output order, mapped to the CSV headings that consumers expect.
ACTIVITY_HEADINGS = {
    "state": "State",
    "price_adjustment": "Price Adjustment",
    "building_work_type": "Building Work Type",
    "sector": "Sector",
    "building_type": "Building Type",
    "adjustment_type": "Adjustment Type",
    "quarter": "Quarter",
    "dwelling_units_commenced": "Dwelling Units Commenced",
    "dwelling_units_completed": "Dwelling Units Completed",
    "dwelling_units_under_construction": "Dwelling Units Under Construction",
    "work_commenced": "Work Commenced",
    "work_completed": "Work Completed",
    "work_done": "Work Done",
    "work_under_construction": "Work Under Construction",
    "work_yet_to_be_done": "Work Yet to be Done",
    "year_end_dwelling_units_commenced": "Year-End Dwelling Units Commenced",
    "year_end_dwelling_units_completed": "Year-End Dwelling Units Completed",
    "year_end_dwelling_units_under_construction": "Year-End Dwelling Units Under Construction",
    "year_end_work_done": "Year-End Work Done During Quarter",
    "year_end_work_yet_to_be_done": "Year-End Work Yet To Be Done",
    "year_end_work_commenced": "Year-End Work Commenced",
    "year_end_work_completed": "Year-End Work Completed",
    "year_end_work_under_construction": "Year-End Work Under Construction",
    "quarter_time": "Quarter Time",
}
APPROVALS_HEADINGS = {
    ROW_INDEX: ROW_INDEX,
    "state": "State",
    "region_type": "Region Type",
    "building_work_type": "Building Work Type",
    "sector": "Sector",
    "building_type": "Building Type",
    "month": "Month",
    "building_jobs": "Building Jobs",
    "dwelling_units": "Dwelling Units",
    "building_jobs_value": "Building Jobs Value",
    "year_end_dwelling_units": "Year-End Dwelling Units",
    "year_end_building_jobs_value": "Year-End Building Jobs Value",
    "month_time": "Month Time",
}


@dataclass(frozen=True)
class ReportSnapshot:
    """A report's checkpointed latest observations, with the periods and source vintages found."""

    rows: DataFrame
    periods: list[int]
    vintages: list[str]


@dataclass(frozen=True)
class CubeReport:
    """A report over the series of a cube that match a series key and the required labels."""

    layout: ReportLayout
    cube: Cube
    measures: Mapping[str, str]
    series_key: str | None = None
    required_labels: Mapping[str, str] = field(default_factory=dict)
    required_vintages: tuple[str, ...] = ()
    headed_by_label: tuple[str, ...] = ()
    blanks_claim: bool = True

    def select(self, df: DataFrame, codebook: CodeBook) -> DataFrame:
        """Filter coded rows to this report's series."""
        if self.series_key is not None:
            df = df.filter(matches_series_key(self.series_key, self.cube.dimensions))
        return codebook.lists.where_labelled(df, self.required_labels)

    def deliveries(self, log_df: DataFrame, codebook: CodeBook) -> DataFrame:
        """Return the deliveries for this report's series that have a valid period."""
        return filter_valid_deliveries(self.select(log_df, codebook), self.cube)

    def figures(
        self,
        deliveries_df: DataFrame,
        vintages: Sequence[str] = (),
        extra_aggs: Sequence[Column] = (),
    ) -> ReportSnapshot:
        """Keep the latest delivery per key and detect which ``vintages`` occur, in a single scan.

        Map-side partial aggregation stops frequently refetched keys from inflating the shuffle.
        ``extra_aggs`` are additional aggregates to compute per key. Without them, the report's
        measures are packed into one row per series and period for the shuffle and checkpoint.
        """
        measure = F.col("measure")
        packed_codes = [] if extra_aggs else sorted({*self.measures.values()})
        is_unpacked = ~measure.isin(packed_codes).eqNullSafe(True)
        latest_aggs = [
            F.max_by(
                F.struct(measure, "obs_value"),
                F.when(condition, F.struct(*DELIVERY_ORDER)),
            )
            for condition in (is_unpacked, *(measure == code for code in packed_codes))
        ]
        vintage_flags = {
            f"_in_{index}": F.col("vintage") == name
            for index, name in enumerate(vintages)
        }
        key_cols = [*self.cube.series_without("measure"), "period"]
        grouped = deliveries_df.groupBy(
            *key_cols, F.when(is_unpacked, measure).alias("_apart")
        )
        vintage_aggs = [
            F.max(vintage_flags[flag]).alias(flag) for flag in vintage_flags
        ]
        packed_df = checkpoint(
            grouped.agg(
                F.array(*latest_aggs).alias("_measures"), *vintage_aggs, *extra_aggs
            )
        )
        periods, *vintage_mask = packed_df.agg(
            F.collect_set("period"), *map(F.max, vintage_flags)
        ).first()
        latest_df = (
            packed_df.withColumn("_figure", F.explode("_measures"))
            .filter(F.isnotnull("_figure"))
            .select("*", "_figure.*")
            .drop("_apart", "_measures", "_figure")
        )
        return ReportSnapshot(
            latest_df, periods, list(compress(vintages, vintage_mask))
        )

    def checked_figures(
        self, log_df: DataFrame, codebook: CodeBook, *extra_aggs: Column
    ) -> ReportSnapshot:
        """Build a snapshot from the log; raise if a missing vintage would truncate the history."""
        snapshot = self.figures(
            self.deliveries(log_df, codebook), self.required_vintages, extra_aggs
        )
        for vintage in self.required_vintages:
            if vintage not in snapshot.vintages:
                raise MissingInputError(
                    f"{self.cube.table} has no rows of vintage {vintage} for {self.layout.name}"
                )
        return snapshot

    def log_faults(self, log_df: DataFrame, codebook: CodeBook) -> dict[str, DataFrame]:
        """Return this report's log rows that have an invalid period, keyed by error type."""
        return {
            "invalid_periods": self.select(log_df, codebook).filter(
                ~has_valid_period(self.cube)
            )
        }

    def cells(self, figures: DataFrame, codebook: CodeBook) -> DataFrame:
        """Decode labels and pivot measures to columns, one row per series and observed period."""
        labels = self.layout.labels
        labelled_df = codebook.decode(figures, labels.values()).select(
            *[F.col(source).alias(name) for name, source in labels.items()],
            "period",
            "measure",
            "obs_value",
        )
        key_cols = [*labels, "period"]
        return measures_to_columns(
            labelled_df, key_cols, self.measures, blanks_claim=self.blanks_claim
        )

    def rows(
        self, figures: ReportSnapshot, codebook: CodeBook, *, to_sort: bool = False
    ) -> DataFrame:
        """Build the unsorted report rows, including intermediate columns.

        With ``to_sort``, rows are range-partitioned by series before the totals are computed, so a
        later sort can reuse the partitioning.
        """
        series_cols = list(self.layout.labels)
        pivoted_df = self.cells(figures.rows, codebook)
        if to_sort:
            pivoted_df = pivoted_df.repartitionByRange(*asc_nulls_last(series_cols))
        dense_df = PeriodGrid.listing(figures.periods).densify_with_totals(
            pivoted_df, series_cols, self.layout.year_ends, self.cube.frequency.per_year
        )
        return self.layout.with_period_columns(dense_df)

    def edition(
        self,
        figures: ReportSnapshot,
        codebook: CodeBook,
        faults: Mapping[str, DataFrame],
    ) -> ReportResult:
        """Materialize the report once for both the CSV and the quarantine output."""
        layout = self._layout_for(codebook)
        sort_cols = [*layout.labels, "period"]
        report_df = self.rows(figures, codebook, to_sort=True)
        if ROW_INDEX in layout.headings:
            report_df = add_row_numbers(report_df, sort_cols, ROW_INDEX)
        else:
            report_df = checkpoint(report_df.orderBy(*asc_nulls_last(sort_cols)))
        conflicts_df = report_df.select(
            *layout.labels, layout.frequency.unit, F.explode("clashes").alias("measure")
        )
        return ReportResult(
            layout,
            report_df.select(*layout.headings),
            {**faults, "clashing_cells": conflicts_df},
        )

    def _layout_for(self, codebook: CodeBook) -> ReportLayout:
        headings = dict(self.layout.headings)
        for name in self.headed_by_label:
            headings[name] = (
                codebook.lists.label("measure", self.measures[name]) or headings[name]
            )
        return replace(self.layout, headings=headings)


ACTIVITY_REPORT = CubeReport(
    ReportLayout(
        "activity_report",
        QUARTERLY,
        labels={
            "state": "region",
            "price_adjustment": "price_adj",
            "building_work_type": "bld_work_type",
            "sector": "sector_own",
            "building_type": "type_bldg",
            "adjustment_type": "tsest",
        },
        figures=tuple(ACTIVITY_MEASURES),
        headings=ACTIVITY_HEADINGS,
    ),
    ACTIVITY,
    ACTIVITY_MEASURES,
    required_labels={"price_adj": "Current Prices", "tsest": "Original"},
)

APPROVALS_REPORT = CubeReport(
    ReportLayout(
        "approvals_report",
        MONTHLY,
        labels={
            "state": "region",
            "region_type": "region_type",
            "building_work_type": "work_type",
            "sector": "sector",
            "building_type": "building_type",
        },
        figures=tuple(APPROVALS_MEASURES),
        headings=APPROVALS_HEADINGS,
    ),
    APPROVALS,
    APPROVALS_MEASURES,
    # Total buildings and the residential types, at national and state level.
    series_key="...TOT+110+120+121+122+130+131+132+133+134+150.AUS+STE.",
    required_vintages=VINTAGES,
    # Use this measure's label as the heading, since it states the value threshold for a job.
    headed_by_label=("building_jobs",),
)

CUBE_REPORTS = (ACTIVITY_REPORT, APPROVALS_REPORT)


def activity_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish eight quarterly activity measures at current prices, with rolling annual totals.

    Invalid periods and conflicting values are quarantined; with ``strict`` they fail the run.
    """
    return _publish(ACTIVITY_REPORT, spark, input_dir, output_dir, strict)


def approvals_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish monthly national and state approvals, with rolling annual totals and row numbers.

    The report spans both vintages. Invalid periods and conflicting values are quarantined; with
    ``strict`` they fail the run.
    """
    return _publish(APPROVALS_REPORT, spark, input_dir, output_dir, strict)


def activity_report_from_replies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish the activity report directly from API responses, when no cube table exists yet.

    If several responses contain the same key, the most recently received one takes precedence.
    """
    messages_df = read_table(spark, input_dir, "cube_messages")
    return _publish_from_responses(
        ACTIVITY_REPORT, messages_df, input_dir, output_dir, strict
    )


def approvals_report_from_replies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish the approvals report directly from API responses, using the vintages they contain.

    Reads ``cube_messages`` and, if present, ``state_messages``. If several responses contain the
    same key, the most recently received one takes precedence.
    """
    messages_df = read_all_messages(spark, input_dir)
    return _publish_from_responses(
        APPROVALS_REPORT, messages_df, input_dir, output_dir, strict
    )


def approvals_report_from_extracts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish the approvals report from the two wide-format extracts, when only those are kept.

    If both extracts contain the same codes and month, the newer one takes precedence. Extracts are
    padded with empty cells, so only non-null values can conflict.
    """
    report = replace(APPROVALS_REPORT, blanks_claim=False)
    codebook = read_codebook(spark, input_dir)
    deliveries_df = report.select(
        read_extract_as_deliveries(spark, input_dir), codebook
    )
    result = report.edition(report.figures(deliveries_df), codebook, faults={})
    return result.publish(OutputStore(spark, output_dir), strict=strict)


def build_cube_report_rows(
    spark: SparkSession, input_dir: str, report: CubeReport
) -> DataFrame:
    """Build a report's rows for downstream use, without sorting or publishing them."""
    codebook = read_codebook(spark, input_dir)
    log_df = read_table(spark, input_dir, report.cube.table)
    return report.rows(report.figures(report.deliveries(log_df, codebook)), codebook)


def _publish(
    report: CubeReport,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    log_df = read_table(spark, input_dir, report.cube.table)
    codebook = read_codebook(spark, input_dir)
    snapshot = report.checked_figures(log_df, codebook)
    result = report.edition(snapshot, codebook, report.log_faults(log_df, codebook))
    return result.publish(OutputStore(spark, output_dir), strict=strict)


def _publish_from_responses(
    report: CubeReport,
    messages_df: DataFrame,
    input_dir: str,
    output_dir: str | None,
    strict: bool,
) -> DataFrame:
    spark = messages_df.sparkSession
    codebook = read_codebook(spark, input_dir)
    staged_df = stage_replies(messages_df)
    snapshot = report.figures(
        report.select(reply_deliveries(staged_df, report.cube), codebook)
    )
    if not snapshot.periods:
        raise MissingInputError(
            f"{input_dir} holds no usable reply for {report.layout.name}"
        )
    errors = {"malformed_replies": reply_faults(staged_df, [report.cube])}
    result = report.edition(snapshot, codebook, errors)
    return result.publish(OutputStore(spark, output_dir), strict=strict)
