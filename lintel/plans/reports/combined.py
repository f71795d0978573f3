"""Tables that combine several of the five reports."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import ALL_SECTORS, DEFAULT_RUN_DATE, TOTAL
from lintel.functions.codes import matches_codes
from lintel.functions.columns import all_of, all_not_null
from lintel.functions.headers import TOTAL_BUILDINGS, TOTAL_WORK
from lintel.functions.periods import QUARTERLY
from lintel.functions.text import replace_exact
from lintel.plans.reports.cube_reports import (
    ACTIVITY_REPORT,
    CUBE_REPORTS,
    CubeReport,
    build_cube_report_rows,
)
from lintel.plans.reports.publishing import ReportLayout
from lintel.plans.reports.sheet_reports import (
    DWELLINGS_NOT_COMMENCED_REPORT,
    SHEET_REPORTS,
    VALUE_NOT_COMMENCED_REPORT,
    SheetReport,
    build_sheet_report_rows,
)
from lintel.session import run_concurrently
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_dimension_code_lists


def unified_report_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Combine all five reports into a long fact table with conformed building types and end dates.

    The workbook building type "Total" is mapped to the equivalent cube label. Building types still
    missing from the dimension are written to the ``unlisted_building_types`` table.
    """
    code_lists = read_dimension_code_lists(spark, input_dir)
    conformed_type = replace_exact(
        "building_type", TOTAL_BUILDINGS, code_lists.label("building_type", TOTAL)
    )

    def build_cube_facts(report: CubeReport) -> DataFrame:
        return _to_fact_rows(
            build_cube_report_rows(spark, input_dir, report), report.layout
        )

    def build_sheet_facts(report: SheetReport) -> DataFrame:
        report_df = build_sheet_report_rows(spark, input_dir, report, run_date)
        return _to_fact_rows(report_df, report.layout).withColumn(
            "building_type", conformed_type
        )

    partition_builders = {
        report.layout.name: partial(build_cube_facts, report) for report in CUBE_REPORTS
    }
    partition_builders |= {
        report.layout.name: partial(build_sheet_facts, report)
        for report in SHEET_REPORTS
    }
    outputs = OutputStore(spark, output_dir)
    facts_df = outputs.table_in_parts("report_facts", "report", partition_builders)
    type_counts_df = facts_df.groupBy("report", "building_type").agg(
        F.count("*").alias("facts")
    )
    join_condition = F.col("building_type") == F.col("label")
    unmatched_df = type_counts_df.join(
        code_lists.of("building_type"), join_condition, "left_anti"
    )
    outputs.table("unlisted_building_types", unmatched_df)
    return facts_df


def backlog_cover(
    spark: SparkSession, input_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Express each state's backlog of approved but uncommenced work in quarters of commencements.

    The commencement rate is averaged over the trailing year to smooth out seasonality.
    """

    def read_backlog(report: SheetReport, output_col: str) -> DataFrame:
        report_df = build_sheet_report_rows(spark, input_dir, report, run_date)
        is_total = matches_codes(
            building_type=TOTAL_BUILDINGS, building_work_type=TOTAL_WORK
        )
        measure = F.col(report.layout.figures[0]).alias(output_col)
        return report_df.filter(is_total & F.col("state").isNotNull()).select(
            "state", "period", measure
        )

    dwellings_df, value_df, commencements_df = run_concurrently(
        spark,
        partial(read_backlog, DWELLINGS_NOT_COMMENCED_REPORT, "waiting_dwellings"),
        partial(read_backlog, VALUE_NOT_COMMENCED_REPORT, "waiting_value"),
        partial(_read_total_commencements, spark, input_dir),
    )
    join_keys = ["state", "period"]
    backlog_df = dwellings_df.join(value_df, join_keys, "full").join(
        commencements_df, join_keys, "left"
    )
    quarters_per_year = F.lit(QUARTERLY.per_year)
    return backlog_df.select(
        "state",
        QUARTERLY.label().alias("quarter"),
        "waiting_dwellings",
        "waiting_value",
        "year_end_dwellings_commenced",
        "year_end_value_commenced",
        F.try_divide(
            quarters_per_year * F.col("waiting_dwellings"),
            "year_end_dwellings_commenced",
        ).alias("dwelling_cover_quarters"),
        F.try_divide(
            quarters_per_year * F.col("waiting_value"), "year_end_value_commenced"
        ).alias("value_cover_quarters"),
    )


def _read_total_commencements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rolling annual commencements per state across all sectors, work and building types."""
    code_lists = read_dimension_code_lists(spark, input_dir)
    source_cols = ACTIVITY_REPORT.layout.labels
    total_codes = {
        "sector": ALL_SECTORS,
        "building_work_type": TOTAL,
        "building_type": TOTAL,
    }
    is_total = all_of(
        F.col(name) == F.lit(code_lists.label(source_cols[name], code))
        for name, code in total_codes.items()
    )
    totals_df = build_cube_report_rows(spark, input_dir, ACTIVITY_REPORT).filter(
        is_total
    )
    return totals_df.select(
        "state",
        "period",
        F.col("year_end_dwelling_units_commenced").alias(
            "year_end_dwellings_commenced"
        ),
        F.col("year_end_work_commenced").alias("year_end_value_commenced"),
    )


def _to_fact_rows(report_df: DataFrame, layout: ReportLayout) -> DataFrame:
    """Unpivot a report to one row per non-null measure, dropping rows with a missing label."""
    totals_by_measure = {
        measure: F.col(total_col) for total_col, measure in layout.year_ends.items()
    }
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("obs_value"),
            totals_by_measure.get(measure, F.lit(None).cast("double")).alias(
                "year_end"
            ),
        )
        for measure in layout.figures
    ]
    region_type = (
        F.col("region_type") if "region_type" in layout.headings else F.lit(None)
    )
    return (
        report_df.filter(all_not_null(layout.labels))
        .select(
            F.col(layout.region_column).alias("region"),
            region_type.cast("string").alias("region_type"),
            "building_work_type",
            "sector",
            "building_type",
            F.col(layout.date_column).alias("period_end"),
            F.inline(F.array(*measure_structs)),
        )
        .filter(F.col("obs_value").isNotNull())
    )
