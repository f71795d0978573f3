"""Scheduled job that refreshes all five CSV reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import DEFAULT_RUN_DATE
from lintel.errors import DataQualityError
from lintel.plans.reports.cube_reports import CUBE_REPORTS, CubeReport
from lintel.plans.reports.publishing import ReportResult, ReportLayout
from lintel.plans.reports.sheet_reports import SHEET_REPORTS
from lintel.session import SMALL_TASKS_CONF, default_settings, run_concurrently
from lintel.sinks.csv_files import read_csv, write_csv
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_codebook
from lintel.sources.tables import create_parameter_table, read_table
from lintel.sources.workbooks import require_due_release

log = logging.getLogger(__name__)

REPORT_METADATA_FILE = "_edition.json"
_SUMMARY_SCHEMA = (
    "report string, row_count bigint, regions bigint, first_period date, last_period date, "
    "year_end_values bigint, year_end_sum double"
)


def refresh_all_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = DEFAULT_RUN_DATE,
    strict: bool = False,
    rebuild: bool = False,
) -> DataFrame:
    """Publish all five reports for a run date and return a summary of each written file.

    All inputs are validated before anything is written. A report replaces its previous version
    only after passing a read-back check, and is then recorded in ``manifest/RUN_DATE``. A rerun
    for the same date skips the reports recorded there, unless ``rebuild`` is set.
    """
    outputs = OutputStore(spark, output_dir)
    manifest = outputs.folder / "manifest" / run_date.isoformat()
    names = [report.layout.name for report in (*CUBE_REPORTS, *SHEET_REPORTS)]
    manifest_entries = {name: manifest.read_note(f"{name}.json") for name in names}
    # A run for another date may have overwritten a report since its manifest entry was written.
    finished = {
        name: entry
        for name, entry in manifest_entries.items()
        if entry
        and not rebuild
        and entry == (outputs.folder / name).read_note(REPORT_METADATA_FILE)
    }

    def refresh_report(name: str) -> dict:
        if name in finished:
            log.info("%s is already published for %s", name, run_date)
            return finished[name]
        result = builders[name]()
        result.quarantine(outputs, strict=strict)
        with outputs.folder.replacing(name) as staging_dir:
            entry = {
                "run_date": run_date.isoformat(),
                **_write_and_verify(result, staging_dir.path),
            }
            staging_dir.write_note(REPORT_METADATA_FILE, entry)
        manifest.retire(f"{name}.json")
        manifest.write_note(f"{name}.json", entry)
        return entry

    with default_settings(spark, SMALL_TASKS_CONF):
        builders = _validate_and_get_builders(spark, input_dir, run_date, finished)
        entries = run_concurrently(
            spark, *[partial(refresh_report, name) for name in names]
        )
    return create_parameter_table(spark, entries, _SUMMARY_SCHEMA)


def _validate_and_get_builders(
    spark: SparkSession, input_dir: str, run_date: date, finished: Collection[str]
) -> dict[str, Callable[[], ReportResult]]:
    """Validate the input tables, due releases and vintages, and return builders by report name."""
    codebook = read_codebook(spark, input_dir)
    files = read_table(spark, input_dir, "workbook_files")
    builders = {}

    def validate_cube(report: CubeReport) -> None:
        cube = read_table(spark, input_dir, report.cube.table)
        snapshot = report.checked_figures(cube, codebook)
        errors = report.log_faults(cube, codebook)
        builders[report.layout.name] = partial(
            report.edition, snapshot, codebook, errors
        )

    for report in SHEET_REPORTS:
        require_due_release(files, report.topic, run_date)
        builders[report.layout.name] = partial(report.edition, files, run_date)
    pending_reports = [
        report for report in CUBE_REPORTS if report.layout.name not in finished
    ]
    run_concurrently(
        spark, *[partial(validate_cube, report) for report in pending_reports]
    )
    return builders


def _write_and_verify(result: ReportResult, path: str) -> dict:
    """Write the CSV, verify its row count and checksum by reading it back, and return a summary."""
    layout = result.layout
    output_df = result.file_rows
    write_csv(output_df, path)
    read_back_df = read_csv(output_df.sparkSession, path, output_df.schema).toDF(
        *layout.headings
    )
    summary = _summarise(read_back_df, layout)
    expected = result.rows.agg(F.count("*"), _checksum(layout).cast("string")).first()
    if (summary["row_count"], summary["checksum"]) != tuple(expected):
        raise DataQualityError(
            f"{layout.name} did not read back as written; it is kept in {path}"
        )
    return summary


def _checksum(layout: ReportLayout) -> Column:
    """Return an order-independent checksum, computed as the sum of the row hashes."""
    return F.sum(F.xxhash64(*layout.headings).cast("decimal(20,0)"))


def _summarise(df: DataFrame, layout: ReportLayout) -> dict:
    value_count = sum(F.count(name) for name in layout.year_ends)
    total = sum(F.coalesce(F.sum(name), F.lit(0.0)) for name in layout.year_ends)
    summary = df.agg(
        F.lit(layout.name).alias("report"),
        F.count("*").alias("row_count"),
        F.count_distinct(F.nullif(F.col(layout.region_column), F.lit(""))).alias(
            "regions"
        ),
        F.min(layout.date_column).cast("string").alias("first_period"),
        F.max(layout.date_column).cast("string").alias("last_period"),
        value_count.alias("year_end_values"),
        F.when(value_count > 0, total).alias("year_end_sum"),
        _checksum(layout).cast("string").alias("checksum"),
    )
    return summary.first().asDict()
