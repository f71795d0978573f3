"""Workbook ingestion and release selection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import TOPICS, Topic
from lintel.session import default_settings, run_concurrently
from lintel.sinks.outputs import OutputStore
from lintel.sources.tables import BINARY_READ_CONF, create_parameter_table, read_table
from lintel.sources.workbooks import (
    get_latest_downloads,
    decode_data_sheets,
    find_unreadable_files,
)
from lintel.storage import checkpoint

RUN_DATES = (
    date(2024, 4, 30),
    date(2024, 8, 31),
    date(2024, 10, 31),
    date(2024, 12, 15),
    date(2025, 1, 1),
)


def scan_workbook_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the data sheets of all workbooks into a single table of typed cells.

    Unreadable files are quarantined with the error reason and do not fail the job.
    """
    decoded = decode_data_sheets(read_table(spark, input_dir, "workbook_files"))
    cell_type = (
        F.when(F.col("text_value").isNotNull(), "text")
        .when(F.col("date_value").isNotNull(), "date")
        .otherwise("number")
    )
    release_key = ["topic", "release_name"]
    value_columns = ["text_value", "date_value", "number_value"]
    cells = decoded.filter(F.col("fault").isNull()).select(
        "file_id",
        "row_no",
        "col_no",
        cell_type.alias("kind"),
        *value_columns,
        *release_key,
    )
    outputs = OutputStore(spark, output_dir)
    table, _ = run_concurrently(
        spark,
        partial(
            outputs.table,
            "workbook_cells",
            cells.hint("rebalance", *release_key),
            release_key,
        ),
        partial(outputs.quarantine, "workbook_cells", find_unreadable_files(decoded)),
    )
    return table.drop(*release_key)


def select_due_releases(
    spark: SparkSession, input_dir: str, *, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Return the release due for each topic and run date, with the files to read for it.

    A missing release yields one row with null file columns, with no fallback to another release.
    """
    return select_due_release_files(
        read_table(spark, input_dir, "workbook_files"), TOPICS, run_dates
    )


def select_due_release_files(
    files: DataFrame, topics: Sequence[Topic], run_dates: Sequence[date]
) -> DataFrame:
    """Return the latest download for each run date, topic and volume of the due release."""
    due_releases = [
        {
            "run_date": run_date,
            "topic": topic.name,
            "release_name": topic.release_due(run_date),
        }
        for run_date in sorted(set(run_dates))
        for topic in topics
    ]
    schedule = create_parameter_table(
        files.sparkSession,
        due_releases,
        "run_date date, topic string, release_name string",
    )
    due_files = files.filter(
        F.col("release_name").isin(
            [release["release_name"] for release in due_releases]
        )
    )
    files_with_size = due_files.withColumn(
        "size_bytes", F.length("file_bytes").cast("bigint")
    )
    with default_settings(files.sparkSession, BINARY_READ_CONF):
        volumes = checkpoint(get_latest_downloads(files_with_size, ["size_bytes"]))
    release_key = ["topic", "release_name"]
    # Use an inner and an anti join: an outer join would shuffle all of a release's volumes to one task.
    available = volumes.join(F.broadcast(schedule), release_key)
    missing = schedule.join(
        volumes.select(*release_key).distinct(), release_key, "left_anti"
    )
    return available.unionByName(missing, allowMissingColumns=True).select(
        "run_date", *release_key, "file_path", "file_id", "size_bytes"
    )
