"""Steps that parse periods and select releases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import ACTIVITY, APPROVALS, CUBES, DEFAULT_RUN_DATE, TOPICS, Cube
from lintel.functions.periods import (
    MONTHLY,
    QUARTERLY,
    Frequency,
    format_period_by_frequency,
)
from lintel.operators.reshape import union_by_name
from lintel.plans.ingest.workbooks import select_due_release_files
from lintel.sources.cubes import read_deliveries
from lintel.sources.tables import read_table


def period_label(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each cube's distinct raw period strings with their label, if valid, and record count."""
    period_counts = union_by_name(
        read_table(spark, input_dir, cube.table)
        .groupBy(F.lit(cube.name).alias("cube_name"), "freq", "time_period")
        .agg(F.count("*").alias("deliveries"))
        for cube in CUBES
    )
    return period_counts.withColumn(
        "label", format_period_by_frequency("freq", "time_period")
    )


def month_end_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each month in the approvals cube with its end date and first publication time."""
    return _read_period_ends(spark, input_dir, APPROVALS)


def quarter_end_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each quarter in the activity cube with its end date and first publication time."""
    return _read_period_ends(spark, input_dir, ACTIVITY)


def select_monthly_release(
    spark: SparkSession, input_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the files due on ``run_date`` for topics released monthly."""
    return _read_due_files(spark, input_dir, MONTHLY, run_date)


def select_quarterly_release(
    spark: SparkSession, input_dir: str, *, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the files due on ``run_date`` for topics released quarterly."""
    return _read_due_files(spark, input_dir, QUARTERLY, run_date)


def _read_period_ends(spark: SparkSession, input_dir: str, cube: Cube) -> DataFrame:
    frequency = cube.frequency
    by_period = read_deliveries(spark, input_dir, cube).groupBy("period")
    return by_period.agg(F.min("published_at").alias("first_published")).select(
        frequency.label().alias(frequency.unit),
        frequency.end_date().alias(f"{frequency.unit}_time"),
        "first_published",
    )


def _read_due_files(
    spark: SparkSession, input_dir: str, cadence: Frequency, run_date: date
) -> DataFrame:
    topics = [topic for topic in TOPICS if topic.cadence == cadence]
    return select_due_release_files(
        read_table(spark, input_dir, "workbook_files"), topics, [run_date]
    )
