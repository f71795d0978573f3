"""Steps that parse the cells of the archived sheets into dated observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.numbers import is_placeholder, parse_number
from lintel.functions.periods import QUARTERLY
from lintel.operators.sheets import (
    CELL_KEY,
    below_preamble,
    select_date_cells,
    parse_dated_rows,
    select_value_cells,
    extract_series_headers,
    series_to_rows,
)
from lintel.plans.reports.sheet_reports import VALUE_NOT_COMMENCED_REPORT
from lintel.sources.workbooks import read_archived_cells


def drop_preamble(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cells of each archived sheet, excluding the header and preamble rows."""
    return (
        below_preamble(read_archived_cells(spark, input_dir))
        .select(*CELL_KEY, "text")
        .distinct()
    )


def name_date_column(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each archived sheet's first column as raw text and as a date, ignoring its header."""
    cells = select_date_cells(read_archived_cells(spark, input_dir))
    return cells.select(
        "file_id", "row_no", "text", F.col("day").alias("date")
    ).distinct()


def date_to_quarter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the calendar quarter of each dated row in the archived sheets."""
    dated_df = parse_dated_rows(read_archived_cells(spark, input_dir))
    return dated_df.select("file_id", "row_no", QUARTERLY.label().alias("quarter"))


def cast_measures(
    spark: SparkSession, input_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse archived value cells as numbers. Placeholders become null, or fail if ``strict``."""
    cells = (
        select_value_cells(read_archived_cells(spark, input_dir))
        .select(*CELL_KEY, "text")
        .distinct()
    )
    return cells.withColumns(
        {
            "obs_value": parse_number("text", strict=strict),
            "is_marker": is_placeholder("text"),
        }
    )


def unpivot_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the archived sheets to rows of header, quarter and value, including blank cells."""
    cells = read_archived_cells(spark, input_dir)
    return _to_long_format(cells, extract_series_headers(cells))


def filter_measure(spark: SparkSession, input_dir: str) -> DataFrame:
    """The long rows of the value of work not yet commenced, from sheets that hold two measures."""
    cells = read_archived_cells(spark, input_dir)
    return _to_long_format(cells, VALUE_NOT_COMMENCED_REPORT.headers(cells))


def _to_long_format(cells: DataFrame, headers: DataFrame) -> DataFrame:
    return series_to_rows(cells, headers).select(
        *CELL_KEY,
        "topic",
        "release_name",
        "header",
        QUARTERLY.label().alias("quarter"),
        QUARTERLY.end_date().alias("quarter_time"),
        "obs_value",
    )
