"""Unpivot sheets with one column per series to long format, for any number of files at once.

Input cells use the common schema of ``lintel.sources.workbooks``. Duplicate cells count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.datasets import DATE_COLUMN, FIRST_DATA_ROW, HEADER_ROW, TOPICS
from lintel.functions.headers import parse_header_labels
from lintel.functions.numbers import is_placeholder
from lintel.functions.periods import QUARTERLY

CELL_KEY = ("file_id", "row_no", "col_no")
ROWS_PER_CHUNK = 128
# Number of salt buckets that spread the join of a sheet's columns to its dates across tasks.
LANES = 16
_CHUNK_KEY = ("file_id", "col_no", "_strip")


def has_work_type() -> Column:
    """Return a condition that is true if the headers of the row's topic include a work type."""
    return F.col("topic").isin([topic.name for topic in TOPICS if topic.has_work_type])


def below_preamble(cells: DataFrame) -> DataFrame:
    """Drop the header and preamble. Filtering by row number handles each file independently."""
    return cells.filter(F.col("row_no") >= FIRST_DATA_ROW)


def select_date_cells(cells: DataFrame) -> DataFrame:
    """Select the first column below the preamble, which holds the dates regardless of its header."""
    return below_preamble(cells).filter(F.col("col_no") == DATE_COLUMN)


def select_value_cells(cells: DataFrame) -> DataFrame:
    """Select the cells below the preamble and to the right of the date column."""
    return below_preamble(cells).filter(F.col("col_no") > DATE_COLUMN)


def extract_series_headers(cells: DataFrame) -> DataFrame:
    """Return one row per series with its file, topic, release, ``col_no`` and ``header``."""
    is_header = (F.col("row_no") == HEADER_ROW) & (F.col("col_no") > DATE_COLUMN)
    return (
        cells.filter(is_header & F.col("text").isNotNull())
        .select(
            "file_id", "col_no", "topic", "release_name", F.col("text").alias("header")
        )
        .distinct()
    )


def labelled_headers(cells: DataFrame) -> DataFrame:
    """Return the headers with their labels, parsed once per series rather than per observation."""
    return extract_series_headers(cells).withColumns(
        parse_header_labels("header", has_work_type())
    )


def parse_dated_rows(cells: DataFrame) -> DataFrame:
    """Return the rows that have a date, with its quarter as ``period``. This excludes footnotes."""
    date_cells = select_date_cells(cells).filter(F.col("day").isNotNull())
    return date_cells.select(
        "file_id", "row_no", QUARTERLY.of_date("day").alias("period")
    ).distinct()


def series_to_rows(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per header and dated row of its sheet, including blank cells.

    Adds ``row_no``, ``period`` and ``obs_value``. Each column is split into chunks of rows that are
    joined as arrays, so the joins shuffle one row per chunk rather than one per cell, and even a
    very large sheet is spread over many tasks.
    """
    date_cells = select_date_cells(cells).withColumn("period", QUARTERLY.of_date("day"))
    date_chunks = _collect_chunks(date_cells, "period").select(
        "file_id", "_strip", F.col("_cells").alias("_dates")
    )
    value_chunks = _collect_chunks(select_value_cells(cells), "number").select(
        *_CHUNK_KEY,
        F.col("_cells.row_no").alias("_rows"),
        F.col("_cells.number").alias("_numbers"),
    )
    date_chunks = date_chunks.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    )
    chunks = headers.withColumn("_lane", F.col("col_no") % LANES).join(
        date_chunks, ["file_id", "_lane"]
    )
    # Force a sort-merge join: cells compress so well that Spark would broadcast far too many.
    chunks = chunks.join(value_chunks.hint("merge"), list(_CHUNK_KEY), "left")
    exploded = chunks.select(*headers.columns, "_rows", "_numbers", F.inline("_dates"))
    value_index = F.array_position("_rows", F.col("row_no")).cast("int") - 1
    return exploded.withColumn("obs_value", F.get("_numbers", value_index)).drop(
        "_rows", "_numbers"
    )


def filter_to_dated_rows(selected_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Keep only the ``selected_cells`` whose row has a date in ``cells``."""
    return selected_cells.join(
        parse_dated_rows(cells), ["file_id", "row_no"], "left_semi"
    )


def find_invalid_content(cells: DataFrame) -> DataFrame:
    """Return the location, ``fault`` and ``text`` of invalid content below the preamble.

    A row without a date is reported once as ``undated_row``, with the text of its first column. In
    dated rows, each cell with a placeholder such as ``np`` is reported as ``not_number``.
    """
    body = below_preamble(cells)
    is_date_col = F.col("col_no") == DATE_COLUMN
    has_date = F.bool_or(is_date_col & F.col("day").isNotNull())
    row_faults = body.groupBy("file_id", "row_no").agg(
        F.when(has_date, "not_number").otherwise("undated_row").alias("fault")
    )
    invalid_cells = body.filter(
        F.when(is_date_col, F.col("day").isNull()).otherwise(is_placeholder("text"))
    ).select(
        "file_id",
        "row_no",
        F.when(is_date_col, "undated_row").otherwise("not_number").alias("fault"),
        F.when(~is_date_col, F.col("col_no")).alias("col_no"),
        "text",
    )
    joined = row_faults.join(invalid_cells, ["file_id", "row_no", "fault"], "left")
    return joined.filter(
        (F.col("fault") == "undated_row") | F.col("col_no").isNotNull()
    )


def _collect_chunks(cells: DataFrame, value_col: str) -> DataFrame:
    """Collect each chunk's non-null values into ``_cells``, an array of (row number, value)."""
    chunk_id = F.floor(F.col("row_no") / ROWS_PER_CHUNK)
    non_null_cells = cells.filter(F.col(value_col).isNotNull()).withColumn(
        "_strip", chunk_id
    )
    entries = F.sort_array(F.collect_set(F.struct("row_no", value_col)), asc=False)
    return non_null_cells.groupBy(*_CHUNK_KEY).agg(entries.alias("_cells"))
