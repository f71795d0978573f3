"""Steps that parse the headers of the archived sheets into series labels.

Each function returns all headers after one more parsing stage, which helps debug incorrect labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import SERIES_CODE_ROW, UNIT_ROW
from lintel.functions.headers import (
    parse_header_fields,
    parse_header_labels,
    split_header,
)
from lintel.functions.text import strip_whitespace
from lintel.operators.presentation import with_constant_columns
from lintel.operators.sheets import has_work_type, extract_series_headers
from lintel.plans.reports.sheet_reports import DWELLINGS_NOT_COMMENCED_REPORT
from lintel.sources.workbooks import read_archived_cells

_COLUMN_KEY = ("file_id", "col_no")


def split_series_header(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each archived header into its raw fields."""
    return _read_headers(spark, input_dir, split_header("header", has_work_type()))


def trim_whitespace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the archived header fields with surrounding Unicode whitespace removed."""
    fields = split_header("header", has_work_type())
    return _read_headers(
        spark, input_dir, {name: strip_whitespace(fields[name]) for name in fields}
    )


def trim_delimiters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the archived header fields trimmed of whitespace and trailing semicolons."""
    return _read_headers(
        spark, input_dir, parse_header_fields("header", has_work_type())
    )


def canonicalize_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the archived series labels with totals normalised to the names used in reports."""
    return _read_headers(
        spark, input_dir, parse_header_labels("header", has_work_type())
    )


def constant_dimensions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the archived series labels plus constant columns for dimensions not in the headers."""
    labels = canonicalize_totals(spark, input_dir)
    return with_constant_columns(labels, DWELLINGS_NOT_COMMENCED_REPORT.constants)


def sheet_series_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each archived series with its header labels and the unit and code from its preamble."""
    metadata_rows = {"unit": UNIT_ROW, "series_code": SERIES_CODE_ROW}
    agg_exprs = [
        F.max(F.when(F.col("row_no") == row_no, F.col("text"))).alias(name)
        for name, row_no in metadata_rows.items()
    ]
    cells = read_archived_cells(spark, input_dir).filter(
        F.col("row_no").isin(*metadata_rows.values())
    )
    preamble = cells.groupBy(*_COLUMN_KEY).agg(*agg_exprs)
    return canonicalize_totals(spark, input_dir).join(
        preamble, list(_COLUMN_KEY), "left"
    )


def _read_headers(
    spark: SparkSession, input_dir: str, fields: dict[str, Column]
) -> DataFrame:
    headers = extract_series_headers(read_archived_cells(spark, input_dir)).withColumns(
        fields
    )
    return headers.select(*_COLUMN_KEY, "topic", "release_name", *fields)
