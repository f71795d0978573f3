"""Data quality checks to run on cubes and sheets before reporting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.datasets import CUBES, HEADER_ROW, Cube
from lintel.functions.columns import all_not_null, any_of, true_condition_names
from lintel.functions.headers import header_fingerprint, split_header
from lintel.functions.numbers import finite_or_null, is_placeholder
from lintel.functions.periods import QUARTERLY
from lintel.operators.codebook import CodeBook
from lintel.operators.figures import has_valid_period
from lintel.operators.reshape import union_by_name
from lintel.operators.sheets import (
    CELL_KEY,
    select_date_cells,
    select_value_cells,
    has_work_type,
    filter_to_dated_rows,
    extract_series_headers,
)
from lintel.session import run_concurrently
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_codebook
from lintel.sources.tables import read_table
from lintel.sources.workbooks import read_archived_cells

# A row without a valid period has an incomplete key. All other errors are only warnings.
BLOCKING_ERRORS = ("wrong_freq", "bad_period")


def validate_observations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every row of both cubes, including superseded rows, and return the errors.

    Rows are deduplicated and written with their errors to ``CUBE_validated/status=accepted`` or
    ``CUBE_validated/status=quarantined``.
    """
    logs_by_cube = {cube: read_table(spark, input_dir, cube.table) for cube in CUBES}
    codebook = read_codebook(spark, input_dir)
    outputs = OutputStore(spark, output_dir)

    def validate_cube(cube: Cube) -> DataFrame:
        validated_df = _with_validation_errors(logs_by_cube[cube], cube, codebook)
        written_df = outputs.table(
            f"{cube.name}_validated", validated_df, partition_by=["status"]
        )
        return written_df.select(
            F.lit(cube.name).alias("cube_name"),
            "obs_id",
            F.explode("faults").alias("fault"),
        )

    errors_df = union_by_name(
        run_concurrently(spark, *[partial(validate_cube, cube) for cube in CUBES])
    )
    return errors_df.withColumn("quarantined", F.col("fault").isin(*BLOCKING_ERRORS))


def validate_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return layout and content errors in archived sheets that would fail or corrupt a report.

    Files with no errors are listed in the ``faultless_sheets`` table.
    """
    cells = read_archived_cells(spark, input_dir)
    errors_df = union_by_name(
        [
            _find_header_errors(cells),
            _find_date_errors(cells),
            _find_value_errors(cells),
        ]
    )
    outputs = OutputStore(spark, output_dir)
    written_errors_df = outputs.table("sheet_faults", errors_df)
    files_df = cells.select("file_id", "topic", "release_name").distinct()
    invalid_files_df = written_errors_df.select("file_id").distinct()
    outputs.table(
        "faultless_sheets", files_df.join(invalid_files_df, "file_id", "left_anti")
    )
    return written_errors_df


def _with_validation_errors(
    log_df: DataFrame, cube: Cube, codebook: CodeBook
) -> DataFrame:
    labelled_df = codebook.decode(log_df.distinct(), cube.dimensions, suffix="_label")
    value = F.col("obs_value")
    error_conditions = {
        "wrong_freq": F.col("freq") != cube.frequency.code,
        "bad_period": ~cube.frequency.is_valid("time_period"),
        "missing_value": value.isNull(),
        "non_finite": value.isNotNull() & finite_or_null(value).isNull(),
        "negative_value": finite_or_null(value) < 0,
        "unknown_code": ~all_not_null(f"{name}_label" for name in cube.dimensions),
    }
    status = F.when(has_valid_period(cube), "accepted").otherwise("quarantined")
    return labelled_df.select(
        *log_df.columns,
        true_condition_names(error_conditions).alias("faults"),
        status.alias("status"),
    )


def _find_header_errors(cells: DataFrame) -> DataFrame:
    headers_df = extract_series_headers(cells).withColumns(
        {"row_no": F.lit(HEADER_ROW), "text": F.col("header")}
    )
    flagged_df = _flag_duplicates(headers_df, header_fingerprint("header"), "col_no")
    is_incomplete = split_header("header", has_work_type())["region"].isNull()
    return _explode_errors(
        flagged_df, short_header=is_incomplete, repeated_header=F.col("repeats")
    )


def _find_date_errors(cells: DataFrame) -> DataFrame:
    dates_df = select_date_cells(cells).select(*CELL_KEY, "text", "day").distinct()
    flagged_df = _flag_duplicates(dates_df, QUARTERLY.of_date("day"), "row_no")
    is_invalid_date = F.col("day").isNull()
    return _explode_errors(
        flagged_df,
        bad_date=is_invalid_date,
        repeated_quarter=~is_invalid_date & F.col("repeats"),
    )


def _find_value_errors(cells: DataFrame) -> DataFrame:
    headers_df = extract_series_headers(cells).select(
        "file_id", "col_no", F.lit(True).alias("headed")
    )
    values_df = select_value_cells(cells).join(
        headers_df, ["file_id", "col_no"], "left"
    )
    error_conditions = {
        "no_header": F.col("headed").isNull(),
        "not_number": is_placeholder("text"),
    }
    candidates_df = (
        values_df.filter(any_of(error_conditions.values()))
        .select(*CELL_KEY, "text", "headed")
        .distinct()
    )
    return _explode_errors(
        filter_to_dated_rows(candidates_df, cells), **error_conditions
    )


def _flag_duplicates(cells: DataFrame, key: Column, position_col: str) -> DataFrame:
    """Add ``repeats``, true if an earlier header or date cell in the file has the same key."""
    first_position = F.min(position_col).over(Window.partitionBy("file_id", key))
    return cells.withColumn("repeats", F.col(position_col) > first_position)


def _explode_errors(cells: DataFrame, **faults: Column) -> DataFrame:
    error_name = F.explode(true_condition_names(faults)).alias("fault")
    return cells.select(*CELL_KEY, error_name, F.col("text").alias("cell_text"))
