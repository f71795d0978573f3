"""Read time-series sheets from workbook files or the cell archive into a common schema.

The schema has ``file_id``, ``topic``, ``release_name``, ``row_no`` and ``col_no``, plus each
cell's value as ``text``, ``day`` and ``number``, each null if the value is not of that type.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import DATA_SHEET, Topic
from lintel.errors import MissingInputError
from lintel.functions.codes import matches_codes
from lintel.functions.numbers import finite_or_null, parse_number
from lintel.functions.periods import parse_date
from lintel.operators.figures import get_latest_records
from lintel.operators.sizing import broadcast_by_row_count
from lintel.operators.skew import repartition_for_parallelism
from lintel.session import default_settings
from lintel.sources.tables import BINARY_READ_CONF, read_table
from lintel.sources.xlsx import FILES_PER_TASK, decode_workbooks
from lintel.storage import materialise

_CELL_LOCATION_COLUMNS = ("file_id", "topic", "release_name", "row_no", "col_no")


def filter_due_downloads(
    files_df: DataFrame, topic: Topic, run_date: date
) -> DataFrame:
    """Filter downloads to the topic's release that is due on the run date."""
    return files_df.filter(
        matches_codes(topic=topic.name, release_name=topic.release_due(run_date))
    )


def require_due_release(files_df: DataFrame, topic: Topic, run_date: date) -> int:
    """Return the number of landed files for the due release, raising if there are none."""
    file_count = filter_due_downloads(files_df, topic, run_date).count()
    if not file_count:
        raise MissingInputError(
            f"release {topic.release_due(run_date)} of {topic.name}, due on {run_date}, "
            "has not landed"
        )
    return file_count


def get_latest_downloads(
    files_df: DataFrame, value_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest download of each path. It supersedes earlier ones even if it is corrupt."""
    key_columns = ["file_path", "topic", "release_name"]
    return get_latest_records(
        files_df, key_columns, ["file_id"], ["file_id", *value_columns]
    )


def decode_data_sheets(files_df: DataFrame) -> DataFrame:
    """Decode each file's data sheet into typed cells, materialised to avoid repeated decoding.

    Shuffling a file is much cheaper than decoding it, so the files are repartitioned evenly first.
    """
    return _decode_and_materialise(
        repartition_for_parallelism(
            files_df, "file_id", files_df.count(), FILES_PER_TASK
        )
    )


def decode_due_release(files_df: DataFrame, topic: Topic, run_date: date) -> DataFrame:
    """Decode the due release's latest downloads, selected without shuffling file contents."""
    file_count = require_due_release(files_df, topic, run_date)
    due_df = filter_due_downloads(files_df, topic, run_date)
    latest_ids_df = broadcast_by_row_count(
        get_latest_downloads(due_df).select("file_id"), file_count
    )
    return _decode_and_materialise(
        repartition_for_parallelism(due_df, "file_id", file_count, FILES_PER_TASK).join(
            latest_ids_df, "file_id"
        )
    )


def find_unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the failure reason."""
    return decoded_df.filter(F.col("fault").isNotNull()).select(
        "file_id", "topic", "release_name", F.col("fault").alias("reason")
    )


def workbook_cells(decoded_df: DataFrame) -> DataFrame:
    """Convert decoded cells to the common schema, parsing dates and numbers stored as text."""
    return decoded_df.filter(F.col("fault").isNull()).select(
        *_CELL_LOCATION_COLUMNS,
        F.col("text_value").alias("text"),
        F.coalesce("date_value", parse_date("text_value")).alias("day"),
        F.coalesce(finite_or_null("number_value"), parse_number("text_value")).alias(
            "number"
        ),
    )


def read_archived_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archived data sheets into the common schema. Cells may be duplicated."""
    archive_df = read_table(spark, input_dir, "sheet_cells")
    return archive_df.filter(F.col("sheet_name") == DATA_SHEET).select(
        *_CELL_LOCATION_COLUMNS,
        F.col("cell_text").alias("text"),
        parse_date("cell_text").alias("day"),
        parse_number("cell_text").alias("number"),
    )


def _decode_and_materialise(files_df: DataFrame) -> DataFrame:
    projected_df = files_df.select("file_id", "topic", "release_name", "file_bytes")
    with default_settings(files_df.sparkSession, BINARY_READ_CONF):
        return materialise(
            decode_workbooks(projected_df, [DATA_SHEET]).drop("sheet_name")
        )
