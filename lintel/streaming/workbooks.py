"""Streaming ingestion of Excel workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.periods import QUARTERLY
from lintel.functions.releases import parse_release_month
from lintel.operators.figures import get_latest_records
from lintel.operators.sheets import extract_series_headers, series_to_rows
from lintel.sinks.batch_tables import AppendTable, UpsertTable, bucket_partition
from lintel.sinks.outputs import OutputStore
from lintel.sources.tables import BINARY_READ_CONF, stream_table
from lintel.sources.workbooks import (
    decode_data_sheets,
    find_unreadable_files,
    workbook_cells,
)
from lintel.storage import checkpoint
from lintel.streaming.runner import FILES_PER_BATCH, run_stream

_OBSERVATION_KEY = ("header", "topic", "quarter")
_VALUE_COLUMNS = ("release_name", "file_id", "obs_value")
_SCHEMA = (
    "topic string, header string, quarter string, release_name string, file_id bigint, "
    "obs_value double"
)
_UNREADABLE_SCHEMA = "file_id bigint, topic string, release_name string, reason string"


def stream_workbook_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Upsert each sheet series' observations from the latest release that contains them.

    A late-arriving older release never overwrites a newer one. Unreadable files are
    quarantined, and files whose release name cannot be parsed as a month are skipped.
    """
    files_df = stream_table(spark, input_dir, "workbook_files", files_per_batch)
    outputs = OutputStore(spark, output_dir)
    # Bucket by topic and region (the last header field): a workbook spans all years but few regions.
    partitioning = bucket_partition(
        "topic", F.substring_index(F.btrim("header", F.lit("; ")), ";", -1)
    )
    figures_table = UpsertTable(
        outputs.folder / "latest_sheet_figures", _SCHEMA, _OBSERVATION_KEY, partitioning
    )
    quarantine_table = AppendTable(
        outputs.folder / "quarantine/latest_sheet_figures", _UNREADABLE_SCHEMA
    )
    order_cols = [parse_release_month("release_name"), "file_id"]

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_data_sheets(batch_df)
        quarantine_table.write(find_unreadable_files(decoded_df), batch_id)
        cells_df = workbook_cells(decoded_df)
        observations_df = series_to_rows(
            cells_df, extract_series_headers(cells_df)
        ).withColumn("quarter", QUARTERLY.label())
        incoming_df = checkpoint(
            get_latest_records(
                observations_df,
                _OBSERVATION_KEY,
                [*order_cols, "row_no", "col_no"],
                _VALUE_COLUMNS,
            )
        )
        existing_df = figures_table.matching(incoming_df.select(*_OBSERVATION_KEY))
        combined_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        latest_df = get_latest_records(
            combined_df, _OBSERVATION_KEY, order_cols, [*_VALUE_COLUMNS, "batch_no"]
        )
        figures_table.write(latest_df.filter(F.col("batch_no").isNull()), batch_id)

    dated_files_df = files_df.filter(parse_release_month("release_name").isNotNull())
    run_stream(
        dated_files_df,
        outputs,
        "workbook_ingest",
        ingest_batch,
        poll_seconds,
        BINARY_READ_CONF,
    )
    return figures_table.read().drop("batch_no")
