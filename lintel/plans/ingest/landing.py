"""Ingest downloaded files into the input tables that all other jobs read.

Here ``input_dir`` is the download directory and ``output_dir`` holds the input tables. Each run
detects new files by path and modification time. Small batches are read by path, so the job can run
after every download. A backlog is read by scanning its modification time range, which avoids
collecting paths to the driver. Files that cannot be ingested are listed in ``quarantine/``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.errors import MissingInputError
from lintel.operators.ordering import add_row_numbers
from lintel.operators.reshape import union_by_name
from lintel.session import default_settings
from lintel.sinks.outputs import OutputStore
from lintel.sources.replies import CSV, XML
from lintel.sources.tables import SCHEMAS
from lintel.storage import Location, checkpoint, literal_path

FILES_PER_BATCH = 20_000
_WORKBOOK_PATH_PATTERN = r"([^/]+)/release=([^/]+)/[^/]+\z"
_SIDECAR_SCHEMA = "request_url string, request_id bigint, attempt int, http_status int"
# Spark's default open cost of 4 MB per file would create one task for every 32 small files.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}
# Cap listing parallelism, or Spark would launch one task per explicit path.
_PATH_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def land_workbook_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_pass: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new ``TOPIC/release=NAME/*.xlsx`` files to ``workbook_files`` and return the table.

    A re-downloaded file gets a new, higher ``file_id``, which supersedes the previous version.
    Empty files and files outside a release directory are quarantined.
    """
    folder_df = _read_folder(spark, input_dir, "*.xlsx")
    files, empty_files = _list_files(folder_df)
    outputs = OutputStore(spark, output_dir)
    in_release_dir = F.col("path").rlike(_WORKBOOK_PATH_PATTERN)
    misplaced_files = files.filter(~in_release_dir).select(
        "path", F.lit("outside_a_release")
    )
    outputs.quarantine("workbook_files", empty_files.union(misplaced_files))

    path_cols = ("file_path", "topic", "release_name")
    downloads = files.filter(in_release_dir).select(
        *[
            F.regexp_extract("path", _WORKBOOK_PATH_PATTERN, i).alias(name)
            for i, name in enumerate(path_cols)
        ],
        F.col("modified").alias("landed_at"),
        "path",
    )
    table_name = "workbook_files.parquet"
    schema = StructType.fromDDL(SCHEMAS["workbook_files"])
    existing = outputs.read_table(table_name, schema)
    key_cols = ["landed_at", "file_path"]
    new_rows, is_backlog = _find_new_rows(
        downloads, existing, key_cols, "file_id", files_per_pass
    )
    if not new_rows.isEmpty():
        workbooks = _with_file_content(
            new_rows,
            "path",
            "landed_at",
            "file_bytes",
            folder_df if is_backlog else None,
        )
        with default_settings(spark, _SMALL_FILES_CONF):
            outputs.append(table_name, workbooks.select(*schema.names))
    return outputs.read_table(table_name, schema)


def land_reply_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_pass: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new ``*.xml`` and ``*.csv`` responses to ``cube_messages`` and return the table.

    Before saving ``NAME.xml``, the downloader should write a sidecar file ``NAME.json`` with the
    attempt's ``request_url``, ``request_id``, ``attempt`` and ``http_status``. A failed attempt needs
    only its sidecar. A response without one is treated as the successful first attempt of an unknown
    request, which gets a negative ID. Empty files and malformed sidecars are quarantined.
    """
    folder_df = _read_folder(spark, input_dir, "*.{xml,csv,json}")
    files, empty_files = _list_files(folder_df)
    files = files.withColumn("saved_as", F.regexp_replace("path", r"\.\w+\z", ""))
    is_sidecar = F.col("path").endswith(".json")
    sidecars = files.filter(is_sidecar).toDF("note_path", "noted", "saved_as")
    attempts = files.filter(~is_sidecar).join(sidecars, "saved_as", "full")
    attempts = attempts.withColumn("received_at", F.coalesce("modified", "noted"))

    outputs = OutputStore(spark, output_dir)
    table_name = "cube_messages.parquet"
    error_dfs = [empty_files]
    schema = StructType.fromDDL(f"{SCHEMAS['cube_messages']}, saved_as string")
    existing = outputs.read_table(table_name, schema)
    key_cols = ["received_at", "saved_as"]
    new_rows, is_backlog = _find_new_rows(
        attempts, existing, key_cols, "message_id", files_per_pass
    )
    if not new_rows.isEmpty():
        scan_df = folder_df if is_backlog else None
        metadata = _with_file_content(new_rows, "note_path", "noted", "note", scan_df)
        with default_settings(spark, _SMALL_FILES_CONF):
            metadata = checkpoint(
                metadata.withColumn(
                    "note", F.from_json(_decode_utf8("note"), _SIDECAR_SCHEMA)
                )
            )
        is_malformed = (
            F.col("note_path").isNotNull() & F.col("note.request_url").isNull()
        )
        error_dfs.append(
            metadata.filter(is_malformed).select("note_path", F.lit("unreadable_note"))
        )
        is_pending = F.col("path").isNull() & F.col("note.http_status").eqNullSafe(200)
        responses = _with_file_content(
            metadata.filter(~is_malformed & ~is_pending),
            "path",
            "modified",
            "body",
            scan_df,
        )
        with default_settings(spark, _SMALL_FILES_CONF):
            outputs.append(
                table_name,
                responses.withColumns(_message_columns()).select(*schema.names),
            )
    outputs.quarantine(
        "cube_messages", union_by_name(df.toDF("path", "fault") for df in error_dfs)
    )
    return outputs.read_table(table_name, schema)


def _message_columns() -> dict[str, Column]:
    path = F.col("path")
    return {
        "request_id": F.coalesce("note.request_id", -F.col("message_id")),
        "attempt": F.coalesce("note.attempt", F.lit(1)),
        "request_url": F.coalesce("note.request_url", F.substring_index(path, "/", -1)),
        "http_status": F.when(F.isnull("note_path"), 200).otherwise(
            F.col("note.http_status")
        ),
        "content_type": F.when(path.endswith(".xml"), XML).when(
            path.endswith(".csv"), CSV
        ),
        "body": _decode_utf8("body"),
    }


def _decode_utf8(column: str) -> Column:
    return F.make_valid_utf8(F.col(column).cast("string"))


def _read_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Load matching files as binary. The directory is listed once and reused by later scans."""
    if not Location(spark, folder).exists():
        raise MissingInputError(f"download folder {folder} not found")
    return spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _list_files(folder_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(path, modified)`` in UTC for non-empty files and ``(path, fault)`` for empty ones."""
    modified = F.timestamp_add(
        "MICROSECOND", F.unix_micros("modificationTime"), _epoch()
    )
    spark = folder_df.sparkSession
    with default_settings(spark, _SMALL_FILES_CONF):
        files = checkpoint(folder_df.select("path", modified.alias("modified")))

    # Scans skip empty files, but inputFiles() includes them, as encoded URIs.
    uris = spark.createDataFrame(
        pa.table({"uri": pa.array(folder_df.inputFiles(), pa.string())})
    )
    decoded_uri = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    all_paths = uris.select(
        F.regexp_replace(decoded_uri, r"\A(\w+):///", "$1:/").alias("path")
    )
    return files, all_paths.join(files, "path", "left_anti").withColumn(
        "fault", F.lit("empty_file")
    )


def _find_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    identity: Sequence[str],
    id_column: str,
    size: int,
) -> tuple[DataFrame, bool]:
    """Return incoming rows not yet in the table, with sequential IDs in ``identity`` order.

    Also returns whether they are a backlog: more than ``size`` rows, or over half of ``incoming``.
    """
    next_id = (existing.agg(F.max(id_column)).first()[0] or 0) + 1
    unmatched = incoming.join(existing.hint("merge"), list(identity), "left_anti")
    new_rows = add_row_numbers(unmatched, identity, id_column, next_id)
    new_count = new_rows.count()
    return new_rows, new_count > size or 2 * new_count > incoming.count()


def _with_file_content(
    batch: DataFrame, path: str, modified_col: str, name: str, folder: DataFrame | None
) -> DataFrame:
    """Add column ``name`` with the content of the files in the nullable ``path`` column.

    If ``folder`` is given, the content comes from a scan of it. Otherwise files are read by path.
    """
    with_path = batch.filter(F.col(path).isNotNull())
    spark = batch.sparkSession
    without_path = batch.filter(F.col(path).isNull()).withColumn(
        name, F.lit(None).cast("binary")
    )
    if with_path.isEmpty():
        return without_path
    if folder is None:
        paths = [
            literal_path(file_path)
            for (file_path,) in with_path.select(path).distinct().collect()
        ]
        with default_settings(spark, _PATH_LISTING_CONF):
            files, build_side = spark.read.load(paths, "binaryFile"), F.broadcast(
                with_path
            )
    else:
        epoch_seconds = (F.col(modified_col) - _epoch()).cast("bigint")
        start, end = with_path.agg(
            F.min(epoch_seconds) - 1, F.max(epoch_seconds) + 1
        ).first()
        time_range = [F.timestamp_seconds(F.lit(bound)) for bound in (start, end)]
        files = folder.filter(F.col("modificationTime").between(*time_range))
        # Build the hash table on the paths so file contents are streamed, not sorted or buffered.
        build_side = with_path.hint("shuffle_hash")
    return (
        files.select("path", "content")
        .toDF(path, name)
        .join(build_side, path)
        .unionByName(without_path)
    )
