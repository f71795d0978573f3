"""Input table schemas and readers. Each table is a file or directory named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.errors import MissingInputError, SchemaError
from lintel.functions.columns import typed_lit
from lintel.storage import Location

APPROVALS_CODES_SCHEMA = (
    "measure string, sector string, work_type string, building_type string, "
    "region_type string, region string"
)
ACTIVITY_CODES_SCHEMA = (
    "measure string, region string, price_adj string, bld_work_type string, "
    "sector_own string, type_bldg string, tsest string"
)
_MESSAGE_SCHEMA = (
    "message_id bigint, request_id bigint, attempt int, request_url string, "
    "received_at timestamp_ntz, http_status int, content_type string, body string"
)

# Required columns for each table. The wide extracts also have one column per month.
SCHEMAS = {
    "approvals_obs": (
        f"obs_id bigint, {APPROVALS_CODES_SCHEMA}, freq string, time_period string, obs_value double, "
        "vintage string, published_at timestamp_ntz"
    ),
    "activity_obs": (
        f"obs_id bigint, {ACTIVITY_CODES_SCHEMA}, freq string, time_period string, obs_value double, "
        "published_at timestamp_ntz"
    ),
    "approvals_wide_old": APPROVALS_CODES_SCHEMA,
    "approvals_wide_new": APPROVALS_CODES_SCHEMA,
    "cube_messages": _MESSAGE_SCHEMA,
    "state_messages": _MESSAGE_SCHEMA,
    "workbook_files": (
        "file_id bigint, file_path string, topic string, release_name string, "
        "landed_at timestamp_ntz, file_bytes binary"
    ),
    "sheet_cells": (
        "file_id bigint, topic string, release_name string, sheet_name string, "
        "row_no int, col_no int, cell_text string"
    ),
    "region_codes": (
        "seq bigint, code string, label string, region_level string, parent_code string"
    ),
    "code_lists": "seq bigint, dimension string, code string, label string, parent_code string",
    "series_keys": "key_id bigint, cube_name string, series_key string",
}

# Spark's default Parquet batch of 4,096 rows takes gigabytes when each row holds a whole file.
BINARY_READ_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "32"}

# (actual, expected) type pairs to cast, as other Parquet writers encode the same values differently.
_ALLOWED_CASTS = {("int", "bigint"), ("bigint", "int"), ("timestamp", "timestamp_ntz")}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, validating that it exists and matches the declared schema."""
    df = spark.read.parquet(_resolve_table_location(spark, input_dir, name).path)
    actual_types = dict(df.dtypes)
    errors, casts = [], {}
    for field in StructType.fromDDL(SCHEMAS[name]):
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if (actual, expected) in _ALLOWED_CASTS:
            casts[field.name] = F.col(field.name).cast(expected)
        elif actual != expected:
            errors.append(
                f"{field.name} should be {expected} but is {actual or 'missing'}"
            )
    if errors:
        raise SchemaError(f"table {name} in {input_dir}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def read_all_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``cube_messages``, plus ``state_messages`` if state histories are stored separately."""
    cube_messages_df = read_table(spark, input_dir, "cube_messages")
    if not Location(spark, f"{input_dir}/state_messages.parquet").exists():
        return cube_messages_df
    state_messages_df = read_table(spark, input_dir, "state_messages")
    return cube_messages_df.unionByName(state_messages_df, allowMissingColumns=True)


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with the declared schema."""
    location = _resolve_table_location(spark, input_dir, name)
    # The file stream source requires a directory or glob, so match a single file with a glob.
    path = location.path if location.is_folder() else f"{input_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def create_parameter_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a short list of job parameters, such as run dates."""
    return spark.range(1, numPartitions=1).select(
        F.inline(typed_lit(rows, f"array<struct<{schema}>>"))
    )


def _resolve_table_location(spark: SparkSession, input_dir: str, name: str) -> Location:
    location = Location(spark, f"{input_dir}/{name}.parquet")
    if not location.exists():
        raise MissingInputError(f"input table {name} not found at {location.path}")
    return location
