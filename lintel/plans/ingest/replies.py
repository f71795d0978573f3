"""Parse and load data service responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import CUBES, SHARED_DIMENSIONS, Cube
from lintel.functions.codes import extract_request_parts, series_code
from lintel.operators.codebook import CodeBook
from lintel.operators.grid import PeriodGrid
from lintel.operators.reshape import union_by_name
from lintel.session import default_settings, run_concurrently
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_codebook
from lintel.sources.replies import (
    CSV,
    DIMENSIONS,
    MAX_ATTEMPTS,
    OBSERVATION_COLUMNS,
    XML,
    cube_observations,
    is_observation,
    is_usable,
    reply_faults,
    stage_replies,
)
from lintel.sources.tables import BINARY_READ_CONF, read_table
from lintel.storage import materialise

_ATTEMPT_ORDER = ("attempt", "message_id")


def scan_sdmx_observations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten XML responses into one row per observation, with all its dimension codes.

    A malformed response body produces no observations and is quarantined.
    """
    return _load_responses(
        spark, input_dir, output_dir, XML, "xml_observations", "obs_no"
    )


def scan_sdmx_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV responses into one row per observation, using each response's own header.

    A record with the wrong number of fields is quarantined.
    """
    return _load_responses(
        spark, input_dir, output_dir, CSV, "csv_observations", "record_no"
    )


def fetch_outcomes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's dataflow, series key and outcome: loaded, skipped or pending.

    Requests that were not loaded are written to the ``fetch_again`` table.
    """
    messages = read_table(spark, input_dir, "cube_messages")
    is_loadable = F.col("attempt").between(1, MAX_ATTEMPTS) & is_usable()
    attempts = messages.select(
        "request_id",
        "attempt",
        F.struct(*_ATTEMPT_ORDER, "request_url").alias("asked"),
        F.when(is_loadable, F.struct(*_ATTEMPT_ORDER)).alias("loaded"),
    )
    per_attempt = attempts.groupBy("request_id", "attempt").agg(
        F.min("asked").alias("asked"), F.min("loaded").alias("loaded")
    )
    requests = per_attempt.groupBy("request_id").agg(
        F.min("asked")["request_url"].alias("request_url"),
        F.min("loaded")["message_id"].alias("loaded_message_id"),
        F.count("*").cast("int").alias("attempts"),
        F.max("attempt").alias("last_attempt"),
    )
    outcome = (
        F.when(F.col("loaded_message_id").isNotNull(), "loaded")
        .when(F.col("last_attempt") >= MAX_ATTEMPTS, "skipped")
        .otherwise("pending")
    )
    with default_settings(spark, BINARY_READ_CONF):
        outcomes = materialise(
            requests.withColumns(
                {**extract_request_parts("request_url"), "outcome": outcome}
            )
        )
    columns = ["request_id", "dataflow", "series_key", "attempts", "outcome"]
    retry_requests = outcomes.filter(F.col("outcome") != "loaded").select(
        *columns, "request_url"
    )
    OutputStore(spark, output_dir).table("fetch_again", retry_requests)
    return outcomes.select(*columns, "loaded_message_id")


def extract_decoded_cubes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each request's first usable response into a dense, labelled series-by-period grid.

    Requests with no usable response within three attempts are written to ``unanswered_requests``.
    """
    messages = read_table(spark, input_dir, "cube_messages")
    codebook = read_codebook(spark, input_dir)
    records = stage_replies(messages.filter(F.col("attempt").between(1, MAX_ATTEMPTS)))
    first_responses = (
        records.filter("readable")
        .groupBy("request_id")
        .agg(F.min(F.struct(*_ATTEMPT_ORDER))["message_id"].alias("message_id"))
    )
    selected_records = records.join(
        first_responses, ["request_id", "message_id"], "left_semi"
    )
    grids = union_by_name(
        _decode_grid(selected_records, cube, codebook) for cube in CUBES
    )
    observations = grids.select(
        "request_id", "series_code", "period", *DIMENSIONS, "obs_value"
    )
    requests = messages.groupBy("request_id").agg(
        F.min_by("request_url", F.struct(*_ATTEMPT_ORDER)).alias("request_url")
    )

    outputs = OutputStore(spark, output_dir)
    decoded, _ = run_concurrently(
        spark,
        partial(outputs.table, "decoded_cubes", observations),
        partial(
            outputs.table,
            "unanswered_requests",
            requests.join(first_responses, "request_id", "anti"),
        ),
    )
    return decoded


def _decode_grid(records: DataFrame, cube: Cube, codebook: CodeBook) -> DataFrame:
    series_cols = ["request_id", *cube.dimensions]
    observations = cube_observations(records, cube).select(
        *series_cols, "period", "obs_value"
    )
    # Partitioning by request is safe: its observations all come from a single message row.
    dense = PeriodGrid.within("request_id").densify(
        observations.repartition("request_id"), series_cols
    )
    with_series_code = dense.withColumns(
        {"series_code": series_code(cube.dimensions), "period": cube.frequency.label()}
    )
    labelled = codebook.decode(with_series_code, cube.dimensions)
    return labelled.withColumnsRenamed(SHARED_DIMENSIONS)


def _load_responses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    content_type: str,
    table_name: str,
    record_number_col: str,
) -> DataFrame:
    records = stage_replies(read_table(spark, input_dir, "cube_messages"), content_type)
    observations = records.filter(is_observation()).select(
        "message_id", F.col("record_no").alias(record_number_col), *OBSERVATION_COLUMNS
    )
    outputs = OutputStore(spark, output_dir)
    loaded, _ = run_concurrently(
        spark,
        partial(outputs.table, table_name, observations, partition_by=["dataflow"]),
        partial(outputs.quarantine, table_name, reply_faults(records)),
    )
    return loaded
