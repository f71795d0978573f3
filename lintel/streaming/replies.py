"""Streaming ingestion of API responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.periods import truncate_to_hour
from lintel.session import run_concurrently
from lintel.sinks.batch_tables import AppendTable, UpsertTable
from lintel.sinks.outputs import OutputStore
from lintel.sources.replies import (
    OBSERVATION_COLUMNS,
    REPLY_FAULTS,
    is_observation,
    reply_faults,
    stage_replies,
    succeeded,
)
from lintel.sources.tables import BINARY_READ_CONF, stream_table
from lintel.storage import checkpoint
from lintel.streaming.runner import FILES_PER_BATCH, run_stream

_COUNT_COLUMNS = ("usable", "malformed", "failed", "observations", "missing_values")
_HEALTH_SCHEMA = ", ".join(
    ["hour_start timestamp_ntz", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
)
_RECORD_KEY_SCHEMA = "message_id bigint, record_no int"
_OBSERVATION_SCHEMA = ", ".join(
    f"{name} {'double' if name == 'obs_value' else 'string'}"
    for name in OBSERVATION_COLUMNS
)


def stream_message_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int = 0,
) -> DataFrame:
    """Append each response's observations exactly once, and maintain hourly health metrics.

    Malformed bodies and records are quarantined. Returns the health metrics.
    """
    messages_df = stream_table(spark, input_dir, "cube_messages", files_per_batch)
    outputs = OutputStore(spark, output_dir)
    output_root = outputs.folder
    seen_messages_table = AppendTable(
        output_root / "ingested_messages", "message_id bigint"
    )
    observations_table = AppendTable(
        output_root / "reply_observations",
        f"{_RECORD_KEY_SCHEMA}, {_OBSERVATION_SCHEMA}",
    )
    quarantine_table = AppendTable(
        output_root / "quarantine/reply_observations", REPLY_FAULTS
    )
    health_table = UpsertTable(
        output_root / "hourly_health", _HEALTH_SCHEMA, ["hour_start"]
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_messages_df = seen_messages_table.without_known(batch_df, ["message_id"])
        records_df = stage_replies(new_messages_df)

        def update_health() -> None:
            increments_df = checkpoint(_count_by_hour(new_messages_df, records_df))
            existing_df = health_table.matching(
                increments_df.select("hour_start")
            ).drop("batch_no")
            totals_df = (
                increments_df.unionByName(existing_df)
                .groupBy("hour_start")
                .sum(*_COUNT_COLUMNS)
            )
            health_table.write(totals_df.toDF("hour_start", *_COUNT_COLUMNS), batch_id)

        run_concurrently(
            spark,
            partial(
                observations_table.write, records_df.filter(is_observation()), batch_id
            ),
            partial(quarantine_table.write, reply_faults(records_df), batch_id),
            update_health,
        )
        # Write the IDs last, so a batch replayed after a restart sees the same messages as new.
        seen_messages_table.write(
            new_messages_df.select("message_id").distinct(), batch_id
        )

    run_stream(
        messages_df,
        outputs,
        "message_ingest",
        ingest_batch,
        poll_seconds,
        BINARY_READ_CONF,
    )
    return health_table.read().drop("batch_no")


def _count_by_hour(messages_df: DataFrame, records_df: DataFrame) -> DataFrame:
    failed_df = (
        messages_df.filter(~succeeded()).select("message_id", "received_at").distinct()
    )
    combined_df = records_df.unionByName(failed_df, allowMissingColumns=True)
    is_readable = F.col("readable")
    is_first_record = F.coalesce("record_no", F.lit(1)) == 1
    return combined_df.groupBy(truncate_to_hour("received_at").alias("hour_start")).agg(
        F.count_if(is_readable & is_first_record).alias("usable"),
        F.count_if(~is_readable).alias("malformed"),
        F.count_if(is_readable.isNull()).alias("failed"),
        F.count_if(is_observation()).alias("observations"),
        F.count_if(is_observation() & F.col("obs_value").isNull()).alias(
            "missing_values"
        ),
    )
