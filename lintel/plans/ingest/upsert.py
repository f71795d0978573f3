"""Upsert newly fetched API responses into the current approvals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS
from lintel.functions.periods import MONTHLY
from lintel.operators.figures import DELIVERY_ORDER, get_latest_records
from lintel.sinks.batch_tables import AppendTable, UpsertTable, year_partition
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_latest_observations
from lintel.sources.replies import (
    REPLY_FAULTS,
    reply_deliveries,
    reply_faults,
    stage_replies,
)
from lintel.sources.tables import APPROVALS_CODES_SCHEMA, read_table
from lintel.storage import checkpoint

TABLE = "current_approvals"
_CELL_KEY = (*APPROVALS.series, "month")
# Receipt time and ID of an observation's source response. Null for rows loaded from the cube.
_RESPONSE_TYPE = "struct<published_at: timestamp_ntz, obs_id: bigint>"
_SCHEMA = f"{APPROVALS_CODES_SCHEMA}, month string, obs_value double, outcome string, reply {_RESPONSE_TYPE}"


def upsert_observations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert observations from the fetched approvals responses, and return the merged table.

    The first run loads the cube's latest observations. An incoming value overwrites the stored
    one, even if null, and no rows are deleted. ``outcome`` records how the last merge affected each
    row. A response is parsed only once, and never overwrites a value from one received later.
    """
    messages = read_table(spark, input_dir, "cube_messages")
    outputs = OutputStore(spark, output_dir)
    table = UpsertTable(
        outputs.folder / TABLE, _SCHEMA, _CELL_KEY, year_partition("month")
    )
    if table.last_batch < 0:
        null_response = F.lit(None).cast(_RESPONSE_TYPE)
        extra_columns = {
            "month": MONTHLY.label(),
            "outcome": F.lit("inserted"),
            "reply": null_response,
        }
        table.write(
            read_latest_observations(spark, input_dir, APPROVALS).withColumns(
                extra_columns
            ),
            0,
            bulk=True,
        )

    processed_log = AppendTable(outputs.folder / "merged_messages", "message_id bigint")
    new_messages = processed_log.without_known(messages, ["message_id"])
    if table.last_batch == 0 or not new_messages.isEmpty():
        records = stage_replies(new_messages)
        quarantine = AppendTable(outputs.folder / f"quarantine/{TABLE}", REPLY_FAULTS)
        errors = quarantine.without_known(
            reply_faults(records, [APPROVALS]), ["message_id"]
        )
        quarantine.write(errors, quarantine.last_batch + 1)
        table.write(_merge_cells(records, table), table.last_batch + 1)
        # Mark messages as processed last, so they are reprocessed after an interrupted run.
        processed_log.write(
            new_messages.select("message_id").distinct(), processed_log.last_batch + 1
        )
    outcome = F.when(F.col("batch_no") == table.last_batch, F.col("outcome")).otherwise(
        "untouched"
    )
    return table.read().withColumn("outcome", outcome).drop("batch_no", "reply")


def _merge_cells(records: DataFrame, table: UpsertTable) -> DataFrame:
    incoming = reply_deliveries(records, APPROVALS).withColumns(
        {"month": MONTHLY.label(), "reply": F.struct(*DELIVERY_ORDER)}
    )
    batch = checkpoint(
        get_latest_records(incoming, _CELL_KEY, ["reply"], ["reply", "obs_value"])
    )
    existing = table.matching(batch.select(*_CELL_KEY))
    existing_versions = existing.select(
        *_CELL_KEY, F.struct("reply", "obs_value").alias("stored")
    )
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("obs_value").eqNullSafe(F.col("stored.obs_value")), "confirmed")
        .otherwise("updated")
    )
    is_latest = F.coalesce(F.col("reply") >= F.col("stored.reply"), F.lit(True))
    joined = batch.join(existing_versions.hint("merge"), list(_CELL_KEY), "left")
    return joined.filter(is_latest).withColumn("outcome", outcome)
