"""Incrementally load data service responses into the cube tables that most jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.datasets import CUBES, Cube
from lintel.functions.codes import series_code
from lintel.operators.ordering import add_row_numbers
from lintel.operators.reshape import union_by_name
from lintel.operators.sizing import broadcast_if_small
from lintel.session import run_concurrently
from lintel.sinks.batch_tables import AppendTable
from lintel.sinks.outputs import OutputStore
from lintel.sources.replies import (
    REPLY_FAULTS,
    cube_observations,
    reply_faults,
    stage_replies,
)
from lintel.sources.tables import SCHEMAS, read_table

_ARRIVAL_ORDER = ("received_at", "message_id", "record_no")


def load_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_ids: Mapping[str, int] | None = None,
    *,
    after_input: bool = False,
) -> DataFrame:
    """Append new responses to ``approvals_obs`` and ``activity_obs``, and return their union.

    ``output_dir`` holds those tables and may be the input directory. Each observation becomes a
    delivery whose ``published_at`` is the time its response was received. The job is idempotent:
    each response is parsed and loaded only once, and invalid data is quarantined. With
    ``after_input``, new ``obs_id`` values also follow those of the cubes in ``input_dir``. If the
    last ``obs_id`` of each table is already known, pass them as ``last_ids`` to avoid a scan.
    """
    messages = read_table(spark, input_dir, "cube_messages")
    outputs = OutputStore(spark, output_dir)
    commit_log = AppendTable(outputs.folder / "loaded_messages", "message_id bigint")
    records = stage_replies(commit_log.without_known(messages, ["message_id"]))
    earlier_dir = input_dir if after_input else None
    append_cube = partial(
        _append_observations, records, outputs, earlier_dir, last_ids or {}
    )
    cube_dfs = run_concurrently(spark, *[partial(append_cube, cube) for cube in CUBES])
    quarantine = AppendTable(outputs.folder / "quarantine/deliveries", REPLY_FAULTS)
    new_errors = quarantine.without_known(reply_faults(records, CUBES), ["message_id"])
    quarantine.write(new_errors, quarantine.last_batch + 1)
    # Commit last, so that a retry after an interrupted run reprocesses the same responses.
    commit_log.write(records.select("message_id").distinct(), commit_log.last_batch + 1)
    return union_by_name(cube_dfs).select(
        "cube_name",
        "obs_id",
        "series_code",
        "time_period",
        "obs_value",
        "vintage",
        "published_at",
    )


def _append_observations(
    records: DataFrame,
    outputs: OutputStore,
    earlier_dir: str | None,
    last_ids: Mapping[str, int],
    cube: Cube,
) -> DataFrame:
    table_name = f"{cube.table}.parquet"
    schema = StructType.fromDDL(f"{SCHEMAS[cube.table]}, message_id bigint")
    existing = outputs.read_table(table_name, schema)
    earlier = (
        read_table(outputs.spark, earlier_dir, cube.table) if earlier_dir else None
    )
    last_id = last_ids.get(cube.table)
    if last_id is None:
        last_id = (
            union_by_name([existing, earlier]).agg(F.max("obs_id")).first()[0] or 0
        )
    # A run interrupted before writing the commit log may already have appended some responses.
    is_recent = F.col("message_id") >= records.agg(F.min("message_id")).first()[0]
    loaded_ids = broadcast_if_small(
        existing.filter(is_recent).select("message_id").distinct()
    )
    new_rows = cube_observations(records, cube).join(
        loaded_ids, "message_id", "left_anti"
    )
    dataflow = F.lower(F.coalesce("dataflow", F.lit("")))
    deliveries = add_row_numbers(
        new_rows, _ARRIVAL_ORDER, "obs_id", start=last_id + 1
    ).withColumns(
        {
            "freq": F.lit(cube.frequency.code),
            "time_period": cube.frequency.label(),
            # Dataflow names combine the cube and vintage, e.g. APPROVALS_2021_ONWARDS.
            "vintage": F.regexp_replace(dataflow, rf"\A{cube.name}_", ""),
            "published_at": F.col("received_at"),
        }
    )
    cube_df = outputs.append(table_name, deliveries.select(*schema.names))
    return cube_df.withColumns(
        {"cube_name": F.lit(cube.name), "series_code": series_code(cube.dimensions)}
    )
