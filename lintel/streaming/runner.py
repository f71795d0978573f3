"""Micro-batch runner shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from lintel.session import default_settings
from lintel.sinks.outputs import OutputStore

FILES_PER_BATCH = 10_000


def run_stream(
    stream_df: DataFrame,
    outputs: OutputStore,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    poll_seconds: int = 0,
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the job's checkpoint.

    Returns once all available data is processed or, if ``poll_seconds`` is set, polls at that
    interval until stopped. After a restart, Spark replays the unfinished batch with the same ID,
    which lets the batch tables write each row exactly once. All state is stored in those tables, so
    the checkpoint does not tie the job to a particular cluster size.
    """
    trigger_options = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (outputs.folder / "_checkpoints" / job_name).path)
        .trigger(**trigger_options)
        .foreachBatch(process_batch)
    )
    with default_settings(stream_df.sparkSession, spark_conf or {}):
        query = writer.start()
    query.awaitTermination()
