"""Test that streaming results do not depend on arrival order, batching or restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lintel.catalog import JOBS
from lintel.sinks.batch_tables import AppendTable
from lintel.sql import has_query, build_query
from lintel.storage import Location
from tests import building as b
from tests import by_hand
from tests.comparing import assert_same_rows, run_sql, to_tuples

# Each job's source table and its sink tables, in the order a micro-batch writes them.
STREAMING_JOBS = {
    "stream_message_ingest": ("cube_messages", ["hourly_health", "ingested_messages"]),
    "stream_workbook_ingest": ("workbook_files", ["latest_sheet_figures"]),
    "stream_current_figures": ("activity_obs", ["current_activity"]),
    "stream_year_end_totals": ("approvals_obs", ["latest_approvals_totals"]),
    "stream_release_progress": (
        "approvals_obs",
        ["counted_regions", "counted_observations"],
    ),
}


def split_randomly(table: pa.Table, num_parts: int) -> list[pa.Table]:
    indices = Random(6).sample(range(len(table)), len(table))
    return [table.take(indices[start::num_parts]) for start in range(num_parts)]


def remove_last_commit(output: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    (commits_dir,) = output.glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_failures(
    spark, awkward_dir, land, output, stop_before_commit, name
):
    source, sink_tables = STREAMING_JOBS[name]
    *initial_parts, late_part = split_randomly(
        pq.read_table(f"{awkward_dir}/{source}.parquet"), 4
    )
    input_dir = land(region_codes=pq.read_table(f"{awkward_dir}/region_codes.parquet"))
    for part in initial_parts:
        land(**{source: part})

    def run_job():
        return JOBS[name](spark, input_dir, str(output), files_per_batch=1)

    for batch_no, table in enumerate(sink_tables, 1):
        with stop_before_commit(table, batch_no):
            run_job()
    run_job()
    remove_last_commit(output)
    land(**{source: late_part})

    if has_query(name):
        expected = to_tuples(run_sql(build_query(name), awkward_dir))
    else:
        expected = getattr(by_hand, name)(awkward_dir)
    assert_same_rows(run_job(), expected)
    assert_same_rows(run_job(), expected)

    def read_sink(table: str, schema: str):
        return (
            AppendTable(Location(spark, str(output / table)), schema)
            .read()
            .drop("batch_no")
        )

    if name == "stream_message_ingest":
        expected_records = run_sql(build_query("reply_observations"), awkward_dir)
        observations_df = read_sink(
            "reply_observations", "message_id bigint, record_no int"
        )
        assert_same_rows(
            observations_df,
            to_tuples(expected_records.select(["message_id", "record_no"])),
        )
        errors_df = read_sink("quarantine/reply_observations", "fault string")
        assert errors_df.filter("fault = 'malformed_body'").count() == sum(
            row[2] for row in expected
        )
    if name == "stream_workbook_ingest":
        assert (
            read_sink("quarantine/latest_sheet_figures", "reason string").count() == 4
        )


def test_polling_stream_ingests_files_added_while_running(spark, land, output):
    first_row = b.approval("2023-01", 1.0)
    late_row = b.approval("2022-12", None, region="000002")
    input_dir = land(approvals_obs=[first_row])
    with ThreadPoolExecutor(1) as pool:
        job = JOBS["stream_release_progress"]
        future = pool.submit(job, spark, input_dir, str(output), poll_seconds=1)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            land(approvals_obs=[first_row, late_row])
            query.processAllAvailable()
        finally:
            query.stop()
    assert to_tuples(future.result()) == [
        (date(2024, 1, 1), "STE", 2, 2, 1, 0, "2022-12", "2023-01")
    ]
