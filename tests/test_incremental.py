"""Tests for incremental loads, upserts and refreshes of persisted tables."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from lintel.datasets import APPROVALS
from lintel.plans.ingest import totals
from lintel.plans.ingest.deliveries import load_deliveries
from lintel.plans.ingest.totals import refresh_totals_incrementally
from lintel.plans.ingest.upsert import upsert_observations
from lintel.sinks.batch_tables import UpsertTable
from lintel.sources.cubes import read_latest_observations
from lintel.sql import build_query
from tests import building as b
from tests.comparing import assert_same_rows, read_parquet_rows, run_sql, to_tuples


def build_reply(values_by_month: dict[str, str], day: int) -> dict:
    observations = [
        b.build_observation(b.APPROVALS_SERIES, month, value)
        for month, value in values_by_month.items()
    ]
    body = b.build_csv_body(*observations, dataflow="APPROVALS_2021_ONWARDS")
    return b.message(body, "text/csv", received_at=datetime(2024, 12, day))


def test_upsert_is_idempotent(spark, land, output, stop_before_commit):
    existing_rows = [b.approval(month, 1.0) for month in b.months("2024-01", 4)]
    replies = [
        build_reply(
            {"2024-02": "1", "2024-03": "np", "2024-05": "5", "2024-13": "6"}, day=2
        ),
        build_reply({"2024-02": "9", "2024-04": "4"}, day=1),
        b.message("<cut"),
    ]
    input_dir = land(approvals_obs=existing_rows, cube_messages=replies)

    def run_upsert() -> list[tuple]:
        merged = upsert_observations(spark, input_dir, str(output))
        return to_tuples(merged.orderBy("month").select("obs_value", "outcome"))

    with stop_before_commit("current_approvals", 1):
        run_upsert()
    values = [1.0, 1.0, None, 4.0, 5.0]
    outcomes = ["untouched", "confirmed", "updated", "updated", "inserted"]
    assert run_upsert() == list(zip(values, outcomes))
    files = set(output.rglob("part-*"))
    assert run_upsert() == list(zip(values, outcomes))
    assert set(output.rglob("part-*")) == files

    # A late-arriving reply only updates rows for which no newer reply has been merged.
    land(cube_messages=[build_reply({"2024-01": "7", "2024-02": "7"}, day=1)])
    assert run_upsert() == [
        (7.0, "updated"),
        *((value, "untouched") for value in values[1:]),
    ]
    faults = [
        row["fault"]
        for row in read_parquet_rows(output / "quarantine/current_approvals/parts")
    ]
    assert sorted(faults) == ["incomplete_observation", "malformed_body"]


@pytest.fixture
def refresh(spark, output):
    """Return a function that refreshes the totals, checks them against a full rebuild and returns the rewritten rows' outcomes by month."""

    def run_refresh(input_dir: str) -> dict[str, str]:
        totals_df = refresh_totals_incrementally(spark, input_dir, str(output))
        expected = run_sql(build_query("approvals_year_ends"), input_dir).drop_columns(
            "month_start"
        )
        assert_same_rows(totals_df.drop("outcome"), to_tuples(expected))
        return {
            row.month: row.outcome
            for row in totals_df.filter("outcome <> 'kept'").collect()
        }

    return run_refresh


def test_refresh_rewrites_only_changed_rows(land, output, refresh, stop_before_commit):
    history = b.months("2021-01", 30)
    input_dir = land(approvals_obs=[b.approval(month, 1.0) for month in history])
    land(approvals_obs=[b.approval("2021-06", 2.0, "2024-08-01")])
    land(approvals_obs=[b.approval("2023-07", None, "2024-08-01")])
    with stop_before_commit("approvals_totals", 1):
        refresh(input_dir)

    expected = dict.fromkeys(history[5:17], "revised") | {"2023-07": "new"}
    assert refresh(input_dir) == expected
    assert refresh(input_dir) == expected
    row_counts = [
        len(read_parquet_rows(part))
        for part in (output / "approvals_totals/parts").iterdir()
    ]
    assert sorted(row_counts) == [13, 13, 30]


def test_late_arriving_rows_are_applied_without_overwriting_newer_revisions(
    land, refresh
):
    initial_rows = [
        b.approval("2021-01", 1.0, day) for day in ("2024-01-01", "2024-09-01")
    ]
    input_dir = land(approvals_obs=initial_rows)
    assert refresh(input_dir) == {}
    land(approvals_obs=[b.approval("2021-01", 7.0, "2024-08-01")])
    land(approvals_obs=[b.approval("2020-12", 3.0, "2021-02-01")])
    assert refresh(input_dir) == {"2020-12": "new", "2021-01": "revised"}


def test_late_arriving_row_reads_and_rewrites_only_affected_partitions(
    land, output, refresh, monkeypatch
):
    input_dir = land(
        approvals_obs=[b.approval(month, 1.0) for month in b.months("2012-01", 144)]
    )
    refresh(input_dir)
    existing_files = set(output.rglob("part-*"))
    partitions_read = set()
    original_matching = UpsertTable.matching

    def spy_matching(*args):
        matched_df = original_matching(*args)
        partitions_read.update(path.split("/")[-2] for path in matched_df.inputFiles())
        return matched_df

    monkeypatch.setattr(UpsertTable, "matching", spy_matching)
    land(approvals_obs=[b.approval("2014-01", 5.0)])
    assert refresh(input_dir) == dict.fromkeys(b.months("2014-01", 12), "revised")
    assert partitions_read == {"partition=2013", "partition=2014"}
    assert {
        path.parent.name for path in set(output.rglob("part-*")) - existing_files
    } == {"partition=2014"}


def test_refresh_handles_empty_initial_load(land, refresh):
    assert refresh(land(approvals_obs=[])) == {}
    assert refresh(land(approvals_obs=[b.approval("2021-01", 1.0)])) == {
        "2021-01": "new"
    }


def test_replies_are_loaded_exactly_once_after_failure(
    spark, land, output, stop_before_commit
):
    input_dir = land(
        cube_messages=[
            build_reply({"2024-01": "1", "2024-02": "2"}, 2),
            b.message("<cut"),
        ]
    )
    with stop_before_commit("loaded_messages", 0):
        load_deliveries(spark, input_dir, str(output))
    load_deliveries(spark, input_dir, str(output))
    land(
        cube_messages=[
            build_reply({"2024-02": "5"}, day=3),
            build_reply({"2024-01": "9"}, day=1),
        ]
    )
    for _ in range(2):
        loaded = load_deliveries(spark, input_dir, str(output)).orderBy("obs_id")
        assert to_tuples(loaded.select("obs_id", "obs_value")) == [
            (1, 1),
            (2, 2),
            (3, 9),
            (4, 5),
        ]

    assert {row.vintage for row in loaded.collect()} == {"2021_onwards"}
    latest = read_latest_observations(spark, str(output), APPROVALS).orderBy("period")
    assert to_tuples(latest.select("obs_value")) == [(1,), (5,)]
    assert len(read_parquet_rows(output / "quarantine/deliveries/parts")) == 1


def test_refresh_window_is_scoped_per_series(land, refresh, monkeypatch):
    history = b.months("2012-01", 96)
    input_dir = land(
        approvals_obs=[b.approval(m, 1.0, region=r) for r in "AB" for m in history]
    )
    late_updates = [("2013-06", "A"), ("2018-06", "B")]
    land(
        approvals_obs=[
            b.approval(month, 2.0, "2024-08-01", region=r) for month, r in late_updates
        ]
    )
    row_counts = []
    original_matching = UpsertTable.matching

    def spy_matching(*args):
        matched_df = original_matching(*args)
        row_counts.append(matched_df.count())
        return matched_df

    monkeypatch.setattr(UpsertTable, "matching", spy_matching)
    assert len(refresh(input_dir)) == 24
    assert row_counts == [2 * 36]


def test_pending_deliveries_are_read_in_a_single_scan(land, refresh, count_rows_read):
    input_dir = land(
        approvals_obs=[b.approval(month, 1.0) for month in b.months("2021-01", 9)]
    )
    land(approvals_obs=[b.approval("2021-10", 2.0, "2024-08-01")])
    rows_read = count_rows_read(totals, "read_deliveries")
    assert refresh(input_dir) == {"2021-10": "new"}
    # The initial load scans the log two extra times: to detect hot keys and to read the values.
    assert rows_read.value == 3 * 10
    land(approvals_obs=[b.approval("2021-11", 3.0, "2024-09-01")])
    assert refresh(input_dir) == {"2021-11": "new"}
    assert rows_read.value == 3 * 10 + 11


def test_refresh_handles_duplicates_and_null_dates_or_ids(spark, land, output):
    revision = b.approval("2021-02", 2.0, "2024-08-01", obs_id=1)
    observations = [
        revision,
        revision,
        b.approval("2021-03", 3.0, obs_id=2, published_at=None),
        b.approval("2021-04", 4.0, "2024-08-01", obs_id=None),
        b.approval("2021-05", 5.0, "2024-08-01", obs_id=3, region=None),
        b.approval("2021-02", 1.0, obs_id=4),
        b.approval("2021-01", None, obs_id=5),
        b.approval("2021-13", 6.0, "2024-08-01", obs_id=6),
    ]
    totals_df = refresh_totals_incrementally(
        spark, land(approvals_obs=observations), str(output)
    )
    assert to_tuples(
        totals_df.orderBy("month").select("month", "obs_value", "outcome")
    ) == [
        ("2021-01", None, "kept"),
        ("2021-02", 2.0, "revised"),
        ("2021-04", 4.0, "new"),
        ("2021-05", 5.0, "new"),
    ]
    commit_files = sorted((output / "approvals_totals/batches").glob("*.json"))
    assert [
        json.loads(path.read_text())["progress"]["obs_id"] for path in commit_files
    ] == [5, 5]


def test_all_rows_are_pending_when_all_ids_are_null(spark, land):
    observations = [
        b.approval("2021-01", 1.0, obs_id=None),
        b.approval("2021-02", 2.0, obs_id=None, published_at=None),
    ]
    totals_df = refresh_totals_incrementally(spark, land(approvals_obs=observations))
    assert_same_rows(
        totals_df.select("obs_value", "outcome"), [(1.0, "kept"), (2.0, "new")]
    )
