"""Test auditing API responses against their requests and republishing the affected reports."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from lintel.catalog import JOBS
from lintel.operators.codebook import RegionCodeList
from lintel.plans.ingest import deliveries
from lintel.plans.reports import republish
from lintel.sinks.outputs import OutputStore
from lintel.sql import build_query
from tests import building as b
from tests.comparing import assert_same_rows, read_parquet_rows, run_sql, to_tuples

KEY_DIMENSION_ORDER = {
    True: "measure region price_adj work_type sector building_type tsest freq".split(),
    False: "measure sector work_type building_type region_type region freq".split(),
}
LABEL_COLUMNS = (
    "state",
    "region_type",
    "building_work_type",
    "sector",
    "building_type",
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def reference_audit_row(message: dict, observations: list[dict]) -> tuple:
    segments = dict(enumerate(message["request_url"].split("?")[0].split("/")[3:]))
    dataflow = dict(enumerate(segments.get(2, "").split(","))).get(1)
    key = segments.get(3)
    dimensions = KEY_DIMENSION_ORDER[dataflow == "ACTIVITY"]
    key_parts = (key or "").split(".")
    matched_keys = [
        [obs[name] for name in dimensions]
        for obs in observations
        if obs["dataflow"] == dataflow and len(key_parts) == len(dimensions)
        if all(
            not part or obs[name] in part.split("+")
            for name, part in zip(dimensions, key_parts)
        )
    ]
    requested_codes = {
        (i, code)
        for i, part in enumerate(key_parts)
        for code in part.split("+")
        if code
    }
    missing_codes = requested_codes - {
        pair for codes in matched_keys for pair in enumerate(codes)
    }
    unmatched_count = len(observations) - len(matched_keys)
    checks = {
        "empty": not observations,
        "stray": unmatched_count,
        "incomplete": missing_codes,
        "ok": True,
    }
    ids = [message[name] for name in ("message_id", "request_id", "attempt")]
    counts = len(observations), unmatched_count, len(missing_codes)
    return (
        *ids,
        dataflow,
        key,
        *counts,
        next(status for status in checks if checks[status]),
    )


def test_audit_matches_reference_implementation(spark, input_dir):
    obs_by_message = defaultdict(list)
    for obs in run_sql(build_query("all_reply_observations"), input_dir).to_pylist():
        obs_by_message[obs["message_id"]].append(obs)
    responses = run_sql(
        f"FROM ({build_query('all_replies')}) WHERE status = 'usable'", input_dir
    )
    expected = [
        reference_audit_row(row, obs_by_message[row["message_id"]])
        for row in responses.to_pylist()
    ]
    assert_same_rows(JOBS["audit_replies"](spark, input_dir), expected)


def test_audit_handles_series_key_edge_cases(spark, land, output):
    body = b.build_xml_body(
        *[b.build_observation(b.ACTIVITY_SERIES, "2024Q1", "1", tsest=t) for t in "12"]
    )
    expected = {
        "ACTIVITY,1/M6......1+2+2+.": (0, 0, "ok"),
        "ACTIVITY,1/M6+M7......1+2+3.": (0, 2, "incomplete"),
        "ACTIVITY,1/......1.Q": (1, 0, "stray"),
        "ACTIVITY,1/+.......": (2, 0, "stray"),
        "ACTIVITY,1/M6.........x": (2, 2, "stray"),
        "OTHER,1/......Q": (2, 1, "stray"),
    }
    base_url = "https://stats.example/rest/data/STATS,"
    input_dir = land(
        cube_messages=[b.message(body, request_url=base_url + key) for key in expected]
    )
    audit_df = JOBS["audit_replies"](spark, input_dir, str(output)).orderBy(
        "message_id"
    )
    assert [row[-3:] for row in to_tuples(audit_df)] == list(expected.values())
    flagged_urls = {
        row["request_url"] for row in read_parquet_rows(output / "doubtful_replies")
    }
    assert flagged_urls == {base_url + key for key in list(expected)[1:]}


def compute_report_values(input_dir: str) -> dict[tuple, float]:
    return {
        (
            report,
            *map(row.get, LABEL_COLUMNS),
            row.get("month") or row["quarter"],
            name,
        ): value
        for report in ("activity_report", "approvals_report")
        for row in run_sql(build_query(report), input_dir).to_pylist()
        for name, value in row.items()
        if isinstance(value, float)
    }


@pytest.mark.parametrize("in_place", [False, True])
def test_republish_reports_same_changes_after_failure(
    spark, land, output, monkeypatch, in_place
):
    def build_response(value: str, day: int) -> dict:
        fields = b.build_observation(b.APPROVALS_SERIES, "2021-07", value)
        body = b.build_xml_body(fields, dataflow="APPROVALS_2021_ONWARDS")
        return b.message(body, received_at=datetime(2024, 1, day))

    input_dir = land(
        approvals_obs=[b.approval(month, 1.0) for month in b.months("2020-08", 12)],
        activity_obs=[],
        cube_messages=[build_response("3", day=1)],
        code_lists=b.code_lists(),
        region_codes=[b.region("000001", "East")],
    )

    def run_republish() -> list[tuple]:
        output_dir = input_dir if in_place else str(output)
        changes_df = JOBS["republish_with_changes"](spark, input_dir, output_dir)
        return sorted(row[-4:] for row in to_tuples(changes_df))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(OutputStore, "csv", lambda *_: 1 / 0)
        run_republish()
    value_col = "dwelling_units"
    total_col = "year_end_dwelling_units"
    assert (
        run_republish()
        == run_republish()
        == [(value_col, "revised", 1, 3), (total_col, "revised", 12, 14)]
    )
    land(cube_messages=[build_response("np", day=2)])
    assert run_republish() == [
        (value_col, "removed", 3, None),
        (total_col, "removed", 14, None),
    ]


def test_republish_computes_max_ids_and_labels_once_on_dirty_input(
    spark, land, output, monkeypatch, count_rows_read
):
    duplicate_row = b.approval("2021-07", 1.0, obs_id=7)
    observations = [
        duplicate_row,
        duplicate_row,
        b.approval("2021-06", None, obs_id=8),
        b.approval("2021-13", 1.0, obs_id=9),
        b.approval("2021-07", 2.0, obs_id=None, region=None),
    ]
    fields = b.build_observation(b.APPROVALS_SERIES, "2021-07", "3")
    body = b.build_xml_body(fields, dataflow="APPROVALS_2021_ONWARDS")
    input_dir = land(
        approvals_obs=observations,
        activity_obs=[],
        cube_messages=[b.message(body, received_at=datetime(2024, 2, 1))],
        code_lists=b.code_lists(),
        region_codes=[b.region("000001", "Eastern"), b.region("000001", "East")],
    )
    read_counters = [
        count_rows_read(module, "read_table") for module in (republish, deliveries)
    ]
    label_files = []
    with_label = RegionCodeList.with_label

    def with_label_spy(regions, *args):
        label_files.append(regions.current.inputFiles())
        return with_label(regions, *args)

    monkeypatch.setattr(RegionCodeList, "with_label", with_label_spy)
    changes_df = JOBS["republish_with_changes"](spark, input_dir, str(output))
    assert_same_rows(
        changes_df.select("state", "change_kind", "old_value", "new_value"),
        [("East", "revised", 1.0, 3.0), (None, "added", None, 2.0)],
    )
    assert [
        row["obs_id"] for row in read_parquet_rows(output / "approvals_obs.parquet")
    ] == [10]
    # One scan each for the latest delivery, the observation values and the validation errors.
    assert sum(counter.value for counter in read_counters) == 3 * len(observations)
    assert label_files and not any(label_files)
