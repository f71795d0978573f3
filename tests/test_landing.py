"""End-to-end ingestion tests, from downloaded files to reports."""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest

from lintel.catalog import JOBS
from lintel.errors import MissingInputError
from lintel.plans.ingest import landing
from lintel.plans.ingest.landing import land_reply_files, land_workbook_files
from lintel.storage import literal_path
from tests import building as b
from tests.comparing import assert_same_rows, read_parquet_rows, to_tuples


def write_file_with_mtime(path: Path, content: bytes, mtime: int) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (mtime, mtime))


def test_redownloaded_workbook_supersedes_previous_version(spark, tmp_path):
    download_dir = tmp_path / "my downloads"
    tables_dir = str(tmp_path / "tables")
    workbook_path = "demolitions/release=oct-2024/one.xlsx"
    write_file_with_mtime(download_dir / "stray.xlsx", b"not in a release", 1)
    for mtime, value in [(60, 3), (60, 3), (120, 4)]:
        cells = b.build_sheet_cells(["m ; Houses ; East ;"], [date(2024, 3, 1), value])
        write_file_with_mtime(
            download_dir / workbook_path, b.build_workbook(cells), mtime
        )
        landed_df = land_workbook_files(spark, str(download_dir), tables_dir)
    assert_same_rows(
        landed_df.drop("file_bytes"),
        [
            (n, workbook_path, "demolitions", "oct-2024", datetime(1970, 1, 1, 0, n))
            for n in (1, 2)
        ],
    )
    assert to_tuples(
        JOBS["demolitions_report"](spark, tables_dir).select("dwelling_units")
    ) == [(4.0,)]


def test_reads_only_new_files_and_quarantines_invalid_ones(
    spark, tmp_path, monkeypatch
):
    release_dir = tmp_path / "all + more/demolitions/release=oct-2024"
    tables_dir = tmp_path / "tables"
    for name in ("a [1].xlsx", "b 100%.xlsx", "c.xlsx", "../stray.xlsx"):
        write_file_with_mtime(release_dir / name, b"content", 1)
    write_file_with_mtime(release_dir / "empty.xlsx", b"", 1)
    download_dir = str(release_dir.parent.parent)
    assert (
        land_workbook_files(
            spark, download_dir, str(tables_dir), files_per_pass=2
        ).count()
        == 3
    )

    opened_paths = []
    monkeypatch.setattr(
        landing, "literal_path", lambda p: opened_paths.append(p) or literal_path(p)
    )
    write_file_with_mtime(release_dir / "d.xlsx", b"content", 0)
    assert land_workbook_files(spark, download_dir, str(tables_dir)).count() == 4
    assert [Path(path).name for path in opened_paths] == ["d.xlsx"]
    quarantined_rows = read_parquet_rows(tables_dir / "quarantine/workbook_files")
    assert sorted(
        (Path(row["path"]).name, row["fault"]) for row in quarantined_rows
    ) == [
        ("empty.xlsx", "empty_file"),
        ("stray.xlsx", "outside_a_release"),
    ]


def test_landed_responses_preserve_request_attempt_and_status(spark, tmp_path):
    download_dir = tmp_path / "replies"
    tables_dir = str(tmp_path / "tables")
    url = "https://stats.example/rest/data/STATS,ACTIVITY,1.0.0/M6+M7..CUR....10.Q?detail=full"
    for name, attempt, status in [
        ("timeout", 1, None),
        ("good", 2, 200),
        ("awaited", 3, 200),
    ]:
        metadata = {
            "request_url": url,
            "request_id": 7,
            "attempt": attempt,
            "http_status": status,
        }
        write_file_with_mtime(
            download_dir / f"{name}.json", json.dumps(metadata).encode(), attempt
        )
    body = b.build_xml_body(
        b.build_observation(b.ACTIVITY_SERIES, "2024-Q1", "1")
    ).encode()
    for mtime, name in enumerate(
        ["good.xml", "unknown.xml", "garbled.xml", "garbled.json"], 4
    ):
        write_file_with_mtime(download_dir / name, body, mtime)
    for _ in range(2):
        assert land_reply_files(spark, str(download_dir), tables_dir).count() == 3
    assert_same_rows(
        JOBS["fetch_outcomes"](spark, tables_dir),
        [
            (7, "ACTIVITY", "M6+M7..CUR....10.Q", 2, "loaded", 3),
            (-4, None, None, 1, "loaded", 4),
        ],
    )
    audit_df = JOBS["audit_replies"](spark, tables_dir).select(
        "attempt", "missing_members", "outcome"
    )
    assert_same_rows(audit_df, [(2, 1, "incomplete"), (1, 0, "stray")])
    (quarantined_row,) = read_parquet_rows(Path(tables_dir, "quarantine/cube_messages"))
    assert quarantined_row["path"].endswith("garbled.json")


def test_builds_report_from_saved_responses(spark, tmp_path, land):
    def make_obs(month: str, value: str) -> dict:
        return b.build_observation(b.APPROVALS_SERIES, month, value)

    download_dir = tmp_path / "replies"
    old_body = b.build_xml_body(make_obs("2021-06", "1"), make_obs("2021-07", "2"))
    write_file_with_mtime(download_dir / "old/b.xml", old_body.encode(), 1)
    write_file_with_mtime(
        download_dir / "new/a.csv",
        b.build_csv_body(make_obs("2021-07", "3")).encode("utf-8-sig"),
        2,
    )
    write_file_with_mtime(download_dir / "notes.txt", b"no reply", 3)
    tables_dir = land(
        code_lists=b.code_lists(), region_codes=[b.region("000001", "East")]
    )
    assert land_reply_files(spark, str(download_dir), tables_dir).count() == 2
    report_df = JOBS["approvals_report_from_replies"](spark, tables_dir)
    assert to_tuples(
        report_df.select("row_index", "state", "month", "dwelling_units")
    ) == [
        (0, "East", "2021-06", 1.0),
        (1, "East", "2021-07", 3.0),
    ]


def test_missing_download_dir_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        land_reply_files(spark, str(tmp_path / "nowhere"))


def test_lands_backlog_without_collecting_file_paths(spark, tmp_path, monkeypatch):
    download_dir = tmp_path / "all + more"
    tables_dir = str(tmp_path / "tables")
    collected_paths = []
    monkeypatch.setattr(
        landing, "literal_path", lambda p: collected_paths.append(p) or literal_path(p)
    )
    # The second batch's modification times are interleaved with those of the first.
    for batch in ([0, 2, 4, 6], [1, 3, 5]):
        for n in batch:
            metadata = {
                "request_url": f"url {n}",
                "request_id": n,
                "attempt": 1,
                "http_status": 200,
            }
            write_file_with_mtime(
                download_dir / f"{n} 100%.json", json.dumps(metadata).encode(), 10 * n
            )
            write_file_with_mtime(
                download_dir / f"{n} 100%.csv", f"body {n}".encode(), 10 * n + 500
            )
        landed_df = land_reply_files(
            spark, str(download_dir), tables_dir, files_per_pass=2
        )
    assert not collected_paths
    assert_same_rows(
        landed_df.select("message_id", "request_id", "body"),
        [
            (message_id, n, f"body {n}")
            for message_id, n in enumerate([0, 2, 4, 6, 1, 3, 5], 1)
        ],
    )
