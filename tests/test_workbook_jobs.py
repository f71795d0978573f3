"""Test workbook jobs against Python reference implementations, since SQL cannot read the files."""

from __future__ import annotations

from functools import cache

import pytest

from lintel.catalog import JOBS
from lintel.plans.reports.cube_reports import CUBE_REPORTS
from lintel.plans.reports.sheet_reports import DEMOLITIONS_HEADINGS, SHEET_REPORTS
from lintel.sql import build_query
from tests import by_hand
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


@cache
def expected_reports(input_dir: str) -> dict[str, list[dict]]:
    reports = {}
    for report in CUBE_REPORTS:
        reports[report.layout.name] = run_sql(
            build_query(report.layout.name), input_dir
        ).to_pylist()
    for report in SHEET_REPORTS:
        rows = getattr(by_hand, report.layout.name)(input_dir)
        reports[report.layout.name] = [
            dict(zip(report.layout.headings, row)) for row in rows
        ]
    return reports


def label(input_dir: str, dimension: str, code: str) -> str:
    codes = run_sql(build_query("codes"), input_dir).to_pylist()
    return next(
        c["label"] for c in codes if (c["dimension"], c["code"]) == (dimension, code)
    )


@pytest.mark.parametrize("name", [report.layout.name for report in SHEET_REPORTS])
def test_sheet_report_matches_reference(spark, input_dir, name):
    expected = getattr(by_hand, name)(input_dir)
    assert {row[-2] is None for row in expected} == {True, False}
    assert_same_rows(JOBS[name](spark, input_dir), expected)


@pytest.mark.parametrize("name", ["scan_workbook_cells", "stream_workbook_ingest"])
def test_workbook_ingestion_matches_reference(spark, input_dir, name):
    assert_same_rows(JOBS[name](spark, input_dir), getattr(by_hand, name)(input_dir))


def test_projected_report_uses_csv_headers_as_column_names(spark, awkward_dir):
    report_df = JOBS["project_report"](spark, awkward_dir)
    assert report_df.columns == list(DEMOLITIONS_HEADINGS.values())
    assert_same_rows(report_df, by_hand.demolitions_report(awkward_dir))
