"""Tests that jobs on empty tables return no rows, return fixed rows or raise MissingInputError."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from lintel.catalog import JOB_GROUPS, JOBS
from lintel.errors import MissingInputError
from lintel.sources.tables import SCHEMAS

EMPTY_INPUT_ROW_COUNTS = {
    "approx_cube_profile": 1,
    "month_end_calendar": 835,
    "scan_slices": 26,
    "select_due_releases": 15,
    "select_monthly_release": 1,
    "select_quarterly_release": 2,
}
JOBS_REQUIRING_INPUT = {
    "activity_report_from_replies",
    "approvals_report",
    "approvals_report_from_replies",
    "backlog_cover",
    "demolitions_report",
    "dwellings_not_commenced_report",
    "project_report",
    "refresh_all_reports",
    "republish_with_changes",
    "unified_report_facts",
    "value_not_commenced_report",
}


def test_every_job_handles_empty_tables(spark, land):
    input_dir = land(**dict.fromkeys(SCHEMAS, ()))

    def count_rows(job_name: str) -> int | None:
        try:
            return len(JOBS[job_name](spark, input_dir).collect())
        except MissingInputError:
            return None

    job_names = [name for name, job in JOBS.items() if job not in JOB_GROUPS["Landing"]]
    with ThreadPoolExecutor(4) as pool:
        row_counts = dict(zip(job_names, pool.map(count_rows, job_names)))
    assert row_counts == dict.fromkeys(
        job_names, 0
    ) | EMPTY_INPUT_ROW_COUNTS | dict.fromkeys(JOBS_REQUIRING_INPUT)
