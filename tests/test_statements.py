"""Test that every job with a reference SQL query exactly matches that query's result in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from lintel.catalog import JOBS
from lintel.sql import has_query, build_query
from tests.comparing import assert_same_table, run_sql

JOBS_WITH_SQL = [name for name in JOBS if has_query(name)]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since each leaves most cores idle on small input."""

    def run_job(name: str, input_dir: str):
        return JOBS[name](spark, input_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(build_query(name), request.getfixturevalue(tables))
    assert len(expected) > 0
    assert_same_table(results[name, tables].result(), expected)
