"""Test that code lists too long to inline change the query plans but not the results."""

from __future__ import annotations

from functools import partial

import pytest

from lintel.catalog import JOBS
from lintel.session import run_concurrently
from tests import building as b
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def long_lists_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = make_edge_case_tables()
    tables["code_lists"] += [
        b.code(
            dimension, f"unused {number}", f"Unused {number}", f"unused {number // 10}"
        )
        for dimension in ("MEASURE", "BUILDING_TYPE", "TYPE_BLDG")
        for number in range(2000)
    ]
    return b.write_tables(tmp_path_factory.mktemp("long_lists"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "approvals_report",
        "backlog_cover",
        "derive_missing_types",
        "reconcile_totals",
        "unified_report_facts",
    ],
)
def test_unused_codes_do_not_affect_results(spark, awkward_dir, long_lists_dir, name):
    def run_job(input_dir: str) -> list[tuple]:
        return to_tuples(JOBS[name](spark, input_dir))

    expected, actual = run_concurrently(
        spark, partial(run_job, awkward_dir), partial(run_job, long_lists_dir)
    )
    assert expected
    assert_same_rows(actual, expected)
