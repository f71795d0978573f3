"""Tests on small inputs whose expected results were calculated by hand, independently of any SQL."""

from __future__ import annotations

from datetime import date

import pytest

from lintel.catalog import JOBS
from tests import building as b
from tests.comparing import assert_same_rows, to_tuples

OLD = {"vintage": "2016_2021"}
NEW = {"vintage": "2021_onwards"}
STATES = [
    b.region(code, name)
    for code, name in zip("ABCDEF", "a b c d shared shared".split())
]
APPROVALS_CODE_COLUMNS = (
    "measure",
    "sector",
    "work_type",
    "building_type",
    "region_type",
)


@pytest.fixture
def run(spark, land):
    """Return a function that runs a job on the given tables and drops the constant code columns."""

    def run_job(job_name: str, **tables):
        input_dir = land(
            **{"code_lists": b.code_lists(), "region_codes": STATES, **tables}
        )
        return JOBS[job_name](spark, input_dir).drop(*APPROVALS_CODE_COLUMNS)

    return run_job


def area(month: str, value: float | None, region: str, **overrides) -> dict:
    return b.approval(month, value, region=region, region_type="SA2", **overrides)


def test_small_area_approvals(run):
    rows = [
        area("2021-05", 1.0, "dale"),
        area("2021-06", 5.0, "dale", published="2024-03-01"),
        area("2021-06", 2.0, "dale"),
        area("2021-07", 3.0, "dale"),
        area("2021-07", 4.0, "unlisted"),
        area("2019-01", 9.0, "dale", building_type="unwanted"),
        b.approval("2018-01", 9.0),
    ]
    result_df = run(
        "small_area_approvals",
        approvals_obs=rows,
        region_codes=[b.region("dale", "Dale")],
    )
    assert result_df.columns == [
        "vintage",
        "region",
        "m2021_05",
        "m2021_06",
        "m2021_07",
    ]
    assert_same_rows(
        result_df,
        [
            ("2016_2021", "Dale", 1.0, 5.0, None),
            ("2021_onwards", "Dale", None, None, 3.0),
            ("2021_onwards", None, None, None, 4.0),
        ],
    )


def test_pivot_measures_raises_on_duplicate_label_only_in_strict_mode(spark, land):
    rows = [b.activity("2024Q1", 1.0, region=code) for code in "EF"]
    rows += [b.activity("2024-Q1", 7.0, region="F", measure="M7")]
    input_dir = land(activity_obs=rows, code_lists=b.code_lists(), region_codes=STATES)
    (row,) = JOBS["pivot_measures"](spark, input_dir).collect()
    assert (row.dwelling_units_commenced, row.dwelling_units_completed) == (None, 7.0)
    with pytest.raises(Exception, match="several figures for one cell.*shared"):
        JOBS["pivot_measures"](spark, input_dir, strict=True).count()


def test_region_rollup(run):
    hierarchy = [
        ("state", "STE", "gone"),
        ("part", "SA3", "state"),
        ("loop", "SA2", "loop"),
    ]
    hierarchy += [
        ("one", "SA2", "part"),
        ("two", "SA2", "part"),
        ("three", "SA2", "state"),
    ]
    values = {"one": 1.0, "two": 2.0, "three": 4.0, "loop": 8.0, "unlisted": 16.0}
    rows = [area("2024-01", value, code) for code, value in values.items()]
    rows += [area("2024-02", None, "one"), b.approval("2024-01", 10.0, region="state")]
    regions = [b.region(code, code, level, parent) for code, level, parent in hierarchy]
    assert_same_rows(
        run("region_rollup", approvals_obs=rows, region_codes=regions),
        [
            ("part", "SA3", "2024-01", 2, 3.0, None),
            ("state", "STE", "2024-01", 3, 7.0, 10.0),
        ],
    )


def test_release_revisions(run):
    headers = ["same", "revised", "removed", "added", "twice", "twice"]
    row_by_release = {
        "nov-2023": ["2023-03-01", 1, 2, 3, "np", 5],
        "feb-2024": ["2023-01-01", 1.0, 6, None, 4, 5, 5],
        "draft": ["2023-03-01", 9],
    }
    files = [
        b.build_archive_rows(
            b.build_sheet_cells(headers, row_by_release[name]), "demolitions", name
        )
        for name in row_by_release
    ]
    result_df = run(
        "release_revisions", sheet_cells=[cell for file in files for cell in file]
    )
    assert set(
        to_tuples(result_df.select("release_name", "previous_release", "quarter"))
    ) == {("feb-2024", "nov-2023", "2023Q1")}
    assert_same_rows(
        result_df.select("header", "change_kind", "old_value", "new_value"),
        [
            ("revised", "revised", 2.0, 6.0),
            ("removed", "removed", 3.0, None),
            ("added", "added", None, 4.0),
            ("twice", "removed", 5.0, None),
        ],
    )


def test_year_end_as_published(run):
    rows = [
        b.activity(quarter, 1.0, "2022-12-31") for quarter in b.quarter_range(2021, 4)
    ]
    rows += [
        b.activity("2021Q2", 5.0, "2023-01-01"),
        b.activity("2022Q1", None, "2024-06-01"),
    ]
    rows += [b.activity("2022Q1", 2.0, "2025-01-01")]
    result_df = run("year_end_as_published", activity_obs=rows)
    assert_same_rows(
        result_df.select("run_date", "latest_quarter", "year_end_then", "year_end_now"),
        [
            (date(2023, 1, 1), "2021Q4", 4.0, 8.0),
            (date(2024, 1, 1), "2021Q4", 8.0, 8.0),
            (date(2025, 1, 1), "2022Q1", None, 9.0),
        ],
    )


def test_council_approvals_report(run):
    lga_2020 = {"region_type": "LGA2020", "region": "F"}
    lga_2021 = {"region_type": "LGA2021"}
    rows = [b.approval(month, 1.0, **lga_2020) for month in b.months("2020-07", 13)]
    for month, value, code in [
        ("2021-06", 3.0, "E"),
        ("2021-07", None, "E"),
        ("2021-07", 2, "Z"),
    ]:
        rows.append(b.approval(month, value, region=code, **lga_2021))
    assert_same_rows(
        run("council_approvals_report", approvals_obs=rows),
        [
            ("shared", 2021, 12, 14.0, 14.0, "LGA2021"),
            ("shared", 2022, 0, None, None, "LGA2021"),
            ("Z", 2022, 1, 2.0, None, "LGA2021"),
        ],
    )


def test_duplicate_cell_audit(run):
    rows = [b.approval("2021-01", value, region="A") for value in (1.0, 2.0)]
    rows += [b.approval("2021-02", value, region="B", **OLD) for value in (9.0, 1.0)]
    rows += [b.approval("2021-02", 3.0, region="B", **NEW)]
    rows += [b.approval("2021-03", None, region=code) for code in "EFYZ"]
    assert_same_rows(
        run("duplicate_cell_audit", approvals_obs=rows),
        [
            ("b", "2021-02", 2, 2, 1, "B", "B", 1.0, 3.0),
            ("shared", "2021-03", 2, 1, 2, "E", "F", None, None),
            (None, "2021-03", 2, 1, 2, "Y", "Z", None, None),
        ],
    )


def test_vintage_continuity(run):
    rows = [b.approval("2021-06", None, region=code) for code in "ABCEZ"]
    first_months = {"B": "2021-06", "C": "2021-08", "D": "2021-07", "F": "2021-07"}
    rows += [
        b.approval(month, 1.0, region=code, **NEW)
        for code, month in first_months.items()
    ]
    assert_same_rows(
        run("vintage_continuity", approvals_obs=rows),
        [
            ("a", "2021-06", None, "old_only", False),
            ("b", "2021-06", "2021-06", "overlap", False),
            ("c", "2021-06", "2021-08", "gap", False),
            ("d", None, "2021-07", "new_only", False),
            ("shared", "2021-06", "2021-07", "continuous", True),
        ],
    )


def test_series_gaps(run):
    # April is absent from every series, so the March-May gap counts as two months.
    all_months = [month for month in b.months("2024-01", 8) if month != "2024-04"]
    sparse_series = {
        "2024-01": None,
        "2024-02": 1.0,
        "2024-05": None,
        "2024-06": 0.0,
        "2024-08": None,
    }
    rows = [b.approval(month, 1.0, region="A") for month in all_months]
    rows += [
        b.approval(month, value, region="B") for month, value in sparse_series.items()
    ]
    assert_same_rows(
        run("series_gaps", approvals_obs=rows), [("B", "2024-03", "2024-05", 2, 1)]
    )


def test_net_dwelling_additions(run):
    headers = [f"m ; Total (Type of Building) ; {state} ;" for state in ("a", "shared")]
    dates = ["2023-03-01", "2023-06-01", "2023-09-01", "2023-12-01", "2024-03-01"]
    sheet_rows = [
        [period_date, demolished, 1, 99]
        for period_date, demolished in zip(dates, [1, 2, 3, 4, "np"])
    ]
    cells = b.build_archive_rows(
        b.build_sheet_cells([*headers, "m ; Houses ; a ;"], *sheet_rows),
        "demolitions",
        "feb-2024",
    )
    rows = [
        b.activity(quarter, 10.0, measure="M7", region="A")
        for quarter in b.quarter_range(2023, 6)
    ]
    rows += [b.activity("2023Q1", 10.0, measure="M7", region=code) for code in "EF"]
    assert_same_rows(
        run("net_dwelling_additions", activity_obs=rows, sheet_cells=cells),
        [
            ("a", "2023Q1", 10.0, 1.0, 9.0, None),
            ("a", "2023Q2", 10.0, 2.0, 8.0, None),
            ("a", "2023Q3", 10.0, 3.0, 7.0, None),
            ("a", "2023Q4", 10.0, 4.0, 6.0, 30.0),
            ("a", "2024Q1", 10.0, None, None, None),
            ("shared", "2023Q1", None, 1.0, None, None),
        ],
    )
