"""Tests for pivoting a cube into wide extracts (one column per period) and reporting from them."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from lintel.errors import ParameterError
from lintel.plans.dimensions.selections import extract_series
from lintel.plans.reports.cube_reports import approvals_report_from_extracts
from lintel.plans.steps.layouts import merge_vintages, union_slices
from lintel.sql import build_query
from tests import building as b
from tests.comparing import assert_same_table, read_parquet_rows, run_sql, to_tuples

CODE_COLUMNS = "measure, sector, work_type, building_type, region_type, region"


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_extracts_entire_cube_without_series_key(spark, input_dir):
    label_columns = ", ".join(
        f"{name}_label AS {name}" for name in CODE_COLUMNS.split(", ")
    )
    expected = run_sql(
        f"""PIVOT (
                SELECT concat_ws('.', {CODE_COLUMNS}) AS series_code, {label_columns},
                       'm' || replace(month, '-', '_') AS name, obs_value
                FROM ({build_query("current_approvals")})
                JOIN ({build_query("approvals_labels")}) USING ({CODE_COLUMNS}))
            ON name USING min(obs_value)""",
        input_dir,
    )
    assert_same_table(extract_series(spark, input_dir).toArrow(), expected)


def test_series_key_filters_series_and_period_columns(spark, land):
    rows = [
        b.activity("2024-Q1", 1.0),
        b.activity("2024Q1", 2.0, "2024-02-01"),
        b.activity("2023Q3", 3.0, region="unlisted", tsest="20"),
        b.activity("2023Q4", 4.0, tsest="30"),
    ]
    regions = [b.region("000001", "North")]
    landing_dir = land(
        activity_obs=rows, code_lists=b.code_lists(), region_codes=regions
    )
    result = extract_series(
        spark, landing_dir, cube_name="activity", series_key="..CUR....10+20.Q"
    )
    assert result.columns[8:] == ["q2023_3", "q2024_1"]
    assert to_tuples(
        result.orderBy("series_code").select("region", *result.columns[7:])
    ) == [
        ("North", "Original", None, 2.0),
        (None, "Adjusted", 3.0, None),
    ]


def test_request_url_selects_one_vintage_with_published_headings(spark, land):
    rows = [b.approval(month, 1.0) for month in b.months("2021-04", 5)]
    rows += [b.approval("2021-06", 9.0, "2024-06-01", vintage="2021_onwards")]
    rows += [b.approval("2020-01", 1.0, measure="2")]
    landing_dir = land(approvals_obs=rows, code_lists=b.code_lists(), region_codes=[])
    url = (
        "https://stats.example/rest/data/STATS,APPROVALS_2016_2021,1.0.0/1......M?x=/y"
    )
    options = {"first_period": "2021-05", "published_headings": True}
    result = extract_series(spark, landing_dir, request_url=url, **options)
    assert dict(zip(result.columns[7:], result.first()[7:])) == {
        "2021-05": 1.0,
        "2021-06": 1.0,
    }


@pytest.mark.parametrize(
    "options",
    [
        {"cube_name": "prices"},
        {"series_key": "1.9.M"},
        {"cube_name": "activity", "vintage": "2016_2021"},
        {"request_url": "https://stats.example/rest/data/STATS,PRICES,1/all"},
        {"request_url": "https://stats.example/"},
    ],
)
def test_rejects_invalid_cube_series_key_or_url(spark, awkward_dir, options):
    with pytest.raises(ParameterError):
        extract_series(spark, awkward_dir, **options)


def test_report_from_extracts_matches_report_from_unpivoted_observations(
    spark, input_dir, land
):
    # Assign null cells to a measure that is not reported, so their rows stay in the report grid.
    observations = run_sql(
        f"""SELECT * EXCLUDE (month, month_end)
                     REPLACE (CASE WHEN obs_value IS NULL THEN 'none' ELSE measure END AS measure),
                   month AS time_period, 'M' AS freq,
                   row_number() OVER () AS obs_id, TIMESTAMP '2024-12-01' AS published_at
            FROM ({build_query("unpivot_periods")})""",
        input_dir,
    )
    lookups = {
        n: pq.read_table(f"{input_dir}/{n}.parquet")
        for n in ("code_lists", "region_codes")
    }
    expected = run_sql(
        build_query("approvals_report"), land(approvals_obs=observations, **lookups)
    )
    assert len(expected) > 0
    assert_same_table(
        approvals_report_from_extracts(spark, input_dir).toArrow(), expected
    )


def test_newer_extract_takes_precedence_for_overlapping_months(spark, land):
    codes = {name: code for name, code in b.APPROVALS_SERIES.items() if name != "freq"}
    landing_dir = land(
        approvals_wide_old=[
            codes | {"m2021_05": 1.0, "m2021_06": 9.0, "m2021_07": 9.0}
        ],
        approvals_wide_new=[codes | {"m2021_06": 2.0, "m2021_07": None}],
        code_lists=b.code_lists(),
        region_codes=[],
    )
    report = approvals_report_from_extracts(spark, landing_dir, strict=True)
    assert [row.dwelling_units for row in report.collect()] == [1.0, 2.0, None]


def test_codes_with_same_label_conflict_only_in_overlapping_months(spark, land, output):
    codes = {name: code for name, code in b.APPROVALS_SERIES.items() if name != "freq"}
    first = codes | {"m2021_04": 1.0, "m2021_05": float("nan"), "m2021_06": 3.0}
    second = codes | {
        "region": "000002",
        "m2021_04": None,
        "m2021_05": 2.0,
        "m2021_06": 3.0,
    }
    landing_dir = land(
        approvals_wide_old=[first, first, second],
        approvals_wide_new=[codes | {"region": "000002", "m2021_07": 4.0}],
        code_lists=b.code_lists(),
        region_codes=[b.region("000001", "East"), b.region("000002", "East")],
    )
    (merged,) = to_tuples(merge_vintages(spark, landing_dir, str(output)))
    assert merged[5:] == ("East", 1.0, 2.0, None, 4.0)
    report = approvals_report_from_extracts(spark, landing_dir, str(output))
    assert [row.dwelling_units for row in report.collect()] == [1.0, 2.0, None, 4.0]
    for job, month in [("merge_vintages", "m2021_06"), ("approvals_report", "2021-06")]:
        conflicts = read_parquet_rows(output / "quarantine" / job / "clashing_cells")
        assert [row["month"] for row in conflicts] == [month]
    assert {row.m2021_05 for row in union_slices(spark, landing_dir).collect()} == {
        None,
        2.0,
    }
