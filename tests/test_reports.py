"""Test report job output, error handling and resumption. Row values are tested in other modules."""

from __future__ import annotations

import csv
from datetime import date
from itertools import permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lintel.catalog import JOBS
from lintel.errors import DataQualityError, MissingInputError, SizeLimitError
from lintel.plans.reports import backfill, refresh
from lintel.plans.reports.area_workbooks import export_area_workbooks
from lintel.plans.reports.cube_reports import (
    activity_report,
    activity_report_from_replies,
    approvals_report,
)
from lintel.plans.reports.sheet_reports import demolitions_report
from lintel.sinks import xlsx
from lintel.sql import build_query
from tests import building as b
from tests import by_hand
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    read_parquet_rows,
    run_sql,
    to_tuples,
)

REGIONS = [
    b.region("000001", 'North, "Upper"'),
    b.region("000002", "East"),
    b.region("000003", "East"),
]


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Return the header followed by the records of all part files, in file name order."""
    parts = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def list_part_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_activity_csv_header_sort_order_and_null_fields(
    spark, land, output, many_partitions
):
    rows = [
        b.activity(quarter, 5e6, region=region)
        for region in ("unlisted", "000001", "000002")
        for quarter in reversed(b.quarter_range(2023, 4))
    ]
    input_dir = land(activity_obs=rows, code_lists=b.code_lists(), region_codes=REGIONS)
    activity_report(spark, input_dir, str(output), strict=True)
    header, *records = read_csv_rows(output / "activity_report")
    assert ",".join(header) == (
        "State,Price Adjustment,Building Work Type,Sector,Building Type,Adjustment Type,Quarter,"
        "Dwelling Units Commenced,Dwelling Units Completed,Dwelling Units Under Construction,"
        "Work Commenced,Work Completed,Work Done,Work Under Construction,Work Yet to be Done,"
        "Year-End Dwelling Units Commenced,Year-End Dwelling Units Completed,"
        "Year-End Dwelling Units Under Construction,Year-End Work Done During Quarter,"
        "Year-End Work Yet To Be Done,Year-End Work Commenced,Year-End Work Completed,"
        "Year-End Work Under Construction,Quarter Time"
    )
    assert [(record[0], record[6]) for record in records] == [
        (state, quarter)
        for state in ("East", 'North, "Upper"', "")
        for quarter in b.quarter_range(2023, 4)
    ]
    assert records[3][7:] == [
        "5000000.0",
        *[""] * 7,
        "20000000.0",
        *[""] * 7,
        "2023-12-31",
    ]
    assert records[11][15] == ""


def test_vintages_are_merged_by_region_label(spark, land, output, many_partitions):
    old_months = b.months("2020-07", 12)
    new_months = b.months("2021-07", 6)
    rows = [
        b.approval(m, 1.0, region=code)
        for m in old_months
        for code in ("000001", "000002")
    ]
    rows += [b.approval(month, 2.0, region="000003") for month in new_months]
    input_dir = land(
        approvals_obs=rows, code_lists=b.code_lists(), region_codes=REGIONS
    )
    approvals_report(spark, input_dir, str(output), strict=True)
    header, *records = read_csv_rows(output / "approvals_report")
    assert ",".join(header) == (
        "row_index,State,Region Type,Building Work Type,Sector,Building Type,Month,Measure 3,"
        "Dwelling Units,Building Jobs Value,Year-End Dwelling Units,Year-End Building Jobs Value,"
        "Month Time"
    )
    assert [int(record[0]) for record in records] == list(range(36))
    assert [record[10] for record in records] == [
        *[*[""] * 11, *(f"{total}.0" for total in range(12, 19))],
        *[*[""] * 11, "12.0", *[""] * 6],
    ]


@pytest.mark.parametrize(
    ("fault", "kind"),
    [
        (b.activity("2024-Q1", 1.0, region="000003"), "clashing_cells"),
        (b.activity("2024-Q5", 1.0), "invalid_periods"),
    ],
)
def test_strict_mode_failure_preserves_previous_report(
    spark, land, output, fault, kind
):
    valid_rows = [b.activity("2024Q1", 1.0, region="000002")]
    input_dir = land(
        activity_obs=valid_rows, code_lists=b.code_lists(), region_codes=REGIONS
    )
    activity_report(spark, input_dir, str(output))
    previous_files = list_part_files(output / "activity_report")

    land(activity_obs=[fault])
    with pytest.raises(DataQualityError, match=kind):
        activity_report(spark, input_dir, str(output), strict=True)
    assert list_part_files(output / "activity_report") == previous_files
    assert len(read_parquet_rows(output / "quarantine/activity_report" / kind)) == 1

    activity_report(spark, input_dir, str(output))
    assert list_part_files(output / "activity_report").isdisjoint(previous_files)
    assert len(read_csv_rows(output / "activity_report")) == 2


def test_missing_inputs_raise_before_any_write(spark, land, output):
    input_dir = land(
        approvals_obs=[b.approval("2022-01", 1.0)],
        activity_obs=[],
        cube_messages=[
            b.message("<cut"),
            b.message(b.build_xml_body(), http_status=504),
        ],
        workbook_files=[
            b.build_download(b.build_workbook({}), "demolitions", "sep-2024")
        ],
        code_lists=b.code_lists(),
        region_codes=REGIONS,
    )
    for job, reason in [
        (approvals_report, "no rows of vintage 2016_2021"),
        (activity_report_from_replies, "no usable reply"),
        (demolitions_report, "release oct-2024 of demolitions"),
        (refresh.refresh_all_reports, "has not landed"),
    ]:
        with pytest.raises(MissingInputError, match=reason):
            job(spark, input_dir, str(output))
    assert not output.exists()


def test_responses_for_other_cube_do_not_overwrite_report(spark, tmp_path, output):
    observation_by_cube = {
        "activity": b.build_observation(b.ACTIVITY_SERIES, "2024-Q1", "1"),
        "approvals": b.build_observation(b.APPROVALS_SERIES, "2024-01", "1"),
    }
    for cube, fields in observation_by_cube.items():
        messages = [b.message(b.build_xml_body(fields)), b.message("<cut")]
        tables = {
            "cube_messages": messages,
            "code_lists": b.code_lists(),
            "region_codes": REGIONS,
        }
        b.write_tables(tmp_path / cube, **tables)
    for cube, other_cube in permutations(observation_by_cube):
        job = JOBS[f"{cube}_report_from_replies"]
        report_dir = output / f"{cube}_report"
        job(spark, str(tmp_path / cube), str(output))
        previous_files = list_part_files(report_dir)
        with pytest.raises(
            MissingInputError, match=f"no usable reply for {cube}_report"
        ):
            job(spark, str(tmp_path / other_cube), str(output))
        assert list_part_files(report_dir) == previous_files


def test_vintage_with_only_small_area_rows_counts_as_missing(
    spark, awkward_dir, land, output
):
    approvals_report(spark, awkward_dir, str(output))
    previous_files = list_part_files(output)
    other_tables = ("activity_obs", "workbook_files", "code_lists", "region_codes")
    input_dir = land(
        approvals_obs=[
            b.approval("2022-01", 1.0),
            b.approval("2020-01", 1.0, region_type="SA2"),
        ],
        **{
            name: pq.read_table(f"{awkward_dir}/{name}.parquet")
            for name in other_tables
        },
    )
    for job in (approvals_report, refresh.refresh_all_reports):
        with pytest.raises(
            MissingInputError, match="vintage 2016_2021 for approvals_report"
        ):
            job(spark, input_dir, str(output))
    assert list_part_files(output) == previous_files


def test_sheet_validation_errors_are_quarantined(spark, land, output):
    cells = b.build_sheet_cells(
        ["m ; Houses ; West ;", "m ; Houses ; East ;", "other;Houses;East"],
        [date(2024, 6, 1), "np", 1, 2],
        ["2024-03-01", " 4 ", None, None],
        ["Sum of column", "n.a."],
        [None, 9],
    )
    files = [
        b.build_download(b.build_workbook(cells), "demolitions", "nov-2024"),
        b.build_download(None, "demolitions", "nov-2024", "two"),
    ]
    input_dir = land(workbook_files=files)
    run_date = date(2025, 1, 1)
    with pytest.raises(DataQualityError, match="6 faults"):
        demolitions_report(
            spark, input_dir, str(output), run_date=run_date, strict=True
        )
    assert not (output / "demolitions_report").exists()
    errors = read_parquet_rows(output / "quarantine/demolitions_report/sheet_faults")
    assert sorted((row["fault"], row["row_no"]) for row in errors) == [
        *[("given_twice", None)] * 2,
        ("not_number", 11),
        ("undated_row", 13),
        ("undated_row", 14),
        ("unreadable_file", None),
    ]

    demolitions_report(spark, input_dir, str(output), run_date=run_date)
    header, *records = read_csv_rows(output / "demolitions_report")
    assert header[6] == "Dwelling Units Approved for Demolition"
    assert [(record[5], record[0], record[6]) for record in records] == [
        ("2024Q1", "East", ""),
        ("2024Q1", "West", "4.0"),
        ("2024Q2", "East", ""),
        ("2024Q2", "West", ""),
    ]


def test_refresh_resumes_after_verification_failure(
    spark, awkward_dir, output, monkeypatch
):
    write_csv = refresh.write_csv

    def write_csv_dropping_first_row(df, path):
        write_csv(df.filter("row_index > 0") if "row_index" in df.columns else df, path)

    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="approvals_report"
    ):
        patch.setattr(refresh, "write_csv", write_csv_dropping_first_row)
        refresh.refresh_all_reports(spark, awkward_dir, str(output))
    assert not (output / "approvals_report").exists()
    assert len(list((output / "manifest/2024-12-15").glob("*.json"))) == 4
    activity_files = list_part_files(output / "activity_report")

    resumed_rows = to_tuples(
        refresh.refresh_all_reports(spark, awkward_dir, str(output))
    )
    assert list_part_files(output / "activity_report") == activity_files
    for name, row_count, *_ in resumed_rows:
        assert len(read_csv_rows(output / name)) == row_count + 1

    all_files = list_part_files(output)
    assert (
        to_tuples(refresh.refresh_all_reports(spark, awkward_dir, str(output)))
        == resumed_rows
    )
    assert list_part_files(output) == all_files

    rebuilt_df = refresh.refresh_all_reports(
        spark, awkward_dir, str(output), rebuild=True
    )
    assert_same_rows(rebuilt_df, resumed_rows)
    assert list_part_files(output / "activity_report").isdisjoint(activity_files)


def test_backfill_resumes_and_reprocesses_selected_releases(
    spark, awkward_dir, output, monkeypatch
):
    expected = run_sql(build_query("backfill_sheet_reports"), awkward_dir)
    transforms = iter([backfill.sheet_totals])
    table_dir = output / "sheet_totals"
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            backfill, "sheet_totals", lambda cells_df: next(transforms)(cells_df)
        )
        backfill.backfill_sheet_reports(
            spark, awkward_dir, str(output), releases_per_pass=5
        )
    first_batch_files = list_part_files(table_dir)
    assert len({path.parent for path in first_batch_files}) == 5

    resumed_df = backfill.backfill_sheet_reports(spark, awkward_dir, str(output))
    assert_same_table(resumed_df.toArrow(), expected)
    all_files = list_part_files(table_dir)
    assert first_batch_files < all_files

    releases = ["dwellings_not_commenced/a/b=c"]
    reprocessed_df = backfill.backfill_sheet_reports(
        spark, awkward_dir, str(output), redo=releases
    )
    assert_same_table(reprocessed_df.toArrow(), expected)
    assert {path.parent.name for path in all_files ^ list_part_files(table_dir)} == {
        "release_name=a%2Fb%3Dc"
    }


def test_exported_workbooks_store_codes_as_text_and_values_as_numbers(
    spark, land, output
):
    area = {"region_type": "SA2", "region": "00000111001"}
    rows = [
        b.approval("2024-01", 12345678.5, **area),
        b.approval("2024-03", None, **area),
        b.approval("2024-04", 0.0, **area, building_type="110"),
        b.approval("2020-01", 3.0, region_type="LGA2020", region="000001100"),
        b.approval("2020-01", 4.0, region_type="LGA2020", region="000002100"),
    ]
    regions = [b.region("00000111001", " <Dale> & \x01 Glen ", "SA2")]
    input_dir = land(
        approvals_obs=rows, code_lists=b.code_lists(), region_codes=regions
    )
    for _ in range(2):
        export_area_workbooks(spark, input_dir, str(output))
    export_dir = output / "area_workbooks"
    assert {path.name for path in export_dir.iterdir()} == {
        "state_000001.xlsx",
        "state_000002.xlsx",
    }
    sheet_rows = by_hand.read_exported_rows(
        (export_dir / "state_000001.xlsx").read_bytes(), "SA2"
    )
    assert [row[3] for row in sheet_rows] == ["building_type", "110", "TOT"]
    assert [row[11:] for row in sheet_rows] == [
        ["region_label", "2024-01", "2024-03", "2024-04"],
        [" <Dale> & \ufffd Glen ", None, None, 0.0],
        [" <Dale> & \ufffd Glen ", 12345678.5, None, None],
    ]


def test_exports_one_workbook_per_state_or_raises_size_error(
    spark, awkward_dir, output, monkeypatch
):
    sheets = export_area_workbooks(spark, awkward_dir, str(output)).collect()
    files = set((output / "area_workbooks").iterdir())
    assert {path.name for path in files} == {
        f"state_{row.state_code}.xlsx" for row in sheets
    }
    max_series_count = max(row.series_count for row in sheets)
    monkeypatch.setattr(xlsx, "MAX_ROWS", max_series_count)
    with pytest.raises(SizeLimitError, match=f"needs {max_series_count + 1} rows"):
        export_area_workbooks(spark, awkward_dir, str(output))
    assert set((output / "area_workbooks").iterdir()) == files


def test_single_column_csvs_are_sorted(spark, awkward_dir, output, many_partitions):
    dimension_df = JOBS["building_type_dimension"](spark, awkward_dir, str(output))
    labels = [
        [row.building_type] for row in dimension_df.orderBy("list_position").collect()
    ]
    assert read_csv_rows(output / "building_types") == [["Building Type"], *labels]
    assert labels[3:5] == [["Detached houses"], ['Attached, "semi" homes']]

    JOBS["month_end_calendar"](spark, awkward_dir, str(output))
    dates = [text for (text,) in read_csv_rows(output / "calendar")]
    assert dates[:3] + dates[9:10] == ["Date", "30/06/1955", "31/07/1955", "29/02/1956"]
    assert (len(dates), dates[-1]) == (836, "31/12/2024")
