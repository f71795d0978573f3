"""Test the side outputs that jobs write in addition to their main result."""

from __future__ import annotations

from lintel.catalog import JOBS
from lintel.sql import build_query
from tests import building as b
from tests.comparing import read_parquet_rows, run_sql


def ids(sql: str, input_dir: str) -> list[int]:
    return sorted(
        run_sql(f"SELECT DISTINCT obs_id FROM ({sql})", input_dir)["obs_id"].to_pylist()
    )


def test_every_distinct_row_is_either_accepted_or_quarantined(
    spark, awkward_dir, output
):
    JOBS["validate_observations"](spark, awkward_dir, str(output))
    for cube in ("approvals", "activity"):
        accepted = read_parquet_rows(output / f"{cube}_validated/status=accepted")
        quarantined = read_parquet_rows(output / f"{cube}_validated/status=quarantined")
        all_ids = ids(f"FROM {cube}_obs", awkward_dir)
        assert sorted(row["obs_id"] for row in accepted + quarantined) == all_ids
        valid_ids = ids(build_query(f"{cube}_deliveries"), awkward_dir)
        assert sorted(row["obs_id"] for row in accepted) == valid_ids
        assert all(
            {"wrong_freq", "bad_period"} & set(row["faults"]) for row in quarantined
        )


def test_valid_sheets_are_listed(spark, land, output):
    valid_cells, invalid_cells = (
        b.build_archive_rows(
            b.build_sheet_cells(["m;Houses;East"], ["2024-03-01", value]),
            "demolitions",
            "feb-2024",
        )
        for value in (" 1 ", "np")
    )
    JOBS["validate_sheets"](
        spark, land(sheet_cells=valid_cells + invalid_cells), str(output)
    )
    (valid_sheet,) = read_parquet_rows(output / "faultless_sheets")
    assert valid_sheet["file_id"] == valid_cells[0]["file_id"]
    assert [row["fault"] for row in read_parquet_rows(output / "sheet_faults")] == [
        "not_number"
    ]


def test_unmatched_keys_are_distinguished_from_malformed_keys(spark, land, output):
    keys = [
        {"key_id": key_id, "cube_name": "approvals", "series_key": key}
        for key_id, key in enumerate(["1......", "2......", "1.", None])
    ]
    input_dir = land(
        series_keys=keys, approvals_obs=[b.approval("2024-01", 1.0)], activity_obs=[]
    )
    JOBS["select_series"](spark, input_dir, str(output))
    errors = {
        row["key_id"]: row["fault"] for row in read_parquet_rows(output / "key_faults")
    }
    assert errors == {1: "selects_nothing", 2: "malformed", 3: "malformed"}


def test_small_area_conflicts_are_quarantined(spark, land, output):
    regions = [b.region(code, "Vale", "SA2") for code in ("1", "2")]
    rows = [
        b.approval(month, 1.0, region_type="SA2", region=code)
        for code, month in [
            ("1", "2021-06"),
            ("1", "2021-07"),
            ("2", "2021-07"),
            ("2", "2021-08"),
        ]
    ]
    input_dir = land(approvals_obs=rows, region_codes=regions)
    report_df = JOBS["small_area_report"](spark, input_dir, str(output))
    assert [row.obs_value for row in report_df.orderBy("month").collect()] == [
        1.0,
        None,
        1.0,
    ]
    (conflict,) = read_parquet_rows(
        output / "quarantine/small_area_report/clashing_cells"
    )
    assert (conflict["area"], conflict["month"], conflict["claims"]) == (
        "Vale",
        "2021-07",
        2,
    )


def test_slice_partition_codes_remain_strings(spark, land, output):
    rows = [
        b.approval("2024-01", 1.0, region_type="SA2", building_type=c)
        for c in ("110", "0110")
    ]
    slices = JOBS["scan_slices"](spark, land(approvals_obs=rows), str(output)).collect()
    assert [(row.building_type, row.observations) for row in slices if row.present] == [
        ("110", 1)
    ]
    assert len(slices) == 26
    assert (
        output / "approvals_slices/vintage=2021_onwards/building_type=0110"
    ).is_dir()
