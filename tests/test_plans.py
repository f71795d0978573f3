"""Test the physical plan properties that determine whether a job scales to large inputs."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from lintel.catalog import JOBS
from lintel.operators import skew
from lintel.operators.ordering import asc_nulls_last
from lintel.plans.quality import labels
from lintel.plans.reports import cube_reports, republish
from lintel.plans.reports.cube_reports import ACTIVITY_REPORT
from lintel.session import default_settings
from lintel.sinks import batch_tables
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_codebook, read_deliveries
from lintel.sources.tables import read_table
from lintel.sql import build_query
from tests import building as b
from tests.comparing import assert_same_table, run_sql


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan as untruncated text."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    conf_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    for conf_key in conf_keys:
        spark.conf.set(conf_key, 10_000)
    yield explain
    for conf_key in conf_keys:
        spark.conf.unset(conf_key)


def test_cube_report_pushes_down_filters_and_range_partitions_once(
    spark, awkward_dir, plan
):
    codebook = read_codebook(spark, awkward_dir)
    activity_df = read_table(spark, awkward_dir, "activity_obs")
    deliveries_df = ACTIVITY_REPORT.deliveries(activity_df, codebook)
    pushdown_pattern = (
        r"PushedFilters: .*In\(price_adj, \[CUR,NOM\]\).*EqualTo\(tsest,10\)"
    )
    assert re.search(pushdown_pattern, plan(deliveries_df))
    report_df = ACTIVITY_REPORT.rows(
        ACTIVITY_REPORT.figures(deliveries_df), codebook, to_sort=True
    )
    plan_text = plan(
        report_df.orderBy(*asc_nulls_last([*ACTIVITY_REPORT.layout.labels, "period"]))
    )
    assert plan_text.count("Exchange rangepartitioning") == 1
    assert plan_text.count("Window [") == 1
    assert len(re.findall(r"Join |Cartesian", plan_text)) == 1
    assert "activity_obs" not in plan_text


@pytest.mark.parametrize("name", ["activity_report", "approvals_report"])
def test_full_cube_report_scans_skewed_cube_twice(spark, skewed_dir, monkeypatch, name):
    rows_read = spark.sparkContext.accumulator(0)
    row_counts = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_read_table(*args):
        cube_df = read_table(*args)
        row_counts.append(cube_df.count())
        return cube_df.mapInArrow(count_rows, cube_df.schema)

    monkeypatch.setattr(cube_reports, "read_table", spy_read_table)
    JOBS[name](spark, skewed_dir).collect()
    assert [rows_read.value] == [2 * row_count for row_count in row_counts]


def test_small_area_report_merges_vintages_and_sums_in_one_shuffle(
    spark, awkward_dir, plan, monkeypatch
):
    monkeypatch.setattr(OutputStore, "table", lambda self, name, df: df)
    plan_text = plan(JOBS["small_area_report"](spark, awkward_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan_text)
    assert [key for key in shuffle_keys if key not in ("code", "period")] == ["area"]


@pytest.mark.parametrize(
    "name",
    [
        "derive_missing_types",
        "flag_outliers",
        "forecast_approvals",
        "interpolate_gaps",
        "pivot_periods",
        "reconcile_stock_and_flow",
        "reconcile_totals",
        "seasonal_adjustment",
        "value_per_dwelling",
        "year_end_as_published",
        "year_end_growth",
    ],
)
def test_series_jobs_scan_and_shuffle_once(spark, awkward_dir, plan, name):
    plan_text = plan(JOBS[name](spark, awkward_dir))
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)


def test_hot_series_is_partially_aggregated_before_shuffle(
    spark, skewed_dir, plan, monkeypatch
):
    # Disable checkpointing so that the plan shows both branches.
    monkeypatch.setattr(skew, "checkpoint", lambda df: df)
    plan_text = plan(JOBS["year_end_growth"](spark, skewed_dir))
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (2, 2)
    assert "partial_max_by" in plan_text.rpartition("Exchange")[2]


def test_unpivot_periods_does_not_shuffle(spark, awkward_dir, plan):
    assert "Exchange" not in plan(JOBS["unpivot_periods"](spark, awkward_dir))


def test_unpivot_series_uses_equi_joins(spark, awkward_dir, plan):
    plan_text = plan(JOBS["unpivot_series"](spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop", plan_text)
    assert "EqualTo(sheet_name,Data1), EqualTo(row_no,1)" in plan_text


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan):
    plan_text = plan(JOBS["top_small_areas"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan_text)


def test_scan_slices_prunes_partitions(spark, awkward_dir, plan):
    plan_text = plan(JOBS["scan_slices"](spark, awkward_dir))
    assert re.search(r"PartitionFilters: \[vintage#\d+ IN .*building_type", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "year_end_as_published",
        "activity_year_end_all_bases",
        "implied_adjustments",
        "reconcile_totals",
    ],
)
def test_partition_count_scales_with_input_size(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(skew, "_SIGHTINGS", skew.HOT_KEY_MIN_ROWS)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50, raising=False)
    result_df = JOBS[name](spark, awkward_dir)
    assert result_df.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_same_table(result_df.toArrow(), run_sql(build_query(name), awkward_dir))


def test_no_sort_after_exploding_run_dates(spark, awkward_dir, plan):
    after_explode, explode_node, _ = plan(
        JOBS["year_end_as_published"](spark, awkward_dir)
    ).partition("Generate")
    assert explode_node and "Sort" not in after_explode


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("decode_dimensions", "approvals_labelled"),
        ("scan_slices", "approvals_slices"),
        ("scan_workbook_cells", "workbook_cells"),
    ],
)
def test_partitioned_writes_do_not_sort(
    spark, awkward_dir, output, monkeypatch, name, table
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result_df = JOBS[name](spark, awkward_dir, str(output))
    partitions = {path.parent for path in (output / table).rglob("part-*")}
    assert 1 < len(partitions) < writer_limits[-1]
    # scan_slices writes the full cube but returns only a summary.
    expected_df = (
        read_table(spark, awkward_dir, "approvals_obs")
        if name == "scan_slices"
        else result_df
    )
    assert spark.read.parquet(str(output / table)).count() == expected_df.count() > 0


def test_overlaps_are_detected_without_exploding_months(spark, land, plan, monkeypatch):
    spans = {
        "A": ("2010-01", 60),
        "B": ("2011-01", 2),
        "C": ("2014-12", 9),
        "D": ("2016-01", 9),
    }
    input_dir = land(
        approvals_obs=[
            b.approval(m, 1.0, region=r) for r in spans for m in b.months(*spans[r])
        ],
        region_codes=[b.region(code, "East") for code in spans],
        code_lists=b.code_lists(),
    )
    plans, original_checkpoint = [], labels.checkpoint
    monkeypatch.setattr(
        labels,
        "checkpoint",
        lambda df: plans.append(plan(df)) or original_checkpoint(df),
    )
    duplicates = JOBS["duplicate_cell_audit"](spark, input_dir).collect()
    assert sorted(row.month for row in duplicates) == ["2011-01", "2011-02", "2014-12"]
    assert plans and not any("explode" in plan_text for plan_text in plans)


def test_upsert_loads_observations_in_one_shuffle(
    spark, awkward_dir, plan, monkeypatch
):
    plans = []
    original_write = batch_tables.write_partitioned

    def spy_write(df, *args):
        plans.append(plan(df))
        original_write(df, *args)

    monkeypatch.setattr(batch_tables, "write_partitioned", spy_write)
    JOBS["upsert_observations"](spark, awkward_dir)
    assert plans[0].count("Exchange") == 1


@pytest.mark.parametrize(
    ("month", "compared", "expected"),
    [
        ("2022-10", 3, {("East", "revised"): 4}),
        (
            "2021-03",
            44,
            {("East", "added"): 2, ("East", "revised"): 11, ("West", "removed"): 11},
        ),
    ],
)
def test_report_diff_starts_at_first_changed_period(
    spark, land, monkeypatch, month, compared, expected
):
    # No series has March 2021, so adding it shifts the rolling 12-month windows of both states.
    history = [m for m in b.months("2020-01", 36) if m != "2021-03"]
    vintages = {m: "2016_2021" if m < "2021-07" else "2021_onwards" for m in history}
    states = {"000001": "East", "000002": "West"}
    observation = b.build_observation(b.APPROVALS_SERIES, month, "5")
    body = b.build_csv_body(observation, dataflow="APPROVALS_2021_ONWARDS")
    input_dir = land(
        approvals_obs=[
            b.approval(m, 1.0, region=r, vintage=vintages[m])
            for r in states
            for m in history
        ],
        activity_obs=[b.activity("2021Q1", 1.0)],
        cube_messages=[b.message(body, "text/csv", received_at=datetime(2024, 12, 1))],
        region_codes=[b.region(*state) for state in states.items()],
        code_lists=b.code_lists(),
    )
    row_counts = {}
    original_diff = republish.changed_figures

    def spy_diff(old_df, new_df, layout):
        row_counts[layout.name] = new_df.count()
        return original_diff(old_df, new_df, layout)

    monkeypatch.setattr(republish, "changed_figures", spy_diff)
    changes = JOBS["republish_with_changes"](spark, input_dir).collect()
    assert Counter((row.state, row.change_kind) for row in changes) == expected
    assert row_counts == {"approvals_report": compared, "activity_report": 0}


def test_region_rollup_shuffles_by_year_not_period(spark, awkward_dir, plan):
    plan_text = plan(JOBS["region_rollup"](spark, awkward_dir))
    (shuffle_keys,) = re.findall(r"Exchange hashpartitioning\((ancestor.*)", plan_text)
    assert "year" in shuffle_keys and "period" not in shuffle_keys


def test_activity_totals_and_gaps_share_one_sort(spark, awkward_dir, plan):
    assert (
        plan(JOBS["activity_year_end_all_bases"](spark, awkward_dir)).count("Sort [")
        == 1
    )


def test_version_pairing_reuses_existing_sort_order(spark, awkward_dir, plan):
    plan_text = plan(JOBS["implied_adjustments"](spark, awkward_dir))
    assert (plan_text.count("Sort ["), plan_text.count("HashAggregate")) == (1, 0)


def test_series_are_decomposed_once_without_window_functions(spark, awkward_dir, plan):
    plan_text = plan(JOBS["seasonal_adjustment"](spark, awkward_dir))
    assert (
        plan_text.count("Sort ["),
        plan_text.count("Window"),
        plan_text.count("factored("),
    ) == (1, 0, 1)


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_reconcile_totals_aggregates_per_arrow_batch(
    spark, awkward_dir, plan, batch_rows
):
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result_df = JOBS["reconcile_totals"](spark, awkward_dir)
        plan_text = plan(result_df)
        assert (plan_text.count("Sort ["), plan_text.count("HashAggregate")) == (1, 0)
        assert_same_table(
            result_df.toArrow(), run_sql(build_query("reconcile_totals"), awkward_dir)
        )


def test_reconcile_totals_does_not_replicate_rows_per_hierarchy(
    spark, awkward_dir, plan
):
    plan_text = plan(JOBS["reconcile_totals"](spark, awkward_dir))
    assert not re.search("Generate|Expand|Union", plan_text)


def test_reconcile_totals_handles_null_codes_duplicates_and_self_references(
    spark, land
):
    def make_sector_rows(values: dict, **codes) -> list[dict]:
        return [
            b.approval("2021-01", values[code], sector=code, **codes) for code in values
        ]

    input_dir = land(
        approvals_obs=[
            *make_sector_rows(
                {"9": 3.0, "1": 1.0, "5": 2.0, None: 7.0}, region=None, work_type=None
            ),
            *make_sector_rows({"9": 4.0, "1": 1.0, "5": 2.0}, region="copied") * 2,
            *make_sector_rows({"9": 2.0, "1": 1.0}, region="short") * 2,
            *make_sector_rows({"9": 1.0, "1": 1.0, "5": None}, region="blank"),
            *make_sector_rows({"1": 1.0, "5": 2.0}, region="no total"),
            *make_sector_rows({"X": 5.0}, region="own total"),
        ],
        code_lists=[*b.code_lists(), b.code("SECTOR", "X", "Its own total", "X")],
    )
    actual = JOBS["reconcile_totals"](spark, input_dir).collect()
    assert Counter((row.dimension, row.region, *row[-4:]) for row in actual) == {
        ("SECTOR", None, 3.0, 2, 3.0, True): 1,
        ("SECTOR", "copied", 4.0, 2, 3.0, False): 1,
        ("SECTOR", "own total", 5.0, 1, 5.0, True): 1,
    }


def test_measures_for_a_period_are_checkpointed_as_one_row(spark, land, monkeypatch):
    values = {"M1": 1.0, "M2": None, "M3": 3.0, "unlisted": 4.0}
    rows = [b.activity("2021Q1", 9.0, "2023-01-01", measure=code) for code in values]
    rows += [
        b.activity("2021Q1", value, measure=code) for code, value in values.items()
    ]
    checkpointed = []
    original_checkpoint = cube_reports.checkpoint
    monkeypatch.setattr(
        cube_reports,
        "checkpoint",
        lambda df: checkpointed.append(df) or original_checkpoint(df),
    )
    deliveries_df = read_deliveries(
        spark, land(activity_obs=rows), ACTIVITY_REPORT.cube
    )
    latest_df = ACTIVITY_REPORT.figures(deliveries_df).rows
    assert sorted(map(tuple, latest_df.select("measure", "obs_value").collect())) == [
        *values.items()
    ]
    assert [df.count() for df in checkpointed] == [2]
