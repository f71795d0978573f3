"""Test that a hot key changes the query plan without changing results or overloading a task."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from lintel.catalog import JOBS
from lintel.datasets import APPROVALS
from lintel.operators.codebook import RegionCodeList
from lintel.operators.sheets import ROWS_PER_CHUNK
from lintel.operators.skew import (
    find_hot_keys,
    repartition_with_skew_handling,
    skew_safe_lookup,
)
from lintel.plans.dimensions import selections
from lintel.sql import build_query
from tests import building as b
from tests.comparing import assert_same_rows, assert_same_table, run_sql, to_tuples


@pytest.mark.parametrize(
    "name",
    [
        "approvals_report",
        "approvals_vs_commencements",
        "reconcile_totals",
        "revision_history",
        "stream_year_end_totals",
        "year_end_as_published",
        "year_end_growth",
    ],
)
def test_job_matches_reference_sql_on_skewed_input(spark, skewed_dir, name):
    assert_same_table(
        JOBS[name](spark, skewed_dir).toArrow(), run_sql(build_query(name), skewed_dir)
    )


def test_only_hot_keys_are_reduced_before_repartitioning(spark, many_partitions):
    df = spark.range(900, numPartitions=9).selectExpr(
        "IF(id < 300, NULL, id DIV 2) AS key"
    )
    result_df = repartition_with_skew_handling(
        df, ["key"], lambda hot_df: hot_df.distinct(), hot_rows=100
    )
    assert_same_rows(result_df, [(None,), *[(key,) for key in range(150, 450)] * 2])
    assert len(set(to_tuples(result_df.select("key", F.spark_partition_id())))) == 301


def test_key_still_hot_after_reduction_spans_multiple_partitions(
    spark, many_partitions
):
    df = spark.range(4500, numPartitions=9).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    result_df = repartition_with_skew_handling(
        df, ["key"], lambda hot_df: hot_df.distinct(), hot_rows=100
    )
    assert_same_rows(result_df, to_tuples(df))
    key_partitions = to_tuples(result_df.select("key", F.spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 2


def test_hot_key_threshold_is_relative_to_partition_size(spark):
    uniform_df = spark.range(50_000).selectExpr("id % 100 AS key")
    assert find_hot_keys(uniform_df, ["key"], min_rows=100) is None
    skewed_df = uniform_df.union(spark.range(10_000).selectExpr("7L"))
    is_hot = find_hot_keys(skewed_df, ["key"], min_rows=100)
    assert to_tuples(skewed_df.filter(is_hot).distinct()) == [(7,)]


def max_task_row_share(df) -> float:
    """Return the largest fraction of rows produced by a single task."""
    row_counts = Counter(
        row[-1] for row in to_tuples(df.withColumn("task", F.spark_partition_id()))
    )
    return max(row_counts.values()) / row_counts.total()


def test_hot_region_lookup_is_distributed_without_broadcast(spark, many_partitions):
    fields = ["id AS seq", "STRING(id) AS code", "'Place ' || id AS label"]
    regions_df = spark.range(90_000).selectExpr(
        *fields, "'SA2' AS region_level", "'' AS parent_code"
    )
    facts_df = spark.range(90_000, numPartitions=32).selectExpr(
        "STRING(id % 2 * id) AS region"
    )
    labelled_df = RegionCodeList(regions_df, max_broadcast_bytes=0).with_label(
        facts_df, "label"
    )
    assert labelled_df.filter("label = 'Place ' || region").count() == 90_000
    assert max_task_row_share(labelled_df) < 0.3


def test_wildcard_key_join_is_distributed_across_tasks(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(
        selections, "skew_safe_lookup", partial(skew_safe_lookup, max_bytes=0)
    )
    codes = {name: F.lit(code) for name, code in b.APPROVALS_SERIES.items()}
    obs_df = (
        spark.range(60_000)
        .toDF("obs_id")
        .withColumns(codes | {"region": F.hex("obs_id")})
    )
    keys_df = spark.sql(
        "SELECT 1L AS key_id, 'approvals' AS cube_name, '......M' AS series_key"
    )
    matches_df = selections.match_series_keys(keys_df, obs_df, APPROVALS)
    assert matches_df.count() == 60_000 and max_task_row_share(matches_df) < 0.55


def test_large_sheet_is_unpivoted_across_row_chunks(spark, land):
    rows = [
        [
            date(1990, 1, 1) + timedelta(days=30 * n),
            n,
            n if n > 2 * ROWS_PER_CHUNK else None,
            None,
        ]
        for n in range(3 * ROWS_PER_CHUNK)
    ]
    cells = b.build_archive_rows(
        b.build_sheet_cells(["full", "late", "blank"], *rows), "demolitions", "feb-2024"
    )
    input_dir = land(sheet_cells=cells + cells[-1:] * len(cells))
    actual = JOBS["unpivot_series"](spark, input_dir).toArrow()
    assert len(actual) == 3 * len(rows)
    assert_same_table(actual, run_sql(build_query("unpivot_series"), input_dir))
