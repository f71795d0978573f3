"""Test the operators on small DataFrames against hand-computed or brute-force results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lintel.errors import MissingInputError, SchemaError
from lintel.functions.periods import MONTHLY
from lintel.operators.codebook import DimensionCodeLists
from lintel.operators.counting import count_distinct_keys, count_distinct_numbers
from lintel.operators.graphs import find_ancestors, connected_components
from lintel.operators.grid import PeriodGrid
from lintel.operators.identities import derive_missing_values
from lintel.operators.ordering import add_row_numbers
from lintel.operators.presentation import rename_to_headings
from lintel.operators.reshape import (
    join_vintages,
    measures_to_columns,
    periods_to_columns,
    unpivot_periods,
    union_by_name,
)
from lintel.operators.skew import find_hot_keys, salted_lookup, skew_safe_lookup
from lintel.operators.trailing import (
    with_rolling_period_totals,
    with_rolling_row_totals,
)
from lintel.operators.versions import build_version_history
from tests import building as b
from tests.comparing import assert_same_rows, to_tuples

OBSERVATION_SCHEMA = "name string, period int, obs_value double"
TOTAL_COLUMNS = {"total": "obs_value"}


@pytest.fixture
def with_gap(spark):
    """Return series A with values 1 to 9 in periods 1 to 9, omitting the row for period 5."""
    return spark.createDataFrame(
        [("A", p, float(p)) for p in range(1, 10) if p != 5], OBSERVATION_SCHEMA
    )


def collect_totals(df, name="A") -> list:
    return [row.total for row in df.orderBy("period").collect() if row["name"] == name]


def test_period_present_only_in_another_series_nulls_four_totals(spark, with_gap):
    df = with_gap.union(spark.createDataFrame([("B", 5, 0.0)], OBSERVATION_SCHEMA))
    dense_df = PeriodGrid.of(df).densify_with_totals(df, ["name"], TOTAL_COLUMNS, 4)
    assert collect_totals(dense_df) == [
        None,
        None,
        None,
        10,
        None,
        None,
        None,
        None,
        30,
    ]
    assert collect_totals(dense_df, "B") == [None] * 9


def test_period_missing_from_all_series_is_skipped(with_gap):
    dense_df = PeriodGrid.of(with_gap).densify_with_totals(
        with_gap, ["name"], TOTAL_COLUMNS, 4
    )
    assert collect_totals(dense_df) == [None, None, None, 10, 15, 20, 25, 30]


def test_rolling_period_totals_do_not_skip_missing_periods(with_gap):
    totals_df = with_rolling_period_totals(with_gap, ["name"], TOTAL_COLUMNS, 4)
    assert collect_totals(totals_df) == [None, None, None, 10, None, None, None, 30]


def test_rolling_row_totals_respect_min_values(with_gap):
    totals_df = with_rolling_row_totals(
        with_gap, ["name"], TOTAL_COLUMNS, 4, min_values=2
    )
    assert collect_totals(totals_df) == [None, 3, 6, 10, 15, 20, 25, 30]


def test_null_key_rows_are_kept_with_null_totals(spark):
    rows = [(name, period, 0.0) for name in ("A", None) for period in range(4)]
    df = spark.createDataFrame(rows, OBSERVATION_SCHEMA)
    dense_df = PeriodGrid.of(df).densify_with_totals(df, ["name"], TOTAL_COLUMNS, 4)
    assert collect_totals(dense_df) == [None, None, None, 0]
    assert collect_totals(dense_df, None) == [None] * 4


def test_pivot_round_trip_matches_densify(spark):
    rng = Random(1)
    periods = MONTHLY.between("2020-10", "2021-09")
    rows = [(n, p, rng.random()) for n in ("A", "B", "C", "D", None) for p in periods]
    sparse_df = spark.createDataFrame(
        rows[:12] + rng.sample(rows[12:], 12), OBSERVATION_SCHEMA
    )
    dense_df = PeriodGrid.of(sparse_df).densify(sparse_df, ["name"]).drop("observed")
    expected = to_tuples(dense_df)
    assert len(expected) == sparse_df.select("name").distinct().count() * 12
    assert_same_rows(
        PeriodGrid.of(dense_df).densify(dense_df, ["name"]).drop("observed"), expected
    )

    def pivot(period_range: range):
        filtered_df = sparse_df.filter(F.col("period").isin(*period_range))
        return periods_to_columns(filtered_df, ["name"], MONTHLY, period_range)

    assert_same_rows(unpivot_periods(pivot(periods), ["name"], MONTHLY), expected)
    joined_df = join_vintages(pivot(periods[:9]), pivot(periods[9:]), ["name"])
    assert_same_rows(unpivot_periods(joined_df, ["name"], MONTHLY), expected)


def test_month_in_both_vintages_is_suffixed_and_cannot_be_unpivoted(spark):
    old_df, new_df = (
        spark.sql(f"SELECT 'A' AS name, {value} AS `2021-07`") for value in (1, 2)
    )
    assert to_tuples(unpivot_periods(old_df, ["name"], MONTHLY)) == [
        ("A", MONTHLY.period("2021-07"), 1)
    ]
    joined_df = join_vintages(old_df, new_df, ["name"])
    assert joined_df.first().asDict() == {
        "name": "A",
        "2021-07_old": 1,
        "2021-07_new": 2,
    }
    with pytest.raises(SchemaError, match="2021-07_old"):
        unpivot_periods(joined_df, ["name"], MONTHLY)


def test_union_by_name_skips_missing_inputs_but_requires_one(spark):
    union_df = union_by_name(
        [spark.sql("SELECT 1 AS a"), None, spark.sql("SELECT 2 AS b, 1 AS a")]
    )
    assert_same_rows(union_df, [(1, None), (1, 2)])
    with pytest.raises(MissingInputError):
        union_by_name([None])


def test_pivot_does_not_sum_duplicate_measures(spark):
    rows = [("A", "1", 2.0), ("A", "1", None), ("A", "2", 3.0), ("B", "9", 1.0)]
    df = spark.createDataFrame(rows, "name string, measure string, obs_value double")
    measures = {"units": "1", "value": "2"}
    wide_df = measures_to_columns(df, ["name"], measures)
    assert_same_rows(wide_df, [("A", None, 3.0, ["1"]), ("B", None, None, None)])
    with pytest.raises(SparkRuntimeException, match="several figures for one cell"):
        measures_to_columns(df, ["name"], measures, strict=True).count()


def test_rows_are_numbered_across_partitions_with_nulls_last(spark, many_partitions):
    names = [f"{number:03d}" for number in range(200)] + [
        "Z",
        "a",
        "\uff21",
        "\U0001d538",
        None,
    ]
    unsorted_df = spark.createDataFrame(
        [(n,) for n in Random(2).sample(names, 205)], "name string"
    )
    numbered_df = add_row_numbers(unsorted_df, ["name"], "place", start=1)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert to_tuples(numbered_df) == [
        (name, row_number) for row_number, name in enumerate(names, 1)
    ]
    assert (
        to_tuples(add_row_numbers(unsorted_df.filter("name = ''"), ["name"], "place"))
        == []
    )


def test_headings_are_trimmed_and_may_contain_dots(spark):
    renamed_df = rename_to_headings(
        spark.sql("SELECT 1 AS a, 2 AS `b `"), {"a": " Shops n.e.c.", "z": "Z"}
    )
    assert renamed_df.columns == ["Shops n.e.c.", "b"]


def test_join_and_inline_code_list_decoding_match(spark):
    entries = [*b.code_lists(), b.code("SECTOR", "5", "Private")]
    codes_df = spark.createDataFrame(pa.Table.from_pylist(entries))
    df = spark.sql("VALUES ('1'), ('5'), ('9'), ('09') AS t(sector)")
    labels = {"1": "Private", "5": "Private", "9": "Total Sector", "09": None}
    for code_lists in (
        DimensionCodeLists(codes_df),
        DimensionCodeLists(codes_df, max_inline=3),
    ):
        decoded_df = code_lists.decode(df, ["sector"], "_label")
        assert dict(to_tuples(decoded_df)) == labels
        assert_same_rows(
            code_lists.where_labelled(df, {"sector": "Private"}), [("1",), ("5",)]
        )
        assert (code_lists.label("sector", "5"), code_lists.label("sector", "09")) == (
            "Private",
            None,
        )
        hierarchy_columns = [
            "sector",
            "sector_parts",
            "sector_parent",
            "sector_parent_parts",
        ]
        assert_same_rows(
            code_lists.with_family(df, "sector")
            .select(*hierarchy_columns)
            .dropna(thresh=2),
            [("1", None, "9", 1), ("9", 1, None, None)],
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions):
    facts_df = spark.range(900, numPartitions=9).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(450).selectExpr("id AS key", "CAST(id AS STRING) AS label")
    expected = [
        (key, str(key) if key < 450 else None) for (key,) in to_tuples(facts_df)
    ]
    assert_same_rows(skew_safe_lookup(facts_df, lookup_df, ["key"]), expected)
    assert_same_rows(
        skew_safe_lookup(facts_df, lookup_df, ["key"], max_bytes=0), expected
    )

    salted_df = salted_lookup(facts_df, lookup_df.hint("merge"), ["key"], hot_rows=100)
    assert_same_rows(salted_df, expected)
    key_partitions = to_tuples(salted_df.select("key", F.spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 2


def test_distinct_counts_handle_bitmap_word_boundaries_and_negatives(
    spark, many_partitions
):
    numbers = {
        "A": [0, 0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)],
        "B": [63, 63],
        None: [0, 63],
    }
    pairs = [(key, number) for key in numbers for number in numbers[key]]
    df = spark.createDataFrame(pairs, "key string, number bigint")
    per_key_df = count_distinct_numbers(df, ["key"], "number", "n")
    assert_same_rows(per_key_df, Counter(key for key, _ in set(pairs)).items())
    per_number_df = count_distinct_keys(df, ["key"], "number", "n")
    assert_same_rows(per_number_df, Counter(number for _, number in set(pairs)).items())


def test_splitting_hot_keys_does_not_change_version_history(spark):
    rng, start = Random(3), datetime(2024, 10, 5, 20)
    rows = []
    for key, num_rows in (("hot", 3000), ("cold", 20)):
        value, published_at = None, start
        for _ in range(num_rows):
            value = rng.choice([None, 1.0, 2.0]) if rng.random() < 0.15 else value
            published_at += timedelta(minutes=rng.choice([1, 1, 7, 45]))
            rows.append({"key": key, "published_at": published_at, "obs_value": value})
    df = spark.createDataFrame(
        rows, "key string, published_at timestamp_ntz, obs_value double"
    )
    df = df.withColumn("obs_id", F.lit(0))
    is_hot_key = find_hot_keys(df, ["key"], min_rows=1000)
    assert to_tuples(df.filter(is_hot_key).select("key").distinct()) == [("hot",)]
    assert_same_rows(
        build_version_history(df, ["key"], is_hot_key),
        to_tuples(build_version_history(df, ["key"])),
    )


def test_unlisted_parent_is_used_as_input_but_not_derived(spark):
    rows = [
        ("A", "all", 5.0),
        ("A", "x", 2.0),
        ("B", "x", 1.0),
        ("B", "y", 1.0),
        ("C", "x", None),
    ]
    df = spark.createDataFrame(rows, "name string, kind string, obs_value double")
    derived_df = derive_missing_values(
        df, ["name"], "kind", {"x": "all", "y": "all", "z": "z"}
    )
    assert to_tuples(derived_df) == [("A", "y", 3.0, 1, "parent")]


def test_find_ancestors_handles_long_chains_and_cycles(spark):
    parents = {n: n + 1 for n in range(20)} | {
        20: 17,
        30: 30,
        40: 41,
        41: 40,
        50: 3,
        60: 61,
    }
    expected = set()
    for code in parents:
        ancestor = code
        for _ in parents:
            ancestor = parents.get(ancestor, ancestor)
            expected |= {(code, ancestor)} - {(code, code)}
    edges_df = spark.createDataFrame(list(parents.items()), "code long, parent long")
    assert_same_rows(find_ancestors(edges_df), expected)


def test_connected_components_handles_shuffled_chains_and_stars(spark, many_partitions):
    chain = Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, n) for n in range(500, 600)],
        (700, 700),
        (801, 800),
    ]
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in (*range(501, 600), 900)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    assert_same_rows(components_df, [*expected, (801, 800)])


def test_gap_filled_rows_count_preceding_values_in_window(spark):
    values = {3: 1.0, 4: 1.0, 5: None, 6: 1.0, 11: 0.0}
    df = spark.createDataFrame(
        [("A", *item) for item in values.items()], OBSERVATION_SCHEMA
    )
    grid = PeriodGrid.listing([*range(1, 12), 20])
    dense_df = grid.densify(df, ["name"], TOTAL_COLUMNS, 4)
    assert collect_totals(dense_df) == [0, 0, 1, 2, 2, 3, 2, 1, 1, 0, 1, 1]
