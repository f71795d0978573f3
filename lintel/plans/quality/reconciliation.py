"""Reconcile published values and derive missing ones using accounting identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import ACTIVITY, APPROVALS, ORIGINAL_CURRENT_PRICES_FILTER
from lintel.functions.columns import typed_lit
from lintel.functions.periods import MONTHLY, QUARTERLY
from lintel.operators.identities import (
    sum_complete_components,
    derive_missing_values_with_joins,
    derive_missing_values,
)
from lintel.operators.reshape import pivot_by_conditions
from lintel.operators.trailing import lag_by_periods
from lintel.sources.cubes import read_latest_observations, read_dimension_code_lists

TOLERANCE = 0.001
DIMENSIONS_WITH_TOTALS = ("sector", "work_type", "building_type")

# Measure codes for each stock and its inflow and outflow.
STOCKS_AND_FLOWS = {
    "dwellings": {"commenced": "M6", "completed": "M7", "closing_stock": "M8"},
    "value": {"commenced": "M3", "completed": "M4", "closing_stock": "M5"},
}


def reconcile_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare published totals with their component sums, by sector, work type and building type.

    A total is compared only if it and all of its direct components have values.
    """
    code_lists = read_dimension_code_lists(spark, input_dir)
    parent_columns = [
        column
        for dimension in DIMENSIONS_WITH_TOTALS
        for column in _hierarchy_columns(dimension)
    ]
    # A total and its components share all other keys, so a single shuffle co-locates them.
    group_keys = [*APPROVALS.series_without(*DIMENSIONS_WITH_TOTALS), "period"]
    observations = read_latest_observations(
        spark, input_dir, APPROVALS, by=group_keys
    ).dropna(subset="obs_value")
    for dimension in DIMENSIONS_WITH_TOTALS:
        observations = code_lists.with_family(observations, dimension)
    hierarchy_rows = observations.select(
        *group_keys, *DIMENSIONS_WITH_TOTALS, "obs_value", *parent_columns
    )
    return sum_complete_components(
        hierarchy_rows, group_keys, DIMENSIONS_WITH_TOTALS
    ).select(
        "dimension",
        *APPROVALS.dimensions,
        MONTHLY.label().alias("month"),
        "published_total",
        "components",
        "component_sum",
        (F.abs(F.col("published_total") - F.col("component_sum")) <= TOLERANCE).alias(
            "agrees"
        ),
    )


def reconcile_stock_and_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that work under construction equals opening stock plus commencements minus completions."""
    basis_by_measure = {
        code: basis
        for basis, codes in STOCKS_AND_FLOWS.items()
        for code in codes.values()
    }
    filters = {"measure": basis_by_measure, **ORIGINAL_CURRENT_PRICES_FILTER}
    group_keys = ACTIVITY.series_without(*filters)
    observations = read_latest_observations(
        spark, input_dir, ACTIVITY, by=group_keys, **filters
    )
    series_key = [*group_keys, "basis"]
    basis = F.try_element_at(
        typed_lit(basis_by_measure, "map<string,string>"), "measure"
    )
    pivot_conditions = {
        name: F.col("measure").isin(
            [codes[name] for codes in STOCKS_AND_FLOWS.values()]
        )
        for name in ("commenced", "completed", "closing_stock")
    }
    pivoted = pivot_by_conditions(
        observations.withColumn("basis", basis),
        [*series_key, "period"],
        pivot_conditions,
    )
    pivoted = pivoted.withColumn(
        "opening_stock", lag_by_periods("closing_stock", series_key, 1)
    )
    stock_change = F.col("closing_stock") - F.col("opening_stock")
    residual = F.round(stock_change - F.col("commenced") + F.col("completed"), 3)
    return pivoted.filter(residual.isNotNull()).select(
        "basis",
        *group_keys,
        QUARTERLY.label().alias("quarter"),
        "opening_stock",
        *pivot_conditions,
        residual.alias("residual"),
        (residual == 0).alias("balanced"),
    )


def derive_missing_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive unpublished building-type values from totals and components.

    A missing value is the sum of its children or, failing that, its parent minus its siblings.
    The rules iterate to a fixed point; ``round_no`` is the iteration that derived the value.
    """
    code_lists = read_dimension_code_lists(spark, input_dir)
    dimension = "building_type"
    group_keys = [*APPROVALS.series_without(dimension), "period"]
    observations = read_latest_observations(spark, input_dir, APPROVALS, by=group_keys)
    if code_lists.is_short:
        parents = code_lists.inline(dimension, "parent_code")
        derived = derive_missing_values(observations, group_keys, dimension, parents)
    else:
        derived = derive_missing_values_with_joins(
            observations, group_keys, dimension, code_lists.of(dimension)
        )
    return derived.select(
        *APPROVALS.dimensions,
        MONTHLY.label().alias("month"),
        F.round("derived_value", 3).alias("derived_value"),
        F.col("step_no").alias("round_no"),
        "derived_from",
    )


def _hierarchy_columns(dimension: str) -> list[Column]:
    """Return columns for a row's parent code in ``dimension`` and that parent's component count."""
    return [
        F.col(f"{dimension}_parent").alias(f"{dimension}_total"),
        F.col(f"{dimension}_parent_parts").alias(f"{dimension}_components"),
    ]
