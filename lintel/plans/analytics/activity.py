"""Metrics derived from the full activity cube, across all price bases and adjustment types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import ACTIVITY, ORIGINAL_CURRENT_PRICES_FILTER
from lintel.functions.codes import matches_codes
from lintel.functions.periods import QUARTERLY
from lintel.operators.figures import current_figures
from lintel.operators.grid import PeriodGrid
from lintel.operators.reshape import pivot_by_conditions
from lintel.operators.trailing import with_rolling_row_totals
from lintel.sources.cubes import read_deliveries, read_latest_observations

# Dimension filters for each published estimate type of an observation.
ESTIMATE_FILTERS = {
    "original_value": ORIGINAL_CURRENT_PRICES_FILTER,
    "constant": {"price_adj": "CVM", "tsest": "10"},
    "adjusted": {"price_adj": "CUR", "tsest": "20"},
    "trend": {"price_adj": "CUR", "tsest": "30"},
}


def activity_year_end_all_bases(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute trailing-year totals for all activity series, including constant-price and adjusted."""
    series_keys = ACTIVITY.series
    deliveries = read_deliveries(spark, input_dir, ACTIVITY)
    # Compute the totals before filling gaps, to reuse the existing sort order.
    observations = current_figures(deliveries, ACTIVITY)
    with_totals = with_rolling_row_totals(
        observations, series_keys, {"year_end": "obs_value"}, 4
    )
    grid = PeriodGrid.of(deliveries)
    return grid.densify(
        with_totals, series_keys, {"values_in_window": "obs_value"}, 4
    ).select(
        *ACTIVITY.dimensions,
        QUARTERLY.label().alias("quarter"),
        "observed",
        "obs_value",
        "values_in_window",
        F.when(F.col("values_in_window") == 4, F.col("year_end")).alias("year_end"),
    )


def implied_adjustments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive price deflators and seasonal and irregular factors from the published estimates."""
    dimensions = [
        name
        for name in ACTIVITY.dimensions
        if name not in ORIGINAL_CURRENT_PRICES_FILTER
    ]
    conditions = {
        name: matches_codes(**filters) for name, filters in ESTIMATE_FILTERS.items()
    }
    keys = [*ACTIVITY.series_without(*ORIGINAL_CURRENT_PRICES_FILTER), "period"]
    observations = read_latest_observations(spark, input_dir, ACTIVITY, by=keys)
    estimates = pivot_by_conditions(observations, keys, conditions, in_order=True)
    factors = {
        "price_deflator": F.try_divide(100 * F.col("original_value"), "constant"),
        "seasonal_factor": F.try_divide("original_value", "adjusted"),
        "irregular_factor": F.try_divide("adjusted", "trend"),
    }
    with_factors = estimates.withColumns(factors).dropna("all", subset=list(factors))
    return with_factors.select(
        *dimensions, QUARTERLY.label().alias("quarter"), "original_value", *factors
    )
