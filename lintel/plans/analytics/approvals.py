"""Metrics derived from individual approvals series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import (
    APPROVALS,
    DWELLINGS_APPROVED,
    RESIDENTIAL_TYPES,
    VALUE_APPROVED,
)
from lintel.functions.codes import matches_codes
from lintel.functions.numbers import safe_divide
from lintel.functions.periods import MONTHLY, QUARTERLY
from lintel.operators.reshape import aggregate_to_quarters, pivot_by_conditions
from lintel.operators.trailing import lag_by_periods, with_rolling_period_totals
from lintel.sources.cubes import read_latest_observations


def quarterly_approvals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each approvals series by calendar quarter, never treating missing months as zero."""
    quarterly = aggregate_to_quarters(
        read_latest_observations(spark, input_dir, APPROVALS), APPROVALS.series
    )
    return quarterly.select(
        *APPROVALS.dimensions,
        QUARTERLY.label().alias("quarter"),
        QUARTERLY.end_date().alias("quarter_time"),
        "months_reported",
        "quarter_total",
    )


def year_end_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute year-over-year ratios of each approvals series, monthly and for trailing 12 months."""
    series_keys = APPROVALS.series
    observations = read_latest_observations(spark, input_dir, APPROVALS)
    with_prior_year = with_rolling_period_totals(
        observations, series_keys, {"year_end": "obs_value"}, 12
    ).withColumns(
        {
            "value_year_ago": lag_by_periods("obs_value", series_keys, 12),
            "year_end_year_ago": lag_by_periods("year_end", series_keys, 12),
        }
    )
    return with_prior_year.select(
        *APPROVALS.dimensions,
        MONTHLY.label().alias("month"),
        "obs_value",
        "value_year_ago",
        F.try_divide("obs_value", "value_year_ago").alias("month_ratio"),
        "year_end",
        "year_end_year_ago",
        F.try_divide("year_end", "year_end_year_ago").alias("year_end_ratio"),
    )


def value_per_dwelling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the approved value per residential dwelling, monthly and over the trailing year.

    The yearly value is a ratio of sums, so months with few dwellings carry little weight.
    """
    measures = {"dwelling_units": DWELLINGS_APPROVED, "jobs_value": VALUE_APPROVED}
    series_keys = APPROVALS.series_without("measure")
    filters = {"measure": measures.values(), "building_type": RESIDENTIAL_TYPES}
    observations = read_latest_observations(
        spark, input_dir, APPROVALS, by=series_keys, **filters
    )
    conditions = {name: matches_codes(measure=code) for name, code in measures.items()}
    monthly = pivot_by_conditions(
        observations, [*series_keys, "period"], conditions
    ).dropna()
    with_totals = with_rolling_period_totals(
        monthly, series_keys, {f"year_{name}": name for name in measures}, 12
    )
    return with_totals.select(
        *[name for name in APPROVALS.dimensions if name in series_keys],
        MONTHLY.label().alias("month"),
        *measures,
        safe_divide("jobs_value", "dwelling_units").alias("unit_value"),
        safe_divide("year_jobs_value", "year_dwelling_units").alias(
            "year_end_unit_value"
        ),
    )
