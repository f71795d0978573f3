"""Seasonal adjustment and forecasts of the monthly approvals series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS, DWELLINGS_APPROVED
from lintel.functions.periods import MONTHLY
from lintel.operators.seasonal import (
    collect_histories,
    explode_histories,
    with_seasonal_factors,
    with_trend,
)
from lintel.operators.trailing import lag_by_periods
from lintel.sources.cubes import read_latest_observations

# Separating seasonality from noise requires at least two observations of each calendar month.
MIN_VALUES = 24
# Exponential decay for the forecast level: each month's weight relative to the following month.
LEVEL_DECAY = 0.85


def seasonal_adjustment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute seasonally adjusted and trend series for approvals, which have none published.

    Returns one row per series and month with a value. ``seasonally_adjusted`` is the value divided
    by ``seasonal_factor``. ``trend`` is a 13-term Henderson moving average of the outlier-corrected
    adjusted series, or the yearly moving average if the series is often zero. All three are null
    for a series with fewer than 24 values.
    """
    series_key = APPROVALS.series
    observations = read_latest_observations(spark, input_dir, APPROVALS).filter(
        F.col("obs_value").isNotNull()
    )
    histories = with_trend(
        with_seasonal_factors(collect_histories(observations, series_key))
    )
    with_counts = histories.withColumn("months", F.size("period"))
    has_min_history = F.col("months") >= MIN_VALUES
    factor = F.when(has_min_history, F.col("seasonal_factor"))
    rows = explode_histories(
        with_counts, [*series_key, "months"], ["obs_value", "seasonal_factor", "trend"]
    )
    return rows.select(
        *APPROVALS.dimensions,
        MONTHLY.label().alias("month"),
        "obs_value",
        factor.alias("seasonal_factor"),
        (F.col("obs_value") / factor).alias("seasonally_adjusted"),
        F.when(has_min_history, F.col("trend")).alias("trend"),
    )


def forecast_approvals(
    spark: SparkSession, input_dir: str, *, trained_until: str = "2023-10"
) -> DataFrame:
    """Forecast twelve months of each dwelling series, with actuals and a seasonal naive baseline.

    The forecast is an exponentially weighted level times the month's seasonal factor. A series
    needs 24 values up to ``trained_until``, including all of the last twelve months. Later values
    are used only to populate ``actual``.
    """
    train_end = MONTHLY.period(trained_until)
    series_key = APPROVALS.series_without("measure")
    observations = read_latest_observations(
        spark, input_dir, APPROVALS, by=series_key, measure=DWELLINGS_APPROVED
    )
    with_actuals = observations.dropna().withColumn(
        "actual", lag_by_periods("obs_value", series_key, -12)
    )
    training_data = collect_histories(
        with_actuals.filter(F.col("period") <= train_end), series_key
    )
    has_full_last_year = F.try_element_at("period", F.lit(-12)) == train_end - 11
    eligible = training_data.filter(
        (F.size("period") >= MIN_VALUES) & has_full_last_year
    )

    def weighted_sum(column: str) -> Column:
        terms = F.zip_with(
            "period",
            column,
            lambda period, value: F.pow(LEVEL_DECAY, train_end - period) * value,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    level = F.try_divide(weighted_sum("cleaned"), weighted_sum("seasonal_factor"))
    fitted = with_seasonal_factors(eligible).withColumn("level", level)
    rows = explode_histories(
        fitted, [*series_key, "level"], ["obs_value", "actual", "seasonal_factor"]
    )
    # Shift the last training year forward by twelve months to produce the forecast rows.
    return rows.filter(F.col("period") > train_end - 12).select(
        *[name for name in APPROVALS.dimensions if name in series_key],
        MONTHLY.label(F.col("period") + 12).alias("month"),
        "actual",
        F.col("obs_value").alias("baseline"),
        (F.col("level") * F.col("seasonal_factor")).alias("forecast"),
    )
