"""Distributed lag model and nowcast of dwelling commencements from approvals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.datasets import STATE_REGION_TYPE
from lintel.functions.periods import QUARTERLY
from lintel.operators.regression import fit_least_squares
from lintel.operators.skew import skew_safe_lookup
from lintel.operators.trailing import lag_by_periods
from lintel.plans.analytics.supply import (
    SHARED_SERIES_KEY,
    read_dwelling_flows,
    read_dwellings_approved,
)
from lintel.storage import checkpoint

LAGS = {"lag0": 0, "lag1": 1, "lag2": 2}
MIN_EXAMPLES = 12
_MODEL_KEY = tuple(name for name in SHARED_SERIES_KEY if name != "region")


def commencement_lag_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the share of approved dwellings commenced in the same quarter and each of the next two.

    Fits one least-squares model per sector, work type and building type, pooled across states.
    The models predict commencements from approvals, which are published months earlier.
    """
    training_data = (
        _build_lag_features(spark, input_dir)
        .dropna()
        .select(*_MODEL_KEY, "commenced", *LAGS)
    )
    return _fit_models(checkpoint(training_data))


def nowcast_commencements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each state's dwelling commencements for quarters with only approvals published.

    Applies :func:`commencement_lag_model` to the quarters after a series' last published
    commencements, and clips estimates at zero. Series without a fitted model are omitted.
    """
    features = checkpoint(_build_lag_features(spark, input_dir))
    models = _fit_models(features.dropna()).select(
        *_MODEL_KEY, F.struct("intercept", *LAGS).alias("fit")
    )
    published_period = F.when(F.col("commenced").isNotNull(), F.col("period"))
    horizon = F.col("period") - F.max(published_period).over(
        Window.partitionBy(*SHARED_SERIES_KEY)
    )
    unpublished = features.withColumn("quarters_ahead", horizon).filter(
        F.col("quarters_ahead") > 0
    )
    estimate = F.col("fit.intercept") + sum(
        F.col("fit")[name] * F.col(name) for name in LAGS
    )
    with_coefficients = skew_safe_lookup(unpublished, checkpoint(models), _MODEL_KEY)
    return with_coefficients.filter(estimate.isNotNull()).select(
        *SHARED_SERIES_KEY,
        QUARTERLY.label().alias("quarter"),
        "quarters_ahead",
        F.col("lag0").alias("approved"),
        F.greatest(estimate, F.lit(0.0)).alias("estimated_starts"),
    )


def _build_lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each series' quarterly commencements to its approvals at lags of 0, 1 and 2 quarters."""
    join_keys = [*SHARED_SERIES_KEY, "period"]
    approved = read_dwellings_approved(
        spark, input_dir, [STATE_REGION_TYPE]
    ).withColumns(
        {
            name: lag_by_periods("approved", SHARED_SERIES_KEY, lag)
            for name, lag in LAGS.items()
        }
    )
    joined = approved.join(
        read_dwelling_flows(spark, input_dir).hint("merge"), join_keys, "full"
    )
    return joined.select(*join_keys, "commenced", *LAGS)


def _fit_models(training_data: DataFrame) -> DataFrame:
    models = fit_least_squares(training_data, _MODEL_KEY, "commenced", list(LAGS))
    return models.filter(F.col("examples") >= MIN_EXAMPLES)
