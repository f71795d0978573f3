"""Approximate profiling of the approvals cube using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS, SA2_REGION_TYPE
from lintel.functions.periods import MONTHLY
from lintel.operators.reshape import union_by_name
from lintel.sources.cubes import read_deliveries, read_latest_observations
from lintel.storage import checkpoint

# 2**14 buckets give a standard error of 0.8 percent.
SKETCH_PRECISION_BITS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_cube_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct region, series and cell counts by region type and year, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the subtotals and grand
    total, so nothing is double-counted and only sketches are shuffled.
    """
    distinct_keys = {
        "regions": ["region"],
        "series_count": APPROVALS.series,
        "cells": [*APPROVALS.series, "period"],
    }
    sketches = checkpoint(
        read_deliveries(spark, input_dir, APPROVALS)
        .groupBy("region_type", MONTHLY.year().alias("calendar_year"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_PRECISION_BITS).alias(
                    name
                )
                for name, columns in distinct_keys.items()
            ],
        )
    )
    merge_aggs = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ],
    ]
    group_cols = ["region_type", "calendar_year"]
    by_type = sketches.groupingSets([group_cols, ["region_type"]], *group_cols).agg(
        *merge_aggs
    )
    # Unlike a rollup, a global aggregation returns the grand total row even for empty input.
    return union_by_name([by_type, sketches.agg(*merge_aggs)])


def approx_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate yearly quantiles of monthly SA2 values, as a benchmark for individual areas."""
    observations = read_latest_observations(
        spark, input_dir, APPROVALS, region_type=SA2_REGION_TYPE
    )
    quantiles = F.percentile_approx(
        "obs_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    group_cols = APPROVALS.series_without("region", "region_type")
    return (
        observations.filter(F.col("obs_value").isNotNull())
        .groupBy(*group_cols, MONTHLY.year().alias("calendar_year"))
        .agg(
            F.count("*").alias("value_count"),
            F.min("obs_value").alias("min_value"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("obs_value").alias("max_value"),
        )
    )
