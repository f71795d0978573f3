"""Outlier detection for the approvals series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS
from lintel.functions.periods import MONTHLY
from lintel.sources.cubes import read_latest_observations

# Scale factor and recommended threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
SCORE_SCALE = 0.6745
SCORE_LIMIT = 3.5
MIN_VALUES = 12


def flag_outliers(
    spark: SparkSession, input_dir: str, *, score_limit: float = SCORE_LIMIT
) -> DataFrame:
    """Return monthly values far from their series' median, such as decimal point errors.

    Uses the median absolute deviation, so an outlier cannot mask itself by inflating the spread.
    """
    window = Window.partitionBy(*APPROVALS.series)
    observations = read_latest_observations(spark, input_dir, APPROVALS).filter(
        F.col("obs_value").isNotNull()
    )
    with_median = observations.withColumns(
        {
            "values": F.count("*").over(window),
            "series_median": F.median("obs_value").over(window),
        }
    ).filter(F.col("values") >= MIN_VALUES)
    deviation = F.col("obs_value") - F.col("series_median")
    with_mad = with_median.withColumn(
        "median_deviation", F.median(F.abs(deviation)).over(window)
    )
    score = F.try_divide(SCORE_SCALE * deviation, "median_deviation")
    return with_mad.filter(F.abs(score) > score_limit).select(
        *APPROVALS.dimensions,
        MONTHLY.label().alias("month"),
        "obs_value",
        "series_median",
        "median_deviation",
        score.alias("score"),
    )
