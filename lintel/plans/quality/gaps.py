"""Gap detection and interpolation for the monthly approvals series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS
from lintel.functions.periods import MONTHLY
from lintel.operators.figures import current_figures
from lintel.operators.grid import PeriodGrid, interpolate
from lintel.operators.trailing import series_window, with_rolling_row_totals
from lintel.sources.cubes import read_deliveries, read_latest_observations


def series_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find runs of absent or null months between two values of a series, which make its totals null.

    A month that is absent from every series does not count as a gap.
    """
    deliveries = read_deliveries(spark, input_dir, APPROVALS)
    observations = current_figures(deliveries, APPROVALS)
    grid = PeriodGrid.of(deliveries)
    window = series_window(APPROVALS.series)
    numbered = grid.place(observations).withColumn(
        "row_no", F.row_number().over(window)
    )
    # Between consecutive values, skipped slots give the gap length and skipped rows its null count.
    with_gap_sizes = numbered.filter(F.col("obs_value").isNotNull()).withColumns(
        {
            "missing_months": F.col("slot") - F.lag("slot").over(window) - 1,
            "null_months": F.col("row_no") - F.lag("row_no").over(window) - 1,
        }
    )
    return with_gap_sizes.filter(F.col("missing_months") > 0).select(
        *APPROVALS.dimensions,
        MONTHLY.label(grid.period_at(F.col("slot") - F.col("missing_months"))).alias(
            "first_month"
        ),
        MONTHLY.label(grid.period_at(F.col("slot") - 1)).alias("last_month"),
        "missing_months",
        "null_months",
    )


def interpolate_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interpolate and flag interior gaps, so one missing month does not null a year of totals."""
    series_key = APPROVALS.series
    filled = interpolate(
        read_latest_observations(spark, input_dir, APPROVALS), series_key
    )
    estimated_count = F.count_if("estimated").over(
        series_window(series_key).rowsBetween(-11, 0)
    )
    return with_rolling_row_totals(
        filled, series_key, {"year_end": "filled_value"}, 12
    ).select(
        *APPROVALS.dimensions,
        MONTHLY.label().alias("month"),
        "filled_value",
        "estimated",
        "year_end",
        estimated_count.cast("int").alias("estimated_months"),
    )
