"""Month-end calendar dimension for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import CUBES
from lintel.functions.periods import MONTHLY, QUARTERLY
from lintel.operators.counting import count_distinct_keys
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_deliveries


def build_month_calendar(
    spark: SparkSession, first_month: str, last_month: str
) -> DataFrame:
    """Return one row per month, in order, with its month-end date and period labels."""
    months = MONTHLY.between(first_month, last_month)
    month = F.col("id").cast("int")
    return spark.range(months.start, months.stop, numPartitions=1).select(
        MONTHLY.end_date(month).alias("month_end"),
        F.date_format(MONTHLY.end_date(month), "dd/MM/yyyy").alias("date_text"),
        MONTHLY.label(month).alias("month"),
        QUARTERLY.label(QUARTERLY.of_month(month)).alias("quarter"),
    )


def month_end_calendar(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_month: str = "1955-06",
    last_month: str = "2024-12",
) -> DataFrame:
    """Build the calendar with per-cube counts of series that have a period ending on each date.

    Also writes the dates as a single-column CSV.
    """
    calendar = build_month_calendar(spark, first_month, last_month)
    OutputStore(spark, output_dir).csv(
        "calendar", calendar.select(F.col("date_text").alias("Date"))
    )
    for cube in CUBES:
        deliveries = read_deliveries(spark, input_dir, cube)
        count_col = f"{cube.name}_series"
        counts = count_distinct_keys(deliveries, cube.series, "period", count_col)
        month_end_counts = counts.select(
            cube.frequency.end_date().alias("month_end"), count_col
        )
        calendar = calendar.join(month_end_counts, "month_end", "left")
    return calendar.fillna(0)
