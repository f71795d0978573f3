"""Partition the approvals cube by vintage and building type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import (
    APPROVALS,
    RESIDENTIAL_TYPES,
    SA2_REGION_TYPE,
    TOTAL,
    VINTAGES,
)
from lintel.functions.codes import matches_codes
from lintel.functions.periods import MONTHLY
from lintel.operators.counting import count_distinct_numbers
from lintel.operators.figures import filter_valid_deliveries
from lintel.sinks.outputs import OutputStore
from lintel.sources.tables import create_parameter_table, read_table

# Building types published at SA2 level: total, residential and non-residential.
SMALL_AREA_TYPES = (TOTAL, *RESIDENTIAL_TYPES, "700")
_SLICE_KEY = ("vintage", "building_type")


def scan_slices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    building_types: Sequence[str] = SMALL_AREA_TYPES,
) -> DataFrame:
    """Write the approvals cube as a partitioned table and summarise the requested partitions.

    Only SA2 rows with a valid month are counted. A missing partition is reported with ``present``
    set to false instead of raising an error.
    """
    approvals = read_table(spark, input_dir, APPROVALS.table)
    partitioned = OutputStore(spark, output_dir).table(
        "approvals_slices", approvals, partition_by=_SLICE_KEY
    )
    is_requested = matches_codes(
        vintage=VINTAGES, building_type=building_types, region_type=SA2_REGION_TYPE
    )
    deliveries = filter_valid_deliveries(partitioned.filter(is_requested), APPROVALS)
    observation_counts = count_distinct_numbers(
        deliveries, _SLICE_KEY, "obs_id", "observations"
    )
    series_ranges = deliveries.groupBy(*APPROVALS.series, "vintage").agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )
    coverage = series_ranges.groupBy(*_SLICE_KEY).agg(
        F.count("*").alias("series_count"),
        F.count_distinct("region").alias("regions"),
        MONTHLY.label(F.min("first")).alias("first_month"),
        MONTHLY.label(F.max("last")).alias("last_month"),
    )
    partition_stats = observation_counts.select(F.lit(True).alias("present"), "*").join(
        coverage, list(_SLICE_KEY)
    )
    partition_specs = [
        {"vintage": v, "building_type": code}
        for v in VINTAGES
        for code in building_types
    ]
    requested = create_parameter_table(
        spark, partition_specs, "vintage string, building_type string"
    )
    return (
        requested.join(partition_stats, list(_SLICE_KEY), "left")
        .fillna(0)
        .fillna(False)
    )
