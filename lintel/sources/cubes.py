"""Read the cubes and their code lists from the input directory."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from lintel.datasets import Cube
from lintel.functions.codes import matches_codes
from lintel.operators.codebook import CodeBook, RegionCodeList, DimensionCodeLists
from lintel.operators.figures import current_figures, filter_valid_deliveries
from lintel.sources.tables import read_table


def read_deliveries(
    spark: SparkSession, input_dir: str, cube: Cube, **codes: str | Collection[str]
) -> DataFrame:
    """Read all deliveries with a valid period for the series matching ``codes``."""
    deliveries_df = read_table(spark, input_dir, cube.table)
    return filter_valid_deliveries(deliveries_df.filter(matches_codes(**codes)), cube)


def read_latest_observations(
    spark: SparkSession,
    input_dir: str,
    cube: Cube,
    by: Sequence[str] = (),
    **codes: str | Collection[str],
) -> DataFrame:
    """Read the latest observations for the series matching ``codes``, partitioned on ``by``."""
    return current_figures(read_deliveries(spark, input_dir, cube, **codes), cube, by)


def read_regions(spark: SparkSession, input_dir: str) -> RegionCodeList:
    """Read the region code list."""
    return RegionCodeList(read_table(spark, input_dir, "region_codes"))


def read_dimension_code_lists(
    spark: SparkSession, input_dir: str
) -> DimensionCodeLists:
    """Read the code lists for all dimensions except region."""
    return DimensionCodeLists(read_table(spark, input_dir, "code_lists"))


def read_codebook(spark: SparkSession, input_dir: str) -> CodeBook:
    """Read the code lists for all dimensions."""
    return CodeBook(
        read_dimension_code_lists(spark, input_dir), read_regions(spark, input_dir)
    )
