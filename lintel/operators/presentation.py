"""Convert internal columns to report output columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_constant_columns(df: DataFrame, constants: Mapping[str, str]) -> DataFrame:
    """Add literal columns for the dimensions that a source lacks."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    return df.toDF(*[name.strip() for name in df.columns])


def rename_to_headings(df: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Rename columns to their trimmed headings. Headings for missing columns are ignored."""
    return strip_column_names(
        df.toDF(*[headings.get(name, name) for name in df.columns])
    )
