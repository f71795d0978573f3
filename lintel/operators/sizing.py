"""Size checks that guard every broadcast join."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH_TYPES = ("string", "binary", "array", "map", "struct")


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the estimated in-memory size of ``df`` is at most ``max_bytes``.

    File size is not a reliable estimate, because code columns compress about 50x.
    """
    return (df.agg(_estimate_bytes(df)).first()[0] or 0) <= max_bytes


def split_for_broadcast(df: DataFrame, column: str) -> tuple[list, list]:
    """Split the distinct values of a low-cardinality column into two lists by data size.

    The first holds the smallest groups, which together fit in one broadcast; the second, the rest.
    """
    sizes = dict(df.groupBy(column).agg(_estimate_bytes(df)).collect())
    values = sorted(sizes, key=sizes.get)
    split_index = sum(
        total <= MAX_BROADCAST_BYTES for total in accumulate(map(sizes.get, values))
    )
    return values[:split_index], values[split_index:]


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the materialized ``df`` is small enough, else a sort-merge join."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df.hint("merge")


def broadcast_by_row_count(numeric_df: DataFrame, max_rows: int) -> DataFrame:
    """Like :func:`broadcast_if_small`, for numeric data known to have at most ``max_rows`` rows."""
    is_small = (
        max_rows * _BYTES_PER_FIELD * len(numeric_df.columns) <= MAX_BROADCAST_BYTES
    )
    return F.broadcast(numeric_df) if is_small else numeric_df.hint("merge")


def _estimate_bytes(df: DataFrame) -> Column:
    string_cols = [
        F.col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    return F.sum(
        F.octet_length(F.concat_ws("", *string_cols))
        + _BYTES_PER_FIELD * len(df.columns)
    )
