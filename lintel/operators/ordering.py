"""Report sort order, and global row numbering without an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.columns import typed_lit
from lintel.storage import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Sort ascending by code point with nulls last; Spark's default puts them first."""
    return [F.asc_nulls_last(name) for name in columns]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and number the rows. The result stays sorted.

    Rows are numbered within each sorted partition, and only the partition sizes are collected. The
    checkpoint pins rows to partitions, so that executor loss cannot change the numbering.
    """
    sorted_df = checkpoint(
        df.orderBy(*asc_nulls_last(order_by)).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset = F.get(typed_lit(list(offsets), "array<bigint>"), partition_id)
    return sorted_df.withColumn(
        output_col, offset + F.col("_id") % (1 << _ROW_BITS)
    ).drop("_id")
