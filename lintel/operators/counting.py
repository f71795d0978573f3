"""Exact distinct counts for densely packed integers, such as periods and arrival numbers.

Each set of integers is stored as a bitmap of 64-bit words. Words are partially aggregated within
each task, so the shuffle carries one row per word rather than one per integer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT


def bitmap_word_index(column: Column | str) -> Column:
    """Return the index of the bitmap word that holds an integer's bit."""
    return F.shiftright(column, _WORD_SHIFT)


def bitmap_word_agg(column: Column | str) -> Column:
    """Aggregate integers with the same word index into one word, ignoring duplicates and nulls."""
    bit_position = F.pmod(column, F.lit(_WORD_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    return F.coalesce(F.bit_or(bit_mask), F.lit(0))


def count_distinct_numbers(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the distinct values of ``value_col`` per key, as ``output_col``."""
    return (
        _build_bitmap_words(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.sum(F.bit_count("_bits")).alias(output_col))
    )


def count_distinct_keys(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the distinct keys per value of ``value_col``, as ``output_col``."""
    word_counts_df = (
        _build_bitmap_words(df, keys, value_col).groupBy("_word", "_bits").count()
    )
    bits_df = word_counts_df.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1)))
    )
    set_bits_df = bits_df.filter(F.getbit("_bits", "_place") == 1)
    value = F.col("_word") * _WORD_BITS + F.col("_place")
    return set_bits_df.groupBy(value.alias(value_col)).agg(
        F.sum("count").alias(output_col)
    )


def _build_bitmap_words(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return df.groupBy(*keys, bitmap_word_index(value_col).alias("_word")).agg(
        bitmap_word_agg(value_col).alias("_bits")
    )
