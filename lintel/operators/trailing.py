"""Rolling totals, used for the "year-end" columns of every report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lintel.functions.columns import all_not_null


def series_window(series_keys: Sequence[str], order_col: str = "period") -> WindowSpec:
    """Return a time-ordered window per series. Windows built on it share one shuffle and sort."""
    return Window.partitionBy(*series_keys).orderBy(order_col)


def lag_by_periods(
    value: Column | str, series_keys: Sequence[str], periods: int
) -> Column:
    """Return the value exactly ``periods`` periods earlier. Unlike ``lag``, gaps do not shift it."""
    return F.max(value).over(
        series_window(series_keys).rangeBetween(-periods, -periods)
    )


def with_rolling_period_totals(
    df: DataFrame,
    series_keys: Sequence[str],
    totals: Mapping[str, str],
    window_size: int,
    order_col: str = "period",
) -> DataFrame:
    """Add ``totals`` (output: input column) over the last ``window_size`` periods of ``order_col``.

    A total is null unless every period in the window has a value, so a missing row has the same
    effect as a null.
    """
    frame = series_window(series_keys, order_col).rangeBetween(1 - window_size, 0)
    return _with_window_totals(df, series_keys, totals, frame, window_size)


def with_rolling_row_totals(
    df: DataFrame,
    series_keys: Sequence[str],
    totals: Mapping[str, str],
    window_size: int,
    min_values: int | None = None,
) -> DataFrame:
    """Add ``totals`` over the last ``window_size`` rows of each series, skipping missing periods.

    A total is null unless at least ``min_values`` of the rows (by default, all) have a value.
    """
    frame = series_window(series_keys).rowsBetween(1 - window_size, 0)
    return _with_window_totals(
        df,
        series_keys,
        totals,
        frame,
        window_size if min_values is None else min_values,
    )


def _with_window_totals(
    df: DataFrame,
    series_keys: Sequence[str],
    totals: Mapping[str, str],
    frame: WindowSpec,
    min_values: int,
) -> DataFrame:
    # Rows with a null key may belong to any number of unknown series, so their total is null.
    has_complete_key = all_not_null(series_keys)
    return df.withColumns(
        {
            name: F.when(
                has_complete_key & (F.count(value_col).over(frame) >= min_values),
                F.sum(value_col).over(frame),
            )
            for name, value_col in totals.items()
        }
    )
