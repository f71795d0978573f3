"""Deduplicate a delivery log, with its revisions and duplicates, to one figure per cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.datasets import Cube
from lintel.functions.numbers import finite_or_null
from lintel.operators.skew import repartition_with_skew_handling

DELIVERY_ORDER = ("published_at", "obs_id")


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """Return the ``values`` of each key's last row by ``order_by``, even if they are null.

    Rows are partially aggregated before the shuffle, so even a heavily skewed key shuffles only
    one row per task.
    """
    grouped = df.groupBy(*keys)
    sort_key = F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    if len(values) == 1:
        return grouped.agg(F.max_by(values[0], sort_key).alias(values[0]))
    return grouped.agg(F.max_by(F.struct(*values), sort_key).alias("_last")).select(
        *keys, "_last.*"
    )


def newest_deliveries(
    deliveries: DataFrame,
    cell: Sequence[str],
    by: Sequence[str],
    values: Sequence[str] = ("obs_value",),
) -> DataFrame:
    """Return the ``values`` of each cell's latest delivery, partitioned ``by`` some of its keys.

    Most cells are delivered once or twice, so aggregating before the shuffle would gain nothing.
    Only hot keys, which were fetched many times, are pre-aggregated.
    """
    delivery_cols = [*DELIVERY_ORDER, "obs_value"]
    keys = list(dict.fromkeys([*by, *cell]))
    partitioned_df = repartition_with_skew_handling(
        deliveries.select(*keys, *delivery_cols),
        by,
        lambda hot_df: get_latest_records(hot_df, keys, DELIVERY_ORDER, delivery_cols),
    )
    return get_latest_records(partitioned_df, keys, DELIVERY_ORDER, values)


def has_valid_period(cube: Cube) -> Column:
    """Return whether a delivery has the cube's frequency and a well-formed period."""
    return (F.col("freq") == cube.frequency.code) & cube.frequency.is_valid(
        "time_period"
    )


def filter_valid_deliveries(log_df: DataFrame, cube: Cube) -> DataFrame:
    """Keep rows with a valid period, parse it into ``period``, and set NaN and infinity to null."""
    return log_df.filter(has_valid_period(cube)).withColumns(
        {
            "period": cube.frequency.parse_valid("time_period"),
            "obs_value": finite_or_null("obs_value"),
        }
    )


def current_figures(
    deliveries: DataFrame, cube: Cube, by: Sequence[str] = ()
) -> DataFrame:
    """Return the codes, ``period`` and ``obs_value`` of each cell's latest delivery.

    The result has at most one row per series and period, so any window or array over one series
    is bounded by the number of periods, regardless of redeliveries. It is partitioned by series,
    or ``by`` other keys, which avoids a shuffle when grouping or joining on those keys.
    """
    return newest_deliveries(deliveries, [*cube.series, "period"], by or cube.series)
