"""Multiplicative decomposition of monthly series using the ratio-to-moving-average method.

The operators work on histories: one row per series, with its monthly values in arrays whose size
is bounded by the calendar. A moving average then takes a few vectorized additions for a whole
batch of series, whereas a window function would rescan its frame for every month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A value more than this many times the mean of its neighbours is treated as an outlier.
OUTLIER_RATIO = 5
# Above this fraction of zeros, activity is intermittent and large values are not outliers.
INTERMITTENT_ZERO_FRACTION = 0.25
MIN_FACTOR = 0.05

_FACTORS_SCHEMA = (
    "cleaned array<double>, intermittent boolean, yearly_mean array<double>, "
    "seasonal_factor array<double>"
)


def collect_histories(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return one row per series, with each non-key column as an array sorted by ``period``."""
    array_columns = [
        "period",
        *(name for name in df.columns if name not in (*series_keys, "period")),
    ]
    months = F.sort_array(F.collect_list(F.struct(*array_columns))).alias("_months")
    arrays = [F.col("_months")[name].alias(name) for name in array_columns]
    return df.groupBy(*series_keys).agg(months).select(*series_keys, *arrays)


def explode_histories(
    histories: DataFrame, keep_columns: Sequence[str], array_columns: Sequence[str]
) -> DataFrame:
    """Explode ``array_columns`` to one row per series and ``period``, retaining ``keep_columns``."""
    return histories.select(
        *keep_columns, F.inline(F.arrays_zip("period", *array_columns))
    )


def with_seasonal_factors(histories: DataFrame) -> DataFrame:
    """Add ``seasonal_factor``, ``cleaned``, ``intermittent`` and ``yearly_mean``.

    ``obs_value`` must not contain nulls. Each series has one factor per calendar month, and the
    factors average 1. They are shrunk towards 1 to the extent that noise explains them, so small
    series get little adjustment. ``cleaned`` is the value with outliers replaced and negative
    sentinel values clipped to zero. ``intermittent`` flags series with many zeros, and
    ``yearly_mean`` is the centred 12-month moving average. The method is scale-invariant.
    """

    @F.arrow_udf(_FACTORS_SCHEMA)
    def decompose(periods: pa.Array, values: pa.Array) -> pa.Array:
        batch = _SeriesBatch(periods)
        cleaned, intermittent = _replace_outliers(
            batch, np.maximum(_flatten_to_numpy(values), 0.0)
        )
        yearly_mean = (batch.mean(cleaned, -6, 5) + batch.mean(cleaned, -5, 6)) / 2
        fields = {
            "cleaned": batch.lists(cleaned),
            "intermittent": pa.array(intermittent),
            "yearly_mean": batch.lists(yearly_mean),
            "seasonal_factor": batch.lists(
                _compute_seasonal_factors(batch, cleaned, yearly_mean)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    decomposed = histories.withColumn("_parts", decompose("period", "obs_value"))
    return decomposed.select(*histories.columns, "_parts.*")


def with_trend(histories: DataFrame, terms: int = 13) -> DataFrame:
    """Add a non-negative ``trend`` to the result of :func:`with_seasonal_factors`.

    The trend is the Henderson moving average of the seasonally adjusted series, with the weights
    renormalized at gaps and endpoints. It would go negative around the spikes of an intermittent
    series, so those series use their yearly mean instead, which preserves their total.
    """

    @F.arrow_udf("array<double>")
    def compute_henderson_trend(
        periods: pa.Array, cleaned: pa.Array, factors: pa.Array
    ) -> pa.Array:
        batch = _SeriesBatch(periods)
        weights = _henderson_weights(terms)
        weighted_sum = batch.total(
            _flatten_to_numpy(cleaned) / _flatten_to_numpy(factors), weights
        )
        return batch.lists(
            np.maximum(_safe_divide(weighted_sum, batch.total(1, weights), 0.0), 0.0)
        )

    smoothed = compute_henderson_trend("period", "cleaned", "seasonal_factor")
    trend = F.when(F.col("intermittent"), F.col("yearly_mean")).otherwise(smoothed)
    return histories.withColumn("trend", trend)


class _SeriesBatch:
    """A batch of monthly series, concatenated into flat arrays."""

    def __init__(self, periods: pa.Array):
        self.period = _flatten_to_numpy(periods)
        self.lengths = periods.value_lengths().to_numpy()
        self.series = np.repeat(np.arange(len(periods)), self.lengths)

    def lists(self, values: np.ndarray) -> pa.Array:
        """Split a flat array of monthly values into one list per series."""
        return pa.ListArray.from_arrays(np.append(0, self.lengths.cumsum()), values)

    def total(
        self, values: np.ndarray | int, weights: Mapping[int, float]
    ) -> np.ndarray:
        """Return the weighted moving sum within each series, with weights keyed by month offset."""
        radius = max(map(abs, weights))
        # Space consecutive series, and both sides of a long gap, just beyond the window radius.
        steps = np.minimum(np.diff(self.period, prepend=0), radius + 1)
        positions = np.where(
            np.diff(self.series, prepend=-1), radius + 1, steps
        ).cumsum()
        size = positions.max(initial=0) + 1
        padded = np.zeros(size + 2 * radius)
        padded[positions + radius] = values
        return sum(
            weight * padded[radius + offset :][:size]
            for offset, weight in weights.items()
        )[positions]

    def mean(self, values: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the moving average over month offsets ``start`` to ``end``, inclusive."""
        weights = dict.fromkeys(range(start, end + 1), 1)
        return self.total(values, weights) / self.total(1, weights)


def _replace_outliers(
    batch: _SeriesBatch, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace outliers with their neighbours' mean. Also return an intermittent flag per series."""
    weights = dict.fromkeys(range(-6, 7), 1)
    neighbour_mean = _safe_divide(
        batch.total(values, weights) - values, batch.total(1, weights) - 1, np.inf
    )
    intermittent = (
        np.bincount(batch.series, values == 0) / batch.lengths
        > INTERMITTENT_ZERO_FRACTION
    )
    is_steady = ~intermittent[batch.series] & (
        batch.mean(values == 0, -6, 6) <= INTERMITTENT_ZERO_FRACTION
    )
    return (
        np.where(
            is_steady & (values > OUTLIER_RATIO * neighbour_mean),
            neighbour_mean,
            values,
        ),
        intermittent,
    )


def _compute_seasonal_factors(
    batch: _SeriesBatch, cleaned: np.ndarray, yearly_mean: np.ndarray
) -> np.ndarray:
    """Compute each observation's seasonal factor, using matrices of series by calendar month."""
    group_ids = batch.series * 12 + batch.period % 12

    def sum_by_month(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(group_ids, values, 12 * len(batch.lengths)).reshape(-1, 12)

    def mean_over_months(matrix: np.ndarray) -> np.ndarray:
        weight = _safe_divide(np.ones(year_counts.shape), year_counts, 0.0)
        contributions = (
            np.repeat(array, year_counts.ravel()) for array in (matrix * weight, weight)
        )
        return np.divide(
            *(np.bincount(batch.series, array) for array in contributions)
        )[:, None]

    year_counts = sum_by_month(None)
    is_valid = yearly_mean != 0
    ratio = np.maximum(
        _safe_divide(sum_by_month(cleaned), sum_by_month(yearly_mean), 1.0), MIN_FACTOR
    )
    within_var = _group_variances(
        group_ids[is_valid], cleaned[is_valid] / yearly_mean[is_valid], year_counts.size
    )

    mean = mean_over_months(ratio)
    between_var = mean_over_months(ratio * ratio) - mean * mean
    noise_var = mean_over_months(
        _safe_divide(within_var.reshape(-1, 12), year_counts, 0.0)
    )
    has_noise_estimate = (sum_by_month(is_valid) > 1).any(axis=1, keepdims=True)
    signal_share = np.where(
        has_noise_estimate & (between_var > noise_var),
        1 - _safe_divide(noise_var, between_var, 1.0),
        0.0,
    )
    return (1 + signal_share * (ratio / mean - 1)).ravel()[group_ids]


def _group_variances(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return each group's sample variance (Welford's method), or 0 for fewer than two values."""
    sizes = np.bincount(group_ids, minlength=num_groups)
    sorted_values = values[np.argsort(group_ids, kind="stable")]
    starts = sizes.cumsum() - sizes
    mean, sum_squares = np.zeros((2, num_groups))
    for index in range(sizes.max(initial=0)):
        active_groups = np.flatnonzero(sizes > index)
        deviation = sorted_values[starts[active_groups] + index] - mean[active_groups]
        mean_update = deviation / (index + 1)
        mean[active_groups] += mean_update
        sum_squares[active_groups] += deviation * (deviation - mean_update)
    return sum_squares / np.maximum(sizes - 1, 1)


def _flatten_to_numpy(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy()


def _safe_divide(
    dividend: np.ndarray, divisor: np.ndarray, default: float
) -> np.ndarray:
    return np.divide(
        dividend, divisor, out=np.full(dividend.shape, default), where=divisor != 0
    )


def _henderson_weights(terms: int) -> dict[int, float]:
    """Return unnormalized Henderson weights, keyed by offset from the centre (Henderson, 1916)."""
    radius = terms // 2
    n = radius + 2
    return {
        j: float(((n - 1) ** 2 - j**2) * (n**2 - j**2) * ((n + 1) ** 2 - j**2))
        * (3 * n**2 - 16 - 11 * j**2)
        for j in range(radius, -radius - 1, -1)
    }
