"""Per-group least squares regression from aggregated moments, which scales to any group size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.operators.skew import skew_safe_lookup
from lintel.storage import checkpoint

# Features whose correlation matrix has a determinant below this are collinear up to rounding error.
MIN_INDEPENDENCE = 1e-13


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit an ordinary least squares model for each key. Intended for a small number of features.

    Returns ``examples`` (the row count), ``intercept``, one coefficient column per feature, and
    ``rmse``. All but ``examples`` are null where the fit is not unique. ``df`` is read twice,
    because computing the RMSE from the moments would lose half its significant digits.
    """
    columns = [*features, target]
    moments = df.groupBy(*keys).agg(
        *[F.avg(name).alias(f"_mean_{name}") for name in columns],
        *[
            F.covar_pop(a, b).alias(_covariance_column_name(a, b))
            for a, b in combinations_with_replacement(columns, 2)
        ],
    )

    def covariance_det(matrix_cols: Sequence[str]) -> Column:
        return _determinant(
            [
                [F.col(_covariance_column_name(a, b)) for b in matrix_cols]
                for a in features
            ]
        )

    variance_product = math.prod(
        F.col(_covariance_column_name(name, name)) for name in features
    )
    divisor = F.when(
        covariance_det(features) > MIN_INDEPENDENCE * variance_product,
        covariance_det(features),
    )
    # Cramer's rule: substitute the target for the feature whose coefficient is being solved for.
    slopes = {
        f"_slope_{name}": covariance_det([target if f == name else f for f in features])
        / divisor
        for name in features
    }

    def subtract_feature_terms(prefix: str) -> Column:
        feature_terms = sum(
            F.col(f"_slope_{name}") * F.col(prefix + name) for name in features
        )
        return F.col(prefix + target) - feature_terms

    intercept = subtract_feature_terms("_mean_").alias("intercept")
    coefficients = checkpoint(
        moments.withColumns(slopes).select(*keys, *slopes, intercept)
    )
    residual = subtract_feature_terms("") - F.col("intercept")
    return (
        skew_safe_lookup(df, coefficients, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("examples"),
            F.first("intercept").alias("intercept"),
            *[F.first(f"_slope_{name}").alias(name) for name in features],
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "_".join(["_covariance", *sorted([a, b])])


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    return sum(
        (-1) ** index
        * entry
        * _determinant([row[:index] + row[index + 1 :] for row in other_rows])
        for index, entry in enumerate(first_row)
    )
