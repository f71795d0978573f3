"""Deterministic k-means over share columns, independent of how the rows are partitioned.

MLlib samples initial centroids per partition, so a rerun on another Spark cluster may group areas
differently. Here they are initialised from a coarse histogram of all rows, then refined in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BINS = 20
NUM_RESTARTS = 16
SEED_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 1e-5


def fit_centroids(
    points_df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> list[list[float]]:
    """Fit centroids until each is within ``CONVERGENCE_TOLERANCE`` of its cluster's mean.

    Returns ``num_clusters`` centroids, unless there are fewer distinct points.
    """
    centroids = _init_centroids(points_df, feature_cols, num_clusters)
    while centroids:
        nearest = nearest_centroid(feature_cols, centroids)
        stats_df = points_df.groupBy(nearest["number"].alias("number")).agg(
            _mean_point(feature_cols),
            F.max(F.struct(nearest["distance"], F.array(*feature_cols))).alias(
                "farthest"
            ),
        )
        cluster_stats = sorted(stats_df.collect())
        active_centroids = [centroids[row["number"]] for row in cluster_stats]
        means = [row["mean"] for row in cluster_stats]
        max_distance, farthest_point = max(row["farthest"] for row in cluster_stats)
        if len(active_centroids) < num_clusters and max_distance > 0:
            # Seed a missing cluster with the point farthest from its centroid.
            centroids = [*active_centroids, farthest_point]
        elif np.abs(np.subtract(means, active_centroids)).max() > CONVERGENCE_TOLERANCE:
            centroids = means
        else:
            return active_centroids
    return []


def nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``number``)."""
    candidates = []
    for index, centroid in enumerate(centroids):
        diffs = [F.col(name) - value for name, value in zip(feature_cols, centroid)]
        distance = sum(diff * diff for diff in diffs)
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(index).alias("number"))
        )
    return F.array_min(F.array(*candidates))


def _mean_point(feature_cols: Sequence[str]) -> Column:
    """Average each feature, rounding away summation-order error unless all values are equal."""
    means = [
        F.when(F.min(name) == F.max(name), F.min(name)).otherwise(
            F.round(F.avg(name), 10)
        )
        for name in feature_cols
    ]
    return F.array(*means).alias("mean")


def _init_centroids(
    points_df: DataFrame, feature_cols: Sequence[str], num_clusters: int
) -> list[list[float]]:
    """Return the best of several k-means runs on a histogram (up to ``NUM_BINS + 2`` bins per feature)."""
    bins = [
        F.width_bucket(name, F.lit(0.0), F.lit(1.0), NUM_BINS) for name in feature_cols
    ]
    histogram = sorted(
        points_df.groupBy(*bins)
        .agg(_mean_point(feature_cols), F.count("*").alias("n"))
        .collect()
    )
    if not histogram:
        return []
    bin_means = np.array([row["mean"] for row in histogram])
    weights = np.array([row["n"] for row in histogram], dtype=float)
    rng = np.random.default_rng(0)
    return min(
        _run_weighted_kmeans(bin_means, weights, num_clusters, rng)
        for _ in range(NUM_RESTARTS)
    )[1]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means++ (Arthur and Vassilvitskii, 2007); return cost and sorted centroids."""

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids, sampling_weights = [], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(SEED_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [
            np.average(points[labels == n], 0, weights[labels == n])
            for n in np.unique(labels)
        ]
    return weights @ squared_distances(centroids).min(axis=1), sorted(
        c.tolist() for c in centroids
    )
