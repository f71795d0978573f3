"""Similarity search and clustering for small areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS, SA2_DWELLINGS_FILTER
from lintel.functions.columns import typed_lit
from lintel.functions.periods import MONTHLY
from lintel.operators.kmeans import fit_centroids, nearest_centroid
from lintel.operators.neighbours import BLOCK_SIZE, find_most_correlated
from lintel.operators.reshape import build_history_maps
from lintel.plans.analytics.areas import KIND_COLUMNS, read_monthly_dwelling_kinds
from lintel.sources.cubes import read_latest_observations
from lintel.storage import checkpoint


def similar_areas(
    spark: SparkSession,
    input_dir: str,
    *,
    first_month: str = "2022-11",
    last_month: str = "2024-10",
    peers: int = 5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each small area's most correlated peers, in any state, by monthly dwelling approvals.

    An area is eligible if it has a value in every month and its series is not constant. The
    nearest-neighbour search is approximate and validates its own accuracy.
    """
    months = MONTHLY.between(first_month, last_month)
    observations = read_latest_observations(
        spark, input_dir, APPROVALS, by=["region"], **SA2_DWELLINGS_FILTER
    )
    in_range = observations.filter(
        F.col("period").between(months[0], months[-1])
    ).dropna()
    profiles = build_history_maps(in_range, ["region"]).select(
        F.col("region").alias("key"), F.map_values("history").alias("profile")
    )
    is_complete = F.size("profile") == len(months)
    eligible = profiles.filter(
        is_complete & (F.array_min("profile") < F.array_max("profile"))
    )
    return find_most_correlated(eligible, peers, block_size).select(
        F.col("key").alias("region"),
        "rank_no",
        F.col("peer").alias("peer_region"),
        "correlation",
    )


def cluster_areas(
    spark: SparkSession, input_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster small areas with k-means on their shares of detached homes, attached homes and flats."""
    sums = (
        read_monthly_dwelling_kinds(spark, input_dir)
        .groupBy("region")
        .sum(*KIND_COLUMNS)
    )
    total = sum(F.col(name) for name in KIND_COLUMNS)
    shares = {
        f"share_{code}": F.col(name) / total for name, code in KIND_COLUMNS.items()
    }
    areas = sums.toDF("region", *KIND_COLUMNS).filter(total > 0).withColumns(shares)
    features = checkpoint(areas.select("region", *shares))

    # Empty input yields no centroids, so use a placeholder to preserve the output schema.
    centroids = fit_centroids(features, list(shares), clusters) or [[0.0] * len(shares)]
    centroid = F.get(typed_lit(centroids, "array<array<double>>"), "cluster_no")
    assigned = features.withColumn(
        "cluster_no", nearest_centroid(list(shares), centroids)["number"]
    )
    return assigned.withColumns(
        {
            f"centre_{code}": centroid[index]
            for index, code in enumerate(KIND_COLUMNS.values())
        }
    )
