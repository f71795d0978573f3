"""Transitive closure and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.skew import salted_lookup
from lintel.storage import checkpoint


def find_ancestors(parents_df: DataFrame) -> DataFrame:
    """Return all ``(code, ancestor)`` pairs from ``(code, parent)`` rows, excluding self-pairs.

    Each code has at most one parent. Every iteration doubles the depth covered (pointer jumping).
    Cycles terminate because they eventually add no new pairs.
    """
    # ``farthest`` marks the frontier: pairs at exactly the depth covered so far.
    edges_df = parents_df.select(
        "code", F.col("parent").alias("ancestor"), F.lit(True).alias("farthest")
    )
    pairs_df, pair_count, has_frontier = _checkpoint_pairs(edges_df)
    while has_frontier:
        frontier_df = pairs_df.filter("farthest").select(
            "code", F.col("ancestor").alias("via")
        )
        extended_df = salted_lookup(
            frontier_df, pairs_df.withColumnRenamed("code", "via"), ["via"]
        )
        combined_df = (
            extended_df.drop("via")
            .dropna()
            .unionByName(pairs_df.withColumn("farthest", F.lit(False)))
        )
        deduplicated_df = combined_df.groupBy("code", "ancestor").agg(
            F.max("farthest").alias("farthest")
        )
        previous_count = pair_count
        pairs_df, pair_count, has_frontier = _checkpoint_pairs(deduplicated_df)
        if pair_count == previous_count:
            break
    return pairs_df.filter(F.col("code") != F.col("ancestor")).select(
        "code", "ancestor"
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, given ``(node, other)`` edges.

    The root is the smallest node in its component. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min
    aggregation and a join, so no adjacency list is ever materialised, and a chain converges in a
    logarithmic number of iterations.
    """
    edges_df = links_df.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    edges_df = checkpoint(edges_df.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
    return edges_df.toDF("node", "root")


def _add_min_neighbour(edges_df: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``: the minimum of the given endpoint's smaller neighbours, or null if none."""
    min_neighbours_df = edges_df.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    return salted_lookup(edges_df, min_neighbours_df, [endpoint_col])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    new_low = F.coalesce("least", "low").alias("low")
    return _add_min_neighbour(edges_df, "low").select("high", new_low)


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = _add_min_neighbour(edges_df, "high")
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def _checkpoint_pairs(pairs_df: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the checkpointed pairs, their count, and whether the frontier is non-empty."""
    checkpointed_df = checkpoint(pairs_df)
    pair_count, frontier_count = checkpointed_df.agg(
        F.count("*"), F.count_if("farthest")
    ).first()
    return checkpointed_df, pair_count, frontier_count > 0
