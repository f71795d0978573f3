"""Region lineage and hierarchy rollup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS, SA2_REGION_TYPE
from lintel.functions.periods import MONTHLY
from lintel.operators.figures import get_latest_records
from lintel.operators.graphs import find_ancestors, connected_components
from lintel.operators.reshape import pivot_by_conditions
from lintel.operators.sizing import broadcast_if_small
from lintel.operators.skew import salted_lookup
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_latest_observations, read_regions
from lintel.sources.tables import read_table
from lintel.storage import checkpoint


def region_lineage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group region codes that refer to the same region across code and label changes.

    Two codes are linked if they ever had the same label at the same level. Joining series on
    ``lineage_code`` keeps them continuous where matching on the latest label would split them.
    """
    entries = read_table(spark, input_dir, "region_codes")
    match_keys = ["label", "region_level"]
    # Linking each code to its group's minimum gives the same components as linking all pairs.
    min_codes = entries.groupBy(*match_keys).agg(F.min("code").alias("other"))
    edges = salted_lookup(entries, min_codes, match_keys).select(
        F.col("code").alias("node"), "other"
    )
    components = connected_components(edges).withColumnRenamed("node", "code")
    codes = checkpoint(
        get_latest_records(entries, ["code"], ["seq"], ["seq", "label"])
        .join(components, "code", "left")
        .withColumn("lineage_code", F.coalesce("root", "code"))
    )
    lineages = codes.groupBy("lineage_code").agg(
        F.count("*").alias("lineage_size"),
        F.max_by("label", "seq").alias("lineage_label"),
    )
    result = salted_lookup(codes, lineages, ["lineage_code"]).select(
        "code",
        "lineage_code",
        "lineage_size",
        F.col("label").alias("own_label"),
        "lineage_label",
    )
    return OutputStore(spark, output_dir).table("region_lineage", result)


def region_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up SA2 approvals to every ancestor region, alongside that region's published total.

    Only SA2 values are summed, to avoid double-counting published totals.
    """
    ancestor_mapping = _build_ancestor_mapping(
        checkpoint(read_regions(spark, input_dir).current)
    )
    join_keys = ["region", "region_type"]
    observations = read_latest_observations(
        spark, input_dir, APPROVALS, by=join_keys
    ).dropna(subset="obs_value")
    # The join fans out to all ancestors, so pivot to one row per year to avoid repeating the keys.
    month_conditions = {
        f"_month_{number}": MONTHLY.number() == number for number in range(1, 13)
    }
    with_year = observations.withColumn("year", MONTHLY.year())
    pivoted = pivot_by_conditions(
        with_year, [*APPROVALS.series, "year"], month_conditions
    )
    is_descendant = F.col("region") != F.col("ancestor")
    monthly_aggs = [
        F.struct(
            F.count(F.when(is_descendant, F.col(month))).alias("areas"),
            F.sum(F.when(is_descendant, F.col(month))).alias("area_sum"),
            F.max(F.when(~is_descendant, F.col(month))).alias("published_total"),
        )
        for month in month_conditions
    ]
    group_cols = [
        "ancestor",
        "region_level",
        *APPROVALS.series_without("region", "region_type"),
    ]
    totals = (
        pivoted.join(broadcast_if_small(checkpoint(ancestor_mapping)), join_keys)
        .groupBy(*group_cols, "year")
        .agg(F.array(*monthly_aggs).alias("months"))
        .select(*group_cols, "year", F.posexplode("months").alias("place", "sums"))
        .select(
            *group_cols, (F.col("year") * 12 + F.col("place")).alias("period"), "sums.*"
        )
    )
    return totals.filter(F.col("areas") > 0).select(
        *group_cols,
        MONTHLY.label().alias("month"),
        "areas",
        "area_sum",
        "published_total",
    )


def _build_ancestor_mapping(regions: DataFrame) -> DataFrame:
    """Map each ``region`` and ``region_type`` to the ``ancestor`` rows it contributes to.

    An observation is either summed into its ancestors or used as its own region's published total.
    Covering both cases in one mapping means the cube is read and joined only once.
    """
    levels = regions.select(F.col("code").alias("ancestor"), "region_level")
    parents = regions.select("code", F.col("parent_code").alias("parent")).dropna()
    # A parent missing from the code list ends the traversal and is dropped as its level is null.
    ancestors = salted_lookup(find_ancestors(parents), levels, ["ancestor"]).dropna()
    self_mapping = levels.withColumns(
        {"code": F.col("ancestor"), "region_type": F.col("region_level")}
    )
    mapping = ancestors.withColumn("region_type", F.lit(SA2_REGION_TYPE)).unionByName(
        self_mapping
    )
    return mapping.withColumnRenamed("code", "region")
