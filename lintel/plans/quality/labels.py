"""Audits of code-to-label decoding: unknown codes, label collisions, duplicates and series breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS, CUBES, NEW_VINTAGE, OLD_VINTAGE, VINTAGES, Cube
from lintel.functions.columns import all_not_null
from lintel.functions.periods import MONTHLY
from lintel.operators.codebook import CodeBook
from lintel.operators.figures import DELIVERY_ORDER, get_latest_records
from lintel.operators.reshape import union_by_name
from lintel.operators.sizing import broadcast_if_small
from lintel.operators.skew import salted_lookup
from lintel.sources.cubes import read_codebook, read_deliveries
from lintel.sources.tables import read_table
from lintel.storage import checkpoint


def unknown_code_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the codes in either cube that would decode to null, and how much data each affects."""
    codebook = read_codebook(spark, input_dir)
    unknown_codes = union_by_name(
        _find_unknown_codes(read_table(spark, input_dir, cube.table), cube, codebook)
        for cube in CUBES
    )
    code_key = ["cube_name", "dimension", "code"]
    per_region = unknown_codes.groupBy(*code_key, "region").agg(
        F.count_distinct("obs_id").alias("observations"),
        F.min("published_at").alias("first"),
        F.max("published_at").alias("last"),
    )
    return per_region.groupBy(*code_key).agg(
        F.sum("observations").alias("observations"),
        F.count("*").alias("regions"),
        F.min("first").alias("first_published"),
        F.max("last").alias("last_published"),
    )


def label_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find codes that share a label, whose series would be merged by decoding.

    ``same_level_clash`` flags collisions that the region type cannot disambiguate.
    """
    entries = read_codebook(spark, input_dir).entries
    codes = checkpoint(
        get_latest_records(
            entries, ["code", "dimension"], ["seq"], ["label", "region_level"]
        )
    )
    level_counts = codes.groupBy(
        "label", "dimension", F.col("region_level").alias("level")
    ).count()
    codes_per_label = F.sum("count").over(Window.partitionBy("label", "dimension"))
    collisions = level_counts.withColumn("codes_with_label", codes_per_label).filter(
        "codes_with_label > 1"
    )
    return (
        salted_lookup(codes, collisions, ["label", "dimension"])
        .filter(
            F.col("count").isNotNull()
            & F.col("region_level").eqNullSafe(F.col("level"))
        )
        .select(
            "dimension",
            "code",
            "label",
            "region_level",
            "codes_with_label",
            (F.col("count") > 1).alias("same_level_clash"),
        )
    )


def duplicate_cell_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find decoded approvals cells duplicated by overlapping vintages or label collisions."""
    deliveries = read_deliveries(spark, input_dir, APPROVALS)
    cell_key = [*APPROVALS.series, "period"]
    codebook = read_codebook(spark, input_dir)
    overlaps = broadcast_if_small(
        checkpoint(_find_overlapping_series(deliveries, codebook))
    )
    same_series = F.xxhash64(*APPROVALS.series) == F.col("series_hash")
    in_overlap = F.col("period").between(F.col("shared_from"), F.col("shared_to"))
    candidates = deliveries.join(overlaps, same_series & in_overlap, "left_semi")
    latest_per_vintage = get_latest_records(
        candidates, [*cell_key, "vintage"], DELIVERY_ORDER, ["obs_value"]
    )
    with_codes = latest_per_vintage.withColumn("codes", F.struct(*APPROVALS.series))
    cell_stats = (
        codebook.decode(with_codes, APPROVALS.dimensions)
        .groupBy(*cell_key)
        .agg(
            F.count("*").alias("claims"),
            F.size(F.collect_set("vintage")).cast("bigint").alias("vintages"),
            F.count_distinct("codes").alias("code_combinations"),
            F.min("codes.region").alias("first_region_code"),
            F.max("codes.region").alias("last_region_code"),
            F.min("obs_value").alias("min_value"),
            F.max("obs_value").alias("max_value"),
        )
    )
    return cell_stats.filter(F.col("claims") > 1).select(
        *APPROVALS.dimensions,
        MONTHLY.label().alias("month"),
        *cell_stats.drop(*cell_key).columns,
    )


def vintage_continuity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each decoded series by its continuity across the vintage boundary.

    ``recoded`` flags series whose region codes differ between the two vintages.
    """
    deliveries = read_deliveries(spark, input_dir, APPROVALS, vintage=VINTAGES)
    spans = deliveries.groupBy(*APPROVALS.series).agg(
        F.max(F.when(F.col("vintage") == OLD_VINTAGE, F.col("period"))).alias(
            "last_old"
        ),
        F.min(F.when(F.col("vintage") == NEW_VINTAGE, F.col("period"))).alias(
            "first_new"
        ),
    )
    codebook = read_codebook(spark, input_dir)
    with_region_code = spans.withColumn("region_code", F.col("region"))
    decoded = codebook.decode(with_region_code, APPROVALS.dimensions)

    last_old = F.col("last_old")
    first_new = F.col("first_new")
    boundary_aggs = F.max(last_old).alias("last_old"), F.min(first_new).alias(
        "first_new"
    )
    series_bounds = (
        decoded.filter(all_not_null(APPROVALS.dimensions))
        .groupBy(*APPROVALS.dimensions, "region_code")
        .agg(*boundary_aggs)
        .groupBy(*APPROVALS.dimensions)
        .agg(
            *boundary_aggs,
            F.bool_or(last_old.isNull() | first_new.isNull()).alias(
                "has_one_sided_code"
            ),
        )
    )
    continuity = (
        F.when(first_new.isNull(), "old_only")
        .when(last_old.isNull(), "new_only")
        .when(first_new <= last_old, "overlap")
        .when(first_new == last_old + 1, "continuous")
        .otherwise("gap")
    )
    return series_bounds.select(
        *APPROVALS.dimensions,
        MONTHLY.label(last_old).alias("last_old_month"),
        MONTHLY.label(first_new).alias("first_new_month"),
        continuity.alias("continuity"),
        (all_not_null(["last_old", "first_new"]) & F.col("has_one_sided_code")).alias(
            "recoded"
        ),
    )


def _find_overlapping_series(deliveries: DataFrame, codebook: CodeBook) -> DataFrame:
    """Find coded series whose time span overlaps another series or vintage with the same labels.

    Duplicates can only occur from ``shared_from`` to ``shared_to``. Overlaps are computed from span
    endpoints, which avoids shuffling individual cells. Hash collisions only add false positives.
    """
    spans = deliveries.groupBy(*APPROVALS.series, "vintage").agg(
        F.min("period").alias("first"), F.max("period").alias("last")
    )
    valid_spans = checkpoint(spans.filter(all_not_null(APPROVALS.series)))
    spans = checkpoint(
        codebook.decode(valid_spans, APPROVALS.dimensions, suffix="_label").select(
            F.xxhash64(*APPROVALS.series).alias("series_hash"),
            F.xxhash64(*[f"{name}_label" for name in APPROVALS.dimensions]).alias(
                "labels"
            ),
            "first",
            "last",
        )
    )
    # Pre-aggregate identical spans, so the number of periods bounds a skewed label's window size.
    window = Window.partitionBy("labels").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_ranges = (
        spans.groupBy("labels", "first", "last")
        .count()
        .withColumn(
            "reach",
            F.when(F.col("count") > 1, F.col("last")).otherwise(max_previous_end),
        )
        .filter(F.col("reach") >= F.col("first"))
        .groupBy("labels")
        .agg(
            F.min("first").alias("shared_from"),
            F.max(F.least("reach", "last")).alias("shared_to"),
        )
    )
    overlapping = spans.join(broadcast_if_small(checkpoint(overlap_ranges)), "labels")
    return overlapping.select("series_hash", "shared_from", "shared_to").distinct()


def _find_unknown_codes(
    deliveries: DataFrame, cube: Cube, codebook: CodeBook
) -> DataFrame:
    """Return one row per delivery and code that is missing from the codebook."""
    decoded = codebook.decode(deliveries, cube.key_columns, suffix="_label")
    code_structs = [
        F.struct(
            F.lit(name.upper()).alias("dimension"),
            F.when(F.col(f"{name}_label").isNull(), F.col(name)).alias("code"),
        )
        for name in cube.key_columns
    ]
    return (
        decoded.filter(~all_not_null(f"{name}_label" for name in cube.key_columns))
        .select("obs_id", "region", "published_at", F.inline(F.array(*code_structs)))
        .filter(F.col("code").isNotNull())
        .withColumn("cube_name", F.lit(cube.name))
    )
