"""Build lookup tables from the code lists and use them to decode the approvals cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.datasets import ACTIVITY, APPROVALS
from lintel.functions.numbers import finite_or_null
from lintel.functions.periods import MONTHLY
from lintel.operators.counting import count_distinct_numbers
from lintel.operators.figures import has_valid_period
from lintel.operators.ordering import add_row_numbers
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_codebook
from lintel.sources.tables import read_table


def codelist_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine all code lists into one lookup table, keeping the latest definition of each code.

    ``previous_label`` is the most recent label that differs from the current one, if any.
    """
    entries = read_codebook(spark, input_dir).entries
    key_cols = ["dimension", "code"]
    latest = entries.groupBy(*key_cols).agg(
        F.max_by("label", "seq").alias("label"),
        F.max_by("parent_code", "seq").alias("parent_code"),
        F.count("*").alias("definitions"),
    )
    labels = entries.groupBy(*key_cols, F.col("label").alias("previous_label")).max(
        "seq"
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(F.desc("max(seq)"))
    )
    previous_labels = labels.withColumn("recency", recency_rank).filter(
        F.col("recency") == 2
    )
    lookup = latest.join(
        previous_labels.select(*key_cols, "previous_label"), key_cols, "left"
    )
    return OutputStore(spark, output_dir).table("code_lookup", lookup)


def building_type_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return building types in code list order, with a total flag and per-cube observation counts.

    A redefined code keeps its original position. Also writes the labels as a single-column CSV.
    """
    entries = read_table(spark, input_dir, "code_lists")
    building_types = (
        entries.filter(F.col("dimension") == "BUILDING_TYPE")
        .groupBy("code")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max_by("label", "seq").alias("building_type"),
            F.max_by("parent_code", "seq").alias("parent_code"),
        )
    )
    numbered = add_row_numbers(building_types, ["first_seq"], "list_position", start=1)
    labels = numbered.select(F.col("building_type").alias("Building Type"))
    OutputStore(spark, output_dir).csv("building_types", labels)

    total_codes = numbered.select(
        F.col("parent_code").alias("code"), F.lit(True).alias("is_total")
    )
    dimension = numbered.select(
        F.col("list_position").cast("int"), "code", "building_type"
    )
    dimension = dimension.join(total_codes.distinct(), "code", "left")
    for cube, column in ((APPROVALS, "building_type"), (ACTIVITY, "type_bldg")):
        observations = read_table(spark, input_dir, cube.table).withColumnRenamed(
            column, "code"
        )
        counts = count_distinct_numbers(
            observations, ["code"], "obs_id", f"{cube.name}_observations"
        )
        dimension = dimension.join(counts, "code", "left")
    other_cols = dimension.drop("list_position").columns
    return dimension.select("list_position", *other_cols).fillna(0).fillna(False)


def decode_dimensions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace codes with labels in the approvals table, keeping every row, including invalid ones."""
    approvals = read_table(spark, input_dir, APPROVALS.table)
    month_end = MONTHLY.end_date(MONTHLY.parse_valid("time_period"))
    with_period_end = approvals.withColumn(
        "period_end", F.when(has_valid_period(APPROVALS), month_end)
    )
    codebook = read_codebook(spark, input_dir)
    labelled = codebook.decode(with_period_end, APPROVALS.key_columns).select(
        "obs_id",
        *APPROVALS.key_columns,
        "time_period",
        "period_end",
        finite_or_null("obs_value").alias("obs_value"),
        "vintage",
    )
    table = OutputStore(spark, output_dir).table(
        "approvals_labelled", labelled, ["vintage"]
    )
    # Spark reads empty partition values back as null. Vintage is never null, so restore them.
    return table.fillna({"vintage": ""})
