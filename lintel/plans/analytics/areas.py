"""Metrics that compare small areas with the rest of their state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS, DWELLING_TYPES, SA2_DWELLINGS_FILTER
from lintel.functions.codes import matches_codes, state_code
from lintel.functions.periods import MONTHLY
from lintel.operators.reshape import pivot_by_conditions
from lintel.operators.skew import salted_lookup
from lintel.operators.trailing import with_rolling_period_totals
from lintel.sources.cubes import read_latest_observations, read_regions
from lintel.storage import checkpoint

KIND_COLUMNS = {f"units_{code}": code for code in DWELLING_TYPES}


def top_small_areas(
    spark: SparkSession, input_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the top small areas per state and month by trailing-year dwelling approvals."""
    observations = read_latest_observations(
        spark, input_dir, APPROVALS, by=["region"], **SA2_DWELLINGS_FILTER
    )
    with_totals = with_rolling_period_totals(
        observations, ["region"], {"year_end": "obs_value"}, 12
    )
    complete_totals = with_totals.select("region", "period", "year_end").dropna()
    candidates = checkpoint(complete_totals).withColumn("state_code", state_code())
    group_keys = ["state_code", "period"]
    # Spark applies the top-N limit within each task before shuffling for this rank. The state total
    # is an aggregate rather than a second window, so no task has to process all areas of a state.
    window = Window.partitionBy(*group_keys).orderBy(F.desc("year_end"), "region")
    ranked = candidates.withColumn("rank_no", F.row_number().over(window))
    state_totals = candidates.groupBy(*group_keys).agg(
        F.sum("year_end").alias("state_total")
    )
    top_areas = ranked.filter(F.col("rank_no") <= places).join(state_totals, group_keys)
    labelled = read_regions(spark, input_dir).with_label(top_areas, "area")
    return labelled.select(
        "state_code",
        MONTHLY.label().alias("month"),
        "rank_no",
        "region",
        "area",
        "year_end",
        F.try_divide("year_end", "state_total").alias("state_share"),
    )


def dwelling_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each small area's yearly shares of detached homes, semi-detached homes and flats.

    ``concentration`` is the location quotient: the area's share divided by its state's share. A
    value above 1 means the dwelling type is over-represented in the area.
    """
    areas = (
        read_monthly_dwelling_kinds(spark, input_dir)
        .groupBy("region", MONTHLY.year().alias("calendar_year"))
        .agg(
            F.count("*").cast("int").alias("months_counted"),
            *[F.sum(name).alias(name) for name in KIND_COLUMNS],
        )
    )
    areas = checkpoint(areas.withColumn("state_code", state_code()))
    state_year_keys = ["state_code", "calendar_year"]
    states = areas.groupBy(*state_year_keys).agg(
        *[F.sum(name).alias(f"state_{name}") for name in KIND_COLUMNS]
    )
    area_total = sum(F.col(name) for name in KIND_COLUMNS)
    state_total = sum(F.col(f"state_{name}") for name in KIND_COLUMNS)
    type_structs = [
        F.struct(
            F.lit(code).alias("building_type"),
            "months_counted",
            F.col(name).alias("dwelling_units"),
            F.try_divide(name, area_total).alias("area_share"),
            F.try_divide(f"state_{name}", state_total).alias("state_share"),
        )
        for name, code in KIND_COLUMNS.items()
    ]
    with_state_totals = salted_lookup(areas, states, state_year_keys)
    shares = with_state_totals.select(
        "region", "calendar_year", F.inline(F.array(*type_structs))
    )
    return shares.withColumn("concentration", F.try_divide("area_share", "state_share"))


def read_monthly_dwelling_kinds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read monthly small-area dwelling counts pivoted by type, keeping rows with all three types."""
    filters = {**SA2_DWELLINGS_FILTER, "building_type": DWELLING_TYPES}
    conditions = {
        name: matches_codes(building_type=code) for name, code in KIND_COLUMNS.items()
    }
    observations = read_latest_observations(
        spark, input_dir, APPROVALS, by=["region"], **filters
    )
    return pivot_by_conditions(observations, ["region", "period"], conditions).dropna()
