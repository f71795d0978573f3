"""Housing supply metrics that join the two cubes, or a cube and workbook data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import (
    ACTIVITY,
    ALL_SECTORS,
    APPROVALS,
    DEMOLITIONS_TOPIC,
    DWELLINGS_APPROVED,
    DWELLINGS_COMMENCED,
    DWELLINGS_COMPLETED,
    NATIONAL_REGION,
    ORIGINAL_CURRENT_PRICES_FILTER,
    SHARED_DIMENSIONS,
    STATE_REGION_TYPE,
    TOTAL,
)
from lintel.functions.codes import matches_codes
from lintel.functions.headers import SHEET_TOTAL_BUILDINGS, parse_header_fields
from lintel.functions.periods import QUARTERLY
from lintel.operators.reshape import (
    aggregate_to_quarters,
    pivot_by_conditions,
    resolve_unique_values,
)
from lintel.operators.sheets import (
    has_work_type,
    extract_series_headers,
    series_to_rows,
)
from lintel.operators.trailing import with_rolling_period_totals
from lintel.sources.cubes import read_latest_observations, read_regions
from lintel.sources.workbooks import read_archived_cells

# Columns that identify a dwelling series in both cubes, using the approvals column names.
SHARED_SERIES_KEY = ("region", "sector", "work_type", "building_type")


def approvals_vs_commencements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return quarterly approvals, commencements and completions with a rolling annual start ratio."""
    approved = read_dwellings_approved(
        spark, input_dir, [NATIONAL_REGION, STATE_REGION_TYPE]
    )
    flows = read_dwelling_flows(spark, input_dir).filter(F.col("commenced").isNotNull())
    joined = approved.join(flows.hint("merge"), [*SHARED_SERIES_KEY, "period"])
    total_cols = {"year_end_approved": "approved", "year_end_commenced": "commenced"}
    return with_rolling_period_totals(joined, SHARED_SERIES_KEY, total_cols, 4).select(
        *SHARED_SERIES_KEY,
        QUARTERLY.label().alias("quarter"),
        "approved",
        "commenced",
        "completed",
        *total_cols,
        F.try_divide("year_end_commenced", "year_end_approved").alias("start_ratio"),
    )


def net_dwelling_additions(
    spark: SparkSession, input_dir: str, *, release: str = "feb-2024"
) -> DataFrame:
    """Return dwelling completions minus an archived release's demolition approvals, per state."""
    join_keys = ["state", "period"]
    completed = resolve_unique_values(_read_completions(spark, input_dir), join_keys)
    demolished = resolve_unique_values(
        _read_demolitions(spark, input_dir, release), join_keys
    )
    joined = completed.select(*join_keys, F.col("obs_value").alias("completed")).join(
        demolished.select(*join_keys, F.col("obs_value").alias("demolished")), join_keys
    )
    net_df = joined.withColumn("net_added", F.col("completed") - F.col("demolished"))
    return with_rolling_period_totals(
        net_df, ["state"], {"year_end_net_added": "net_added"}, 4
    ).select(
        "state",
        QUARTERLY.label().alias("quarter"),
        "completed",
        "demolished",
        "net_added",
        "year_end_net_added",
    )


def read_dwellings_approved(
    spark: SparkSession, input_dir: str, region_types: Sequence[str]
) -> DataFrame:
    """Read dwellings ``approved`` per shared series, for quarters with all three months present."""
    filters = {"measure": DWELLINGS_APPROVED, "region_type": region_types}
    monthly = read_latest_observations(
        spark, input_dir, APPROVALS, by=SHARED_SERIES_KEY, **filters
    )
    quarterly = aggregate_to_quarters(monthly, SHARED_SERIES_KEY).dropna()
    return quarterly.select(
        *SHARED_SERIES_KEY, "period", F.col("quarter_total").alias("approved")
    )


def read_dwelling_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read dwellings ``commenced`` and ``completed`` per shared series and quarter."""
    measures = {"commenced": DWELLINGS_COMMENCED, "completed": DWELLINGS_COMPLETED}
    shared_to_activity = {
        shared: activity for activity, shared in SHARED_DIMENSIONS.items()
    }
    series_cols = [shared_to_activity.get(name, name) for name in SHARED_SERIES_KEY]
    observations = read_latest_observations(
        spark,
        input_dir,
        ACTIVITY,
        by=series_cols,
        measure=measures.values(),
        **ORIGINAL_CURRENT_PRICES_FILTER,
    )
    conditions = {name: matches_codes(measure=code) for name, code in measures.items()}
    return pivot_by_conditions(
        observations.withColumnsRenamed(SHARED_DIMENSIONS),
        [*SHARED_SERIES_KEY, "period"],
        conditions,
    )


def _read_completions(spark: SparkSession, input_dir: str) -> DataFrame:
    observations = read_latest_observations(
        spark,
        input_dir,
        ACTIVITY,
        by=["region"],
        measure=DWELLINGS_COMPLETED,
        sector_own=ALL_SECTORS,
        bld_work_type=TOTAL,
        type_bldg=TOTAL,
        **ORIGINAL_CURRENT_PRICES_FILTER,
    )
    return read_regions(spark, input_dir).with_label(observations, "state")


def _read_demolitions(spark: SparkSession, input_dir: str, release: str) -> DataFrame:
    in_release = matches_codes(topic=DEMOLITIONS_TOPIC.name, release_name=release)
    cells = read_archived_cells(spark, input_dir).filter(in_release)
    fields = parse_header_fields("header", has_work_type())
    total_headers = extract_series_headers(cells).filter(
        fields["building_type"] == SHEET_TOTAL_BUILDINGS
    )
    return series_to_rows(cells, total_headers.withColumn("state", fields["region"]))
