"""Approvals reports below state level: small areas (SA2) and councils (LGA)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS, LGA_PREFIX, SA2_REGION_TYPE
from lintel.functions.periods import MONTHLY, financial_year
from lintel.operators.codebook import RegionCodeList
from lintel.operators.figures import DELIVERY_ORDER, current_figures, get_latest_records
from lintel.operators.grid import PeriodGrid, periods_in
from lintel.operators.reshape import resolve_unique_values
from lintel.session import run_concurrently
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_deliveries, read_regions

_CODE_COLUMNS = APPROVALS.series_without("region", "region_type")


def small_area_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build monthly small-area approvals across both vintages, with rolling 12-month totals.

    Areas are keyed by name, so a series survives a change of region code. If several codes map to
    the same series and month, the value is set to null and the conflict is quarantined. The output
    table records the number of source records in ``claims``.
    """
    deliveries_df = read_deliveries(
        spark, input_dir, APPROVALS, region_type=SA2_REGION_TYPE
    )
    series_cols = ["area", *_CODE_COLUMNS]
    latest_df, periods = run_concurrently(
        spark,
        lambda: _get_latest_by_region_name(
            deliveries_df, read_regions(spark, input_dir), "area"
        ),
        lambda: periods_in(deliveries_df),
    )
    dense_df = PeriodGrid.listing(periods).densify_with_totals(
        resolve_unique_values(latest_df, [*series_cols, "period"]),
        series_cols,
        {"year_end": "obs_value"},
        12,
    )
    output_df = dense_df.select(
        *series_cols,
        MONTHLY.label().alias("month"),
        "obs_value",
        "year_end",
        MONTHLY.end_date().alias("month_time"),
        "claims",
    )
    outputs = OutputStore(spark, output_dir)
    report_df = outputs.table("small_area_report", output_df)
    conflicts_df = report_df.filter(F.col("claims") > 1).select(
        *series_cols, "month", "claims"
    )
    outputs.quarantine("small_area_report/clashing_cells", conflicts_df)
    return report_df.drop("claims")


def council_approvals_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate approvals by council and financial year (July to June).

    Councils are matched by name across the annual LGA editions. Where editions overlap, the later
    one takes precedence, even if its value is null.
    """
    deliveries_df = read_deliveries(spark, input_dir, APPROVALS)
    councils_df = deliveries_df.filter(F.col("region_type").startswith(LGA_PREFIX))
    series_cols = ["council", *_CODE_COLUMNS]
    latest_df = _get_latest_by_region_name(
        councils_df, read_regions(spark, input_dir), "council"
    )
    deduplicated_df = get_latest_records(
        latest_df,
        [*series_cols, "period"],
        ["region_type", "region"],
        ["region_type", "obs_value"],
    )
    months_reported = F.count("obs_value").cast("int")
    total = F.sum("obs_value")
    annual_df = deduplicated_df.groupBy(
        *series_cols, financial_year().alias("financial_year")
    ).agg(
        months_reported.alias("months_reported"),
        total.alias("reported_total"),
        F.when(months_reported == 12, total).alias("year_total"),
        F.max("region_type").alias("latest_edition"),
    )
    return OutputStore(spark, output_dir).table("council_approvals_report", annual_df)


def preview_rows(spark: SparkSession, input_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first small-area observations in deterministic order to preview a large load."""
    sort_cols = ["region", *_CODE_COLUMNS, "period"]
    deliveries_df = read_deliveries(
        spark, input_dir, APPROVALS, region_type=SA2_REGION_TYPE
    )
    # The first n rows fall within the first n regions, so filter to those before the shuffle.
    first_regions_df = (
        deliveries_df.select("region").distinct().orderBy("region").limit(rows)
    )
    filtered_df = deliveries_df.join(first_regions_df, "region", "left_semi")
    preview_df = (
        get_latest_records(filtered_df, sort_cols, DELIVERY_ORDER, ["obs_value"])
        .orderBy(*sort_cols)
        .limit(rows)
    )
    numbered_df = preview_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*sort_cols))
    )
    labelled_df = read_regions(spark, input_dir).with_label(numbered_df, "region_label")
    return labelled_df.select(
        "row_no",
        "region",
        "region_label",
        *_CODE_COLUMNS,
        MONTHLY.label().alias("month"),
        "obs_value",
    )


def _get_latest_by_region_name(
    deliveries_df: DataFrame, regions: RegionCodeList, name_col: str
) -> DataFrame:
    """Return the latest observations with the region name in ``name_col``.

    Regions with no label fall back to their code so they stay distinct. The result is partitioned
    by name and series codes, so downstream per-series operations need no further shuffle.
    """
    labelled_df = regions.with_label(deliveries_df, name_col).withColumn(
        name_col, F.coalesce(name_col, "region")
    )
    return current_figures(labelled_df, APPROVALS, by=[name_col, *_CODE_COLUMNS])
