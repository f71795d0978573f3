"""Export small-area and council approvals as one Excel workbook per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import ALL_DWELLINGS_FILTER, APPROVALS, LGA_PREFIX, SA2_REGION_TYPE
from lintel.functions.codes import matches_codes, state_code
from lintel.functions.periods import MONTHLY
from lintel.operators.figures import current_figures
from lintel.operators.reshape import build_history_maps
from lintel.operators.skew import salted_lookup, repartition_for_parallelism
from lintel.sinks.outputs import OutputStore
from lintel.sinks.xlsx import check_sheet_limits, write_workbooks
from lintel.sources.cubes import read_codebook, read_deliveries
from lintel.sources.xlsx import FILES_PER_TASK, decode_workbooks
from lintel.storage import checkpoint

OUTPUT_FOLDER = "area_workbooks"
SHEETS = (SA2_REGION_TYPE, LGA_PREFIX)

_TEXT_COLUMNS = (
    *APPROVALS.dimensions,
    *(f"{name}_label" for name in APPROVALS.dimensions),
)
_SHEET_KEY = ("state_code", "sheet_name")


def export_area_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one xlsx workbook per state, then read them back and return per-sheet statistics.

    Each sheet has one row per series, with codes, labels and one column per month. If any sheet
    exceeds the xlsx size limits, the job fails before writing any files.
    """
    region_type = F.col("region_type")
    sheet_name = F.when(region_type == SA2_REGION_TYPE, SA2_REGION_TYPE).otherwise(
        LGA_PREFIX
    )
    deliveries_df = read_deliveries(spark, input_dir, APPROVALS).filter(
        (region_type == SA2_REGION_TYPE) | region_type.startswith(LGA_PREFIX)
    )
    latest_df = current_figures(deliveries_df, APPROVALS)
    codebook = read_codebook(spark, input_dir)
    series_df = codebook.decode(
        build_history_maps(latest_df, APPROVALS.series),
        APPROVALS.dimensions,
        suffix="_label",
    ).withColumns({"state_code": state_code(), "sheet_name": sheet_name})

    output_root = OutputStore(spark, output_dir).folder
    with output_root.replacing(OUTPUT_FOLDER) as staging_dir:
        file_count = write_workbooks(
            _build_sheet_rows(checkpoint(series_df)), staging_dir
        )
    files_df = spark.read.format("binaryFile").load((output_root / OUTPUT_FOLDER).path)
    return _count_sheet_contents(
        repartition_for_parallelism(files_df, "path", file_count, FILES_PER_TASK)
    )


def _build_sheet_rows(series_df: DataFrame) -> DataFrame:
    """Build each sheet's header and data rows in the schema that ``write_workbooks`` expects."""
    months_df = series_df.select(
        *_SHEET_KEY, F.posexplode(F.map_keys("history")).alias("place", "period")
    )
    sheets_df = months_df.groupBy(*_SHEET_KEY).agg(
        F.sort_array(F.collect_set("period")).alias("months"),
        F.count_if(F.col("place") == 0).alias("lines"),
    )
    sheets_df = checkpoint(
        sheets_df.withColumn("file_name", F.concat(F.lit("state_"), "state_code"))
    )
    check_sheet_limits(
        sheets_df, F.col("lines") + 1, len(_TEXT_COLUMNS) + F.size("months")
    )
    data_rows_df = salted_lookup(series_df, sheets_df, _SHEET_KEY).select(
        "file_name",
        "sheet_name",
        F.array(*APPROVALS.series).alias("position"),
        F.array(*_TEXT_COLUMNS).alias("texts"),
        F.transform("months", lambda month: F.try_element_at("history", month)).alias(
            "figures"
        ),
    )
    headings = F.concat(
        F.lit(list(_TEXT_COLUMNS)),
        F.transform("months", lambda month: MONTHLY.label(month)),
    )
    header_rows_df = sheets_df.select(
        "file_name", "sheet_name", headings.alias("texts"), F.array().alias("figures")
    )
    # Header rows have a null position, so they sort first.
    return data_rows_df.unionByName(header_rows_df, allowMissingColumns=True)


def _count_sheet_contents(files_df: DataFrame) -> DataFrame:
    """Parse the written workbooks and compute counts and totals for each sheet."""
    cells_df = decode_workbooks(
        files_df.select("path", F.col("content").alias("file_bytes")), SHEETS
    )
    error_message = F.concat_ws(" ", "path", F.lit("does not read back:"), "fault")
    cells_df = cells_df.filter(
        F.assert_true(F.col("fault").isNull(), error_message).isNull()
    )
    code_aggs = [
        F.max(F.when(F.col("col_no") == col_no, F.col("text_value"))).alias(name)
        for col_no, name in enumerate(APPROVALS.dimensions, 1)
    ]
    row_stats_df = cells_df.groupBy("row_no", "sheet_name", "path").agg(
        *code_aggs,
        F.max("col_no").alias("width"),
        F.count("number_value").alias("figures"),
        F.sum("number_value").alias("total"),
    )
    is_data_row = F.col("row_no") > 1
    sheet_stats_df = row_stats_df.groupBy("path", "sheet_name").agg(
        F.min(F.when(is_data_row, state_code())).alias("state_code"),
        F.count_if(is_data_row).alias("series_count"),
        F.sum(F.when(~is_data_row, F.col("width") - len(_TEXT_COLUMNS))).alias(
            "month_columns"
        ),
        F.sum("figures").alias("filled_cells"),
        F.sum(F.when(matches_codes(**ALL_DWELLINGS_FILTER), F.col("total"))).alias(
            "dwelling_units"
        ),
    )
    return sheet_stats_df.select(
        *_SHEET_KEY, "series_count", "month_columns", "filled_cells", "dwelling_units"
    )
