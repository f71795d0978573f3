"""Incremental update: load new API responses, republish the cube reports, and report the changes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.functions.columns import typed_lit
from lintel.operators.codebook import CodeBook
from lintel.operators.figures import DELIVERY_ORDER
from lintel.operators.grid import periods_in
from lintel.operators.reshape import union_by_name
from lintel.operators.sizing import broadcast_if_small
from lintel.plans.ingest.deliveries import load_deliveries
from lintel.plans.reports.cube_reports import CUBE_REPORTS, CubeReport, ReportSnapshot
from lintel.plans.reports.publishing import ReportResult, ReportLayout
from lintel.session import run_concurrently
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_codebook
from lintel.sources.tables import SCHEMAS, read_table
from lintel.storage import Location, checkpoint

CHANGES_TABLE = "report_changes"
# Values that differ by less than this are treated as unchanged.
TOLERANCE = 0.001
_LABEL_COLUMNS = (
    "state",
    "region_type",
    "building_work_type",
    "sector",
    "building_type",
)
_STRING_COLUMNS = ("report", *_LABEL_COLUMNS, "period", "figure", "change_kind")
_SCHEMA = f"{', '.join(f'{name} string' for name in _STRING_COLUMNS)}, old_value double, new_value double"


def republish_with_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new API responses, republish both cube reports, and return the changed values.

    Each cube combines the data in ``input_dir`` with the data loaded into ``output_dir``, which may
    be the same directory. A version is identified by its ``obs_id`` watermarks, and is committed to
    ``editions`` only after both reports and ``report_changes`` are published. A retry after a
    failure therefore compares against the same previous version, and a run with no new data is a no-op.
    """
    codebook = read_codebook(spark, input_dir)
    outputs = OutputStore(spark, output_dir)
    versions_dir = outputs.folder / "editions"
    logs = _read_logs(input_dir, outputs)
    watermarks = _get_max_obs_ids(logs)
    if not versions_dir.names():
        versions_dir.write_note(_metadata_file_name(0), watermarks)
    version_files = versions_dir.names()
    old_watermarks = versions_dir.read_note(version_files[-1])

    logs, new_watermarks = _load_new_responses(input_dir, outputs, logs, watermarks)
    if new_watermarks == old_watermarks and len(version_files) > 1:
        return outputs.read_table(CHANGES_TABLE, StructType.fromDDL(_SCHEMA))
    codebook.regions.resolve_once()

    def rebuild_and_diff(report: CubeReport) -> tuple[ReportResult, DataFrame]:
        sources = logs[report.cube.table]
        source_watermarks = old_watermarks[report.cube.table]
        log_df = union_by_name(
            df.withColumn("is_old", F.col("obs_id") <= source_watermarks[name])
            for name, df in sources.items()
        )
        # Compute each observation's old and new value in a single scan.
        old_order = F.when(F.col("is_old"), F.struct(*DELIVERY_ORDER))
        old_value = F.max_by("obs_value", old_order).alias("old_value")
        existed = (F.count_if("is_old") > 0).alias("existed")
        snapshot = report.checked_figures(log_df, codebook, old_value, existed)
        result = report.edition(
            snapshot, codebook, report.log_faults(log_df.drop("is_old"), codebook)
        )
        old, new = _select_rows_to_compare(report, snapshot, result.rows, codebook)
        return result, changed_figures(old, new, report.layout)

    updates = run_concurrently(
        spark, *[partial(rebuild_and_diff, report) for report in CUBE_REPORTS]
    )
    changes, *_ = run_concurrently(
        spark,
        partial(
            outputs.table,
            CHANGES_TABLE,
            union_by_name(diff_df for _, diff_df in updates),
        ),
        *[partial(result.publish, outputs) for result, _ in updates],
    )
    versions_dir.write_note(_metadata_file_name(len(version_files)), new_watermarks)
    return changes


def changed_figures(old: DataFrame, new: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return one row per value or total that differs between versions. Missing rows count as null."""
    value_cols = [*layout.figures, *layout.year_ends]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        # A struct join key makes the comparison of labels null-safe.
        join_key = F.struct(
            *layout.labels, F.col(layout.frequency.unit).alias("period")
        )
        return df.select(join_key.alias("row"), F.array(*value_cols).alias(name))

    joined_df = pack_values(old, "old_value").join(
        pack_values(new, "new_value"), "row", "full"
    )
    joined_df = joined_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    long_df = joined_df.select(
        "*", F.posexplode(F.lit(value_cols)).alias("place", "figure")
    )
    old_value = F.get("old_value", "place")
    new_value = F.get("new_value", "place")
    change_kind = (
        F.when(F.abs(new_value - old_value) >= TOLERANCE, "revised")
        .when(old_value.isNull() & new_value.isNotNull(), "added")
        .when(old_value.isNotNull() & new_value.isNull(), "removed")
    )
    labels = [
        F.col(f"row.{name}") if name in layout.labels else F.lit(None)
        for name in _LABEL_COLUMNS
    ]
    string_cols = [
        F.lit(layout.name),
        *labels,
        F.col("row.period"),
        F.col("figure"),
        change_kind,
    ]
    return long_df.filter(change_kind.isNotNull()).select(
        *[
            col.cast("string").alias(name)
            for col, name in zip(string_cols, _STRING_COLUMNS)
        ],
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )


def _load_new_responses(
    input_dir: str, outputs: OutputStore, logs: dict, watermarks: dict
) -> tuple[dict, dict]:
    """Load new API responses and return the updated ``logs`` and ``watermarks``.

    New rows are only appended in the output directory, so only that part of each log is rescanned.
    """
    last_ids = {
        table: max(
            (obs_id for obs_id in source_watermarks.values() if obs_id is not None),
            default=0,
        )
        for table, source_watermarks in watermarks.items()
    }
    load_deliveries(
        outputs.spark, input_dir, outputs.folder.path, last_ids, after_input=True
    )
    updated_logs = {
        table: {"loaded": sources["loaded"]} if "loaded" in sources else sources
        for table, sources in _read_logs(input_dir, outputs).items()
    }
    updated_watermarks = _get_max_obs_ids(updated_logs)
    return (
        {table: logs[table] | updated_logs[table] for table in logs},
        {table: watermarks[table] | updated_watermarks[table] for table in logs},
    )


def _select_rows_to_compare(
    report: CubeReport, figures: ReportSnapshot, new: DataFrame, codebook: CodeBook
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new rows from each state's first change onward. Earlier rows are equal."""
    state_col = report.layout.region_column
    frequency = report.layout.frequency
    existing_df = figures.rows.filter("existed").withColumn(
        "obs_value", F.col("old_value")
    )
    old_periods = periods_in(existing_df)
    # A period inserted between existing periods shifts the rolling window of every series.
    added_periods = set(figures.periods) - set(old_periods)
    first_inserted = min(
        (
            p
            for p in added_periods
            if old_periods and old_periods[0] < p < old_periods[-1]
        ),
        default=None,
    )
    is_changed = ~F.col("existed") | ~F.col("obs_value").eqNullSafe(F.col("old_value"))
    first_change = F.least(
        F.min(F.when(is_changed, F.col("period"))), F.lit(first_inserted).cast("int")
    )
    regions = checkpoint(
        figures.rows.groupBy("region").agg(first_change.alias("since"))
    )
    start_periods = checkpoint(
        codebook.regions.with_label(regions, "label")
        .withColumn("since", F.min("since").over(Window.partitionBy("label")))
        .dropna(subset="since")
    )

    grid = typed_lit(old_periods, "array<int>")
    since = F.col("since")
    start_index = F.size(F.filter(grid, lambda period: period < since))
    lookback_start = F.get(
        grid, F.greatest(start_index - frequency.per_year, F.lit(0))
    ).alias("needed_from")
    required_df = existing_df.join(
        broadcast_if_small(start_periods.select("region", lookback_start)), "region"
    )
    required_df = required_df.filter(F.col("period") >= F.col("needed_from"))
    old = report.rows(ReportSnapshot(required_df, old_periods, []), codebook)
    states = broadcast_if_small(start_periods.select("label", "since").distinct())
    may_differ = F.col(state_col).eqNullSafe(F.col("label")) & (
        F.col(frequency.unit) >= frequency.label(since)
    )
    return old.join(states, may_differ, "left_semi"), new.join(
        states, may_differ, "left_semi"
    )


def _read_logs(input_dir: str, outputs: OutputStore) -> dict[str, dict[str, DataFrame]]:
    """Read each cube's input log (``given``) and, if stored separately, its output log (``loaded``)."""
    spark, logs = outputs.spark, {}
    for table in (report.cube.table for report in CUBE_REPORTS):
        schema = StructType.fromDDL(SCHEMAS[table])
        logs[table] = {
            "given": read_table(spark, input_dir, table).select(*schema.names)
        }
        if Location(spark, input_dir).qualified != outputs.folder.qualified:
            logs[table]["loaded"] = outputs.read_table(f"{table}.parquet", schema)
    return logs


def _get_max_obs_ids(logs: Mapping[str, Mapping[str, DataFrame]]) -> dict:
    return {
        table: {
            name: df.agg(F.max("obs_id")).first()[0] for name, df in sources.items()
        }
        for table, sources in logs.items()
    }


def _metadata_file_name(version: int) -> str:
    return f"{version:012d}.json"
