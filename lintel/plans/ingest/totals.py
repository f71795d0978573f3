"""Incremental refresh of the trailing twelve-month totals table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS
from lintel.functions.periods import MONTHLY, start_of_day
from lintel.operators.figures import DELIVERY_ORDER, newest_deliveries
from lintel.operators.reshape import union_by_name
from lintel.operators.trailing import series_window, with_rolling_period_totals
from lintel.sinks.batch_tables import UpsertTable, year_partition
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_deliveries
from lintel.sources.tables import APPROVALS_CODES_SCHEMA
from lintel.storage import checkpoint, materialise

TABLE = "approvals_totals"
INITIAL_LOAD_CUTOFF = date(2024, 7, 1)
_SERIES_KEY = APPROVALS.series
_VERSION_COLUMNS = (*DELIVERY_ORDER, "obs_value")
_SCHEMA = (
    f"{APPROVALS_CODES_SCHEMA}, month string, obs_value double, year_end double, outcome string, "
    "published_at timestamp_ntz, obs_id bigint"
)


def refresh_totals_incrementally(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_load_before: date = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the stored trailing totals, upserting only the changed rows.

    The initial load covers deliveries published before ``first_load_before``. The values always
    match a full rebuild; ``outcome`` records how the last refresh affected each row. Each row
    stores its delivery version and the table is partitioned by year, so late-arriving data only
    requires reading the surrounding year partitions.
    """
    deliveries = read_deliveries(spark, input_dir, APPROVALS)
    table_path = OutputStore(spark, output_dir).folder / TABLE
    table = UpsertTable(
        table_path, _SCHEMA, [*_SERIES_KEY, "month"], year_partition("month")
    )
    if table.last_batch < 0:
        pending = _run_initial_load(deliveries, table, first_load_before)
    else:
        pending = _materialise_pending(deliveries.filter(~_is_applied(table.progress)))

    max_obs_id = F.greatest(F.max("obs_id"), F.lit(table.progress["obs_id"]))
    pending_count, high_watermark = pending.agg(F.count("*"), max_obs_id).first()
    if pending_count:
        changes = _compute_changed_rows(checkpoint(_latest(pending)), table)
        table.write(changes, table.last_batch + 1, {"obs_id": high_watermark})
    outcome = F.when(F.col("batch_no") == table.last_batch, F.col("outcome")).otherwise(
        "kept"
    )
    return table.read().withColumn("outcome", outcome).drop("batch_no", *DELIVERY_ORDER)


def _run_initial_load(
    deliveries: DataFrame, table: UpsertTable, before: date
) -> DataFrame:
    """Load the deliveries published before the cutoff date, and return those still pending."""
    is_before_cutoff = F.col("published_at") < start_of_day(before)
    metrics = Observation()
    # Filtering for the later rows scans every delivery, so capture the high watermark in that pass.
    observed = deliveries.observe(metrics, F.max("obs_id").alias("last_arrival"))
    deferred = _materialise_pending(observed.filter(~is_before_cutoff))
    rows = _with_rolling_totals(
        _latest(deliveries.filter(is_before_cutoff))
    ).withColumn("outcome", F.lit("kept"))
    progress = {"obs_id": metrics.get["last_arrival"], "before": before.isoformat()}
    table.write(rows, 0, progress, bulk=True)
    # Without a high watermark, every delivery is treated as pending.
    return _materialise_pending(deliveries) if progress["obs_id"] is None else deferred


def _materialise_pending(pending: DataFrame) -> DataFrame:
    """Materialise the pending deliveries, since several downstream steps read them."""
    return materialise(pending.select(*_SERIES_KEY, "period", *_VERSION_COLUMNS))


def _is_applied(progress: dict) -> Column:
    """Check that a delivery is within the last write's high watermark and was not deferred."""
    if progress["obs_id"] is None:
        return F.lit(False)
    within_watermark = F.col("obs_id") <= progress["obs_id"]
    if "before" not in progress:
        return within_watermark
    return within_watermark & (
        F.col("published_at") < start_of_day(date.fromisoformat(progress["before"]))
    )


def _latest(deliveries: DataFrame) -> DataFrame:
    return newest_deliveries(
        deliveries, [*_SERIES_KEY, "period"], by=_SERIES_KEY, values=_VERSION_COLUMNS
    )


def _with_rolling_totals(figures: DataFrame) -> DataFrame:
    totals = with_rolling_period_totals(
        figures, _SERIES_KEY, {"year_end": "obs_value"}, 12
    )
    return totals.withColumn("month", MONTHLY.label())


def _compute_changed_rows(pending: DataFrame, table: UpsertTable) -> DataFrame:
    """Return rows that are new, have a newer delivery, or have a change in their 12-month window."""
    affected_year = F.explode(
        F.array(*[MONTHLY.year(F.col("period") + offset) for offset in (-11, 0, 11)])
    )
    partitions = checkpoint(
        pending.select(*_SERIES_KEY, affected_year.alias("partition")).distinct()
    )
    existing = table.matching(partitions).select(
        *_SERIES_KEY,
        MONTHLY.parse_valid("month").alias("period"),
        F.struct(*_VERSION_COLUMNS).alias("old"),
    )
    incoming = pending.select(
        *_SERIES_KEY, "period", F.struct(*_VERSION_COLUMNS).alias("offered")
    )
    # Each side is unique by series and period, so one shuffle by series covers the merge and window.
    grouped = (
        union_by_name([existing, incoming])
        .repartition(*_SERIES_KEY)
        .groupBy(*_SERIES_KEY, "period")
    )
    merged = grouped.agg(
        F.max("old").alias("old"), F.max(F.coalesce("old", "offered")).alias("latest")
    )
    merged = merged.select("*", "latest.*")

    value_changed = ~F.col("obs_value").eqNullSafe(F.col("old.obs_value"))
    outcome = (
        F.when(F.col("old").isNull(), "new").when(
            F.max(value_changed).over(series_window(_SERIES_KEY).rangeBetween(-11, 0)),
            "revised",
        )
        # Store the newer version of an unchanged value, so a late, older delivery cannot overwrite it.
        .when(F.col("obs_id") != F.col("old.obs_id"), "kept")
    )
    return _with_rolling_totals(merged.withColumn("outcome", outcome)).filter(
        F.col("outcome").isNotNull()
    )
