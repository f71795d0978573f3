"""Backfill sheet report totals for every archived release."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.functions.codes import matches_codes
from lintel.functions.columns import any_of
from lintel.functions.periods import QUARTERLY
from lintel.operators.reshape import resolve_unique_values
from lintel.operators.sheets import labelled_headers, series_to_rows
from lintel.operators.trailing import with_rolling_row_totals
from lintel.sinks.outputs import OutputStore
from lintel.sources.workbooks import read_archived_cells
from lintel.storage import checkpoint

TABLE = "sheet_totals"
_RELEASE_KEY = ("topic", "release_name")
_LABEL_COLUMNS = ("measure", "building_type", "work_type", "region")


def sheet_totals(cells: DataFrame, min_values: int | None = None) -> DataFrame:
    """Return the values and rolling annual totals of every series, computed per release."""
    series_cols = [*reversed(_LABEL_COLUMNS), *_RELEASE_KEY]
    observations_df = resolve_unique_values(
        series_to_rows(cells, labelled_headers(cells)), [*series_cols, "period"]
    )
    totals_df = with_rolling_row_totals(
        observations_df, series_cols, {"year_end": "obs_value"}, 4, min_values
    )
    return totals_df.select(
        *_RELEASE_KEY,
        *_LABEL_COLUMNS,
        QUARTERLY.label().alias("quarter"),
        "obs_value",
        "year_end",
    )


def backfill_sheet_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    redo: Sequence[str] = (),
    releases_per_pass: int = 24,
) -> DataFrame:
    """Backfill one table of rolling annual totals for all archived releases, topics and measures.

    Releases are processed in batches and get a completion marker, so an interrupted backfill can
    resume. ``redo`` lists completed releases to reprocess, e.g. ``demolitions/feb-2024``.
    """
    cells = read_archived_cells(spark, input_dir)
    outputs = OutputStore(spark, output_dir)
    marker_dir = outputs.folder / f"{TABLE}_finished"
    for release_id in redo:
        marker_dir.retire(_marker_file_name(release_id))

    releases = _iter_releases(cells, releases_per_pass)
    pending = (
        release
        for release in releases
        if not (marker_dir / _marker_file_name("/".join(release.values()))).exists()
    )
    while batch := list(islice(pending, releases_per_pass)):
        totals_df = sheet_totals(
            cells.filter(any_of(matches_codes(**release) for release in batch))
        )
        outputs.partitions(TABLE, totals_df, batch)
        for release in batch:
            marker_dir.write_note(
                _marker_file_name("/".join(release.values())), release
            )
    return outputs.read_table(TABLE, sheet_totals(cells).schema).fillna(
        "", list(_RELEASE_KEY)
    )


def _iter_releases(cells: DataFrame, page_size: int) -> Iterator[dict[str, str]]:
    """Yield the topic and name of each release in sorted order, using keyset pagination."""
    releases_df = remaining_df = checkpoint(cells.select(*_RELEASE_KEY).distinct())
    while page := remaining_df.orderBy(*_RELEASE_KEY).take(page_size):
        yield from (release.asDict() for release in page)
        remaining_df = releases_df.filter(
            F.array(*_RELEASE_KEY) > F.lit(list(page[-1]))
        )


def _marker_file_name(release_id: str) -> str:
    return f"release={quote(release_id, safe='')}.json"
