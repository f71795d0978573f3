"""Layout and publishing logic shared by the five CSV reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from lintel.functions.periods import Frequency
from lintel.operators.presentation import rename_to_headings
from lintel.session import run_concurrently
from lintel.sinks.outputs import OutputStore

YEAR_END_PREFIX = "year_end_"


@dataclass(frozen=True)
class ReportLayout:
    """The column layout of a report.

    ``labels`` maps each series key column to its source column name.
    ``figures`` lists the published measures. ``headings`` maps every column, in output order, to
    its CSV heading.
    """

    name: str
    frequency: Frequency
    labels: Mapping[str, str]
    figures: tuple[str, ...]
    headings: Mapping[str, str]

    @property
    def region_column(self) -> str:
        """Name of the region label column, which is ``state`` in most reports."""
        return next(name for name, source in self.labels.items() if source == "region")

    @property
    def date_column(self) -> str:
        """Name of the period end date column."""
        return f"{self.frequency.unit}_time"

    @property
    def year_ends(self) -> dict[str, str]:
        """Mapping from each rolling annual total column to the measure it sums."""
        candidates = {YEAR_END_PREFIX + measure: measure for measure in self.figures}
        return {
            total_col: measure
            for total_col, measure in candidates.items()
            if total_col in self.headings
        }

    def with_period_columns(self, df: DataFrame) -> DataFrame:
        """Add the label and end date columns derived from ``period``."""
        return df.withColumns(
            {
                self.frequency.unit: self.frequency.label(),
                self.date_column: self.frequency.end_date(),
            }
        )


@dataclass(frozen=True)
class ReportResult:
    """A computed report: its rows in output order and the invalid records to quarantine."""

    layout: ReportLayout
    rows: DataFrame
    faults: Mapping[str, DataFrame]

    @property
    def file_rows(self) -> DataFrame:
        """The report rows with columns renamed to their CSV headings."""
        return rename_to_headings(self.rows, self.layout.headings)

    def quarantine(self, outputs: OutputStore, *, strict: bool = False) -> None:
        """Write invalid records to quarantine. With ``strict``, raise if there are any."""
        write_tasks = [
            partial(
                outputs.quarantine,
                f"{self.layout.name}/{error_type}",
                invalid_df,
                strict=strict,
            )
            for error_type, invalid_df in self.faults.items()
        ]
        run_concurrently(outputs.spark, *write_tasks)

    def publish(self, outputs: OutputStore, *, strict: bool = False) -> DataFrame:
        """Write the quarantine output and the CSV. A failed strict run keeps the previous CSV."""
        write_csv = partial(outputs.csv, self.layout.name, self.file_rows)
        if strict:
            self.quarantine(outputs, strict=True)
            write_csv()
        else:
            run_concurrently(
                outputs.spark, partial(self.quarantine, outputs), write_csv
            )
        return self.rows
