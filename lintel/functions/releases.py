"""Helpers for workbook release names, which identify a month, such as ``jun-2024``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.periods import Frequency
from lintel.functions.text import matches

# Month abbreviations used in release names, hard-coded to be locale-independent.
MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def release_due(run_date: date, cadence: Frequency, lag_months: int) -> str:
    """Return the release name for the last month of the period ``lag_months`` before ``run_date``.

    The result is a plain string, so filters on it are pushed down to the scan and prune partitions.
    """
    lagged_month = run_date.year * 12 + run_date.month - 1 - lag_months
    period_end_month = (lagged_month // cadence.months + 1) * cadence.months - 1
    year, month_index = divmod(period_end_month, 12)
    return f"{MONTH_NAMES[month_index]}-{year:04d}"


def parse_release_month(release: Column | str) -> Column:
    """Parse a release name into a monthly period, returning null if it is malformed."""
    month_index = (
        F.find_in_set(F.substring(release, 1, 3), F.lit(",".join(MONTH_NAMES))) - 1
    )
    year = F.substring(release, 5, 4).try_cast("int")
    return F.when(
        matches(release, f"(?:{'|'.join(MONTH_NAMES)})-[0-9]{{4}}"),
        year * 12 + month_index,
    )
