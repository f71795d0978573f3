"""Definitions of the publisher's cubes and workbook topics, and the codes that jobs rely on."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from lintel.functions.periods import MONTHLY, QUARTERLY, Frequency
from lintel.functions.releases import release_due


@dataclass(frozen=True)
class Cube:
    """A statistical cube of observations keyed by coded dimensions and a period."""

    name: str
    table: str
    dimensions: tuple[str, ...]
    frequency: Frequency

    @property
    def key_columns(self) -> tuple[str, ...]:
        """The series key columns, in positional order."""
        return (*self.dimensions, "freq")

    @property
    def series(self) -> tuple[str, ...]:
        """The dimensions as a grouping key, with region first as it decides most sort comparisons."""
        return ("region", *(name for name in self.dimensions if name != "region"))

    def series_without(self, *dimensions: str) -> tuple[str, ...]:
        """Return the grouping key without the given dimensions, e.g. fixed or pivoted ones."""
        return tuple(name for name in self.series if name not in dimensions)


@dataclass(frozen=True)
class Topic:
    """A family of time-series workbooks and its release schedule."""

    name: str
    cadence: Frequency
    lag_months: int
    has_work_type: bool = False

    def release_due(self, run_date: date) -> str:
        """Return the name of the release to read on ``run_date``."""
        return release_due(run_date, self.cadence, self.lag_months)


APPROVALS = Cube(
    "approvals",
    "approvals_obs",
    ("measure", "sector", "work_type", "building_type", "region_type", "region"),
    MONTHLY,
)
ACTIVITY = Cube(
    "activity",
    "activity_obs",
    (
        "measure",
        "region",
        "price_adj",
        "bld_work_type",
        "sector_own",
        "type_bldg",
        "tsest",
    ),
    QUARTERLY,
)
CUBES = (APPROVALS, ACTIVITY)

# Maps activity dimensions to the differently named approvals dimensions that share their codes.
SHARED_DIMENSIONS = {
    "bld_work_type": "work_type",
    "sector_own": "sector",
    "type_bldg": "building_type",
}

DEMOLITIONS_TOPIC = Topic("demolitions", MONTHLY, lag_months=2)
VALUE_NOT_COMMENCED_TOPIC = Topic("value_not_commenced", QUARTERLY, lag_months=6)
DWELLINGS_NOT_COMMENCED_TOPIC = Topic(
    "dwellings_not_commenced", QUARTERLY, lag_months=6, has_work_type=True
)
TOPICS = (DEMOLITIONS_TOPIC, VALUE_NOT_COMMENCED_TOPIC, DWELLINGS_NOT_COMMENCED_TOPIC)

# Layout of a time-series sheet. Row and column indices are 1-based.
DATA_SHEET = "Data1"
HEADER_ROW = 1
UNIT_ROW = 2
SERIES_CODE_ROW = 10
FIRST_DATA_ROW = 11
DATE_COLUMN = 1

# Jobs never read the system clock, so reruns are deterministic.
DEFAULT_RUN_DATE = date(2024, 12, 15)

OLD_VINTAGE = "2016_2021"
NEW_VINTAGE = "2021_onwards"
VINTAGES = (OLD_VINTAGE, NEW_VINTAGE)

# Maps each API dataflow to its cube and vintage. The vintage is empty if the cube has only one.
ACTIVITY_DATAFLOW = "ACTIVITY"
DATAFLOWS = {
    ACTIVITY_DATAFLOW: (ACTIVITY, ""),
    "APPROVALS_2016_2021": (APPROVALS, OLD_VINTAGE),
    "APPROVALS_2021_ONWARDS": (APPROVALS, NEW_VINTAGE),
}

# Dimension codes defined by the publisher.
TOTAL = "TOT"
ALL_SECTORS = "9"
DWELLINGS_APPROVED = "1"
VALUE_APPROVED = "2"
DWELLINGS_COMMENCED = "M6"
DWELLINGS_COMPLETED = "M7"
NATIONAL_REGION = "AUS"
STATE_REGION_TYPE = "STE"
SA2_REGION_TYPE = "SA2"
LGA_PREFIX = "LGA"

# The residential total and its breakdown by building type, including subtotals.
RESIDENTIAL_TYPES = (
    "100",
    "110",
    "120",
    "121",
    "122",
    "130",
    "131",
    "132",
    "133",
    "134",
    "150",
)
# Mutually exclusive residential building types: detached houses, attached houses and apartments.
DWELLING_TYPES = ("110", "120", "130")

# Dimension filters shared by several jobs.
ORIGINAL_CURRENT_PRICES_FILTER = {"price_adj": "CUR", "tsest": "10"}
ALL_DWELLINGS_FILTER = {
    "measure": DWELLINGS_APPROVED,
    "sector": ALL_SECTORS,
    "work_type": TOTAL,
    "building_type": TOTAL,
}
SA2_DWELLINGS_FILTER = {**ALL_DWELLINGS_FILTER, "region_type": SA2_REGION_TYPE}
