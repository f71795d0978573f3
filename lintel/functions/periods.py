"""Helpers for monthly and quarterly periods.

Periods are represented internally as the integer number of months or quarters since year 0, so a
one-year lag is a subtraction and a calendar window is a range frame. They are converted to labels
and dates only for output.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.errors import ParameterError
from lintel.functions.columns import all_of, as_column
from lintel.functions.text import matches


@dataclass(frozen=True)
class Frequency:
    """Parsing, formatting and date conversion for the periods of one frequency."""

    code: str
    unit: str
    per_year: int
    pattern: str
    separator: str

    @property
    def digits(self) -> int:
        """The number of digits used for the month or quarter in a period label."""
        return len(str(self.per_year))

    @property
    def months(self) -> int:
        """The number of months in a period."""
        return 12 // self.per_year

    def period(self, text: str) -> int:
        """Parse a job parameter such as ``2024-07`` or ``2024Q3`` into a period."""
        if not re.fullmatch(self.pattern, text):
            raise ParameterError(f"{text!r} is not a {self.unit}")
        return int(text[:4]) * self.per_year + int(text[-self.digits :]) - 1

    def between(self, start: str, end: str) -> range:
        """Return all periods from ``start`` to ``end``, inclusive."""
        return range(self.period(start), self.period(end) + 1)

    def in_range(self, start: str = "", end: str = "") -> Column:
        """Check whether ``period`` is within the inclusive range. Empty bounds are ignored."""
        period = F.col("period")
        bounds = [(start, operator.ge), (end, operator.le)]
        return all_of(
            compare(period, self.period(bound)) for bound, compare in bounds if bound
        )

    def is_valid(self, text: Column | str) -> Column:
        """Check whether a string exactly matches this frequency's format, without trimming."""
        return matches(text, self.pattern)

    def parse_valid(self, text: Column | str) -> Column:
        """Parse a period string that has already passed :meth:`is_valid`."""
        year = F.substring(text, 1, 4).try_cast("int")
        period_of_year = F.substring(text, -self.digits, self.digits).try_cast("int")
        return year * self.per_year + period_of_year - 1

    def parse(self, text: Column | str) -> Column:
        """Parse a period string, returning null if it is malformed."""
        return F.when(self.is_valid(text), self.parse_valid(text))

    def of_month(self, month: Column | str) -> Column:
        """Return the period that contains the given monthly period."""
        return F.floor(as_column(month) / self.months).cast("int")

    def of_date(self, date_col: Column | str) -> Column:
        """Return the period that contains the given date."""
        return self.of_month(F.year(date_col) * 12 + F.month(date_col) - 1)

    def year(self, period: Column | str = "period") -> Column:
        """Return the calendar year of a period."""
        return F.floor(as_column(period) / self.per_year).cast("int")

    def number(self, period: Column | str = "period") -> Column:
        """Return the 1-based month or quarter number within the year."""
        return as_column(period) % self.per_year + 1

    def label(self, period: Column | str = "period") -> Column:
        """Format a period as a label such as ``2024-07`` or ``2024Q3``."""
        return F.concat(
            F.lpad(self.year(period).cast("string"), 4, "0"),
            F.lit(self.separator),
            F.lpad(self.number(period).cast("string"), self.digits, "0"),
        )

    def end_date(self, period: Column | str = "period") -> Column:
        """Return the last day of a period."""
        last_month = self.number(period) * self.months
        return F.last_day(F.make_date(self.year(period), last_month, F.lit(1)))


MONTHLY = Frequency("M", "month", 12, r"[0-9]{4}-(?:0[1-9]|1[0-2])", "-")
QUARTERLY = Frequency("Q", "quarter", 4, r"[0-9]{4}-?Q[1-4]", "Q")


def format_period_by_frequency(freq: Column | str, text: Column | str) -> Column:
    """Normalise a period string using the row's frequency code; null if the two do not match."""
    return F.coalesce(
        *[
            F.when(
                as_column(freq) == frequency.code,
                frequency.label(frequency.parse(text)),
            )
            for frequency in (MONTHLY, QUARTERLY)
        ]
    )


def financial_year(month: Column | str = "period") -> Column:
    """Return the July-to-June financial year of a monthly period, identified by its end year."""
    return MONTHLY.year(as_column(month) + 6)


def parse_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null if it is not a valid date."""
    return F.when(
        matches(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}"), as_column(text).try_cast("date")
    )


def start_of_day(day: date) -> Column:
    """Return midnight as ``timestamp_ntz``, so the session time zone cannot shift a cutoff."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would shift times in a DST gap."""
    return F.substring(
        as_column(timestamp).cast("string"), 1, len("yyyy-MM-dd HH")
    ).cast("timestamp_ntz")
