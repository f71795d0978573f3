"""Numeric parsing and formatting. Missing values are always null, never NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.columns import as_column
from lintel.functions.text import matches

# Matches a decimal literal. Spark's cast alone would also accept "NaN", "Inf", "1d" and "0x1p3".
_NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def is_number(text: Column | str) -> Column:
    """Check for a decimal literal with an optional sign, exponent and surrounding spaces."""
    return matches(text, _NUMBER_PATTERN)


def is_placeholder(text: Column | str) -> Column:
    """Check for a placeholder such as ``np``: any string that is neither numeric nor blank."""
    return ~matches(text, f"{_NUMBER_PATTERN}| *+")


def parse_number(text: Column | str, *, strict: bool = False) -> Column:
    """Parse a string as a double. Blanks become null; placeholders do too, or raise if ``strict``."""
    text = as_column(text)
    number = F.when(is_number(text), finite_or_null(text.try_cast("double")))
    if strict:
        return number.when(
            is_placeholder(text), F.raise_error(F.concat(F.lit("not a number: "), text))
        )
    return number


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    return F.when(as_column(divisor) > 0, F.try_divide(dividend, divisor))


def format_plain_number(value: Column) -> Column:
    """Format a double as a string that round-trips: ``12345678.0`` rather than ``1.2345678E7``."""
    decimal_str = value.try_cast("decimal(26,10)").cast("string")
    without_trailing_zeros = F.regexp_replace(decimal_str, r"(?<=[0-9])0+\z", "")
    needs_plain_format = (F.abs(value) >= 1e7) & (F.abs(value) < 1e16)
    return F.when(needs_plain_format, without_trailing_zeros).otherwise(
        value.cast("string")
    )
