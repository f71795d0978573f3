"""String matching and trimming helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.columns import as_column

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. A ``$`` anchor would allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def strip_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def strip_delimiters(text: Column | str) -> Column:
    """Strip semicolons and spaces from both ends, then any remaining surrounding whitespace."""
    return strip_whitespace(F.btrim(text, F.lit("; ")))


def replace_exact(text: Column | str, old: str, new: str | None) -> Column:
    """Replace values equal to ``old`` with ``new``, leaving all others unchanged."""
    text = as_column(text)
    return F.when(text == old, F.lit(new)).otherwise(text)
