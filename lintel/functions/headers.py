"""Parsers for time-series sheet headers: ``measure ; building type ; [work type ;] region ;``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.text import (
    WHITESPACE_PATTERN,
    replace_exact,
    strip_delimiters,
    strip_whitespace,
)

# Labels for totals in the source sheets, and their canonical forms in reports.
SHEET_TOTAL_BUILDINGS = "Total (Type of Building)"
SHEET_TOTAL_WORK = "Total (Type of Work)"
TOTAL_BUILDINGS = "Total"
TOTAL_WORK = "Total Work"


def split_header(header: Column | str, has_work_type: Column) -> dict[str, Column]:
    """Split a header into raw fields. Region keeps extra semicolons; missing fields are null."""
    three_parts = F.split(header, ";", 3)
    four_parts = F.split(header, ";", 4)
    return {
        "measure": F.get(three_parts, 0),
        "building_type": F.get(three_parts, 1),
        "work_type": F.when(has_work_type, F.get(four_parts, 2)),
        "region": F.when(has_work_type, F.get(four_parts, 3)).otherwise(
            F.get(three_parts, 2)
        ),
    }


def parse_header_fields(
    header: Column | str, has_work_type: Column
) -> dict[str, Column]:
    """Split a header into fields, stripping surrounding whitespace and trailing semicolons."""
    return {
        name: strip_delimiters(field) if name == "region" else strip_whitespace(field)
        for name, field in split_header(header, has_work_type).items()
    }


def parse_header_labels(
    header: Column | str, has_work_type: Column
) -> dict[str, Column]:
    """Parse a header into report labels, using ``TOTAL_WORK`` for sheets without work types."""
    fields = parse_header_fields(header, has_work_type)
    building_type = replace_exact(
        fields["building_type"], SHEET_TOTAL_BUILDINGS, TOTAL_BUILDINGS
    )
    work_type = replace_exact(fields["work_type"], SHEET_TOTAL_WORK, TOTAL_WORK)
    return {
        **fields,
        "building_type": building_type,
        "work_type": F.when(has_work_type, work_type).otherwise(TOTAL_WORK),
    }


def header_fingerprint(header: Column | str) -> Column:
    """Remove semicolons and whitespace to detect duplicate headers that differ only in formatting."""
    return F.regexp_replace(header, f"[;{WHITESPACE_PATTERN}]++", "")
