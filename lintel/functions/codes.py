"""Helpers for filtering series by dimension code and parsing codes and request URLs."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.errors import ParameterError
from lintel.functions.columns import all_of

STATE_CODE_LENGTH = 6


def matches_codes(**codes: str | Collection[str]) -> Column:
    """Return true where each named column matches its given code, or one of its given codes."""
    return all_of(
        (
            F.col(column) == allowed
            if isinstance(allowed, str)
            else F.col(column).isin(*allowed)
        )
        for column, allowed in codes.items()
    )


def matches_series_key(key: str, columns: Sequence[str]) -> Column:
    """The filter that a positional key such as ``..CUR....10+20.Q`` stands for.

    An empty position matches any code, and ``+`` separates alternatives.
    """
    key_parts = key.split(".")
    if len(key_parts) != len(columns):
        column_names = ", ".join(columns)
        raise ParameterError(
            f"series key {key!r} needs one position for each of {column_names}"
        )
    return matches_codes(
        **{
            column: [code for code in key_part.split("+") if code]
            for column, key_part in zip(columns, key_parts)
            if key_part
        }
    )


def series_code(columns: Sequence[Column | str]) -> Column:
    """Join dimension codes with dots, in the format of a key that selects a single series."""
    return F.concat_ws(".", *columns)


def state_code(region: Column | str = "region") -> Column:
    """Extract the state code from a subnational region code."""
    return F.substring(region, 1, STATE_CODE_LENGTH)


def extract_request_parts(url: Column | str) -> dict[str, Column]:
    """Extract dataflow and key from ``https://HOST/rest/data/AGENCY,DATAFLOW,VERSION/KEY?OPTIONS``."""
    path = F.regexp_replace(
        F.substring_index(url, "?", 1), r"\A(?:[^/]*//[^/]*)?/?", ""
    )
    segments = F.split(path, "/")
    return {
        "dataflow": F.get(F.split(F.get(segments, 2), ","), 1),
        "series_key": F.get(segments, 3),
    }


def parse_request_url(url: str) -> tuple[str, str]:
    """Parse a user-supplied URL into ``(dataflow, key)``. The key is empty if absent or ``all``."""
    match = re.search(
        r"/data/(?:[^/,]*,)?([^/,]+)[^/]*/?([^/]*)", unquote(urlsplit(url).path)
    )
    if not match:
        raise ParameterError(f"{url!r} is not like https://HOST/rest/data/DATAFLOW/KEY")
    return match[1], "" if match[2] == "all" else match[2]
