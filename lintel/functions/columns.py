"""Helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def typed_lit(value: list | dict, data_type: str) -> Column:
    """Build a typed literal from a list or dict, which may be empty."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true for each row."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
