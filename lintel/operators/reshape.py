"""Pivot and unpivot between long format and wide formats with a column per measure or period."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.errors import MissingInputError, ParameterError, SchemaError
from lintel.functions.columns import all_of, typed_lit, quoted_col
from lintel.functions.numbers import finite_or_null
from lintel.functions.periods import QUARTERLY, Frequency


def pivot_by_conditions(
    observations: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    *,
    in_order: bool = False,
) -> DataFrame:
    """Pivot ``obs_value`` to one row per key and one column per condition.

    Intended for coded observations, where at most one row per key matches each condition. Set
    ``in_order`` if the input is sorted by ``keys``: each task then holds one key in memory at a
    time instead of a hash table of all keys.
    """

    def select_value(condition: Column) -> Column:
        if in_order:
            # Taking the max of a struct forces a sort aggregate, which reuses the input order.
            return F.max(F.when(condition, F.struct("obs_value")))["obs_value"]
        return F.max(F.when(condition, F.col("obs_value")))

    return observations.groupBy(*keys).agg(
        *[select_value(conditions[name]).alias(name) for name in conditions]
    )


def resolve_unique_values(
    observations: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with its observation count (``claims``) and its value, if unique.

    Labels are not unique, so several observations may map to the same key. The value is then null
    rather than a sum or an arbitrary pick. ``extra_aggs`` are additional aggregates to include.
    """
    row_count = F.count("*")
    value = F.when(row_count == 1, F.max("obs_value"))
    return observations.groupBy(*keys).agg(
        value.alias("obs_value"), row_count.alias("claims"), *extra_aggs
    )


def measures_to_columns(
    observations: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    *,
    strict: bool = False,
    blanks_claim: bool = True,
) -> DataFrame:
    """Pivot to one row per key and one column per measure (name: code), without combining values.

    A cell with several observations is null, even if they agree, and its measure is listed in
    ``clashes``. With ``strict``, such a conflict fails the query instead, regardless of which
    columns are selected. Set ``blanks_claim=False`` to ignore observations with a null value, for
    example in a null-padded table.
    """
    aggregates, values, conflicts = [], [], []
    for name, code in measures.items():
        is_match = F.col("measure") == code
        if not blanks_claim:
            is_match &= F.col("obs_value").isNotNull()
        match_count = F.col(f"_claims_{name}")
        aggregates.append(F.max(F.when(is_match, F.col("obs_value"))).alias(name))
        aggregates.append(F.count_if(is_match).alias(f"_claims_{name}"))
        values.append(F.when(match_count == 1, F.col(name)).alias(name))
        conflicts.append(F.when(match_count > 1, code))
    pivoted = observations.groupBy(*keys).agg(*aggregates)
    conflict_codes = F.when(
        F.coalesce(*conflicts).isNotNull(), F.array_compact(F.array(*conflicts))
    )
    pivoted = pivoted.select(*keys, *values, conflict_codes.alias("clashes"))
    if strict:
        message = F.concat(
            F.lit("several figures for one cell: "), F.to_json(F.struct(*keys))
        )
        return pivoted.filter(
            F.assert_true(F.col("clashes").isNull(), message).isNull()
        )
    return pivoted


def aggregate_to_quarters(
    observations: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Aggregate monthly observations to quarterly ``months_reported`` and ``quarter_total``.

    The total is null unless the quarter has exactly three non-null values.
    """
    months_reported = F.count("obs_value").cast("int")
    return observations.groupBy(
        *series_keys, QUARTERLY.of_month("period").alias("period")
    ).agg(
        months_reported.alias("months_reported"),
        F.when(months_reported == 3, F.sum("obs_value")).alias("quarter_total"),
    )


def format_period_column(
    frequency: Frequency, period: int, as_published: bool = False
) -> str:
    """Return the column name for a period.

    Names look like ``m2021_07`` or ``q2021_3``, or with ``as_published``, ``2021-07`` or ``2021Q3``.
    """
    year, index = divmod(period, frequency.per_year)
    prefix, separator = (
        ("", frequency.separator) if as_published else (frequency.code.lower(), "_")
    )
    return f"{prefix}{year:04d}{separator}{index + 1:0{frequency.digits}d}"


def parse_period_column(frequency: Frequency, name: str) -> int:
    """Parse the period from a wide table's column name, such as ``m2021_07`` or ``2021-07``."""
    match = re.fullmatch(rf"{frequency.code.lower()}([0-9]{{4}})_([0-9]+)", name)
    try:
        return frequency.period(
            frequency.separator.join(match.groups()) if match else name
        )
    except ParameterError:
        raise SchemaError(
            f"column {name} is neither a dimension nor a {frequency.unit}"
        ) from None


def build_history_maps(
    observations: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return one row per series with a ``history`` map from period to value.

    The input must be unique by series and period.
    """
    entries = F.sort_array(F.collect_list(F.struct("period", "obs_value")))
    return observations.groupBy(*series_keys).agg(
        F.map_from_entries(entries).alias("history")
    )


def periods_to_columns(
    observations: DataFrame,
    series_keys: Sequence[str],
    frequency: Frequency,
    periods: Sequence[int],
    as_published: bool = False,
) -> DataFrame:
    """Pivot to one row per series and one column for each of ``periods``.

    The input must be unique by series and period. Selecting the columns from each series' history
    map takes one shuffle, whereas ``pivot`` takes two.
    """
    period_exprs = [
        f"history[{p}] AS `{format_period_column(frequency, p, as_published)}`"
        for p in periods
    ]
    return build_history_maps(observations, series_keys).selectExpr(
        *series_keys, *period_exprs
    )


def unpivot_periods(
    wide_df: DataFrame, series_keys: Sequence[str], frequency: Frequency
) -> DataFrame:
    """Unpivot to one row per input row and period column. Missing values are kept as nulls."""
    period_columns = [name for name in wide_df.columns if name not in series_keys]
    periods = typed_lit(
        [parse_period_column(frequency, name) for name in period_columns], "array<int>"
    )
    values = F.array(*[quoted_col(name) for name in period_columns]).cast(
        "array<double>"
    )
    return wide_df.select(
        *series_keys, F.posexplode(values).alias("_place", "obs_value")
    ).select(
        *series_keys,
        F.get(periods, "_place").alias("period"),
        finite_or_null("obs_value").alias("obs_value"),
    )


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union by column name, skipping ``None``. Missing columns are null and duplicates are kept."""
    available_dfs = [df for df in dfs if df is not None]
    if not available_dfs:
        raise MissingInputError("there is no table to stack")
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), available_dfs
    )


def join_vintages(
    old_df: DataFrame, new_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Full outer join two wide tables with one row per series, using null-safe key equality.

    Period columns present in both tables appear twice, with the suffixes ``_old`` and ``_new``.
    """
    common_columns = set(old_df.columns) & set(new_df.columns)
    old_df, new_df = old_df.alias("old"), new_df.alias("new")
    join_condition = all_of(
        F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in series_keys
    )
    return old_df.join(new_df, join_condition, "full").select(
        *[F.coalesce(f"old.{key}", f"new.{key}").alias(key) for key in series_keys],
        *[
            F.col(f"{side}.`{name}`").alias(
                f"{name}_{side}" if name in common_columns else name
            )
            for side, df in (("old", old_df), ("new", new_df))
            for name in df.columns
            if name not in series_keys
        ],
    )
