"""Select series from the cubes using series keys such as ``..CUR....10.Q``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import APPROVALS, CUBES, DATAFLOWS, VINTAGES, Cube
from lintel.errors import ParameterError
from lintel.functions.codes import matches_series_key, parse_request_url, series_code
from lintel.functions.columns import all_of, any_of
from lintel.operators.figures import current_figures
from lintel.operators.grid import periods_in
from lintel.operators.reshape import periods_to_columns, union_by_name
from lintel.operators.skew import skew_safe_lookup
from lintel.sinks.outputs import OutputStore
from lintel.sources.cubes import read_codebook, read_deliveries
from lintel.sources.tables import read_table
from lintel.storage import materialise

_Choice = TypeVar("_Choice")


def extract_series(
    spark: SparkSession,
    input_dir: str,
    *,
    cube_name: str = APPROVALS.name,
    series_key: str = "",
    vintage: str = "",
    request_url: str = "",
    first_period: str = "",
    last_period: str = "",
    published_headings: bool = False,
) -> DataFrame:
    """Return the series matching a key, with codes decoded to labels and one column per period.

    The key has one position per dimension and one for the frequency, as in ``..CUR....10.Q``.
    Omit it to select the whole cube, and omit ``vintage`` to combine both vintages. A data service
    ``request_url`` specifies the cube, vintage and key together. With ``published_headings``, period
    columns are named like ``2021-06``. ``series_code`` distinguishes series with identical labels.
    """
    if request_url:
        dataflow, series_key = parse_request_url(request_url)
        cube, vintage = _lookup_choice("dataflow", dataflow, DATAFLOWS)
    else:
        cube = _lookup_choice("cube", cube_name, {cube.name: cube for cube in CUBES})
    if vintage and (cube != APPROVALS or vintage not in VINTAGES):
        raise ParameterError(f"the cube {cube.name} has no vintage {vintage!r}")

    deliveries = read_deliveries(spark, input_dir, cube)
    deliveries = deliveries.filter(cube.frequency.in_range(first_period, last_period))
    if vintage:
        deliveries = deliveries.filter(F.col("vintage") == vintage)
    if series_key:
        deliveries = deliveries.filter(matches_series_key(series_key, cube.key_columns))
    observations = current_figures(deliveries, cube)
    periods = periods_in(deliveries)
    pivoted = periods_to_columns(
        observations, cube.series, cube.frequency, periods, published_headings
    )
    with_series_code = pivoted.withColumn("series_code", series_code(cube.dimensions))
    labelled = read_codebook(spark, input_dir).decode(with_series_code, cube.dimensions)
    return labelled.select(
        "series_code", *cube.dimensions, *pivoted.drop(*cube.series).columns
    )


def select_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the series matching each saved key, with their observation counts.

    Malformed and unmatched keys are written to the ``key_faults`` table.
    """
    keys = read_table(spark, input_dir, "series_keys")
    cube_dfs = {cube: read_table(spark, input_dir, cube.table) for cube in CUBES}
    selected = materialise(
        union_by_name(
            match_series_keys(keys, df, cube) for cube, df in cube_dfs.items()
        )
    )
    error_reason = F.when(
        any_of(_is_key_for_cube(cube) for cube in CUBES), "selects_nothing"
    ).otherwise("malformed")
    unmatched_keys = keys.join(
        selected.select("key_id").distinct(), "key_id", "left_anti"
    )
    OutputStore(spark, output_dir).table(
        "key_faults", unmatched_keys.withColumn("fault", error_reason)
    )
    return selected


def _lookup_choice(kind: str, name: str, choices: Mapping[str, _Choice]) -> _Choice:
    if name not in choices:
        raise ParameterError(f"there is no {kind} {name!r}, only {', '.join(choices)}")
    return choices[name]


def _split_series_key() -> Column:
    return F.split("series_key", r"\.")


def _is_key_for_cube(cube: Cube) -> Column:
    """Check that a key targets this cube and has one position per key column."""
    return (F.col("cube_name") == cube.name) & (
        F.size(_split_series_key()) == len(cube.key_columns)
    )


def match_series_keys(
    keys: DataFrame, observations: DataFrame, cube: Cube
) -> DataFrame:
    """Match any number of keys to series using an equi-join instead of a cross join.

    The join key, ``anchor``, is a series key's first non-wildcard position, checking region first
    as it is the most selective. The remaining positions are applied as a post-join filter. An
    all-wildcard key has an empty anchor, which matches every series. Such anchors skew the join,
    so the keys are broadcast if their measured size is small and salted otherwise.
    """
    non_region_cols = [*cube.series_without("region"), "freq"]
    key_cols = ["region", *non_region_cols]
    key_parts = {
        name: _split_series_key()[index] for index, name in enumerate(cube.key_columns)
    }
    allowed_codes = {
        name: F.when(part != "", F.array_except(F.split(part, r"\+"), F.lit([""])))
        for name, part in key_parts.items()
    }
    key_anchors = [
        F.transform(allowed_codes[name], _make_anchor_formatter(name))
        for name in key_cols
    ]
    exploded_keys = keys.filter(_is_key_for_cube(cube)).select(
        "key_id",
        "cube_name",
        F.struct(*[allowed_codes[name].alias(name) for name in non_region_cols]).alias(
            "allowed"
        ),
        F.explode(F.coalesce(*key_anchors, F.lit([""]))).alias("anchor"),
    )
    series = observations.groupBy(*key_cols).agg(
        F.count_distinct("obs_id").alias("observations")
    )
    series_anchors = F.array(
        F.lit(""), *[_make_anchor_formatter(name)(F.col(name)) for name in key_cols]
    )
    matches_key = all_of(
        F.coalesce(F.array_contains(F.col("allowed")[name], F.col(name)), F.lit(True))
        for name in non_region_cols
    )
    candidates = skew_safe_lookup(
        series.withColumn("anchor", F.explode(series_anchors)),
        exploded_keys,
        ["anchor"],
    )
    return candidates.filter(F.col("key_id").isNotNull() & matches_key).select(
        "key_id",
        "cube_name",
        series_code(cube.key_columns).alias("series_code"),
        "observations",
    )


def _make_anchor_formatter(column: str) -> Callable[[Column], Column]:
    return lambda code: F.concat(F.lit(f"{column}="), code)
