"""Validate each API response against its request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.datasets import (
    ACTIVITY,
    ACTIVITY_DATAFLOW,
    APPROVALS,
    CUBES,
    SHARED_DIMENSIONS,
    Cube,
)
from lintel.functions.codes import extract_request_parts
from lintel.functions.columns import all_of
from lintel.session import default_settings
from lintel.sinks.outputs import OutputStore
from lintel.sources.replies import is_observation, parse_replies
from lintel.sources.tables import BINARY_READ_CONF, read_all_messages
from lintel.storage import materialise

_RESPONSE_COLUMNS = ("message_id", "request_id", "attempt", "request_url")
_KEY_POSITIONS = range(max(len(cube.key_columns) for cube in CUBES))


def audit_replies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the unrequested observations and missing key members in each readable response.

    An observation is unrequested (``stray``) unless it matches the request's dataflow and series
    key. A key member is missing if no matching observation has it. A malformed key matches
    nothing. Responses marked ``empty``, ``stray`` or ``incomplete`` are written to the
    ``doubtful_replies`` table.
    """
    records = parse_replies(
        read_all_messages(spark, input_dir), carried=_RESPONSE_COLUMNS
    ).filter("readable")
    request_parts = extract_request_parts("request_url")
    is_activity = request_parts["dataflow"] == ACTIVITY_DATAFLOW
    records = records.withColumns(
        {
            "key": F.split(request_parts["series_key"], r"\."),
            "codes": F.when(is_activity, _key_codes(ACTIVITY)).otherwise(
                _key_codes(APPROVALS)
            ),
        }
    )
    is_requested = (
        is_observation()
        & (F.col("dataflow") == request_parts["dataflow"])
        & _matches_request_key()
    )
    # Collect only codes listed in the key, so the request URL bounds the size of these sets.
    received_codes = [
        F.collect_set(
            F.when(
                F.col("requested") & (F.get("key", index) != ""), F.get("codes", index)
            )
        )
        for index in _KEY_POSITIONS
    ]
    responses = records.withColumn("requested", is_requested).groupBy(
        *_RESPONSE_COLUMNS, "key"
    )
    responses = responses.agg(
        F.count_if(is_observation()).alias("observations"),
        (F.count_if(is_observation()) - F.count_if("requested")).alias(
            "stray_observations"
        ),
        _count_missing_members(F.array(*received_codes)).alias("missing_members"),
    )
    outcome = (
        F.when(F.col("observations") == 0, "empty")
        .when(F.col("stray_observations") > 0, "stray")
        .when(F.col("missing_members") > 0, "incomplete")
        .otherwise("ok")
    )
    count_columns = ("observations", "stray_observations", "missing_members")
    audit = responses.withColumns(request_parts).select(
        *_RESPONSE_COLUMNS, *request_parts, *count_columns, outcome.alias("outcome")
    )
    with default_settings(spark, BINARY_READ_CONF):
        audit = materialise(audit)
    OutputStore(spark, output_dir).table(
        "doubtful_replies", audit.filter(F.col("outcome") != "ok")
    )
    return audit.drop("request_url")


def _key_codes(cube: Cube) -> Column:
    """Return an array of an observation's codes, in the order of the cube's key columns."""
    return F.array(*[SHARED_DIMENSIONS.get(name, name) for name in cube.key_columns])


def _split_members(key_segment: Column) -> Column:
    return F.array_remove(F.split(key_segment, r"\+"), "")


def _matches_request_key() -> Column:
    matches = (
        (F.get("key", index) == "")
        | F.array_contains(_split_members(F.get("key", index)), F.get("codes", index))
        for index in _KEY_POSITIONS
    )
    conditions = (
        match | (F.size("codes") <= index) for index, match in enumerate(matches)
    )
    return (F.size("key") == F.size("codes")) & all_of(conditions)


def _count_missing_members(received_codes: Column) -> Column:
    def find_missing(key_segment: Column, index: Column) -> Column:
        return F.array_except(
            _split_members(key_segment),
            F.coalesce(F.get(received_codes, index), F.array()),
        )

    return F.coalesce(
        F.array_size(F.flatten(F.transform("key", find_missing))), F.lit(0)
    ).cast("bigint")
