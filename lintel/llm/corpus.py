"""Shared helpers for corpus operators: table reads, passthrough columns and span summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.errors import MissingInputError
from lintel.storage import Location


def resolve_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return an input table's Parquet file or directory path, raising if it does not exist."""
    location = Location(spark, f"{input_dir}/{name}.parquet")
    if not location.exists():
        raise MissingInputError(f"input table {name} not found at {location.path}")
    return location.path


def read_corpus(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus input table from Parquet."""
    return spark.read.parquet(resolve_table_path(spark, input_dir, name))


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return ``sanitized_text`` as UTF-8 bytes for fast ASCII-only split and lower in Python."""
    return sanitized_text().cast("binary")


class PassthroughColumns:
    """Temporarily renames input columns to avoid collisions with an operator's own columns."""

    def __init__(self, df: DataFrame, **working_columns: Column):
        """Set ``self.rows`` to the renamed columns of ``df`` plus the ``working_columns``."""
        self.names = df.columns
        self.held = [f"_held{index}" for index in range(len(self.names))]
        self.rows = df.select("*", *working_columns.values()).toDF(
            *self.held, *working_columns
        )

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Restore the input column names. Results replace same-named columns or are appended."""
        overrides = {name.lower(): column for name, column in results.items()}
        columns = [
            overrides.get(name.lower(), F.col(temp_name)).alias(name)
            for name, temp_name in zip(self.names, self.held)
        ]
        input_names = {name.lower() for name in self.names}
        new_columns = [
            results[name].alias(name)
            for name in results
            if name.lower() not in input_names
        ]
        return df.select(*columns, *new_columns)


def span_summary_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Build columns that summarize the sorted ``spans`` array without exposing any text.

    The columns are the base span count per kind, a SHA-256 of the base spans for comparing two
    scans, and a comma-separated list of all spans formatted as ``kind:start:end``.
    """

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.is_base)
    return [
        *[count_spans(kind).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
