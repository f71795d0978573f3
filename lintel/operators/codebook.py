"""Code list lookups: deduplicate redefined codes and replace codes with labels.

The latest definition of each code is used. Unknown codes decode to null; their rows are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lintel.functions.columns import typed_lit
from lintel.operators.figures import get_latest_records
from lintel.operators.sizing import MAX_BROADCAST_BYTES, fits_broadcast
from lintel.operators.skew import salted_lookup, skew_safe_lookup
from lintel.storage import checkpoint

REGION_DIMENSION = "REGION"
MAX_INLINE_CODES = 1000


class RegionCodeList:
    """The region code list. It grows with the data, so it is always joined, never collected."""

    def __init__(
        self, entries: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.entries = entries
        self.current = get_latest_records(
            entries, ["code"], ["seq"], ["label", "region_level", "parent_code"]
        )
        self._max_broadcast_bytes = max_broadcast_bytes

    def resolve_once(self) -> None:
        """Checkpoint the latest definition of each code, for jobs with repeated region lookups."""
        self.current = checkpoint(self.current)

    def with_label(self, df: DataFrame, output_col: str) -> DataFrame:
        """Look up the label for each ``region`` code and store it in ``output_col``.

        Uses a broadcast join if the labels fit the size limit, and salts hot regions otherwise.
        """
        labels_df = self.current.select(
            F.col("code").alias("region"), F.col("label").alias("_label")
        )
        if self._is_small:
            joined_df = df.join(F.broadcast(labels_df), "region", "left")
        else:
            joined_df = salted_lookup(df, labels_df.hint("merge"), ["region"])
        return joined_df.withColumn(output_col, F.col("_label")).drop("_label")

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(
            self.entries.select("code", "label"), self._max_broadcast_bytes
        )


class DimensionCodeLists:
    """Code lists for all non-region dimensions, keyed by upper-case column name.

    These lists are usually small enough to inline as literals, which avoids a join and allows
    predicate pushdown for label filters. Above ``max_inline`` codes they are joined like regions.
    """

    def __init__(self, entries: DataFrame, max_inline: int = MAX_INLINE_CODES):
        self.entries = entries
        self.current = get_latest_records(
            entries, ["dimension", "code"], ["seq"], ["label", "parent_code"]
        )
        self._max_inline = max_inline

    @property
    def is_short(self) -> bool:
        """Whether the code lists are small enough to inline as literals."""
        return len(self._first_entries) <= self._max_inline

    def of(self, column: str) -> DataFrame:
        """Return ``(code, label, parent_code)`` for each code in the column's code list."""
        return self.current.filter(F.col("dimension") == column.upper()).drop(
            "dimension"
        )

    def label(self, column: str, code: str) -> str | None:
        """Return the label for a code, or None if the code is unknown."""
        if self.is_short:
            return self.inline(column, "label").get(code)
        entry = self.of(column).filter(F.col("code") == code).first()
        return entry.label if entry else None

    def inline(self, column: str, field: str) -> dict[str, str | None]:
        """Map each code to its ``label`` or ``parent_code``. Requires ``is_short``."""
        if not self.is_short:
            raise ValueError("long code lists have to be joined")
        entries = [
            entry for entry in self._first_entries if entry.dimension == column.upper()
        ]
        return dict(sorted((entry.code, entry[field]) for entry in entries))

    def decode(
        self, df: DataFrame, columns: Iterable[str], suffix: str = ""
    ) -> DataFrame:
        """Replace the codes in ``columns`` with labels, or add label columns if given a suffix."""
        if self.is_short:
            return df.withColumns(
                {
                    name + suffix: _map_lookup(name, self.inline(name, "label"))
                    for name in columns
                }
            )
        for name in columns:
            df = _joined(df, name, self.of(name).select("code", "label"), name + suffix)
        return df

    def with_family(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``COLUMN_parent`` and the direct component counts of the code and its parent.

        The counts are ``COLUMN_parts`` and ``COLUMN_parent_parts``, and are null rather than zero.
        """
        parent_col = f"{column}_parent"
        if self.is_short:
            parents = self.inline(column, "parent_code")
            child_counts = Counter(
                code for code in parents.values() if code is not None
            )
            count_cols = {
                f"{name}_parts": _map_lookup(name, child_counts, "int")
                for name in (column, parent_col)
            }
            return df.withColumn(parent_col, _map_lookup(column, parents)).withColumns(
                count_cols
            )
        parents_df = self.of(column).select("code", "parent_code")
        child_counts = parents_df.groupBy("parent_code").agg(F.count("*").cast("int"))
        df = _joined(df, column, parents_df, parent_col)
        for name in (column, parent_col):
            df = _joined(df, name, child_counts, f"{name}_parts")
        return df

    def where_labelled(self, df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
        """Filter coded rows to those whose label in each column exactly matches ``labels``."""
        for name, target_label in labels.items():
            if self.is_short:
                labels_by_code = self.inline(name, "label")
                codes = [
                    code
                    for code, label in labels_by_code.items()
                    if label == target_label
                ]
                df = df.filter(F.col(name).isin(codes))
            else:
                decoded_df = self.decode(df, [name], "_label")
                df = decoded_df.filter(F.col(f"{name}_label") == target_label).select(
                    *df.columns
                )
        return df

    @cached_property
    def _first_entries(self) -> list[Row]:
        return self.current.take(self._max_inline + 1)


@dataclass(frozen=True)
class CodeBook:
    """The code lists of all dimensions."""

    lists: DimensionCodeLists
    regions: RegionCodeList

    @property
    def entries(self) -> DataFrame:
        """All entries, including superseded ones. Only regions have a ``region_level``."""
        regions_df = self.regions.entries.withColumn(
            "dimension", F.lit(REGION_DIMENSION)
        )
        return self.lists.entries.unionByName(regions_df, allowMissingColumns=True)

    def decode(
        self, df: DataFrame, columns: Iterable[str], *, suffix: str = ""
    ) -> DataFrame:
        """Decode ``region`` and the given columns without dropping or duplicating rows."""
        labelled_df = self.regions.with_label(df, "region" + suffix)
        return self.lists.decode(
            labelled_df, [c for c in columns if c != "region"], suffix
        )


def _map_lookup(
    column: str, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    return F.try_element_at(
        typed_lit(dict(mapping), f"map<string, {value_type}>"), column
    )


def _joined(
    df: DataFrame, join_key: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Join a ``(code, value)`` lookup table on ``join_key``, storing the value in ``output_col``."""
    joined_df = skew_safe_lookup(df, lookup_df.toDF(join_key, "_value"), [join_key])
    return joined_df.withColumn(output_col, F.col("_value")).drop("_value")
