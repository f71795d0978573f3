"""Batch-versioned Parquet tables for incremental and streaming jobs.

Each batch is written to its own directories and is committed only when a manifest lists them. An
interrupted write leaves the previous version readable, replaying a batch number is a no-op, and
write cost scales with batch size rather than table size. Only one concurrent writer is supported.

If a table is partitioned, a batch reads, appends to and compacts only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.errors import ConfigurationError
from lintel.operators.figures import get_latest_records
from lintel.operators.reshape import union_by_name
from lintel.operators.sizing import broadcast_if_small, split_for_broadcast
from lintel.sinks.outputs import write_partitioned
from lintel.sources.tables import create_parameter_table
from lintel.storage import Location

MAX_PARTS = 16
NUM_BUCKETS = 32
_PARTITION_COLUMN = "partition"
_DEFAULT_PARTITION = "all"


def bucket_partition(*keys: Column | str) -> Column:
    """Return a hash-bucket partition expression for keys with no time component."""
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_BUCKETS))


def year_partition(period_column: str) -> Column:
    """Return a year partition expression for keys that include a month or quarter."""
    return F.substring(period_column, 1, 4).cast("int")


class AppendTable:
    """An append-only table. Each row records the ``batch_no`` that inserted it."""

    def __init__(
        self,
        location: Location,
        schema: str,
        partition_expr: Column | None = None,
        max_parts: int = MAX_PARTS,
    ):
        """``partition_expr`` is a low-cardinality integer and must never change for a table."""
        self._folder = location
        self._log = location / "batches"
        self._columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, batch_no bigint"
        self._partition = partition_expr
        self._max_parts = max_parts
        manifests = self._log.names()
        # ``parts`` maps each partition to its data directories, oldest first.
        self._head = (
            self._log.read_note(manifests[-1])
            if manifests
            else {"batch_no": -1, "parts": {}}
        )
        if not isinstance(self._head["parts"], dict):
            raise ConfigurationError(
                f"{location.path} has an older layout; load a new folder"
            )

    @property
    def last_batch(self) -> int:
        """The latest committed batch number, or -1 for a new table."""
        return self._head["batch_no"]

    @property
    def progress(self) -> dict | None:
        """The input progress checkpoint committed with the latest batch."""
        return self._head.get("progress")

    def write(
        self,
        df: DataFrame,
        batch_no: int,
        progress: dict | None = None,
        *,
        bulk: bool = False,
    ) -> None:
        """Commit a batch together with its ``progress``, unless it is already committed.

        Rows are rebalanced into few files, except in a ``bulk`` load, where each task writes its own.
        """
        if batch_no < self.last_batch:
            raise ConfigurationError(
                f"{self._folder.path} is at batch {self.last_batch} but got batch {batch_no}; "
                "the stream's checkpoint does not belong to this table"
            )
        if batch_no > self.last_batch:
            batch_df = df.select(
                *self._columns, F.lit(batch_no).cast("bigint").alias("batch_no")
            )
            parts = self._compacted(self._extended(self._head["parts"], batch_df, bulk))
            manifest = {"batch_no": batch_no, "parts": parts, "progress": progress}
            self._log.write_note(f"{batch_no:012d}.json", manifest)
            self._head = manifest

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self._merged(self._head["parts"])

    def near(self, df: DataFrame, key: str) -> DataFrame:
        """Read rows within ``df``'s range of an increasing key, using predicate pushdown."""
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        return self.read().filter(F.col(key).between(min_key, max_key))

    def without_known(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Drop rows whose keys are already stored. The first key should increase over time.

        This makes the table a deduplication store that, unlike streaming state, needs no expiry.
        """
        if self.last_batch < 0:
            return df
        existing_keys_df = self.near(df, keys[0]).select(*keys)
        return df.join(broadcast_if_small(existing_keys_df), list(keys), "left_anti")

    def _extended(
        self, parts: Mapping[str, list[str]], df: DataFrame, bulk: bool = False
    ) -> dict[str, list[str]]:
        """Write ``df`` and return ``parts`` with a new part for each partition written to."""
        part_dir = (self._folder / "parts").fresh()
        dir_name = part_dir.path.rpartition("/")[2]
        if self._partition is None:
            df.write.parquet(part_dir.path)
            new_parts = {_DEFAULT_PARTITION: dir_name}
        else:
            partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition)
            if not bulk:
                partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            write_partitioned(partitioned_df, part_dir.path, [_PARTITION_COLUMN])
            new_parts = {
                subdir.partition("=")[2]: f"{dir_name}/{subdir}"
                for subdir in part_dir.names()
            }
        return {
            **parts,
            **{key: [*parts.get(key, []), part] for key, part in new_parts.items()},
        }

    def _compacted(self, parts: dict[str, list[str]]) -> dict[str, list[str]]:
        """Compact the most recent parts of each partition that exceeds ``max_parts``."""
        to_compact = {
            key: paths for key, paths in parts.items() if len(paths) > self._max_parts
        }
        if not to_compact:
            return parts
        retained = {
            key: paths[: self._parts_to_keep(paths)]
            for key, paths in to_compact.items()
        }
        merged_df = self._merged(
            {key: paths[len(retained[key]) :] for key, paths in to_compact.items()}
        )
        return self._extended(parts | retained, merged_df)

    def _parts_to_keep(self, parts: Sequence[str]) -> int:
        """Count the leading parts larger than all later ones combined, so the base is rarely rewritten."""
        sizes = [(self._folder / f"parts/{part}").size() for part in parts]
        num_retained = 0
        while num_retained < len(parts) - 2 and sizes[num_retained] > sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        return num_retained

    def _merged(self, parts: Mapping[str, list[str]]) -> DataFrame:
        return self._scan(list(chain.from_iterable(parts.values())))

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        spark = self._folder.spark
        if not parts:
            return create_parameter_table(spark, [], self._schema).limit(0)
        paths = [f"{self._folder.path}/parts/{part}" for part in parts]
        return spark.read.schema(self._schema).parquet(*paths)


class UpsertTable(AppendTable):
    """A table with one row per key. Each batch is upserted on the non-null key columns."""

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        partition_expr: Column | None = None,
        max_parts: int = MAX_PARTS,
    ):
        """``partition_expr`` must be determined by the keys."""
        super().__init__(location, schema, partition_expr, max_parts)
        self._keys = list(keys)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on its columns, which must be keys.

        Only the partitions of ``keys_df`` are read. If they cannot be derived from its keys, add
        a ``partition`` column that specifies the partition to search for each row.
        """
        parts = self._head["parts"]
        if not parts:
            return self._scan([])
        matched_df, affected_partitions = self._joined(parts, keys_df, "left_semi")
        return (
            self._latest(matched_df)
            if any(len(parts[key]) > 1 for key in affected_partitions)
            else matched_df
        )

    def _merged(self, parts: Mapping[str, list[str]]) -> DataFrame:
        """Merge deltas into each partition's base (first) part, with no base shuffle if they are small."""
        max_part_count = max(map(len, parts.values()), default=1)
        if max_part_count == 1:
            return super()._merged(parts)
        delta_df = self._scan([part for paths in parts.values() for part in paths[1:]])
        base_parts = {key: paths[:1] for key, paths in parts.items()}
        unchanged_df, affected_partitions = self._joined(
            base_parts, delta_df.select(*self._keys), "left_anti"
        )
        unaffected_df = self._scan(
            [paths[0] for key, paths in parts.items() if key not in affected_partitions]
        )
        merged_df = union_by_name(
            [
                unaffected_df,
                unchanged_df,
                self._latest(delta_df) if max_part_count > 2 else delta_df,
            ]
        )
        return merged_df.select(*delta_df.columns)

    def _joined(
        self, parts: Mapping[str, list[str]], keys_df: DataFrame, how: str
    ) -> tuple[DataFrame, set[str]]:
        """Semi- or anti-join the partitions of ``keys_df``; return the result and those partitions.

        Changes are skewed towards a few partitions, such as the latest year. Only those are
        shuffled; the keys for all other partitions are broadcast.
        """
        partition_expr = (
            F.lit(_DEFAULT_PARTITION) if self._partition is None else self._partition
        )
        if _PARTITION_COLUMN not in keys_df.columns:
            keys_df = keys_df.withColumn(_PARTITION_COLUMN, partition_expr)
        joined_dfs, affected_partitions = [], set()
        for values, hint in zip(
            split_for_broadcast(keys_df, _PARTITION_COLUMN), ("broadcast", "merge")
        ):
            if partitions := [key for key in map(str, values) if key in parts]:
                stored_df = self._scan(
                    [part for key in partitions for part in parts[key]]
                )
                partition_keys_df = keys_df.filter(
                    F.col(_PARTITION_COLUMN).isin(values)
                ).hint(hint)
                joined_df = stored_df.withColumn(
                    _PARTITION_COLUMN, partition_expr
                ).join(partition_keys_df, keys_df.columns, how)
                joined_dfs.append(joined_df.drop(_PARTITION_COLUMN))
                affected_partitions.update(partitions)
        return union_by_name(joined_dfs or [self._scan([])]), affected_partitions

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        return get_latest_records(df, self._keys, ["batch_no"], value_columns)
