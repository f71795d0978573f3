"""Change the number or capacities of a corpus's shards with minimal data movement.

A sharded table is a list of Parquet files, each of which belongs to one shard. Resharding solves a
minimum-cost flow for the bytes that must move, takes them as blocks of rows from the ends of the
shards, and rewrites the files containing those blocks. All other files stay in place, and their
rows keep their slots. No file is modified or deleted, so the old table stays readable throughout.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lintel.errors import SchemaError
from lintel.llm.corpus import PassthroughColumns
from lintel.llm.flow import Transfer, plan_transfers
from lintel.operators.skew import skew_safe_lookup
from lintel.storage import Location, literal_path, get_scratch_dir, materialise

# A shard's size matches its capacity to within about one block.
BLOCKS_PER_SHARD = 4096
_MANIFEST_DIR = "manifests"


class ShardFile(NamedTuple):
    """A file, identified by URI, whose rows occupy a shard's slots starting at ``first_slot``."""

    path: str
    shard: int
    first_slot: int
    rows: int

    @property
    def pattern(self) -> str:
        """The file path, URL-decoded and escaped for Spark's readers."""
        return literal_path(unquote(self.path))


@dataclass(frozen=True)
class ShardedTable:
    """The file listing of all shards. Like a Spark scan, it holds per-file metadata and no rows."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> ShardedTable:
        """Load a plain Parquet table with one shard per non-empty file, ordered by file name."""
        df = spark.read.parquet(path)
        file_counts = enumerate(_count_rows_per_file(df))
        files = [
            ShardFile(uri, shard, 0, row_count)
            for shard, (uri, row_count) in file_counts
        ]
        if files and spark.read.parquet(files[0].pattern).columns != df.columns:
            raise SchemaError(
                f"{path} keeps columns in folder names, which shards would lose"
            )
        return cls(spark, df.schema, files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardedTable | None:
        """Load the table from the latest ``reshard`` manifest in ``folder``, or return None."""
        manifest_dir = Location(spark, folder) / _MANIFEST_DIR
        if not (names := manifest_dir.names()):
            return None
        manifest = manifest_dir.read_note(names[-1])
        files = [ShardFile(*entry) for entry in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def rows(self) -> DataFrame:
        """Return all rows with ``shard`` and contiguous ``slot``, replacing same-named columns."""
        passthrough, sharded_df = _read_shard_files(self, self.files)
        return passthrough.restore(sharded_df, shard=F.col("shard"), slot=F.col("slot"))


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (zero if null), plus one for a terminator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def reshard(
    table: ShardedTable,
    capacities: int | Sequence[int],
    output_dir: str | None = None,
    zones: Mapping[int, str] | None = None,
) -> ShardedTable:
    """Rebalance a table into shards with the given byte capacities, or into N equal shards.

    Rewritten files and a new manifest go to ``output_dir``, by default a new shared scratch folder.
    The manifest is written last, so an interrupted run is safe to retry. No document is shuffled.

    All rows and columns are preserved, including nulls and duplicates. Documents are never split,
    so one larger than a shard exceeds its capacity. An empty table yields a table with no files.
    """
    spark = table.spark
    num_shards = capacities if isinstance(capacities, int) else len(capacities)
    rows_per_block = (
        sum(file.rows for file in table.files)
        // (BLOCKS_PER_SHARD * max(num_shards, 1))
        + 1
    )
    block_start = (F.col("slot") - F.col("slot") % rows_per_block).alias("slot")
    _, sharded_df = _read_shard_files(table, table.files)
    blocks = materialise(
        sharded_df.groupBy("shard", block_start).agg(F.sum("size").alias("size"))
    )

    shard_sizes = dict(blocks.groupBy("shard").sum("size").collect())
    if isinstance(capacities, int):
        total_bytes = sum(shard_sizes.values())
        capacities = [
            (total_bytes + shard) // num_shards for shard in range(num_shards)
        ]
    split_points = _compute_split_points(
        blocks, shard_sizes, plan_transfers(shard_sizes, capacities, zones)
    )
    first_moved_slot = dict(split_points.groupBy("shard").min("slot").collect())

    def needs_rewrite(file: ShardFile) -> bool:
        return (
            file.shard in first_moved_slot
            and file.first_slot + file.rows > first_moved_slot[file.shard]
        )

    folder = (
        Location(spark, output_dir) if output_dir else get_scratch_dir(spark).fresh()
    )
    files = [file for file in table.files if not needs_rewrite(file)]
    next_slot: Counter[int] = Counter()
    for file in files:
        next_slot[file.shard] += file.rows
    for path, shard, row_count in _rewrite_shard_files(
        table, list(filter(needs_rewrite, table.files)), split_points, folder
    ):
        files.append(ShardFile(path, shard, next_slot[shard], row_count))
        next_slot[shard] += row_count
    manifest_dir = folder / _MANIFEST_DIR
    manifest = {"schema": table.schema.jsonValue(), "files": files}
    manifest_dir.write_note(f"{len(manifest_dir.names()):06d}.json", manifest)
    return ShardedTable(spark, table.schema, files)


def _read_shard_files(
    table: ShardedTable, files: Sequence[ShardFile]
) -> tuple[PassthroughColumns, DataFrame]:
    """Read the given files and add each row's ``size``, ``shard`` and ``slot``."""
    df = table.spark.read.schema(table.schema).parquet(
        *[file.pattern for file in files]
    )
    metadata = df.metadataColumn("_metadata")
    passthrough = PassthroughColumns(
        df, path=metadata.file_path, row_no=metadata.row_index, size=document_size()
    )
    manifest_df = _create_dataframe(
        table.spark, files, "path string, shard int, first_slot long, rows long"
    )
    sharded_df = skew_safe_lookup(passthrough.rows, manifest_df, ["path"])
    return passthrough, sharded_df.withColumn(
        "slot", F.col("first_slot") + F.col("row_no")
    )


def _compute_split_points(
    blocks: DataFrame, shard_sizes: Mapping[int, int], transfers: Sequence[Transfer]
) -> DataFrame:
    """Return each transfer's start as ``(shard, target, slot)``, assigning blocks by midpoint."""
    remaining_bytes = dict(shard_sizes)
    range_starts = []
    for source, target, size in reversed(transfers):
        remaining_bytes[source] -= size
        range_starts.append((source, target, remaining_bytes[source]))
    range_starts = _create_dataframe(
        blocks.sparkSession, range_starts, "shard int, target int, byte long"
    )
    end_offset = F.sum("size").over(Window.partitionBy("shard").orderBy("slot"))
    moved_blocks = _assign_target_shards(
        blocks.withColumn("byte", end_offset - F.col("size") / 2), range_starts, "byte"
    )
    moved_blocks = moved_blocks.filter(F.col("target") != F.col("shard"))
    return materialise(
        moved_blocks.groupBy("shard", "target").agg(F.min("slot").alias("slot"))
    )


def _assign_target_shards(
    rows: DataFrame, range_starts: DataFrame, position_col: str
) -> DataFrame:
    """Add the ``target`` of the shard's last range starting at or before the row, or ``shard``."""
    sorted_starts = F.sort_array(
        F.collect_list(F.struct(position_col, "target"))
    ).alias("starts")
    rows = skew_safe_lookup(
        rows, range_starts.groupBy("shard").agg(sorted_starts), ["shard"]
    )
    preceding_starts = F.filter(
        "starts", lambda start: start[position_col] <= F.col(position_col)
    )
    last_start = F.try_element_at(preceding_starts, F.lit(-1))
    return rows.withColumn("target", F.coalesce(last_start.target, "shard"))


def _rewrite_shard_files(
    table: ShardedTable,
    affected_files: Sequence[ShardFile],
    split_points: DataFrame,
    folder: Location,
) -> list[tuple[str, int, int]]:
    """Rewrite files partitioned by target shard; return ``(path, shard, rows)`` per new file."""
    if not affected_files:
        return []
    passthrough, sharded_df = _read_shard_files(table, affected_files)
    partition_col = f"shard_{uuid.uuid4().hex[:8]}"
    output_dir = folder.fresh()
    output_df = passthrough.restore(
        _assign_target_shards(sharded_df, split_points, "slot"),
        **{partition_col: F.col("target")},
    )
    output_df.write.partitionBy(partition_col).parquet(output_dir.path)
    file_counts = _count_rows_per_file(table.spark.read.parquet(output_dir.path))
    return [
        (path, int(re.search(rf"{partition_col}=(\d+)", unquote(path))[1]), n)
        for path, n in file_counts
    ]


def _count_rows_per_file(df: DataFrame) -> list[tuple[str, int]]:
    return sorted(
        df.groupBy(df.metadataColumn("_metadata").file_path).count().collect()
    )


def _create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    names = [field.split()[0] for field in schema.split(",")]
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)
