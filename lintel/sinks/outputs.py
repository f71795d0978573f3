"""Publish job results to an output directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lintel.errors import ConfigurationError, DataQualityError
from lintel.session import SMALL_TASKS_CONF, default_settings, run_concurrently
from lintel.sinks.csv_files import read_csv, write_csv
from lintel.storage import Location, get_scratch_dir

log = logging.getLogger(__name__)

# A task falls back to sorting its rows only if it writes to more partitions than this.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "48"}


def write_partitioned(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet to a new directory, using one concurrent writer per partition in each task.

    By default Spark first sorts a task's rows by partition, uncompressed and in memory. It still
    does so when a task exceeds the writer limit, so tasks are also kept small.
    """
    conf = (
        _CONCURRENT_WRITERS_CONF | SMALL_TASKS_CONF
        if partition_by
        else _CONCURRENT_WRITERS_CONF
    )
    with default_settings(rows.sparkSession, conf):
        rows.write.partitionBy(*partition_by).parquet(path)


class OutputStore:
    """Named outputs in one directory. Each is staged, then fully replaces the previous version.

    Without ``output_dir``, outputs go to a new directory in the cluster's shared scratch space.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            Location(spark, output_dir)
            if output_dir
            else get_scratch_dir(spark).fresh()
        )

    def table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        with self.folder.replacing(name) as staging_dir:
            write_partitioned(rows, staging_dir.path, partition_by)
        log.info("published table %s/%s", self.folder.path, name)
        return self.read_table(name, rows.schema)

    def table_in_parts(
        self,
        name: str,
        partition_column: str,
        builders: Mapping[str, Callable[[], DataFrame]],
    ) -> DataFrame:
        """Overwrite a table, computing each ``partition_column`` value with its own builder.

        The partitions are planned and run concurrently, which is faster than a single union plan.
        """

        def write_partition(
            partition_dir: Location, build_df: Callable[[], DataFrame]
        ) -> StructType:
            df = build_df()
            df.write.parquet(partition_dir.path)
            return df.schema

        with self.folder.replacing(name) as staging_dir:
            writes = [
                partial(
                    write_partition,
                    staging_dir / f"{partition_column}={value}",
                    builders[value],
                )
                for value in builders
            ]
            schema, *_ = run_concurrently(self.spark, *writes)
        log.info("published table %s/%s", self.folder.path, name)
        return self.read_table(
            name, StructType([StructField(partition_column, StringType()), *schema])
        )

    def partitions(
        self, name: str, rows: DataFrame, partition_specs: Sequence[Mapping[str, str]]
    ) -> None:
        """Overwrite the specified partitions of a table, including any that are now empty."""
        partition_columns = list(partition_specs[0])
        staging_dir = self.folder.staging()
        write_partitioned(
            rows.hint("rebalance", *partition_columns),
            staging_dir.path,
            partition_columns,
        )
        for partition_path, spec in _iter_partitions(
            self.folder / name, len(partition_columns)
        ):
            if spec in partition_specs:
                self.folder.retire(f"{name}/{partition_path}")
        for partition_path, _ in _iter_partitions(staging_dir, len(partition_columns)):
            self.folder.swap_in(
                staging_dir / partition_path, f"{name}/{partition_path}"
            )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append to a plain Parquet table, usable as a streaming source, and return the full table."""
        rows.write.mode("append").parquet((self.folder / name).path)
        log.info("appended to table %s/%s", self.folder.path, name)
        return self.read_table(name, rows.schema)

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        """Read a published table. The explicit schema keeps partition values like 110 as strings."""
        table_dir = self.folder / name
        if table_dir.exists() and not table_dir.is_folder():
            raise ConfigurationError(
                f"{table_dir.path} is one file; put it in a folder of that name"
            )
        table_dir.make_folder()
        return (
            self.spark.read.schema(schema).parquet(table_dir.path).select(*schema.names)
        )

    def csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a CSV directory and read it back."""
        with self.folder.replacing(name) as staging_dir:
            write_csv(rows, staging_dir.path)
        path = f"{self.folder.path}/{name}"
        log.info("published CSV %s", path)
        return read_csv(self.spark, path, rows.schema)

    def quarantine(
        self, name: str, invalid_df: DataFrame, *, strict: bool = False
    ) -> None:
        """Overwrite the table ``quarantine/NAME``. With ``strict``, raise if it is not empty."""
        quarantined_df = self.table(f"quarantine/{name}", invalid_df)
        if strict and not quarantined_df.isEmpty():
            raise DataQualityError(
                f"{quarantined_df.count()} faults in a strict run; "
                f"see {self.folder.path}/quarantine/{name}"
            )


def _iter_partitions(
    table_dir: Location, depth: int
) -> Iterator[tuple[str, dict[str, str]]]:
    """Yield each partition's relative path and the partition spec parsed from it."""
    for name in table_dir.names():
        column, _, value = name.partition("=")
        subpartitions = (
            _iter_partitions(table_dir / name, depth - 1) if depth > 1 else [("", {})]
        )
        for subpath, spec in subpartitions:
            yield f"{name}/{subpath}", {column: unquote(value), **spec}
