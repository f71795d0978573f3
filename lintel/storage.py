"""Paths on the cluster's shared file system, and storage for intermediate results."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lintel.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A path on any Hadoop-compatible file system. Direct I/O is for small metadata files only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def fresh(self) -> Location:
        """Return a unique child path that no other run or attempt uses."""
        return self / uuid.uuid4().hex

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_note(self, name: str) -> dict | None:
        """Read the JSON metadata file ``name`` in this directory, or return None if it is missing."""
        metadata_file = self / name
        if not metadata_file.exists():
            return None
        stream = self._fs.open(metadata_file._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Atomically write a new JSON metadata file to this directory."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(metadata, default=str).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def swap_in(self, staged: Location, name: str) -> None:
        """Replace ``name`` with ``staged``, archiving the previous version in ``_superseded``."""
        self.retire(name)
        staged.move_to(self / name)

    def retire(self, name: str) -> None:
        """Archive ``name``, if it exists, by moving it to ``_superseded``."""
        current = self / name
        if current.exists():
            current.move_to((self / "_superseded").fresh() / name)

    def staging(self) -> Location:
        """Return a unique staging path on the same file system, hidden from this directory's readers."""
        return (self / "_staging").fresh()

    @contextmanager
    def replacing(self, name: str) -> Iterator[Location]:
        """Yield a staging path that replaces ``name`` only if the block succeeds."""
        staged = self.staging()
        yield staged
        self.swap_in(staged, name)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def get_scratch_dir(spark: SparkSession) -> Location:
    """Return the directory for intermediate results, under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where all executors share one disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lintel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir) / "lintel"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage but preserving partitioning and order."""
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so downstream scans read only what they need.

    Each call creates its own temporary directory, which is deleted when the application exits.
    """
    spark = rows.sparkSession
    temp_dir = get_scratch_dir(spark).fresh()
    rows.write.parquet(temp_dir.path)
    temp_dir._fs.deleteOnExit(temp_dir._path)
    return spark.read.schema(rows.schema).parquet(temp_dir.path)
