"""Shared fixtures for the Spark session and test input directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from lintel.operators.skew import HOT_KEY_MIN_ROWS
from lintel.session import create_local_session
from lintel.storage import Location
from tests.awkward import make_edge_case_tables
from tests.building import activity, approval, make_redeliveries, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone with daylight saving time to expose unintended timestamp conversions.
    session = create_local_session(**{"spark.sql.session.timeZone": "Australia/Sydney"})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the generated sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables covering edge cases and data quality issues."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables with each cube skewed by duplicates of a single hot key."""
    tables = make_edge_case_tables()
    tables["approvals_obs"] += make_redeliveries(
        approval("2021-01", 1.0), HOT_KEY_MIN_ROWS
    )
    tables["activity_obs"] += make_redeliveries(
        activity("2021Q1", 1.0), HOT_KEY_MIN_ROWS
    )
    return write_tables(tmp_path_factory.mktemp("skewed"), **tables)


@pytest.fixture
def land(tmp_path: Path) -> Callable[..., str]:
    """Return a function that appends a file to each named table in the test's input directory."""
    return lambda **tables: write_tables(tmp_path / "input", **tables)


@pytest.fixture
def output(tmp_path: Path) -> Path:
    """Return the test's output directory. The space in its name exposes path escaping bugs."""
    return tmp_path / "published results"


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, which would hide bugs at partition boundaries."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def count_rows_read(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a function that patches a module's reader to count the observation rows tasks read."""

    def instrument_reader(module, reader_name: str):
        rows_read = spark.sparkContext.accumulator(0)
        original_reader = getattr(module, reader_name)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        def read_and_count(*args) -> DataFrame:
            df = original_reader(*args)
            return (
                df.mapInArrow(count_rows, df.schema) if "obs_id" in df.columns else df
            )

        monkeypatch.setattr(module, reader_name, read_and_count)
        return rows_read

    return instrument_reader


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch, output: Path) -> Callable:
    """Inject and expect a job failure after a table's batch is written but before it commits."""
    original_write_note = Location.write_note

    @contextmanager
    def inject_failure(table: str, batch_no: int) -> Iterator[None]:
        def write_or_fail(location: Location, name: str, note: dict) -> None:
            if (
                location.path.startswith(f"{output}/{table}/")
                and note["batch_no"] == batch_no
            ):
                raise RuntimeError("stopped by the test")
            original_write_note(location, name, note)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "write_note", write_or_fail)
            yield

    return inject_failure
