"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from lintel.catalog import JOBS
from lintel.cli import main
from tests.comparing import read_parquet_rows


def test_every_job_has_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "--input" in capsys.readouterr().out


def test_job_without_own_sink_is_written_as_parquet(spark, awkward_dir, output):
    io_args = ["--input", awkward_dir, "--output", str(output)]
    assert (
        main(
            ["select_due_releases", *io_args, "--run-dates", "2024-12-15", "2020-03-31"]
        )
        == 0
    )
    releases = {
        row["release_name"] for row in read_parquet_rows(output / "select_due_releases")
    }
    assert releases == {"oct-2024", "jun-2024", "jan-2020", "sep-2019"}


def test_invalid_input_logs_error_and_returns_nonzero_exit_code(
    spark, awkward_dir, output, caplog
):
    command = ["demolitions_report", "--input", awkward_dir, "--output", str(output)]
    assert main([*command, "--run-date", "2030-01-01"]) == 1
    assert "release nov-2029 of demolitions" in caplog.text
    assert main([*command, "--run-date", "2024-12-15", "--strict"]) == 1
    assert main([*command, "--run-date", "2024-12-15"]) == 0
    assert list((output / "demolitions_report").glob("*.csv"))
