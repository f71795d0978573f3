"""Tests for running the corpus jobs through the CLI."""

from __future__ import annotations

import pytest

from lintel.cli import main
from lintel.llm.jobs import JOBS
from lintel.llm.sharding import ShardedTable
from tests.comparing import read_parquet_rows


def test_every_job_has_help(capsys):
    for job_name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job_name, "--help"], JOBS)
        assert "--input" in capsys.readouterr().out


def test_writes_results_to_output_directory(spark, corpus_dir, corpus_rows, output):
    path_args = ["--input", corpus_dir, "--output", str(output)]
    assert main(["license_scan", *path_args], JOBS) == 0
    assert len(read_parquet_rows(output / "license_scan")) == len(corpus_rows)
    assert main(["nearest_neighbours", *path_args], JOBS) == 1


def test_resharding_reuses_existing_shard_files(spark, sample_dir, output):
    def reshard_and_list_files(num_shards: int) -> set:
        path_args = ["--input", sample_dir, "--output", str(output)]
        assert (
            main(["reshard_documents", *path_args, "--shards", str(num_shards)], JOBS)
            == 0
        )
        return set(ShardedTable.load(spark, str(output)).files)

    old_files = reshard_and_list_files(3)
    new_files = reshard_and_list_files(2)
    assert {file.shard for file in new_files} == {0, 1}
    assert {file for file in old_files if file.shard < 2} < new_files
