"""Tests for resharding: minimal data movement, balanced shard sizes and lossless round trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lintel.errors import ParameterError, SchemaError
from lintel.llm import sharding
from lintel.llm.flow import plan_transfers
from lintel.llm.jobs import reshard_documents
from lintel.llm.sharding import ShardedTable, reshard
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents


def create_sharded_table(spark, directory: Path, doc_counts: list[int]) -> ShardedTable:
    """Create a table with one Parquet file per entry in `doc_counts`, at ten bytes per document."""
    directory.mkdir()
    for shard, count in enumerate(doc_counts):
        ids = range(1000 * shard, 1000 * shard + count)
        columns = {
            "doc_id": ids,
            "text": ["nine byte"] * count,
            "_metadata": ids,
            "slot": ids,
        }
        pq.write_table(pa.table(columns), directory / f"part [{shard}] 100%.parquet")
    return ShardedTable.of_files(spark, str(directory))


def get_shard_positions(table: ShardedTable) -> dict[int, tuple[int, int]]:
    return {row.doc_id: (row.shard, row.slot) for row in table.rows().collect()}


@pytest.mark.parametrize("seed", range(30))
def test_transfer_plan_minimizes_total_and_cross_zone_volume(seed):
    rng = Random(seed)
    sizes = Counter({shard: rng.randrange(100) for shard in range(rng.randint(1, 9))})
    capacities = [rng.randrange(100) for _ in range(rng.randint(1, 9))]
    capacities[0] += max(sizes.total() - sum(capacities), 0)
    zones = {shard: rng.choice("abc") for shard in range(9)}
    surplus = Counter(sizes)
    surplus.subtract(dict(enumerate(capacities)))
    zone_surpluses = [
        sum(size for shard, size in surplus.items() if zones[shard] == z) for z in "abc"
    ]

    transfers = plan_transfers(sizes, capacities, zones)
    assert sum(transfer.size for transfer in transfers) == (+surplus).total()
    cross_zone_sizes = [
        transfer.size
        for transfer in transfers
        if zones[transfer.origin] != zones[transfer.target]
    ]
    assert sum(cross_zone_sizes) == sum(max(size, 0) for size in zone_surpluses)
    for origin, target, size in transfers:
        surplus.update({origin: -size, target: size})
    assert not +surplus


def test_planning_scales_to_many_shards_and_rejects_insufficient_capacity():
    transfers = plan_transfers(dict.fromkeys(range(20_000), 5), [4] * 25_000)
    assert sum(transfer.size for transfer in transfers) == 20_000
    with pytest.raises(ParameterError):
        plan_transfers({0: 10}, [4, 5])


def test_documents_round_trip_through_balanced_shards_with_contiguous_slots(
    spark, corpus_dir, corpus_rows
):
    rows = reshard_documents(spark, corpus_dir, shards=3).collect()
    texts = [(row[0], (row[1] or "").encode()) for row in corpus_rows]
    assert_same_rows(
        [row[:3] for row in rows], [(n, len(t) + 1, crc32(t)) for n, t in texts]
    )
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) == {0, 1, 2}
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        target_size = sum(row.size for row in rows) / 3
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max(
            row.size for row in rows
        )


def test_sample_shard_sizes_are_within_five_percent(spark, sample_dir):
    sizes = dict(
        to_tuples(reshard_documents(spark, sample_dir).groupBy("shard").sum("size"))
    )
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )


def test_only_affected_files_are_rewritten(spark, tmp_path, output):
    original = create_sharded_table(spark, tmp_path / "old", [100, 20, 60])
    resharded = reshard(original, 3, str(output))
    assert set(original.files) & set(resharded.files) == set(original.files[1:])
    before = get_shard_positions(original)
    after = get_shard_positions(ShardedTable.load(spark, str(output)))
    moved = {
        doc_id: position
        for doc_id, position in after.items()
        if position != before[doc_id]
    }
    assert moved == {60 + n: (1, 20 + n) for n in range(40)}
    assert reshard(resharded, 3).files == resharded.files


def test_removed_shard_is_redistributed_in_blocks_by_spare_capacity(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BLOCKS_PER_SHARD", 32)
    resharded = reshard(
        create_sharded_table(spark, tmp_path / "old", [100, 100, 100]), [1200, 1800]
    )
    assert Counter(shard for shard, _ in get_shard_positions(resharded).values()) == {
        0: 120,
        1: 180,
    }


def test_rejects_hive_partitioned_table(spark, output):
    documents(spark, ["a", "b"]).write.partitionBy("lang").parquet(str(output))
    with pytest.raises(SchemaError, match="folder names"):
        ShardedTable.of_files(spark, str(output))


def test_empty_corpus(spark, empty_corpus_dir, output):
    assert reshard_documents(spark, empty_corpus_dir).collect() == []
    assert ShardedTable.load(spark, str(output)) is None
