"""Tests that the Feistel shuffle is a deterministic bijection and shards are balanced and gapless."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from swipelake.llm.sharding import ShardPermutation, assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents

SEEDS = st.integers(-(2**63), 2**63 - 1)


@given(st.integers(1, 3000), st.integers(1, 20), SEEDS)
def test_permutation_is_bijective_and_round_trips(num_rows, num_shards, seed):
    permutation = ShardPermutation(num_rows, num_shards, seed)
    row_numbers = np.arange(num_rows)
    shard, slot = permutation.place_of(row_numbers)
    assert sorted(slot * num_shards + shard) == row_numbers.tolist()
    assert (permutation.row_at(shard, slot) == row_numbers).all()


def test_adjacent_rows_are_uniformly_distributed_at_trillion_row_scale():
    row_numbers = 10**12 + np.arange(16_000)
    permutations = [ShardPermutation(3 * 10**12, 16, seed) for seed in (0, 1)]
    (shard, slot), (_, other_slot) = (
        permutation.place_of(row_numbers) for permutation in permutations
    )
    assert (permutations[0].row_at(shard, slot) == row_numbers).all()
    assert 850 < np.bincount(shard).min() and np.bincount(shard).max() < 1150
    assert np.abs(np.corrcoef([row_numbers, slot, other_slot]) - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError):
        permutations[0].place_of(row_numbers * 3)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_shard_assignment_is_determined_by_doc_id_order(spark, configured, partitions):
    ids = [*range(-50, 900, 7), 900, 900, 900, None, None]
    shard, slot = ShardPermutation(len(ids), 16, seed=5).place_of(np.arange(len(ids)))
    docs = documents(spark, [(doc_id, "same text") for doc_id in reversed(ids)])
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(settings):
        sharded_df = assign_shards(docs, 16, seed=5).select("doc_id", "shard", "slot")
        assert_same_rows(sharded_df, zip(ids, shard.tolist(), slot.tolist()))


def test_written_shards_read_back_in_slot_order(spark, tmp_path, configured):
    docs = documents(spark, [(n, f"text {n}") for n in range(100)])
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    for shard, size in enumerate([34, 33, 33]):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        texts = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        row_numbers = ShardPermutation(100, 3).row_at(
            np.full(size, shard), np.arange(size)
        )
        assert texts == [f"text {n}" for n in row_numbers]
