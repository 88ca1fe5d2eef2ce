from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    compute_shard_id,
    write_shards,
)
from tests.llm.support import collect_rows

KEYS = np.random.default_rng(0).integers(0, 1 << 64, 40_000, np.uint64)


def reference_jump_hash(key, num_shards):
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        next_shard = int((shard + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    assert jump_hash(KEYS[:300], shards).tolist() == [
        reference_jump_hash(key, shards) for key in KEYS[:300].tolist()
    ]


def test_shards_are_balanced_and_resharding_moves_minimal_keys():
    before = jump_hash(KEYS, 8)
    after = jump_hash(KEYS, 10)
    assert np.bincount(before) == pytest.approx([5000] * 8, rel=0.05)
    assert set(after[before != after]) == {8, 9}
    assert (before != after).mean() == pytest.approx(0.2, abs=0.01)


def test_assigns_each_row_a_unique_slot_within_its_shard(spark):
    keys = [*map(str, range(200)), None, None, "", "7", "7", "x" * 100_000]
    schema = "key string, shard string, slot string, hash int, row int"
    df = spark.createDataFrame([(key, "old", "old", 1, 2) for key in keys], schema)
    sharded_df = assign_shards(df, "key", 4)
    assignments = collect_rows(sharded_df, "key", "shard", "slot", "hash", "row")
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for key, shard, slot, *passthrough_values in assignments:
        assert passthrough_values == [1, 2]
        slots_by_shard[shard].append(slot)
        shards_by_key[key].add(shard)
    assert Counter(row[0] for row in assignments) == Counter(keys)
    assert sorted(slots_by_shard) == [0, 1, 2, 3] and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    assert (
        collect_rows(
            assign_shards(df.repartition(3), "key", 4),
            "key",
            "shard",
            "slot",
            "hash",
            "row",
        )
        == assignments
    )
    assert assign_shards(df.limit(0), "key", 4).isEmpty()


def test_resharding_moves_rows_to_new_shards_regardless_of_key_integer_type(spark):
    df = spark.range(0, 900, numPartitions=1).selectExpr("id", "int(id) AS narrow")
    moved_rows = (
        find_rows_to_move(df, "id", 8, 9)
        .withColumn("narrow_shard", compute_shard_id("narrow", 9))
        .collect()
    )
    assert 70 < len(moved_rows) < 130 and {
        (row.grown_shard, row.narrow_shard) for row in moved_rows
    } == {(8, 8)}
    with pytest.raises(ValueError):
        compute_shard_id("id", 0)


def test_part_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(0, 100, numPartitions=2), "id", 2),
        f"{tmp_path}/out",
        file_rows=20,
    )
    (part_file,) = tmp_path.glob("out/shard=1/part=1/*.parquet")
    assert pq.ParquetFile(part_file).read()["slot"].to_pylist() == list(range(20, 40))
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100
