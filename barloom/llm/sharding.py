"""Stable shard assignment using jump consistent hashing.

Based on Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard depends only on
its key and the number of shards, with no hash ring or lookup table. Growing from n to m shards moves a fraction
1 - n/m of the rows, which is the minimum possible, and moves them only into the new shards.

Keys can be of any type. Rows with equal keys go to the same shard, and null is treated like any other key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from barloom.llm.frames import with_hash_rank

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key. Each key jumps forward until the next jump is out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * _MULTIPLIER + 1
        next_shard = (shard_ids[active] + 1) * (float(1 << 31) / ((keys >> 33) + 1))
        in_range = next_shard < num_shards
        active, keys = active[in_range], keys[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def compute_shard_id(key_col: str, num_shards: int) -> Column:
    """Return the 0-based shard id. The key is hashed as a string, so widening an integer column moves no rows."""
    if not 1 <= num_shards < 1 << 31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(xxhash64(col(key_col).cast("string")))


def assign_shards(df: DataFrame, key_col: str, num_shards: int) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's consecutive 0-based position within its shard.

    Slots are ordered by a hash of the key, so each shard has the same pseudo-random order on every run. Every row
    gets a unique slot, and duplicate rows get adjacent slots. Empty input returns no rows.
    """
    return with_hash_rank(
        df.withColumn("shard", compute_shard_id(key_col, num_shards)),
        "shard",
        [key_col],
        "slot",
    )


def find_rows_to_move(
    df: DataFrame, key_col: str, num_shards: int, new_num_shards: int
) -> DataFrame:
    """Return the rows that move when the shard count changes, with their old ``shard`` and new ``grown_shard``."""
    assigned = df.withColumns(
        {
            "shard": compute_shard_id(key_col, num_shards),
            "grown_shard": compute_shard_id(key_col, new_num_shards),
        }
    )
    return assigned.where("shard != grown_shard")


def write_shards(df: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write the result of ``assign_shards`` to a new ``path``, partitioned as ``shard=N/part=M`` and sorted by slot."""
    parts = df.withColumn("part", expr(f"slot div {int(file_rows)}")).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
