"""Find near-duplicate edges within dense clusters of similar but non-identical documents, such as form letters.

No filter can prune the candidate pairs of a dense cluster, so they are never materialized. Each cluster is hash
partitioned into blocks of bounded size, and a task receives a *tile* of two blocks with each text once. It compares
shingle sets as bitsets, skips documents that are already connected, and verifies each new edge on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from barloom.llm.arrays import counts_to_group_ids
from barloom.llm.frames import stored
from barloom.llm.superminhash import hash_shingles, shingle_set
from barloom.operators.components import find_component_roots
from barloom.session import prepare_lookup, get_file_parallelism

# Target number of shingles per block, and approximate maximum number of documents per block.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 400_000, 1_000

_EDGES_SCHEMA = "node long, parent long"


def _build_shingle_bitsets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, a bitset of the shingles it shares with other texts and the size of its shingle set."""
    hashes, offsets = hash_shingles(texts, width)
    _, shingle_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = counts[shingle_ids] > 1
    sizes = np.diff(offsets)
    bits = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(texts), bits.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (counts_to_group_ids(sizes)[is_shared], bits // 64),
        1 << (bits % 64).astype(np.uint64),
    )
    return bitsets, sizes


def _find_tile_edges(tile: pa.Table, width: int, percent: int) -> pa.Table:
    """Merge the components of similar documents across the tile's two blocks, using the smallest id as ``parent``."""
    texts = tile["text"].combine_chunks()
    blocks = tile["block"].to_numpy()
    initial = tile["component"].to_numpy()
    (bitsets, sizes), components = _build_shingle_bitsets(texts, width), initial.copy()
    right_rows = np.flatnonzero(blocks == blocks.max())

    def get_shingles(row: int) -> set:
        return shingle_set(texts[row].as_buffer().to_pybytes(), width)

    for row in np.flatnonzero(blocks == blocks.min()):
        candidates = right_rows[components[right_rows] != components[row]]
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        for candidate in candidates[
            100 * overlap >= percent * (sizes[row] + sizes[candidates] - overlap)
        ]:
            if components[candidate] != components[row]:
                left_set = get_shingles(row)
                right_set = get_shingles(candidate)
                if 100 * len(left_set & right_set) >= percent * len(
                    left_set | right_set
                ):
                    root, child = sorted(components[[row, candidate]])
                    components[components == child] = root
    return pa.table(
        [initial[initial != components], components[initial != components]],
        ["node", "parent"],
    )


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Return each document's ``component`` and ``block``. Documents connected by shingles form a cluster (``crowd``)."""
    min_doc_ids = prepare_lookup(
        postings.groupBy("shingle").agg(F.min("doc_id").alias("parent"))
    )
    edges = (
        postings.join(min_doc_ids, "shingle")
        .where("doc_id != parent")
        .selectExpr("doc_id AS node", "parent")
    )
    clusters = find_component_roots(edges.distinct()).toDF("doc_id", "crowd")
    members = (
        postings.select("doc_id", "component", "size")
        .distinct()
        .join(clusters, "doc_id", "left")
    )
    members = members.withColumn("crowd", coalesce("crowd", "doc_id"))
    doc_weight = greatest(col("size"), lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    block_counts = members.groupBy("crowd").agg(
        ceil(F.sum(doc_weight) / BLOCK_SHINGLES).alias("blocks")
    )
    block = xxhash64("crowd", pmod(xxhash64("doc_id"), "blocks")).alias("block")
    return stored(
        members.join(prepare_lookup(block_counts), "crowd").select(
            "doc_id", "component", block
        ),
        "crowd-blocks",
    )


def find_dense_cluster_edges(
    postings: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return edges (``node``, ``parent``) connecting the components of all similar documents that share a ``shingle``.

    ``postings`` has ``shingle``, ``doc_id``, the current ``component`` and the ``size`` of the document's shingle set.
    A text is shuffled only to tiles whose other block contains a shingle from its postings.
    """
    members = _assign_blocks(postings)
    shingle_blocks = (
        postings.select("shingle", "doc_id")
        .join(members, "doc_id")
        .select("shingle", "block")
        .distinct()
    )
    candidate_blocks = (
        postings.join(prepare_lookup(shingle_blocks), "shingle")
        .groupBy("doc_id")
        .agg(collect_set("block").alias("others"))
    )
    tiles = (
        members.join(candidate_blocks, "doc_id")
        .join(texts.hint("merge"), "doc_id")
        .selectExpr("component", "block", "text", "explode(others) AS other")
        .selectExpr(
            "component",
            "block",
            "text",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .repartition(get_file_parallelism(texts.sparkSession), "low", "high")
    )
    return tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _find_tile_edges(tile, width, percent), _EDGES_SCHEMA
    )
