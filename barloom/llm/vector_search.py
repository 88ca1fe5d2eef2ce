"""Exact top-k inner product search with one KD-tree per shard.

Vectors are hash-partitioned into shards of bounded size, and each shard's tree is built once and written to shared
storage. Tasks then stream the queries from there in batches and search their tree, so the vectors are shuffled once
and nothing is broadcast. Each query first searches a single shard. Its k-th best score becomes a lower bound for all
other shards, which prunes the trees and filters out results that cannot reach the final top k.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    raise_error,
    transform,
    when,
    xxhash64,
)

from barloom.llm.arrays import counts_to_group_ids, ranges, releasing_memory
from barloom.llm.frames import deduplicate_by_id, stored
from barloom.llm.kd_tree import NO_SCORE, OVERFLOW, KdTree
from barloom.operators.ordered import top_n_per_key
from barloom.session import get_file_parallelism, new_work_dir
from barloom.storage import locate, make_folder, qualify_path


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x). Return null if any component is null or non-finite.

    Otherwise, a scaled component that overflows 64 bits raises an error.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = raise_error(f"a component times {scale} is beyond 64 bits")
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow_error)

    return when(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf),
        transform(vector, quantize_component),
    )


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col("vector").cast("array<long>")
    )
    return deduplicate_by_id(vectors, "id", "vector").where(forall("vector", isnotnull))


def _to_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest, or truncated or padded to ``width`` if given."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 1)), np.int64)
    matrix[counts_to_group_ids(lengths), ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _write_shard_trees(vectors: DataFrame, leaf_rows: int) -> DataFrame:
    """Build and write one KD-tree per ``shard``, and return the ``path`` of each tree file."""
    trees_dir = qualify_path(new_work_dir(vectors.sparkSession, "trees"))
    make_folder(trees_dir)

    def write_tree(shard: pa.Table) -> pa.Table:
        tree = KdTree(
            shard["id"].to_numpy(),
            _to_matrix(shard["vector"].combine_chunks()),
            leaf_rows,
        )
        # Each task attempt writes its own file, so a partially written file is never read.
        fs, fs_path = locate(path := f"{trees_dir}/{uuid.uuid4().hex}")
        with fs.open_output_stream(fs_path, compression="zstd") as stream:
            stream.write(cloudpickle.dumps(tree))
        return pa.table({"shard": shard["shard"][:1], "path": [path]})

    shards = vectors.repartition(
        get_file_parallelism(vectors.sparkSession), "shard"
    ).groupBy("shard")
    return stored(
        shards.applyInArrow(write_tree, "shard int, path string"), "tree-paths"
    )


def _search(
    trees: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool,
    block_rows: int,
    at_home: bool,
) -> DataFrame:
    """Return hits at or above each query's ``floor``, from its ``home`` shard if ``at_home``, else from all others."""
    queries_dir = qualify_path(new_work_dir(queries.sparkSession, "queries"))
    queries.hint("rebalance", "home").sortWithinPartitions("home").write.parquet(
        queries_dir, compression="zstd"
    )

    @releasing_memory
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_path = locate(queries_dir)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(
                locate(shard["path"])[1], compression="zstd"
            ) as stream:
                tree = cloudpickle.loads(stream.read())
            is_home = pc.field("home") == shard["shard"]
            options = {
                "filter": is_home if at_home else ~is_home,
                "batch_size": block_rows,
                "use_threads": False,
            }
            fragments = ds.dataset(fs_path, filesystem=fs).get_fragments()
            for block in filter(
                len,
                (
                    block
                    for fragment in fragments
                    for block in fragment.to_batches(**options)
                ),
            ):
                query_ids = block["id"].to_numpy()
                min_scores = block["floor"].fill_null(NO_SCORE).to_numpy()
                query_matrix = _to_matrix(block["vector"], tree.vectors.shape[1])
                ids, scores, _ = tree.search(
                    query_ids, query_matrix, k, min_scores, skip_own
                )
                is_hit = scores != NO_SCORE
                columns = [
                    query_ids[np.nonzero(is_hit)[0]],
                    ids[is_hit],
                    scores[is_hit],
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    partitioned_trees = trees.repartition(get_file_parallelism(trees.sparkSession))
    return partitioned_trees.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = False,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``queries`` has ``query_id``; both have ``vector``, an array of integers (see
    ``quantize``). Other columns are ignored. Ties go to the smaller ``vec_id``, and ``skip_own`` excludes the vector
    with the same id as the query. A query with fewer than ``k`` candidates returns all of them, or no rows if it has
    none.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the smallest vector. Vectors may have any
    length, and shorter ones are zero-padded. A score that overflows 64 bits raises an error only if it is in a
    query's top ``k``.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    vectors = stored(_select_valid_vectors(vectors, "vec_id"), "vectors")
    queries = _select_valid_vectors(queries, "query_id")
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    shard_id = pmod(xxhash64("id"), lit(num_shards)).cast("int")
    trees = _write_shard_trees(vectors.withColumn("shard", shard_id), leaf_rows)
    queries = queries.withColumn("home", shard_id)

    hits = _search(
        trees,
        queries.withColumn("floor", lit(None).cast("long")),
        k,
        skip_own,
        block_rows,
        at_home=True,
    )
    if num_shards > 1:
        hits = stored(hits, "first-hits")
        min_score = when(count("*") == k, F.min("score")).alias("floor")
        bounded_queries = queries.join(
            hits.groupBy(col("query_id").alias("id")).agg(min_score), "id", "left"
        )
        hits = hits.union(
            _search(trees, bounded_queries, k, skip_own, block_rows, at_home=False)
        )
    score = when(F.abs("score") < OVERFLOW, col("score")).otherwise(
        raise_error("a score is beyond 64 bits")
    )
    top_hits = top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", score.alias("score"))
