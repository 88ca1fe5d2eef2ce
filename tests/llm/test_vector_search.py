import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barloom.llm.kd_tree import NO_SCORE, KdTree
from barloom.llm.vector_search import quantize, top_inner_products
from tests.llm.support import collect_rows


def brute_force_knn(vectors, queries, k, skip_own):
    results = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in vectors
            if not (skip_own and vec_id == query_id)
        ]
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(results, key=repr)


@pytest.mark.parametrize(
    "rows, width, reach",
    [(1, 3, 5), (3, 2, 5), (257, 2, 2), (400, 16, 100), (90, 4, 10**9)],
)
def test_kd_tree_matches_brute_force(rows, width, reach):
    rng = np.random.default_rng(rows)
    ids = rng.permutation(rows)
    vectors = rng.integers(-reach, reach, (rows, width))
    query_slice = slice(0, 25)
    min_scores = np.full(len(ids[query_slice]), NO_SCORE)
    top_ids, scores, _ = KdTree(ids, vectors, 4).search(
        ids[query_slice], vectors[query_slice], 5, min_scores, skip_own=True
    )
    indices = np.argwhere(scores != NO_SCORE).tolist()
    actual = [
        (int(ids[row]), rank + 1, int(top_ids[row, rank]), int(scores[row, rank]))
        for row, rank in indices
    ]
    pairs = list(zip(ids.tolist(), vectors.tolist()))
    assert sorted(actual, key=repr) == brute_force_knn(
        pairs, pairs[query_slice], 5, skip_own=True
    )


def test_bounding_boxes_and_min_score_prune_leaves():
    vectors = np.random.default_rng(0).integers(-999, 999, (4096, 3))
    ids = np.arange(4096)
    tree = KdTree(ids, vectors, 16)
    _, scores, scanned = tree.search(
        ids[:50], vectors[:50], 5, np.full(50, NO_SCORE), skip_own=False
    )
    assert scanned < 0.05 * 50 * 256
    assert (
        tree.search(ids[:50], vectors[:50], 5, scores[:, 0], skip_own=False)[2]
        < scanned
    )


def test_sharded_search_matches_brute_force_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, [3, 3, -3] if n % 3 == 0 else rng.integers(-4, 5, 3).tolist())
        for n in range(300)
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn(
        "shard", lit("clash")
    )
    queries = vectors.where("vec_id % 10 = 0").withColumnRenamed("vec_id", "query_id")
    result_df = top_inner_products(
        vectors, queries, 7, skip_own=True, shard_rows=40, block_rows=8, leaf_rows=4
    )
    assert collect_rows(result_df) == brute_force_knn(
        rows, rows[::10], 7, skip_own=True
    )


def test_large_magnitude_vectors_fail_only_when_a_top_score_overflows_int64(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2e7, 0.0]),
        (3, [-1e16, 0.0]),
        (4, [0.5, 1e16]),
        (5, [0.25, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = df.select("vec_id", quantize(col("embedding"), 256).alias("vector"))
    query = vectors.where("vec_id = 1").withColumnRenamed("vec_id", "query_id")
    result_df = top_inner_products(vectors, query, 3, skip_own=True, leaf_rows=2)
    assert collect_rows(result_df) == [
        (1, 1, 2, 1_310_720_000_000),
        (1, 2, 4, 32_768),
        (1, 3, 5, 16_384),
    ]
    with pytest.raises(Exception, match="score is beyond 64 bits"):
        top_inner_products(vectors, query, 4, skip_own=True, leaf_rows=2).collect()
    with pytest.raises(Exception, match="beyond 64 bits"):
        df.select(quantize(col("embedding"), 1 << 20)).collect()


def test_each_tree_is_built_once_across_query_blocks(spark, monkeypatch):
    builds = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "barloom.llm.vector_search.KdTree", lambda *args: builds.add(1) or KdTree(*args)
    )
    vectors = spark.range(90).selectExpr(
        "id AS vec_id", "id AS query_id", "array(id, -id) AS vector"
    )
    assert (
        top_inner_products(vectors, vectors, 1, shard_rows=30, block_rows=5).count()
        == 90
        and builds.value == 3
    )


def test_invalid_vectors_are_excluded(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [2.0]),
        (3, []),
        (None, [9.0, 9.0]),
        (4, None),
    ]
    rows += [(5, [None, 1.0]), (6, [nan, 1.0]), (7, [-inf, 1.0]), (8, [1e30, nan])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = df.select("vec_id", quantize(col("embedding"), 256).alias("vector"))
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    valid = [(1, [128, -1]), (2, [256]), (3, [])]
    assert collect_rows(top_inner_products(vectors, queries, 5)) == brute_force_knn(
        valid, valid, 5, skip_own=False
    )
    assert top_inner_products(vectors.limit(0), queries, 5).isEmpty()
    assert top_inner_products(vectors, queries.limit(0), 5).isEmpty()
