"""Test importance resampling against reference SQL and brute-force n-grams, and quickselect against a full sort."""

import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from barloom.llm.ngram_hashes import HashedNgrams
from barloom.llm.queries import resampled_documents
from barloom.llm.queries_sql import RESAMPLED_DOCUMENTS_SQL
from barloom.llm.quickselect import select_kth_smallest
from barloom.llm.resampling import (
    kl_reduction,
    select_sampled_documents,
    importance_resample,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    prose,
    collect_rows,
    fetch_sql_rows,
    write_texts,
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.text("aZ9 ,_\0\x7fÉ😀")),
    st.integers(1, 4),
    st.integers(1, 30),
)
@example(
    [
        f"a {'b' * 1_200_000} c{' ' * 50}d",
        "e f",
        " ".join("g" * size for size in range(400)),
    ],
    3,
    20,
)
def test_hashed_ngrams_match_brute_force_for_any_block_size(texts, max_n, block_bytes):
    expected = []
    for row, text in enumerate(texts):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        ngrams = [
            words[start : start + n]
            for n in range(1, max_n + 1)
            for start in range(len(words) - n + 1)
        ]
        expected += [
            (len(ngram), row, zlib.crc32(b" ".join(ngram)) % 997) for ngram in ngrams
        ]
    batches = HashedNgrams(max_n, 997).of_texts(
        pa.array(texts, pa.string()), block_bytes
    )
    assert sorted(
        (n, *feature) for n, rows, buckets in batches for feature in zip(rows, buckets)
    ) == sorted(expected)


@pytest.mark.parametrize("pivots", [1, 32])
def test_quickselect_matches_full_sort(spark, pivots):
    rng = random.Random(0)
    keys = (
        [(rng.randint(-3, 3), rng.randint(-9, 9)) for _ in range(150)]
        + 80 * [(0, 0)]
        + [(-(2**63), 2**63 - 1)]
    )
    df = spark.createDataFrame(keys, "a long, b long").cache()
    for k in (1, 40, 115, len(keys)):
        assert select_kth_smallest(df, ["a", "b"], k, pivots) == sorted(keys)[k - 1]
    for k in (0, len(keys) + 1):
        with pytest.raises(ValueError, match="no row"):
            select_kth_smallest(df, ["a", "b"], k, pivots)


def expected_rows(data_dir):
    return fetch_sql_rows(RESAMPLED_DOCUMENTS_SQL, data_dir, "documents", "benchmark")


def test_query_matches_reference_sql(spark, sample_dir):
    assert collect_rows(resampled_documents(spark, sample_dir)) == expected_rows(
        sample_dir
    )


@pytest.mark.parametrize(
    "target", [[], [None, "", "ka lo", "ka lo"]], ids=["no_target", "odd_target"]
)
def test_query_matches_reference_sql_on_ties_edge_cases_and_very_long_texts(
    spark, folder, target
):
    rng = random.Random(1)
    edge_cases = [None, "", "?!", "ÀB c_d", "w " * 19, "w " * 20, prose(rng, 500) * 400]
    write_texts(folder, "documents", edge_cases + 2000 * [prose(rng, 25)])
    write_texts(folder, "benchmark", target)
    rows = collect_rows(resampled_documents(spark, folder))
    sampled_scores = [score for _, _, _, score, rank in rows if rank]
    assert (
        rows == expected_rows(folder)
        and len(set(sampled_scores)) < len(sampled_scores) == 500
    )


def test_resampling_favours_documents_similar_to_target(spark):
    rng = random.Random(2)

    def make_numeric_text():
        return " ".join(str(rng.randrange(30)) for _ in range(60))

    docs = spark.createDataFrame(
        [(n, make_numeric_text() if n < 100 else prose(rng, 60)) for n in range(1000)],
        DOCS_SCHEMA,
    )
    target = spark.createDataFrame(
        [(make_numeric_text(),) for _ in range(1000)], "text string"
    )
    sampled_df = importance_resample(docs, target, 5).dropna()
    assert sampled_df.count() == 50 and sampled_df.where("doc_id < 100").count() >= 40
    assert kl_reduction(docs, select_sampled_documents(docs, sampled_df), target) > 0.5


def test_sampled_documents_preserve_columns_and_scored_text(spark):
    long_text = "w " * 500_000
    rows = [
        (1, "b c", "x", 9),
        (1, "a", None, 9),
        (1, "a", None, 9),
        (None, "a", "y", 9),
        (2, None, "z", 9),
    ]
    rows += [(3, long_text, "v", None), (4, "d", "u", 9)]
    docs = spark.createDataFrame(rows, f"{DOCS_SCHEMA}, score string, rank int")
    ranks_df = spark.createDataFrame(
        [(1, 2), (2, 3), (3, 1), (4, None)], "doc_id long, rank long"
    )
    sampled_df = select_sampled_documents(docs, ranks_df)
    assert sampled_df.columns == docs.columns
    assert collect_rows(sampled_df) == [
        (1, "a", None, 2),
        (2, None, "z", 3),
        (3, long_text, "v", 1),
    ]
    assert (
        select_sampled_documents(docs, ranks_df.limit(0)).isEmpty()
        and select_sampled_documents(docs.limit(0), ranks_df).isEmpty()
    )


@pytest.mark.parametrize("drawn", [["a b", "a b"], []], ids=["repeats", "nothing"])
def test_kl_reduction_matches_brute_force(spark, drawn):
    corpora = ["a b", "c d e", None, "", "e e f"], drawn, ["a b b", None]

    def compute_bucket_probs(texts):
        counts = Counter(
            zlib.crc32(word.encode()) % 7
            for text in texts
            for word in (text or "").split()
        )
        return [(counts[bucket] + 1) / (counts.total() + 7) for bucket in range(7)]

    expected = sum(
        p_target * math.log(p_sample / p_source)
        for p_source, p_sample, p_target in zip(*map(compute_bucket_probs, corpora))
    )
    dfs = [
        spark.createDataFrame([(text,) for text in texts], "text string")
        for texts in corpora
    ]
    assert kl_reduction(*dfs, HashedNgrams(1, 7)) == pytest.approx(expected)


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, "b c d", 9, 9),
        (1, "a b", 9, 9),
        (1, "a b", 9, 9),
        (None, "a", 9, 9),
        (2, None, None, None),
    ]
    docs = spark.createDataFrame(rows, f"{DOCS_SCHEMA}, score int, rank int")
    result = importance_resample(docs, docs, 100, min_words=1)
    assert collect_rows(result, "doc_id", "n_features", "rank") == [
        (1, 3, 1),
        (2, 0, None),
    ]
    assert collect_rows(importance_resample(docs, docs, 49), "rank") == [
        (None,),
        (None,),
    ]
    assert importance_resample(docs.limit(0), docs.limit(0), 50).collect() == []
