import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barloom.llm.repeats import (
    remove_duplicate_spans,
    repeated_spans,
    deduplicate_substrings,
)
from barloom.llm.suffix_sort import sort_suffixes
from tests.llm.support import DOCS_SCHEMA, prose, collect_rows


def reference_repeated_spans(rows, length):
    """Return each document's duplicate spans and the bytes that remain after removing them."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained,
        )
    return results


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"b", b"\x00", b"\xff", b"a" * 19, b"abcdefghijklmnopqrstuvwxyz"]
        ),
        max_size=70,
    ),
    st.integers(8, 70),
)
def test_suffixes_are_sorted_in_lexicographic_byte_order(fragments, depth):
    data = b"".join(fragments)
    starts = np.arange(max(len(data) - depth + 1, 0))
    order, ties = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(starts) and prefixes == sorted(prefixes)
    assert ties.tolist() == [
        previous == prefix for previous, prefix in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize(
    "length, shard_suffixes", [(100, 1 << 16), (100, 150), (9, 400)]
)
def test_span_removal_matches_brute_force(spark, length, shard_suffixes):
    rng = random.Random(length)
    passage = prose(rng, 60)
    long_text = prose(rng, 12_000)
    min_span = "".join(rng.choices("0123456789", k=length))
    texts = [
        f"{prose(rng, rng.randrange(30))} {passage} {prose(rng, rng.randrange(30))}"
        for _ in range(60)
    ]
    texts += (
        [prose(rng, 80) for _ in range(40)]
        + [passage] * 20
        + [long_text, long_text[30_000:70_000] * 2]
    )
    texts += [
        None,
        "",
        "short",
        "short",
        "a" * length,
        "b" * (length + 1),
        "c" * 70_000,
        "é汉 " * 900,
    ]
    texts += [
        f"<{min_span}>",
        f"[{min_span}]",
        f"({min_span[1:]})",
        min_span[: length // 2],
        min_span[length // 2 :],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = remove_duplicate_spans(
        spark.createDataFrame(rows, DOCS_SCHEMA), length, shard_suffixes
    ).collect()
    assert {
        row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in result
    } == reference_repeated_spans(rows, length)


def test_detects_duplicate_spans_within_a_single_document(spark):
    docs = spark.createDataFrame(
        [(1, "b" * 101), (2, "cd" * 51)], DOCS_SCHEMA
    ).repartition(2)
    assert collect_rows(repeated_spans(docs)) == [(1, [(1, 101)]), (2, [(2, 102)])]


def test_deduplication_preserves_columns_and_utf8_boundaries(spark):
    passage = prose(random.Random(1), 40)
    rows = [
        (1, f"{passage}é"),
        (2, f"Before {passage}è after"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, passage),
    ]
    docs = spark.createDataFrame([*rows, rows[0], (1, "~ a later text")], DOCS_SCHEMA)
    docs = docs.withColumns({"spans": lit("mine"), "row": lit(7)})
    expected = [(1, f"{passage}é"), (2, "Before  after"), (4, None), (5, "")]
    assert collect_rows(deduplicate_substrings(docs)) == [
        (*row, "mine", 7) for row in expected
    ]
    assert deduplicate_substrings(docs.limit(0)).isEmpty()
