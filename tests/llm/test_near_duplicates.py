import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barloom.llm import crowds, near_duplicates
from barloom.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_offsets
from barloom.llm.near_duplicates import (
    SimilaritySpec,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from barloom.llm.superminhash import hash_shingles, compute_signatures
from tests.llm.support import DOCS_SCHEMA, prose, perturb_words, collect_rows


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_duplicates(rows, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and right_id not in groups[left_id]
            and 100 * len(left & right) >= similarity.percent * len(left | right)
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (
            (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
            for n in shingle_sets
        ),
        key=repr,
    )


def reference_signature(elements, slots):
    signature = [2**64 - 1] * slots
    for element in elements:
        permutation = list(range(slots))
        hashes = mix64(
            element + np.arange(1, slots + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        for rank, hash_value in enumerate(hashes.tolist()):
            swap_index = rank + ((hash_value >> 32) * (slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], (rank << 32) + hash_value % 2**32
            )
    return signature


@pytest.mark.parametrize("slots", [1, 16, 246, 300])
def test_early_stopping_does_not_change_signatures(slots):
    offsets = counts_to_offsets(np.array([1, 0, 2, 7, 40, 300]))
    elements = np.random.default_rng(slots).integers(0, 1 << 64, offsets[-1], np.uint64)
    expected = [
        reference_signature(elements[start:stop], slots)
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert compute_signatures(elements, offsets, slots).tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(0, 1 << 64, (600, 40), np.uint64)
    left, right = (
        compute_signatures(subset.ravel(), np.arange(601) * 30, 128)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 128)


def test_hashed_shingle_counts_match_string_shingle_counts():
    rng = random.Random(0)
    fragments = [*"aAbÉé\x00\x1c\xa0 \t\n\r\x0b\x0c", "longerthaneight", " "]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)),
    ]
    for width in (1, 2, 5):
        assert np.diff(hash_shingles(pa.array(texts), width)[1]).tolist() == [
            len(shingles(t, width)) for t in texts
        ]


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_lsh_banding_meets_target_miss_rate(percent):
    bands, rows = SimilaritySpec(percent=percent).banding()
    assert (1 - (percent / 100) ** rows) ** bands <= SimilaritySpec().miss_rate


@pytest.mark.parametrize(
    "similarity", [SimilaritySpec(width=2), SimilaritySpec(width=5)]
)
def test_groups_match_brute_force(spark, similarity):
    rng = random.Random(similarity.width)
    width = similarity.width
    base = prose(rng, 200)
    passage = prose(rng, 80)
    chain = [prose(rng, 200)]
    long_text = prose(rng, 40_000)
    for _ in range(40):
        chain.append(perturb_words(rng, chain[-1], rng.randint(14, 25) // width))
    # Variants of a base text that is not in the corpus. They are so close to the similarity threshold
    # that most matching pairs do not include an LSH bucket's leader.
    texts = [perturb_words(rng, base, rng.randint(11, 17) // width) for _ in range(120)]
    texts += (
        [f"{passage} {prose(rng, rng.randint(6, 40))}" for _ in range(120)]
        + chain
        + [chain[3]] * 150
    )
    texts += [prose(rng, 50) for _ in range(30)] + [
        long_text,
        perturb_words(rng, long_text, 500),
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "One",
        "one ",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    docs = spark.createDataFrame(rows, DOCS_SCHEMA)
    assert collect_rows(
        find_near_duplicate_groups(docs, similarity)
    ) == reference_near_duplicates(rows, similarity)


def test_templated_documents_are_compared_in_blocks_without_enumerating_pairs(
    spark, monkeypatch
):
    rng = random.Random(2)
    similarity = SimilaritySpec(width=2)
    pair_counts = []
    words = [f"w{n}" for n in range(120)]
    texts = [
        " ".join(word + rng.choice("ab") * (n % 4 == 1) for n, word in enumerate(words))
        for _ in range(300)
    ]
    rows = list(enumerate(texts))
    original_remaining_pairs = near_duplicates._remaining_pairs

    def spy_remaining_pairs(*args):
        pair_counts.append((pairs := original_remaining_pairs(*args)).count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_remaining_pairs", spy_remaining_pairs)
    monkeypatch.setattr(crowds, "BLOCK_DOCUMENTS", 70)
    groups = collect_rows(
        find_near_duplicate_groups(spark.createDataFrame(rows, DOCS_SCHEMA), similarity)
    )
    assert (
        groups == reference_near_duplicates(rows, similarity)
        and 100 < sum(is_kept for *_, is_kept in groups) < 298
    )
    assert pair_counts == [0]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rng = random.Random(1)
    text = prose(rng, 300)
    other_text = prose(rng, 300)
    rows = [
        (7, text),
        (3, perturb_words(rng, text, 2)),
        (5, other_text),
        (5, other_text),
        (5, None),
    ]
    rows += [(None, other_text), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"kept": lit("mine"), "digest": lit(0)}
    )
    assert collect_rows(remove_near_duplicates(docs)) == [
        (*rows[n], "mine", 0) for n in (1, 2, 6, 7)
    ]
    assert remove_near_duplicates(docs.limit(0)).isEmpty()
