import random
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import lit

from barloom.llm import cgk, item_index
from barloom.llm.cgk import embed_windows, generate_random_moves
from barloom.llm.decontamination import find_benchmark_matches, remove_contaminated_docs
from barloom.llm.item_index import (
    ItemIndex,
    MatchTolerance,
    closest_passage,
    search_blocks,
)
from tests.llm.support import DOCS_SCHEMA, prose, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def edit_distance_last_row(item, text, free_start):
    """Return the last row of the Levenshtein distance matrix."""
    row = [0 if free_start else stop for stop in range(len(text) + 1)]
    for i, item_char in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def add_typos(rng, text, num_edits):
    """Corrupt test text with random character insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "q"), (1, ""), (1, "z")]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("abé", min_size=5, max_size=25),
    st.text("abé", max_size=35),
    st.integers(0, 4),
)
def test_verification_returns_exact_edit_distance(item, text, max_edits):
    min_edits = min(edit_distance_last_row(item, text, free_start=True))
    match = closest_passage(item, text, max_edits)
    assert (match is None) == (min_edits > max_edits)
    if match:
        edits, start, stop = match
        assert (
            edits
            == min_edits
            == edit_distance_last_row(item, text[start:stop], free_start=False)[-1]
        )


def test_embedding_maps_shift_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    text, unrelated = rng.integers(1, 27, (2, 300), np.uint8)
    symbols = np.concatenate([text, np.delete(text, 20), unrelated])
    walks = [
        embed_windows(
            symbols,
            np.array([0, 300, 599]),
            np.zeros(3, int),
            generate_random_moves(rng),
            256,
        )
        for _ in range(31)
    ]
    assert np.median([(walk[:, 0] != walk[:, 1]).mean() for walk in walks]) < 0.05
    assert min((walk[:, 0] != walk[:, 2]).mean() for walk in walks) > 0.8


def test_high_recall_on_unseen_copies_and_no_false_positives():
    rng = random.Random(1)
    items = [
        prose(rng, rng.choice([8, 14, 25, 45, 120])).replace(".", "")
        for _ in range(100)
    ]
    index = ItemIndex(items)

    def measure_recall(edit_rate):
        copies = [
            add_typos(rng, item, int(edit_rate * len(item))) for item in items * 8
        ]
        texts = [
            f"{prose(rng, rng.randrange(150))} {copy} {prose(rng, rng.randrange(50))}"
            for copy in copies
        ]
        matches = index.matches(texts)
        assert all(match.item == match.row % 100 for match in matches)
        assert all(
            match.edits <= edit_rate * len(items[match.item]) + 2 for match in matches
        )
        return len(matches) / len(texts)

    assert min(index.measured_recall.values()) >= 0.95
    assert measure_recall(0) == 1 and measure_recall(0.05) >= 0.95
    assert (
        index.matches(
            [prose(rng, 500) for _ in range(100)]
            + [item[: len(item) // 2] for item in items]
        )
        == []
    )


@pytest.mark.parametrize("words", [8, 14, 25, 45, 120])
def test_recall_holds_up_to_max_edit_rate(words):
    rng = random.Random(words)
    items = [prose(rng, words).replace(".", "") for _ in range(40)]
    index = ItemIndex(items)
    for edit_rate in (0.1, 0.15):
        copies = [
            add_typos(rng, item, int(edit_rate * len(item))) for item in items * 10
        ]
        matches = index.matches(
            [
                f"{prose(rng, rng.randrange(30))} {copy} {prose(rng, 5)}"
                for copy in copies
            ]
        )
        assert sum(match.item == match.row % 40 for match in matches) >= 0.95 * len(
            copies
        )


def test_exact_copy_is_found_across_embedding_lane_boundaries():
    rng = random.Random(3)
    items = [prose(rng, num_words) for num_words in (8, 25, 70)]
    texts = [f"{'ab ' * rng.randrange(100)}{items[row % 3]}" for row in range(1500)]
    actual = [match[:3] for match in ItemIndex(items).matches(texts)]
    assert actual == [(row, row % 3, 0) for row in range(1500)]


def test_short_items_match_whole_words_at_same_edit_rate():
    index = ItemIndex(
        [
            "What is 2+2?",
            "中国的首都是哪里？",
            "photosynthesis",
            "?!",
            "Who wrote Emma?",
        ]
    )
    texts = [
        "So, WHAT is 2 + 2? What is 2+2?",
        "请问中国的首都是哪里呢",
        "what is 2+23",
        "On photosinthesis",
    ]
    texts += ["Who wrate Emma?", "somewhat is 2+2", "the what is", "2+2", ""]
    expected = [
        (0, 0, 0, 4, 17),
        (1, 1, 0, 2, 10),
        (2, 0, 1, 0, 12),
        (3, 2, 1, 3, 17),
        (4, 4, 1, 0, 14),
    ]
    assert sorted(index.matches(texts)) == expected


def test_short_item_matches_equal_brute_force_over_word_spans():
    rng = random.Random(6)

    def generate_words(count):
        return " ".join(
            "".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(count)
        )

    items, texts, expected = (
        [generate_words(rng.randint(1, 3)) for _ in range(20)],
        [generate_words(8) for _ in range(40)],
        [],
    )
    for row, text in enumerate(texts):
        word_bounds = [word.span() for word in re.finditer("[ab]+", text)]
        spans = [
            (start, stop)
            for start, _ in word_bounds
            for _, stop in word_bounds
            if start < stop
        ]
        for item_id, item in enumerate(items):
            best_match = min(
                (edit_distance_last_row(item, text[start:stop], False)[-1], start, stop)
                for start, stop in spans
            )
            expected += [(row, item_id, *best_match)] * (
                best_match[0] <= 0.15 * len(item)
            )
    assert sorted(ItemIndex(items).matches(texts)) == expected and any(
        match[2] for match in expected
    )


def test_benchmark_matches_agree_with_brute_force_edit_distances(spark):
    rng = random.Random(7)

    def generate_normalized_text(num_words):
        return prose(rng, num_words).lower().replace(".", "")

    items = [generate_normalized_text(rng.randint(6, 12)) for _ in range(5)]
    texts = [
        " ".join(
            f"{generate_normalized_text(4)} {add_typos(rng, items[n % 5], n // 5)} {generate_normalized_text(4)}".split()
        )
        for n in range(80)
    ]
    distances = {
        (n, m): min(edit_distance_last_row(item, text, True))
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
    }
    expected = {
        (n, m, edits)
        for (n, m), edits in distances.items()
        if edits <= 0.15 * len(items[m])
    }
    input_dfs = spark.createDataFrame(
        list(enumerate(texts)), DOCS_SCHEMA
    ), spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    actual = set(
        collect_rows(find_benchmark_matches(*input_dfs), "doc_id", "item_id", "edits")
    )
    assert (
        actual <= expected
        and len(actual) >= 0.95 * len(expected)
        and 30 < len(expected) < 80
    )


def test_shortest_hashed_items_match_with_edits():
    rng = random.Random(4)
    items = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(16, 19)))
        for _ in range(50)
    ]
    matches = ItemIndex(items).matches(
        [f"so {add_typos(rng, item, 2)} it is" for item in items * 8]
    )
    assert sum(match.item == match.row % 50 for match in matches) >= 0.9 * 400


def test_short_items_are_skipped_only_when_skip_below_is_set(spark):
    docs_df = spark.createDataFrame([(1, "the name? Who wrote Emma?")], DOCS_SCHEMA)
    items_df = spark.createDataFrame(
        [(7, "Who wrote Emma?"), (8, "the"), (9, "")], ITEMS_SCHEMA
    )
    assert collect_rows(find_benchmark_matches(docs_df, items_df)) == [
        (1, 7, 0, 10, 24),
        (1, 8, 0, 0, 3),
    ]
    assert collect_rows(
        find_benchmark_matches(docs_df, items_df, MatchTolerance(skip_below=4))
    ) == [(1, 7, 0, 10, 24)]


def test_indexes_are_built_on_executors(spark, monkeypatch):
    def build_index_in_task(*args):
        assert TaskContext.get() is not None
        return ItemIndex(*args)

    rng = random.Random(5)
    rows = [(row_id, prose(rng, 20)) for row_id in range(6)]
    monkeypatch.setattr("barloom.llm.decontamination.ItemIndex", build_index_in_task)
    matches_df = find_benchmark_matches(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        spark.createDataFrame(rows, ITEMS_SCHEMA),
        block_chars=400,
    )
    assert collect_rows(matches_df, "doc_id", "item_id", "edits") == [
        (row_id, row_id, 0) for row_id in range(6)
    ]


@pytest.mark.parametrize("resident_bytes", [0, 1 << 30])
def test_multi_block_benchmark_scans_docs_once_without_losing_recall(
    spark, resident_bytes
):
    rng = random.Random(8)
    rows_read = spark.sparkContext.accumulator(0)
    items = [prose(rng, rng.choice([10, 25, 60])).replace(".", "") for _ in range(40)]
    copies = [add_typos(rng, item, int(0.15 * len(item))) for item in items * 5]
    docs_df = spark.createDataFrame(
        [(n, f"{prose(rng, 20)} {copy} so") for n, copy in enumerate(copies)],
        DOCS_SCHEMA,
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    matches_df = find_benchmark_matches(
        docs_df.mapInArrow(count_rows, DOCS_SCHEMA),
        items,
        block_chars=2000,
        resident_bytes=resident_bytes,
    )
    actual = collect_rows(matches_df, "doc_id", "item_id")
    assert rows_read.value == len(copies)
    assert all(doc_id % 40 == item_id for doc_id, item_id in actual) and len(
        actual
    ) >= 0.95 * len(copies)


def test_search_blocks_reuses_embedding_and_matches_per_block_results():
    rng = random.Random(9)
    items = [prose(rng, 12) for _ in range(9)]
    blocks = [ItemIndex(items[:4]), ItemIndex(["Emma"]), ItemIndex(items[4:])]
    texts = [f"{prose(rng, 9)} {add_typos(rng, item, 3)} Emma" for item in items]
    with mock.patch.object(cgk, "_walk", wraps=cgk._walk) as walk_spy:
        block_matches = list(search_blocks(texts, blocks))
    assert walk_spy.call_count == max(block.walks for block in blocks)
    assert block_matches == [block.matches(texts) for block in blocks] and list(
        map(len, block_matches)
    ) == [4, 9, 5]


def test_periodic_text_is_verified_once_per_item():
    zeros = "0 " * 60
    questions = [
        "how many zeros stand in this matrix row",
        "is the vector before this all empty",
    ]
    index = ItemIndex([zeros + question for question in questions])
    text = zeros * 1000 + questions[1].replace("vector", "victor")
    with mock.patch.object(
        item_index, "closest_passage", wraps=closest_passage
    ) as verify_spy:
        assert index.matches([text]) == [(0, 1, 1, len(zeros) * 999, len(text))]
    assert verify_spy.call_count == len(questions)


def test_matching_and_removal_on_edge_cases(spark):
    question = (
        "Which planet of the solar system has the most moons, and how many are known?"
    )
    chinese_question = "太阳系中哪一颗行星拥有最多的卫星目前已知有多少颗"
    filler = prose(random.Random(2), 200_000)
    items = [
        (1, question),
        (1, question),
        (2, chinese_question),
        (3, "?"),
        (4, None),
        (5, ""),
        (None, filler[:200]),
    ]
    rows = [
        (10, question),
        (10, question),
        (11, f'Quiz:"{question.upper().replace(" ", "  ")}"'),
        (12, f"{filler} {question} {question}"),
        (13, question.replace("many", "mny")),
        (14, f"请问{chinese_question}呢"),
        (15, question[:40]),
        (16, question[40:]),
        (17, None),
        (18, ""),
        (19, filler[:5000]),
        (20, f"glued{question}"),
        (None, question),
    ]
    docs_df = (
        spark.createDataFrame(rows, DOCS_SCHEMA)
        .coalesce(1)
        .withColumns({"id": lit("mine"), "item_id": lit("too")})
    )
    items = spark.createDataFrame(items, ITEMS_SCHEMA)
    match_length = len(question) - 1
    expected = [
        (10, 1, 0, 0, match_length),
        (10, 1, 0, 0, match_length),
        (11, 1, 0, 6, 6 + match_length + question.count(" ")),
        (12, 1, 0, len(filler) + 1, len(filler) + 1 + match_length),
        (13, 1, 1, 0, match_length - 1),
        (14, 2, 0, 2, 2 + len(chinese_question)),
        (20, 1, 0, 5, 5 + match_length),
        (None, 1, 0, 0, match_length),
    ]
    assert collect_rows(find_benchmark_matches(docs_df, items)) == expected
    assert (
        collect_rows(find_benchmark_matches(docs_df, items, block_chars=50)) == expected
    )
    assert collect_rows(remove_contaminated_docs(docs_df, items)) == [
        (*row, "mine", "too") for row in rows[6:11]
    ]
    assert find_benchmark_matches(docs_df.limit(0), items).isEmpty()
    assert remove_contaminated_docs(docs_df, items.limit(0)).count() == len(rows)
