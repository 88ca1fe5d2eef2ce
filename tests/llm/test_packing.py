import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from barloom.llm.packing import pack_pieces, build_packed_sequences, plan_packing
from barloom.llm.tokens import TOKEN_TYPE, tokenize_documents
from tests.llm.support import DOCS_SCHEMA, prose, collect_rows


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pack(lengths, capacity):
    large = sorted(length for length in lengths if 3 * length > capacity)
    sequences = []
    while large:
        sequences.append([large.pop()])
        if candidate_lengths := [
            length for length in large if length + sequences[-1][0] <= capacity
        ]:
            large.remove(candidate_lengths[-1])
            sequences[-1].append(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_sequences := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidate_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=90)
        )
    )
)
def test_plan_from_length_counts_matches_sequential_packing(case):
    capacity, lengths = case
    sequences, ranks = defaultdict(list), Counter()
    for run in plan_packing(Counter(lengths), capacity):
        assert run.first_rank == ranks[run.length]
        ranks[run.length] += run.sequences * run.each
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.sequences
        ):
            assert run.first_offset == sum(sequences[sequence_id])
            sequences[sequence_id] += [run.length] * run.each
    assert sequences == dict(enumerate(reference_pack(lengths, capacity)))


def test_plan_size_is_bounded_and_oversized_pieces_are_rejected():
    rng = random.Random(0)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(10**10) for length in range(1, 1025)}, 1024
            )
        )
        < 20_000
    )
    with pytest.raises(ValueError):
        plan_packing({1025: 1}, 1024)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(2)
    fragments = [
        *"ab'sé1.汉😀\n\t\x00\x1c\x85\xa0\u2003",
        " ",
        " ",
        "  ",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
    ] + [None, "", prose(rng, 30_000)]
    docs = spark.createDataFrame(enumerate(texts), DOCS_SCHEMA).coalesce(2)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *range(len(ids) % 16 or 16, len(ids) + 1, 16)]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    stop - start,
                    np.array(ids[start:stop], TOKEN_TYPE).tobytes(),
                )
            )
    assert collect_rows(
        tokenize_documents(docs, tokenizer_path(name), 16, 2)
    ) == sorted(expected, key=repr)


def test_each_piece_is_packed_at_its_assigned_sequence_and_offset(spark):
    rng = random.Random(3)
    rows = [(n, prose(rng, rng.randrange(40))) for n in range(150)] + [
        (n, "same text") for n in range(150, 220)
    ]
    docs = spark.createDataFrame(
        [*rows, rows[0], (1, None), (None, "no id"), (220, None)], DOCS_SCHEMA
    )
    pieces = tokenize_documents(
        docs.withColumn("piece", lit("clash")), tokenizer_path(), 64, 2
    )
    packed_df = pack_pieces(
        pieces.withColumns({"rank": lit("kept"), "offset": lit("replaced")}), 64
    )
    sequences = {
        row.sequence_id: row for row in build_packed_sequences(packed_df).collect()
    }
    piece_rows = packed_df.collect()

    assert sorted(row.doc_id for row in piece_rows if row.piece == 0) == list(
        range(221)
    )
    assert sorted(sequences) == list(
        range(len(reference_pack([row.length for row in piece_rows], 64)))
    )
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(row.ids) for row in piece_rows
    )
    for row in piece_rows:
        sequence = sequences[row.sequence_id]
        assert len(sequence.ids) <= 4 * 64 and sequence.ids[
            4 * row.offset :
        ].startswith(row.ids)
        assert (row.doc_id, row.offset) in zip(
            sequence.doc_ids, sequence.offsets
        ) and row.rank == "kept"


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(
        tokenize_documents(
            spark.createDataFrame([], DOCS_SCHEMA), tokenizer_path(), 64, 2
        ),
        64,
    ).isEmpty()
