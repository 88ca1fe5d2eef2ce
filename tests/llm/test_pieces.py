"""Test encoding and decoding against the SentencePiece library, and batched BPE merges against sequential merges."""

import hashlib
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from barloom.llm.arrays import counts_to_offsets
from barloom.llm.infilling import InfillingSpec, fill_in_middle
from barloom.llm.piece_merges import MergeTable
from barloom.llm.piece_model import PieceDecoder, PieceEncoder
from barloom.llm.pieces import ID_DTYPE, decode_pieces, encode_pieces
from barloom.llm.queries import PIECE_MODEL_FILE, encoded_documents
from tests.llm.support import DOCS_SCHEMA, prose, collect_rows, write_texts

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  a  b ",
    "\n\t\0",
    "<s></s><unk><0x41>",
    "▁a▁ �",
    "数据😀\U0010ffff 1234",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encoder(model_file):
    return PieceEncoder.load(model_file)


@pytest.fixture(scope="module")
def decoder(model_file):
    return PieceDecoder.load(model_file)


def split_by_offsets(values, offsets):
    return [values[start:stop].tolist() for start, stop in pairwise(offsets)]


def ids_to_bytes(ids):
    return np.array(ids, ID_DTYPE).tobytes()


def write_modified_model(model_file, tmp_path, overrides):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.MergeFrom(ModelProto(**overrides))
    if not model.trainer_spec.byte_fallback:
        del model.pieces[3:259]
    (tmp_path / "model").write_bytes(model.SerializeToString())
    return str(tmp_path / "model")


@pytest.mark.parametrize("seed", range(30))
def test_batched_windowed_merges_match_sequential_bpe(seed):
    rng = random.Random(seed)
    vocab = sorted(
        {
            "a",
            "b",
            *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(25)),
        }
    )
    ids = {piece: index for index, piece in enumerate(vocab)}
    ranks = {piece: rng.randrange(6) for piece in vocab}
    table = MergeTable.of(
        [
            (ids[a], ids[b], ranks[a + b], ids[a + b])
            for a in ids
            for b in ids
            if a + b in ids
        ]
    )
    words = [rng.choices("ab", k=rng.randint(1, 90)) for _ in range(12)]
    expected = []
    for word in map(list, words):
        while pairs := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(word))
            if a + b in ids
        ]:
            _, index = min(pairs)
            word[index : index + 2] = [word[index] + word[index + 1]]
        expected.append([ids[piece] for piece in word])
    symbols = np.array([ids[char] for word in words for char in word], np.int32)
    for width in (2, 16, 100):
        assert (
            split_by_offsets(
                *table.merge(
                    symbols, counts_to_offsets([len(word) for word in words]), width
                )
            )
            == expected
        )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text("ther s-=.\n▁é"), min_size=1))
def test_encode_matches_sentencepiece_on_arbitrary_texts(encoder, library, texts):
    assert split_by_offsets(*encoder.encode(pa.array(texts))) == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_on_very_long_words(encoder, library):
    texts = [
        " " * 300_001,
        "x" + "-" * 200_000,
        "ha" * 100_000,
        "".join(random.Random(0).choices("acgt", k=20_000)),
    ]
    assert split_by_offsets(*encoder.encode(pa.array(texts))) == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    rows=st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(decoder, library, rows):
    ids = np.array([n for row in rows for n in row], ID_DTYPE)
    offsets = counts_to_offsets([len(row) for row in rows])
    assert decoder.decode(ids, offsets).to_pylist() == [
        library.decode(row) if row else "" for row in rows
    ]


def reference_rows(processor, data_dir):
    rows = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = processor.encode(doc["text"] or "", add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids_to_bytes(ids), processor.decode(ids).encode())
        )
        rows.append((doc["doc_id"], len(ids), *digests))
    return sorted(rows, key=repr)


def test_query_matches_sentencepiece(spark, sample_dir, library):
    assert collect_rows(encoded_documents(spark, sample_dir)) == reference_rows(
        library, sample_dir
    )


def test_query_matches_sentencepiece_on_edge_cases_and_very_long_texts(
    spark, folder, library, capsys
):
    write_texts(
        folder,
        "documents",
        [*EDGE_CASE_TEXTS, prose(random.Random(0), 2000) * 400, *EDGE_CASE_TEXTS],
    )
    result = encoded_documents(spark, folder)
    assert collect_rows(result) == reference_rows(library, folder)
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("encode(") == 1 and "Exchange" not in plan


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(
    spark, model_file, library
):
    docs = spark.createDataFrame(
        2 * [(1, "a b", 0, 0)] + [(None, None, 0, 0)],
        f"{DOCS_SCHEMA}, ids int, decoded int",
    )
    result = decode_pieces(encode_pieces(docs, model_file, with_ends=False), model_file)
    assert collect_rows(result) == 2 * [
        (1, "a b", ids_to_bytes(library.encode("a b")), "a b", 2)
    ] + [(None, None, b"", "", 0)]
    assert (
        decode_pieces(encode_pieces(docs.limit(0), model_file), model_file).collect()
        == []
    )


def test_invalid_utf8_is_replaced_and_invalid_ids_decode_to_null(spark, model_file):
    # The invalid UTF-8 and invalid token IDs are synthetic test data.
    encoded = encode_pieces(spark.sql("SELECT string(X'61FF') AS text"), model_file)
    assert collect_rows(decode_pieces(encoded, model_file), "decoded") == [("a�",)]
    ids_df = spark.createDataFrame(
        [(None,), (b"\1\0",), (ids_to_bytes([1, 32_000]),), (ids_to_bytes([1]),)],
        "ids binary",
    ).coalesce(1)
    assert [row.decoded for row in decode_pieces(ids_df, model_file).collect()] == [
        None,
        None,
        None,
        "",
    ]


def test_model_without_dummy_prefix_matches_sentencepiece(model_file, tmp_path):
    path = write_modified_model(
        model_file, tmp_path, {"normalizer_spec": {"add_dummy_prefix": False}}
    )
    processor = SentencePieceProcessor(model_file=path)
    texts = EDGE_CASE_TEXTS[1:]
    encoded = PieceEncoder.load(path).encode(pa.array(texts))
    assert split_by_offsets(*encoded) == processor.encode(texts)
    assert PieceDecoder.load(path).decode(*encoded).to_pylist() == processor.decode(
        processor.encode(texts)
    )


def user_defined_overrides(*tokens):
    return {
        "pieces": [
            {"piece": token, "type": ModelProto.SentencePiece.USER_DEFINED}
            for token in tokens
        ]
    }


def normalizer_overrides(rule, **options):
    spec = NormalizerSpec.FromString(
        SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    )
    return {
        "normalizer_spec": {
            "precompiled_charsmap": spec.precompiled_charsmap,
            **options,
        }
    }


SPECIAL_TOKEN_OVERRIDES = user_defined_overrides(
    "<P>", "<P><S>", "▁<M>", "eethe", "\n\n", "ﬁ!"
)
NO_FALLBACK_OVERRIDES = {"trainer_spec": {"byte_fallback": False}}
MODEL_VARIANTS = {
    "marks": SPECIAL_TOKEN_OVERRIDES,
    "no_fallback": NO_FALLBACK_OVERRIDES,
    "trimmed": {
        "normalizer_spec": {"remove_extra_whitespaces": True, "add_dummy_prefix": False}
    },
    "case_folded": normalizer_overrides("nfkc_cf"),
    "all_at_once": SPECIAL_TOKEN_OVERRIDES
    | NO_FALLBACK_OVERRIDES
    | normalizer_overrides("nmt_nfkc", remove_extra_whitespaces=True),
}


@pytest.mark.parametrize("kind", MODEL_VARIANTS)
def test_model_variants_match_sentencepiece(model_file, tmp_path, kind):
    path = write_modified_model(model_file, tmp_path, MODEL_VARIANTS[kind])
    rng = random.Random(kind)
    fragments = [
        *EDGE_CASE_TEXTS[1:],
        "<P>",
        "<S>",
        "<M>",
        "<P",
        ">",
        "the",
        *"e\nﬁ!",
        "Ａ①",
        "\u0301",
        "\U0010fffe",
    ]
    texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)),
    ]
    processor = SentencePieceProcessor(model_file=path)
    rows = processor.encode(texts, add_bos=True, add_eos=True)
    assert split_by_offsets(
        *PieceEncoder.load(path).encode(pa.array([None, *texts]), with_ends=True)
    ) == [[1, 2], *rows]

    ids = [
        0,
        1,
        2,
        35,
        230,
        *processor.piece_to_id(["▁", "▁▁", "▁the"]),
        *range(len(processor) - 6, len(processor)),
    ]
    rows += [rng.choices(ids, k=rng.randint(1, 6)) for _ in range(2000)]
    ids_and_offsets = np.array(
        [n for row in rows for n in row], ID_DTYPE
    ), counts_to_offsets([len(row) for row in rows])
    assert PieceDecoder.load(path).decode(
        *ids_and_offsets
    ).to_pylist() == processor.decode(rows)


def test_each_fim_sentinel_encodes_to_one_token_with_normalization(
    spark, model_file, tmp_path
):
    spec = InfillingSpec(percent=100, unit="character")
    overrides = (
        user_defined_overrides(*spec.marks)
        | NO_FALLBACK_OVERRIDES
        | normalizer_overrides("nmt_nfkc", remove_extra_whitespaces=True)
    )
    path = write_modified_model(model_file, tmp_path, overrides)
    processor = SentencePieceProcessor(model_file=path)
    docs = fill_in_middle(
        spark.createDataFrame(list(enumerate(EDGE_CASE_TEXTS)), DOCS_SCHEMA), spec
    )
    rows = decode_pieces(
        encode_pieces(docs.selectExpr("form", "output AS text"), path), path
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        ids = processor.encode(row.text, add_bos=True, add_eos=True)
        assert (row.ids, row.decoded) == (ids_to_bytes(ids), processor.decode(ids))
        assert [
            ids.count(processor.piece_to_id(sentinel)) for sentinel in spec.marks
        ] == 3 * [row.form != "plain"]


@pytest.mark.parametrize(
    "change",
    [
        {"trainer_spec": {"model_type": TrainerSpec.UNIGRAM}},
        {"trainer_spec": {"treat_whitespace_as_suffix": True}},
        {"normalizer_spec": {"escape_whitespaces": False}},
    ],
)
def test_rejects_unsupported_models(model_file, tmp_path, change):
    with pytest.raises(ValueError, match="not supported"):
        PieceEncoder.load(write_modified_model(model_file, tmp_path, change))
