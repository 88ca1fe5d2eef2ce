"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barloom.llm.arrays import (
    to_binary_array,
    changes,
    flatten_to_bytes,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    releasing_memory,
    rebatch_by_text_size,
)
from barloom.llm.frames import select_unique_docs

TOKEN_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_ID_LISTS = pa.large_list(pa.uint32())
_CHUNK_BYTES = 4 << 20
_CALL_BYTES = 1 << 10
# A task clears its cache of words and their token ids once the cache exceeds this many bytes.
_CACHE_BYTES = 32 << 20


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer is not a plain byte-level one."""
    config = json.loads(tokenizer.to_str())
    vocab = tokenizer.get_vocab()
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or any(
            config["model"].get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        or not all(byte in vocab for byte in ByteLevel.alphabet())
    ):
        return None
    lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    lengths[list(vocab.values())] = list(map(len, vocab))
    lengths[[token["id"] for token in added_tokens]] = [
        len(token["content"].encode()) for token in added_tokens
    ]
    return lengths


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions between a visible character and a space, which no byte-level token spans."""
    is_visible = (data > 32) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    # 0xC3 is the UTF-8 lead byte of accented Latin letters.
    is_visible[1:] |= data[:-1] == 0xC3
    is_boundary[1:-1] = (data[1:] == 32) & is_visible[:-1]
    return is_boundary


class _Encoder:
    """Tokenizer wrapper that caches token ids per word for byte-level tokenizers and encodes whole texts otherwise."""

    def __init__(self, tokenizer: Tokenizer, token_sizes: np.ndarray | None) -> None:
        # Disable the tokenizer's own threads: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizer
        self.token_sizes = token_sizes
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.binary()), pa.array([], _ID_LISTS)

    def _ask(self, texts: pa.Array) -> pa.Array:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [encode([text.decode()])[0].ids for text in texts.to_pylist()], _ID_LISTS
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words. They are concatenated for speed, then the ids are split by token byte length."""
        data, offsets = flatten_to_bytes(words)
        chunk_offsets = offsets[
            ~_find_word_boundaries(data)[offsets] | changes(offsets // _CALL_BYTES)
        ]
        ids = self._ask(to_binary_array(data, chunk_offsets)).values
        id_offsets = np.searchsorted(
            counts_to_offsets(self.token_sizes[ids.to_numpy()]), offsets
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays(
            [self.ids, pa.LargeListArray.from_arrays(id_offsets, ids)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the offsets that delimit each text."""
        data, offsets = flatten_to_bytes(texts)
        if self.token_sizes is None:
            ids = self._ask(to_binary_array(data, offsets))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        if self.words.nbytes + self.ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(words.dictionary, self.words).fill_null(-1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self.words) + np.arange(is_new.sum())
        self._learn(words.dictionary.filter(is_new))
        ids = self.ids.take(cache_indices[words.indices.to_numpy()])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``piece`` (0-based), ``start`` (the token offset
    within the document), ``length``, and ``ids`` as little-endian 32-bit integers. ``tokenizer_path`` is read only on
    the driver.

    A null or empty text yields one piece containing ``end_id``. Rows with a null ``doc_id`` are dropped, duplicate
    ids keep the smallest text, and other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, not {capacity}")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _get_token_byte_lengths(tokenizer))
    )

    @releasing_memory
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*tokenizer_broadcast.value)
        for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_TYPE, copy=False)
            lengths = np.diff(offsets) + 1
            piece_counts = -(-lengths // capacity)
            doc_idx = counts_to_group_ids(piece_counts)
            piece_idx = ranges(0, piece_counts)
            stop = lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            start = np.maximum(stop - capacity, 0)
            payloads = to_binary_array(
                ids, counts_to_offsets(stop - start) * TOKEN_TYPE.itemsize
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                start,
                stop - start,
                payloads,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return (
        select_unique_docs(docs)
        .withColumn("text", make_valid_utf8("text"))
        .mapInArrow(tokenize_partition, PIECES_SCHEMA)
    )
