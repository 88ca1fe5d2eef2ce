"""Encode and decode documents with a SentencePiece BPE model, matching the SentencePiece library's output.

The model is broadcast as arrays whose size depends only on the vocabulary. Tasks process whole batches, with no
shuffle. Token ids are packed into one binary value as little-endian 32-bit integers, as in ``barloom.llm.tokens``.

Text normalization, user-defined pieces and models without byte fallback are supported. Non-BPE models and a few rare
options are rejected with an error naming the unsupported feature. ``model_file`` is only read on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, length, make_valid_utf8, when

from barloom.llm.arrays import (
    to_binary_array,
    chunk_slices,
    flatten_to_bytes,
    release_memory,
)
from barloom.llm.piece_model import PieceDecoder, PieceEncoder

ID_DTYPE = np.dtype("<u4")

# Larger chunks have a higher share of duplicate words, and BPE merges run only once per distinct word.
_CHUNK_BYTES = 2 << 20


def encode_pieces(
    docs: DataFrame, model_file: str, *, with_ends: bool = True
) -> DataFrame:
    """Tokenize ``text`` and add the ``ids`` and ``n_tokens`` columns. ``with_ends`` adds the BOS and EOS ids.

    Null text is treated as empty and yields no other ids. Invalid UTF-8 bytes are treated as U+FFFD. Among pairs with
    equal scores, the leftmost merges first. There is no limit on text or word length. All rows, including duplicates,
    and all other columns are preserved. Existing ``ids`` and ``n_tokens`` columns are overwritten. Empty input
    produces empty output.
    """
    encoder = PieceEncoder.load(model_file)
    if with_ends and min(encoder.begin_id, encoder.end_id) < 0:
        raise ValueError(f"the model in {model_file} has no begin and end ids")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                ids, offsets = broadcast_encoder.value.encode(texts[chunk], with_ends)
                yield to_binary_array(ids.astype(ID_DTYPE), offsets * ID_DTYPE.itemsize)
        release_memory()

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    encoded_df = docs.withColumn(
        "ids", encode.asNondeterministic()(make_valid_utf8("text"))
    )
    return encoded_df.withColumn(
        "n_tokens", expr(f"length(ids) div {ID_DTYPE.itemsize}")
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, of any length, into a ``decoded`` text column.

    Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD. The result is null if ``ids`` is null,
    is truncated mid-id, or contains an out-of-vocabulary id. All rows, including duplicates, and all other columns
    are preserved. An existing ``decoded`` column is overwritten. Empty input produces empty output.
    """
    broadcast_decoder = df.sparkSession.sparkContext.broadcast(
        PieceDecoder.load(model_file)
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in chunk_slices(ids, _CHUNK_BYTES):
                data, offsets = flatten_to_bytes(ids[chunk])
                texts = broadcast_decoder.value.decode(
                    data.view(ID_DTYPE), offsets // ID_DTYPE.itemsize
                )
                yield pc.if_else(ids[chunk].is_valid(), texts, None)
        release_memory()

    return df.withColumn(
        "decoded", decode(when(length("ids") % ID_DTYPE.itemsize == 0, col("ids")))
    )
