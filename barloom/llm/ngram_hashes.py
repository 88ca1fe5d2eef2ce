"""Vectorized CRC-32 hashing of every word n-gram in a batch of texts, without materializing the n-gram strings.

CRC-32 is linear over GF(2): the checksum of ``a + b`` is the checksum of ``b`` XOR a linear function of the checksum
of ``a``, and that function depends only on the length of ``b``. Each distinct word is therefore checksummed once, and
extending an n-gram by one word takes four lookups in a table for that word's length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    chunk_slices,
    flatten_to_bytes,
    counts_to_offsets,
)

# The driver and every task hold one count and one gain per bucket, so this caps each array at 32 MB.
MAX_BUCKETS = 1 << 22

# Words consist of ASCII letters (lowercased), digits and non-ASCII characters. Everything else maps to a space.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_CHECKSUM_DTYPE = np.dtype("<u4")


class NgramFeatures(NamedTuple):
    """N-grams of ``length`` words, with the indices of their source texts (``rows``) and their hash ``buckets``."""

    length: int
    rows: np.ndarray
    buckets: np.ndarray


class _WordBlock(NamedTuple):
    """Consecutive words: source ``rows``, byte ``sizes``, and checksums ``alone`` and with a leading space."""

    rows: np.ndarray
    sizes: np.ndarray
    alone: np.ndarray
    spaced: np.ndarray


def _crc_shift_table(size: int) -> np.ndarray:
    """Tabulate what each value of a checksum's four bytes contributes to the checksum after ``size`` more bytes."""
    zeros = bytes(size)
    table = np.zeros((4, 1), _CHECKSUM_DTYPE)
    bit_terms = np.array(
        [crc32(zeros, 1 << bit) for bit in range(32)], _CHECKSUM_DTYPE
    ) ^ np.uint32(crc32(zeros))
    for bit_term in bit_terms.reshape(4, 8).T:
        table = np.hstack([table, table ^ bit_term[:, None]])
    return table


def _combine_checksums(
    checksums: np.ndarray, suffix_sizes: np.ndarray, suffix_checksums: np.ndarray
) -> np.ndarray:
    """Return the checksum of each string after appending a suffix with the given size and checksum."""
    encoded_sizes = pa.array(suffix_sizes).dictionary_encode()
    tables = np.hstack(
        [_crc_shift_table(size) for size in encoded_sizes.dictionary.to_pylist()]
    )
    table_offsets = encoded_sizes.indices.to_numpy().astype(np.intp) << 8
    result = suffix_checksums.copy()
    for table, values in zip(tables, checksums.view(np.uint8).reshape(-1, 4).T):
        result ^= table.take(table_offsets + values)
    return result


def _iter_word_blocks(texts: pa.Array, block_bytes: int) -> Iterator[_WordBlock]:
    """Yield the words of ``texts`` in blocks of about ``block_bytes``, regardless of the length of each text."""
    for chunk in chunk_slices(texts):
        data, offsets = flatten_to_bytes(texts[chunk])
        text = (
            np.insert(data, offsets[1:], ord(" "))
            .tobytes()
            .translate(_NORMALIZATION_TABLE)
        )
        start = 0
        offsets = offsets + np.arange(len(offsets))
        while start < len(text):
            stop = text.find(b" ", start + block_bytes) + 1 or len(text)
            block = np.frombuffer(text, np.uint8, stop - start, start)
            in_word = block != ord(" ")
            starts, ends = (
                np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
            )
            words = to_binary_array(
                block[in_word], counts_to_offsets(ends - starts)
            ).dictionary_encode()
            vocab, word_ids = (
                words.dictionary.to_numpy(zero_copy_only=False),
                words.indices.to_numpy(),
            )
            checksums = (
                np.fromiter(map(crc32, vocab, repeat(crc32(prefix))), _CHECKSUM_DTYPE)
                for prefix in (b"", b" ")
            )
            rows = np.repeat(
                np.arange(chunk.start, chunk.stop),
                np.diff(np.searchsorted(starts, offsets - start)),
            )
            yield _WordBlock(
                rows, ends - starts, *(values.take(word_ids) for values in checksums)
            )
            start = stop


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hashing of all space-joined n-grams of 1 to ``longest`` words, by CRC-32 modulo ``buckets``."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"n-grams need at least one word, and from 1 to {MAX_BUCKETS} buckets"
            )

    def of_texts(
        self, texts: pa.Array, block_bytes: int = 2 * CHUNK_BYTES
    ) -> Iterator[NgramFeatures]:
        """Yield every n-gram occurrence in ``texts`` once, in batches of bounded size. Null texts yield none."""
        carryover = _WordBlock(
            *np.empty((2, 0), np.int64), *np.empty((2, 0), _CHECKSUM_DTYPE)
        )
        for block in _iter_word_blocks(texts, block_bytes):
            words = _WordBlock(*map(np.concatenate, zip(carryover, block)))
            rows, checksums = words.rows, words.alone
            yield NgramFeatures(1, block.rows, block.alone % self.buckets)
            for shift in range(1, min(self.longest, len(rows))):
                checksums = _combine_checksums(
                    checksums[:-1], words.sizes[shift:] + 1, words.spaced[shift:]
                )
                is_new = rows[shift:] == rows[:-shift]
                is_new[: max(len(carryover.rows) - shift, 0)] = False
                yield NgramFeatures(
                    shift + 1, rows[shift:][is_new], checksums[is_new] % self.buckets
                )
            carryover = _WordBlock(
                *(values[max(len(rows) + 1 - self.longest, 0) :] for values in words)
            )
