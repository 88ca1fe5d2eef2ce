"""Array helpers for work inside tasks, where a batch of texts is handled as one buffer of bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on this many bytes of text at a time, which bounds their memory and keeps arrays near the cache.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Give freed memory back to the system. Workers outlive their tasks, and each would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def releasing_memory(task: BatchMapper) -> BatchMapper:
    """``task`` followed by ``release_memory``."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return run


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, in one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The group of each member of consecutive groups of these sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the rows between neighbouring ``offsets``; zero where there are none."""
    totals = np.cumsum(values, axis=0)
    totals = np.concatenate([np.zeros((1, *values.shape[1:]), totals.dtype), totals])
    return np.diff(totals[offsets], axis=0)


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a run of equal values."""
    flags = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=flags[1:])
    return flags


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of about ``chunk_bytes`` that cover ``texts``. A longer text is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = np.flatnonzero(
        changes(counts_to_offsets(sizes)[:-1] // chunk_bytes)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(texts)])


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` holds about ``chunk_bytes``."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` and the offsets between them. A null has no bytes."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """The eight bytes from each position of ``data`` as one integer, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``."""
    sizes = stops - starts
    counts = (sizes + 7) >> 3
    owner = counts_to_group_ids(counts)
    offsets = counts_to_offsets(counts)
    skipped = (np.arange(len(owner)) - offsets[owner]) << 3
    surplus_bits = (np.maximum(skipped + 8 - sizes[owner], 0) << 3).view(np.uint64)
    pieces = sliding_uint64(data)[starts[owner] + skipped] << surplus_bits
    return mix64(
        group_sums(mix64(pieces + skipped.view(np.uint64) * GOLDEN_RATIO_64), offsets)
        + sizes.view(np.uint64)
    )


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the words start and stop. They are separated by ASCII white space and by the ends of texts."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    is_edge = in_word[1:] != in_word[:-1]
    is_edge[offsets] = True
    return np.flatnonzero(is_edge & in_word[1:]), np.flatnonzero(is_edge & in_word[:-1])


def distinct_in_groups(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values of each group, how often each occurs, and the offsets of the groups among them."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_new = np.append(changes(values), True)
    is_new[offsets] = True
    firsts = np.flatnonzero(is_new)
    return values[firsts[:-1]], np.diff(firsts), np.searchsorted(firsts, offsets)
