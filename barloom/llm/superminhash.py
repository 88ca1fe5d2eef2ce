"""Word shingles and SuperMinHash signatures for a batch of texts.

Based on Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017). Each element
permutes the signature's slots and generates a candidate value between j and j + 1 for its j-th slot. Because an
element's low ranks go to different slots, the slots are negatively correlated and the estimate has lower variance than
plain MinHash. A later rank never replaces an earlier one, so a set is complete as soon as all its slots are filled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct_in_groups,
    flatten_to_bytes,
    hash_slices,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    find_word_bounds,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words, with ASCII letters lowercased.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's ``shingle_set`` and the offsets that delimit the texts."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    starts, stops = find_word_bounds(data, offsets)
    word_hashes = hash_slices(data, starts, stops)
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    pos = ranges(word_offsets[:-1], counts)
    end = np.repeat(word_offsets[1:], counts)
    hashes = word_hashes[pos]
    for step in range(1, width):
        hashes = mix64(
            hashes * GOLDEN_RATIO_64
            + word_hashes.take(pos + step, mode="clip") * (pos + step < end)
        )
    hashes, _, offsets = distinct_in_groups(hashes, counts_to_offsets(counts))
    return hashes, offsets


def _lookup_permuted_slot(
    positions: np.ndarray, swap_positions: np.ndarray, swap_values: np.ndarray
) -> np.ndarray:
    """Look up ``positions`` in each element's permutation: the last value swapped in, or else the position itself."""
    slots = positions.copy()
    swaps = np.flatnonzero(swap_positions == positions)
    slots[swaps % len(positions)] = swap_values.ravel()[swaps]
    return slots


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a row of ``num_slots`` values per set of hashes. Each value is rank * 2^32 plus a random 32-bit integer.

    Each Fisher-Yates step is vectorized across all elements. Most elements stop after a few steps, so only the swaps
    are stored rather than the full permutations.
    """
    signature = np.full((len(offsets) - 1, num_slots), _EMPTY_SLOT, np.uint64)
    set_ids = counts_to_group_ids(np.diff(offsets))
    is_active = np.diff(offsets) > 0
    swap_positions = swap_values = np.empty(
        (0, len(elements)), np.min_scalar_type(num_slots)
    )
    for rank in range(num_slots):
        if not len(elements):
            break
        elements = elements + GOLDEN_RATIO_64
        random_bits = mix64(elements)
        pos = (rank + ((random_bits >> 32) * (num_slots - rank) >> 32)).astype(
            swap_positions.dtype
        )
        value = (random_bits & 0xFFFFFFFF) | (rank << 32)
        np.minimum.at(
            signature.ravel(),
            set_ids * num_slots
            + _lookup_permuted_slot(pos, swap_positions, swap_values),
            value,
        )

        is_active[is_active] = signature[is_active].max(axis=1) == _EMPTY_SLOT
        if not (keep_mask := is_active[set_ids]).all():
            state = (elements, set_ids, pos, swap_positions, swap_values)
            elements, set_ids, pos, swap_positions, swap_values = (
                array.compress(keep_mask, axis=-1) for array in state
            )
        swap_values = np.vstack(
            [
                swap_values,
                _lookup_permuted_slot(
                    np.full_like(pos, rank), swap_positions, swap_values
                ),
            ]
        )
        swap_positions = np.vstack([swap_positions, pos])
    return signature


def compute_band_keys(signature: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash every ``rows_per_band`` slots of each signature into an LSH band key, salted so that bands differ."""
    num_sets, num_slots = signature.shape
    salted = mix64(signature + np.arange(num_slots, dtype=np.uint64) * GOLDEN_RATIO_64)
    return (
        salted.reshape(num_sets, num_slots // rows_per_band, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
