"""Locality-sensitive hashing (LSH) for edit distance, using the CGK random-walk embedding and position sampling.

Based on Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and Computing Edit Distance in the Low
Distance Regime" (2016). At each step the walk emits the symbol under its pointer, and a random bit for that step and
symbol decides whether the pointer advances. Walks over two similar strings diverge at an edit and soon resynchronize,
so a small edit distance becomes a small Hamming distance.

The random bits repeat every ``PERIOD`` steps. A single walk over a text therefore contains the embedding of each
window as a slice, for the phase at which the walk enters that window, and items are indexed under every phase.

Walks drift apart as edits accumulate, so a key samples mostly *early* positions in its window and a few *late* ones
from the rest. Windows of different lengths share the early positions, and the late ones are read only when the early
samples match an indexed item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.arrays import ranges

PERIOD = 32
SPACE = 0
# Symbols at or above this value belong to scripts written without spaces, where a window may start at any character.
UNSPACED = 128

_LATE_SAMPLES = 6
_KEY_MULTIPLIER = np.uint32(0x9E3779B1)
_LANES, _GROUP_LANES = 1024, 32


class EmbeddedWindows(NamedTuple):
    """The ``embedding`` of equal-length item ``windows``, with one column per window and phase."""

    embedding: np.ndarray
    phases: np.ndarray
    windows: np.ndarray


class WindowKeys(NamedTuple):
    """The index for one window length: ``late`` sample positions, sorted full ``keys``, and each key's window id."""

    late: np.ndarray
    keys: np.ndarray
    windows: np.ndarray


class LshTable(NamedTuple):
    """An LSH table: ``early`` sample positions, a bitset of the items' early-key prefixes, and the keys per length."""

    early: np.ndarray
    is_used: np.ndarray
    lengths: list[WindowKeys]

    @property
    def reach(self) -> int:
        """The largest sampled position."""
        return int(
            max(
                self.early.max(),
                *(window_keys.late.max() for window_keys in self.lengths),
            )
        )


def generate_random_moves(rng: np.random.Generator) -> np.ndarray:
    """Generate random move bits such that every symbol advances the pointer in half of the phases."""
    return rng.permuted(np.tile((np.arange(PERIOD) % 2)[:, None], 256), axis=0)


def get_walk_moves(walk: int) -> np.ndarray:
    """Return the move bits for walk number ``walk``. All indexes share them, so a text is embedded once per walk."""
    return generate_random_moves(np.random.default_rng(walk))


def embed_windows(
    symbols: np.ndarray,
    starts: np.ndarray,
    phases: np.ndarray,
    moves: np.ndarray,
    length: int,
) -> np.ndarray:
    """Embed each window of ``length`` symbols as a column, starting at its phase. Stop when any window is exhausted."""
    embedding = []
    pointers = starts.copy()
    ends = starts + length
    row_offsets = [(phases + step) % PERIOD * 256 for step in range(PERIOD)]
    while (pointers < ends).all():
        emitted = symbols.take(pointers)
        pointers += moves.take(row_offsets[len(embedding) % PERIOD] + emitted)
        embedding.append(emitted)
    return np.stack(embedding)


def _extend_keys(
    keys: np.ndarray, embedding: np.ndarray, starts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Hash into ``keys`` the symbols at ``positions`` of the windows that begin at the flat indices ``starts``."""
    keys = keys * _KEY_MULTIPLIER
    for position in positions:
        keys += embedding[position:].ravel().take(starts, mode="wrap")
        keys *= _KEY_MULTIPLIER
    return keys


def _sample_positions(
    start: int, stop: int, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample one random position from each of up to ``count`` equal intervals (stratified sampling)."""
    bounds = np.linspace(start, stop, min(count, stop - start) + 1).astype(np.int64)
    return rng.integers(bounds[:-1], bounds[1:])


def build_lsh_table(
    lengths: Sequence[EmbeddedWindows], rng: np.random.Generator
) -> LshTable:
    """Index embedded windows by their phase and their symbols at newly sampled positions."""
    num_columns = sum(len(group.windows) for group in lengths)
    # Each sampled symbol filters out about 90% of windows, so more items need longer keys.
    num_samples = math.ceil(math.log10(num_columns / PERIOD)) + 2
    early = _sample_positions(
        0, min(len(group.embedding) for group in lengths), num_samples, rng
    )
    bits = num_columns.bit_length() + 5
    prefix_filter = np.zeros(1 << bits, bool)
    window_keys = []
    for embedding, phases, windows in lengths:
        starts = np.arange(len(windows))
        late = _sample_positions(
            len(embedding) // 4, len(embedding), _LATE_SAMPLES, rng
        )
        keys = _extend_keys(phases.astype(np.uint32), embedding, starts, early)
        prefix_filter[keys >> (32 - bits)] = True
        keys = _extend_keys(keys, embedding, starts, late)
        order = np.argsort(keys)
        window_keys.append(
            WindowKeys(late, keys[order], windows[order].astype(np.int32))
        )
    return LshTable(early, np.packbits(prefix_filter), window_keys)


class _LaneGroup(NamedTuple):
    """Adjacent ``lanes`` of a text, concatenated.

    ``rises`` holds the delta-encoded symbols, starting from 0. ``words`` holds the word start offsets within the
    group, and ``places`` the corresponding offsets in the text.
    """

    lanes: slice
    rises: np.ndarray
    words: np.ndarray
    places: np.ndarray


def _split_into_lanes(
    symbols: np.ndarray, reach: int
) -> tuple[np.ndarray, list[_LaneGroup]]:
    """Split a text into lanes for a vectorized walk, each overlapping the next by ``reach`` symbols.

    Returns one column per lane, with symbols multiplied by ``PERIOD``, and the same lanes in cache-sized groups.
    """
    stride = max(len(symbols) // _LANES, 256)
    padded = np.pad(symbols, (1, -len(symbols) % stride + reach), constant_values=SPACE)
    previous, current = (
        sliding_window_view(part, stride + reach)[::stride]
        for part in (padded[:-1], padded[1:])
    )
    groups = []
    for first_lane in range(0, len(current), _GROUP_LANES):
        lanes = slice(first_lane, first_lane + _GROUP_LANES)
        is_start = (current[lanes] != previous[lanes]) & (
            (previous[lanes] == SPACE) | (current[lanes] >= UNSPACED)
        )
        is_start[:, stride:] = False
        word_starts = np.flatnonzero(is_start)
        text_offsets = (
            first_lane * stride + word_starts - word_starts // (stride + reach) * reach
        )
        groups.append(
            _LaneGroup(
                lanes,
                np.diff(current[lanes].ravel(), prepend=np.uint8(0)),
                word_starts,
                text_offsets,
            )
        )
    return np.ascontiguousarray(current.T).astype(np.uint16) * PERIOD, groups


def _walk(columns: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Walk down each column and return the entry phase of every symbol, followed by the final exit phase."""
    phase = np.arange(PERIOD)[:, None]
    wait_steps = moves[(phase + phase.T) % PERIOD].argmax(axis=1)
    transitions = ((phase + wait_steps + 1) % PERIOD).T.ravel().astype(np.uint16)
    phases = np.zeros((len(columns) + 1, columns.shape[1]), np.uint16)
    for symbols, entry_phases, exit_phases in zip(columns, phases, phases[1:]):
        transitions.take(symbols + entry_phases, out=exit_phases, mode="wrap")
    return phases.astype(np.uint8)


def _embed_lanes(
    group: _LaneGroup, walk_phases: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the embedding of a lane group, and the step and phase at which the walk enters each word."""
    phases = np.ascontiguousarray(walk_phases[:, group.lanes].copy().T)
    steps = np.zeros(len(group.rises) + 1, np.intp)
    steps[1:] = (np.diff(phases) & (PERIOD - 1)).ravel()
    np.cumsum(steps, out=steps)
    # Each symbol repeats until the walk enters the next. A cumulative sum of deltas is faster than np.repeat here.
    deltas = np.zeros(steps[-1], np.uint8)
    deltas[steps[:-1]] = group.rises
    entry_phases = phases[:, :-1].take(group.words, mode="wrap").astype(np.uint32)
    return (
        np.cumsum(deltas, dtype=np.uint8),
        steps.take(group.words, mode="wrap"),
        entry_phases,
    )


def _probe_table(
    table: LshTable,
    prefix_filter: np.ndarray,
    embedding: np.ndarray,
    starts: np.ndarray,
    phases: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of indices into ``starts`` and the item windows with the same key in ``table``."""
    early_keys = _extend_keys(phases, embedding, starts, table.early)
    candidates = np.flatnonzero(
        prefix_filter.take(
            early_keys >> (33 - len(prefix_filter).bit_length()), mode="wrap"
        )
    )
    starts = starts[candidates]
    early_keys = early_keys[candidates]
    for late, item_keys, windows in table.lengths:
        keys = _extend_keys(early_keys, embedding, starts, late)
        low = np.searchsorted(item_keys, keys)
        if len(matched := np.flatnonzero(item_keys.take(low, mode="clip") == keys)):
            counts = np.searchsorted(item_keys, keys[matched], "right") - low[matched]
            yield np.repeat(candidates[matched], counts), windows[
                ranges(low[matched], counts)
            ]


class TextEmbedder:
    """Embeds a text's ``symbols`` for probing LSH tables whose sampled positions do not exceed ``reach``."""

    def __init__(self, symbols: np.ndarray, reach: int) -> None:
        self.columns, self.groups = _split_into_lanes(symbols, reach)

    def embedded(self, walk: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Return the text's embedding for the given walk, one lane group at a time."""
        walk_phases = _walk(self.columns, get_walk_moves(walk))
        return (_embed_lanes(group, walk_phases) for group in self.groups)

    def collisions(
        self, embeddings: Iterable[tuple[np.ndarray, ...]], tables: Sequence[LshTable]
    ) -> np.ndarray:
        """Find item windows and word starts that collide in any of a walk's tables, as ``window << 32 | offset``."""
        prefix_filters = [np.unpackbits(table.is_used).view(bool) for table in tables]
        hits = [np.empty(0, np.int64)]
        for group, embedded_lanes in zip(self.groups, embeddings):
            for table, prefix_filter in zip(tables, prefix_filters):
                matches = _probe_table(table, prefix_filter, *embedded_lanes)
                hits += [
                    windows.astype(np.int64) << 32 | group.places[word_indices]
                    for word_indices, windows in matches
                ]
        return np.concatenate(hits)
