"""Vectorized byte-pair encoding (BPE) merges on flat arrays. Each round merges the best-ranked pair of every word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from barloom.llm.arrays import changes, counts_to_offsets, counts_to_group_ids, ranges

# A word needs one round per merge, so words longer than this use a sliding window to keep the cost linear.
WINDOW_SYMBOLS = 256

_NO_RANK = np.iinfo(np.int32).max


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: the sorted ``pair_keys`` of mergeable symbol pairs, each with its rank and merged symbol.

    The lowest rank merges first, and ties go to the leftmost pair.
    """

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int, int]]) -> MergeTable:
        """Build a table from (left, right, rank, merged) tuples. A trailing sentinel key keeps searches in bounds."""
        left, right, ranks, merged = np.array(
            [*sorted(merges), (_NO_RANK,) * 4], np.int32
        ).T.copy()
        return cls(pair_keys(left, right), ranks, merged)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's table index, or the index of the unranked sentinel if the pair has no merge rule."""
        keys = pair_keys(left, right)
        entries = np.searchsorted(self.keys, keys)
        return np.where(self.keys[entries] == keys, entries, len(self.keys) - 1)

    def _merge_rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Encode consecutive words of the given ``sizes``. Return each token at its start position and -1 elsewhere."""
        tokens = np.full(len(symbols), -1, np.int32)
        sentinel = len(self.keys) - 1
        symbols, word_ids, positions = (
            symbols.copy(),
            counts_to_group_ids(sizes),
            np.arange(len(symbols)),
        )
        entries = np.full(len(symbols), sentinel)
        stale = positions[:-1]
        while len(symbols):
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            entries[stale] = self._look_up(symbols[stale], symbols[stale + 1])

            starts = np.flatnonzero(changes(word_ids))
            best = np.minimum.reduceat(
                pair_keys(self.ranks[entries], np.arange(len(symbols))), starts
            )
            can_merge = best >> 32 != _NO_RANK
            is_active = np.repeat(can_merge, np.diff(starts, append=len(symbols)))
            tokens[positions[~is_active]] = symbols[~is_active]

            merge_idx = best[can_merge] & 0xFFFFFFFF
            symbols[merge_idx], entries[merge_idx], is_active[merge_idx + 1] = (
                self.merged[entries[merge_idx]],
                sentinel,
                False,
            )
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            word_ids = word_ids[active_idx]
            positions = positions[active_idx]
            entries = entries[active_idx]
            merge_idx = np.searchsorted(active_idx, merge_idx)
            stale = np.concatenate(
                [
                    merge_idx[merge_idx > 0] - 1,
                    merge_idx[merge_idx < len(active_idx) - 1],
                ]
            )
        return tokens

    def _merge_long_word(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Encode one long word with a sliding window, giving exactly the same result as ``_merge_rounds``.

        A token sequence is a word's encoding if and only if every adjacent pair, re-encoded in isolation, is unchanged.
        This always holds within a window. Each window therefore starts at the last token accepted from the previous
        one and must reproduce that token. If it doesn't, the window had too little context and the width is doubled.
        """

        @lru_cache(maxsize=64)
        def merge_window(window: bytes) -> np.ndarray:
            values = np.frombuffer(window, symbols.dtype)
            return self._merge_rounds(values, np.array([len(values)]))

        tokens = np.full(len(symbols), -1, np.int32)
        start = 0
        while True:
            window = merge_window(symbols[start : start + width].tobytes())
            if start and window[0] != tokens[start]:
                return self._merge_long_word(symbols, 2 * width)
            tokens[start : start + width] = window
            if start + width >= len(symbols):
                return tokens
            step = np.flatnonzero(window[: width - width // 8] >= 0)[-1]
            if not step:
                return self._merge_long_word(symbols, 2 * width)
            start += step

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray, width: int = WINDOW_SYMBOLS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets`` in ``symbols``. Return the tokens and each word's token offset."""
        sizes = np.diff(offsets)
        tokens = np.empty(len(symbols), np.int32)
        is_short = sizes <= width
        short_idx = ranges(offsets[:-1][is_short], sizes[is_short])
        tokens[short_idx] = self._merge_rounds(symbols[short_idx], sizes[is_short])
        for start, stop in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            tokens[start:stop] = self._merge_long_word(symbols[start:stop], width)
        return tokens[tokens >= 0], counts_to_offsets(tokens >= 0)[offsets]
