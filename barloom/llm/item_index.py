"""A fuzzy-match index for benchmark items: CGK hashing generates candidates, and edit distance verifies them.

Texts and items are *normalized* before comparison: lowercased, with each run of non-alphanumeric characters collapsed
to one space. Each item is indexed by short overlapping windows that cover it, and the index is probed at every word of
a text. Items are bucketed into power-of-two length classes, and each class gets as many random walks as it needs.

Identical windows are deduplicated, and overlapping candidate passages are merged before verification. This avoids a
blowup in work from a phrase shared by all items, or from a periodic text that collides at every word.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple, Protocol

import numpy as np

from barloom.llm.arrays import (
    changes,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
)
from barloom.llm.cgk import (
    PERIOD,
    SPACE,
    UNSPACED,
    EmbeddedWindows,
    LshTable,
    TextEmbedder,
    build_lsh_table,
    embed_windows,
    get_walk_moves,
)

HASHED_CHARS = 16

# The start of the Thai block, where scripts without spaces begin, and the upper bound on code points that are letters.
_FIRST_UNSPACED, _CODE_POINTS = 0x0E00, 0x32400
# At an edit rate of one in seven, a walk rarely stays aligned for more characters than this.
_LONGEST_WINDOW = 32
# Longer items just have more windows to match on, so they need no separate length class.
_LONGEST_CLASS = 256
_TABLES_PER_WALK = 2
_MAX_WALKS = 256
_TRIALS = 500


@dataclass(frozen=True)
class MatchTolerance:
    """Match thresholds. A passage matches if its edit distance is at most ``max_edit_rate`` times the item length.

    Exact copies are always found. Hash tables are added until the target ``recall`` is reached on synthetic copies
    with the maximum allowed edits spread across the item; recall is higher for copies with fewer edits.

    Items shorter than ``HASHED_CHARS`` are too short to hash reliably. They are searched exhaustively at the same edit
    rate and match only on word boundaries; in scripts without spaces, each character counts as a word. Items whose
    normalized length is less than ``skip_below`` are skipped; the default keeps every item with a letter or digit.
    """

    max_edit_rate: float = 0.15
    recall: float = 0.95
    skip_below: int = 1

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_rate < 0.5
            and 0 < self.recall < 1
            and self.skip_below >= 1
        ):
            raise ValueError(f"not a usable tolerance: {self}")


class Match(NamedTuple):
    """A match of the item at index ``item`` to ``texts[row][start:stop]``, with edit distance ``edits``."""

    row: int
    item: int
    edits: int
    start: int
    stop: int


class _CalibrationTrial(NamedTuple):
    """An edited ``copy`` of an ``item`` in length class ``size``, with ``before`` as its leading context."""

    size: int
    item: int
    before: str
    copy: str


class _Alphabet:
    """Lookup tables from code points to normalized code points (``folding``), and from those to CGK ``symbols``."""

    def __init__(self) -> None:
        chars = map(chr, range(_CODE_POINTS))
        code_points = np.arange(_CODE_POINTS)
        folded = (
            char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
            for char in chars
        )
        self.folding = np.fromiter(map(ord, folded), "<u4")
        self.symbols = np.where(
            code_points < _FIRST_UNSPACED,
            1 + code_points % 127,
            UNSPACED + code_points % 128,
        ).astype(np.uint8)
        self.symbols[ord(" ")] = SPACE


class _NormalizedTexts:
    """Normalized texts concatenated into one ``codes`` array, with a space before each text and after the last."""

    def __init__(self, texts: Sequence[str], alphabet: _Alphabet) -> None:
        joined = " ".join(["", *texts, ""]).encode("utf-32-le", "replace")
        codes = alphabet.folding.take(np.frombuffer(joined, "<u4"), mode="clip")
        self.given_offsets = counts_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.is_kept = codes != ord(" ")
        self.is_kept[1:] |= codes[:-1] != ord(" ")
        self.is_kept[self.given_offsets] = True
        self.codes = codes[self.is_kept]
        self.offsets = counts_to_offsets(
            np.add.reduceat(self.is_kept, self.given_offsets, dtype=np.int64)[:-1]
        )
        self.alphabet, self.symbols = alphabet, alphabet.symbols.take(self.codes)

    def text(self, start: int, stop: int) -> str:
        return self.codes[start:stop].tobytes().decode("utf-32-le")

    def given_span(self, row: int, start: int, stop: int) -> tuple[int, int]:
        """Map a span of ``codes`` back to offsets in the original text of ``row``."""
        positions = np.flatnonzero(
            self.is_kept[self.given_offsets[row] : self.given_offsets[row + 1]]
        )
        return int(positions[start - self.offsets[row]]) - 1, int(
            positions[stop - 1 - self.offsets[row]]
        )


def _find_best_match_end(item: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from ``item`` to any substring of ``text``, and the earliest such end offset.

    Uses Myers' bit-parallel algorithm (1999), which stores each DP column as bit vectors of +1 and -1 deltas.
    """
    char_masks: dict[str, int] = {}
    for pos, char in enumerate(item):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vert_pos = mask
    vert_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for stop, char in enumerate(text, 1):
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & mask
        vert_neg = horiz_pos << 1 & diag_zero & mask
        if distance < best[0]:
            best = (distance, stop)
    return best


def closest_passage(
    item: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return (edit distance, start, stop) of the best match for ``item`` in ``text``, or None above ``max_edits``."""
    if (start := text.find(item)) >= 0:
        return 0, start, start + len(item)
    # Q-gram prefilter: each edit breaks at most one q-gram of the item and shifts the others by at most one position.
    lookahead = len(text) - len(item) + max_edits + 4
    qgram_positions = (
        text.find(item[i : i + 4], max(i - max_edits, 0), i + lookahead)
        for i in range(0, len(item), 4)
    )
    if sum(pos < 0 for pos in qgram_positions) > max_edits:
        return None
    edits, stop = _find_best_match_end(item, text)
    return (
        (edits, stop - _find_best_match_end(item[::-1], text[:stop][::-1])[1], stop)
        if edits <= max_edits
        else None
    )


class IndexBlock(Protocol):
    """A subset of items and their hash tables, which may be loaded lazily."""

    walks: int
    reach: int

    def tables(self, walk: int) -> list[LshTable]: ...

    def verifier(self) -> ItemVerifier: ...


def search_blocks(
    texts: Sequence[str], blocks: Sequence[IndexBlock]
) -> Iterator[list[Match]]:
    """Yield the matches in ``texts`` for each block. Embeddings are computed once per walk and shared across blocks."""
    normalized = _NormalizedTexts(texts, blocks[0].verifier().alphabet)
    hits = len(blocks) * [np.empty(0, np.int64)]
    embedder = TextEmbedder(normalized.symbols, max(block.reach for block in blocks))
    for walk in range(max(block.walks for block in blocks)):
        active_blocks = [
            block_id for block_id, block in enumerate(blocks) if walk < block.walks
        ]
        embeddings = (
            list(embedder.embedded(walk))
            if len(active_blocks) > 1
            else embedder.embedded(walk)
        )
        for block_id in active_blocks:
            block_hits = np.sort(
                np.concatenate(
                    [
                        hits[block_id],
                        embedder.collisions(embeddings, blocks[block_id].tables(walk)),
                    ]
                )
            )
            hits[block_id] = block_hits[changes(block_hits)]
    return (
        block.verifier().matches(normalized, block_hits)
        for block, block_hits in zip(blocks, hits)
    )


class ItemVerifier:
    """Holds items and their windows. Expands hash collisions into candidate passages, verified by edit distance."""

    def __init__(self, normalized: _NormalizedTexts, tolerance: MatchTolerance) -> None:
        self.max_edit_rate = tolerance.max_edit_rate
        self.alphabet = normalized.alphabet
        self.items = [
            normalized.text(start, stop).strip()
            for start, stop in zip(normalized.offsets, normalized.offsets[1:])
        ]
        lengths = {
            item_id: len(item)
            for item_id, item in enumerate(self.items)
            if len(item) >= tolerance.skip_below
        }
        hashed_ids = [
            item_id for item_id, length in lengths.items() if length >= HASHED_CHARS
        ]
        # Pigeonhole filter: split each short item into max_edits + 1 pieces, so any match contains one piece verbatim.
        self.pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id in lengths.keys() - hashed_ids:
            boundaries = (
                np.linspace(0, lengths[item_id], self._max_edits(item_id) + 2)
                .astype(int)
                .tolist()
            )
            for start, stop in pairwise(boundaries):
                self.pieces.setdefault(self.items[item_id][start:stop], []).append(
                    (item_id, start)
                )
        self.piece_keys = np.array(
            [_piece_key(piece) for piece in self.pieces], np.uint64
        )
        postings: dict[str, list[tuple[int, int]]] = {}
        for item_id in hashed_ids:
            for start, length in _item_windows(self.items[item_id]):
                postings.setdefault(
                    self.items[item_id][start : start + length], []
                ).append((item_id, start))
        # Each distinct window has a length and a posting list of (item id, start offset), stored as a slice of ``uses``.
        self.window_lengths = np.array(list(map(len, postings)), np.int64)
        self.use_offsets = counts_to_offsets(
            np.array(list(map(len, postings.values())), np.int64)
        )
        self.uses = np.array(
            [entry for entries in postings.values() for entry in entries], np.int64
        ).reshape(-1, 2)
        self.item_lengths = np.array(list(map(len, self.items)), np.int64)

    def _max_edits(self, number: int) -> int:
        return int(self.max_edit_rate * len(self.items[number]))

    def passages(
        self, normalized: _NormalizedTexts, hits: np.ndarray
    ) -> list[list[int]]:
        """Return candidate [row, item, start, stop] spans for the sorted ``hits``, merging overlaps per item."""
        if not len(hits):
            return []
        window_ids = hits >> 32
        positions = hits & 0xFFFFFFFF
        hit_rows = np.searchsorted(normalized.offsets, positions, "right") - 1
        # Hits on the same window at most one window length apart form a run; only its first and last hits are needed.
        run_first = np.flatnonzero(
            changes(hit_rows)
            | (np.diff(hits, prepend=0) > self.window_lengths[window_ids])
        )
        run_last = np.append(run_first[1:], len(hits)) - 1
        counts = np.diff(self.use_offsets)[window_ids[run_first]]
        run_ids, (item_ids, starts) = (
            counts_to_group_ids(counts),
            self.uses[ranges(self.use_offsets[window_ids[run_first]], counts)].T,
        )
        rows, lengths = hit_rows[run_first][run_ids], self.item_lengths[item_ids]
        max_edits = (self.max_edit_rate * lengths).astype(np.int64)
        low = np.maximum(
            positions[run_first][run_ids] - starts - max_edits,
            normalized.offsets[rows] + 1,
        )
        high = np.minimum(
            positions[run_last][run_ids] - starts + lengths + max_edits,
            normalized.offsets[rows + 1],
        )

        order = np.lexsort((low, item_ids))
        rows, item_ids, low, high = (
            values[order] for values in (rows, item_ids, low, high)
        )
        running_max_end = np.maximum.accumulate(item_ids << 32 | high)
        group_starts = np.flatnonzero(
            np.append(True, (item_ids << 32 | low)[1:] > running_max_end[:-1])
        )
        return sorted(
            np.column_stack(
                [
                    rows[group_starts],
                    item_ids[group_starts],
                    low[group_starts],
                    np.maximum.reduceat(high, group_starts),
                ]
            ).tolist()
        )

    def _short_candidates(
        self, normalized: _NormalizedTexts
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item id, implied item start) for each exact occurrence of a piece of a short item."""
        keys = np.zeros(len(normalized.codes) + 1, np.uint64)
        for length in range(1, max(map(len, self.pieces)) + 1):
            keys = mix64(keys[:-1] + normalized.codes[length - 1 :])
            hits = np.flatnonzero(np.isin(keys, self.piece_keys))
            for hit, row in zip(
                hits.tolist(), (np.searchsorted(normalized.offsets, hits) - 1).tolist()
            ):
                if row >= 0 and hit + length <= normalized.offsets[row + 1]:
                    for item_id, start in self.pieces.get(
                        normalized.text(hit, hit + length), ()
                    ):
                        yield row, item_id, hit - start

    def _short_matches(
        self, normalized: _NormalizedTexts
    ) -> dict[tuple[int, int], tuple[int, int, int]]:
        """Map (row, short item id) to (edits, start, stop) of the best whole-word match, taking the earliest on ties."""
        is_space = normalized.codes == ord(" ")
        is_break = is_space | (normalized.codes >= _FIRST_UNSPACED)
        is_boundary = np.append(False, is_break[:-1] | is_break[1:])
        is_word_start = (is_boundary & ~is_space).tobytes()
        is_word_end = (is_boundary & ~np.roll(is_space, 1)).tobytes()
        best = {}
        for row, item_id, pos in self._short_candidates(normalized):
            item, max_edits = self.items[item_id], self._max_edits(item_id)
            low, high = max(pos - max_edits, normalized.offsets[row] + 1), min(
                pos + len(item) + max_edits, normalized.offsets[row + 1]
            )
            starts = [
                i
                for i in range(low, min(pos + max_edits + 1, high))
                if is_word_start[i]
            ]
            stops = [
                i
                for i in range(max(pos + len(item) - max_edits, low), high + 1)
                if is_word_end[i]
            ]
            for start, stop in product(starts, stops):
                match = _edit_distance(item, normalized.text(start, stop)), start, stop
                if match[0] <= max_edits:
                    best[row, item_id] = min(match, best.get((row, item_id), match))
        return best

    def matches(self, normalized: _NormalizedTexts, hits: np.ndarray) -> list[Match]:
        """Return the match with the lowest edit distance for each (text, item) pair, taking the earliest on ties."""
        best = self._short_matches(normalized) if self.pieces else {}
        for row, item_id, low, high in self.passages(normalized, hits):
            max_edits = (
                best[row, item_id][0] - 1
                if (row, item_id) in best
                else self._max_edits(item_id)
            )
            if max_edits >= 0 and (
                match := closest_passage(
                    self.items[item_id], normalized.text(low, high), max_edits
                )
            ):
                best[row, item_id] = (match[0], low + match[1], low + match[2])
        return [
            Match(row, item_id, edits, *normalized.given_span(row, *span))
            for (row, item_id), (edits, *span) in best.items()
        ]


class ItemIndex:
    """An in-memory ``IndexBlock`` with enough random walks to reach ``tolerance.recall``."""

    def __init__(
        self,
        items: Sequence[str],
        tolerance: MatchTolerance = MatchTolerance(),
        seed: int = 0,
    ) -> None:
        normalized = _NormalizedTexts(items, _Alphabet())
        self._verifier = ItemVerifier(normalized, tolerance)
        self.walks = 0
        self.reach = 0
        self._tables: list[list[LshTable]] = []
        self.measured_recall: dict[int, float] = {}
        self._repeat_until_recall(normalized, tolerance, np.random.default_rng(seed))

    def tables(self, walk: int) -> list[LshTable]:
        return self._tables[walk]

    def verifier(self) -> ItemVerifier:
        return self._verifier

    def matches(self, texts: Sequence[str]) -> list[Match]:
        return next(search_blocks(texts, [self]))

    def _repeat_until_recall(
        self,
        normalized: _NormalizedTexts,
        tolerance: MatchTolerance,
        rng: np.random.Generator,
    ) -> None:
        """Add walks until recall on edited copies exceeds the target by two standard errors in every length class."""
        items = self._verifier.items
        item_ids = self._verifier.uses[:, 0]
        lengths = self._verifier.window_lengths
        window_ids = counts_to_group_ids(np.diff(self._verifier.use_offsets))
        length_classes = np.array(
            [_length_class(items[item_id]) for item_id in item_ids.tolist()]
        )
        trials = [
            _CalibrationTrial(
                size,
                item_id,
                *_make_edited_copy(items[item_id], tolerance.max_edit_rate, rng),
            )
            for size in np.unique(length_classes).tolist()
            for item_id in rng.choice(
                np.unique(item_ids[length_classes == size]), _TRIALS
            ).tolist()
        ]
        target_recall = min(
            tolerance.recall
            + 2 * math.sqrt(tolerance.recall * (1 - tolerance.recall) / _TRIALS),
            1,
        )
        while pending_classes := sorted({trial.size for trial in trials}):
            if self.walks == _MAX_WALKS:
                raise ValueError(
                    f"{_MAX_WALKS} walks reach a recall of only {self.measured_recall} with {tolerance}"
                )
            tables, pending_windows = [], np.unique(
                window_ids[np.isin(length_classes, pending_classes)]
            )
            for size in np.unique(lengths[pending_windows]).tolist():
                embeddings = self._embedded(
                    normalized, pending_windows[lengths[pending_windows] == size], size
                )
                tables += [
                    build_lsh_table([embeddings], rng) for _ in range(_TABLES_PER_WALK)
                ]
            self._tables.append(tables)
            self.walks, self.reach = self.walks + 1, max(
                self.reach, *(table.reach for table in tables)
            )
            missed = self._missed(trials)
            self.measured_recall |= {
                size: 1 - sum(trial.size == size for trial in missed) / _TRIALS
                for size in pending_classes
            }
            trials = [
                trial
                for trial in missed
                if self.measured_recall[trial.size] < target_recall
            ]

    def _embedded(
        self, normalized: _NormalizedTexts, window_ids: np.ndarray, size: int
    ) -> EmbeddedWindows:
        """Embed the given windows, all of length ``size``, using the next random walk."""
        window_ids = np.repeat(window_ids, PERIOD)
        item_ids, item_offsets = self._verifier.uses[
            self._verifier.use_offsets[window_ids]
        ].T
        phases = np.arange(len(window_ids)) % PERIOD
        starts = normalized.offsets[item_ids] + 1 + item_offsets
        return EmbeddedWindows(
            embed_windows(
                normalized.symbols, starts, phases, get_walk_moves(self.walks), size
            ),
            phases,
            window_ids,
        )

    def _missed(self, trials: Sequence[_CalibrationTrial]) -> list[_CalibrationTrial]:
        """Return the trials for which the latest walk yields no candidate passage covering the entire copy."""
        copies = _NormalizedTexts(
            [trial.before + trial.copy for trial in trials], self._verifier.alphabet
        )
        recalled_rows = set()
        embedder = TextEmbedder(copies.symbols, self.reach)
        hits = np.unique(
            embedder.collisions(embedder.embedded(self.walks - 1), self._tables[-1])
        )
        for row, item_id, low, high in self._verifier.passages(copies, hits):
            covers_start = low <= copies.offsets[row] + 1 + len(trials[row].before)
            if (
                item_id == trials[row].item
                and covers_start
                and high == copies.offsets[row + 1]
            ):
                recalled_rows.add(row)
        return [trial for row, trial in enumerate(trials) if row not in recalled_rows]


def _edit_distance(text: str, other: str) -> int:
    """Return the Levenshtein distance between two short strings."""
    row = list(range(len(other) + 1))
    for i, char in enumerate(text, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def _piece_key(piece: str) -> np.uint64:
    key = np.zeros(1, np.uint64)
    for char in piece:
        key = mix64(key + ord(char))
    return key[0]


def _length_class(item: str) -> int:
    return min(1 << (len(item) * 4 // 5).bit_length() - 1, _LONGEST_CLASS)


def _item_windows(item: str) -> Iterator[tuple[int, int]]:
    """Yield (start, length) of overlapping windows over ``item``. Each adds a chance for a walk to stay aligned."""
    length = min(_length_class(item), _LONGEST_WINDOW)
    valid_starts = range(1, len(item) - length + 1)
    word_starts = [
        0,
        *(
            pos
            for pos in valid_starts
            if item[pos - 1] == " " or ord(item[pos]) >= _FIRST_UNSPACED
        ),
    ]
    last_start_by_bucket = {8 * pos // length: pos for pos in word_starts}
    return (
        (start, length)
        for start in sorted({*word_starts[:2], *last_start_by_bucket.values()})
    )


def _make_edited_copy(
    item: str, edit_rate: float, rng: np.random.Generator
) -> tuple[str, str]:
    """Return a short filler prefix and ``item`` with one insertion, substitution or deletion per equal-sized segment.

    Evenly spread edits leave no long substring intact, which makes the copy harder to match than with random positions.
    """
    chars = list(item)
    num_edits = int(edit_rate * len(item))
    boundaries = np.linspace(0, len(item), num_edits + 1).astype(np.int64)
    positions = rng.integers(boundaries[:-1], boundaries[1:]).tolist()
    for pos, (edit_type, source_pos) in zip(
        positions, rng.integers([3, len(item)], size=(num_edits, 2)).tolist()
    ):
        new_char = next(
            char
            for char in (item[source_pos], "x", "y")
            if char not in (" ", item[pos])
        )
        chars[pos] = (new_char + item[pos], new_char, "")[edit_type]
    return (
        f"{item.replace(' ', '')[::-1][: rng.integers(1, 8)]} ",
        "".join(chars).strip(),
    )
