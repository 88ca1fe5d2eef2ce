"""Document-level features that distinguish prose from low-quality text without using word lists."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    distinct_in_groups,
    flatten_to_bytes,
    group_sums,
    hash_slices,
    counts_to_offsets,
    ranges,
    find_word_bounds,
)

# Character classes, matched by byte. Any other byte is whitespace or part of a non-ASCII character.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "symbol": "\"#$%&'()*+-/<=>@[\\]^_`{|}~",
}
_CHAR_CLASS_MASKS = np.array(
    [
        sum(
            1 << bit
            for bit, chars in enumerate(_CHAR_CLASSES.values())
            if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)
_CHAR_CLASS_BIT = {char_class: 1 << bit for bit, char_class in enumerate(_CHAR_CLASSES)}
# Localized low-quality text is detected from the worst sliding window of this many words.
_WINDOW_WORDS = 32
# Long texts naturally repeat words, so lexical diversity is measured within passages of this many words.
_PASSAGE_WORDS = 256

_WORD_FLAGS = (
    "digit",
    "stop",
    "comma",
    "exclamation",
    "symbol",
    "upper",
    "capitals",
    "short",
    "long",
    "stutter",
)
_WINDOW_FLAGS = ("digit", "exclamation", "symbol", "capitals", "stutter")
FEATURES = (
    "log_words",
    "bytes_per_word",
    "log_words_per_line",
    "distinct_words",
    "distinct_word_pairs",
    "distinct_lines",
    "word_concentration",
    "finished_lines",
    *(f"{flag}_words" for flag in _WORD_FLAGS),
    *(f"worst_{flag}_stretch" for flag in _WINDOW_FLAGS),
)


def _max_flags_per_window(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum number of flagged words in any window of ``_WINDOW_WORDS`` consecutive words."""
    prefix_sums = np.concatenate([[0], np.cumsum(flags)])
    stop = np.minimum(
        np.arange(len(flags)) + _WINDOW_WORDS, np.repeat(offsets[1:], np.diff(offsets))
    )
    counts = np.append(prefix_sums[stop] - prefix_sums[:-1], 0)
    return np.maximum.reduceat(counts, offsets[:-1]) * (np.diff(offsets) > 0)


def _count_distinct_per_passage(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct values in each passage and sum the counts per text."""
    counts = -(-np.diff(offsets) // _PASSAGE_WORDS)
    passage_offsets = np.append(
        np.repeat(offsets[:-1], counts) + ranges(0, counts) * _PASSAGE_WORDS,
        len(values),
    )
    return np.diff(
        distinct_in_groups(values, passage_offsets)[2][counts_to_offsets(counts)]
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Null and empty texts have all-zero features."""
    data, offsets = flatten_to_bytes(texts)
    starts, stops = find_word_bounds(data, offsets)
    word_hashes = hash_slices(data, starts, stops)
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    per_word = 1 / np.maximum(word_counts, 1)
    is_text_start = np.zeros(len(word_hashes) + 1, bool)
    is_text_start[word_offsets] = True
    prev_hashes = np.roll(word_hashes, 1) * ~is_text_start[:-1]

    class_masks = np.bitwise_or.reduceat(_CHAR_CLASS_MASKS[data], starts)
    flags = {
        char_class: class_masks & bit > 0 for char_class, bit in _CHAR_CLASS_BIT.items()
    }
    flags["capitals"] = flags["upper"] & ~flags["lower"] & (stops - starts > 1)
    flags |= {
        "short": stops - starts <= 3,
        "long": stops - starts > 20,
        "stutter": word_hashes == prev_hashes,
    }

    is_line_start = is_text_start[:-1] | changes(
        np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
    )
    line_word_offsets = np.append(np.flatnonzero(is_line_start), len(word_hashes))
    line_offsets = np.searchsorted(line_word_offsets, word_offsets)
    per_line = 1 / np.maximum(np.diff(line_offsets), 1)
    _, term_freqs, term_offsets = distinct_in_groups(word_hashes, word_offsets)

    columns = [
        np.log1p(word_counts),
        np.diff(offsets) * per_word,
        np.log1p(word_counts * per_line),
        _count_distinct_per_passage(word_hashes, word_offsets) * per_word,
        _count_distinct_per_passage(
            word_hashes + prev_hashes * GOLDEN_RATIO_64, word_offsets
        )
        * per_word,
        np.diff(
            distinct_in_groups(
                group_sums(word_hashes, line_word_offsets), line_offsets
            )[2]
        )
        * per_line,
        np.sqrt(group_sums(term_freqs * (term_freqs - 1), term_offsets)) * per_word,
        group_sums(flags["stop"][line_word_offsets[1:] - 1], line_offsets) * per_line,
        *(group_sums(flags[flag], word_offsets) * per_word for flag in _WORD_FLAGS),
        *(_max_flags_per_window(flags[flag], word_offsets) for flag in _WINDOW_FLAGS),
    ]
    return np.column_stack(columns)
