"""Fill-in-the-middle (FIM) training examples: move a span of each document to its end.

Based on Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Documents are split at
the boundaries of units such as words. The ``regex`` library captures every repetition of a group, so a single full
match of ``(unit)*`` yields all unit end offsets, and from those the unit count and both split points. The Python UDF
returns only these three integers: slicing, concatenation and restoration use built-in Spark functions, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    left,
    lit,
    make_valid_utf8,
    struct,
    substr,
    substring_index,
    when,
)

from barloom.llm.draws import seeded_draws
from barloom.operators.columns import with_columns_evaluated_once

# Units are never split. A word includes its leading ASCII whitespace, and a line includes its trailing newline.
UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s:.)",
}
PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# A regex match uses about 300 bytes per unit, so longer texts are matched in chunks that end on unit boundaries.
_MATCH_CHARS = 1 << 20


@dataclass(frozen=True)
class InfillingSpec:
    """FIM settings: transform ``percent`` of the documents, ``suffix_first_percent`` of those in suffix-first order.

    The ``*_mark`` fields are the sentinel tokens inserted before the prefix, suffix and middle.
    """

    seed: int = 0
    percent: int = 50
    suffix_first_percent: int = 50
    unit: str = "word"
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(
                f"the unit must be one of {', '.join(UNIT_PATTERNS)}, not {self.unit!r}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("percentages must lie between 0 and 100")
        has_nesting = any(
            inner in outer for inner, outer in permutations(self.marks, 2)
        )
        has_overlap = any(
            a.endswith(b[:n])
            for a, b in product(self.marks, repeat=2)
            for n in range(1, len(b))
        )
        if has_nesting or has_overlap:
            raise ValueError(
                "no mark may hold or overlap a mark, or else a text could not be restored"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


class UnitMatcher:
    """Finds word, line or character boundaries in text."""

    def __init__(self, unit: str, match_chars: int = _MATCH_CHARS) -> None:
        self.one = regex.compile(UNIT_PATTERNS[unit])
        self.repeated = regex.compile(f"({UNIT_PATTERNS[unit]})*")
        self.match_chars = match_chars

    def ends(self, text: str) -> list[int] | np.ndarray:
        """Return the exclusive end offset of each unit, in code points."""
        if len(text) <= self.match_chars:
            return self.repeated.fullmatch(text).ends(1)
        chunk_offsets, start = [], 0
        while start < len(text):
            stop = self.one.match(
                text, min(start + self.match_chars, len(text)) - 1
            ).end()
            chunk_offsets.append(
                np.array(self.repeated.fullmatch(text, start, stop).ends(1), np.int32)
            )
            start = stop
        return np.concatenate(chunk_offsets)


def _choose_split_points(
    text: Column, first_draw: Column, second_draw: Column, unit: str
) -> Column:
    """Return a struct of the unit count (``units``) and the ``start`` and ``stop`` offsets of the middle span."""

    @arrow_udf("units bigint, start bigint, stop bigint")
    def compute_split_offsets(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        matcher = UnitMatcher(unit)
        result = np.zeros((3, len(texts)), np.int64)
        for row, (value, *draws) in enumerate(
            zip(texts, first_draws.to_pylist(), second_draws.to_pylist())
        ):
            end_offsets = matcher.ends(value.as_py())
            split_indices = sorted(draw % (len(end_offsets) + 1) for draw in draws)
            result[:, row] = len(end_offsets), *(
                idx and end_offsets[idx - 1] for idx in split_indices
            )
        return pa.StructArray.from_arrays(list(result), ["units", "start", "stop"])

    return compute_split_offsets(text, first_draw, second_draw)


def fill_in_middle(
    docs_df: DataFrame, spec: InfillingSpec = InfillingSpec()
) -> DataFrame:
    """Apply FIM, adding ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the training text ``output``.

    ``form`` is 'psm' (prefix, suffix, middle), 'spm' or 'plain'. For plain rows, ``output`` is the input text and both
    lengths are null. The form and split points depend only on the seed, ``doc_id`` and ``text``, so they are
    deterministic across runs and duplicate rows. Any segment may be empty; equal split points give an empty middle.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows stay plain if the text is empty or
    contains a sentinel token, or if ``doc_id`` is null. Texts are never truncated. All rows and input columns are
    preserved, except that columns with the names above are overwritten. Empty input produces empty output.
    """
    text = make_valid_utf8(coalesce("text", lit("")))
    df = docs_df.select(
        struct("*").alias("row"),
        text.alias("text"),
        seeded_draws(spec.seed, "doc_id").alias("draws"),
    )
    text = col("text")
    draws = col("draws")
    start = col("cuts.start")
    stop = col("cuts.stop")

    is_selected = (text != "") & (draws[2] % 100 < spec.percent)
    for sentinel in spec.marks:
        is_selected &= ~text.contains(sentinel)
    fim_order = when(
        draws[3] % 100 < spec.suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    split_points = _choose_split_points(
        text, *(coalesce(draws[i], lit(0)) for i in (0, 1)), spec.unit
    )
    df = df.select(
        "row",
        "text",
        when(is_selected, fim_order).otherwise(PLAIN).alias("form"),
        split_points.alias("cuts"),
    )

    form = col("form")
    prefix = lit(spec.prefix_mark), left(text, start)
    middle = lit(spec.middle_mark), substr(text, start + 1, stop - start)
    suffix = lit(spec.suffix_mark), substr(text, stop + 1)
    output = (
        when(form == PREFIX_FIRST, concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    new_cols = {
        "n_units": col("cuts.units"),
        "form": form,
        "prefix_chars": when(form != PLAIN, start),
        "middle_chars": when(form != PLAIN, stop - start),
        "output": col("output"),
    }
    passthrough_cols = (
        col("row")[name].alias(name) for name in docs_df.drop(*new_cols).columns
    )
    return with_columns_evaluated_once(df, output=output).select(
        *passthrough_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def restore_text(
    output: Column, form: Column, spec: InfillingSpec = InfillingSpec()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns produced by ``fill_in_middle``."""

    def extract_segment(sentinel: str, next_sentinel: str | None = None) -> Column:
        remainder = substring_index(output, sentinel, -1)
        return (
            substring_index(remainder, next_sentinel, 1) if next_sentinel else remainder
        )

    prefix, suffix, middle = spec.marks
    return (
        when(
            form == PREFIX_FIRST,
            concat(
                extract_segment(prefix, suffix),
                extract_segment(middle),
                extract_segment(suffix, middle),
            ),
        )
        .when(
            form == SUFFIX_FIRST,
            concat(
                extract_segment(prefix, middle),
                extract_segment(middle),
                extract_segment(suffix, prefix),
            ),
        )
        .otherwise(output)
    )
