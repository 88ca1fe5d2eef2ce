"""Path helpers for the store layout. Paths are relative to the store root.

::

    raw/1min/ASSET/SYMBOL_EXCHANGE/bars_LABEL.parquet      bars from one export of one instrument
    raw/1min/ASSET/SYMBOL_EXCHANGE/_LABEL_complete.json    its receipt (completion marker)
    legacy/1min/...                                        the same layout, for legacy readers

LABEL is the exported time range, ``yyyyMMddHHmmss_yyyyMMddHHmmss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    forall,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    split,
    substring_index,
    when,
)

from barloom.functions.text import matches
from barloom.functions.times import compact_time

RAW_ROOT = "raw/1min"
LEGACY_ROOT = "legacy/1min"
PUBLIC_ROOT = "public"
# Matches the version names of outputs that are fully replaced on each write.
VERSION_NAME_PATTERN = "[0-9]{8}_[0-9]{6}_[0-9]{6}"

_RAW_FILE_PATTERN = r"(?s)\A(.*/)?bars_([^/]+)\.parquet\z"
_RECEIPT_PATTERN = r"(?s)\A(.*/)?_([^/]+)_complete\.json\z"


def range_label(start: Column, end: Column) -> Column:
    return concat(compact_time(start), lit("_"), compact_time(end))


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def safe_name(name: Column) -> Column:
    """Return ``name`` if it is a safe file name, otherwise its SHA-256 hash.

    Names come from input data, so this guards against path traversal, names that Spark treats as hidden, and names
    that exceed the file name length limit.
    """
    return when(matches(name, "[A-Za-z0-9][A-Za-z0-9_.-]{0,199}"), name).otherwise(
        sha2(name, 256)
    )


def is_safe_relative_path(path: Column) -> Column:
    """Return whether a relative path is safe to use: no segment is empty, ``.``, ``..``, too long or contains NUL."""
    return forall(
        split(path, "/"),
        lambda name: ~name.rlike(r"\A\.{0,2}\z|\x00") & (octet_length(name) < 256),
    )


def instrument_folder_name(code: Column | str) -> Column:
    """Convert a code to ``SYMBOL_EXCHANGE`` by replacing its last dot with an underscore."""
    return regexp_replace(code, r"\.(?=[^.]*\z)", "_")


def instrument_folder(root: str, asset: Column, code: Column) -> Column:
    return concat_ws(
        "/", lit(root), safe_name(asset), safe_name(instrument_folder_name(code))
    )


def raw_file_path(asset: Column, code: Column, label: Column) -> Column:
    return concat(
        instrument_folder(RAW_ROOT, asset, code), lit("/bars_"), label, lit(".parquet")
    )


def receipt_path_for(raw_file: Column) -> Column:
    """Return the receipt path for a raw file, or null if the file name doesn't match the expected pattern."""
    return when(
        raw_file.rlike(_RAW_FILE_PATTERN),
        regexp_replace(raw_file, _RAW_FILE_PATTERN, "$1_$2_complete.json"),
    )


def raw_file_of(receipt: Column) -> Column:
    """Return the raw file path for a receipt, or null if the receipt name doesn't match the expected pattern."""
    return when(
        receipt.rlike(_RECEIPT_PATTERN),
        regexp_replace(receipt, _RECEIPT_PATTERN, "$1bars_$2.parquet"),
    )


def path_sort_key(path: Column | str) -> Column:
    """Return a key that sorts paths segment by segment, so that ``a/x`` precedes ``a-b/x``."""
    return replace(path, lit("/"), lit("\0"))
