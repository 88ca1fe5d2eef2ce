"""Scan a file listing for sensitive data that must not be published."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, lower, regexp_count, struct

from barloom.functions.numbers import zero_if_null
from barloom.functions.text import any_rule_matches, first_matching_label

# Data vendor names that must not appear in a release.
FORBIDDEN_MARKERS = ("quotebarn",)
# Maximum size of a text file included in full in a listing. Larger files are scanned as chunks with a null size.
MARKER_SCAN_BYTES = 20_000_000

# Sensitive data categories, detected by regex on the text or by file name suffix.
PRIVATE_PATTERNS = {
    "token": r"token *[=:] *[a-z0-9_-]+",
    "account": r"account *[=:] *[a-z0-9_-]+",
    "local_path": r"[a-z]:\\|/home/|/users/",
    "address": r"0x[0-9a-f]{8,}",
    "pid": r"(?<![a-z])pid *= *[0-9]+",
}
PRIVATE_SUFFIXES = {"log": ".log", "receipt": "_complete.json"}


def holds_marker(name: str, markers: Sequence[str]) -> Column:
    return any_rule_matches(lower(name).contains(marker.lower()) for marker in markers)


def find_marker_hits(
    files: DataFrame, markers: Sequence[str] = FORBIDDEN_MARKERS
) -> DataFrame:
    """Return files that contain a marker, ignoring case.

    ``found_in`` gives the first location that matched: the path, Parquet footer or content.
    """
    has_marker = partial(holds_marker, markers=markers)
    is_parquet = lower("path").endswith(".parquet")
    found_in = first_matching_label(
        {
            "path": has_marker("path"),
            "footer": is_parquet & has_marker("footer_meta"),
            "content": ~is_parquet
            & (zero_if_null("size_bytes") <= MARKER_SCAN_BYTES)
            & has_marker("content"),
        }
    )
    return files.select("path", found_in.alias("found_in")).dropna(subset="found_in")


def private_details(files: DataFrame) -> DataFrame:
    """Count sensitive data ``hits`` per file and ``kind``. The matched text is never returned."""

    def count_matches(pattern: str) -> Column:
        return sum(
            zero_if_null(regexp_count(column, lit(f"(?i){pattern}")))
            for column in ("content", "footer_meta")
        )

    hits = {kind: count_matches(pattern) for kind, pattern in PRIVATE_PATTERNS.items()}
    hits |= {
        kind: lower("path").endswith(suffix)
        for kind, suffix in PRIVATE_SUFFIXES.items()
    }
    counts = array(
        *(
            struct(lit(kind).alias("kind"), n.cast("bigint").alias("hits"))
            for kind, n in hits.items()
        )
    )
    return files.select("path", inline(counts)).where("hits > 0")
