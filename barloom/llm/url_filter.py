"""URL allowlists and blocklists, implemented as a broadcast trie over reversed host labels and path segments.

A lookup takes one step per label and segment regardless of the number of rules, and requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
)

ALLOW, BLOCK = "allow", "block"
# Maximum combined length of all rules. This bounds the size of the trie held by every worker.
MAX_RULE_CHARS = 32 << 20

_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel keys for a host's path trie and for the rules ending at a segment. They cannot collide with string keys.
_PATHS, _RULES = 0, 1


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_trie(rules: Iterable[Rule]) -> dict:
    """Build a nested-dict trie keyed by reversed host labels, then full path segments, then the remaining prefix."""
    trie: dict = {}
    total_chars = 0
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK) or not host or path[:1] not in ("", "/"):
            raise ValueError(f"not a rule: {(verdict, host, path)}")
        host = host.translate(_ASCII_LOWER)
        total_chars += len(host + path)
        if total_chars > MAX_RULE_CHARS:
            raise ValueError(
                f"the rules hold more than {MAX_RULE_CHARS} characters, too many to broadcast"
            )
        *segments, prefix = path.split("/")
        node = trie
        for key in (*reversed(host.split(".")), _PATHS, *segments, _RULES):
            node = node.setdefault(key, {})
        entry = (len(host + path), len(host), verdict, host + path)
        entries_by_prefix = node.setdefault(len(prefix), {})
        entries_by_prefix[prefix] = max(entry, entries_by_prefix.get(prefix, entry))
    return trie


def _find_matching_rules(
    trie: dict, host: str, path: str
) -> Iterator[tuple[int, int, str, str]]:
    """Yield the entry of every matching rule. The greatest tuple has the highest precedence."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for prefix_length, entries_by_prefix in node.get(_RULES, {}).items():
                if entry := entries_by_prefix.get(segment[:prefix_length]):
                    yield entry
            node = node.get(segment)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _URL_PARTS, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, 2)


def apply_url_rules(
    rows: DataFrame, rules: Iterable[Rule], default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (its host and path), and that rule's ``verdict``.

    The longest matching rule takes precedence. Ties go to the longer host, then to the blocking rule. If no rule
    matches, ``rule`` is null and the verdict is ``default``. This includes null URLs and URLs without ``://``, whose
    host and path are empty. Rows are evaluated independently and are not deduplicated. Existing columns with these
    four names are overwritten, and others are preserved. URLs may have any length, and empty input returns no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"not a verdict: {default}")
    trie = rows.sparkSession.sparkContext.broadcast(build_trie(rules))

    @arrow_udf("verdict string, rule string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        best = [
            max(
                _find_matching_rules(trie.value, host, path),
                default=(0, 0, default, None),
            )
            for host, path in urls
        ]
        fields = [
            pa.array([entry[index] for entry in best], pa.string()) for index in (2, 3)
        ]
        return pa.StructArray.from_arrays(fields, ["verdict", "rule"])

    host = url_host(col(url))
    path = url_path(col(url))
    decision = match_rules(host, path)
    return rows.withColumns(
        {
            "host": host,
            "path": path,
            "rule": decision["rule"],
            "verdict": decision["verdict"],
        }
    )
