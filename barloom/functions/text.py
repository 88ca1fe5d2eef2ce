"""Helpers for string cleaning, regex matching and rule-based labeling."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    expr,
    lit,
    nullif,
    parse_json,
    regexp_extract,
    regexp_like,
    regexp_replace,
    when,
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITESPACE))


def strip_bom(text: Column | str) -> Column:
    return regexp_replace(text, r"\A\x{FEFF}", "")


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except ASCII digits from ``text``."""
    return regexp_replace(text, "[^0-9]+", "")


def _anchor_pattern(pattern: str) -> str:
    return rf"(?s)\A(?:{pattern})\z"


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``. Unlike ``$``, this doesn't ignore a trailing newline."""
    return regexp_like(text, lit(_anchor_pattern(pattern)))


def extract_group(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from a full match of ``pattern``. Return null if there is no match or it is empty."""
    return null_if_empty(regexp_extract(text, _anchor_pattern(pattern), group))


def string_array(values: Iterable[str]) -> Column:
    """Build an array literal, sent to the JVM as one JSON string. Much faster than ``lit`` for thousands of values."""
    return parse_json(lit(json.dumps(list(values)))).cast("array<string>")


def isin_large_list(col_name: str, values: Iterable[str]) -> Column:
    """Like ``isin``, but send thousands of strings to the JVM as one SQL expression. Supports predicate pushdown."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return expr(f"`{col_name}` IN ({literals})" if literals else "false")


def any_rule_matches(rules: Iterable[Column]) -> Column:
    return reduce(operator.or_, rules, lit(False))


def first_matching_label(
    rules: Mapping[str, Column | str], default: str | None = None
) -> Column:
    """Return the label of the first matching rule. Rules are boolean columns or SQL strings; null counts as false."""
    conditions = {
        label: expr(rule) if isinstance(rule, str) else rule
        for label, rule in rules.items()
    }
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules as an array, in rule order."""
    return array_remove(
        array(*(when(rule, label).otherwise("") for label, rule in rules.items())), ""
    )
