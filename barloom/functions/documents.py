"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content, so a corrupt file could parse as valid.
Wrapping the input as the first element of a two-element array forces them to consume all of it. The second element
is a sentinel with a random key, so the input cannot forge it and close the array itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from barloom.functions.text import matches

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Casting to an empty struct skips value conversion, which is much faster when elements are only counted.
_EMPTY_STRUCT_TYPE = "struct<>"
_SENTINEL_KEY = f"end_{uuid.uuid4().hex}"
_SENTINEL_ITEM = f'{{"{_SENTINEL_KEY}":true}}'
_JSON_SEGMENT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^"]++'


def _wrap_with_sentinel(text: Column | str) -> Column:
    return concat(lit("["), text, lit(f"\n,{_SENTINEL_ITEM}]"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return transform(array(value), func)[0]


def parse_json_object(text: Column | str, fields: str) -> Column:
    """Parse ``fields`` of a JSON object into a struct. Return null unless ``text`` is exactly one complete object."""
    # Validate the syntax without selecting any data fields, because Spark tolerates errors in fields it converts.
    items = from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{_SENTINEL_KEY}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    is_object = _evaluate_once(
        items, lambda pair: get(pair, 1)[_SENTINEL_KEY] & get(pair, 0).isNotNull()
    )
    return when(is_object, from_json(text, f"struct<{fields}>"))


def parse_json_variant(text: Column | str) -> Column:
    """Parse ``text`` as a variant. Return null unless it is exactly one complete JSON value with no duplicate keys."""

    def unwrap_value(items: Column) -> Column:
        has_sentinel = try_variant_get(items, f"$[1].{_SENTINEL_KEY}", "boolean")
        return when(has_sentinel, try_variant_get(items, "$[0]", "variant"))

    return _evaluate_once(try_parse_json(_wrap_with_sentinel(text)), unwrap_value)


def parse_json_arrays(text: Column | str) -> Column:
    """Parse like ``parse_json_variant`` but tolerate duplicate keys, for callers that only read even-length arrays.

    Variants cannot hold duplicate keys, so if the input has any, every object is rewritten as an odd-length array.
    """

    def rewrite_objects_as_arrays(segment: Column) -> Column:
        with_open_brackets = replace(
            regexp_replace(segment, r"\{\s*\}", "[0]"), lit("{"), lit("[0,")
        )
        return when(segment.startswith('"'), segment).otherwise(
            translate(with_open_brackets, ":}", ",]")
        )

    items = from_json(_wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS)
    rewritten = array_join(
        transform(
            regexp_extract_all(text, lit(_JSON_SEGMENT_PATTERN), 0),
            rewrite_objects_as_arrays,
        ),
        "",
    )
    return coalesce(
        parse_json_variant(text),
        when(get(items, 1).contains(_SENTINEL_KEY), parse_json_variant(rewritten)),
    )


def json_length(value: Column) -> Column:
    """Return the length of a variant array, or null if the variant is not an array."""
    return array_size(value.try_cast(f"array<{_EMPTY_STRUCT_TYPE}>"))


def json_item_lengths(value: Column) -> Column:
    """Return the ``json_length`` of each element of a variant array, or null if the variant is not an array."""
    return transform(
        value.try_cast(f"array<array<{_EMPTY_STRUCT_TYPE}>>"),
        lambda item: array_size(item),
    )


def json_item_strings(value: Column) -> Column:
    """Return the ``json_string`` of each element of a variant array, or null if the variant is not an array."""
    return value.try_cast("array<binary>").cast("array<string>")


def json_string(value: Column) -> Column:
    """Return the value of a variant holding a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_count(value: Column) -> Column:
    """Cast a variant holding a JSON integer or a string of ASCII digits to bigint. Return null for other values."""
    is_count = (schema_of_variant(value) == "BIGINT") | matches(
        json_string(value), "[0-9]+"
    )
    return when(is_count, value.try_cast("bigint"))
