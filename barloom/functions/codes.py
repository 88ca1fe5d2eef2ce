"""Parsing and validation of instrument codes: six digits, a dot and an exchange, e.g. ``600000.SH``."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    substring_index,
    try_element_at,
    upper,
    when,
)

from barloom.functions.text import extract_group, matches, trimmed

# Supported exchanges, and their aliases in instrument lists and folder names.
EXCHANGES = ("SH", "SZ", "BJ")
EXCHANGE_ALIASES = {"SSE": "SH", "SHSE": "SH", "SZSE": "SZ", "BSE": "BJ"}


def resolve_exchange_alias(exchange: Column) -> Column:
    """Map an uppercase exchange alias to its canonical name. Unknown names are returned unchanged."""
    aliases = create_map(*map(lit, chain.from_iterable(EXCHANGE_ALIASES.items())))
    return coalesce(try_element_at(aliases, exchange), exchange)


def normalize_exchange(exchange: Column | str) -> Column:
    return resolve_exchange_alias(upper(trimmed(exchange)))


def make_code(
    symbol: Column | str = "symbol", exchange: Column | str = "exchange"
) -> Column:
    return concat(symbol, lit("."), exchange)


def extract_symbol(code: Column | str) -> Column:
    """Return the substring before the first dot, or the whole string if there is no dot."""
    return substring_index(code, ".", 1)


def extract_exchange(code: Column | str) -> Column:
    """Return the substring after the last dot, or the whole string if there is no dot."""
    return substring_index(code, ".", -1)


def is_canonical(code: Column | str) -> Column:
    """Return whether ``code`` is valid without normalization."""
    return matches(code, rf"[0-9]{{6}}\.(?:{'|'.join(EXCHANGES)})")


def canonical_code(code: Column | str) -> Column:
    """Normalize whitespace, case and exchange aliases in ``code``. Return null if it is malformed or unsupported."""
    exchange = normalize_exchange(extract_exchange(code))
    return when(
        exchange.isin(*EXCHANGES),
        make_code(extract_group(trimmed(code), r"([0-9]{6})\.[^.]*"), exchange),
    )
