"""Numeric helpers for prices, volumes and unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nanvl, rint, when

from barloom.functions.text import matches

# The provider reports volume in lots; all stored volumes are in shares.
SHARES_PER_LOT = 100
# Prices within this absolute tolerance are treated as equal.
PRICE_TOLERANCE = 1e-7


def nan_as_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for other input, even if a cast accepts it ('NaN', '1d')."""
    pattern = r" *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"
    return when(matches(text, pattern), text.try_cast("double"))


def whole_amount(value: Column) -> Column:
    """``value`` rounded half to even, with null as 0. One beyond 64 bits becomes null, for validation to find."""
    return rint(zero_if_null(value)).try_cast("bigint")


def lots_to_shares(lots: Column) -> Column:
    return whole_amount(lots * SHARES_PER_LOT)


def price_changed(old: Column, new: Column) -> Column:
    """Return whether two prices differ by more than the tolerance. False if either is null or NaN."""
    return coalesce(nan_as_null(F.abs(old - new)) > PRICE_TOLERANCE, lit(False))
