"""Helpers for adding and validating DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, struct

from barloom.functions.text import null_if_empty


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that they are evaluated only once per row.

    Spark inlines an ordinary column's expression into every filter that references it. Generator output is never
    inlined.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def first_non_empty(df: DataFrame, *names: str) -> Column:
    """Return the first non-empty value among the named columns that exist in ``df``, or '' if there is none."""
    return coalesce(
        *(null_if_empty(name) for name in names if name in df.columns), lit("")
    )


def require_columns(df: DataFrame, names: Iterable[str], dataset_name: str) -> None:
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks the columns {', '.join(missing_columns)}"
        )
