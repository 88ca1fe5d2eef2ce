"""Trading calendar extraction from JSON documents, and trading day arithmetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import Any, NoReturn

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    size,
    transform,
    try_element_at,
    udf,
    unix_date,
    when,
)

from barloom.functions.text import first_matching_label
from barloom.functions.times import loose_date
from barloom.operators.columns import with_columns_evaluated_once


def _reject_json_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not JSON")


def _walk_json(root: Any) -> Iterator[Any]:
    """Yield a parsed JSON value and all its descendants, including object keys, in document order."""
    stack = [root]
    while stack:
        node = stack.pop()
        yield node
        if isinstance(node, list | tuple):
            stack.extend(reversed(node))


def _extract_ascii_text(element: Any) -> str:
    """Join an element's keys, strings and numbers with spaces, dropping non-ASCII characters."""
    return (
        " ".join(node for node in _walk_json(element) if isinstance(node, str))
        .encode("ascii", "ignore")
        .decode()
    )


def _extract_array_texts(body: str | None) -> list[list[str]] | None:
    """Return the text of each element of each array in a JSON document, or None if the JSON is invalid.

    Spark's built-in JSON functions need a schema up front, and the variant type does not preserve key order.
    """
    try:
        root = json.loads(
            body,
            object_pairs_hook=tuple,
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError, RecursionError):
        return None
    return [
        [_extract_ascii_text(element) for element in node]
        for node in _walk_json(root)
        if isinstance(node, list)
    ]


def extract_trading_dates(documents: DataFrame) -> DataFrame:
    """Extract the trading ``dates`` of each document (``file_name``, ``body``), setting ``problem`` if there are none.

    Providers nest their calendars differently, so no schema is assumed. The calendar is the array with the most
    elements that parse as dates. Ties go to the array that starts first in the document.
    """
    arrays = udf(_extract_array_texts, "array<array<string>>", useArrow=True)("body")
    candidates = transform(
        "arrays",
        lambda texts: array_compact(transform(texts, lambda text: loose_date(text))),
    )
    longest = aggregate(
        candidates,
        array().cast("array<date>"),
        lambda acc, dates: when(size(dates) > size(acc), dates).otherwise(acc),
    )
    parsed_documents = with_columns_evaluated_once(
        documents.select("file_name", arrays.alias("arrays")),
        dates=array_distinct(longest),
    )
    problem = first_matching_label(
        {"unreadable": isnull("dates"), "no_dates": size("dates") == 0}
    )
    return parsed_documents.select("file_name", "dates", problem.alias("problem"))


def listed_days(parsed_documents: DataFrame) -> DataFrame:
    """Explode the output of ``extract_trading_dates`` into one row per ``file_name`` and ``cal_date``."""
    return parsed_documents.select("file_name", explode("dates").alias("cal_date"))


class TradingCalendar:
    """A set of trading days, with expressions that count and look up days without a join.

    It stores one integer per distinct date (about 250 a year) regardless of the number of bars or instruments, so
    it is safe to collect to the driver and embed in a query plan.
    """

    def __init__(self, epoch_days: Iterable[int] = ()):
        self.epoch_days = sorted(set(epoch_days))

    @classmethod
    def of(cls, df: DataFrame, date_col: str) -> TradingCalendar:
        """Build a calendar from the distinct dates in ``date_col``."""
        return cls(df.select(collect_set(unix_date(date_col))).first()[0])

    @classmethod
    def from_documents(cls, documents: DataFrame) -> TradingCalendar:
        return cls.of(listed_days(extract_trading_dates(documents)), "cal_date")

    def __len__(self) -> int:
        return len(self.epoch_days)

    def extended_by(self, observed: TradingCalendar) -> TradingCalendar:
        """Return the union of this calendar and ``observed``, truncated after the last observed day.

        A day on which any instrument traded counts as a trading day for all. Observed days alone are not treated as
        a calendar: the result is empty if either input is empty.
        """
        if not self or not observed:
            return TradingCalendar()
        return TradingCalendar(
            day
            for day in self.epoch_days + observed.epoch_days
            if day <= observed.epoch_days[-1]
        )

    def _array(self) -> Column:
        return from_json(lit(json.dumps(self.epoch_days)), "array<int>")

    def day_at(self, index: Column | int) -> Column:
        """Return the trading day at the zero-based ``index``, or null if it is out of range."""
        return date_from_unix_date(get(self._array(), lit(index).cast("int")))

    def first_day(self) -> Column:
        return self.day_at(0)

    def last_day(self) -> Column:
        return self.day_at(len(self) - 1)

    def days_before(self, day: Column) -> Column:
        """Count the trading days before ``day`` using binary search. For a trading day, this equals its index."""
        days, target = self._array(), unix_date(day)
        steps = expr(
            f"array({', '.join(str(1 << power) for power in range(len(self).bit_length(), -1, -1))})"
        )

        def advance(count: Column, step: Column) -> Column:
            return when(
                try_element_at(days, count + step) < target, count + step
            ).otherwise(count)

        return aggregate(steps, lit(0), advance).cast("bigint")

    def days_through(self, day: Column) -> Column:
        """Count the trading days up to and including ``day``."""
        return self.days_before(date_add(day, 1))

    def contains(self, day: Column) -> Column:
        return self.days_through(day) > self.days_before(day)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cal_date`` with its ``day_index``."""
        indexes = spark.range(len(self), numPartitions=1).toDF("day_index")
        return indexes.select(
            self.day_at(col("day_index")).alias("cal_date"), "day_index"
        )
