"""Operators on published bars: time rollups, liquidity ranking and data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    to_date,
    unix_date,
)

from barloom.functions.numbers import PRICE_TOLERANCE, finite_or_null
from barloom.functions.text import (
    all_matching_labels,
    any_rule_matches,
    isin_large_list,
)
from barloom.functions.times import floor_to_five_minutes
from barloom.operators.calendars import TradingCalendar
from barloom.operators.ordered import top_n_per_key
from barloom.schemas import BAR_KEY, INSTRUMENT_KEY, INSTRUMENT_DAY_KEY, PRICE_COLUMNS
from barloom.session import few_values


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by key. Published rows with the same key are identical, so any of them can be kept."""
    return bars.dropDuplicates(BAR_KEY)


def deduplicate_bars_by_day(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and add ``trade_date``. Duplicates are dropped before the shuffle, so they cannot skew a day."""
    return distinct_bars(bars).withColumn("trade_date", to_date("timestamp"))


def bars_around(bars: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``bars`` to the symbols and overall date range of ``keys``, using predicate pushdown.

    Parquet can then skip row groups that contain none of the symbols. If there are too many symbols, ``bars`` is
    returned unfiltered.
    """
    epoch_day = unix_date(to_date("timestamp"))
    spans = few_values(
        keys.groupBy("symbol").agg(
            struct("symbol", F.min(epoch_day), F.max(epoch_day)).alias("span")
        ),
        "span",
    )
    if not spans:
        return bars if spans is None else bars.limit(0)
    symbols, first_days, last_days = zip(*spans)
    start, stop = (
        date_from_unix_date(lit(day)).cast("timestamp_ntz")
        for day in (min(first_days), max(last_days) + 1)
    )
    return bars.where(
        isin_large_list("symbol", symbols) & col("timestamp").between(start, stop)
    )


def nullify_non_finite(
    bars: DataFrame, columns: Sequence[str] = (*PRICE_COLUMNS, "turnover")
) -> DataFrame:
    """Replace NaN and infinite values in ``columns`` with null."""
    return bars.withColumns({name: finite_or_null(col(name)) for name in columns})


def rollup_aggregates(
    time_col: str = "timestamp", sum_cols: Sequence[str] = ("volume", "turnover")
) -> list[Column]:
    """Return the OHLCV aggregates that roll deduplicated bars up into one bar. Null values are ignored."""
    return [
        expr(f"min_by(open, {time_col}) FILTER (WHERE open IS NOT NULL) AS open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        expr(f"max_by(close, {time_col}) FILTER (WHERE close IS NOT NULL) AS close"),
        *(F.sum(name).alias(name) for name in sum_cols),
        count("*").alias("bars"),
    ]


def _roll_up_bars(bars: DataFrame, *intraday_keys: Column) -> DataFrame:
    return (
        nullify_non_finite(deduplicate_bars_by_day(bars))
        .groupBy(*INSTRUMENT_DAY_KEY, *intraday_keys)
        .agg(*rollup_aggregates())
    )


def five_minute_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per instrument and five-minute ``window_start``. Empty windows are not filled."""
    return _roll_up_bars(
        bars, floor_to_five_minutes("timestamp").alias("window_start")
    ).drop("trade_date")


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per instrument and ``trade_date`` with trades."""
    return _roll_up_bars(bars)


def select_most_liquid(bars: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` instruments per exchange by minutes traded, breaking ties by volume, then symbol."""
    activity = (
        deduplicate_bars_by_day(bars)
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            count("*").alias("bars"),
            expr("count_if(volume > 0) AS traded_minutes"),
            expr("sum(greatest(volume, 0)) AS total_volume"),
        )
    )
    sort_order = [desc("traded_minutes"), desc("total_volume"), "symbol"]
    return top_n_per_key(activity, ["exchange"], sort_order, top_n, "place").selectExpr(
        "exchange", "bigint(place)", "symbol", "bars", "traded_minutes", "total_volume"
    )


def find_implausible_bars(bars: DataFrame) -> DataFrame:
    """Return bars that fail a plausibility rule, listing the failed rules in ``faults``. Only these bars are shuffled."""
    rules = {
        "missing_price": expr(
            " OR ".join(f"{price} IS NULL" for price in PRICE_COLUMNS)
        ),
        "nonpositive_price": least(*PRICE_COLUMNS) <= 0,
        "high_too_low": greatest(*PRICE_COLUMNS) - col("high") > PRICE_TOLERANCE,
        "low_too_high": col("low") - least(*PRICE_COLUMNS) > PRICE_TOLERANCE,
        "bad_volume": expr("volume IS NULL OR volume < 0"),
        "bad_turnover": expr("turnover IS NULL OR turnover < 0"),
    }
    invalid_bars = nullify_non_finite(bars).where(any_rule_matches(rules.values()))
    return distinct_bars(invalid_bars).select(
        *BAR_KEY, all_matching_labels(rules).alias("faults")
    )


def find_unscheduled_days(
    bars: DataFrame, listings: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return the days that have bars although the instrument was not listed or the market was closed."""
    trade_date = col("trade_date")
    return (
        deduplicate_bars_by_day(bars.select(*BAR_KEY))
        .groupBy(*INSTRUMENT_DAY_KEY)
        .agg(count("*").alias("bars"))
        .join(listings, INSTRUMENT_KEY, "left")
        .select(
            *INSTRUMENT_KEY,
            trade_date,
            expr("(trade_date < listing_date) IS TRUE AS before_listing"),
            expr("(trade_date > delisting_date) IS TRUE AS after_delisting"),
            (~calendar.contains(trade_date) if calendar else lit(False)).alias(
                "off_calendar"
            ),
            "bars",
        )
        .where("before_listing OR after_delisting OR off_calendar")
    )
