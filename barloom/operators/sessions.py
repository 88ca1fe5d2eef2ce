"""Intraday coverage of trading sessions.

Each instrument's minutes on a day are stored as a bitmap across a few integer columns. Bitwise OR is idempotent,
so a whole day is pre-aggregated to one row before the shuffle and the bars need no deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    lpad,
    reverse,
    substring,
    to_date,
)

from barloom.functions.times import (
    AFTERNOON_CLOSE,
    SESSION_MINUTES,
    timestamp_at_minute,
    session_slot,
    slot_to_timestamp,
)
from barloom.operators.coverage import snapshot_end
from barloom.schemas import INSTRUMENT_KEY, INSTRUMENT_DAY_KEY

_BITMAP_COLUMNS = [f"word{index}" for index in range((SESSION_MINUTES + 63) // 64)]


def _with_session_slot(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {"trade_date": to_date("timestamp"), "slot": session_slot("timestamp")}
    )


def _minute_bitmap_aggregates() -> list[Column]:
    return [
        expr(
            f"bit_or(if(slot div 64 = {index}, shiftleft(1L, slot % 64), 0L)) AS {word}"
        )
        for index, word in enumerate(_BITMAP_COLUMNS)
    ]


def compute_session_completeness(bars: DataFrame) -> DataFrame:
    """Count in-session and off-session bars per instrument and day, and flag a last day that ends before the close."""
    trade_date = col("trade_date")
    is_partial_last_day = (trade_date == snapshot_end(bars)) & (
        col("last_timestamp") < timestamp_at_minute(trade_date, AFTERNOON_CLOSE)
    )
    return (
        _with_session_slot(bars)
        .groupBy(
            *INSTRUMENT_DAY_KEY,
            expr("if(slot IS NULL, timestamp, NULL) AS off_session_time"),
        )
        .agg(
            *_minute_bitmap_aggregates(),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .withColumn(
            "minutes",
            expr(" + ".join(f"bit_count({word})" for word in _BITMAP_COLUMNS)),
        )
        .groupBy(*INSTRUMENT_DAY_KEY)
        .agg(
            F.sum("minutes").alias("session_bars"),
            count("off_session_time").alias("off_session_bars"),
            (SESSION_MINUTES - F.sum("minutes")).alias("missing_minutes"),
            F.min("first").alias("first_timestamp"),
            F.max("last").alias("last_timestamp"),
        )
        .withColumn("partial_last_day", is_partial_last_day)
    )


def find_intraday_gaps(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive missing session minutes, on days when the instrument has at least one bar."""
    # One byte per minute, '1' where a bar exists. A sentinel '1' is added at each end to bound leading and trailing gaps.
    bits = substring(
        concat(*(reverse(lpad(F.bin(word), 64, "0")) for word in _BITMAP_COLUMNS)),
        1,
        SESSION_MINUTES,
    )
    trade_date = col("trade_date")
    slot = col("slot")
    return (
        _with_session_slot(bars)
        .groupBy(*INSTRUMENT_DAY_KEY)
        .agg(*_minute_bitmap_aggregates())
        .select(
            *INSTRUMENT_DAY_KEY,
            concat(lit("1"), bits, lit("1")).cast("binary").alias("bits"),
        )
        .selectExpr("*", f"explode(sequence(0, {SESSION_MINUTES - 1})) AS slot")
        .where("substring(bits, slot + 1, 2) = binary('10')")
        .withColumn(
            "minutes", expr("bigint(instr(string(substring(bits, slot + 2)), '1') - 1)")
        )
        .select(
            *INSTRUMENT_KEY,
            slot_to_timestamp(trade_date, slot).alias("gap_start"),
            slot_to_timestamp(trade_date, slot + col("minutes") - 1).alias("gap_end"),
            "minutes",
        )
    )
