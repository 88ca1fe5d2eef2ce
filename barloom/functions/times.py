"""Dates, market times and the minutes of a trading session.

Market times carry no zone. ``date_format`` and ``date_trunc`` are avoided throughout, because they pass through
the session's zone and shift times that fall into one of its daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_part,
    expr,
    hour,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    when,
    window,
)

from barloom.functions.text import extract_digits, matches

# A session runs from 09:30 to 11:30 and from 13:01 to 15:00, ends included. Values are minutes after midnight.
MORNING_OPEN = 9 * 60 + 30
MORNING_CLOSE = 11 * 60 + 30
AFTERNOON_OPEN = 13 * 60 + 1
AFTERNOON_CLOSE = 15 * 60
MORNING_MINUTES = MORNING_CLOSE - MORNING_OPEN + 1
SESSION_MINUTES = MORNING_MINUTES + AFTERNOON_CLOSE - AFTERNOON_OPEN + 1

_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def _try_parse(text: Column, pattern: str, iso_form: str, data_type: str) -> Column:
    return when(
        matches(text, pattern),
        regexp_replace(text, pattern, iso_form).try_cast(data_type),
    )


def loose_date(text: Column | str) -> Column:
    """The first eight digits of ``text`` read as yyyyMMdd; null if there are fewer or the date is impossible."""
    return _try_parse(
        extract_digits(text), f"({_YEAR_PATTERN})(..)(..).*", "$1-$2-$3", "date"
    )


def parse_range_bound(text: Column | str, *, is_end: bool) -> Column:
    """A time given as 14 digits, or as 8 that stand for the day's first or last second; null otherwise."""
    given = extract_digits(text)
    full = concat(
        given, when(length(given) == 8, "235959" if is_end else "000000").otherwise("")
    )
    return _try_parse(
        full,
        f"({_YEAR_PATTERN})(..)(..)(..)(..)(..)",
        "$1-$2-$3 $4:$5:$6",
        "timestamp_ntz",
    )


def strict_time(text: Column) -> Column:
    """A real time written exactly as ``yyyy-MM-dd HH:mm:ss``; null otherwise."""
    return when(
        matches(text, rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d"),
        text.try_cast("timestamp_ntz"),
    )


def format_timestamp(time: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``."""
    return substring(time.cast("string"), 1, 19)


def compact_time(time: Column) -> Column:
    """``yyyyMMddHHmmss``."""
    return extract_digits(format_timestamp(time))


def format_compact_date(time: Column) -> Column:
    """``yyyyMMdd``."""
    return replace(time.cast("date").cast("string"), lit("-"))


def day_start(day: Column) -> Column:
    return day.cast("date").cast("timestamp_ntz")


def day_end(day: Column) -> Column:
    """23:59:59 of ``day``."""
    return day_start(day) + expr("INTERVAL '23:59:59' HOUR TO SECOND")


def timestamp_at_minute(day: Column, minute_of_day: Column | int) -> Column:
    return day_start(day) + expr("INTERVAL 1 MINUTE") * minute_of_day


def floor_to_five_minutes(time: Column | str) -> Column:
    """The start of the five clock minutes that hold ``time``."""
    return window(time, "5 minutes")["start"]


def session_slot(time: Column | str) -> Column:
    """The place of ``time`` among the session's minutes, from 0; null unless it is exactly on one."""
    minute = hour(time) * 60 + F.minute(time)
    return (
        when(date_part(lit("SECONDS"), time) != 0, None)
        .when(minute.between(MORNING_OPEN, MORNING_CLOSE), minute - MORNING_OPEN)
        .when(
            minute.between(AFTERNOON_OPEN, AFTERNOON_CLOSE),
            minute - (AFTERNOON_OPEN - MORNING_MINUTES),
        )
    )


def slot_to_timestamp(day: Column, slot: Column) -> Column:
    """The inverse of ``session_slot`` on a given day."""
    shift = when(slot < MORNING_MINUTES, MORNING_OPEN).otherwise(
        AFTERNOON_OPEN - MORNING_MINUTES
    )
    return timestamp_at_minute(day, slot + shift)
