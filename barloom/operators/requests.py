"""Validate JSON request files and build the bar data for their responses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_diff,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    to_date,
    upper,
)

from barloom.functions.codes import make_code, extract_exchange, extract_symbol
from barloom.functions.documents import parse_json_object
from barloom.functions.text import first_matching_label, matches, null_if_empty, trimmed
from barloom.functions.times import (
    day_end,
    day_start,
    floor_to_five_minutes,
    parse_range_bound,
)
from barloom.operators.bars import distinct_bars, rollup_aggregates, nullify_non_finite
from barloom.operators.columns import with_columns_evaluated_once
from barloom.operators.ordered import count_in_ranges
from barloom.schemas import INSTRUMENT_KEY, PRICE_COLUMNS
from barloom.session import broadcast_if_small, materialize

# Validation rules for request fields.
ID_PATTERN = "[A-Za-z0-9_.-]{1,120}"
CODE_PATTERN = r"[A-Z0-9_]+\.[A-Z0-9]+"
PERIODS = ("1m", "5m", "1d")
NON_HISTORY_ACTIONS = ("ping", "status", "universe")
MAX_SPAN_DAYS = 370

SLICE_KEY = [*INSTRUMENT_KEY, "day", "period", "from_time", "to_time"]
RESPONSE_COLUMNS = ["trade_time", *PRICE_COLUMNS, "volume", "amount"]
_FIELDS = "id: string, action: string, code: string, period: string, start: string, end: string, sector: string"


def _get_field(name: str) -> Column:
    return trimmed(null_if_empty(col("fields")[name]))


def is_request_name(column: str = "file_name") -> Column:
    return lower(column).endswith(".json")


def validate_requests(request_files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into a ``verdict`` and normalized fields. Stateless, so it also supports streaming.

    Temporary and partially written files are marked 'skipped': they are not requests yet and get no response.
    """
    requests = with_columns_evaluated_once(
        request_files.withColumn("fields", parse_json_object("body", _FIELDS)),
        is_request=is_request_name() & isnotnull("fields"),
        request_id=coalesce(
            _get_field("id"),
            expr("left(file_name, length(file_name) - length('.json'))"),
        ),
        action=lower(_get_field("action")),
        code=upper(_get_field("code")),
        period=coalesce(lower(_get_field("period")), lit(PERIODS[0])),
        start_time=parse_range_bound(col("fields.start"), is_end=False),
        end_time=parse_range_bound(col("fields.end"), is_end=True),
        sector=coalesce("fields.sector", lit("")),
    )
    span_days = date_diff(to_date("end_time"), to_date("start_time"))
    verdict = first_matching_label(
        {
            "skipped": ~col("is_request"),
            "bad_id": ~matches("request_id", ID_PATTERN),
            "ok": col("action").isin(*NON_HISTORY_ACTIONS),
            "unknown_action": "action IS DISTINCT FROM 'history'",
            "bad_time": span_days.isNull(),
            "bad_code": ~matches("code", CODE_PATTERN).eqNullSafe(True),
            "bad_period": ~col("period").isin(*PERIODS),
            "end_before_start": span_days < 0,
            "too_long": span_days > MAX_SPAN_DAYS,
        },
        "ok",
    )
    has_valid_id = "verdict NOT IN ('skipped', 'bad_id')"
    has_time_range = "verdict IN ('ok', 'too_long') AND action = 'history'"
    return requests.withColumn("verdict", verdict).selectExpr(
        "file_name",
        "verdict",
        *(
            f"if({has_valid_id}, {name}, NULL) AS {name}"
            for name in ("request_id", "action")
        ),
        *(
            f"if({has_time_range}, {name}, NULL) AS {name}"
            for name in ("code", "period", "start_time", "end_time")
        ),
        "if(verdict = 'ok' AND action = 'universe', sector, NULL) AS sector",
        "written_at",
    )


def select_history_requests(requests: DataFrame) -> DataFrame:
    return requests.where("verdict = 'ok' AND action = 'history'")


def slice_requests_by_day(requests: DataFrame) -> DataFrame:
    """Split each valid history request into daily slices, with columns ``file_name`` and ``SLICE_KEY``.

    Most slices cover a full day and are shared by many requests. Each is aggregated once and joined back to its
    requests, so the cost of a frequently requested code scales with bars plus output rows, not bars times requests.
    """
    slices = (
        select_history_requests(requests)
        .selectExpr(
            "*",
            "explode(sequence(0, date_diff(date(end_time), date(start_time)))) AS offset",
        )
        .withColumn("day", expr("date_add(date(start_time), offset)"))
        .select(
            "file_name",
            extract_symbol("code").alias("symbol"),
            extract_exchange("code").alias("exchange"),
            "day",
            "period",
            expr("greatest(start_time, CAST(day AS timestamp_ntz)) AS from_time"),
            expr("least(end_time, CAST(day + 1 AS timestamp_ntz)) AS to_time"),
        )
    )
    return materialize(slices)


def get_slice_bar_keys(slices: DataFrame) -> DataFrame:
    """Return a bar key on each slice's day, which a bar source can use to prune other instruments and times."""
    return slices.selectExpr(*INSTRUMENT_KEY, "from_time AS timestamp")


def aggregate_slice_bars(slices: DataFrame, published_bars: DataFrame) -> DataFrame:
    """Aggregate ``RESPONSE_COLUMNS`` per distinct ``SLICE_KEY``. Unrequested days are dropped before any shuffle."""
    join_key = [*INSTRUMENT_KEY, "day"]
    distinct_slices = broadcast_if_small(slices.select(*SLICE_KEY).distinct())
    minute_bars = distinct_bars(
        published_bars.withColumn("day", to_date("timestamp")).join(
            distinct_slices, join_key, "left_semi"
        )
    )
    trade_time = "CASE period WHEN '1d' THEN CAST(day AS timestamp_ntz) WHEN '5m' THEN window_start ELSE timestamp END"
    return (
        nullify_non_finite(minute_bars)
        .withColumn("window_start", floor_to_five_minutes("timestamp"))
        .join(distinct_slices, join_key)
        .where("timestamp BETWEEN from_time AND to_time")
        .groupBy(*SLICE_KEY, expr(trade_time).alias("trade_time"))
        .agg(*rollup_aggregates())
        .withColumnRenamed("turnover", "amount")
        .select(*SLICE_KEY, *RESPONSE_COLUMNS)
    )


def join_slices_to_requests(slice_results: DataFrame, slices: DataFrame) -> DataFrame:
    """Join each slice's result rows to every request that includes the slice."""
    # Force a sort-merge join: Spark estimates the slices' size from that of the requests and might broadcast them.
    return slice_results.join(slices.hint("merge"), SLICE_KEY)


def get_requested_bars(
    requests: DataFrame, read_bars: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the bars for each valid history request, resampled to the requested period.

    ``read_bars`` takes bar keys and must return at least the published bars for their days. Use
    ``Snapshot.read_days`` for a snapshot, or ``bars_around`` for a plain table.
    """
    slices = slice_requests_by_day(requests)
    return join_slices_to_requests(
        aggregate_slice_bars(slices, read_bars(get_slice_bar_keys(slices))), slices
    ).select(
        "file_name",
        "trade_time",
        make_code().alias("code"),
        "period",
        *RESPONSE_COLUMNS[1:],
    )


def split_request_windows(requests: DataFrame) -> DataFrame:
    """Split 'too_long' requests into consecutive windows of the maximum allowed span."""
    days_per_window = MAX_SPAN_DAYS + 1
    first_day = date_add(
        to_date("start_time"), (col("window_no") * days_per_window).cast("int")
    )
    return (
        requests.where("verdict = 'too_long'")
        .selectExpr(
            "*",
            f"explode(sequence(0L, date_diff(date(end_time), date(start_time)) div {days_per_window})) AS window_no",
        )
        .select(
            "file_name",
            "window_no",
            "code",
            greatest("start_time", day_start(first_day)).alias("window_start"),
            least("end_time", day_end(date_add(first_day, MAX_SPAN_DAYS))).alias(
                "window_end"
            ),
        )
    )


def with_minute_counts(windows: DataFrame, published_bars: DataFrame) -> DataFrame:
    """Add ``minute_bars``, the number of distinct bar times, to each window from ``split_request_windows``."""
    bar_times = published_bars.select(
        make_code().alias("code"), col("timestamp").alias("time")
    )
    ranges = materialize(
        windows.selectExpr("*", "window_start AS start", "window_end AS end")
    )
    requested_bar_times = bar_times.join(
        broadcast_if_small(ranges.select("code")), "code", "left_semi"
    )
    range_counts = count_in_ranges(requested_bar_times, ranges, "code", distinct=True)
    return range_counts.selectExpr(
        *windows.columns, "total - earlier - later AS minute_bars"
    )
