"""Validate provider responses, select the final attempt for each task, and parse its payload into raw bars.

A response's ``result`` is JSON of the form ``[code, [time, [field, value, ...], time, [...], ...]]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    exists,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    reverse,
    to_date,
    transform,
    try_variant_get,
    upper,
)

from barloom.functions.documents import (
    parse_json_arrays,
    json_item_lengths,
    json_item_strings,
    json_length,
    json_string,
)
from barloom.functions.numbers import decimal_number, lots_to_shares, whole_amount
from barloom.functions.text import first_matching_label
from barloom.functions.times import (
    MORNING_OPEN,
    timestamp_at_minute,
    format_compact_date,
    strict_time,
)
from barloom.operators.calendars import TradingCalendar
from barloom.operators.columns import with_columns_evaluated_once
from barloom.operators.ordered import top_n_per_key, id_block, latest, numbered
from barloom.schemas import PRICE_COLUMNS, TASK_KEY
from barloom.session import join_lookup, materialize

# Maximum number of retries after a task's first attempt fails.
MAX_RETRIES = 2
# Bar field names in the provider's payload.
FIELDS = [*PRICE_COLUMNS, "volume", "amount"]

_IS_READABLE = "verdict IN ('ok', 'no_bars')"


def _is_in_requested_range(time: Column) -> Column:
    return time.between(col("requested_start"), col("requested_end"))


def _every_other(items: Column | str, start: int) -> Column:
    return F.filter(items, lambda _, index: index % 2 == start)


def check_responses(responses: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each response, row by row. Validates payload structure and times, but not numeric values.

    Also adds ``entry_count`` and, for entries within the requested range, ``inside_rows``, ``bar_count`` (distinct
    times), ``first_bar`` and ``last_bar``. These are only meaningful for the verdicts 'ok' and 'no_bars'.
    """
    document = col("document")
    series = col("series")
    parsed = (
        responses.withColumn("document", parse_json_arrays("result"))
        .withColumn("series", try_variant_get(document, "$[1]", "variant"))
        .withColumn(
            "series", expr("if(is_variant_null(series), parse_json('[]'), series)")
        )
        .withColumns(
            {
                "lengths": json_item_lengths(series),
                "times": transform(
                    _every_other(json_item_strings(series), 0), strict_time
                ),
            }
        )
        .withColumn("inside", F.filter("times", _is_in_requested_range))
    )
    code = json_string(try_variant_get(document, "$[0]", "variant"))
    has_malformed_vector = exists(
        _every_other("lengths", 1), lambda length: ~(length % 2).eqNullSafe(0)
    )
    verdict = first_matching_label(
        {
            "rejected": "accepted IS DISTINCT FROM 1",
            "bad_status": "status IS DISTINCT FROM 0",
            "bad_result": ~json_length(document).eqNullSafe(2),
            "wrong_code": ~upper(code).eqNullSafe(upper("ts_code")),
            "bad_vector": expr("array_size(lengths) % 2 IS DISTINCT FROM 0")
            | has_malformed_vector,
            "bad_time": "exists(times, time -> time IS NULL)",
            "no_bars": "array_size(inside) = 0",
        },
        "ok",
    )
    return with_columns_evaluated_once(
        parsed,
        verdict=verdict,
        entry_count=expr("bigint(array_size(times))"),
        inside_rows=expr("bigint(array_size(inside))"),
        bar_count=expr("bigint(array_size(array_distinct(inside)))"),
        first_bar=array_min("inside"),
        last_bar=array_max("inside"),
    ).drop("document", "series", "lengths", "times", "inside")


def get_response_verdicts(responses: DataFrame) -> DataFrame:
    """Return each response's ``attempt`` number, ``verdict`` and number of ``entries``, without shuffling payloads."""
    attempts = numbered(
        responses.select(*TASK_KEY, "response_id"),
        TASK_KEY,
        ["response_id"],
        id_block("response_id"),
    )
    verdicts = check_responses(responses).select(
        "response_id", "verdict", "entry_count"
    )
    entries_expr = f"if({_IS_READABLE}, entry_count, NULL) AS entries"
    return attempts.join(verdicts, "response_id").selectExpr(
        "response_id", "ts_code", "position + 1 AS attempt", "verdict", entries_expr
    )


def select_counted_attempts(
    checked_responses: DataFrame, retries: int = MAX_RETRIES
) -> DataFrame:
    """Return each task's attempts up to and including its first 'ok', limited to ``retries`` + 1 attempts.

    Adds ``attempt`` and ``is_last``, and drops the payload column.
    """
    if retries < 0:
        raise ValueError("retries must not be negative")
    task_window = Window.partitionBy(*TASK_KEY)
    first_success = expr("min(if(verdict = 'ok', attempt, NULL))").over(task_window)
    return (
        top_n_per_key(
            checked_responses.drop("result"),
            TASK_KEY,
            ["response_id"],
            retries + 1,
            "attempt",
        )
        .withColumn("attempt", col("attempt").cast("bigint"))
        .where(f"attempt <= {retries + 1}")
        .withColumn(
            "last_attempt", coalesce(first_success, F.max("attempt").over(task_window))
        )
        .where("attempt <= last_attempt")
        .selectExpr("* EXCEPT (last_attempt)", "attempt = last_attempt AS is_last")
    )


def select_final_attempts(
    responses: DataFrame, retries: int = MAX_RETRIES
) -> DataFrame:
    """Return one checked response per task: its first 'ok' attempt, or otherwise its last failed attempt."""
    return (
        select_counted_attempts(check_responses(responses), retries)
        .where("is_last")
        .drop("is_last")
    )


def _entries(readable_responses: DataFrame, keep_columns: list[str]) -> DataFrame:
    """Explode well-formed responses into one row per entry, with ``entry_no``, ``trade_time`` and numeric fields.

    Field names are at the even indexes of an entry's vector. If a name is repeated, its last value is used.
    """
    payload_without_code = regexp_replace(
        "result", r'\A\s*\[\s*"(?:[^"\\]|\\.)*+"\s*,', "["
    )
    vectors_json = concat(lit("["), array_join(_every_other("items", 1), ","), lit("]"))
    entries = arrays_zip(
        _every_other("items", 0).alias("time"),
        from_json(vectors_json, "array<array<string>>").alias("vector"),
    )
    field_exprs = (
        f"get(vector, int(size(vector) + 1 - 2 * array_position(names, '{name}'))) AS {name}"
        for name in FIELDS
    )
    return (
        readable_responses.select(
            *keep_columns,
            from_json(payload_without_code, "array<array<string>>")[0].alias("items"),
        )
        .select(*keep_columns, posexplode(entries).alias("entry_no", "entry"))
        .select(
            *keep_columns,
            "entry_no",
            "entry.*",
            reverse(_every_other("entry.vector", 0)).alias("names"),
        )
        .selectExpr(
            *keep_columns,
            "bigint(entry_no)",
            "try_cast(time AS timestamp_ntz) AS trade_time",
            *field_exprs,
        )
        .withColumns({name: decimal_number(col(name)) for name in FIELDS})
    )


def explode_payloads(responses: DataFrame) -> DataFrame:
    """Return one typed row per entry of every readable response, unfiltered and in the provider's units."""
    entries = _entries(
        check_responses(responses).where(_IS_READABLE), ["response_id", "ts_code"]
    )
    return entries.select("response_id", "entry_no", "ts_code", "trade_time", *FIELDS)


def extract_response_bars(
    final_attempts: DataFrame, responses: DataFrame, *keep_columns: str
) -> DataFrame:
    """Extract successful tasks' raw bars in the requested range, keeping the last entry per time, with volume in shares.

    ``keep_columns`` lists extra columns of ``final_attempts`` to pass through. Only successful payloads are parsed.
    """
    # Build the hash table from the narrow side so that payloads are neither sorted nor broadcast.
    successful_attempts = final_attempts.where("verdict = 'ok'").hint("shuffle_hash")
    payloads = responses.select("response_id", "result").join(
        successful_attempts, "response_id"
    )
    entries = _entries(payloads, ["response_id", *TASK_KEY, *keep_columns]).where(
        _is_in_requested_range(col("trade_time"))
    )
    return latest(entries, ["response_id", "trade_time"], ["entry_no"]).select(
        *TASK_KEY,
        "trade_time",
        "open",
        "close",
        "high",
        "low",
        lots_to_shares(col("volume")).alias("vol"),
        whole_amount(col("amount")).alias("amount"),
        format_compact_date(col("trade_time")).alias("trade_date"),
        *keep_columns,
    )


def summarize_retry_rounds(
    final_attempts: DataFrame, retries: int = MAX_RETRIES
) -> DataFrame:
    """Count attempted tasks and their outcomes per retry round. A task is counted in every round until it succeeds."""
    is_success = "verdict = 'ok' AND attempt = round_no"
    return (
        final_attempts.selectExpr(
            "verdict",
            "attempt",
            "bar_count",
            f"explode(sequence(1, if(verdict = 'ok', int(attempt), {retries + 1}))) AS round_no",
        )
        .groupBy("round_no")
        .agg(
            count("*").alias("tried"),
            expr(f"count_if({is_success}) AS succeeded"),
            expr(f"count_if(NOT ({is_success})) AS failed"),
            expr("count_if(round_no > attempt) AS unanswered"),
            expr(f"sum(if({is_success}, bar_count, 0)) AS records"),
        )
    )


def classify_responses(responses: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Label each readable response as empty, out of range, starting late, duplicated or clean."""
    starts_late = calendar.days_before(to_date("first_bar")) > calendar.days_before(
        to_date("requested_start")
    )
    label = first_matching_label(
        {
            "no_rows": col("entry_count") == 0,
            "outside_request": col("outside_rows") > 0,
            "late_start": starts_late,
            "duplicates": col("duplicate_rows") > 0,
        },
        "clean",
    )
    return (
        check_responses(responses)
        .where(_IS_READABLE)
        .selectExpr(
            "*",
            "entry_count - inside_rows AS outside_rows",
            "inside_rows - bar_count AS duplicate_rows",
        )
        .withColumn("label", label)
        .select(
            "response_id",
            "ts_code",
            "label",
            "outside_rows",
            "duplicate_rows",
            "first_bar",
            "last_bar",
        )
    )


def infer_history_floors(responses: DataFrame) -> DataFrame:
    """Infer the earliest history available from the provider (the floor) for each code.

    The floor is bracketed once a request ending before the earliest bar returns no bars. Error responses are
    inconclusive and ignored.
    """
    response_stats = materialize(
        check_responses(responses)
        .where(_IS_READABLE)
        .groupBy(
            "ts_code", expr("if(verdict = 'no_bars', requested_end, NULL) AS empty_end")
        )
        .agg(count("*").alias("answers"), F.min("first_bar").alias("own_first_bar"))
    )
    earliest_bars = response_stats.groupBy("ts_code").agg(
        F.min("own_first_bar").alias("first_bar")
    )
    finding = first_matching_label(
        {
            "always_empty": isnull("first_bar"),
            "floor_bracketed": isnotnull("last_empty_end"),
        },
        "floor_not_reached",
    )
    first_bar = col("first_bar")
    return (
        join_lookup(response_stats, earliest_bars, "ts_code")
        .groupBy("ts_code")
        .agg(
            F.sum("answers").alias("answers"),
            F.min(first_bar).alias("first_bar"),
            expr(
                "max(empty_end) FILTER (WHERE empty_end < first_bar) AS last_empty_end"
            ),
        )
        .withColumns(
            {
                "finding": finding,
                "starts_intraday": first_bar
                > timestamp_at_minute(first_bar, MORNING_OPEN),
            }
        )
    )
