"""DuckDB SQL for the provider response queries."""

from barloom.plans.common_sql import try_parse_json_sql, strict_time
from barloom.plans.universe_sql import CALENDAR_DAYS_SQL

TASK_KEY_SQL = "ts_code, asset, requested_start, requested_end"
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_FIELD_VALUES_SQL = ", ".join(
    f"last(number ORDER BY place) FILTER (field = '{field}') AS {field}"
    for field in ("open", "high", "low", "close", "volume", "amount")
)

# Defines `checked` (one row per response), `entries` (one per timestamp/vector pair) and `normalized` (one per raw bar).
RESPONSE_CTES = f"""
WITH documents AS MATERIALIZED (
    SELECT * EXCLUDE result, {try_parse_json_sql("result", "ARRAY")} AS document,
           row_number() OVER (PARTITION BY {TASK_KEY_SQL} ORDER BY response_id) AS attempt
    FROM bar_responses
), items AS (
    SELECT response_id, unnest(flat) AS item, generate_subscripts(flat, 1) - 1 AS place
    FROM (SELECT response_id, json_extract(document, '$[1][*]') AS flat FROM documents)
), pairs AS MATERIALIZED (
    SELECT response_id, place // 2 AS entry_no,
           any_value({strict_time("(item ->> '$')")}) FILTER (place % 2 = 0) AS trade_time,
           any_value(item) FILTER (place % 2 = 1) AS vector
    FROM items GROUP BY ALL
), shapes AS (
    SELECT response_id, count(*) AS pair_count, bool_or(trade_time IS NULL) AS has_bad_time,
           bool_or(json_type(vector) IS DISTINCT FROM 'ARRAY' OR json_array_length(vector) % 2 = 1) AS has_bad_vector,
           bool_or(trade_time BETWEEN requested_start AND requested_end) AS has_bars
    FROM pairs JOIN documents USING (response_id) GROUP BY ALL
), checked AS MATERIALIZED (
    SELECT response_id, {TASK_KEY_SQL}, attempt,
           CASE WHEN accepted IS DISTINCT FROM 1 THEN 'rejected'
                WHEN status IS DISTINCT FROM 0 THEN 'bad_status'
                WHEN json_array_length(document) IS DISTINCT FROM 2 THEN 'bad_result'
                WHEN json_type(document, '$[0]') != 'VARCHAR' OR upper(document ->> 0) != upper(ts_code)
                    THEN 'wrong_code'
                WHEN json_type(document, '$[1]') NOT IN ('ARRAY', 'NULL') OR has_bad_vector THEN 'bad_vector'
                WHEN has_bad_time THEN 'bad_time'
                WHEN has_bars THEN 'ok' ELSE 'no_bars' END AS verdict,
           if(verdict IN ('ok', 'no_bars'), coalesce(pair_count, 0), NULL) AS entry_count
    FROM documents LEFT JOIN shapes USING (response_id)
), fields AS (
    SELECT response_id, entry_no, place, texts[place] AS field,
           if(regexp_full_match(texts[place + 1], '{_NUMBER_PATTERN}'), TRY_CAST(texts[place + 1] AS DOUBLE), NULL) AS number
    FROM (SELECT *, unnest(range(1, len(texts) + 2, 2)) AS place
          FROM (SELECT response_id, entry_no, json_extract_string(vector, '$[*]') AS texts FROM pairs))
), entries AS (
    SELECT *, trade_time BETWEEN requested_start AND requested_end AS inside
    FROM (SELECT response_id, entry_no, {_FIELD_VALUES_SQL} FROM fields GROUP BY ALL)
    JOIN pairs USING (response_id, entry_no) JOIN checked USING (response_id)
    WHERE verdict IN ('ok', 'no_bars')
), normalized AS (
    SELECT {TASK_KEY_SQL}, trade_time, open, close, high, low, round_even(coalesce(volume, 0) * 100, 0)::BIGINT AS vol,
           round_even(coalesce(amount, 0), 0)::BIGINT AS amount, strftime(trade_time, '%Y%m%d') AS trade_date
    FROM entries
    WHERE inside
      AND response_id IN (SELECT min(response_id) FROM checked WHERE verdict = 'ok' AND attempt <= 3 GROUP BY {TASK_KEY_SQL})
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY response_id, trade_time)
)"""

RESPONSE_CHECK_SQL = f"""{RESPONSE_CTES}
SELECT response_id, ts_code, attempt, verdict, entry_count AS entries FROM checked"""

PAYLOAD_EXPLODE_SQL = f"""{RESPONSE_CTES}
SELECT response_id, entry_no, ts_code, trade_time, open, high, low, close, volume, amount FROM entries"""

RAW_NORMALIZE_SQL = f"{RESPONSE_CTES} SELECT * FROM normalized"

CLASSIFY_RESPONSES_SQL = f"""{RESPONSE_CTES}, measured AS (
    SELECT response_id, checked.ts_code, checked.requested_start, checked.entry_count,
           count(*) FILTER (NOT inside) AS outside_rows,
           count(*) FILTER (inside) - count(DISTINCT trade_time) FILTER (inside) AS duplicate_rows,
           min(trade_time) FILTER (inside) AS first_bar, max(trade_time) FILTER (inside) AS last_bar
    FROM checked LEFT JOIN entries USING (response_id) WHERE checked.verdict IN ('ok', 'no_bars') GROUP BY ALL
), listed_days AS MATERIALIZED {CALENDAR_DAYS_SQL}
SELECT response_id, ts_code,
       CASE WHEN entry_count = 0 THEN 'no_rows' WHEN outside_rows > 0 THEN 'outside_request'
            WHEN EXISTS (FROM listed_days WHERE cal_date >= requested_start::DATE AND cal_date < first_bar::DATE)
                THEN 'late_start'
            WHEN duplicate_rows > 0 THEN 'duplicates' ELSE 'clean' END AS label,
       outside_rows, duplicate_rows, first_bar, last_bar
FROM measured"""

HISTORY_FLOOR_PROBE_SQL = f"""{RESPONSE_CTES}
SELECT ts_code, count(*) AS answers, first_bar,
       max(requested_end) FILTER (verdict = 'no_bars' AND requested_end < first_bar) AS last_empty_end,
       CASE WHEN first_bar IS NULL THEN 'always_empty' WHEN last_empty_end IS NULL THEN 'floor_not_reached'
            ELSE 'floor_bracketed' END AS finding,
       first_bar::TIME > TIME '09:30:00' AS starts_intraday
FROM checked LEFT JOIN (SELECT ts_code, min(trade_time) AS first_bar FROM entries WHERE inside GROUP BY ALL)
    USING (ts_code)
WHERE verdict IN ('ok', 'no_bars') GROUP BY ts_code, first_bar"""

EXPORT_RETRY_ROUNDS_SQL = f"""{RESPONSE_CTES}, tasks AS (
    SELECT {TASK_KEY_SQL}, min(attempt) FILTER (verdict = 'ok') AS success, count(*) AS attempts FROM checked GROUP BY ALL
)
SELECT round_no::INT AS round_no, count(*) AS tried, count(*) FILTER (success = round_no) AS succeeded,
       tried - succeeded AS failed, count(*) FILTER (attempts < round_no) AS unanswered,
       coalesce(sum(bars) FILTER (success = round_no), 0)::BIGINT AS records
FROM (SELECT *, unnest([1, 2, 3]) AS round_no FROM tasks)
LEFT JOIN (SELECT {TASK_KEY_SQL}, count(*) AS bars FROM normalized GROUP BY ALL) USING ({TASK_KEY_SQL})
WHERE success IS NULL OR round_no <= success GROUP BY round_no"""
