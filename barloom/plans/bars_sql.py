"""DuckDB SQL for the queries on published bars and requests."""

from barloom.plans.common_sql import (
    PUBLISHED,
    extract_digits_sql,
    try_parse_json_sql,
    nullify_non_finite_sql,
    ohlc_agg_sql,
    strip,
)
from barloom.plans.universe_sql import COVERAGE_UNIVERSE_LOAD_SQL, CALENDAR_DAYS_SQL

_ROLLUP = f"""{ohlc_agg_sql("timestamp")},
       sum(volume)::BIGINT AS volume, sum(turnover) FILTER (isfinite(turnover))"""

RESAMPLE_5M_SQL = f"""
SELECT symbol, exchange, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, {_ROLLUP} AS turnover,
       count(*) AS bars
FROM {PUBLISHED} GROUP BY ALL"""

RESAMPLE_1D_SQL = f"""
SELECT symbol, exchange, timestamp::DATE AS trade_date, {_ROLLUP} AS turnover, count(*) AS bars
FROM {PUBLISHED} GROUP BY ALL"""

LIQUID_INSTRUMENTS_SQL = f"""
SELECT exchange, row_number() OVER (PARTITION BY exchange ORDER BY traded_minutes DESC, total_volume DESC, symbol)
           AS place,
       symbol, bars, traded_minutes, total_volume
FROM (SELECT symbol, exchange, count(*) AS bars, count(*) FILTER (volume > 0) AS traded_minutes,
             coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume
      FROM {PUBLISHED} GROUP BY ALL)
QUALIFY place <= 20"""

BAR_SANITY_SQL = f"""
SELECT symbol, exchange, timestamp,
       if(open + high + low + close IS NULL, ['missing_price'], [])
       || if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, ['nonpositive_price'], [])
       || if(open - high > 1e-7 OR close - high > 1e-7 OR low - high > 1e-7, ['high_too_low'], [])
       || if(low - open > 1e-7 OR low - close > 1e-7 OR low - high > 1e-7, ['low_too_high'], [])
       || if(volume >= 0, [], ['bad_volume']) || if(turnover >= 0, [], ['bad_turnover']) AS faults
FROM (SELECT * REPLACE ({nullify_non_finite_sql("open", "high", "low", "close", "turnover")}) FROM {PUBLISHED})
WHERE len(faults) > 0"""

OUT_OF_SCHEDULE_BARS_SQL = f"""
WITH listed_days AS MATERIALIZED {CALENDAR_DAYS_SQL}, flagged AS (
    SELECT symbol, exchange, trade_date, coalesce(trade_date < listing_date, false) AS before_listing,
           coalesce(trade_date > delisting_date, false) AS after_delisting,
           EXISTS (FROM listed_days) AND trade_date NOT IN (FROM listed_days) AS off_calendar, bars
    FROM (SELECT symbol, exchange, timestamp::DATE AS trade_date, count(*) AS bars FROM {PUBLISHED} GROUP BY ALL)
    LEFT JOIN ({COVERAGE_UNIVERSE_LOAD_SQL}) USING (symbol, exchange)
)
SELECT * FROM flagged WHERE before_listing OR after_delisting OR off_calendar"""


def _json_field(name: str) -> str:
    return strip(f"nullif(document ->> '{name}', '')")


def _parse_time_bound(field_name: str, default_time: str) -> str:
    digits = extract_digits_sql(_json_field(field_name))
    timestamp_str = f"CASE length({digits}) WHEN 8 THEN {digits} || '{default_time}' WHEN 14 THEN {digits} END"
    return f"try_strptime({timestamp_str}, '%Y%m%d%H%M%S')"


REQUESTS = f"""(
WITH fields AS (
    SELECT file_name, written_at, document, coalesce({_json_field("id")}, file_name[:-6]) AS id,
           lower({_json_field("action")}) AS verb, upper({_json_field("code")}) AS given_code,
           coalesce(lower({_json_field("period")}), '1m') AS given_period,
           {_parse_time_bound("start", "000000")} AS lo, {_parse_time_bound("end", "235959")} AS hi
    FROM (SELECT *, {try_parse_json_sql("body", "OBJECT")} AS document FROM request_files)
)
SELECT file_name,
       CASE WHEN file_name NOT ILIKE '%.json' OR document IS NULL THEN 'skipped'
            WHEN NOT regexp_full_match(id, '[A-Za-z0-9_.-]{{1,120}}') THEN 'bad_id'
            WHEN verb IN ('ping', 'status', 'universe') THEN 'ok'
            WHEN verb IS DISTINCT FROM 'history' THEN 'unknown_action' WHEN lo IS NULL OR hi IS NULL THEN 'bad_time'
            WHEN NOT regexp_full_match(coalesce(given_code, ''), '[A-Z0-9_]+[.][A-Z0-9]+') THEN 'bad_code'
            WHEN given_period NOT IN ('1m', '5m', '1d') THEN 'bad_period'
            WHEN hi::DATE < lo::DATE THEN 'end_before_start' WHEN hi::DATE - lo::DATE > 370 THEN 'too_long'
            ELSE 'ok' END AS verdict,
       if(verdict IN ('skipped', 'bad_id'), NULL, id) AS request_id,
       if(verdict IN ('skipped', 'bad_id'), NULL, verb) AS action,
       if(verdict IN ('ok', 'too_long') AND verb = 'history', given_code, NULL) AS code,
       if(code IS NULL, NULL, given_period) AS period, if(code IS NULL, NULL, lo) AS start_time,
       if(code IS NULL, NULL, hi) AS end_time, coalesce(document ->> 'sector', '') AS sector, written_at
FROM fields)"""

REQUEST_VALIDATION_SQL = f"SELECT * EXCLUDE (sector, written_at) FROM {REQUESTS}"

REQUEST_BARS_SQL = f"""
SELECT file_name,
       CASE period WHEN '1m' THEN timestamp WHEN '5m' THEN time_bucket(INTERVAL 5 MINUTE, timestamp)
                   ELSE timestamp::DATE::TIMESTAMP END AS trade_time,
       code, period, {_ROLLUP} AS amount
FROM {REQUESTS} JOIN {PUBLISHED} ON code = symbol || '.' || exchange AND timestamp BETWEEN start_time AND end_time
WHERE verdict = 'ok' GROUP BY ALL"""

SPLIT_LONG_REQUESTS_SQL = f"""
WITH windows AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY first_day) - 1 AS window_no, code,
           greatest(first_day, start_time) AS window_start,
           least(first_day + INTERVAL 371 DAY - INTERVAL 1 SECOND, end_time) AS window_end
    FROM (SELECT *, unnest(generate_series(start_time::DATE::TIMESTAMP, end_time, INTERVAL 371 DAY)) AS first_day
          FROM {REQUESTS} WHERE verdict = 'too_long')
)
SELECT windows.*, count(DISTINCT timestamp) AS minute_bars
FROM windows
LEFT JOIN published_bars ON code = symbol || '.' || exchange AND timestamp BETWEEN window_start AND window_end
GROUP BY ALL"""
