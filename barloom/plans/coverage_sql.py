"""DuckDB SQL for the coverage queries."""

from barloom.plans.common_sql import (
    PUBLISHED,
    build_incoming_bars_sql,
    loose_date,
    nullify_nan_sql,
)
from barloom.plans.responses_sql import TASK_KEY_SQL, RESPONSE_CTES
from barloom.plans.universe_sql import (
    COVERAGE_UNIVERSE_LOAD_SQL,
    ETF_UNIVERSE_BUILD_SQL,
    build_effective_calendar_sql,
)


def build_coverage_ctes(
    bars: str = "published_bars",
    listings: str = COVERAGE_UNIVERSE_LOAD_SQL,
    floor: str = "2005-01-01",
) -> str:
    """Build the WITH clause shared by the coverage queries.

    Defines ``due`` (one row per instrument and expected trading day), ``covered`` (coverage per instrument),
    ``intervals`` (consecutive missing trading days) and ``absent`` (eligible instruments with no bars).
    """
    return f"""
    WITH bars AS MATERIALIZED (FROM {bars}), listings AS MATERIALIZED ({listings}),
    calendar AS MATERIALIZED ({build_effective_calendar_sql("bars")}),
    seen AS (SELECT DISTINCT symbol, exchange, timestamp::DATE AS cal_date, true AS has_bar FROM bars),
    ending AS (SELECT max(cal_date) FROM seen), ranges AS MATERIALIZED (
        SELECT *, if(listing_date IS NULL, first_day, greatest(listing_date, DATE '{floor}')) AS expected_start_date,
               CASE WHEN delisting_date IS NOT NULL THEN least(delisting_date, (FROM ending))
                    WHEN upper(universe_status) = 'D' THEN last_day ELSE (FROM ending) END AS expected_end_date
        FROM (SELECT symbol, exchange, min(cal_date) AS first_day, max(cal_date) AS last_day, count(*) AS bar_days
              FROM seen GROUP BY ALL)
        LEFT JOIN listings USING (symbol, exchange)
    ), due AS (
        FROM (SELECT symbol, exchange, cal_date, day_index
              FROM ranges JOIN calendar ON cal_date BETWEEN expected_start_date AND expected_end_date)
        LEFT JOIN seen USING (symbol, exchange, cal_date)
    ), covered AS MATERIALIZED (
        SELECT symbol, exchange, listing_date, delisting_date, universe_status, expected_start_date, expected_end_date,
               coalesce(due_days, 0) AS expected_trading_days,
               if(expected_start_date > expected_end_date OR NOT EXISTS (FROM calendar), bar_days,
                  coalesce(met_days, 0)) AS observed_trading_days,
               coalesce(due_days - met_days, 0) AS missing_trading_days,
               if(missing_trading_days = 0, 'complete', 'partial') AS coverage_status
        FROM ranges
        LEFT JOIN (SELECT symbol, exchange, count(*) AS due_days, count(has_bar) AS met_days FROM due GROUP BY ALL)
            USING (symbol, exchange)
    ), intervals AS (
        SELECT symbol, exchange, min(cal_date) AS start_date, max(cal_date) AS end_date,
               count(*) AS trading_days_without_bars
        FROM (SELECT *, day_index - row_number() OVER (PARTITION BY symbol, exchange ORDER BY cal_date) AS run
              FROM due WHERE has_bar IS NULL)
        GROUP BY symbol, exchange, run
    ), absent AS (
        SELECT symbol, exchange, listing_date, delisting_date, universe_status AS status
        FROM listings ANTI JOIN seen USING (symbol, exchange)
        WHERE listing_date <= (FROM ending) AND (delisting_date IS NULL OR delisting_date >= DATE '{floor}')
    )"""


OBSERVED_DAYS_SQL = """
SELECT symbol, exchange, timestamp::DATE AS trade_date, count(*) AS records, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp
FROM published_bars GROUP BY ALL"""

COVERAGE_BY_INSTRUMENT_SQL = f"{build_coverage_ctes()} SELECT * FROM covered"
MISSING_INTERVALS_SQL = f"{build_coverage_ctes()} SELECT * FROM intervals"
ABSENT_INSTRUMENTS_SQL = f"{build_coverage_ctes()} SELECT * FROM absent"

DATASET_SUMMARY_SQL = f"""{build_coverage_ctes()}, data_files AS (FROM store_files WHERE path LIKE 'public/data/%.parquet')
SELECT 1 AS dataset_schema_version, count(DISTINCT (symbol, exchange)) AS instruments_with_bars, count(*) AS records,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       (SELECT min(cal_date) FROM calendar) AS calendar_start, (SELECT max(cal_date) FROM calendar) AS calendar_end,
       (SELECT count(*) FROM covered WHERE coverage_status = 'partial') AS instruments_with_missing_trading_days,
       (SELECT coalesce(sum(missing_trading_days), 0)::BIGINT FROM covered) AS missing_trading_days,
       (SELECT count(*) FROM intervals) AS missing_intervals,
       (SELECT count(*) FROM absent) AS eligible_instruments_without_bars,
       (SELECT count(*) FROM data_files) AS normalized_files,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM data_files) AS normalized_bytes
FROM bars"""

ETF_LISTINGS_SQL = f"""
SELECT ts_code, symbol, exchange, {loose_date("list_date")} AS listing_date,
       {loose_date("delist_date")} AS delisting_date, list_status AS universe_status
FROM ({ETF_UNIVERSE_BUILD_SQL})"""

ETF_COVERAGE_SQL = f"""{build_coverage_ctes(listings=ETF_LISTINGS_SQL)}, counted AS (
    SELECT ts_code, bar_days, count(cal_date) AS due_days, count(has_bar) AS met_days,
           any_value(expected_start_date <= expected_end_date) AND EXISTS (FROM calendar) AS is_measured
    FROM ranges LEFT JOIN calendar ON cal_date BETWEEN expected_start_date AND expected_end_date
    LEFT JOIN seen USING (symbol, exchange, cal_date) GROUP BY ts_code, bar_days
)
SELECT ts_code, universe_status AS list_status, due_days AS expected_trading_days,
       if(is_measured, met_days, bar_days) AS observed_trading_days, due_days - met_days AS missing_trading_days,
       CASE WHEN due_days = met_days THEN 'complete' WHEN due_days > met_days THEN 'partial'
            WHEN listing_date <= (FROM ending) AND (delisting_date IS NULL OR delisting_date >= DATE '2005-01-01')
                THEN 'absent'
            ELSE 'not_expected' END AS coverage_status
FROM listings LEFT JOIN counted USING (ts_code)"""

DAILY_MARKET_COVERAGE_SQL = f"""{build_coverage_ctes()}
SELECT exchange, cal_date, count(symbol) AS expected_instruments, count(has_bar) AS observed_instruments,
       expected_instruments - observed_instruments AS missing_instruments,
       missing_instruments / nullif(expected_instruments, 0) AS missing_share
FROM (SELECT exchange, unnest((SELECT list(cal_date) FROM calendar)) AS cal_date
      FROM (SELECT DISTINCT exchange FROM bars))
LEFT JOIN due USING (exchange, cal_date) GROUP BY exchange, cal_date"""

SECTOR_COVERAGE_SQL = f"""{build_coverage_ctes()}
SELECT sector, count(*) AS members, count(symbol) AS published_members,
       count(*) FILTER (coverage_status = 'complete') AS complete_members,
       coalesce(sum(expected_trading_days), 0)::BIGINT AS expected_trading_days,
       coalesce(sum(missing_trading_days), 0)::BIGINT AS missing_trading_days
FROM (SELECT DISTINCT * FROM sector_members WHERE sector IS NOT NULL AND ts_code IS NOT NULL)
LEFT JOIN covered ON ts_code = symbol || '.' || exchange GROUP BY sector"""

_BACKFILL_CTES = f"""{build_coverage_ctes()}, work AS (
    SELECT *, CASE WHEN EXISTS (FROM raw_bars WHERE raw_bars.ts_code = code AND trade_time::DATE = cal_date)
                   THEN 'overlay' WHEN cal_date < DATE '2025-08-06' THEN 'unavailable' ELSE 'fetch' END AS action
    FROM (SELECT symbol || '.' || exchange AS code, * FROM due WHERE has_bar IS NULL)
)"""

BACKFILL_PLAN_SQL = f"""{_BACKFILL_CTES}
SELECT code AS ts_code, min(cal_date) AS start_date, max(cal_date) AS end_date, action, count(*) AS trading_days,
       strftime(start_date, '%Y%m%d') || '000000_' || strftime(end_date, '%Y%m%d') || '235959' AS range_label
FROM (SELECT *, day_index - row_number() OVER (PARTITION BY code, action ORDER BY cal_date) AS run FROM work)
GROUP BY code, action, run"""

_RESPONSE_BARS_SQL = f"""({RESPONSE_CTES}
FROM normalized
JOIN (SELECT {TASK_KEY_SQL}, min(response_id) AS answer_id FROM checked WHERE verdict = 'ok' GROUP BY ALL) USING ({TASK_KEY_SQL})
QUALIFY answer_id = max(answer_id) OVER (PARTITION BY ts_code, trade_time))"""


def _build_backfill_bars_sql(action: str, raw_rows: str) -> str:
    return f"""
    SELECT work.symbol, work.exchange, trade_time, open, high, low, close, vol, amount::DOUBLE, action
    FROM work JOIN {raw_rows} ON ts_code = code AND trade_time::DATE = cal_date WHERE action = '{action}'"""


GAP_BACKFILL_SQL = f"""{_BACKFILL_CTES}
SELECT symbol, exchange, timestamp, {nullify_nan_sql("open", "high", "low", "close")}, volume, {nullify_nan_sql("turnover")},
       origin
FROM (SELECT *, 'published' AS origin FROM {PUBLISHED}
      UNION ALL {_build_backfill_bars_sql("overlay", build_incoming_bars_sql("raw_bars"))}
      UNION ALL {_build_backfill_bars_sql("fetch", _RESPONSE_BARS_SQL)})"""

_SESSION_MINUTES_SQL = """(
SELECT minute::TIME AS minute, row_number() OVER (ORDER BY minute) AS place
FROM generate_series(TIMESTAMP '2000-01-01 09:30:00', TIMESTAMP '2000-01-01 15:00:00', INTERVAL 1 MINUTE) AS day(minute)
WHERE minute::TIME NOT BETWEEN TIME '11:31:00' AND TIME '13:00:00')"""

SESSION_COMPLETENESS_SQL = f"""
SELECT *, trade_date = max(trade_date) OVER () AND last_timestamp::TIME < TIME '15:00:00' AS partial_last_day
FROM (SELECT symbol, exchange, timestamp::DATE AS trade_date, count(place) AS session_bars,
             count(*) - session_bars AS off_session_bars, 241 - session_bars AS missing_minutes,
             min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
      FROM {PUBLISHED} LEFT JOIN {_SESSION_MINUTES_SQL} ON minute = timestamp::TIME GROUP BY 1, 2, 3)"""

INTRADAY_GAPS_SQL = f"""
WITH minutes AS (
    SELECT symbol, exchange, day, day + slot.minute AS timestamp, slot.place
    FROM (SELECT *, unnest((SELECT list(session) FROM {_SESSION_MINUTES_SQL} AS session)) AS slot
          FROM (SELECT DISTINCT symbol, exchange, timestamp::DATE AS day FROM published_bars))
)
SELECT symbol, exchange, min(timestamp) AS gap_start, max(timestamp) AS gap_end, count(*) AS minutes
FROM (SELECT *, place - row_number() OVER (PARTITION BY symbol, exchange, day ORDER BY place) AS run
      FROM minutes ANTI JOIN published_bars USING (symbol, exchange, timestamp))
GROUP BY symbol, exchange, day, run"""
