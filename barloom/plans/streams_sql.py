"""DuckDB SQL equivalents of the streaming jobs' final output, after all input has been processed."""

from barloom.plans.bars_sql import REQUEST_BARS_SQL, REQUESTS, RESAMPLE_5M_SQL
from barloom.plans.builds_sql import SNAPSHOT_BUILD_SQL
from barloom.plans.common_sql import ohlc_agg_sql
from barloom.plans.exports_sql import RECEIPT_CLAIMS_SQL
from barloom.plans.overlays_sql import SNAPSHOT_OVERLAY_SQL
from barloom.plans.raw_files_sql import NON_NULL_KEY_ROWS_SQL
from barloom.plans.responses_sql import TASK_KEY_SQL, RESPONSE_CTES
from barloom.plans.universe_sql import CALENDAR_DAYS_SQL, SECTOR_CODES_SQL

STREAM_OVERLAY_UPSERT_SQL = SNAPSHOT_OVERLAY_SQL
STREAM_RESAMPLE_5M_SQL = RESAMPLE_5M_SQL

STREAM_SERVE_REQUESTS_SQL = f"""
SELECT file_name, request_id, action, verdict = 'ok' AS ok, nullif(verdict, 'ok') AS error,
       if(ok AND action = 'history', coalesce(bars, 0), NULL) AS row_count, first_time, last_time,
       row_count = 0 AS is_empty, if(ok AND action = 'universe', coalesce(code_count, 0), NULL) AS code_count
FROM {REQUESTS} LEFT JOIN ({SECTOR_CODES_SQL}) USING (sector)
LEFT JOIN (SELECT file_name, count(*) AS bars, min(trade_time) AS first_time, max(trade_time) AS last_time
           FROM ({REQUEST_BARS_SQL}) GROUP BY ALL) USING (file_name)
WHERE verdict != 'skipped'"""


def _build_served_requests_sql(release_no: str, bars_sql: str, time_filter: str) -> str:
    return f"""(
    WITH published_bars AS MATERIALIZED ({bars_sql}), request_files AS (FROM all_requests WHERE {time_filter})
    SELECT file_name, ({release_no})::INT AS release_no, request_id, ok, error, row_count, first_time, last_time,
           if(row_count IS NULL, NULL, coalesce(volume, 0)) AS volume, code_count
    FROM ({STREAM_SERVE_REQUESTS_SQL})
    LEFT JOIN (SELECT file_name, sum(volume)::BIGINT AS volume FROM ({REQUEST_BARS_SQL}) GROUP BY ALL) USING (file_name)
    )"""


STREAM_SERVE_LIVE_SQL = f"""
WITH all_requests AS (FROM request_files), first_bars AS (FROM published_bars),
     updated AS MATERIALIZED ({SNAPSHOT_OVERLAY_SQL}), rebuilt AS MATERIALIZED ({SNAPSHOT_BUILD_SQL}),
     last_bars AS (FROM rebuilt UNION ALL FROM updated WHERE NOT EXISTS (FROM rebuilt))
{_build_served_requests_sql("1", "FROM first_bars", "written_at < '2025-09-03'")}
UNION ALL {_build_served_requests_sql("2", "FROM updated", "written_at >= '2025-09-03' AND written_at < '2025-09-04 12:00:00'")}
UNION ALL {_build_served_requests_sql("if(EXISTS (FROM rebuilt), 3, 2)", "FROM last_bars", "written_at >= '2025-09-04 12:00:00'")}"""

STREAM_REQUEST_COUNTS_SQL = f"""
SELECT *, sum(completed) OVER (ORDER BY hour_start)::BIGINT AS completed_total,
       sum(failed) OVER (ORDER BY hour_start)::BIGINT AS failed_total
FROM (SELECT date_trunc('hour', written_at) AS hour_start, count(*) FILTER (verdict = 'ok') AS completed,
             count(*) FILTER (verdict != 'ok') AS failed
      FROM {REQUESTS} WHERE verdict != 'skipped' GROUP BY ALL)"""

STREAM_RESPONSE_INGEST_SQL = f"""{RESPONSE_CTES}
SELECT {TASK_KEY_SQL}, CASE WHEN verdict = 'ok' THEN 'complete' WHEN attempt = 3 THEN 'failed' ELSE 'pending' END AS status,
       attempt AS attempts, verdict AS last_verdict, row_count, first_trade_time, last_trade_time
FROM checked
LEFT JOIN (SELECT {TASK_KEY_SQL}, count(*) AS row_count, min(trade_time) AS first_trade_time,
                  max(trade_time) AS last_trade_time
           FROM normalized GROUP BY ALL) USING ({TASK_KEY_SQL})
WINDOW task AS (PARTITION BY {TASK_KEY_SQL})
QUALIFY attempt = least(3, max(attempt) OVER task, min(attempt) FILTER (verdict = 'ok') OVER task)"""

STREAM_BATCH_PROGRESS_SQL = rf"""
SELECT split_part(path, '/', 3) AS asset, split_part(path, '/', 5)[2:-15] AS range_label, count(*) AS received,
       count(*) - count(document) AS unreadable, count(*) FILTER (is_complete) AS completed,
       coalesce(sum(claimed_rows) FILTER (is_complete), 0)::BIGINT AS claimed_rows, max(written_at) AS last_written_at
FROM {RECEIPT_CLAIMS_SQL} WHERE regexp_full_match(path, 'raw/1min/[^/]+/[^/]+/_[^/]+_complete\.json') GROUP BY 1, 2"""

STREAM_DAILY_BARS_SQL = f"""
SELECT ts_code, trade_time::DATE AS bar_date, {ohlc_agg_sql("trade_time")}, sum(vol)::BIGINT AS vol,
       sum(amount)::BIGINT AS amount, count(*) AS bars
FROM (FROM {NON_NULL_KEY_ROWS_SQL}
      QUALIFY row_number() OVER (PARTITION BY ts_code, trade_time ORDER BY (written_at, file_path, row_no) DESC) = 1)
GROUP BY ALL"""

STREAM_COVERAGE_SQL = f"""
WITH listed_days AS MATERIALIZED {CALENDAR_DAYS_SQL}, codes AS (
    SELECT ts_code, min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time,
           list(DISTINCT trade_time::DATE) AS dates, max(max(trade_time::DATE)) OVER () AS newest
    FROM {NON_NULL_KEY_ROWS_SQL} GROUP BY ts_code
)
SELECT ts_code, first_trade_time, last_trade_time, len(dates) AS observed_days,
       (SELECT count(*) FROM listed_days
        WHERE cal_date BETWEEN first_trade_time::DATE AND last_trade_time::DATE AND NOT list_contains(dates, cal_date))
           AS missing_days,
       (SELECT count(*) FROM listed_days WHERE cal_date > last_trade_time::DATE AND cal_date <= newest) AS days_behind
FROM codes"""
