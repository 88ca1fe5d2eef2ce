"""DuckDB SQL for the queries that profile the raw store."""

from barloom.plans.common_sql import nullify_nan_sql

NON_NULL_KEY_ROWS_SQL = (
    "(FROM raw_bars WHERE ts_code IS NOT NULL AND trade_time IS NOT NULL)"
)
_REQUIRED_COLUMNS_SQL = "['ts_code', 'asset', 'trade_time', 'open', 'close', 'high', 'low', 'vol', 'amount', 'trade_date']"

INSTRUMENT_STATS_SQL = f"""
SELECT ts_code, count(DISTINCT file_path) AS input_files, count(*) AS input_rows, count(DISTINCT trade_time) AS records,
       input_rows - records AS duplicate_records_removed, min(trade_time) AS first_timestamp,
       max(trade_time) AS last_timestamp, count(DISTINCT trade_time::DATE) AS observed_days
FROM {NON_NULL_KEY_ROWS_SQL} GROUP BY ts_code"""


def _build_file_profile_sql(raw_rows: str) -> str:
    return f"""(
    SELECT path, count(file_path) AS records,
           list_sort(list_filter({_REQUIRED_COLUMNS_SQL}, lambda name: NOT list_contains(coalesce(column_names, []), name)))
               AS missing_columns,
           count(file_path) - count(trade_time) AS null_times,
           count(*) FILTER (trade_time < time_before) AS backward_steps,
           count(trade_time) - count(DISTINCT trade_time) AS duplicate_times,
           count(file_path) FILTER (vol IS NULL OR vol < 0) AS bad_volumes, min(vol) AS volume_min,
           max(vol) AS volume_max, min(trade_time) AS earliest, max(trade_time) AS latest
    FROM store_files LEFT JOIN (
        SELECT *, lag(trade_time IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY row_no) AS time_before
        FROM {raw_rows}
    ) ON file_path = path
    GROUP BY path, column_names)"""


def build_validation_sql(raw_rows: str) -> str:
    """Build a query that validates each manifest line against ``raw_rows`` (all raw bars or a sample of them)."""
    return f"""
    SELECT line_no, run_id, asset, ts_code, fault AS error,
           if(fault IS NULL, (SELECT count(*) FROM raw_bars WHERE file_path = raw_file), NULL) AS records,
           if(fault IS NULL, earliest, NULL) AS first_trade_time, if(fault IS NULL, latest, NULL) AS last_trade_time,
           if(fault IS NULL, volume_min, NULL) AS volume_min, if(fault IS NULL, volume_max, NULL) AS volume_max
    FROM (SELECT *, CASE WHEN status IS DISTINCT FROM 'complete' THEN 'manifest_status'
                         WHEN path IS NULL THEN 'missing_file' WHEN len(missing_columns) > 0 THEN 'missing_columns'
                         WHEN records = 0 THEN 'empty' WHEN null_times > 0 OR backward_steps > 0 THEN 'not_sorted'
                         WHEN duplicate_times > 0 THEN 'duplicate_time' WHEN bad_volumes > 0 THEN 'invalid_volume'
                    END AS fault
          FROM manifest_rows LEFT JOIN {_build_file_profile_sql(raw_rows)} ON path = raw_file)"""


RAW_FILE_PROFILE_SQL = f"""
SELECT * EXCLUDE (earliest, latest) FROM {_build_file_profile_sql("raw_bars")} WHERE path LIKE 'raw/%.parquet'"""

EVEN_SAMPLE_SQL = """
WITH picks AS (
    SELECT file_path, sample_no, if(n <= 100, sample_no, sample_no * (n - 1) // 99) AS place
    FROM (SELECT file_path, n, unnest(range(least(n, 100))) AS sample_no
          FROM (SELECT file_path, count(*) AS n FROM raw_bars GROUP BY ALL))
)
SELECT file_path, sample_no, row_no, trade_time, vol, amount
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY row_no) - 1 AS place FROM raw_bars)
JOIN picks USING (file_path, place)"""

BAR_REVISION_HISTORY_SQL = f"""
WITH arrivals AS (
    SELECT *, (open, high, low, close, vol, amount) AS content,
           row_number() OVER (PARTITION BY ts_code, trade_time ORDER BY written_at, file_path, row_no) AS place
    FROM (SELECT * REPLACE ({nullify_nan_sql("open", "high", "low", "close")}) FROM {NON_NULL_KEY_ROWS_SQL})
), versions AS (
    SELECT ts_code, trade_time, min(place) AS opening, arg_min(file_path, place) AS file_path, close, vol,
           count(*) AS copies, min(written_at) AS valid_from
    FROM (SELECT *, place - row_number() OVER (PARTITION BY ts_code, trade_time, content ORDER BY place) AS run
          FROM arrivals)
    GROUP BY ts_code, trade_time, content, run, close, vol
)
SELECT ts_code, trade_time, row_number() OVER bar AS version_no, file_path, close, vol, copies, valid_from,
       lead(valid_from) OVER bar AS valid_to
FROM versions WINDOW bar AS (PARTITION BY ts_code, trade_time ORDER BY opening)
QUALIFY count(*) OVER (PARTITION BY ts_code, trade_time) > 1"""

OVERLAPPING_FILE_GROUPS_SQL = """
WITH RECURSIVE holdings AS (SELECT DISTINCT ts_code, trade_time, file_path FROM raw_bars), links AS (
    SELECT DISTINCT one.file_path, other.file_path AS neighbour
    FROM holdings AS one JOIN holdings AS other USING (ts_code, trade_time)
), reach AS (
    SELECT DISTINCT file_path, file_path AS member FROM raw_bars
    UNION
    SELECT reach.file_path, neighbour FROM reach JOIN links ON links.file_path = member
)
SELECT file_path, group_path, count(*) OVER (PARTITION BY group_path) AS group_files,
       sum(n) OVER (PARTITION BY group_path)::BIGINT AS group_rows
FROM (SELECT file_path, min(member) AS group_path FROM reach GROUP BY ALL)
JOIN (SELECT file_path, count(*) AS n FROM raw_bars GROUP BY ALL) USING (file_path)"""
