"""DuckDB SQL for the export queries."""

from barloom.plans.common_sql import (
    EXPORT_LABEL,
    IN_EXPORT_RANGE,
    extract_symbol_sql,
    try_parse_json_sql,
    build_upsert_sql,
    strict_time,
    strip,
    suffix,
)
from barloom.plans.responses_sql import RESPONSE_CTES
from barloom.plans.universe_sql import (
    ETF_UNIVERSE_BUILD_SQL,
    SHARD_ASSIGN_SQL,
    UNIVERSE_LOAD_SQL,
)

RECEIPT_CLAIMS_SQL = f"""(
SELECT *, CASE WHEN json_type(document, '$.rows') IN ('BIGINT', 'UBIGINT')
                 OR json_type(document, '$.rows') = 'VARCHAR' AND regexp_full_match(document ->> 'rows', '[0-9]+')
               THEN TRY_CAST(document ->> 'rows' AS BIGINT) END AS claimed_rows,
       (document ->> 'status') IS NOT DISTINCT FROM 'complete' AS is_complete
FROM (SELECT path, written_at, {try_parse_json_sql("body", "OBJECT")} AS document FROM receipts))"""

FILE_ROW_COUNTS_SQL = """(
SELECT path AS raw_file, size_bytes, count(file_path) AS file_rows
FROM store_files LEFT JOIN raw_bars ON file_path = path GROUP BY ALL)"""

RECEIPT_CHECK_SQL = rf"""
SELECT path, raw_file, claimed_rows, file_rows,
       CASE WHEN document IS NULL THEN 'unreadable' WHEN file_rows IS NULL THEN 'no_file'
            WHEN NOT is_complete THEN 'not_complete' WHEN claimed_rows = file_rows THEN 'valid'
            ELSE 'row_mismatch' END AS state
FROM (SELECT *, nullif(regexp_replace(path, '(^|/)_([^/]+)_complete\.json$', '\1bars_\2.parquet'), path) AS raw_file
      FROM {RECEIPT_CLAIMS_SQL})
LEFT JOIN {FILE_ROW_COUNTS_SQL} USING (raw_file)"""

RESUME_PLAN_SQL = f"""
SELECT ts_code, receipt_path, if(state = 'valid', 'skip', 'fetch') AS action, coalesce(state, 'no_receipt') AS reason
FROM (SELECT ts_code, 'raw/1min/stock/' || symbol || '_' || exchange || '/_{EXPORT_LABEL}_complete.json' AS receipt_path
      FROM ({UNIVERSE_LOAD_SQL}))
LEFT JOIN ({RECEIPT_CHECK_SQL}) ON path = receipt_path"""

MANIFEST_RECOVERY_SQL = f"""
SELECT ts_code, if(action = 'skip', 'complete', 'pending') AS status, raw_file, claimed_rows AS row_count,
       {strict_time("(document ->> 'first_trade_time')")} AS first_trade_time,
       {strict_time("(document ->> 'last_trade_time')")} AS last_trade_time,
       if(action = 'skip', NULL, reason) AS error
FROM ({RESUME_PLAN_SQL})
LEFT JOIN (FROM ({RECEIPT_CHECK_SQL}) JOIN {RECEIPT_CLAIMS_SQL} USING (path, claimed_rows) WHERE state = 'valid')
    ON path = receipt_path"""

# Extends RESPONSE_CTES with `resumed` (the resume plan) and `fetched` (the raw bars of the stock export).
STOCK_EXPORT_CTES = f"""{RESPONSE_CTES}, resumed AS MATERIALIZED ({RESUME_PLAN_SQL}), fetched AS (
    SELECT *, left(ts_code, 6) AS symbol, right(ts_code, 2) AS exchange FROM normalized
    WHERE asset = 'stock' AND {IN_EXPORT_RANGE} AND ts_code IN (SELECT ts_code FROM resumed WHERE action = 'fetch')
)"""

EXPORT_BATCH_SQL = f"""{STOCK_EXPORT_CTES}, done AS (
    SELECT ts_code, count(DISTINCT trade_time) AS bars, count(old.symbol) AS overlap_rows
    FROM fetched LEFT JOIN published_bars AS old
        ON (old.symbol, old.exchange, old.timestamp) = (fetched.symbol, fetched.exchange, trade_time)
    GROUP BY ALL
), last_tries AS (
    SELECT ts_code, arg_max(verdict, attempt) AS verdict FROM checked
    WHERE asset = 'stock' AND {IN_EXPORT_RANGE} AND attempt <= 3 GROUP BY ALL
)
SELECT ts_code, if(action = 'skip' OR bars > 0, 'complete', 'failed') AS status,
       if(action = 'skip', 'skipped_complete', NULL) AS resume_action,
       if(action = 'skip', claimed_rows, bars) AS row_count, overlap_rows,
       if(status = 'failed', coalesce(verdict, 'no_response'), NULL) AS error
FROM resumed LEFT JOIN done USING (ts_code) LEFT JOIN last_tries USING (ts_code)
LEFT JOIN ({RECEIPT_CHECK_SQL}) ON path = receipt_path"""

EXPORT_RESTART_SQL = build_upsert_sql(f"({STOCK_EXPORT_CTES} FROM fetched)")

EXPORT_ETF_BATCH_SQL = rf"""{RESPONSE_CTES}
SELECT ts_code, asset, {strip("name")} AS name, 0 AS page_offset, trade_time, open, close, high, low, vol, amount,
       trade_date
FROM normalized JOIN ({ETF_UNIVERSE_BUILD_SQL}) USING (ts_code)
WHERE asset = 'etf' AND {IN_EXPORT_RANGE} AND list_status = 'L' AND regexp_full_match(ts_code, '[0-9]{{6}}\.S[HZ]')"""

EXPORT_SHARDED_SQL = f"""{RESPONSE_CTES}
SELECT shard, count(DISTINCT ts_code) AS selected, count(DISTINCT ts_code) FILTER (trade_time IS NOT NULL) AS completed,
       selected - completed AS failed, count(trade_time) AS records, min(trade_time) AS first_trade_time,
       max(trade_time) AS last_trade_time, if(failed = 0, 'complete', 'complete_with_failures') AS status
FROM ({SHARD_ASSIGN_SQL}) LEFT JOIN (FROM normalized WHERE asset = 'stock' AND {IN_EXPORT_RANGE}) USING (ts_code)
GROUP BY shard"""

PROMOTE_RAW_FILES_SQL = f"""
WITH lines AS (
    SELECT line_no, code, size_bytes, file_rows,
           'legacy/1min/' || asset || '/' || {extract_symbol_sql("code")} || '_' || {suffix("code")} || '/'
               || split_part(raw_file, '/', -1) AS wanted,
           CASE WHEN contains(code, '.') AND size_bytes IS NOT NULL
                     AND NOT list_has_any(split(wanted, '/'), ['', '.', '..']) THEN wanted END AS target_path
    FROM (SELECT *, upper(coalesce(ts_code, '')) AS code FROM manifest_rows WHERE status = 'complete')
    LEFT JOIN {FILE_ROW_COUNTS_SQL} USING (raw_file)
), compared AS (
    SELECT lines.*,
           lag(lines.size_bytes, 1, listed.size_bytes) OVER (PARTITION BY target_path ORDER BY line_no) AS found
    FROM lines LEFT JOIN store_files AS listed ON path = target_path
)
SELECT line_no, code AS ts_code, target_path,
       CASE WHEN target_path IS NULL THEN 'failed' WHEN found = size_bytes THEN 'already_present' ELSE 'installed'
       END AS outcome,
       if(outcome = 'installed', file_rows, 0) AS records
FROM compared"""

BATCH_COUNTS_SQL = """
SELECT run_id, asset, count(*) AS selected, count(*) FILTER (kind = 'completed') AS completed,
       count(*) FILTER (kind = 'skipped') AS skipped, count(*) FILTER (kind = 'failed') AS failed,
       coalesce(sum(row_count) FILTER (kind = 'completed'), 0)::BIGINT AS records,
       if(failed = 0, 'complete', 'complete_with_failures') AS status
FROM (SELECT run_id, asset, row_count,
             CASE WHEN resume_action = 'skipped_complete' THEN 'skipped' WHEN status = 'complete' THEN 'completed'
                  ELSE 'failed' END AS kind
      FROM manifest_rows)
GROUP BY run_id, asset"""

FAILURE_STREAKS_SQL = """
WITH results AS (
    SELECT *, status IS DISTINCT FROM 'complete' AS is_failure FROM manifest_rows WHERE ts_code IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY run_id, asset, ts_code)
)
SELECT asset, ts_code, count(*) AS runs, count(*) FILTER (is_failure) AS failures,
       count(*) FILTER (failing_since) AS streak, max(run_id) AS last_run_id,
       max(run_id) FILTER (NOT is_failure) AS last_complete_run_id,
       last(error ORDER BY run_id) FILTER (is_failure) AS last_error
FROM (SELECT *, bool_and(is_failure) OVER (PARTITION BY asset, ts_code ORDER BY run_id DESC) AS failing_since
      FROM results)
GROUP BY ALL"""

EXPORTED_RANGE_UNION_SQL = """
WITH asked AS (
    SELECT DISTINCT ts_code, requested_start AS lo, requested_end AS hi FROM manifest_rows
    WHERE status = 'complete' AND ts_code IS NOT NULL AND requested_start <= requested_end
), openings AS (
    SELECT DISTINCT ts_code, lo AS span_start FROM asked AS own
    WHERE NOT EXISTS (FROM asked WHERE ts_code = own.ts_code AND lo < own.lo AND hi + INTERVAL 1 SECOND >= own.lo)
)
SELECT asked.ts_code, span_start, max(hi) AS span_end, count(*) AS ranges
FROM asked ASOF JOIN openings ON asked.ts_code = openings.ts_code AND lo >= span_start GROUP BY ALL"""
