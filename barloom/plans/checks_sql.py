"""DuckDB SQL for the pre-publication checks."""

from barloom.plans.builds_sql import INSTRUMENT_DIRECTORIES_SQL
from barloom.plans.coverage_sql import SESSION_COMPLETENESS_SQL
from barloom.plans.exports_sql import RECEIPT_CHECK_SQL
from barloom.plans.overlays_sql import CHANGED_OVERLAP_BARS_SQL
from barloom.plans.raw_files_sql import EVEN_SAMPLE_SQL, build_validation_sql
from barloom.plans.universe_sql import UNIVERSE_LOAD_SQL

VALIDATE_BATCH_SQL = build_validation_sql("raw_bars")

_SAMPLED_LINES = build_validation_sql(f"({EVEN_SAMPLE_SQL})")
VALIDATE_SAMPLED_SQL = f"""
SELECT line_no, line.run_id, line.asset, line.ts_code, n AS records, if(n > 100, 100, n) AS sample_rows,
       quick.error AS sample_error, whole.error AS error, quick.error IS NULL AND whole.error IS NOT NULL AS missed
FROM manifest_rows AS line
JOIN ({_SAMPLED_LINES}) AS quick USING (line_no) JOIN ({VALIDATE_BATCH_SQL}) AS whole USING (line_no)
LEFT JOIN (SELECT path, count(*) AS n FROM raw_bars JOIN store_files ON path = file_path GROUP BY path)
    ON path = raw_file"""

VALIDATION_SUMMARY_SQL = f"""
SELECT run_id, asset, count(*) AS instruments, count(*) - count(error) AS completed, count(error) AS failed,
       coalesce(sum(records), 0)::BIGINT AS records, min(first_trade_time) AS first_trade_time,
       max(last_trade_time) AS last_trade_time, if(failed = 0, 'pass', 'fail') AS status
FROM ({VALIDATE_BATCH_SQL}) GROUP BY run_id, asset"""

MANIFEST_CONSISTENCY_SQL = """
SELECT line_no, row_count AS claimed_rows, if(path IS NULL, NULL, count(file_path)) AS file_rows,
       if(path IS NULL, NULL, count(*) FILTER (trade_time < requested_start OR trade_time > requested_end))
           AS outside_rows,
       CASE WHEN path IS NULL THEN 'missing_file' WHEN row_count IS DISTINCT FROM file_rows THEN 'row_mismatch'
            WHEN first_trade_time IS DISTINCT FROM min(trade_time) OR last_trade_time IS DISTINCT FROM max(trade_time)
                THEN 'time_mismatch'
            WHEN outside_rows > 0 THEN 'outside_range' ELSE 'ok' END AS verdict
FROM manifest_rows LEFT JOIN store_files ON path = raw_file LEFT JOIN raw_bars ON file_path = raw_file
WHERE status = 'complete' GROUP BY line_no, row_count, path, first_trade_time, last_trade_time"""

STORE_RECONCILIATION_SQL = f"""
WITH checked AS ({RECEIPT_CHECK_SQL}), lines AS (FROM manifest_rows WHERE status = 'complete' AND raw_file != ''),
known AS (
    SELECT path AS raw_file FROM store_files
    WHERE path LIKE 'raw/%.parquet' AND starts_with(split_part(path, '/', -1), 'bars_')
    UNION SELECT raw_file FROM checked WHERE raw_file IS NOT NULL UNION SELECT raw_file FROM lines
)
SELECT *, CASE WHEN NOT in_store THEN 'lost_file' WHEN receipt_state IS NULL THEN 'no_receipt'
               WHEN receipt_state != 'valid' THEN 'bad_receipt' WHEN manifest_lines = 0 THEN 'no_manifest'
               ELSE 'ok' END AS verdict
FROM (SELECT raw_file, raw_file IN (SELECT path FROM store_files) AS in_store, state AS receipt_state,
             (SELECT count(*) FROM lines WHERE lines.raw_file = known.raw_file) AS manifest_lines
      FROM known LEFT JOIN checked USING (raw_file))"""

LEGACY_RECONCILIATION_SQL = """
SELECT regexp_replace(path, '^[a-z]+/1min/', '') AS path, max(size_bytes) FILTER (path LIKE 'raw/%') AS raw_bytes,
       max(size_bytes) FILTER (path LIKE 'legacy/%') AS legacy_bytes,
       CASE WHEN raw_bytes = legacy_bytes THEN 'ok' WHEN count(*) = 2 THEN 'torn'
            WHEN raw_bytes IS NULL THEN 'no_source' ELSE 'not_promoted' END AS state
FROM store_files WHERE path LIKE 'raw/1min/%.parquet' OR path LIKE 'legacy/1min/%.parquet' GROUP BY 1"""

UNIVERSE_RECONCILIATION_SQL = f"""
SELECT *, CASE WHEN NOT in_universe THEN 'not_intended' WHEN last_status IS NULL THEN 'never_exported'
               WHEN last_status != 'complete' THEN 'last_export_failed' WHEN NOT is_published THEN 'not_published'
               ELSE 'ok' END AS verdict
FROM (SELECT ts_code, line_no IS NOT NULL AS in_universe, last_status,
             ts_code IN (SELECT symbol || '.' || exchange FROM published_bars) AS is_published
      FROM ({UNIVERSE_LOAD_SQL})
      FULL JOIN (SELECT upper(ts_code) AS ts_code, last(coalesce(status, '') ORDER BY run_id, line_no) AS last_status
                 FROM manifest_rows WHERE asset = 'stock' AND ts_code IS NOT NULL GROUP BY 1) USING (ts_code))"""

STALE_PUBLIC_FILES_SQL = rf"""
SELECT path, nullif(names.symbol, '') AS symbol, nullif(names.exchange, '') AS exchange, size_bytes,
       CASE WHEN names.symbol = '' THEN 'leftover'
            WHEN names NOT IN (SELECT struct_pack(exchange, symbol) FROM published_bars) THEN 'stale'
            WHEN names NOT IN (SELECT struct_pack(exchange, symbol) FROM ({INSTRUMENT_DIRECTORIES_SQL})
                               WHERE state = 'source') THEN 'no_source'
            ELSE 'current' END AS state
FROM (SELECT *, regexp_extract(path, '^public/data/[^/]+/([^/]+)/([^/]+)\.parquet$', ['exchange', 'symbol']) AS names
      FROM store_files WHERE path LIKE 'public/data/%')"""

MARKER_SCAN_SQL = """
SELECT path, CASE WHEN path ILIKE '%quotebarn%' THEN 'path'
                  WHEN path ILIKE '%.parquet' THEN if(footer_meta ILIKE '%quotebarn%', 'footer', NULL)
                  WHEN size_bytes <= 20000000 AND content ILIKE '%quotebarn%' THEN 'content' END AS found_in
FROM store_files WHERE path LIKE 'public/%' AND found_in IS NOT NULL"""

# DuckDB regexes do not support lookbehind, so mask any 'pid' preceded by a letter before counting matches.
PRIVATE_DATA_SCAN_SQL = r"""
WITH texts AS (
    SELECT path, lower(unnest([content, footer_meta])) AS text FROM store_files WHERE path LIKE 'public/%'
), counts AS (
    SELECT path, sum(len(regexp_extract_all(text, 'token *[=:] *[a-z0-9_-]+'))) AS token,
           sum(len(regexp_extract_all(text, 'account *[=:] *[a-z0-9_-]+'))) AS account,
           sum(len(regexp_extract_all(text, '[a-z]:\\|/home/|/users/'))) AS local_path,
           sum(len(regexp_extract_all(text, '0x[0-9a-f]{8,}'))) AS address,
           sum(len(regexp_extract_all(regexp_replace(text, '[a-z]+pid', '-', 'g'), 'pid *= *[0-9]+'))) AS pid,
           ends_with(lower(path), '.log')::INT AS log, ends_with(lower(path), '_complete.json')::INT AS receipt
    FROM texts GROUP BY path
)
SELECT path, kind, hits::BIGINT AS hits
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE path) INTO NAME kind VALUE hits) WHERE hits > 0"""

PUBLICATION_CHECKLIST_SQL = f"""
SELECT check_name, findings, findings = 0 AS passed, check_name != 'partial_last_day' AS blocking
FROM (
    SELECT 'validation' AS check_name, count(error) AS findings
    FROM (FROM ({VALIDATE_BATCH_SQL}) WHERE ts_code IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY run_id DESC, line_no DESC) = 1)
    UNION ALL SELECT 'universe', count(*) FROM ({UNIVERSE_RECONCILIATION_SQL}) WHERE in_universe AND verdict != 'ok'
    UNION ALL SELECT 'source_match', count(*) FROM ({CHANGED_OVERLAP_BARS_SQL})
    UNION ALL SELECT 'partial_last_day', count(*) FROM ({SESSION_COMPLETENESS_SQL}) WHERE partial_last_day
    UNION ALL SELECT 'markers', count(*) FROM ({MARKER_SCAN_SQL})
    UNION ALL SELECT 'private_data', count(DISTINCT path) FROM ({PRIVATE_DATA_SCAN_SQL})
)"""
