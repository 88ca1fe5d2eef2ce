"""DuckDB SQL for the build and release queries."""

from barloom.plans.common_sql import (
    EXPORT_LABEL,
    PUBLISHED,
    normalize_exchange_sql,
    nullify_nan_sql,
)
from barloom.plans.coverage_sql import ETF_LISTINGS_SQL, build_coverage_ctes
from barloom.plans.exports_sql import STOCK_EXPORT_CTES
from barloom.plans.overlays_sql import SNAPSHOT_OVERLAY_SQL

_REQUIRED_COLUMNS = "['trade_time', 'open', 'high', 'low', 'close', 'vol', 'amount']"


def _build_ctes(files: str = "store_files", raw_rows: str = "raw_bars") -> str:
    """Return the CTEs shared by the build queries.

    These include ``directories``, ``sources`` (input files), ``failures``, ``ranked`` (rows ranked for
    deduplication, where ``place = 1`` is kept) and ``built`` (per-instrument totals).
    """
    return f"""
    WITH all_rows AS MATERIALIZED (FROM {raw_rows}), listing AS (
        SELECT path, column_names, unnest(regexp_extract(path, '(?s)^(raw/1min/[^/]+/([^/]+))/(.+)$',
                                                         ['directory', 'folder', 'rest']))
        FROM {files}
    ), directories AS (
        SELECT directory, nullif(regexp_extract(folder, '(?s)^(.+)_[A-Za-z]+$', 1), '') AS symbol,
               if(symbol IS NULL, NULL, {normalize_exchange_sql("upper(split_part(folder, '_', -1))")}) AS exchange,
               CASE WHEN symbol IS NULL THEN 'ignored'
                    WHEN bool_or(rest LIKE '%.parquet' AND rest NOT LIKE '%/%') THEN 'source' ELSE 'empty' END AS state,
               count(*) FILTER (rest LIKE '%.parquet') AS parquet_files
        FROM listing WHERE directory != '' GROUP BY directory, folder
    ), sources AS MATERIALIZED (
        SELECT path AS file_path, symbol, exchange, list_has_all(column_names, {_REQUIRED_COLUMNS}) IS NOT TRUE AS lacks_columns,
               (SELECT count(*) FROM all_rows WHERE all_rows.file_path = path) AS file_rows,
               path IN (SELECT file_path FROM all_rows WHERE trade_time IS NULL) AS has_null_time
        FROM listing JOIN directories USING (directory) WHERE state = 'source' AND path LIKE '%.parquet'
    ), failures AS (
        SELECT symbol, exchange,
               CASE WHEN bool_or(lacks_columns) THEN 'missing_columns' WHEN sum(file_rows) = 0 THEN 'no_records'
                    WHEN bool_or(has_null_time) THEN 'null_time' END AS error,
               CASE error WHEN 'missing_columns' THEN count(*) FILTER (lacks_columns) WHEN 'no_records' THEN count(*)
                          ELSE count(*) FILTER (has_null_time) END AS bad_files
        FROM sources GROUP BY symbol, exchange HAVING error IS NOT NULL
    ), ranked AS MATERIALIZED (
        SELECT *, count(DISTINCT file_path) OVER (PARTITION BY symbol, exchange, trade_time) AS holders,
               row_number() OVER (PARTITION BY symbol, exchange, trade_time
                                  ORDER BY string_split(file_path, '/') DESC, row_no DESC) AS place
        FROM sources JOIN all_rows USING (file_path) ANTI JOIN failures USING (symbol, exchange)
    ), built AS MATERIALIZED (
        FROM (SELECT symbol, exchange, count(*) AS input_files FROM sources GROUP BY ALL)
        LEFT JOIN (SELECT symbol, exchange, count(*) FILTER (place = 1) AS records,
                          count(*) FILTER (place > 1) AS duplicate_records_removed,
                          min(trade_time) AS first_timestamp, max(trade_time) AS last_timestamp
                   FROM ranked GROUP BY ALL) USING (symbol, exchange)
    )"""


def _release_sql(files: str, raw_rows: str, **coverage_kwargs: str) -> str:
    snapshot = (
        "(SELECT symbol, exchange, trade_time AS timestamp FROM ranked WHERE place = 1)"
    )
    return f"""{_build_ctes(files, raw_rows)},
    report AS MATERIALIZED ({build_coverage_ctes(snapshot, **coverage_kwargs)} FROM covered)
    SELECT * FROM built JOIN report USING (symbol, exchange)"""


INSTRUMENT_DIRECTORIES_SQL = f"{_build_ctes()} SELECT * FROM directories"
BUILD_FAILURES_SQL = f"{_build_ctes()} SELECT * FROM failures"

SNAPSHOT_BUILD_SQL = f"""{_build_ctes()}
SELECT symbol, exchange, trade_time AS timestamp, {nullify_nan_sql("open", "high", "low", "close")}, vol AS volume,
       amount::DOUBLE AS turnover
FROM ranked WHERE place = 1"""

RAW_FILE_CONTRIBUTION_SQL = f"""{_build_ctes()}
SELECT file_path, symbol, exchange, count(place) AS records, count(*) FILTER (place = 1) AS winning_rows,
       count(DISTINCT trade_time) FILTER (holders = 1) AS sole_rows, winning_rows = 0 AS superseded
FROM sources LEFT JOIN ranked USING (file_path, symbol, exchange) ANTI JOIN failures USING (symbol, exchange)
GROUP BY file_path, symbol, exchange"""

_RANGE_IN_NAME = r"regexp_extract(file_path, '/bars_([0-9]{14})_([0-9]{14})\.parquet$', ['lo', 'hi'])"

MISLABELLED_RAW_FILES_SQL = f"""{_build_ctes()}
SELECT file_path, count(*) AS records, count(*) FILTER (ts_code != symbol || '.' || exchange) AS foreign_code_rows,
       count(*) FILTER (trade_time < try_strptime(named.lo, '%Y%m%d%H%M%S')
                        OR trade_time > try_strptime(named.hi, '%Y%m%d%H%M%S')) AS outside_range_rows,
       count(*) FILTER (trade_date != strftime(trade_time, '%Y%m%d')) AS wrong_date_rows
FROM (SELECT *, {_RANGE_IN_NAME} AS named FROM sources) JOIN all_rows USING (file_path)
GROUP BY file_path HAVING foreign_code_rows + outside_range_rows + wrong_date_rows > 0"""

SNAPSHOT_BUILD_REUSE_SQL = f"""{_build_ctes()}
SELECT symbol, exchange, 'reused' AS outcome, input_files, count(*) AS records, 0 AS duplicate_records_removed,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM built JOIN published_bars USING (symbol, exchange) GROUP BY symbol, exchange, input_files
UNION ALL BY NAME
SELECT *, if(records IS NULL, 'failed', 'built') AS outcome FROM built ANTI JOIN published_bars USING (symbol, exchange)
"""

DATASET_RELEASE_SQL = _release_sql("store_files", "raw_bars")


def _asset_release_sql(asset: str, **coverage_kwargs: str) -> str:
    files = f"(FROM store_files WHERE starts_with(path, 'raw/1min/{asset}/'))"
    return f"""
    SELECT '{asset}' AS asset, symbol, exchange, input_files, records, duplicate_records_removed, first_timestamp,
           last_timestamp, expected_start_date, expected_end_date, expected_trading_days, missing_trading_days,
           coverage_status
    FROM ({_release_sql(files, "raw_bars", **coverage_kwargs)})"""


MULTI_ASSET_RELEASE_SQL = f"""{_asset_release_sql("stock")}
UNION ALL {_asset_release_sql("etf", listings=ETF_LISTINGS_SQL, floor="2012-01-01")}"""

OVERLAY_RELEASE_SQL = f"""{build_coverage_ctes(f"({SNAPSHOT_OVERLAY_SQL})")}
SELECT symbol, exchange, count(*) AS records, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       expected_start_date, expected_end_date, expected_trading_days, missing_trading_days, coverage_status
FROM bars JOIN covered USING (symbol, exchange) GROUP BY ALL"""

GUARDED_PUBLISH_SQL = f"""{_build_ctes()}, rebuilt AS MATERIALIZED (
    SELECT symbol, exchange, trade_time AS timestamp, vol AS volume FROM ranked WHERE place = 1
), extended AS MATERIALIZED (
    SELECT symbol, exchange, timestamp, volume FROM {PUBLISHED}
    UNION ALL
    FROM rebuilt ANTI JOIN published_bars USING (symbol, exchange)
), facts AS (
    SELECT EXISTS (FROM rebuilt) AS builds,
           EXISTS (FROM sources SEMI JOIN published_bars USING (symbol, exchange)) AS reuses,
           EXISTS (FROM store_files WHERE path LIKE 'public/%' AND path NOT LIKE 'public/data/%'
                   AND (lower(path) LIKE '%quotebarn%' OR lower(content) LIKE '%quotebarn%')) AS leaks
), attempts AS (
    SELECT 1 AS attempt, if(builds OR reuses, 'published', 'refused_empty') AS outcome, false AS replaced FROM facts
    UNION ALL SELECT 2, 'refused_empty', false
    UNION ALL SELECT 3, if(builds, if(leaks, 'refused_marker', 'published'), 'refused_empty'), builds AND NOT leaks
              FROM facts
    UNION ALL SELECT 4, if(builds, 'published', 'refused_empty'), builds FROM facts
)
SELECT attempt, symbol, exchange, outcome, count(*) AS records, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp, coalesce(sum(volume), 0)::BIGINT AS volume
FROM attempts JOIN (SELECT *, false AS replaced FROM extended UNION ALL SELECT *, true FROM rebuilt) USING (replaced)
GROUP BY attempt, symbol, exchange, outcome"""


def _synced_files_sql(asset: str) -> str:
    """Return SQL that lists an asset's public files after each of the two syncs."""
    is_etf = "'public/data/etf_1m/' || exchange || '/' || symbol || '.parquet' IN (SELECT path FROM store_files)"
    is_alphanumeric = (
        "regexp_full_match(symbol || '/' || exchange, '[A-Za-z0-9]+/[A-Za-z0-9]+')"
    )
    files = f"(FROM store_files WHERE starts_with(path, 'raw/1min/{asset}/'))"
    return f"""({_build_ctes(files)}, copied AS MATERIALIZED (
        SELECT symbol, exchange, timestamp, volume FROM {PUBLISHED}
        WHERE if({is_etf}, 'etf', 'stock') = '{asset}' AND {is_alphanumeric}
    ), rebuilt AS MATERIALIZED (
        SELECT symbol, exchange, trade_time, vol FROM ranked WHERE place = 1 AND {is_alphanumeric}
    )
    SELECT release_no, 'data/{asset}_1m/' || exchange || '/' || symbol || '.parquet' AS path, symbol, exchange,
           count(*) AS records, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
           coalesce(sum(volume), 0)::BIGINT AS volume
    FROM (SELECT 1 AS release_no, * FROM copied
          UNION ALL SELECT 2, * FROM rebuilt
          UNION ALL SELECT 2, * FROM copied WHERE NOT EXISTS (FROM rebuilt))
    GROUP BY release_no, symbol, exchange)"""


PUBLIC_TREE_SYNC_SQL = (
    f"{_synced_files_sql('stock')} UNION ALL {_synced_files_sql('etf')}"
)

_RAW_ROW_COLUMNS = "file_path, row_no, trade_time, open, high, low, close, vol, amount"

EXPORT_AND_RELEASE_SQL = f"""{STOCK_EXPORT_CTES}, new_rows AS MATERIALIZED (
    SELECT *, 'raw/1min/stock/' || symbol || '_' || exchange || '/bars_{EXPORT_LABEL}.parquet' AS file_path,
           row_number() OVER (PARTITION BY ts_code ORDER BY trade_time) AS row_no
    FROM fetched
), updated_files AS (
    SELECT DISTINCT file_path AS path, {_REQUIRED_COLUMNS} AS column_names FROM new_rows
    UNION ALL
    SELECT path, column_names FROM store_files WHERE path NOT IN (SELECT file_path FROM new_rows)
), updated_rows AS (
    SELECT {_RAW_ROW_COLUMNS} FROM new_rows UNION ALL SELECT {_RAW_ROW_COLUMNS} FROM raw_bars ANTI JOIN new_rows USING (file_path)
)
SELECT symbol, exchange, input_files, records, duplicate_records_removed, first_timestamp, last_timestamp,
       expected_trading_days, missing_trading_days, coverage_status
FROM ({_release_sql("updated_files", "updated_rows")})"""
