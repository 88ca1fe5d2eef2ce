"""DuckDB SQL equivalents of the instrument list and trading calendar queries."""

from barloom.plans.common_sql import (
    first_non_empty_sql,
    extract_symbol_sql,
    loose_date,
    strip,
    suffix,
    normalize_exchange_sql,
)

_STOCK_LINES_SQL = f"""
WITH cells AS (
    SELECT line_no, {first_non_empty_sql("name")} AS name, {first_non_empty_sql("list_date")} AS list_date,
           upper({first_non_empty_sql("list_status", "status")}) AS status,
           upper(coalesce(nullif({first_non_empty_sql("ts_code", "code")}, ''), {first_non_empty_sql("symbol")} || '.' || {first_non_empty_sql("exchange")})) AS code
    FROM universe_rows
), halves AS (SELECT *, {extract_symbol_sql("code")} AS symbol, {normalize_exchange_sql(strip(suffix("code")))} AS exchange FROM cells)
SELECT *, CASE WHEN regexp_full_match(symbol, '[0-9]{{6}}') AND exchange IN ('SH', 'SZ', 'BJ')
               THEN symbol || '.' || exchange END AS ts_code
FROM halves"""

UNIVERSE_LOAD_SQL = f"""
SELECT ts_code, symbol, exchange, name, list_date, line_no FROM ({_STOCK_LINES_SQL})
WHERE status = 'L' AND ts_code IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY ts_code)"""

UNIVERSE_REJECTS_SQL = f"""
SELECT line_no, ts_code,
       CASE WHEN status != 'L' THEN 'status' WHEN ts_code IS NULL THEN 'invalid_code' ELSE 'superseded' END AS reason
FROM ({_STOCK_LINES_SQL}) WHERE line_no NOT IN (SELECT line_no FROM ({UNIVERSE_LOAD_SQL}))"""

COVERAGE_UNIVERSE_LOAD_SQL = f"""
WITH cells AS (
    SELECT line_no, upper({first_non_empty_sql("symbol")}) AS own_symbol, upper({first_non_empty_sql("exchange")}) AS own_exchange,
           upper({first_non_empty_sql("code")}) AS code, {loose_date(first_non_empty_sql("list_date", "listing_date"))} AS listed,
           {loose_date(first_non_empty_sql("delist_date", "delisting_date"))} AS delisted,
           nullif({first_non_empty_sql("list_status", "status")}, '') AS universe_status
    FROM universe_rows
), named AS (
    SELECT *, coalesce(nullif(own_symbol, ''), split_part(code, '.', 1)) AS symbol,
           coalesce(nullif(own_exchange, ''), {strip(suffix("code"))}) AS venue
    FROM cells
)
SELECT symbol, {normalize_exchange_sql("venue")} AS exchange, listed AS listing_date, delisted AS delisting_date, universe_status
FROM named WHERE symbol != '' AND venue != ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY symbol, {normalize_exchange_sql("venue")})"""

CODE_LIST_PARSE_SQL = f"""
WITH given AS (
    SELECT DISTINCT coalesce(ts_code, '') AS given_code, upper({first_non_empty_sql("ts_code")}) AS code
    FROM (SELECT ts_code FROM fund_rows UNION ALL SELECT ts_code FROM active_etfs)
), checked AS (
    SELECT given_code, {extract_symbol_sql("code")} AS head, {normalize_exchange_sql(strip(suffix("code")))} AS tail,
           CASE WHEN NOT contains(code, '.') THEN 'no_suffix'
                WHEN NOT (regexp_full_match(head, '[0-9]{{6}}') AND tail IN ('SH', 'SZ', 'BJ')) THEN 'unsupported'
           END AS error
    FROM given
)
SELECT given_code, if(error IS NULL, head || '.' || tail, NULL) AS ts_code, if(error IS NULL, head, NULL) AS symbol,
       if(error IS NULL, tail, NULL) AS exchange, error
FROM checked"""

SHARD_ASSIGN_SQL = f"""
SELECT ts_code, sort_index, (sort_index % 4)::INT AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY sort_index) <= 20 AS in_trial
FROM (SELECT ts_code, row_number() OVER (ORDER BY ts_code) - 1 AS sort_index FROM ({UNIVERSE_LOAD_SQL}))"""

ETF_UNIVERSE_BUILD_SQL = """
WITH active AS (
    SELECT coalesce(ts_code, '') AS ts_code, arg_max(coalesce(name, ''), line_no) AS active_name
    FROM active_etfs GROUP BY 1
), funds AS (SELECT line_no, coalesce(COLUMNS(* EXCLUDE line_no), '') FROM fund_rows)
SELECT ts_code, split_part(ts_code, '.', 1) AS symbol, coalesce(nullif(active_name, ''), funds.name) AS name,
       list_date, delist_date, right(ts_code, 2) AS exchange,
       CASE WHEN list_date > '20250905' THEN 'P' WHEN delist_date != '' AND delist_date <= '20250905' THEN 'D'
            ELSE 'L' END AS list_status,
       if(active_name IS NULL, 'fund_basic_name_contains_etf', 'active_etf_manifest+fund_basic') AS source_basis
FROM funds LEFT JOIN active USING (ts_code)
WHERE right(ts_code, 3) IN ('.SH', '.SZ')
  AND (active_name IS NOT NULL OR list_date != '' AND funds.name ILIKE '%etf%' AND funds.name NOT ILIKE '%etf联接%')
QUALIFY line_no = max(line_no) OVER (PARTITION BY ts_code)"""

ETF_STATUS_COUNTS_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (list_status = 'L') AS listed,
       count(*) FILTER (list_status = 'D') AS delisted, count(*) FILTER (list_status = 'P') AS pending
FROM ({ETF_UNIVERSE_BUILD_SQL})"""

SECTOR_CODES_SQL = """
SELECT sector, list(DISTINCT ts_code ORDER BY ts_code) AS codes, count(DISTINCT ts_code) AS code_count
FROM sector_members WHERE sector IS NOT NULL AND ts_code IS NOT NULL GROUP BY sector"""

CALENDAR_EXTRACT_SQL = f"""
WITH nodes AS (
    SELECT file_name, node.id, node.parent, node.type, node.value
    FROM calendar_files, json_tree(TRY_CAST(body AS JSON)) AS node
), dated AS (
    SELECT element.file_name, holder.id AS array_id, {loose_date("element.value::VARCHAR")} AS cal_date
    FROM nodes AS element JOIN nodes AS holder ON holder.file_name = element.file_name AND holder.id = element.parent
    WHERE holder.type = 'ARRAY' AND cal_date IS NOT NULL
), winners AS (
    SELECT file_name, array_id FROM dated GROUP BY file_name, array_id
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, array_id) = 1
)
SELECT DISTINCT file_name, cal_date FROM dated JOIN winners USING (file_name, array_id)"""

CALENDAR_DAYS_SQL = f"(SELECT DISTINCT cal_date FROM ({CALENDAR_EXTRACT_SQL}))"


def build_effective_calendar_sql(bars_table: str) -> str:
    return f"""
    WITH listed_days AS {CALENDAR_DAYS_SQL}, seen_days AS (SELECT DISTINCT timestamp::DATE AS cal_date FROM {bars_table})
    SELECT cal_date, row_number() OVER (ORDER BY cal_date) - 1 AS day_index,
           cal_date IN (FROM listed_days) AS listed, cal_date IN (FROM seen_days) AS observed
    FROM (FROM listed_days UNION FROM seen_days)
    WHERE cal_date <= (SELECT max(cal_date) FROM seen_days) AND EXISTS (FROM listed_days)"""


EFFECTIVE_CALENDAR_SQL = build_effective_calendar_sql("published_bars")
