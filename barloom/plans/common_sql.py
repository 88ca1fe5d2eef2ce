"""Shared DuckDB SQL fragments and expression builders."""

PUBLISHED = "(SELECT DISTINCT * FROM published_bars)"
IN_EXPORT_RANGE = (
    "requested_start = '2025-08-28 00:00:00' AND requested_end = '2025-09-05 23:59:59'"
)
EXPORT_LABEL = "20250828000000_20250905235959"


def strip(expr: str) -> str:
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def first_non_empty_sql(*columns: str) -> str:
    """Return SQL for the first non-empty value in ``columns``, with surrounding whitespace trimmed."""
    return strip(
        "coalesce(" + "".join(f"nullif({column}, ''), " for column in columns) + "'')"
    )


def normalize_exchange_sql(exchange: str) -> str:
    return f"""CASE {exchange} WHEN 'SSE' THEN 'SH' WHEN 'SHSE' THEN 'SH' WHEN 'SZSE' THEN 'SZ' WHEN 'BSE' THEN 'BJ'
               ELSE {exchange} END"""


def extract_symbol_sql(code: str) -> str:
    return rf"regexp_extract({code}, '(?s)^(.*)\.', 1)"


def suffix(code: str) -> str:
    return rf"regexp_extract({code}, '\.([^.]*)$', 1)"


def extract_digits_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def loose_date(expr: str) -> str:
    return f"try_strptime(regexp_extract({extract_digits_sql(expr)}, '^[0-9]{{8}}'), '%Y%m%d')::DATE"


def strict_time(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"


def try_parse_json_sql(expr: str, json_type: str) -> str:
    """Return SQL that parses ``expr`` as JSON, yielding null unless it matches ``json_type`` ('OBJECT' or 'ARRAY')."""
    return f"CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = '{json_type}' THEN TRY_CAST({expr} AS JSON) END"


def nullify_nan_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"
        for column in columns
    )


def nullify_non_finite_sql(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"
        for column in columns
    )


def ohlc_agg_sql(time_col: str) -> str:
    return f"""
        first(open ORDER BY {time_col}) FILTER (isfinite(open)) AS open,
        max(high) FILTER (isfinite(high)) AS high,
        min(low) FILTER (isfinite(low)) AS low,
        last(close ORDER BY {time_col}) FILTER (isfinite(close)) AS close"""


def build_upsert_sql(raw_rows: str) -> str:
    """Return SQL for the snapshot after upserting ``raw_rows``, which must be deduplicated and have symbol and exchange."""
    return f"""
    SELECT symbol, exchange, timestamp, {nullify_nan_sql("open", "high", "low", "close")}, volume, {nullify_nan_sql("turnover")}
    FROM (SELECT *, 0 AS age FROM published_bars
          UNION ALL
          SELECT symbol, exchange, trade_time, open, high, low, close, vol, amount::DOUBLE, -1 FROM {raw_rows})
    QUALIFY row_number() OVER (PARTITION BY symbol, exchange, timestamp ORDER BY age) = 1"""


def build_incoming_bars_sql(raw_rows: str) -> str:
    """Return SQL that deduplicates raw rows, keeping the latest written row for each valid code and trade time."""
    return rf"""(
    SELECT *, left(ts_code, 6) AS symbol, right(ts_code, 2) AS exchange, trade_time AS timestamp FROM {raw_rows}
    WHERE trade_time IS NOT NULL AND regexp_full_match(ts_code, '[0-9]{{6}}\.(SH|SZ|BJ)')
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_time ORDER BY (written_at, file_path, row_no) DESC) = 1)"""
