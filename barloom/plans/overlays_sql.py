"""DuckDB SQL for the overlay queries."""

from barloom.plans.common_sql import (
    PUBLISHED,
    build_incoming_bars_sql,
    build_upsert_sql,
    nullify_nan_sql,
)
from barloom.plans.raw_files_sql import build_validation_sql

INCOMING_BARS_SQL = build_incoming_bars_sql("raw_bars")


def _field_changed_sql(field: str, raw_field: str) -> str:
    abs_diff = f"abs(old.{field} - new.{raw_field})"
    return f"if({abs_diff} > 1e-7 AND NOT isnan({abs_diff}), ['{field}'], [])"


_CHANGED_FIELDS_SQL = " || ".join(
    [
        *(
            _field_changed_sql(price, price)
            for price in ("open", "high", "low", "close")
        ),
        "if(old.volume IS DISTINCT FROM new.vol, ['volume'], [])",
        _field_changed_sql("turnover", "amount"),
    ]
)

SNAPSHOT_OVERLAY_SQL = build_upsert_sql(INCOMING_BARS_SQL)

_VALIDATED_ROWS_SQL = f"""(
FROM raw_bars WHERE file_path IN (
    SELECT raw_file FROM manifest_rows
    WHERE line_no IN (SELECT line_no FROM ({build_validation_sql("raw_bars")}) WHERE error IS NULL)))"""

VALIDATED_OVERLAY_SQL = build_upsert_sql(build_incoming_bars_sql(_VALIDATED_ROWS_SQL))

OVERLAY_QUARANTINE_SQL = r"""
SELECT file_path, row_no, ts_code, trade_time, if(trade_time IS NULL, 'null_time', 'invalid_code') AS reason
FROM raw_bars WHERE trade_time IS NULL OR NOT regexp_full_match(coalesce(ts_code, ''), '[0-9]{6}\.(SH|SZ|BJ)')"""

OVERLAY_COUNTERS_SQL = f"""
SELECT symbol, exchange, incoming_rows, coalesce(old_rows, 0) AS rows_before, rows_after,
       rows_after - rows_before AS rows_added, rows_before + incoming_rows - rows_after AS deduplicated,
       coalesce(shared, 0) AS overlap_rows, coalesce(changed, 0) AS changed_overlap_rows
FROM (SELECT symbol, exchange, count(*) AS incoming_rows FROM {INCOMING_BARS_SQL} GROUP BY ALL)
JOIN (SELECT symbol, exchange, count(*) AS rows_after FROM ({SNAPSHOT_OVERLAY_SQL}) GROUP BY ALL)
    USING (symbol, exchange)
LEFT JOIN (SELECT symbol, exchange, count(*) AS old_rows FROM published_bars GROUP BY ALL) USING (symbol, exchange)
LEFT JOIN (SELECT symbol, exchange, count(*) AS shared, count(*) FILTER (len({_CHANGED_FIELDS_SQL}) > 0) AS changed
           FROM published_bars AS old JOIN {INCOMING_BARS_SQL} AS new USING (symbol, exchange, timestamp) GROUP BY ALL)
    USING (symbol, exchange)"""

CHANGED_OVERLAP_BARS_SQL = f"""
SELECT symbol, exchange, timestamp, {_CHANGED_FIELDS_SQL} AS changed_fields,
       if(isnan(old.close), NULL, old.close) AS old_close, if(isnan(new.close), NULL, new.close) AS new_close,
       old.volume AS old_volume, new.vol AS new_volume
FROM {PUBLISHED} AS old JOIN {INCOMING_BARS_SQL} AS new USING (symbol, exchange, timestamp) WHERE len(changed_fields) > 0"""

SOURCE_RECONCILIATION_SQL = f"""
SELECT symbol, exchange, timestamp::DATE AS trade_date, count(new.symbol) AS source_rows,
       count(old.symbol) AS published_rows, count(old.symbol || new.symbol) AS shared_rows,
       coalesce(sum(vol), 0)::BIGINT AS source_volume, coalesce(sum(volume), 0)::BIGINT AS published_volume,
       CASE WHEN published_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'published_only'
            WHEN shared_rows = count(*) AND source_volume = published_volume THEN 'match' ELSE 'differs' END AS verdict
FROM {PUBLISHED} AS old FULL JOIN {INCOMING_BARS_SQL} AS new USING (symbol, exchange, timestamp) GROUP BY 1, 2, 3"""

PROVENANCE_BOUNDARIES_SQL = f"""
WITH origins AS (
    SELECT symbol, exchange, timestamp, if(ts_code IS NULL, 'earlier', 'overlay') AS origin
    FROM {PUBLISHED} FULL JOIN {INCOMING_BARS_SQL} USING (symbol, exchange, timestamp)
)
SELECT symbol, exchange, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp, origin,
       count(*) AS records
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, exchange ORDER BY timestamp)
                - row_number() OVER (PARTITION BY symbol, exchange, origin ORDER BY timestamp) AS run
      FROM origins)
GROUP BY symbol, exchange, origin, run"""

VOLUME_UNIT_CHECK_SQL = f"""
SELECT symbol, exchange, count(*) AS pairs, median(vol / volume) AS median_ratio,
       CASE WHEN median_ratio BETWEEN 50 AND 200 THEN 'published_too_small'
            WHEN median_ratio BETWEEN 0.005 AND 0.02 THEN 'published_too_large'
            WHEN median_ratio BETWEEN 0.5 AND 2 THEN 'ok' ELSE 'unclear' END AS verdict
FROM {PUBLISHED} JOIN {INCOMING_BARS_SQL} USING (symbol, exchange, timestamp) WHERE vol > 0 AND volume > 0
GROUP BY symbol, exchange"""

VOLUME_UNIT_REPAIR_SQL = f"""
SELECT symbol, exchange, timestamp, {nullify_nan_sql("open", "high", "low", "close")},
       CASE verdict WHEN 'published_too_small' THEN volume * 100
                    WHEN 'published_too_large' THEN round_even(volume / 100, 0)::BIGINT ELSE volume END AS volume,
       {nullify_nan_sql("turnover")}
FROM {PUBLISHED} LEFT JOIN ({VOLUME_UNIT_CHECK_SQL}) USING (symbol, exchange)"""
