"""Column names and schemas shared across the library."""

from collections.abc import Collection, Iterable

import pyarrow as pa

SCHEMA_VERSION = 1

INSTRUMENT_KEY = ["symbol", "exchange"]
BAR_KEY = [*INSTRUMENT_KEY, "timestamp"]
INSTRUMENT_DAY_KEY = [*INSTRUMENT_KEY, "trade_date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume", "turnover"]
PUBLIC_COLUMNS = [*BAR_KEY, *BAR_VALUE_COLUMNS]

# A task is one instrument and time range requested from the provider. Each response counts as one attempt.
TASK_KEY = ["ts_code", "asset", "requested_start", "requested_end"]

# Ingestion order of raw rows. Later rows supersede earlier ones.
ARRIVAL_ORDER = ["written_at", "file_path", "row_no"]
ARRIVAL_SCHEMA = "file_path string, row_no bigint, written_at timestamp_ntz"

PUBLIC_SCHEMA = (
    "symbol string, exchange string, timestamp timestamp_ntz, "
    "open double, high double, low double, close double, volume bigint, turnover double"
)
RAW_SCHEMA = (
    "ts_code string, asset string, name string, page_offset int, trade_time timestamp_ntz, "
    "open double, close double, high double, low double, vol bigint, amount bigint, trade_date string"
)

TABLE_SCHEMAS = {
    "raw_bars": f"{RAW_SCHEMA}, {ARRIVAL_SCHEMA}",
    "published_bars": PUBLIC_SCHEMA,
    "bar_responses": (
        "response_id bigint, ts_code string, asset string, requested_start timestamp_ntz, "
        "requested_end timestamp_ntz, received_at timestamp_ntz, accepted int, status int, result string"
    ),
    "universe_rows": (
        "line_no bigint, ts_code string, code string, symbol string, exchange string, name string, "
        "list_status string, status string, list_date string, listing_date string, "
        "delist_date string, delisting_date string"
    ),
    "fund_rows": "line_no bigint, ts_code string, name string, list_date string, delist_date string",
    "active_etfs": "line_no bigint, ts_code string, name string",
    "sector_members": "sector string, ts_code string",
    "calendar_files": "file_name string, body string",
    "store_files": (
        "path string, size_bytes bigint, modified_at timestamp_ntz, column_names array<string>, "
        "footer_meta string, content string"
    ),
    "receipts": "path string, written_at timestamp_ntz, body string",
    "manifest_rows": (
        "line_no bigint, run_id string, asset string, ts_code string, name string, status string, "
        "resume_action string, requested_start timestamp_ntz, requested_end timestamp_ntz, row_count bigint, "
        "first_trade_time timestamp_ntz, last_trade_time timestamp_ntz, raw_file string, error string, "
        "elapsed_seconds double"
    ),
    "request_files": "file_name string, written_at timestamp_ntz, body string",
    "gap_reviews": "review_id bigint, ts_code string, trade_date string, reviewed_at timestamp_ntz, finding string",
}


def column_types(schema: str) -> dict[str, str]:
    """Parse one of this module's DDL schemas into an ordered mapping of column name to type."""
    return dict(field.split(" ") for field in schema.split(", "))


def select_schema(schema: str, columns: Iterable[str]) -> str:
    """Project one of this module's DDL schemas onto ``columns``."""
    types = column_types(schema)
    return ", ".join(f"{name} {types[name]}" for name in columns)


RAW_COLUMNS = list(column_types(RAW_SCHEMA))

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_schema(schema: str, required: Collection[str] = ()) -> pa.Schema:
    """Convert one of this module's DDL schemas to Arrow for Parquet files, with ``required`` columns non-nullable."""
    return pa.schema(
        (name, _ARROW_TYPES[dtype], name not in required)
        for name, dtype in column_types(schema).items()
    )
