"""Build the stock and ETF universe, select instruments for export, and assign them to shards.

Instrument lists arrive as lines of string columns with a ``line_no``. They are merged from several sources, so a
field may appear under either of two column names. An instrument may have several lines; the last takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    substring,
    upper,
    when,
)

from barloom.functions.codes import (
    canonical_code,
    make_code,
    extract_exchange,
    normalize_exchange,
    extract_symbol,
)
from barloom.functions.numbers import integer_divide
from barloom.functions.text import (
    first_matching_label,
    null_if_empty,
    empty_if_null,
    trimmed,
)
from barloom.functions.times import loose_date
from barloom.operators.columns import (
    with_columns_evaluated_once,
    first_non_empty,
    require_columns,
)
from barloom.operators.ordered import latest, numbered
from barloom.schemas import INSTRUMENT_KEY
from barloom.session import join_lookup

LISTED_STATUSES = ("L",)

# A fund is classified as an ETF if its name contains the ETF marker but not the feeder fund marker.
ETF_NAME_MARKER = "ETF"
FEEDER_NAME_MARKER = "ETF联接"
# Values of ``source_basis``, which records why a fund is included in the ETF list.
BASIS_ACTIVE = "active_etf_manifest+fund_basic"
BASIS_NAME = "fund_basic_name_contains_etf"

FUND_COLUMNS = ("ts_code", "name", "list_date", "delist_date")


def _get_cell(lines: DataFrame, *column_names: str) -> Column:
    return trimmed(first_non_empty(lines, *column_names))


def _code_parts() -> list[Column]:
    return [
        extract_symbol("ts_code").alias("symbol"),
        extract_exchange("ts_code").alias("exchange"),
    ]


def _parse_lines(lines: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Parse each line, adding its canonical ``ts_code`` (null if invalid) and the status filter flag ``wanted``."""
    allowed_statuses = [status.strip().upper() for status in statuses if status.strip()]
    filter_by_status = allowed_statuses and {"list_status", "status"} & set(
        lines.columns
    )
    status = upper(_get_cell(lines, "list_status", "status"))
    fallback_code = make_code(_get_cell(lines, "symbol"), _get_cell(lines, "exchange"))
    normalized = lines.select(
        "line_no",
        coalesce(
            null_if_empty(_get_cell(lines, "ts_code", "code")), fallback_code
        ).alias("given_code"),
        _get_cell(lines, "name").alias("name"),
        _get_cell(lines, "list_date").alias("list_date"),
        status.alias("list_status"),
        (status.isin(allowed_statuses) if filter_by_status else lit(True)).alias(
            "wanted"
        ),
    )
    return with_columns_evaluated_once(normalized, ts_code=canonical_code("given_code"))


def select_instruments(
    lines: DataFrame, statuses: Sequence[str] = LISTED_STATUSES
) -> DataFrame:
    """Select instruments to export: filter to allowed statuses and valid codes, then keep the last line per code.

    The status filter is skipped if ``statuses`` is empty or the list has no status column.
    """
    valid_lines = _parse_lines(lines, statuses).where("wanted AND ts_code IS NOT NULL")
    return latest(valid_lines, ["ts_code"], ["line_no"]).select(
        "ts_code", *_code_parts(), "name", "list_date", "line_no", "list_status"
    )


def select_rejected_lines(
    lines: DataFrame, statuses: Sequence[str] = LISTED_STATUSES
) -> DataFrame:
    """Return the lines that ``select_instruments`` excludes, with the rejection reason."""
    parsed = _parse_lines(lines, statuses)
    selected_lines = (
        parsed.where("wanted AND ts_code IS NOT NULL")
        .groupBy("ts_code")
        .agg(F.max("line_no").alias("line_no"))
    )
    reason = first_matching_label(
        {"status": ~col("wanted"), "invalid_code": isnull("ts_code")}, "superseded"
    )
    return parsed.join(selected_lines.select("line_no"), "line_no", "left_anti").select(
        "line_no", "ts_code", reason.alias("reason")
    )


def parse_codes(codes: DataFrame) -> DataFrame:
    """Return each distinct ``ts_code`` in an explicit list as ``given_code``, with its canonical form or ``error``."""
    error = first_matching_label(
        {
            "no_suffix": ~col("given_code").contains("."),
            "unsupported": isnull("ts_code"),
        }
    )
    return (
        codes.select(empty_if_null("ts_code").alias("given_code"))
        .distinct()
        .withColumn("ts_code", canonical_code("given_code"))
        .select("given_code", "ts_code", *_code_parts(), error.alias("error"))
    )


def with_code_position(instruments: DataFrame) -> DataFrame:
    """Add each instrument's zero-based ``position`` in code order and the ``total`` number of instruments."""
    # The first three digits partition canonical codes into at most 1,000 blocks of at most 3,000 codes each.
    return numbered(instruments, [], ["ts_code"], substring("ts_code", 1, 3))


def assign_shards(instruments: DataFrame, shard_count: int) -> DataFrame:
    """Assign instruments to shards round-robin in code order. Adds ``sort_index``, ``shard`` and ``shard_position``."""
    if shard_count < 1:
        raise ValueError("there must be at least one shard")
    position = col("position")
    return with_code_position(instruments).select(
        *instruments.columns,
        position.alias("sort_index"),
        (position % shard_count).cast("int").alias("shard"),
        integer_divide(position, shard_count).alias("shard_position"),
    )


def listings(lines: DataFrame) -> DataFrame:
    """Return each instrument's listing date, delisting date and status, for coverage reports.

    More lenient than ``select_instruments``: accepts any non-empty symbol and exchange, regardless of status.
    """
    code = upper(_get_cell(lines, "code", "instrument"))
    exchange_suffix = when(code.contains("."), extract_exchange(code))
    normalized = lines.select(
        "line_no",
        coalesce(
            null_if_empty(upper(_get_cell(lines, "symbol"))), extract_symbol(code)
        ).alias("symbol"),
        normalize_exchange(
            coalesce(null_if_empty(_get_cell(lines, "exchange")), exchange_suffix)
        ).alias("exchange"),
        first_non_empty(lines, "list_date", "listing_date").alias("listing_date"),
        first_non_empty(lines, "delist_date", "delisting_date").alias("delisting_date"),
        null_if_empty(_get_cell(lines, "list_status", "status")).alias(
            "universe_status"
        ),
    )
    return (
        latest(
            normalized.where("symbol != '' AND exchange != ''"),
            INSTRUMENT_KEY,
            ["line_no"],
        )
        .withColumns(
            {name: loose_date(name) for name in ("listing_date", "delisting_date")}
        )
        .drop("line_no")
    )


def etf_list(funds: DataFrame, active_etfs: DataFrame | None, as_of: str) -> DataFrame:
    """Return the exchange-listed ETFs in ``funds``, with their status on the ``as_of`` date (yyyyMMdd).

    ``active_etfs`` lists the ETFs already being ingested. They are included regardless of name, and their name in
    ``active_etfs`` takes precedence over the one in ``funds``.
    """
    require_columns(funds, FUND_COLUMNS, "the fund list")
    if active_etfs is None or "ts_code" not in active_etfs.columns:
        active_etfs = funds.limit(0)
    active_names = active_etfs.groupBy(empty_if_null("ts_code").alias("ts_code")).agg(
        max_by(first_non_empty(active_etfs, "name"), "line_no").alias("active_name")
    )
    is_active = isnotnull("active_name")
    name = upper("name")
    list_date = col("list_date")
    delist_date = col("delist_date")
    normalized = funds.select(
        "line_no", *(empty_if_null(column).alias(column) for column in FUND_COLUMNS)
    )
    exchange_funds = normalized.where(
        "endswith(ts_code, '.SH') OR endswith(ts_code, '.SZ')"
    )
    etfs = join_lookup(exchange_funds, active_names, "ts_code", "left").where(
        is_active
        | (
            name.contains(ETF_NAME_MARKER)
            & ~name.contains(FEEDER_NAME_MARKER)
            & (list_date != "")
        )
    )
    symbol, exchange = _code_parts()
    return latest(etfs, ["ts_code"], ["line_no"]).select(
        "ts_code",
        symbol,
        coalesce(null_if_empty("active_name"), "name").alias("name"),
        list_date,
        delist_date,
        exchange,
        first_matching_label(
            {"P": list_date > as_of, "D": (delist_date != "") & (delist_date <= as_of)},
            "L",
        ).alias("list_status"),
        when(is_active, BASIS_ACTIVE).otherwise(BASIS_NAME).alias("source_basis"),
    )


def etf_listings(etfs: DataFrame) -> DataFrame:
    """Convert ``etf_list`` output to the ``listings`` schema. Codes are split at the last dot but not normalized."""
    return etfs.select(
        regexp_replace("ts_code", r"\.[^.]*\z", "").alias("symbol"),
        extract_exchange("ts_code").alias("exchange"),
        loose_date("list_date").alias("listing_date"),
        loose_date("delist_date").alias("delisting_date"),
        col("list_status").alias("universe_status"),
    )


def count_etf_statuses(etfs: DataFrame) -> DataFrame:
    """Return a single row with the total, listed, delisted and pending ETF counts."""
    return etfs.selectExpr(
        "count(*) AS total",
        "count_if(list_status = 'L') AS listed",
        "count_if(list_status = 'D') AS delisted",
        "count_if(list_status = 'P') AS pending",
    )


def get_sector_memberships(sector_members: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``sector`` and ``ts_code``."""
    return sector_members.select("sector", "ts_code").dropna().distinct()


def collect_sector_codes(sector_members: DataFrame) -> DataFrame:
    """Return one row per sector with its sorted, deduplicated codes."""
    return (
        get_sector_memberships(sector_members)
        .groupBy("sector")
        .agg(
            sort_array(collect_list("ts_code")).alias("codes"),
            count("*").alias("code_count"),
        )
    )
