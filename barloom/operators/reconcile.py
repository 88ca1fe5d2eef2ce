"""Reconciliation checks across file listings, receipts, manifests and the published snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    upper,
)

from barloom.functions.codes import make_code
from barloom.functions.paths import LEGACY_ROOT, PUBLIC_ROOT, RAW_ROOT
from barloom.functions.text import extract_group, first_matching_label, matches
from barloom.operators.build import select_source_directories
from barloom.operators.manifests import LINE_ORDER
from barloom.operators.ordered import latest
from barloom.schemas import INSTRUMENT_KEY
from barloom.session import prepare_lookup, broadcast_if_small


def select_public_data_files(store_files: DataFrame) -> DataFrame:
    return store_files.where(col("path").startswith(f"{PUBLIC_ROOT}/data/"))


def with_asset(published: DataFrame, store_files: DataFrame) -> DataFrame:
    """Add an ``asset`` column: 'etf' if the instrument has a file in the public ETF folder, otherwise 'stock'."""
    etf_folder = f"{PUBLIC_ROOT}/data/etf_1m/"
    etf_files = broadcast_if_small(
        store_files.where(col("path").startswith(etf_folder)).select("path")
    )
    expected_path = concat(
        lit(etf_folder), "exchange", lit("/"), "symbol", lit(".parquet")
    )
    joined = published.join(etf_files, expected_path == col("path"), "left")
    return joined.selectExpr(
        *published.columns, "if(path IS NULL, 'stock', 'etf') AS asset"
    )


def classify_public_files(store_files: DataFrame, published: DataFrame) -> DataFrame:
    """Assign a ``state`` to each file in the public data folder.

    A data file is 'leftover' if its path does not identify an instrument, 'stale' if the instrument is not in the
    snapshot, 'no_source' if a rebuild would drop the instrument, and otherwise 'current'. Supports both the plain
    layout and the partitioned snapshot layout.
    """
    pattern = rf"{PUBLIC_ROOT}/data/[^/]+/([^/]+)/([^/]+)\.parquet"
    partition_pattern = r"/history/edition=[^/]+(?:/quarter=[^/]+)?/market=([^/]+)/code=([^/]+)/part-[^/]+(?=\.parquet)"
    plain_path = regexp_replace("path", partition_pattern, "/$1/$2")
    auxiliary_pattern = r"RELEASE\.json|releases/[0-9]{9}\.json|history/edition=[^/]+/_SUCCESS|recent/edition=.*"
    is_auxiliary_file = matches(
        "path", f"{PUBLIC_ROOT}/data/[^/]+/(?:{auxiliary_pattern})"
    )

    def flag_instruments(df: DataFrame, flag_column: str) -> DataFrame:
        return df.select(*INSTRUMENT_KEY).distinct().withColumn(flag_column, lit(True))

    source_instruments = flag_instruments(
        select_source_directories(store_files), "has_source"
    )
    instrument_flags = flag_instruments(published, "is_published").join(
        source_instruments, INSTRUMENT_KEY, "left"
    )
    state = first_matching_label(
        {
            "current": is_auxiliary_file,
            "leftover": isnull("symbol"),
            "stale": isnull("is_published"),
            "no_source": isnull("has_source"),
        },
        "current",
    )
    return (
        select_public_data_files(store_files)
        .withColumns(
            {
                "symbol": extract_group(plain_path, pattern, 2),
                "exchange": extract_group(plain_path, pattern, 1),
            }
        )
        .join(prepare_lookup(instrument_flags), INSTRUMENT_KEY, "left")
        .select("path", *INSTRUMENT_KEY, "size_bytes", state.alias("state"))
    )


def reconcile_store(
    store_files: DataFrame, checked_receipts: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Reconcile exported raw files across the store, receipts and manifests, reporting where each is missing."""
    stored_files = store_files.select(
        col("path").alias("raw_file"),
        matches("path", r"raw/(?:.*/)?bars_[^/]*\.parquet").alias("is_export"),
    )
    receipts = checked_receipts.dropna(subset="raw_file").selectExpr(
        "raw_file", "state AS receipt_state"
    )
    line_counts = (
        manifest.where("status = 'complete' AND raw_file != ''")
        .groupBy("raw_file")
        .count()
    )
    verdict = first_matching_label(
        {
            "lost_file": isnull("is_export"),
            "no_receipt": isnull("receipt_state"),
            "bad_receipt": col("receipt_state") != "valid",
            "no_manifest": isnull("count"),
        },
        "ok",
    )
    return (
        receipts.join(line_counts, "raw_file", "full")
        .join(stored_files, "raw_file", "full")
        .where("is_export OR receipt_state IS NOT NULL OR count IS NOT NULL")
        .select(
            "raw_file",
            isnotnull("is_export").alias("in_store"),
            "receipt_state",
            expr("coalesce(count, 0) AS manifest_lines"),
            verdict.alias("verdict"),
        )
    )


def reconcile_legacy(store_files: DataFrame) -> DataFrame:
    """Compare Parquet file sizes in the raw and legacy layouts, returning a ``state`` per relative ``path``."""

    def get_file_sizes(root: str, size_column: str) -> DataFrame:
        files = store_files.where(
            col("path").startswith(f"{root}/") & col("path").endswith(".parquet")
        )
        return files.selectExpr(
            f"substring(path, {len(root) + 2}) AS path", f"size_bytes AS {size_column}"
        )

    state = first_matching_label(
        {
            "not_promoted": "legacy_bytes IS NULL",
            "no_source": "raw_bytes IS NULL",
            "torn": "raw_bytes != legacy_bytes",
        },
        "ok",
    )
    joined = get_file_sizes(RAW_ROOT, "raw_bytes").join(
        get_file_sizes(LEGACY_ROOT, "legacy_bytes"), "path", "full"
    )
    return joined.withColumn("state", state)


def reconcile_universe(
    instruments: DataFrame, manifest: DataFrame, published: DataFrame, asset: str
) -> DataFrame:
    """Check that each instrument in the universe was exported and published, and flag exports outside it."""
    lines = (
        manifest.where(col("asset") == asset)
        .dropna(subset="ts_code")
        .withColumn("ts_code", upper("ts_code"))
    )
    latest_exports = latest(lines, ["ts_code"], LINE_ORDER).selectExpr(
        "ts_code", "coalesce(status, '') AS last_status"
    )
    published_codes = (
        published.select(make_code().alias("ts_code"))
        .distinct()
        .withColumn("published", lit(True))
    )
    verdict = first_matching_label(
        {
            "not_intended": isnull("intended"),
            "never_exported": isnull("last_status"),
            "last_export_failed": col("last_status") != "complete",
            "not_published": isnull("published"),
        },
        "ok",
    )
    return (
        instruments.selectExpr("ts_code", "true AS intended")
        .join(latest_exports, "ts_code", "full")
        .join(published_codes, "ts_code", "left")
        .select(
            "ts_code",
            isnotnull("intended").alias("in_universe"),
            "last_status",
            isnotnull("published").alias("is_published"),
            verdict.alias("verdict"),
        )
    )
