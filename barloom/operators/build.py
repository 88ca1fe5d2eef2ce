"""Build snapshot rows from raw files: map directories to instruments, validate inputs and deduplicate bars."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    left,
    length,
    lit,
    nullif,
    size,
    substring_index,
    upper,
    when,
)

from barloom.functions.codes import make_code, resolve_exchange_alias
from barloom.functions.numbers import zero_if_null
from barloom.functions.paths import RAW_ROOT, base_name, path_sort_key
from barloom.functions.text import extract_group, first_matching_label, matches
from barloom.functions.times import format_compact_date, parse_range_bound
from barloom.operators.bundles import DAY, QUARTER, bundle_rows, deduplicate_bundles
from barloom.operators.ordered import CROWDED_ROWS
from barloom.operators.overlay import public_value_columns
from barloom.operators.validation import find_missing_columns
from barloom.schemas import INSTRUMENT_KEY
from barloom.session import prepare_lookup, broadcast_if_small, materialize

# The raw columns that a build reads.
BUILD_COLUMNS = ("trade_time", "open", "high", "low", "close", "vol", "amount")


def _extract_directory(path_col: str) -> Column:
    """Extract the ``raw/1min/ASSET/FOLDER`` prefix of a path."""
    return substring_index(path_col, "/", 4)


def _parse_instrument_directory(directory: Column) -> dict[str, Column]:
    """Parse the symbol and exchange from a directory name, which must have the form ``SYMBOL_EXCHANGE``."""
    dir_name = base_name(directory)
    suffix = substring_index(dir_name, "_", -1)
    symbol = left(dir_name, length(dir_name) - length(suffix) - 1)
    return {"symbol": symbol, "exchange": resolve_exchange_alias(upper(suffix))}


def _with_instrument_from_path(df: DataFrame) -> DataFrame:
    """Replace ``file_path`` with the instrument key and ``file_order`` derived from it."""
    path_columns = {
        **_parse_instrument_directory(_extract_directory("file_path")),
        "file_order": path_sort_key("file_path"),
    }
    return df.withColumns(path_columns).drop("file_path")


def _bundle_raw_bars(raw_bars: DataFrame, period: str) -> DataFrame:
    return _with_instrument_from_path(
        bundle_rows(
            raw_bars.select("file_path", *public_value_columns(), "row_no"), period
        )
    )


def _select_directory_entries(files: DataFrame) -> DataFrame:
    path = col("path")
    is_in_directory = path.startswith(f"{RAW_ROOT}/") & matches(
        path, f"{RAW_ROOT}/[^/]+/[^/]+/.+"
    )
    path_columns = {
        "directory": _extract_directory("path"),
        "is_parquet": path.endswith(".parquet"),
    }
    return files.where(is_in_directory).withColumns(path_columns)


def classify_instrument_directories(files: DataFrame) -> DataFrame:
    """Return one row per raw store directory, with its ``state``.

    The state is 'ignored' if the name is not ``SYMBOL_EXCHANGE``, 'empty' if it has no top-level Parquet file, and
    'source' otherwise. A build reads the Parquet files of a source directory recursively.
    """
    directory = col("directory")
    has_valid_name = matches(base_name(directory), ".+_[A-Za-z]+")
    is_top_level_parquet = expr("is_parquet AND substring_index(path, '/', 5) = path")
    return (
        _select_directory_entries(files)
        .groupBy(directory)
        .agg(
            count_if("is_parquet").alias("parquet_files"),
            bool_or(is_top_level_parquet).alias("filled"),
        )
        .select(
            directory,
            *(
                when(has_valid_name, column).alias(name)
                for name, column in _parse_instrument_directory(directory).items()
            ),
            first_matching_label(
                {"ignored": ~has_valid_name, "empty": ~col("filled")}, "source"
            ).alias("state"),
            "parquet_files",
        )
    )


def select_source_directories(files: DataFrame) -> DataFrame:
    return (
        classify_instrument_directories(files)
        .where("state = 'source'")
        .select("directory", *INSTRUMENT_KEY)
    )


def _select_source_files(files: DataFrame) -> DataFrame:
    """Return the Parquet files in source directories, with their instrument key."""
    return (
        _select_directory_entries(files)
        .where("is_parquet")
        .join(prepare_lookup(select_source_directories(files)), "directory")
    )


@dataclass(frozen=True)
class BuildInputs:
    """The inputs of a build, profiled in a single column-pruned scan of the raw bars.

    ``files`` has one row per source file or other file with bars. Only source files have an instrument key.
    """

    raw_bars: DataFrame
    files: DataFrame

    @classmethod
    def of(cls, store_files: DataFrame, raw_bars: DataFrame) -> BuildInputs:
        has_missing_columns = size(find_missing_columns(BUILD_COLUMNS)) > 0
        source_files = _select_source_files(store_files).select(
            col("path").alias("file_path"),
            *INSTRUMENT_KEY,
            has_missing_columns.alias("lacks_columns"),
        )
        file_stats = raw_bars.groupBy("file_path").agg(
            F.count("*").alias("records"),
            expr("bool_or(trade_time IS NULL) AS has_null_time"),
        )
        return cls(
            raw_bars,
            materialize(
                source_files.join(file_stats, "file_path", "full").fillna(
                    {"records": 0}
                )
            ),
        )

    def instruments(self) -> DataFrame:
        """Return ``input_files``, ``input_rows``, ``error`` and ``bad_files`` per instrument with a source directory."""
        bad_file_counts = {
            "missing_columns": count_if("lacks_columns"),
            "no_records": when(F.sum("records") == 0, F.count("*")),
            "null_time": count_if("has_null_time"),
        }
        return (
            self.files.dropna(subset="symbol")
            .groupBy(*INSTRUMENT_KEY)
            .agg(
                F.count("*").alias("input_files"),
                F.sum("records").alias("input_rows"),
                first_matching_label(
                    {error: count > 0 for error, count in bad_file_counts.items()}
                ).alias("error"),
                coalesce(
                    *(nullif(count, lit(0)) for count in bad_file_counts.values())
                ).alias("bad_files"),
            )
        )

    def buildable(self) -> DataFrame:
        return self.instruments().where("error IS NULL")

    def _rows(self, instruments: DataFrame) -> DataFrame:
        """Return the raw rows of ``instruments``.

        A build excludes few files, so this anti-joins on those instead of joining on the many files it reads.
        """
        excluded_files = materialize(
            self.files.join(
                prepare_lookup(instruments), INSTRUMENT_KEY, "left_anti"
            ).select("file_path")
        )
        return self.raw_bars.join(
            broadcast_if_small(excluded_files), "file_path", "left_anti"
        )

    def _rows_of_few(self, instruments: DataFrame) -> DataFrame:
        """Like ``_rows``, but for a few ``instruments``. Their path range is pushed down so the scan can skip data."""
        files = materialize(
            self.files.join(
                prepare_lookup(instruments), INSTRUMENT_KEY, "left_semi"
            ).select("file_path")
        )
        in_path_range = col("file_path").between(
            *files.select(F.min("file_path"), F.max("file_path")).first()
        )
        return self.raw_bars.where(in_path_range).join(
            broadcast_if_small(files), "file_path", "left_semi"
        )

    def bundles(self, instruments: DataFrame) -> DataFrame:
        """Return bundled bar versions for a subset of ``instruments()``. A bar's latest version is its snapshot row.

        Skewed instruments, which have too many rows for one task, are deduplicated across all tasks first and so
        include only their latest versions.
        """
        is_skewed = col("input_rows") > CROWDED_ROWS
        regular_bundles = _bundle_raw_bars(
            self._rows(instruments.where(~is_skewed)), QUARTER
        )
        skewed = instruments.where(is_skewed)
        return (
            regular_bundles
            if skewed.isEmpty()
            else regular_bundles.union(
                deduplicate_bundles(_bundle_raw_bars(self._rows_of_few(skewed), DAY))
            )
        )

    def contributions(self) -> DataFrame:
        """For each build input file, count the rows kept after deduplication and the timestamps unique to that file."""
        buildable = self.buildable()
        contribution_counts = (
            _with_instrument_from_path(self._rows(buildable))
            .groupBy(*INSTRUMENT_KEY, "trade_time")
            .agg(
                F.max("file_order").alias("file_order"),
                expr("min(file_order) = max(file_order) AS is_sole"),
            )
            .groupBy("file_order")
            .agg(
                F.count("*").alias("winning_rows"),
                count_if("is_sole").alias("sole_rows"),
            )
        )
        return (
            self.files.join(prepare_lookup(buildable), INSTRUMENT_KEY, "left_semi")
            .withColumn("file_order", path_sort_key("file_path"))
            .join(contribution_counts, "file_order", "left")
            .select(
                "file_path",
                *INSTRUMENT_KEY,
                "records",
                zero_if_null("winning_rows").alias("winning_rows"),
                zero_if_null("sole_rows").alias("sole_rows"),
                isnull("winning_rows").alias("superseded"),
            )
        )


def find_mislabelled_files(store_files: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Return source files with rows that don't match the directory, the file name's time range or their ``trade_date``.

    A build identifies the instrument by directory and an overlay by ``ts_code``, so the two disagree about
    ``foreign_code_rows``.
    """
    file_name = base_name("path")
    start, end = (
        extract_group(file_name, r"bars_([0-9]{14})_([0-9]{14})\.parquet", group)
        for group in (1, 2)
    )
    path_metadata = _select_source_files(store_files).select(
        col("path").alias("file_path"),
        make_code().alias("folder_code"),
        parse_range_bound(start, is_end=False).alias("start"),
        parse_range_bound(end, is_end=True).alias("end"),
    )
    return (
        raw_bars.join(broadcast_if_small(materialize(path_metadata)), "file_path")
        .groupBy("file_path")
        .agg(
            F.count("*").alias("records"),
            expr("count_if(ts_code != folder_code) AS foreign_code_rows"),
            expr(
                "count_if(trade_time NOT BETWEEN start AND end) AS outside_range_rows"
            ),
            count_if(col("trade_date") != format_compact_date(col("trade_time"))).alias(
                "wrong_date_rows"
            ),
        )
        .where("foreign_code_rows + outside_range_rows + wrong_date_rows > 0")
    )


def select_failed_instruments(instruments: DataFrame) -> DataFrame:
    """Those of ``BuildInputs.instruments`` that cannot be built."""
    return instruments.dropna(subset="error").select(
        *INSTRUMENT_KEY, "error", "bad_files"
    )
