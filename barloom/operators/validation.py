"""Validate raw files and the manifest lines that reference them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
)

from barloom.functions.text import first_matching_label
from barloom.operators.ordered import count_in_ranges, id_block, numbered
from barloom.session import prepare_lookup, broadcast_if_small, materialize

# The columns that a raw file must have to pass validation.
REQUIRED_COLUMNS = (
    "ts_code",
    "asset",
    "trade_time",
    "open",
    "close",
    "high",
    "low",
    "vol",
    "amount",
    "trade_date",
)
SAMPLE_ROWS = 10_000

MANIFEST_KEY = ["run_id", "asset"]
_LINE_COLUMNS = ["line_no", *MANIFEST_KEY, "ts_code"]
_SCAN_COLUMNS = ["file_path", "row_no", "trade_time", "vol"]
_FILE_STAT_COLUMNS = [
    "records",
    "first_trade_time",
    "last_trade_time",
    "volume_min",
    "volume_max",
]


def find_missing_columns(required_columns: Iterable[str]) -> Column:
    """Return the ``required_columns`` missing from a listed file's ``column_names``, in ascending order."""
    return array_except(
        lit(sorted(required_columns)), coalesce("column_names", array())
    )


def compute_file_stats(
    raw_bars: DataFrame, file_key: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Compute min/max statistics and error counts for each file, identified by the ``file_key`` columns.

    ``backward_steps`` and ``standing_steps`` count the timestamps earlier than, or equal to, the previous one.
    Each file is aggregated in blocks of rows; comparisons across block boundaries are added in a second stage.
    """
    # Sort null timestamps first so that non-null timestamps are compared with each other.
    block_window = Window.partitionBy(*file_key, "block").orderBy(
        isnotnull("trade_time"), "row_no"
    )
    block_stats = (
        raw_bars.select(
            *file_key, id_block("row_no").alias("block"), "row_no", "trade_time", "vol"
        )
        .withColumn("time_before", lag("trade_time").over(block_window))
        .groupBy(*file_key, "block")
        .agg(
            count("*").alias("records"),
            expr("count_if(trade_time IS NULL) AS null_times"),
            expr("count_if(trade_time < time_before) AS backward_steps"),
            expr("count_if(trade_time = time_before) AS standing_steps"),
            expr("count_if(vol IS NULL OR vol < 0) AS bad_volumes"),
            expr(
                "min_by(trade_time, row_no) FILTER (WHERE trade_time IS NOT NULL) AS opening_time"
            ),
            expr(
                "max_by(trade_time, row_no) FILTER (WHERE trade_time IS NOT NULL) AS closing_time"
            ),
            F.min("trade_time").alias("first_trade_time"),
            F.max("trade_time").alias("last_trade_time"),
            F.min("vol").alias("volume_min"),
            F.max("vol").alias("volume_max"),
        )
    )
    file_window = Window.partitionBy(*file_key).orderBy(
        isnotnull("closing_time"), "block"
    )
    return (
        block_stats.withColumn("time_before", lag("closing_time").over(file_window))
        .groupBy(*file_key)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("records", "null_times", "bad_volumes")
            ),
            expr(
                "sum(backward_steps) + count_if(opening_time < time_before) AS backward_steps"
            ),
            expr(
                "sum(standing_steps) + count_if(opening_time = time_before) AS standing_steps"
            ),
            expr(
                "min_by(opening_time, block) FILTER (WHERE opening_time IS NOT NULL) AS opening_time"
            ),
            expr(
                "max_by(closing_time, block) FILTER (WHERE closing_time IS NOT NULL) AS closing_time"
            ),
            *(F.min(name).alias(name) for name in ("first_trade_time", "volume_min")),
            *(F.max(name).alias(name) for name in ("last_trade_time", "volume_max")),
        )
    )


def profile_files(store_files: DataFrame, raw_bars: DataFrame) -> DataFrame:
    """Report missing columns and error counts for every raw Parquet file, whether or not a manifest references it."""
    duplicate_counts = raw_bars.groupBy("file_path").agg(
        expr("count(trade_time) - count(DISTINCT trade_time) AS duplicate_times")
    )
    count_columns = ["null_times", "backward_steps", "duplicate_times", "bad_volumes"]
    return (
        store_files.where("path LIKE 'raw/%' AND path LIKE '%.parquet'")
        .select(
            col("path").alias("file_path"),
            find_missing_columns(REQUIRED_COLUMNS).alias("missing_columns"),
        )
        .join(compute_file_stats(raw_bars), "file_path", "left")
        .join(duplicate_counts, "file_path", "left")
        .selectExpr(
            "file_path AS path",
            "records",
            "missing_columns",
            *count_columns,
            "volume_min",
            "volume_max",
        )
        .fillna(0, ["records", *count_columns])
    )


def _with_sample_no(raw_bars: DataFrame, sample_size: int) -> DataFrame:
    """Add the file's ``total`` row count and ``sample_no``, which is null unless ``sample_evenly`` selects the row."""
    if sample_size < 1:
        raise ValueError("a sample needs at least one row")
    return (
        numbered(raw_bars, ["file_path"], ["row_no"], id_block("row_no"))
        .selectExpr(
            "*",
            "greatest(total - 1, 1) AS span",
            f"least(total, {sample_size}) - 1 AS steps",
        )
        .withColumn("nearest", expr("(position * steps + span - 1) div span"))
        .withColumn(
            "sample_no",
            expr("if(position = nearest * span div greatest(steps, 1), nearest, NULL)"),
        )
        .drop("position", "span", "steps", "nearest")
    )


def sample_evenly(raw_bars: DataFrame, sample_size: int = SAMPLE_ROWS) -> DataFrame:
    """Sample at most ``sample_size`` evenly spaced rows from each file, including its first and last rows.

    Adds ``sample_no`` and the file's ``total`` row count. Sample ``i`` is the row at ``floor(i * (total - 1) / steps)``;
    the only candidate ``i`` is computed for each row, which avoids building a list of positions.
    """
    return _with_sample_no(raw_bars, sample_size).dropna(subset="sample_no")


def _first_row_error() -> Column:
    """Return the first validation error for a row of ``compute_file_stats``, or null if there is none."""
    return first_matching_label(
        {
            "not_sorted": "null_times + backward_steps > 0",
            "duplicate_time": "standing_steps > 0",
            "invalid_volume": "bad_volumes > 0",
        }
    )


def _join_file_stats(
    manifest: DataFrame, store_files: DataFrame, file_stats: DataFrame
) -> DataFrame:
    """Join each manifest line to its file's statistics and add ``file_fault``, the error from file-level checks."""
    files = store_files.select(
        col("path").alias("file_path"),
        size(find_missing_columns(REQUIRED_COLUMNS)).alias("lacking"),
    ).join(file_stats, "file_path", "left")
    file_error = first_matching_label(
        {
            "manifest_status": "status IS DISTINCT FROM 'complete'",
            "missing_file": isnull("lacking"),
            "missing_columns": "lacking > 0",
            "empty": isnull("records"),
        }
    )
    lines = manifest.selectExpr(*_LINE_COLUMNS, "status", "raw_file AS file_path")
    return lines.join(prepare_lookup(files), "file_path", "left").withColumn(
        "file_fault", file_error
    )


def validate_lines(
    manifest: DataFrame,
    store_files: DataFrame,
    raw_bars: DataFrame,
    sample_rows: int | None = None,
) -> DataFrame:
    """Return the first ``error`` in each manifest line's ``raw_file``, or its row count and min/max values if valid.

    Each file is validated once, even if several lines reference it. All rows are checked unless ``sample_rows`` is
    given, in which case a column of the same name reports the number of rows checked.
    """
    if sample_rows is None:
        file_stats = compute_file_stats(raw_bars)
        extra_columns = []
    else:
        file_stats = compute_file_stats(
            sample_evenly(raw_bars.select(*_SCAN_COLUMNS), sample_rows),
            ["file_path", "total"],
        )
        file_stats = file_stats.withColumnRenamed(
            "records", "sample_rows"
        ).withColumnRenamed("total", "records")
        extra_columns = ["sample_rows"]
    stat_exprs = [
        f"if(error IS NULL, {name}, NULL) AS {name}" for name in _FILE_STAT_COLUMNS
    ]
    lines = _join_file_stats(manifest, store_files, file_stats).withColumn(
        "error", coalesce("file_fault", _first_row_error())
    )
    return lines.selectExpr(
        *_LINE_COLUMNS, "error", *stat_exprs, *extra_columns, "file_path AS raw_file"
    )


def find_sampling_misses(
    manifest: DataFrame, store_files: DataFrame, raw_bars: DataFrame, sample_rows: int
) -> DataFrame:
    """Compare each line's ``sample_error`` with its full-scan ``error``, and flag errors that sampling ``missed``.

    Both are computed in a single pass by duplicating the sampled rows.
    """
    tagged_rows = _with_sample_no(
        raw_bars.select(*_SCAN_COLUMNS), sample_rows
    ).selectExpr(
        *_SCAN_COLUMNS,
        "explode(if(sample_no IS NULL, array(false), array(false, true))) AS is_sample",
    )
    file_stats = (
        compute_file_stats(tagged_rows, ["file_path", "is_sample"])
        .withColumn("fault", _first_row_error())
        .groupBy("file_path")
        .agg(
            F.max("records").alias("records"),
            F.min("records").alias("sample_rows"),
            expr("max(fault) FILTER (WHERE is_sample) AS sample_fault"),
            expr("max(fault) FILTER (WHERE NOT is_sample) AS fault"),
        )
    )
    return _join_file_stats(manifest, store_files, file_stats).selectExpr(
        *_LINE_COLUMNS,
        "records",
        "sample_rows",
        "coalesce(file_fault, sample_fault) AS sample_error",
        "coalesce(file_fault, fault) AS error",
        "sample_error IS NULL AND error IS NOT NULL AS missed",
    )


def summarize_validation(validated_lines: DataFrame) -> DataFrame:
    """Aggregate the output of ``validate_lines`` into totals and a 'pass' or 'fail' status per manifest."""
    return validated_lines.groupBy(*MANIFEST_KEY).agg(
        count("*").alias("instruments"),
        expr("count_if(error IS NULL) AS completed"),
        count("error").alias("failed"),
        expr("coalesce(sum(records), 0) AS records"),
        F.min("first_trade_time").alias("first_trade_time"),
        F.max("last_trade_time").alias("last_trade_time"),
        expr("if(count(error) = 0, 'pass', 'fail') AS status"),
    )


def check_manifest_consistency(
    manifest: DataFrame, store_files: DataFrame, raw_bars: DataFrame
) -> DataFrame:
    """Reconcile each complete manifest line's row count, first and last times and requested range with its raw file."""
    lines = manifest.where("status = 'complete'").selectExpr(
        "line_no",
        "raw_file AS file_path",
        "row_count AS claimed_rows",
        "requested_start AS start",
        "requested_end AS end",
        "first_trade_time",
        "last_trade_time",
    )
    file_stats = raw_bars.groupBy("file_path").agg(
        count("*").alias("file_rows"),
        F.min("trade_time").alias("earliest"),
        F.max("trade_time").alias("latest"),
    )
    files = (
        store_files.selectExpr("path AS file_path")
        .join(file_stats, "file_path", "left")
        .fillna({"file_rows": 0})
    )
    lines_with_stats = materialize(
        lines.join(prepare_lookup(files), "file_path", "left")
    )

    # Check individual bars only for files whose min or max time falls outside a line's requested range.
    out_of_range_lines = lines_with_stats.where(
        "earliest < start OR latest > end"
    ).select("line_no", "file_path", "start", "end")
    candidate_bars = raw_bars.join(
        broadcast_if_small(out_of_range_lines.select("file_path")),
        "file_path",
        "left_semi",
    )
    range_counts = count_in_ranges(
        candidate_bars.selectExpr("file_path", "trade_time AS time"),
        out_of_range_lines,
        "file_path",
    )
    verdict = first_matching_label(
        {
            "missing_file": isnull("file_rows"),
            "row_mismatch": "claimed_rows IS DISTINCT FROM file_rows",
            "time_mismatch": "NOT (first_trade_time <=> earliest AND last_trade_time <=> latest)",
            "outside_range": "outside_rows > 0",
        },
        "ok",
    )
    # A reversed range contains no bars but counts some as both earlier and later, so cap the sum at the total.
    return (
        lines_with_stats.join(
            range_counts.selectExpr(
                "line_no", "least(earlier + later, total) AS outside"
            ),
            "line_no",
            "left",
        )
        .withColumn(
            "outside_rows", expr("if(file_rows IS NULL, NULL, coalesce(outside, 0))")
        )
        .select(
            "line_no",
            "claimed_rows",
            "file_rows",
            "outside_rows",
            verdict.alias("verdict"),
        )
    )
