"""Derive export run history from manifests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    substring,
    to_date,
    when,
)

from barloom.functions.paths import (
    LEGACY_ROOT,
    base_name,
    instrument_folder_name,
    is_safe_relative_path,
)
from barloom.operators.ordered import id_block, latest, numbered, with_previous
from barloom.operators.validation import MANIFEST_KEY
from barloom.session import prepare_lookup, materialize

# Sort key that orders manifest lines from oldest to newest.
LINE_ORDER = ["run_id", "line_no"]


def run_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count manifest lines by outcome.

    A line skipped on resume also has status 'complete', but counts as skipped.
    """
    not_skipped = "resume_action IS DISTINCT FROM 'skipped_complete'"
    is_complete = "status <=> 'complete'"
    failed_count = expr(f"count_if({not_skipped} AND NOT {is_complete})")
    return [
        count("*").alias("selected"),
        expr(f"count_if({not_skipped} AND {is_complete}) AS completed"),
        expr(f"count_if(NOT {not_skipped}) AS skipped"),
        failed_count.alias("failed"),
        expr(
            f"coalesce(sum(row_count) FILTER (WHERE {not_skipped} AND {is_complete}), 0) AS records"
        ),
        when(failed_count == 0, "complete")
        .otherwise("complete_with_failures")
        .alias("status"),
    ]


def count_run_outcomes(manifest: DataFrame) -> DataFrame:
    """Count completed, skipped and failed instruments per run."""
    return manifest.groupBy(*MANIFEST_KEY).agg(*run_count_aggregates())


def compute_failure_streaks(manifest: DataFrame) -> DataFrame:
    """Summarize each instrument's run history. ``streak`` counts consecutive failures since its last success."""
    key_columns = ["asset", "ts_code"]
    run_results = latest(
        manifest.dropna(subset="ts_code"), [*key_columns, "run_id"], ["line_no"]
    ).selectExpr(
        *key_columns, "run_id", "error", "status IS DISTINCT FROM 'complete' AS failed"
    )
    run_day = substring("run_id", 1, len("yyyyMMdd"))
    return (
        numbered(run_results, key_columns, ["run_id"], run_day)
        .groupBy(*key_columns)
        .agg(
            count("*").alias("runs"),
            count_if("failed").alias("failures"),
            expr(
                "count(*) - coalesce(max(position + 1) FILTER (WHERE NOT failed), 0) AS streak"
            ),
            F.max("run_id").alias("last_run_id"),
            expr("max(run_id) FILTER (WHERE NOT failed) AS last_complete_run_id"),
            expr("max_by(error, run_id) FILTER (WHERE failed) AS last_error"),
        )
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's intervals that overlap or are at most one second apart."""
    ordered_window = Window.partitionBy(*keys).orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "is_apart", col("span_start") > max_previous_end + expr("INTERVAL 1 SECOND")
        )
        .withColumn("span", count_if("is_apart").over(ordered_window))
        .groupBy(*keys, "span")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            F.sum("ranges").alias("ranges"),
        )
        .drop("span")
    )


def compute_exported_spans(manifest: DataFrame) -> DataFrame:
    """Return the time intervals covered by completed exports for each code.

    Ranges are merged in stages: by start time, then by start date, then by code. This limits skew, because a
    frequently exported code is reduced to a few intervals before the final stage.
    """
    by_start = (
        manifest.where(
            "status = 'complete' AND ts_code IS NOT NULL AND requested_start <= requested_end"
        )
        .groupBy("ts_code", col("requested_start").alias("span_start"))
        .agg(
            F.max("requested_end").alias("span_end"),
            count_distinct("requested_end").alias("ranges"),
        )
    )
    by_day = _merge_spans(
        by_start.withColumn("day", to_date("span_start")), ["ts_code", "day"]
    )
    return _merge_spans(by_day, ["ts_code"])


def plan_promotion(
    manifest: DataFrame, store_files: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Determine the outcome of promoting each completed manifest line's raw file to the legacy layout.

    Lines are applied in order. The outcome is 'already_present' if the target's size matches the source's at that
    point, and 'installed' otherwise. It is 'failed' if the source is missing, the code has no exchange suffix, or
    the target path would escape the folder.
    """
    sources = store_files.join(row_counts, "path").selectExpr(
        "path AS raw_file", "size_bytes", "file_rows"
    )
    target = concat_ws(
        "/",
        lit(LEGACY_ROOT),
        "asset",
        instrument_folder_name("ts_code"),
        base_name("raw_file"),
    )
    is_promotable = expr(
        "contains(ts_code, '.') AND size_bytes IS NOT NULL"
    ) & is_safe_relative_path(target)
    lines = (
        manifest.where("status = 'complete'")
        .selectExpr(
            "line_no", "asset", "upper(coalesce(ts_code, '')) AS ts_code", "raw_file"
        )
        .join(prepare_lookup(sources), "raw_file", "left")
        .withColumn("target_path", when(is_promotable, target))
    )
    lines = materialize(lines)
    is_present = expr("size_bytes <=> coalesce(previous, listed_size)")
    promotable_lines = (
        with_previous(
            lines.dropna(subset="target_path"),
            ["target_path"],
            "line_no",
            id_block("line_no"),
            "size_bytes",
        )
        .join(
            store_files.selectExpr("path AS target_path", "size_bytes AS listed_size"),
            "target_path",
            "left",
        )
        .select(
            *lines.columns,
            when(is_present, "already_present").otherwise("installed").alias("outcome"),
        )
    )
    failed_lines = lines.where("target_path IS NULL").withColumn(
        "outcome", lit("failed")
    )
    return promotable_lines.unionByName(failed_lines).selectExpr(
        "line_no",
        "ts_code",
        "target_path",
        "outcome",
        "if(outcome = 'installed', coalesce(file_rows, 0), 0) AS records",
        "asset",
        "raw_file",
    )
