"""Update a stored snapshot from raw bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from barloom.functions.numbers import zero_if_null
from barloom.jobs.result import JobResult, collect_single_row
from barloom.operators.bars import distinct_bars
from barloom.operators.overlay import (
    COUNTER_COLUMNS,
    get_latest_incoming_bars,
    overlay_counters,
    rescale_volume,
    plan_unit_repairs,
    select_invalid_rows,
    check_volume_units,
)
from barloom.operators.validation import validate_lines
from barloom.schemas import BAR_KEY, INSTRUMENT_KEY
from barloom.session import broadcast_if_small, materialize, run_concurrently
from barloom.sinks.reports import write_csv_report, write_parquet_report
from barloom.sinks.stored_bars import StoredBars
from barloom.sources.raw_store import StoreContents


def upsert_bars(
    snapshot: StoredBars, incoming: DataFrame, baseline: DataFrame | None = None
) -> DataFrame:
    """Upsert materialized bars as ``StoredBars.upsert`` does, and return the resulting ``overlay_counters``.

    ``baseline`` is the table that the snapshot was just copied from, if any. Counters computed against it include
    the duplicate rows dropped during the copy.
    """

    def compute_counters() -> DataFrame:
        if baseline is not None:
            return materialize(overlay_counters(baseline, incoming))
        # Compare bars only in the affected files. The other files contribute only to an instrument's row count.
        row_counts = snapshot.row_counts(incoming.select(*INSTRUMENT_KEY).distinct())
        rows_before = zero_if_null("records")
        return materialize(
            overlay_counters(snapshot.read_touched(incoming), incoming)
            .join(row_counts, INSTRUMENT_KEY, "left")
            .withColumns(
                {
                    "rows_before": rows_before,
                    "rows_after": rows_before + col("rows_added"),
                }
            )
            .drop("records")
        )

    counters, staged = run_concurrently(
        snapshot.spark, compute_counters, lambda: snapshot.stage_upsert(incoming)
    )
    staged.publish()
    return counters


def overlay_snapshot(
    snapshot: StoredBars,
    raw_bars: DataFrame,
    reports: str,
    baseline: DataFrame | None = None,
) -> JobResult:
    """Upsert the latest version of every raw bar. The operation is idempotent and preserves earlier history.

    Writes two reports to ``reports``: ``quarantine`` for rows without a valid bar key, and ``counters`` for the
    per-instrument counters, which are also returned in the result.
    """
    counters, _ = run_concurrently(
        snapshot.spark,
        lambda: upsert_bars(
            snapshot, materialize(get_latest_incoming_bars(raw_bars)), baseline
        ),
        lambda: write_parquet_report(
            select_invalid_rows(raw_bars), f"{reports}/quarantine"
        ),
    )
    totals = counters.select(
        count("*").alias("instruments"),
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS),
    )
    summary, _ = run_concurrently(
        snapshot.spark,
        lambda: collect_single_row(totals),
        lambda: write_csv_report(counters, f"{reports}/counters"),
    )
    return JobResult(counters, summary)


def read_validated_bars(
    manifest: DataFrame, store: StoreContents, reports: str
) -> DataFrame:
    """Return the bars from raw files that pass validation for at least one manifest row.

    Rejected files are listed in ``reports`` under ``held_back``, with their last manifest row's error or 'no_manifest'.
    """
    validation_results = (
        validate_lines(manifest, store.files, store.bars)
        .groupBy(col("raw_file").alias("file_path"))
        .agg(
            expr("bool_or(error IS NULL) AS is_cleared"),
            max_by("error", "line_no").alias("error"),
        )
    )
    rejected_files = materialize(
        store.bars.select("file_path")
        .distinct()
        .join(validation_results, "file_path", "left")
        .where("is_cleared IS NOT TRUE")
        .selectExpr("file_path", "coalesce(error, 'no_manifest') AS reason")
    )
    write_csv_report(rejected_files, f"{reports}/held_back")
    return store.bars.join(broadcast_if_small(rejected_files), "file_path", "left_anti")


def repair_volume_units(
    snapshot: StoredBars, raw_bars: DataFrame, reports: str
) -> JobResult:
    """Rescale the full history of each instrument whose stored volume differs from the raw bars by a factor of 100.

    Repairs are logged to ``reports`` before being applied, and are returned in the result. They are derived from
    the stored data, so a rerun finds nothing to repair.
    """
    repairs = materialize(
        plan_unit_repairs(
            check_volume_units(
                snapshot.read([*BAR_KEY, "volume"]), get_latest_incoming_bars(raw_bars)
            )
        )
    )
    repair_count, _ = run_concurrently(
        snapshot.spark, repairs.count, lambda: write_csv_report(repairs, reports)
    )
    if repair_count:
        stored_bars = snapshot.read_instruments(repairs)
        snapshot.stage_series(
            distinct_bars(rescale_volume(stored_bars, broadcast_if_small(repairs)))
        ).publish()
    return JobResult(repairs, {"repaired": repair_count})
