"""Backfill gaps in a stored snapshot from the raw store and provider responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, left, lit, to_date

from barloom.functions.paths import RAW_ROOT, instrument_folder
from barloom.jobs.build import REPORT_SORT_COLUMNS
from barloom.jobs.raw_files import write_raw_files
from barloom.jobs.result import JobResult, collect_single_row
from barloom.operators.coverage import (
    COVERAGE_COLUMNS,
    HISTORY_FLOOR,
    Coverage,
    observed_days,
)
from barloom.operators.ordered import latest
from barloom.operators.overlay import get_latest_incoming_bars, public_value_columns
from barloom.operators.responses import extract_response_bars, select_final_attempts
from barloom.schemas import BAR_KEY, INSTRUMENT_KEY, INSTRUMENT_DAY_KEY, RAW_COLUMNS
from barloom.session import broadcast_if_small, materialize, run_concurrently
from barloom.sinks.editions import format_timestamp
from barloom.sinks.reports import write_csv_report
from barloom.sinks.stored_bars import StoredBars
from barloom.sources.raw_store import RawStore


def _filter_to_days(raw_bars: DataFrame, days: DataFrame) -> DataFrame:
    """Filter raw bars to the (code, date) pairs in ``days`` and add the instrument key columns.

    The date is derived from ``trade_time`` because the raw ``trade_date`` column is not trusted.
    """
    target_days = days.selectExpr("ts_code", "trade_date AS day", *INSTRUMENT_KEY)
    return raw_bars.withColumn("day", to_date("trade_time")).join(
        broadcast_if_small(target_days), ["ts_code", "day"]
    )


def _parse_provider_bars(responses: DataFrame, days: DataFrame) -> DataFrame:
    """Parse responses into raw bars for ``days``, keeping the latest response's whole row per instrument and time.

    Payloads are parsed only for tasks whose requested range overlaps the date range of their code in ``days``.
    """
    date_ranges = days.groupBy("ts_code").agg(
        F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day")
    )
    overlapping_responses = (
        responses.join(broadcast_if_small(date_ranges), "ts_code")
        .where("date(requested_start) <= last_day AND date(requested_end) >= first_day")
        .select(*responses.columns)
    )
    final_attempts = materialize(
        select_final_attempts(overlapping_responses)
    ).withColumn("answer_id", col("response_id"))
    bars = _filter_to_days(
        extract_response_bars(final_attempts, overlapping_responses, "answer_id"), days
    )
    return latest(bars, [*INSTRUMENT_KEY, "trade_time"], ["answer_id"])


def _write_backfill_raw_files(fetched_bars: DataFrame, store: RawStore) -> None:
    """Write one new raw file per instrument and month, so that a rebuild keeps the bars. No file is overwritten."""
    file_name = concat(
        lit(f"/backfill_{format_timestamp()}_"),
        left("trade_date", lit(6)),
        lit(".parquet"),
    )
    path = concat(instrument_folder(RAW_ROOT, col("asset"), col("ts_code")), file_name)
    raw_rows = fetched_bars.withColumns(
        {"name": lit(None).cast("string"), "page_offset": lit(0), "path": path}
    )
    write_raw_files(raw_rows.select(*RAW_COLUMNS, "path"), store.root)


def backfill_gaps(
    snapshot: StoredBars,
    store: RawStore,
    responses: DataFrame,
    listings: DataFrame,
    calendar_days: DataFrame | None,
    reports: str,
    asset: str | None = None,
    history_floor: dt.date = HISTORY_FLOOR,
) -> JobResult:
    """Backfill missing trading days of published instruments from the raw store, falling back to ``responses``.

    The job is idempotent and never modifies published bars. If ``asset`` is set, only its files and responses are used.

    The result has one row per missing instrument-day, with its ``action`` and ``bars_added``. It is also written to
    ``reports`` as ``backfilled_days``, along with the updated snapshot's ``coverage_by_instrument`` and
    ``missing_intervals``.
    """
    spark = snapshot.spark
    contents = store.contents(asset)
    if asset is not None:
        responses = responses.where(col("asset") == asset)

    def measure_coverage() -> Coverage:
        return Coverage.measure(
            snapshot.read(BAR_KEY), listings, calendar_days, history_floor
        )

    missing_days = materialize(
        measure_coverage()
        .backfill_days(contents.bars)
        .select(*INSTRUMENT_DAY_KEY, "ts_code", "action")
    )
    stored_bars, fetched_bars = run_concurrently(
        spark,
        lambda: materialize(
            get_latest_incoming_bars(
                _filter_to_days(contents.bars, missing_days.where("action = 'overlay'"))
            )
        ),
        lambda: materialize(
            _parse_provider_bars(responses, missing_days.where("action = 'fetch'"))
        ),
    )
    new_bars = stored_bars.unionByName(
        fetched_bars.select(*INSTRUMENT_KEY, *public_value_columns())
    )
    day_counts = missing_days.join(observed_days(new_bars), INSTRUMENT_DAY_KEY, "left")
    backfilled_days, staged_update, _ = run_concurrently(
        spark,
        lambda: materialize(
            day_counts.selectExpr(
                *INSTRUMENT_DAY_KEY, "action", "coalesce(records, 0) AS bars_added"
            )
        ),
        lambda: snapshot.stage_upsert(new_bars),
        lambda: _write_backfill_raw_files(fetched_bars, store),
    )
    # Write the report before publishing, since the updated snapshot no longer shows which days were missing.
    write_csv_report(
        backfilled_days,
        f"{reports}/backfilled_days",
        [*REPORT_SORT_COLUMNS, "trade_date"],
    )
    staged_update.publish()

    coverage = measure_coverage()
    instrument_coverage = coverage.by_instrument.select(
        *INSTRUMENT_KEY, *COVERAGE_COLUMNS
    )
    gaps = coverage.missing_intervals()
    totals = backfilled_days.selectExpr(
        "count_if(bars_added > 0) AS days_filled",
        "count_if(bars_added = 0) AS days_still_missing",
        "coalesce(sum(bars_added), 0) AS bars_added",
    )
    summary, _, _ = run_concurrently(
        spark,
        lambda: collect_single_row(totals),
        lambda: write_csv_report(
            instrument_coverage,
            f"{reports}/coverage_by_instrument",
            REPORT_SORT_COLUMNS,
        ),
        lambda: write_csv_report(
            gaps, f"{reports}/missing_intervals", [*REPORT_SORT_COLUMNS, "start_date"]
        ),
    )
    return JobResult(backfilled_days, summary)


def with_origin(bars: DataFrame, backfilled_days: DataFrame) -> DataFrame:
    """Add an ``origin`` column with the backfill action for each bar's day, or 'published' if it wasn't backfilled."""
    filled_days = broadcast_if_small(backfilled_days.where("bars_added > 0"))
    joined = bars.withColumn("trade_date", to_date("timestamp")).join(
        filled_days, INSTRUMENT_DAY_KEY, "left"
    )
    return joined.selectExpr(*bars.columns, "coalesce(action, 'published') AS origin")
