"""Queries that measure the published snapshot's coverage of trading days and session minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.backfill import backfill_gaps, with_origin
from barloom.jobs.release import write_summary
from barloom.jobs.result import collect_single_row
from barloom.models.gap_causes import classify_gaps, build_gap_features
from barloom.operators import coverage, sessions
from barloom.operators.reconcile import select_public_data_files
from barloom.operators.universe import etf_list, listings
from barloom.plans.settings import AS_OF_DATE
from barloom.schemas import INSTRUMENT_KEY
from barloom.session import materialize, new_work_dir
from barloom.sinks.snapshot import Snapshot
from barloom.sources.tables import Tables


def _compute_coverage(tables: Tables) -> coverage.Coverage:
    stocks = listings(tables["universe_rows"])
    return coverage.Coverage.measure(
        tables["published_bars"], stocks, tables.calendar_days()
    )


def observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first and last timestamp for each instrument and day with bars."""
    return coverage.observed_days(Tables(spark, data_dir)["published_bars"])


def coverage_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed with expected trading days for each published instrument."""
    return _compute_coverage(Tables(spark, data_dir)).by_instrument.select(
        *INSTRUMENT_KEY, *coverage.COVERAGE_COLUMNS
    )


def missing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of consecutive trading days on which a published instrument has no bars."""
    return _compute_coverage(Tables(spark, data_dir)).missing_intervals()


def absent_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments that are expected in the snapshot but have no bars."""
    tables = Tables(spark, data_dir)
    bars = tables["published_bars"]
    return coverage.absent_instruments(
        bars, listings(tables["universe_rows"]), coverage.snapshot_end(bars)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the published snapshot and write it as JSON."""
    tables = Tables(spark, data_dir)
    data_files = select_public_data_files(tables["store_files"]).where(
        "endswith(path, '.parquet')"
    )
    summary = materialize(_compute_coverage(tables).summary(data_files))
    write_summary(collect_single_row(summary), new_work_dir(spark, "dataset"))
    return summary


def etf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage for every ETF in the derived list, including those without bars."""
    tables = Tables(spark, data_dir)
    etfs = etf_list(tables["fund_rows"], tables["active_etfs"], AS_OF_DATE)
    return coverage.compute_etf_coverage(
        etfs, tables["published_bars"], tables.calendar_days()
    )


def daily_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count instruments without bars per exchange and day, to distinguish outages from individual suspensions."""
    return _compute_coverage(Tables(spark, data_dir)).by_market_day()


def sector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage by sector."""
    tables = Tables(spark, data_dir)
    return _compute_coverage(tables).by_sector(tables["sector_members"])


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the backfill by marking gaps to overlay from the raw store, to fetch, or as unavailable."""
    tables = Tables(spark, data_dir)
    return _compute_coverage(tables).backfill_plan(tables["raw_bars"])


def gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``backfill_plan`` on a copy of the snapshot and read back its bars, tagged with their origin."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "backfill")
    snapshot = Snapshot.copy_of(tables["published_bars"], f"{work_dir}/snapshot")
    stocks = listings(tables["universe_rows"])
    calendar_days = tables.calendar_days()
    result = backfill_gaps(
        snapshot,
        tables.writable_store(),
        tables.responses(),
        stocks,
        calendar_days,
        work_dir,
    )
    return with_origin(snapshot.read(), result.rows)


def gap_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each missing interval as a collection failure that needs refetching or a trading suspension."""
    tables = Tables(spark, data_dir)
    gap_features = build_gap_features(
        _compute_coverage(tables),
        tables["published_bars"],
        tables["raw_bars"],
        tables["manifest_rows"],
    )
    return classify_gaps(
        gap_features, tables["gap_reviews"], new_work_dir(spark, "gap_causes")
    ).rows


def session_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session completeness per instrument and flag whether the snapshot's last day ends before the close."""
    return sessions.compute_session_completeness(
        Tables(spark, data_dir)["published_bars"]
    )


def intraday_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of consecutive session minutes without bars on days that count as covered."""
    return sessions.find_intraday_gaps(Tables(spark, data_dir)["published_bars"])
