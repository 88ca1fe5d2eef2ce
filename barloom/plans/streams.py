"""Streaming jobs backfilled from full tables. Each function returns its job's final stored output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.jobs.build import Build, data_folder
from barloom.operators.calendars import TradingCalendar
from barloom.operators.overlay import get_latest_incoming_bars
from barloom.plans.settings import REBUILD_TIME, UPDATE_TIME
from barloom.schemas import TABLE_SCHEMAS
from barloom.session import new_work_dir
from barloom.sinks.snapshot import Snapshot
from barloom.sources.tables import Tables
from barloom.storage import make_folder
from barloom.streaming.bars import (
    CoverageTracker,
    DailyBarAggregator,
    FiveMinuteBarAggregator,
    SnapshotUpdater,
)
from barloom.streaming.exports import ExportProgressTracker, ResponseIngestor
from barloom.streaming.requests import RequestCounter, RequestServer
from barloom.streaming.runner import read_parquet_stream, replay


def _replay_table(
    df: DataFrame,
    start: Callable[[DataFrame], StreamingQuery],
    arrival_col: str = "written_at",
) -> None:
    replay(df, arrival_col, new_work_dir(df.sparkSession, "inbox"), start)


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve request files as they arrive and return the response envelopes."""
    tables = Tables(spark, data_dir)
    snapshot = Snapshot.copy_of(
        tables["published_bars"], new_work_dir(spark, "snapshot")
    )
    server = RequestServer(
        snapshot.folder, tables["sector_members"], new_work_dir(spark, "answers")
    )
    _replay_table(tables["request_files"], server.start)
    return server.read(spark).drop("volume", "release_no", "output")


def stream_serve_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve request files while the dataset is updated and then rebuilt, without restarting the server.

    Returns the response envelopes, each with the release that served it and the total volume in the response.
    """
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "live")
    dataset_dir = f"{work_dir}/dataset"
    inbox_dir = f"{work_dir}/inbox"
    snapshot = Snapshot.copy_of(tables["published_bars"], data_folder(dataset_dir))
    server = RequestServer(
        data_folder(dataset_dir), tables["sector_members"], f"{work_dir}/answers"
    )
    make_folder(inbox_dir)
    query = server.start(
        read_parquet_stream(spark, inbox_dir, TABLE_SCHEMAS["request_files"]),
        every="50 milliseconds",
    )

    def serve_requests(time_filter: str) -> None:
        tables["request_files"].where(time_filter).write.parquet(
            inbox_dir, mode="append"
        )
        query.processAllAvailable()

    try:
        serve_requests(f"written_at < '{UPDATE_TIME}'")
        snapshot.upsert(get_latest_incoming_bars(tables["raw_bars"]))
        serve_requests(
            f"written_at >= '{UPDATE_TIME}' AND written_at < '{REBUILD_TIME}'"
        )
        builder = Build.plan(tables.writable_store(), dataset_dir)
        builder.failures.or_warn()
        if not builder.is_empty:
            builder.write()
        serve_requests(f"written_at >= '{REBUILD_TIME}'")
    finally:
        query.stop()
    response_cols = (
        "request_id",
        "ok",
        "error",
        "row_count",
        "first_time",
        "last_time",
        "volume",
        "code_count",
    )
    return server.read(spark).select("file_name", "release_no", *response_cols)


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed and failed requests per hour, with running totals."""
    counter = RequestCounter(new_work_dir(spark, "request_counts"))
    _replay_table(Tables(spark, data_dir)["request_files"], counter.start)
    return counter.read(spark)


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses into raw files and receipts as they arrive, and return the state of each task."""
    ingestor = ResponseIngestor(new_work_dir(spark, "store"))
    _replay_table(
        Tables(spark, data_dir)["bar_responses"], ingestor.start, "response_id"
    )
    return ingestor.read(spark)


def stream_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the progress of each export from its receipts."""
    tracker = ExportProgressTracker(new_work_dir(spark, "progress"))
    _replay_table(Tables(spark, data_dir)["receipts"], tracker.start)
    return tracker.read(spark)


def stream_overlay_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw files into a copy of the snapshot as they arrive, and return the updated snapshot."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "overlay")
    snapshot = Snapshot.copy_of(tables["published_bars"], f"{work_dir}/snapshot")
    _replay_table(tables["raw_bars"], SnapshotUpdater(snapshot, work_dir).start)
    return snapshot.read()


def stream_resample_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars into five-minute bars as they arrive."""
    aggregator = FiveMinuteBarAggregator(new_work_dir(spark, "five_minute_bars"))
    _replay_table(
        Tables(spark, data_dir)["published_bars"], aggregator.start, "timestamp"
    )
    return aggregator.read(spark)


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars incrementally, applying re-exports and late corrections."""
    aggregator = DailyBarAggregator(new_work_dir(spark, "daily_bars"))
    _replay_table(Tables(spark, data_dir)["raw_bars"], aggregator.start)
    return aggregator.read(spark)


def stream_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track data freshness and unfilled gaps for each code as raw files arrive."""
    tables = Tables(spark, data_dir)
    tracker = CoverageTracker(
        TradingCalendar.from_documents(tables["calendar_files"]),
        new_work_dir(spark, "coverage"),
    )
    _replay_table(tables["raw_bars"], tracker.start)
    return tracker.read(spark)
