"""Tests for streaming jobs across micro-batches, late data, restarts and batch replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom.operators.calendars import TradingCalendar
from barloom.schemas import TABLE_SCHEMAS
from barloom.sinks.snapshot import Snapshot
from barloom.sources.raw_store import RawStore
from barloom.streaming.bars import (
    CoverageTracker,
    DailyBarAggregator,
    FiveMinuteBarAggregator,
    SnapshotUpdater,
)
from barloom.streaming.exports import ExportProgressTracker, ResponseIngestor
from barloom.streaming.requests import RequestCounter
from barloom.streaming.runner import read_parquet_stream
from tests.support import (
    END,
    make_arrow_table,
    parse_ts,
    make_bar,
    entry,
    get_file_stats,
    uncommit_last_batch,
    make_df,
    assign_response_ids,
    raw,
    raw_file,
    make_request,
    response,
    collect_rows,
    write_raw_file,
)

CODE = "600000.SH"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows as one input file and runs a streaming job to completion.

    With ``crash``, the batch's commit is removed from the checkpoint, so the job replays the batch on restart.
    The function returns the state operator metrics for that batch.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batch(job, table_name: str, rows: list[dict], crash: bool = False):
        pq.write_table(
            make_arrow_table(table_name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        query = job.start(
            read_parquet_stream(spark, str(input_dir), TABLE_SCHEMAS[table_name])
        )
        query.awaitTermination()
        if crash:
            uncommit_last_batch(tmp_path)
        return query.lastProgress.stateOperators

    return run_batch


def test_late_correction_overwrites_snapshot_bar(spark, folder, deliver):
    job = SnapshotUpdater(Snapshot.open(spark, f"{folder}/snapshot"), folder)
    initial_rows = [
        raw(CODE, "2020-01-02 09:30", 1.0),
        raw(CODE, "2025-08-28 09:30", 2.0),
        raw("bad", "2025-08-28"),
    ]
    deliver(job, "raw_bars", raw_file("a", initial_rows), crash=True)
    deliver(
        job,
        "raw_bars",
        raw_file("b", [raw(CODE, "2020-01-02 09:30", None)], "2025-09-02"),
    )
    assert [
        close for _, close in collect_rows(job.snapshot.read(), "timestamp", "close")
    ] == [None, 2.0]
    assert collect_rows(job.quarantine.read(spark), "ts_code", "reason") == [
        ("bad", "invalid_code")
    ]


def test_five_minute_bars_handle_out_of_order_and_duplicate_input(
    spark, folder, deliver
):
    job = FiveMinuteBarAggregator(folder)
    later_bar = make_bar(CODE, "2025-08-28 00:04", 2.0)
    earlier_bar = make_bar(CODE, "2025-08-28 00:00", 1.0)
    deliver(job, "published_bars", [make_bar(CODE, "2025-08-28 23:59"), later_bar])
    deliver(job, "published_bars", [later_bar], crash=True)
    deliver(job, "published_bars", [earlier_bar, later_bar])
    assert collect_rows(
        job.read(spark), "window_start", "open", "close", "volume", "bars"
    ) == [
        (parse_ts("2025-08-28 00:00"), 1.0, 2.0, 200, 2),
        (parse_ts("2025-08-28 23:55"), 10.0, 10.0, 100, 1),
    ]


def test_bar_arriving_days_late_updates_its_window(spark, folder, deliver):
    job = FiveMinuteBarAggregator(folder)
    deliver(
        job,
        "published_bars",
        [make_bar(CODE, "2025-08-25 09:31"), make_bar(CODE, "2025-08-28 09:30")],
    )
    deliver(job, "published_bars", [make_bar(CODE, "2025-08-29 09:30")])
    deliver(job, "published_bars", [make_bar(CODE, "2025-08-25 09:30", 1.0)])
    assert collect_rows(job.read(spark), "window_start", "open", "bars")[0] == (
        parse_ts("2025-08-25 09:30"),
        1.0,
        2,
    )


def test_batch_accesses_state_only_for_its_own_keys(spark, folder, deliver):
    job = FiveMinuteBarAggregator(folder)
    history = [
        make_bar(f"{n}.SH", f"2025-08-{day:02} 09:31")
        for n in range(40)
        for day in range(1, 26)
    ]
    deliver(job, "published_bars", history)
    state_operators = deliver(
        job, "published_bars", [make_bar("7.SH", "2025-08-02 09:32"), history[0]]
    )
    assert sorted((op.numRowsTotal, op.numRowsUpdated) for op in state_operators) == [
        (1000, 1),
        (1001, 1),
    ]
    assert all(op.customMetrics["rocksdbGetCount"] < 20 for op in state_operators)
    assert collect_rows(
        job.windows.changes(spark).where("batch_id = 1"), "symbol", "bars"
    ) == [("7", 2)]
    assert sorted(path.name for path in Path(folder).iterdir()) == [
        "checkpoint",
        "inbox",
        "windows",
    ]


def test_overwritten_raw_file_updates_snapshot(spark, folder):
    job = SnapshotUpdater(Snapshot.open(spark, f"{folder}/snapshot"), folder)
    store = RawStore(spark, folder)
    for close in (1.0, 2.0):
        write_raw_file(
            folder, "600000_SH/bars [1].parquet", [raw(CODE, "2025-08-28 09:30", close)]
        )
        job.follow(store, "stock").awaitTermination()
        assert collect_rows(job.snapshot.read(), "close") == [(close,)]
    stats_before = get_file_stats(folder)
    job.follow(store, "stock").awaitTermination()
    assert get_file_stats(folder) == stats_before


def test_daily_bars_preserve_extreme_volumes_and_dates_and_upsert_only_affected_days(
    spark, folder, deliver
):
    job = DailyBarAggregator(folder)
    rows = [
        raw(CODE, "9999-12-27 09:30", vol=2**62 + 1),
        raw(CODE, "9999-12-27 09:31", float("nan"), vol=None),
    ]
    deliver(
        job,
        "raw_bars",
        raw_file(
            "a", [*rows, *(raw(CODE, "9999-12-28 09:30", vol=n) for n in range(25_000))]
        ),
    )
    (state_operator,) = deliver(
        job, "raw_bars", raw_file("b", [raw(CODE, "9999-12-27 09:32", vol=2)])
    )
    assert collect_rows(job.read(spark), "vol", "high", "bars") == [
        (24_999, 10.0, 1),
        (2**62 + 3, 10.0, 3),
    ]
    assert (
        state_operator.numRowsTotal == 1
        and job.days.changes(spark).where("batch_id = 1").count() == 1
    )


def test_correction_retracts_daily_high_regardless_of_arrival_order(
    spark, folder, deliver
):
    job = DailyBarAggregator(folder)
    spike_rows = [
        raw(CODE, "2025-08-28 09:30", 99.0),
        raw(CODE, "2025-08-28 09:31", 5.0),
    ]
    deliver(job, "raw_bars", raw_file("a", spike_rows, "2025-09-02"), crash=True)
    deliver(
        job,
        "raw_bars",
        raw_file("b", [raw(CODE, "2025-08-28 09:30", 4.0)], "2025-09-03"),
    )
    deliver(job, "raw_bars", raw_file("older", spike_rows, "2025-09-01"))
    assert collect_rows(job.read(spark), "open", "high", "vol", "bars") == [
        (4.0, 5.0, 200, 2)
    ]


def test_late_file_fills_coverage_gap(spark, folder, deliver):
    calendar_df = make_df(
        spark,
        "calendar_files",
        [{"file_name": "x", "body": "[20250825, 20250826, 20250827]"}],
    )
    job = CoverageTracker(TradingCalendar.from_documents(calendar_df), folder)
    deliver(
        job,
        "raw_bars",
        raw_file(
            "a",
            [raw(CODE, "2025-08-25"), raw(CODE, "2025-08-27"), raw("B", "2025-08-25")],
        ),
    )
    columns = "ts_code", "missing_days", "days_behind"
    assert collect_rows(job.read(spark), *columns) == [(CODE, 1, 0), ("B", 0, 2)]
    deliver(job, "raw_bars", raw_file("b", [raw(CODE, "2025-08-26")]))
    assert collect_rows(job.read(spark), *columns) == [(CODE, 0, 0), ("B", 0, 2)]


def test_attempts_are_counted_once_across_batch_replay(spark, folder, deliver):
    job = ResponseIngestor(folder)
    accepted = response(CODE, entry("2025-08-28 09:30:00", 1.0))
    rejected = response(CODE, accepted=0)
    deliver(job, "bar_responses", assign_response_ids(rejected, rejected), crash=True)
    assert collect_rows(job.read(spark), "status", "attempts") == [("pending", 2)]
    deliver(job, "bar_responses", assign_response_ids(accepted, first_id=3))
    stats_before = get_file_stats(f"{folder}/raw")
    deliver(job, "bar_responses", assign_response_ids(accepted, rejected, first_id=4))
    assert collect_rows(job.read(spark), "status", "attempts", "row_count") == [
        ("complete", 3, 1)
    ]
    assert len(stats_before) == 2 and get_file_stats(f"{folder}/raw") == stats_before
    assert collect_rows(job.quarantine.read(spark), "response_id", "verdict") == [
        (1, "rejected"),
        (2, "rejected"),
    ]


def test_replayed_receipt_is_counted_once(spark, folder, deliver):
    job = ExportProgressTracker(folder)
    for code in "ab":
        path = f"raw/1min/etf/{code}/_x_complete.json"
        body = '{"status": "complete", "rows": 5}'
        deliver(
            job,
            "receipts",
            [{"path": path, "written_at": END, "body": body}],
            crash=True,
        )
    assert collect_rows(job.read(spark), "received", "claimed_rows") == [(2, 10)]


def test_receipt_batch_upserts_only_affected_exports(spark, folder, deliver):
    job = ExportProgressTracker(folder)
    for label in "xy":
        deliver(
            job,
            "receipts",
            [{"path": f"raw/1min/etf/a/_{label}_complete.json", "written_at": END}],
        )
    assert collect_rows(job.records.changes(spark), "range_label", "batch_id") == [
        ("x", 0),
        ("y", 1),
    ]
    assert collect_rows(job.read(spark)) == [
        ("etf", label, 1, 1, 0, 0, END) for label in "xy"
    ]


def test_late_request_is_counted_in_its_event_time_hour(spark, folder, deliver):
    job = RequestCounter(folder)
    deliver(
        job,
        "request_files",
        [make_request("a.json", "2025-09-05 10:59", action="ping")],
        crash=True,
    )
    deliver(
        job,
        "request_files",
        [make_request("b.json", "2020-01-01 08:30", action="dance")],
    )
    assert collect_rows(job.read(spark)) == [
        (parse_ts("2020-01-01 08:00"), 0, 1, 0, 1),
        (parse_ts("2025-09-05 10:00"), 1, 0, 1, 1),
    ]
