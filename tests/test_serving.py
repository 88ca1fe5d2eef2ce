"""Tests for request serving: directory watching, reads from the live release and partition pruning."""

import json
import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from barloom import session
from barloom.operators.bars import bars_around
from barloom.operators.requests import (
    slice_requests_by_day,
    get_requested_bars,
    get_slice_bar_keys,
    validate_requests,
)
from barloom.sinks.snapshot import Snapshot
from barloom.sources.folder_stream import FolderChangesSource
from barloom.streaming.requests import RequestInbox, RequestServer
from barloom.streaming.runner import append_and_process
from tests.support import (
    make_arrow_table,
    make_bar,
    get_file_stats,
    uncommit_last_batch,
    make_df,
    make_request,
    collect_rows,
    get_scan_metrics,
)

CODE = "600000.SH"
HISTORY = {"action": "history", "code": CODE, "start": "20250828", "end": "20250828"}
PING = '{"action": "ping"}'
TIMES = [
    f"2025-{month}-28 09:3{minute}" for month in ("02", "08") for minute in range(3)
]
MARKET_BARS = [
    make_bar(f"{number:06}.SH", time) for number in range(100) for time in TIMES
]


@pytest.fixture
def scattered(spark):
    """Return 20 requests of three bars each, spread across the symbol range and both quarters of ``MARKET_BARS``."""
    code_days = [
        (f"{i * 99 // 19:06}.SH", "20250228" if i % 2 else "20250828")
        for i in range(20)
    ]
    files = [
        make_request(f"{code}.json", action="history", code=code, start=day, end=day)
        for code, day in code_days
    ]
    return validate_requests(make_df(spark, "request_files", files))


@pytest.fixture
def watched(tmp_path):
    (tmp_path / "requests").mkdir()
    return tmp_path / "requests"


def create_inbox(spark, folder, *bars: dict) -> RequestInbox:
    snapshot = Snapshot.create(
        make_df(spark, "published_bars", list(bars)), f"{folder}/data"
    )
    sectors_df = make_df(
        spark, "sector_members", [{"sector": "banks", "ts_code": CODE}]
    )
    return RequestInbox(RequestServer(snapshot.folder, sectors_df, f"{folder}/answers"))


def test_scattered_requests_read_only_matching_partitions(spark, tmp_path, scattered):
    server = create_inbox(spark, tmp_path, *MARKET_BARS).server
    snapshot = Snapshot.find(spark, server.snapshot_folder)
    assert get_scan_metrics(snapshot.read()) == (200, 600)
    assert get_scan_metrics(get_requested_bars(scattered, snapshot.read_days)) == (
        20,
        60,
    )

    requested_keys = {
        (code[:6], start.month)
        for code, start in collect_rows(scattered, "code", "start_time")
    }
    for file in tmp_path.rglob("*.parquet"):
        first_row = pq.ParquetFile(file).read().to_pylist()[0]
        if (first_row["symbol"], first_row["timestamp"].month) not in requested_keys:
            # Corrupt the files that should be pruned, so that opening any of them fails the batch.
            file.write_bytes(bytes(file.stat().st_size))
    server.answer(scattered, 0)
    assert collect_rows(server.read(spark), "row_count", "volume") == 20 * [(3, 300)]


@pytest.mark.parametrize("broadcast_bytes", [session.BROADCAST_BYTES, 0])
def test_requests_read_only_matching_recent_day_partitions(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(session, "BROADCAST_BYTES", broadcast_bytes)
    history = [
        make_bar(CODE, f"2025-08-{day} 09:3{minute}", volume=1)
        for day in (27, 28)
        for minute in range(3)
    ]
    server = create_inbox(spark, tmp_path, *history).server
    snapshot = Snapshot.find(spark, server.snapshot_folder)
    backlog = [
        make_bar(CODE, f"2025-08-{day} 09:3{minute}", volume=10)
        for day in range(10, 30)
        for minute in (1, 2, 3)
    ]
    correction = [
        make_bar(code, "2025-08-28 09:32", volume=100) for code in (CODE, "600000.SZ")
    ]
    for batch in (backlog, correction):
        snapshot.upsert_recent(make_df(spark, "published_bars", batch))

    requests_df = validate_requests(
        make_df(spark, "request_files", [make_request("a.json", **HISTORY)])
    )
    bars_df = snapshot.read_days(get_slice_bar_keys(slice_requests_by_day(requests_df)))
    assert collect_rows(bars_df) == collect_rows(
        snapshot.read().where("exchange = 'SH' AND day(timestamp) = 28")
    )
    if broadcast_bytes:
        assert get_scan_metrics(bars_df) == (3, len(history) + 3 + len(correction))
        for file in tmp_path.glob("data/recent/*/*/*.parquet"):
            if file.parent.name != "day=2025-08-28":
                # Corrupt the files that should be pruned, so that opening any of them fails the batch.
                file.write_bytes(bytes(file.stat().st_size))
    server.answer(requests_df, 0)
    assert collect_rows(server.read(spark), "row_count", "volume") == [(4, 121)]


def test_scattered_requests_read_only_matching_row_groups(spark, tmp_path, scattered):
    # Repeat each bar so that Parquet dictionary-encodes the symbol column.
    rows = [row for row in MARKET_BARS for _ in range(10)]
    pq.write_table(
        make_arrow_table("published_bars", rows),
        tmp_path / "bars.parquet",
        row_group_size=60,
    )
    read_bars = partial(bars_around, spark.read.parquet(str(tmp_path)))
    assert get_scan_metrics(
        read_bars(get_slice_bar_keys(slice_requests_by_day(scattered)))
    ) == (1, 20 * 60)
    assert get_requested_bars(scattered, read_bars).count() == 60
    assert get_requested_bars(scattered.limit(0), read_bars).isEmpty()


def test_request_files_are_processed_exactly_once(spark, tmp_path, watched):
    inbox = create_inbox(
        spark,
        tmp_path,
        make_bar(CODE, "2025-08-28 09:31", None),
        make_bar(CODE, "2025-08-28 09:30"),
    )
    responses_dir = tmp_path / "answers"

    def submit_requests(**bodies: str):
        for name, body in bodies.items():
            (watched / f"{name}.json").write_text(body)
        inbox.watch(spark, str(watched)).awaitTermination()

    def read_output(name: str) -> list[str]:
        return (
            (
                responses_dir
                / json.loads((responses_dir / "done" / f"{name}.json").read_text())[
                    "output"
                ]
            )
            .read_text()
            .split("\n")
        )

    # Simulate a partially written request with truncated JSON.
    submit_requests(full=json.dumps(HISTORY), bad='{"action": "dance"}', half=PING[:14])
    response_stats = get_file_stats(str(responses_dir / "done"))
    uncommit_last_batch(responses_dir)
    submit_requests(
        empty=json.dumps(HISTORY | {"code": "1.X"}),
        codes='{"action": "universe", "sector": "banks"}',
    )

    assert sorted(response_stats) == ["bad.json", "full.json"]
    assert response_stats.items() <= get_file_stats(str(responses_dir / "done")).items()
    header = "trade_time,open,high,low,close,volume,amount"
    assert read_output("full") == [
        header,
        "2025-08-28 09:30:00,10.0,10.0,10.0,10.0,100,1000.0",
        "2025-08-28 09:31:00,,,,,100,1000.0",
        "",
    ]
    assert read_output("empty") == [header, ""]
    assert read_output("codes") == ["ts_code", CODE, ""]

    submit_requests(half=PING, _u=PING)
    names = [
        name.removesuffix(".json")
        for (name,) in collect_rows(inbox.server.ledger.changes(spark), "file_name")
    ]
    assert names == ["_u", "bad", "codes", "empty", "full", "half"]
    assert len(get_file_stats(str(responses_dir / "done"))) == len(names)


def test_inbox_tracks_pending_requests_across_restarts(spark, tmp_path, watched):
    inbox = create_inbox(spark, tmp_path)

    def submit_and_get_states(bodies: dict[str, str]) -> list[tuple]:
        for name, body in bodies.items():
            (watched / name).write_text(body)
        inbox.watch(spark, str(watched)).awaitTermination()
        return collect_rows(inbox.read(spark), "file_name", "state", "envelopes", "ok")

    # Simulate partially written requests with a truncated file and an empty one.
    assert submit_and_get_states(
        {".a.json": PING, "_b.JSON": PING[:9], "c.json": "", "d.json.tmp": PING}
    ) == [
        (".a.json", "answered", 1, True),
        ("_b.JSON", "pending", 0, None),
        ("c.json", "pending", 0, None),
        ("d.json.tmp", "ignored", 0, None),
    ]
    assert submit_and_get_states(
        {".a.json": '{"action": "dance"}', "_b.JSON": PING}
    ) == [
        (".a.json", "answered", 1, True),
        ("_b.JSON", "answered", 1, True),
        ("c.json", "pending", 0, None),
        ("d.json.tmp", "ignored", 0, None),
    ]


def test_only_first_complete_version_of_request_is_processed(spark, folder):
    inbox = create_inbox(spark, folder)
    versions = [
        make_request("a.json", "2025-09-01 10:01", action="ping"),
        make_request("a.json", action="dance"),
    ]
    for _ in range(2):
        append_and_process(
            make_df(spark, "request_files", versions),
            f"{folder}/sightings",
            inbox.start,
        )
    assert collect_rows(inbox.read(spark), "envelopes", "error") == [
        (1, "unknown_action")
    ]


def test_running_server_picks_up_rebuild_ignores_drafts_and_never_rereads_envelopes(
    spark, tmp_path, watched
):
    inbox = create_inbox(spark, tmp_path, make_bar(CODE, "2025-08-28 09:30", volume=1))
    rebuilt_df = make_df(
        spark, "published_bars", [make_bar(CODE, "2025-08-28 09:31", volume=2)]
    )
    draft = Snapshot.draft(rebuilt_df, inbox.server.snapshot_folder)
    query = inbox.watch(spark, str(watched), "50 milliseconds")

    def send_request(name: str) -> tuple:
        (tmp_path / name).write_text(json.dumps(HISTORY))
        (tmp_path / name).rename(watched / name)
        while not (tmp_path / "answers/done" / name).exists():
            query.processAllAvailable()
        envelope = json.loads((tmp_path / "answers/done" / name).read_text())
        return envelope["release_no"], envelope["volume"]

    try:
        assert send_request("a.json") == (1, 1)
        draft.publish()
        for file in (tmp_path / "answers/envelopes").rglob("*.parquet"):
            # Corrupt the earlier response envelopes, so that any batch that rereads them fails.
            file.write_bytes(b"torn")
        assert send_request("b.json") == (2, 2)
    finally:
        query.stop()


def test_offsets_detect_changed_files_even_with_old_mtime(tmp_path):
    for i in range(3000):
        (tmp_path / f"{i}.json").touch()
    reader = FolderChangesSource({"folder": tmp_path.as_uri()}).streamReader(None)

    def read_file_names(start: dict, end: dict) -> set[str]:
        return {
            row[0]
            for partition in reader.partitions(start, end)
            for row in reader.read(partition)
        }

    offset = json.loads(json.dumps(reader.latestOffset()))
    assert (
        len(read_file_names(reader.initialOffset(), offset)) == 3000
        and reader.latestOffset() == offset
    )
    (tmp_path / "7.json").write_text("rewritten")
    (tmp_path / "_late.json").touch()
    os.utime(tmp_path / "_late.json", (1000, 1000))
    changed_files = read_file_names(offset, reader.latestOffset())
    assert {"7.json", "_late.json"} <= changed_files and len(changed_files) < 20
