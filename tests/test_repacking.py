"""Tests for snapshot compaction: merging large backlogs into history and repacking superseded editions."""

import pytest

from barloom.jobs.build import data_folder
from barloom.jobs.revisions import (
    publish_update,
    repack_history,
    roll_back,
    find_unused_versions,
)
from barloom.sinks.snapshot import Snapshot
from tests.support import make_bar, get_file_stats, make_df, collect_rows

CODES = ["a/b c.", *(f"{number:06}.SZ" for number in range(1, 6))]


def make_trading_day_bars(spark, day: int, codes: list[str] = CODES):
    return make_df(
        spark,
        "published_bars",
        [make_bar(code, f"2025-08-{day:02} 09:30", float(day)) for code in codes],
    )


def usage(snapshot) -> list[tuple]:
    return [row[1:] for row in collect_rows(snapshot.edition_usage())]


def test_large_backlog_is_compacted_immediately_and_suspended_instruments_pin_no_edition(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("barloom.sinks.snapshot.RECENT_BARS", 4)
    snapshot = Snapshot.open(spark, folder)
    expected = []
    for day in (1, 2, 3):
        batch_df = make_trading_day_bars(spark, day, CODES[day - 1 :])
        snapshot.upsert_recent(batch_df)
        expected += collect_rows(batch_df)
        assert not snapshot.manifest.recent
    assert usage(snapshot) == [(1, 1), (4, 4), (1, 1)]
    assert collect_rows(snapshot.read()) == sorted(expected)
    snapshot.upsert_recent(make_trading_day_bars(spark, 4, CODES[3:]))
    assert len(snapshot.manifest.recent) == 1


@pytest.mark.parametrize("partitioned", [True, False])
def test_repack_copies_only_live_files_and_does_not_expose_superseded_bars(
    spark, folder, partitioned
):
    codes = [*CODES, "600000.SH", "600001.SH"]
    snapshot = Snapshot.create(
        make_trading_day_bars(spark, 1, codes), folder, partitioned=partitioned
    )
    snapshot.upsert(make_trading_day_bars(spark, 2, codes[:4]))
    snapshot.upsert(make_trading_day_bars(spark, 3, codes[1:4]))
    snapshot.upsert_recent(
        make_df(spark, "published_bars", [make_bar(codes[0], "2025-08-02 09:30", 7.0)])
    )
    bars = collect_rows(snapshot.read())
    stats_before = get_file_stats(folder, "*.parquet")
    sparse_edition = snapshot.manifest.history[1]
    assert usage(snapshot) == [(8, 4), (4, 1), (3, 3)]

    assert snapshot.repack() == [sparse_edition.folder]
    assert (
        usage(snapshot) == [(8, 4), (3, 3), (1, 1)]
        and collect_rows(snapshot.read()) == bars
    )
    assert len(get_file_stats(folder, "*.parquet").items() ^ stats_before.items()) == 1
    assert snapshot.repack() == [] and snapshot.release_no == 5


def test_repack_publishes_with_reports_retires_edition_and_can_be_rolled_back(
    spark, folder
):
    snapshot = Snapshot.create(make_trading_day_bars(spark, 1), data_folder(folder))
    snapshot.upsert(make_trading_day_bars(spark, 2))
    bars, (superseded, _) = collect_rows(snapshot.read()), snapshot.manifest.history

    release = publish_update(spark, folder, repack_history)
    assert release.summary["update"] == {
        "retired_editions": 1,
        "files": 6,
        "live_files": 6,
    }
    assert snapshot.manifest.is_described and collect_rows(snapshot.read()) == bars
    assert collect_rows(find_unused_versions(spark, folder), "folder") == [
        (f"data/all_1m/{superseded.folder}",)
    ]
    assert superseded in roll_back(spark, folder).snapshot.manifest.history


def test_repack_of_empty_snapshot_is_noop(spark, folder):
    snapshot = Snapshot.create(make_trading_day_bars(spark, 1, []), folder)
    assert repack_history(snapshot).summary == {
        "retired_editions": 0,
        "files": 0,
        "live_files": 0,
    }
