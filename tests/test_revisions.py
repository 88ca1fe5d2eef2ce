"""Tests for atomic publication of updates with their reports, release history and rollbacks."""

from pathlib import Path

import pytest

from barloom.jobs.build import data_folder
from barloom.jobs.dataset import COVERAGE, NOTES, Release
from barloom.jobs.release import release_dataset
from barloom.jobs.result import JobResult
from barloom.jobs.revisions import (
    get_release_history,
    publish_update,
    roll_back,
    find_unused_versions,
)
from barloom.jobs.upload import upload_release
from barloom.sinks.manifest import ConcurrentRelease, Manifest
from barloom.sinks.snapshot import Snapshot, WorkingCopy
from barloom.sources.raw_store import RawStore
from tests.support import (
    make_bar,
    get_file_stats,
    make_df,
    raw,
    read_report,
    collect_rows,
    write_raw_file,
)


def make_minute_bar(spark, minute_offset: int, close: float, code: str = "600000.SH"):
    return make_df(
        spark,
        "published_bars",
        [make_bar(code, f"2025-08-28 09:3{minute_offset}", close)],
    )


def closes(snapshot) -> list[float]:
    return [close for (close,) in collect_rows(snapshot.read(), "close")]


def test_multi_write_update_publishes_atomically_with_reports_and_can_be_rolled_back(
    spark, folder
):
    store = RawStore(spark, f"{folder}/store")
    dataset_dir = f"{folder}/dataset"
    write_raw_file(
        store.root, "600000_SH/a.parquet", [raw(None, "2025-08-28 09:30", 1.0)]
    )
    notes_df = spark.createDataFrame(
        [("about.md", "Bars.")], "path string, content string"
    )
    release_dataset(store, dataset_dir, notes=notes_df).or_raise()
    first = Release.live(spark, dataset_dir)

    def update(snapshot):
        snapshot.upsert(make_minute_bar(spark, 1, 2.0))
        snapshot.upsert_recent(make_minute_bar(spark, 0, 3.0))
        assert (
            closes(snapshot) == [2.0, 3.0] and Release.live(spark, dataset_dir) == first
        )
        return JobResult(snapshot.read(), {"writes": 2})

    summary = publish_update(spark, dataset_dir, update).summary
    second = Release.live(spark, dataset_dir)
    assert {
        "outcome": "published",
        "release": 2,
        "records": 2,
        "update": {"writes": 2},
    }.items() <= summary.items()
    assert (
        closes(second.snapshot) == [2.0, 3.0] and second.snapshot.manifest.is_described
    )
    (row,) = read_report(second.document(COVERAGE))
    assert (row["records"], row["input_files"]) == ("2", "1") and second.document(
        NOTES
    ) == first.document(NOTES)
    assert upload_release(spark, dataset_dir, f"{folder}/remote").problem is None

    stats_before = get_file_stats(dataset_dir, "*.parquet")
    third = roll_back(spark, dataset_dir)
    assert closes(third.snapshot) == [1.0] and third.summary() == first.summary()
    assert get_file_stats(dataset_dir, "*.parquet") == stats_before
    assert [
        Release.numbered(spark, dataset_dir, None, release_no)
        for release_no in (1, 2, 3, 4)
    ] == [first, second, third, None]
    Snapshot(spark, data_folder(dataset_dir)).upsert(make_minute_bar(spark, 2, 4.0))
    assert closes(Release.live(spark, dataset_dir).snapshot) == [1.0, 4.0]
    assert collect_rows(
        get_release_history(spark, dataset_dir),
        "release_no",
        "restored_from",
        "is_described",
    ) == [
        (1, None, True),
        (2, None, True),
        (3, 1, True),
        (4, None, False),
    ]

    Snapshot.draft(make_minute_bar(spark, 3, 5.0), data_folder(dataset_dir))
    rolled_back_editions = set(second.editions) - set(first.editions)
    unused_editions = {
        name
        for (name,) in collect_rows(find_unused_versions(spark, dataset_dir), "folder")
    }
    ((compacted_edition,),) = collect_rows(
        find_unused_versions(spark, dataset_dir, keep=3), "folder"
    )
    assert (
        unused_editions == {*rolled_back_editions, compacted_edition}
        and "/recent/" in compacted_edition
    )


@pytest.mark.parametrize(
    ("code", "problem", "outcome"),
    [
        ("600001.SH", "the update went wrong", "refused_failures"),
        ("QuoteBarn.SH", None, "refused_marker"),
    ],
)
def test_rejected_update_leaves_live_release_unchanged(
    spark, folder, code, problem, outcome
):
    live_snapshot = Snapshot.create(make_minute_bar(spark, 0, 1.0), data_folder(folder))

    def update(snapshot):
        snapshot.stage_series(make_minute_bar(spark, 0, 2.0, code)).publish()
        return JobResult(snapshot.read(), problem=problem)

    result = publish_update(spark, folder, update)
    assert result.problem and result.summary["outcome"] == outcome
    assert live_snapshot.release_no == 1 and closes(live_snapshot) == [1.0]


def test_publish_update_rejects_missing_or_empty_snapshot(spark, folder):
    with pytest.raises(ValueError, match="nothing has been released"):
        publish_update(spark, folder)
    Manifest().publish(data_folder(folder))
    assert publish_update(spark, folder).summary["outcome"] == "refused_empty"


def test_stale_working_copy_cannot_overwrite_concurrent_release(spark, folder):
    Manifest().publish(folder)
    working_copy = WorkingCopy.of(live_snapshot := Snapshot(spark, folder))
    live_snapshot.publish()
    with pytest.raises(ConcurrentRelease):
        working_copy.as_draft().publish()


def test_rollback_rejects_corrupt_or_missing_release(spark, folder):
    Snapshot.create(make_minute_bar(spark, 0, 1.0), data_folder(folder))
    (file,) = Path(folder).rglob("*.parquet")
    live_snapshot = Snapshot.create(make_minute_bar(spark, 0, 2.0), data_folder(folder))
    # Simulate a corrupt data file in the first release.
    file.write_bytes(b"torn")
    for release_no in (1, 7):
        with pytest.raises(ValueError, match=f"whole of a release {release_no}"):
            roll_back(spark, folder, number=release_no)
    assert live_snapshot.release_no == 2
