"""Tests that concurrent snapshot writers lose no updates and that streaming can run alongside other jobs."""

import errno
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace

import pytest

from barloom import storage
from barloom.jobs.build import data_folder
from barloom.jobs.revisions import get_release_history, roll_back, find_unused_versions
from barloom.sinks.manifest import ConcurrentRelease, Manifest
from barloom.sinks.snapshot import Snapshot
from tests.support import make_bar, make_df, collect_rows


def make_minute_bar_df(spark, minute_offset: int, close: float):
    return make_df(
        spark,
        "published_bars",
        [make_bar("600000.SH", f"2025-08-28 09:3{minute_offset}", close)],
    )


def closes(snapshot) -> list[float]:
    return [close for (close,) in collect_rows(snapshot.read(), "close")]


@pytest.fixture
def before_next(monkeypatch):
    """Simulate a concurrent writer by running a callback once, just before the next call to a storage function."""

    def intercept(func_name: str, callback) -> None:
        original = getattr(storage, func_name)

        def wrapper(*args):
            monkeypatch.setattr(storage, func_name, original)
            callback()
            return original(*args)

        monkeypatch.setattr(storage, func_name, wrapper)

    return intercept


@pytest.mark.parametrize("has_links", [True, False])
def test_create_text_does_not_overwrite_existing_file(
    spark, tmp_path, monkeypatch, has_links
):
    def raise_not_supported(*paths):
        raise OSError(errno.ENOTSUP, "no hard links")

    if not has_links:
        monkeypatch.setattr(os, "link", raise_not_supported)
    assert [
        storage.create_text(f"{tmp_path}/new/file", text)
        for text in ("first", "second")
    ] == [True, False]
    assert [(file.name, file.read_text()) for file in (tmp_path / "new").iterdir()] == [
        ("file", "first")
    ]


def test_concurrent_writers_lose_no_updates(spark, folder):
    num_writers, num_rounds = 6, 8
    barrier = threading.Barrier(num_writers, timeout=60)

    def add_document(name: str) -> None:
        while True:
            current = Manifest.read(folder) or Manifest()
            with suppress(ConcurrentRelease):
                return replace(
                    current, documents={**current.documents, name: name}
                ).publish(folder)

    def run_writer(writer_id: int) -> None:
        for round_no in range(num_rounds):
            barrier.wait()
            add_document(f"{writer_id}.{round_no}")

    with ThreadPoolExecutor(num_writers) as pool:
        list(pool.map(run_writer, range(num_writers)))
    release_numbers = range(1, num_writers * num_rounds + 1)
    assert Manifest.read(folder).number == release_numbers[-1]
    assert [
        len(Manifest.read(folder, number).documents) for number in release_numbers
    ] == list(release_numbers)


def test_delayed_pointer_update_leaves_readers_on_latest_release(
    spark, folder, before_next
):
    def publish_concurrently():
        with pytest.raises(ConcurrentRelease):
            Manifest().publish(folder)
        Manifest.read(folder).publish(folder)

    before_next("write_text", publish_concurrently)
    Manifest().publish(folder)
    assert Manifest.read(folder).number == 2


def test_release_interrupted_before_pointer_update_is_invisible_until_next_write(
    spark, folder, before_next
):
    def interrupt():
        raise InterruptedError

    snapshot = Snapshot.create(make_minute_bar_df(spark, 0, 1.0), data_folder(folder))
    before_next("write_text", interrupt)
    with pytest.raises(InterruptedError):
        snapshot.upsert_recent(make_minute_bar_df(spark, 1, 2.0))
    assert closes(snapshot) == [1.0] and Manifest.read(snapshot.folder, 2) is None
    assert collect_rows(get_release_history(spark, folder), "release_no") == [(1,)]
    snapshot.upsert_recent(make_minute_bar_df(spark, 2, 3.0))
    assert closes(snapshot) == [1.0, 2.0, 3.0] and snapshot.release_no == 3


def test_conflicting_batch_is_retried_on_top_of_concurrent_release(
    spark, folder, before_next
):
    snapshot = Snapshot.create(make_minute_bar_df(spark, 0, 1.0), folder)
    before_next(
        "create_text",
        lambda: Snapshot.create(make_minute_bar_df(spark, 1, 2.0), folder),
    )
    snapshot.upsert_recent(make_minute_bar_df(spark, 2, 3.0))
    assert closes(snapshot) == [2.0, 3.0]
    before_next(
        "create_text", lambda: snapshot.upsert_recent(make_minute_bar_df(spark, 2, 4.0))
    )
    snapshot.upsert_recent(make_minute_bar_df(spark, 2, 5.0))
    assert closes(snapshot) == [2.0, 5.0]


def test_settle_preserves_concurrently_written_recent_batches(
    spark, folder, before_next
):
    snapshot = Snapshot.create(make_minute_bar_df(spark, 0, 1.0), data_folder(folder))
    snapshot.upsert_recent(make_minute_bar_df(spark, 1, 2.0))

    def write_micro_batches():
        snapshot.upsert_recent(make_minute_bar_df(spark, 1, 3.0))
        snapshot.upsert_recent(make_minute_bar_df(spark, 2, 4.0))
        assert find_unused_versions(spark, folder).isEmpty()

    before_next("create_text", write_micro_batches)
    snapshot.settle()
    assert closes(snapshot) == [1.0, 3.0, 4.0] and len(snapshot.manifest.recent) == 2
    assert closes(snapshot.amended(recent=())) == [1.0, 2.0]


def test_repack_preserves_existing_and_concurrent_recent_batches(
    spark, folder, before_next
):
    snapshot = Snapshot.create(make_minute_bar_df(spark, 0, 1.0), folder)
    snapshot.upsert(make_minute_bar_df(spark, 1, 2.0))
    snapshot.upsert_recent(make_minute_bar_df(spark, 2, 3.0))
    before_next(
        "create_text", lambda: snapshot.upsert_recent(make_minute_bar_df(spark, 1, 4.0))
    )
    assert len(snapshot.repack()) == 1
    assert closes(snapshot) == [1.0, 3.0, 4.0] and len(snapshot.manifest.recent) == 2


def test_settle_does_not_restore_rolled_back_data(spark, folder, before_next):
    snapshot = Snapshot.create(make_minute_bar_df(spark, 0, 1.0), data_folder(folder))
    snapshot.upsert_recent(make_minute_bar_df(spark, 1, 2.0))
    before_next("create_text", lambda: roll_back(spark, folder))
    with pytest.raises(ConcurrentRelease):
        snapshot.settle()
    assert closes(snapshot) == [1.0]
