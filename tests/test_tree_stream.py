"""Tests for recursive file streaming: each version is emitted once, and files in unchanged subfolders are skipped."""

import os

from barloom.sinks.snapshot import Snapshot
from barloom.sources.folder_stream import stream_file_versions_recursive
from barloom.sources.raw_store import RawStore
from barloom.streaming.bars import SnapshotUpdater
from barloom.streaming.runner import LARGE_STATE_CONF, start_foreach_batch
from tests.support import (
    get_file_stats,
    uncommit_last_batch,
    raw,
    collect_rows,
    write_raw_file,
)


def test_emits_each_version_once_and_deduplicates_one_row_per_unchanged_subfolder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barloom.sources.folder_stream.SMALL_TREE_FILES", 100)
    root_dir = tmp_path / "tree"

    def write_source_files(*paths: str, text: str = "") -> None:
        for path in paths:
            (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (root_dir / path).write_text(text)

    def run_stream_once() -> tuple[list[str], int]:
        """Run the stream and return the emitted paths and the number of duplicate rows dropped by the state store."""
        emitted_rows = []
        versions = stream_file_versions_recursive(spark, str(root_dir))
        query = start_foreach_batch(
            versions,
            lambda batch, _: emitted_rows.extend(collect_rows(batch, "path")),
            str(tmp_path),
            "append",
            None,
            LARGE_STATE_CONF,
        )
        query.awaitTermination()
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        return [path for (path,) in emitted_rows], sum(
            op.customMetrics["numDroppedDuplicateRows"] for op in state_operators
        )

    assert run_stream_once() == ([], 0)
    initial_paths = [
        "top",
        *(f"{folder}/{file}" for folder in range(40) for file in range(50)),
    ]
    write_source_files(*initial_paths)
    assert run_stream_once() == (sorted(initial_paths), 0)

    write_source_files("7/3", "7/deep/er/_late", text="new")
    os.utime(root_dir / "7/deep/er/_late", (1000, 1000))
    assert run_stream_once() == (["7/3", "7/deep/er/_late"], 40 + 49)

    uncommit_last_batch(tmp_path)
    write_source_files(".new/file")
    assert run_stream_once()[0] == [".new/file", "7/3", "7/deep/er/_late"]


def test_polling_large_unchanged_store_does_not_modify_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("barloom.sources.folder_stream.SMALL_TREE_FILES", 0)
    write_raw_file(
        tmp_path / "store",
        "600000_SH/bars.parquet",
        [raw("600000.SH", "2025-08-28 09:30")],
    )
    updater = SnapshotUpdater(
        Snapshot.open(spark, f"{tmp_path}/data"), f"{tmp_path}/follower"
    )
    file_stats = []
    for _ in range(2):
        updater.follow(RawStore(spark, f"{tmp_path}/store"), "stock").awaitTermination()
        file_stats.append(get_file_stats(updater.snapshot.folder, "*"))
    assert file_stats[0] == file_stats[1] and updater.snapshot.read().count() == 1
