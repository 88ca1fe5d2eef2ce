"""Tests for syncing releases to a public directory in the plain layout."""

import json
import shutil
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from barloom.jobs import public_tree
from barloom.jobs.build import Build, BuildSpec, data_folder
from barloom.jobs.public_tree import LEFT_OUT, WITHDRAWN, sync_public_tree
from barloom.jobs.validate import audit_snapshot
from barloom.sinks.snapshot import Snapshot
from barloom.sources.raw_store import RawStore
from tests.support import (
    make_bar,
    get_file_stats,
    make_df,
    raw,
    read_report,
    write_raw_file,
)


@pytest.fixture
def folders(spark, folder):
    return spark, f"{folder}/dataset", f"{folder}/public"


def stage(folders, asset: str, *codes: str, **values) -> Snapshot:
    spark, dataset_dir, _ = folders
    bars = [
        make_bar(code, time, **values)
        for code in codes
        for time in ("2025-08-28 09:30", "2024-01-02 09:30")
    ]
    return Snapshot.draft(
        make_df(spark, "published_bars", bars), data_folder(dataset_dir, asset)
    )


def test_incremental_sync_replaces_and_withdraws_only_affected_files(folders, folder):
    spark, dataset_dir, public_dir = folders
    stage(
        folders, "stock", "1.SH", "2.SH", "3.SH", "a-b.SH", "4" * 250 + ".SH"
    ).publish()
    stage(folders, "etf", "1.SH").publish()
    sync_public_tree(*folders).or_raise()
    assert [record["reason"] for record in read_report(f"{public_dir}/{LEFT_OUT}")] == [
        "name_too_long",
        "unfit_name",
    ]
    assert audit_snapshot(
        Snapshot.find(spark, f"{public_dir}/data/stock_1m")
    ).summary == {"instruments": 3, "unsorted": 0}
    shutil.copy(
        f"{public_dir}/data/stock_1m/SH/3.parquet",
        f"{public_dir}/data/stock_1m/SH/mine.parquet",
    )
    before = get_file_stats(f"{public_dir}/data", "*")

    write_raw_file(
        folder,
        "1_SH/a.parquet",
        [raw(None, "2025-08-28 09:30"), raw(None, "2024-01-02 09:30")],
    )
    write_raw_file(
        folder,
        "2_SH/a.parquet",
        [raw(None, "2025-08-28 09:30"), raw(None, "2024-01-02 09:30", low=9.0)],
    )
    write_raw_file(folder, "5_SH/a.parquet", [])
    Build.plan(RawStore(spark, folder), dataset_dir, BuildSpec("stock")).write()
    stage(folders, "etf").publish()
    stage(folders, "stock", "9.SH")
    summary = sync_public_tree(*folders).summary

    after = get_file_stats(f"{public_dir}/data", "*")
    assert before.keys() - after.keys() == {"stock_1m/SH/3.parquet"}
    assert dict(after.items() - before.items()).keys() == {"stock_1m/SH/2.parquet"}
    assert [path.name for path in Path(public_dir, WITHDRAWN).rglob("*.parquet")] == [
        "3.parquet"
    ]
    assert [record["reason"] for record in read_report(f"{public_dir}/{LEFT_OUT}")] == [
        "no_records"
    ]
    size_bytes = sum(
        Path(public_dir, f"data/stock_1m/SH/{symbol}.parquet").stat().st_size
        for symbol in "12"
    )
    totals = json.loads(Path(public_dir, "metadata/summary.json").read_text())["assets"]
    assert totals == summary["assets"] and totals["stock"] == {
        "files": 2,
        "records": 4,
        "bytes": size_bytes,
    }
    assert (
        totals["etf"]["records"] == 2
        and f"| stock | 2 | 4 | {size_bytes} |"
        in Path(public_dir, "README.md").read_text()
    )


def test_interrupted_upload_exposes_no_staged_files_and_resumes(folders):
    public_dir = folders[-1]
    stage(folders, "stock", "1.SH", "2.SH", "3.SH").publish()
    assert (
        sync_public_tree(*folders, max_files=1).problem
        == "2 files are still to be uploaded"
    )
    uploaded = get_file_stats(f"{public_dir}/data", "*")
    with patch.object(
        public_tree, "commit_drafts", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        sync_public_tree(*folders)
    assert get_file_stats(f"{public_dir}/data", "*") == uploaded and len(uploaded) == 1
    assert [sync_public_tree(*folders).summary["sent"] for _ in range(2)] == [2, 0]
    assert uploaded.items() < get_file_stats(f"{public_dir}/data", "*").items()


def test_detects_change_when_null_moves_to_another_column(folders):
    for column in ("open", "high"):
        stage(folders, "stock", "1.SH", **{column: None}).publish()
        sync_public_tree(*folders).or_raise()
        assert (
            pq.read_table(f"{folders[-1]}/data/stock_1m/SH/1.parquet")[
                column
            ].null_count
            == 2
        )


def test_rejects_forbidden_markers_and_destination_inside_dataset(folders):
    spark, dataset_dir, public_dir = folders
    stage(folders, "stock", "1.SH", "QuoteBarn.SH").publish()
    assert (
        "markers" in sync_public_tree(*folders).problem
        and not Path(public_dir).exists()
    )
    with pytest.raises(ValueError, match="apart"):
        sync_public_tree(spark, dataset_dir, dataset_dir)
