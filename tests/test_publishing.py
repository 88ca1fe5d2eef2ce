"""Tests for read consistency of a dataset while releases are published or rejected."""

import shutil
import threading
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from barloom import storage
from barloom.jobs.build import FAILURES_REPORT, BuildSpec, data_folder
from barloom.jobs.dataset import (
    ABSENCES,
    COVERAGE,
    GAPS,
    NOTES,
    UNPLACED_NOTES,
    Release,
)
from barloom.jobs.release import ReleaseSpec, release_dataset, read_released_instruments
from barloom.jobs.upload import upload_release, verify_release
from barloom.operators.coverage import ETF_HISTORY_FLOOR
from barloom.operators.universe import etf_list, etf_listings
from barloom.sinks.snapshot import Snapshot
from barloom.sources.raw_store import RawStore
from tests.support import (
    make_arrow_table,
    make_bar,
    day,
    get_file_stats,
    make_df,
    lines,
    raw,
    read_report,
    collect_rows,
    write_raw_file,
)

NOTE_COLUMNS = "path string, content string"


def read_release_notes(release: Release) -> dict[str, str]:
    notes_dir = release.document(NOTES)
    return (
        {
            path: Path(notes_dir, path).read_text()
            for path in get_file_stats(notes_dir, "*")
        }
        if notes_dir
        else {}
    )


def read_dataset_state(spark, dataset_dir: str) -> dict:
    """Return the live release's close prices, summary, notes and reports, reading the files without Spark."""
    release = Release.live(spark, dataset_dir)
    bar_dirs = (
        Path(release.snapshot.folder, name)
        for name in release.snapshot.manifest.bar_folders
    )
    tables = (
        pq.ParquetFile(file).read()
        for bar_dir in bar_dirs
        for file in bar_dir.rglob("*.parquet")
    )
    reports = {
        name: read_report(release.document(name))
        for name in (COVERAGE, GAPS, ABSENCES, FAILURES_REPORT)
    }
    closes = sorted(close for table in tables for close in table["close"].to_pylist())
    return {
        "closes": closes,
        "summary": release.summary(),
        "notes": read_release_notes(release),
        **reports,
    }


def test_publish_is_atomic_when_interrupted_after_any_write(
    spark, tmp_path, monkeypatch
):
    store = RawStore(spark, f"{tmp_path}/store")
    dataset_dir = f"{tmp_path}/dataset"

    def publish_release(close: float, reuse: bool) -> dict:
        write_raw_file(
            store.root,
            f"60000{close:.0f}_SH/a.parquet",
            [raw(None, "2025-08-28 09:30", close)],
        )
        write_raw_file(store.root, f"00000{close:.0f}_SZ/a.parquet", [])
        notes_df = spark.createDataFrame(
            [("about.md", f"Closes up to {close}.")], NOTE_COLUMNS
        )
        spec = ReleaseSpec(BuildSpec(reuse=reuse), set_aside_failures=True)
        release_dataset(store, dataset_dir, spec=spec, notes=notes_df).or_raise()
        return read_dataset_state(spark, dataset_dir)

    releases = [publish_release(1.0, reuse=False)]
    crash_dirs = []
    write_lock = threading.Lock()

    def capture_crash_state(write_fn):
        """Wrap a writer to copy the dataset after each call, capturing the state a crash would leave behind."""

        def write_and_copy(*args, **kwargs):
            with write_lock:
                result = write_fn(*args, **kwargs)
                crash_dirs.append(
                    shutil.copytree(dataset_dir, f"{tmp_path}/stop{len(crash_dirs)}")
                )
                return result

        return write_and_copy

    for name in ("parquet", "csv", "json", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_crash_state(getattr(DataFrameWriter, name))
        )
    for name in ("write_text", "create_text"):
        monkeypatch.setattr(storage, name, capture_crash_state(getattr(storage, name)))
    for close, reuse in ((2.0, False), (3.0, True)):
        start_index = len(crash_dirs)
        releases.append(publish_release(close, reuse))
        states = [
            read_dataset_state(spark, crash_dir)
            for crash_dir in crash_dirs[start_index:]
        ]
        assert len(states) >= 9 and states == (len(states) - 1) * [releases[-2]] + [
            releases[-1]
        ]
    for release_number, state in enumerate(releases, 1):
        row_counts = (
            len(state["closes"]),
            len(state[COVERAGE]),
            len(state[FAILURES_REPORT]),
        )
        assert {
            *row_counts,
            state["summary"]["records"],
            state["summary"]["release"],
        } == {release_number}


def test_remote_readers_see_new_release_only_after_upload_completes(spark, folder):
    dataset_dir = f"{folder}/dataset"
    remote_dir = f"{folder}/remote"

    def make_bars_df(close: float):
        return make_df(
            spark,
            "published_bars",
            [make_bar(code, "2025-08-28 09:30", close) for code in ("1.SH", "2.SH")],
        )

    snapshot = Snapshot.create(make_bars_df(1.0), data_folder(dataset_dir))
    snapshot.upsert(make_bars_df(2.0))
    upload_release(spark, dataset_dir, remote_dir).or_raise()
    assert len(get_file_stats(remote_dir, "*.parquet")) == 2
    snapshot.upsert(make_bars_df(3.0))
    assert upload_release(spark, dataset_dir, remote_dir, max_files=2).problem
    assert collect_rows(
        Release.live(spark, remote_dir).snapshot.read(), "close"
    ) == 2 * [(2.0,)]
    upload_release(spark, dataset_dir, remote_dir).or_raise()
    assert collect_rows(
        Release.live(spark, remote_dir).snapshot.read(), "close"
    ) == 2 * [(3.0,)]
    assert verify_release(spark, dataset_dir, remote_dir).problem is None


def test_release_migrates_plain_tree_without_modifying_its_files(spark, tmp_path):
    existing_file = tmp_path / "dataset/data/all_1m/SH/600000.parquet"
    existing_file.parent.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(
            "published_bars", [make_bar("600000.SH", "2025-08-28 09:30", 1.0)]
        ),
        existing_file,
    )
    before = get_file_stats(str(existing_file.parent))
    for symbol in ("600000", "600001"):
        write_raw_file(
            tmp_path, f"{symbol}_SH/a.parquet", [raw(None, "2025-08-28 09:30", 2.0)]
        )
    spec = ReleaseSpec(BuildSpec(reuse=True))
    release_dataset(
        RawStore(spark, str(tmp_path)), f"{tmp_path}/dataset", spec=spec
    ).or_raise()
    assert (
        read_dataset_state(spark, f"{tmp_path}/dataset")["closes"] == [1.0, 2.0]
        and get_file_stats(str(existing_file.parent)) == before
    )


def test_instrument_in_both_asset_classes_is_released_using_each_class_listing(
    spark, folder
):
    store = RawStore(spark, f"{folder}/store")
    dataset_dir = f"{folder}/dataset"
    write_raw_file(store.root, "510300_SH/a.parquet", [raw(None, "2025-08-28 09:30")])
    write_raw_file(
        store.root, "510300_SH/a.parquet", [raw(None, "2025-08-29 09:30")] * 2, "etf"
    )
    funds_df = make_df(
        spark,
        "fund_rows",
        lines({"ts_code": "510300.SH", "name": "ETF", "list_date": "20100104"}),
    )

    release_dataset(store, dataset_dir, spec=ReleaseSpec(BuildSpec("stock"))).or_raise()
    assert read_released_instruments(spark, dataset_dir, "etf").isEmpty()
    stock_files = get_file_stats(dataset_dir)
    spec = ReleaseSpec(BuildSpec("etf"), ETF_HISTORY_FLOOR, read_list=etf_listings)
    release_dataset(
        store, dataset_dir, etf_list(funds_df, None, "20250905"), spec=spec
    ).or_raise()

    assert stock_files.items() <= get_file_stats(dataset_dir).items()
    columns = (
        "records",
        "duplicate_records_removed",
        "expected_start_date",
        "expected_end_date",
    )
    stocks, etfs = (
        collect_rows(read_released_instruments(spark, dataset_dir, asset), *columns)
        for asset in ("stock", "etf")
    )
    assert stocks == [(1, 0, day("2025-08-28"), day("2025-08-28"))]
    assert etfs == [(1, 1, day("2012-01-01"), day("2025-08-29"))]


def test_valid_notes_are_published_and_rejected_releases_leave_dataset_unchanged(
    spark, folder
):
    store = RawStore(spark, f"{folder}/store")
    dataset_dir = f"{folder}/dataset"
    write_raw_file(store.root, "600000_SH/a.parquet", [raw(None, "2025-08-28 09:30")])

    def attempt_release(source: RawStore, *notes: tuple) -> str:
        notes_df = spark.createDataFrame(list(notes), NOTE_COLUMNS)
        result = release_dataset(source, dataset_dir, notes=notes_df)
        assert (result.problem is None) == (result.summary["outcome"] == "published")
        return result.summary["outcome"]

    def get_released_file_stats() -> dict:
        return {
            path: stats
            for path, stats in get_file_stats(dataset_dir).items()
            if "build_failures" not in path
        }

    valid_paths = [
        "public/a/b.md",
        "public/a.b.md",
        "read me.md",
        "x" * 250,
        ".hidden",
        "说明.md",
    ]
    invalid_notes = [
        ("../out.md", "1"),
        ("/root.md", "2"),
        ("y" * 256, "3"),
        ("public/a", "4"),
        ("two", "5"),
        ("two", "6"),
    ]
    assert (
        attempt_release(
            store,
            *zip(valid_paths, valid_paths),
            *zip(valid_paths, valid_paths),
            ("blank.txt", None),
            *invalid_notes,
        )
        == "published"
    )
    upload_release(spark, dataset_dir, f"{folder}/remote").or_raise()
    for release in (
        Release.live(spark, dataset_dir),
        Release.live(spark, f"{folder}/remote"),
    ):
        assert read_release_notes(release) == {
            **dict(zip(valid_paths, valid_paths)),
            "blank.txt": "",
        }
        quarantined_notes = read_report(release.document(UNPLACED_NOTES))
        assert sorted(
            (note["path"], note["content"]) for note in quarantined_notes
        ) == sorted(invalid_notes)
    summary = release.summary()
    (data_file,) = Path(dataset_dir).rglob("*.parquet")
    assert (summary["records"], summary["normalized_bytes"]) == (
        1,
        data_file.stat().st_size,
    )

    before = get_released_file_stats()
    assert (
        attempt_release(
            RawStore.create(spark, f"{folder}/empty"), ("a.md", "QuoteBarn")
        )
        == "refused_empty"
    )
    assert attempt_release(store, (".from QuoteBarn/a.md", None)) == "refused_marker"
    assert attempt_release(store, ("a.parquet", "From QUOTEBARN.")) == "refused_marker"
    assert get_released_file_stats() == before
