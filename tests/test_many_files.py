"""Tests for directories with one or more files per instrument, where executors write, list, prune and read files."""

import datetime as dt
import importlib
import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    spark_partition_id,
    substring_index,
)

from barloom.plans import builds
from barloom.plans.catalog import discover_queries
from barloom.session import get_file_parallelism, materialize
from barloom.sinks.files import _write_staged_files, text_encoder
from barloom.sinks.plain_tree import PlainTree
from barloom.sinks.snapshot import Snapshot
from barloom.sources import listed_parquet
from barloom.sources.folders import FileSource
from barloom.sources.raw_store import RawStore
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    parse_ts,
    make_bar,
    make_df,
    raw,
    collect_rows,
    run_reference_sql,
    write_raw_file,
)

QUERIES = [
    "stream_overlay_upsert",
    "validated_overlay",
    "snapshot_overlay",
    "overlay_release",
    "stream_serve_live",
    "gap_backfill",
    "guarded_publish",
    "export_restart",
    "stream_serve_requests",
    "public_tree_sync",
    "multi_asset_release",
    "volume_unit_repair",
    "export_batch",
    "snapshot_build_reuse",
    "dataset_release",
    "snapshot_build",
    "export_and_release",
]


@pytest.fixture
def many_files(monkeypatch):
    """Force the many-files code path and fail if Spark's built-in Parquet reader or writer gets a history path."""

    def reject_history_paths(parquet_method):
        def wrapper(self, *paths, **options):
            assert not any("/history/" in path for path in paths)
            return parquet_method(self, *paths, **options)

        return wrapper

    monkeypatch.setattr(listed_parquet, "FEW_FILES", 0)
    for io_class in (DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "parquet", reject_history_paths(io_class.parquet))


def published(spark, *bars):
    return make_df(spark, "published_bars", list(bars))


def corrupt_files(folder: str, pattern: str) -> None:
    (file,) = Path(folder).rglob(pattern)
    # Write deliberately invalid Parquet so that any read of this file fails.
    file.write_bytes(b"no Parquet")


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_with_many_files(spark, awkward_dir, many_files, name):
    query = discover_queries()[name]
    sql = getattr(
        importlib.import_module(f"{query.__module__}_sql"), f"{name.upper()}_SQL"
    )
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_large_history_is_not_listed_on_driver_or_broadcast(spark, folder, capsys):
    bars_df = published(
        spark,
        *(make_bar(f"{i:06}.SZ", "2025-08-28 09:30", i / 7) for i in range(2_001)),
    )
    snapshot = Snapshot.create(bars_df, folder)
    assert (
        snapshot.read().inputFiles() == []
        and snapshot.manifest.history[0].files == 2_001
    )
    assert collect_rows(snapshot.read()) == collect_rows(bars_df)
    snapshot.read_touched(bars_df).join(snapshot.read(), "timestamp").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_filters_and_upserts_prune_unrelated_files(spark, folder, many_files):
    # This market time does not exist in the session's time zone.
    time = "2025-03-09 02:30"
    target_bars = [make_bar("000001.SZ", time), make_bar("a/b c.", time)]
    snapshot = Snapshot.create(
        published(spark, *target_bars, make_bar("000002.SZ", time)), folder
    )
    corrupt_files(folder, "code=000002/*.parquet")
    incoming = [
        make_bar("000001.SZ", parse_ts(time) + dt.timedelta(minutes=1)),
        make_bar("a/b c.", time, None),
    ]
    snapshot.upsert(published(spark, *incoming))
    assert collect_rows(snapshot.read().where("symbol != '000002'")) == collect_rows(
        published(spark, target_bars[0], *incoming)
    )


def test_release_without_file_count_in_manifest_is_readable(spark, tmp_path):
    bars_df = published(spark, make_bar("000001.SZ", "2025-08-28 09:30"))
    snapshot = Snapshot.create(bars_df, str(tmp_path))
    manifest_path = tmp_path / "RELEASE.json"
    manifest = json.loads(manifest_path.read_text())
    del manifest["history"][0]["files"]
    manifest_path.write_text(json.dumps(manifest))
    assert collect_rows(snapshot.read()) == collect_rows(bars_df)


@pytest.mark.parametrize("range_bytes", [100, 1_000, listed_parquet.RANGE_BYTES])
def test_rows_are_read_exactly_once_for_any_split_size(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(listed_parquet, "RANGE_BYTES", range_bytes)
    table = pa.table({"a": range(100), "b": ["x"] * 100})
    pq.write_table(table, tmp_path / "groups.parquet", row_group_size=7)
    pq.write_table(table[:0], tmp_path / "empty.parquet")
    pq.write_table(pa.table({"other": [1], "B": ["y"]}), tmp_path / "lacking.parquet")
    files_df = materialize(FileSource(spark, str(tmp_path)).read())
    result_df = listed_parquet.with_file_rows(
        files_df, str(tmp_path), "a bigint, b string"
    )
    assert collect_rows(result_df, "a", "b", "row_no") == [
        *((n, "x", n) for n in range(100)),
        (None, "y", 0),
    ]
    assert result_df.where(col("path") == "empty.parquet").isEmpty()


def test_read_days_filters_at_scan_without_shuffle(spark, folder, many_files, capsys):
    days = "2025-06-30", "2025-07-01", "2025-07-02"
    bars = [
        make_bar(code, f"{day} 09:30")
        for code in ("000001.SZ", "a/b c.")
        for day in days
    ]
    snapshot = Snapshot.create(published(spark, *bars), folder)
    requested_df = published(spark, *bars[::2])
    result_df = snapshot.read_days(requested_df.union(requested_df))
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out and collect_rows(
        result_df
    ) == collect_rows(requested_df)
    snapshot.upsert_recent(
        published(spark, corrected := make_bar("000001.SZ", f"{days[0]} 09:30", 7.0))
    )
    assert collect_rows(snapshot.read_days(requested_df)) == collect_rows(
        published(spark, corrected, *bars[2::2])
    )


def test_listing_of_each_large_market_is_distributed_across_tasks(spark, tmp_path):
    for market in ("SH", "SZ"):
        for i in range(1_100):
            (instrument_dir := tmp_path / market / str(i)).mkdir(parents=True)
            (instrument_dir / "bars").touch()
    files_df = (
        FileSource(spark, str(tmp_path)).read().withColumn("task", spark_partition_id())
    )
    market_counts_df = files_df.groupBy(substring_index("path", "/", 1)).agg(
        count("*"), count_distinct("task")
    )
    assert collect_rows(market_counts_df) == [
        (market, 1_100, get_file_parallelism(spark)) for market in ("SH", "SZ")
    ]


@pytest.mark.parametrize("partitioned", [True, False])
def test_read_instruments_prunes_files_above_in_list_threshold(
    spark, folder, many_files, monkeypatch, partitioned
):
    monkeypatch.setattr("barloom.session.FEW_VALUES", 0)
    target_bars = [
        make_bar(code, day)
        for code in ("000001.SZ", "a/b c.")
        for day in ("2025-06-30", "2025-07-01")
    ]
    unrelated = make_bar("000001.SH", "2025-07-01")
    corrected = make_bar("000001.SZ", "2025-06-30", 7.0)
    snapshot = Snapshot.create(
        published(spark, *target_bars, unrelated), folder, partitioned=partitioned
    )
    snapshot.upsert_recent(published(spark, corrected, unrelated))
    corrupt_files(folder, "market=SH/*/*.parquet")
    assert collect_rows(
        snapshot.read_instruments(published(spark, *target_bars))
    ) == collect_rows(published(spark, corrected, *target_bars[1:]))


def test_large_plain_tree_returns_same_rows_without_driver_listing(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "SZ").mkdir()
    (tmp_path / "SZ/empty.parquet").touch()
    for symbol in ("000001", "000002", "_hidden"):
        table = make_arrow_table(
            "published_bars",
            [make_bar(f"{symbol}.SZ", day) for day in ("2025-01-03", "2025-01-02")],
        )
        pq.write_table(table, tmp_path / f"SZ/{symbol}.parquet")
    tree = PlainTree(spark, str(tmp_path))
    expected = collect_rows(tree.stored_rows())
    monkeypatch.setattr(listed_parquet, "FEW_FILES", 0)
    result_df = tree.stored_rows()
    assert (
        result_df.inputFiles() == []
        and collect_rows(result_df) == expected
        and len(expected) == 4
    )


def test_write_audit_matches_sql_with_many_files(spark, awkward_dir, many_files):
    _, expected = run_reference_sql(
        "SELECT symbol, exchange, 1, count(DISTINCT timestamp), min(timestamp), max(timestamp), true "
        "FROM published_bars GROUP BY symbol, exchange",
        awkward_dir,
    )
    assert (
        collect_rows(builds.snapshot_write_audit(spark, awkward_dir).drop("size_bytes"))
        == expected
    )


def test_upload_verification_passes_with_many_files(spark, awkward_dir, many_files):
    _, [(bar_count,)] = run_reference_sql(
        "SELECT count(DISTINCT (symbol, exchange, timestamp)) FROM published_bars",
        awkward_dir,
    )
    files_df = builds.remote_release_verify(spark, awkward_dir)
    assert collect_rows(files_df.groupBy("verdict").sum("remote_rows")) == [
        ("ok", bar_count)
    ]


def test_large_raw_store_returns_same_rows_without_driver_listing(
    spark, tmp_path, monkeypatch
):
    rows = [raw("000001.SZ", f"2025-08-28 09:3{minute}") for minute in range(2)]
    for name, content in {
        "a": rows,
        "_hidden": rows,
        "empty": [],
        "lacking": pa.table({"vol": [1]}),
    }.items():
        write_raw_file(tmp_path, f"000001_SZ/{name}.parquet", content)
    store = RawStore(spark, str(tmp_path))
    expected_df = store.contents().bars
    monkeypatch.setattr(listed_parquet, "FEW_FILES", 0)
    result_df = store.contents().bars
    assert result_df.inputFiles() == [] and result_df.dtypes == expected_df.dtypes
    assert (
        collect_rows(result_df) == collect_rows(expected_df)
        and expected_df.count() == 5
    )


def test_task_creates_shared_output_directory_once(tmp_path, monkeypatch):
    filesystem = Mock(wraps=fs.LocalFileSystem())
    monkeypatch.setattr("barloom.sinks.files.locate", lambda uri: (filesystem, uri))
    paths = [f"done/{i}.json" for i in range(50)]
    staged_files = _write_staged_files(
        iter([pa.record_batch({"path": paths, "text": paths})]),
        str(tmp_path),
        text_encoder(end=""),
    )
    assert [
        (tmp_path / staged_path).read_text() for _, staged_path in staged_files
    ] == paths
    assert filesystem.create_dir.call_count == 1
