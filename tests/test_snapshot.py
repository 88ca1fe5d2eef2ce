"""Tests for the snapshot's file format, history and recent tiers, releases and plain file layout."""

import datetime as dt
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from barloom import session
from barloom.jobs.validate import audit_snapshot
from barloom.plans.builds import snapshot_write_audit
from barloom.sinks.manifest import ConcurrentRelease
from barloom.sinks.snapshot import Snapshot
from tests.support import (
    make_arrow_table,
    parse_ts,
    make_bar,
    get_file_stats,
    make_df,
    collect_rows,
    get_scan_metrics,
    run_reference_sql,
)


def published(spark, *bars):
    return make_df(spark, "published_bars", list(bars))


def get_added_files(folder: str, stats_before: dict) -> list[Path]:
    """Return the Parquet files added since ``stats_before``, asserting that the existing files are unchanged."""
    stats_after = get_file_stats(folder, "*.parquet")
    assert stats_before.items() <= stats_after.items()
    return [
        Path(folder, path) for path in sorted(stats_after.keys() - stats_before.keys())
    ]


def test_snapshot_files_match_public_schema_and_format(spark, folder):
    Snapshot.create(published(spark, make_bar("000001.SZ", "2025-08-28 09:30")), folder)
    (path,) = Path(folder).glob(
        "history/edition=*/quarter=2025-07-01/market=SZ/code=000001/*.parquet"
    )
    file = pq.ParquetFile(path)
    assert [field.nullable for field in file.schema_arrow] == 3 * [False] + 6 * [True]
    assert file.schema_arrow.field("timestamp").type == pa.timestamp("us")
    assert b'{"dataset_schema_version":1}' in b"".join(file.metadata.metadata.values())
    column = file.metadata.row_group(0).column(2)
    assert column.compression == "ZSTD" and column.statistics.has_min_max


def test_create_writes_and_collects_metrics_in_one_spark_job(spark, folder):
    bars_df = published(
        spark,
        make_bar("000001.SZ", "2025-08-28 09:30"),
        make_bar("000002.SZ", "2024-01-02 15:00"),
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    with session.temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        (edition,) = Snapshot.create(bars_df, folder).manifest.history
    assert len(set(get_job_ids()) - job_ids_before) == 1
    assert edition.records == 2
    assert (edition.first_timestamp, edition.last_timestamp) == (
        "2024-01-02 15:00:00",
        "2025-08-28 09:30:00",
    )


def test_snapshot_read_prunes_partitions_by_instrument(spark, folder, capsys):
    bars_df = published(
        spark,
        make_bar("000001.SZ", "2025-08-28 09:30"),
        make_bar("000002.SZ", "2025-08-28 09:30"),
    )
    snapshot = Snapshot.create(bars_df, folder)
    filtered_df = snapshot.read().where("exchange = 'SZ' AND symbol = '000001'")
    filtered_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*= SZ.*= 000001", capsys.readouterr().out)
    assert collect_rows(filtered_df) == collect_rows(bars_df)[:1]
    affected_df = snapshot.read_touched(filtered_df)
    affected_df.explain()
    assert "Arrow" not in capsys.readouterr().out and get_scan_metrics(
        affected_df
    ) == get_scan_metrics(filtered_df) == (1, 1)


def test_snapshot_rejects_null_key(spark, folder):
    with pytest.raises(Exception, match="must not be null"):
        Snapshot.create(
            published(spark, make_bar("000001.SZ", "2025-08-28", timestamp=None)),
            folder,
        )
    assert not get_file_stats(folder)


@pytest.mark.parametrize("broadcast_bytes", [session.BROADCAST_BYTES, 0])
def test_upsert_rewrites_only_affected_quarter_partitions(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(session, "BROADCAST_BYTES", broadcast_bytes)
    unchanged = [
        make_bar("000001.SZ", "2024-12-31"),
        make_bar("000001.SH", "2025-01-02"),
        make_bar("000001.SZ", "2025-01-03"),
    ]
    snapshot = Snapshot.create(
        published(spark, *unchanged, make_bar("000001.SZ", "2025-01-02")), folder
    )
    stats_before = get_file_stats(folder, "*.parquet")
    incoming = [
        make_bar("000001.SZ", "2025-01-02", None, volume=None),
        make_bar("000002.SZ", "2024-05-06"),
    ]
    snapshot.upsert(published(spark, *incoming))
    assert [path.parts[-4:-1] for path in get_added_files(folder, stats_before)] == [
        ("quarter=2024-04-01", "market=SZ", "code=000002"),
        ("quarter=2025-01-01", "market=SZ", "code=000001"),
    ]
    assert collect_rows(snapshot.read()) == collect_rows(
        published(spark, *unchanged, *incoming)
    )
    assert snapshot.data_files().count() == 4 and (
        get_scan_metrics(snapshot.read()) == (4, 5) or not broadcast_bytes
    )


def test_recent_upsert_write_size_is_independent_of_quarter_size(spark, folder):
    written_files = []
    for minutes in (10, 15_000):
        series = [
            make_bar(
                "000001.SZ", parse_ts("2025-07-01") + dt.timedelta(minutes=n), n / 7
            )
            for n in range(minutes)
        ]
        snapshot = Snapshot.create(published(spark, *series), f"{folder}/{minutes}")
        stats_before = get_file_stats(snapshot.folder, "*.parquet")
        snapshot.upsert_recent(
            published(spark, make_bar("000001.SZ", "2025-08-28 09:30"))
        )
        (file,) = get_added_files(snapshot.folder, stats_before)
        written_files.append((file.parent.name, file.stat().st_size))
        assert snapshot.read().count() == minutes + 1
    assert (
        written_files[0] == written_files[1] and written_files[0][0] == "day=2025-08-28"
    )


@pytest.mark.parametrize("partitioned", [True, False])
def test_mixed_upserts_match_in_memory_reference(
    spark, folder, monkeypatch, partitioned
):
    monkeypatch.setattr("barloom.sinks.snapshot.RECENT_BATCHES", 3)
    rng, expected = random.Random(partitioned), {}
    times = (
        "2024-12-31 15:00",
        "2025-01-02 09:30",
        "2025-01-02 09:31",
        "2025-08-28 09:30",
    )
    keys = [
        (code, time) for code in ("000001.SZ", "000001.SH", "a/b c.") for time in times
    ]

    def make_batch(close: float):
        bars = {key: make_bar(*key, close) for key in rng.sample(keys, 5)}
        expected.update(bars)
        return published(spark, *bars.values())

    snapshot = Snapshot.create(make_batch(0.0), folder, partitioned=partitioned)
    pinned_snapshot = snapshot.pinned()
    initial_rows = collect_rows(snapshot.read())
    steps = [snapshot.upsert_recent, snapshot.upsert, *3 * [snapshot.upsert_recent]]
    for close, (upsert, recent_count) in enumerate(zip(steps, [1, 0, 1, 2, 0]), 1):
        upsert(make_batch(float(close)))
        assert collect_rows(snapshot.read()) == collect_rows(
            published(spark, *expected.values())
        )
        assert len(snapshot.manifest.recent) == recent_count
    assert collect_rows(pinned_snapshot.read()) == initial_rows
    audit_df = audit_snapshot(snapshot).or_raise()
    assert sum(records for (records,) in collect_rows(audit_df, "records")) == len(
        expected
    )


def test_staged_series_takes_precedence_over_recent_bars(spark, folder):
    snapshot = Snapshot.open(spark, folder)
    snapshot.upsert_recent(
        published(
            spark,
            make_bar("1.SZ", "2025-01-02", 1.0),
            make_bar("2.SZ", "2025-01-02", 2.0),
        )
    )
    assert collect_rows(
        snapshot.read_touched(published(spark, make_bar("2.SZ", "2025-01-03"))), "close"
    ) == [(2.0,)]
    snapshot.stage_series(
        published(spark, make_bar("1.SZ", "2025-01-02", 3.0))
    ).publish()
    assert collect_rows(snapshot.read(), "close") == [(2.0,), (3.0,)]


def test_staged_update_is_isolated_reads_do_not_write_and_stale_draft_is_rejected(
    spark, folder
):
    dates = ("2024-12-31", "2025-01-02")
    snapshot = Snapshot.create(
        published(spark, *(make_bar("000001.SZ", date) for date in dates)), folder
    )
    draft = snapshot.stage_upsert(
        published(spark, *(make_bar("000001.SZ", date, 20.0) for date in dates))
    )
    stats_before = get_file_stats(folder, "*")
    assert collect_rows(Snapshot.open(spark, folder).read(), "close") == [
        (10.0,),
        (10.0,),
    ]
    assert get_file_stats(folder, "*") == stats_before
    snapshot.upsert_recent(published(spark, make_bar("000002.SZ", dates[0])))
    with pytest.raises(ConcurrentRelease):
        draft.publish()


def test_unpublished_first_edition_is_not_visible(spark, folder):
    Snapshot.draft(published(spark, make_bar("000001.SZ", "2025-08-28 09:30")), folder)
    assert Snapshot.find(spark, folder) is None
    reopened = Snapshot.open(spark, folder)
    assert reopened.read().isEmpty() and reopened.data_files().isEmpty()


def test_empty_tables_and_updates_add_no_edition(spark, folder):
    snapshot = Snapshot.copy_of(published(spark), folder)
    for upsert in (snapshot.upsert, snapshot.upsert_recent):
        upsert(
            published(spark, make_bar("1.SZ", "2025-01-02"))
            .distinct()
            .where("close < 0")
        )
    assert (
        snapshot.manifest.bar_folders == [] and audit_snapshot(snapshot).rows.isEmpty()
    )


@pytest.mark.parametrize("few_values", [session.FEW_VALUES, 0])
def test_plain_layout_is_updated_in_place_and_audited(
    spark, tmp_path, monkeypatch, few_values
):
    monkeypatch.setattr(session, "FEW_VALUES", few_values)
    (tmp_path / "SZ").mkdir()
    for symbol in ("000001", "000002"):
        table = make_arrow_table(
            "published_bars", [make_bar(f"{symbol}.SZ", "2024-12-31")] * 2
        )
        pq.write_table(table, tmp_path / "SZ" / f"{symbol}.parquet")
    snapshot = Snapshot.open(spark, str(tmp_path))
    snapshot.upsert(published(spark, make_bar("000001.SZ", "2025-01-02")))
    assert pq.read_metadata(tmp_path / "SZ/000001.parquet").num_rows == 2
    audit = audit_snapshot(snapshot)
    assert audit.problem and collect_rows(audit.rows, "file_path") == [
        ("SZ/000002.parquet",)
    ]


def test_upsert_does_not_rewrite_file_with_mismatched_schema(spark, tmp_path):
    (tmp_path / "SZ").mkdir()
    table = make_arrow_table("published_bars", [make_bar("000001.SZ", "2025-01-02")])
    pq.write_table(
        table.rename_columns({"volume": "shares"}), tmp_path / "SZ/000001.parquet"
    )
    stats_before = get_file_stats(str(tmp_path), "0*.parquet")
    with pytest.raises(PySparkException, match="volume"):
        Snapshot.open(spark, str(tmp_path)).upsert(
            published(spark, make_bar("000001.SZ", "2025-01-03"))
        )
    assert get_file_stats(str(tmp_path), "0*.parquet") == stats_before


def test_write_audit_matches_reference_query(spark, awkward_dir):
    audit_df = snapshot_write_audit(spark, awkward_dir)
    _, expected = run_reference_sql(
        "SELECT symbol, exchange, 1, count(DISTINCT timestamp), min(timestamp), max(timestamp), true, true "
        "FROM published_bars GROUP BY symbol, exchange",
        awkward_dir,
    )
    assert (
        collect_rows(audit_df.withColumn("size_bytes", col("size_bytes") > 0))
        == expected
    )
