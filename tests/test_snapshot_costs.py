"""Tests for shuffle counts and column pruning in jobs that read or write a snapshot."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom.operators.overlay import overlay_counters
from barloom.plans import builds, coverage, exports, overlays
from barloom.schemas import BAR_KEY, BAR_VALUE_COLUMNS, column_types
from barloom.session import temporary_settings
from barloom.sinks.files import fill_folder
from barloom.sinks.snapshot import Snapshot
from barloom.sources import listed_parquet
from tests.support import (
    parse_ts,
    make_bar,
    entry,
    make_df,
    assign_response_ids,
    lines,
    listed,
    raw,
    raw_file,
    response,
    collect_rows,
    write_tables,
)

OPENING = parse_ts("2025-08-28 09:30")
LATER = parse_ts("2025-08-28 09:31")


def published(spark, *bars):
    return make_df(spark, "published_bars", list(bars))


def steps(df, node_name: str, capsys) -> int:
    """Count the ``node_name`` nodes in the physical plan of ``df``."""
    df.explain()
    return len(re.findall(rf"\b{node_name} ", capsys.readouterr().out))


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrame passed to each write of the snapshot's history files."""
    written_dfs = []

    def spy_write(df, *args):
        written_dfs.append(df)
        return fill_folder(df, *args)

    monkeypatch.setattr("barloom.sinks.snapshot.fill_folder", spy_write)
    return written_dfs


@pytest.mark.parametrize(("partitioned", "files"), [(True, 4), (False, 2)])
def test_path_is_emitted_once_per_file_across_arrow_batches(
    spark, folder, written, capsys, partitioned, files
):
    timestamps = [
        f"{day} 09:3{minute}"
        for day in ("2025-06-30", "2025-07-01")
        for minute in range(5)
    ]
    bars = [
        make_bar(code, timestamp)
        for code in ("000001.SZ", "a/b c.")
        for timestamp in timestamps
    ]
    corrected_bars = [{**bar, "close": None} for bar in bars[::2]]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        snapshot = Snapshot.create(
            published(spark, *reversed(bars)), folder, partitioned=partitioned
        )
        snapshot.upsert(published(spark, *corrected_bars))
    assert collect_rows(snapshot.read()) == collect_rows(
        published(spark, *corrected_bars, *bars[1::2])
    )
    stored = collect_rows(
        snapshot.stored_rows(), "symbol", "file_path", "row_no", "timestamp"
    )
    assert [row[-1] for row in stored] == 2 * list(map(parse_ts, timestamps)) and len(
        {row[1] for row in stored}
    ) == files
    assert [
        (df.dropna(subset="path").count(), steps(df, "Sort", capsys)) for df in written
    ] == 2 * [(files, 1)]


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (250_000, 2)])
def test_deduplication_adds_shuffle_only_for_skewed_data(
    spark, folder, written, capsys, copies, shuffles
):
    bars_df = published(
        spark,
        make_bar("000001.SZ", OPENING),
        make_bar("000001.SZ", LATER, None),
        make_bar("000001.SH", LATER),
    )
    snapshot = Snapshot.copy_of(
        spark.range(copies).crossJoin(bars_df).drop("id"), folder
    )
    assert (
        collect_rows(snapshot.read()) == collect_rows(bars_df)
        and snapshot.manifest.history[0].records == 3
    )
    assert [steps(df, "Exchange", capsys) for df in written] == [shuffles]


@pytest.fixture
def tables(tmp_path):
    """Write input tables for two stocks.

    The first has a duplicated published bar with its volume in lots, and a raw file that contains a correction.
    The second has no raw file.
    """
    path = "raw/1min/stock/000001_SZ/a.parquet"
    versions = [(OPENING, 12.0), (LATER, 13.0), (OPENING, 11.0)]
    return write_tables(
        tmp_path,
        published_bars=[
            *2 * [make_bar("000001.SZ", OPENING, volume=1)],
            make_bar("000002.SZ", OPENING, volume=7),
        ],
        raw_bars=raw_file(path, [raw("000001.SZ", *version) for version in versions]),
        store_files=[listed(path)],
    )


@pytest.fixture
def values_read(monkeypatch):
    """Capture the non-key columns of each history read, forcing the code path used for large file counts."""
    columns_per_read = []

    def spy_read(files, folder, columns, *args):
        columns_per_read.append(
            [name for name in column_types(columns) if name not in BAR_KEY]
        )
        return listed_parquet.with_file_rows(files, folder, columns, *args)

    monkeypatch.setattr(listed_parquet, "FEW_FILES", 0)
    monkeypatch.setattr("barloom.sinks.snapshot.with_file_rows", spy_read)
    return columns_per_read


def test_unselected_columns_are_not_decoded(spark, folder, values_read):
    snapshot = Snapshot.create(published(spark, make_bar("000001.SZ", OPENING)), folder)
    (file,) = Path(folder).rglob("*.parquet")
    snapshot.upsert_recent(published(spark, make_bar("000001.SZ", LATER)))
    price_chunk = pq.read_metadata(file).row_group(0).column(len(BAR_KEY))
    with file.open("r+b") as stream:
        # Deliberately corrupt the column chunk so that any attempt to decode it fails.
        stream.seek(price_chunk.data_page_offset)
        stream.write(bytes(price_chunk.total_compressed_size))
    assert collect_rows(snapshot.read(BAR_KEY)) == [
        ("000001", "SZ", OPENING),
        ("000001", "SZ", LATER),
    ]


def test_release_computes_coverage_from_key_columns_only(spark, tables, values_read):
    assert collect_rows(builds.overlay_release(spark, tables), "symbol", "records") == [
        ("000001", 2),
        ("000002", 1),
    ]
    assert values_read[:2] == [BAR_VALUE_COLUMNS, []]


def test_backfill_computes_coverage_from_key_columns_only(spark, tables, values_read):
    assert collect_rows(coverage.gap_backfill(spark, tables), "volume", "origin") == [
        (1, "published"),
        (7, "published"),
    ]
    assert values_read == [[], BAR_VALUE_COLUMNS, [], BAR_VALUE_COLUMNS]


def test_read_days_pushes_date_filter_down_to_file_reader(spark, folder, monkeypatch):
    scanned_dfs = []

    def spy_read(*args):
        scanned_dfs.append(listed_parquet.with_file_rows(*args))
        return scanned_dfs[-1]

    monkeypatch.setattr(listed_parquet, "FEW_FILES", 0)
    monkeypatch.setattr("barloom.sinks.snapshot.with_file_rows", spy_read)
    timestamps = (
        "1969-12-30 09:30",
        "1969-12-31 09:30",
        "2025-03-08 23:59:59.999999",
        "2025-03-09 00:00",
    )
    first_bars, second_bars = (
        [make_bar(code, timestamp) for timestamp in timestamps]
        for code in ("000001.SZ", "000002.SZ")
    )
    snapshot = Snapshot.create(
        published(spark, *first_bars, *second_bars, make_bar("000003.SZ", OPENING)),
        folder,
    )
    requested_bars = [*first_bars[::2], *second_bars[1::2]]
    result_df = snapshot.read_days(
        published(spark, *requested_bars, make_bar("000003.SZ", "2025-08-29"))
    )
    assert collect_rows(result_df) == collect_rows(
        published(spark, *requested_bars)
    ) and [df.count() for df in scanned_dfs] == [4]


def test_multi_asset_release_reads_back_key_columns_only(spark, tables, values_read):
    release_df = builds.multi_asset_release(spark, tables)
    assert collect_rows(
        release_df, "asset", "records", "first_timestamp", "last_timestamp"
    ) == [("stock", 2, OPENING, LATER)]
    assert values_read[-1] == []


def test_repair_compares_volumes_without_reading_prices(spark, tables, values_read):
    assert collect_rows(
        overlays.volume_unit_repair(spark, tables), "close", "volume"
    ) == [(10.0, 7), (10.0, 100)]
    assert values_read == [["volume"], BAR_VALUE_COLUMNS, BAR_VALUE_COLUMNS]


def test_export_joins_bars_only_for_instruments_with_responses(
    spark, tmp_path, monkeypatch
):
    join_input_rows = []

    def spy_overlay_counters(bars_df, incoming_df):
        join_input_rows.extend(collect_rows(bars_df))
        return overlay_counters(bars_df, incoming_df)

    monkeypatch.setattr("barloom.jobs.overlay.overlay_counters", spy_overlay_counters)
    expected_bars = [
        *2 * [make_bar("000001.SZ", OPENING)],
        make_bar("000001.SZ", "2024-01-02 09:30"),
    ]
    tables = write_tables(
        tmp_path,
        published_bars=[*expected_bars, make_bar("000001.SH", OPENING)],
        universe_rows=lines(
            *(
                {"ts_code": code, "list_status": "L"}
                for code in ("000001.SH", "000001.SZ")
            )
        ),
        bar_responses=assign_response_ids(response("000001.SZ", entry(str(OPENING)))),
    )
    assert collect_rows(
        exports.export_batch(spark, tables), "status", "overlap_rows"
    ) == [("complete", 2), ("failed", None)]
    assert join_input_rows == collect_rows(published(spark, *expected_bars))


def test_resumed_build_counts_stored_bars_from_key_columns_only(
    spark, tables, values_read
):
    assert collect_rows(
        builds.snapshot_build_reuse(spark, tables), "outcome", "records"
    ) == [("reused", 2)]
    assert values_read == [[], []]


def test_write_audit_reads_only_validated_columns(spark, tables, values_read):
    audit_df = builds.snapshot_write_audit(spark, tables)
    assert collect_rows(
        audit_df, "files", "records", "first_timestamp", "is_sorted"
    ) == 2 * [(1, 1, OPENING, True)]
    assert values_read == [["volume"]]


@pytest.mark.parametrize(("crowd", "shuffles"), [(3, 1), (2, 2)])
def test_build_adds_shuffle_only_above_skew_threshold(
    spark, tmp_path, written, monkeypatch, capsys, crowd, shuffles
):
    monkeypatch.setattr("barloom.operators.build.CROWDED_ROWS", crowd)
    closes = {
        "000001_SZ/a": [1.0],
        "000001_SZ/b": [3.0, None],
        "000002_SZ/b": [5.0],
        "000002_SZ/a": [4.0],
    }
    files = {
        f"raw/1min/stock/{name}.parquet": [
            raw(None, OPENING, close) for close in closes[name]
        ]
        for name in closes
    }
    rows = [row for path, bars in files.items() for row in raw_file(path, bars)]
    report_df = builds.dataset_release(
        spark,
        write_tables(tmp_path, raw_bars=rows, store_files=list(map(listed, files))),
    )
    assert collect_rows(
        report_df, "symbol", "records", "duplicate_records_removed"
    ) == [("000001", 1, 2), ("000002", 1, 1)]
    assert collect_rows(written[0], "symbol", "close") == [
        ("000001", None),
        ("000002", 5.0),
    ]
    assert [steps(df, "Exchange", capsys) for df in written] == [shuffles]


def test_package_is_written_in_one_shuffle_and_summarized_from_key_columns(
    spark, tables, values_read, written, capsys
):
    files_df = builds.remote_release_verify(spark, tables)
    assert collect_rows(files_df.groupBy("verdict").sum("remote_rows")) == [("ok", 2)]
    assert values_read == [[]] and [
        steps(df, "Exchange", capsys) for df in written
    ] == [1]


def test_build_uses_one_shuffle_and_one_sort(spark, tables, written, capsys):
    assert collect_rows(builds.snapshot_build(spark, tables), "timestamp", "close") == [
        (OPENING, 11.0),
        (LATER, 13.0),
    ]
    assert [
        steps(df, node_name, capsys)
        for df in written
        for node_name in ("Exchange", "Sort")
    ] == [1, 1]


def test_latest_staged_version_overrides_recent_upsert(spark, folder):
    snapshot = Snapshot.open(spark, folder)
    snapshot.upsert_recent(
        published(
            spark,
            make_bar("000001.SZ", OPENING, 1.0),
            make_bar("000002.SZ", OPENING, 2.0),
        )
    )
    versions_df = published(
        spark, make_bar("000001.SZ", OPENING, 4.0), make_bar("000001.SZ", OPENING, 3.0)
    )
    snapshot.stage_versions(
        versions_df.selectExpr("*", "-close AS version"), ["version"]
    ).publish()
    assert collect_rows(snapshot.read(), "symbol", "close") == [
        ("000001", 3.0),
        ("000002", 2.0),
    ]


def test_build_shuffle_records_scale_with_files_not_bars(spark, tmp_path, written):
    bars = [raw(None, OPENING + minute * (LATER - OPENING)) for minute in range(1_000)]
    paths = [f"raw/1min/stock/000001_SZ/{name}.parquet" for name in "ab"]
    rows = [row for path in paths for row in raw_file(path, bars)]
    built_df = builds.snapshot_build(
        spark,
        write_tables(tmp_path, raw_bars=rows, store_files=list(map(listed, paths))),
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = written[0].select("*")
        assert len(replanned_df.collect()) == built_df.count() == len(bars)
    node = replanned_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert 0 < node.metrics().apply("shuffleRecordsWritten").value() < 20


def test_arrow_batch_byte_limit_is_disabled_only_during_history_write(
    spark, folder, monkeypatch
):
    def count_arrow_batches() -> int:
        wide_df = spark.range(70, numPartitions=1).selectExpr(
            "repeat(string(id % 10), 1048576) AS text"
        )
        return wide_df.mapInArrow(
            lambda batches: (batch[:1] for batch in batches), wide_df.schema
        ).count()

    def spy_write(*args):
        batch_counts.append(count_arrow_batches())
        return fill_folder(*args)

    batch_counts = []
    monkeypatch.setattr("barloom.sinks.snapshot.fill_folder", spy_write)
    Snapshot.create(published(spark, make_bar("000001.SZ", OPENING)), folder)
    assert [*batch_counts, count_arrow_batches()] == [1, 2]
