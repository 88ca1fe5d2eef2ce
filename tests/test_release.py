"""Integration tests for the build, overlay, release and upload jobs on the local filesystem."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from barloom.jobs.build import Build, BuildSpec, data_folder
from barloom.jobs.dataset import (
    ABSENCES,
    COVERAGE,
    GAPS,
    SUMMARY,
    SUMMARY_FILE,
    Release,
    list_readable_files,
)
from barloom.jobs.overlay import (
    read_validated_bars,
    overlay_snapshot,
    repair_volume_units,
)
from barloom.jobs.release import (
    ReleaseSpec,
    check_forbidden_markers,
    package_snapshot,
    refresh_dataset,
    release_dataset,
    scan_for_leaks,
)
from barloom.jobs.upload import upload_release, verify_release
from barloom.jobs.validate import run_checklist
from barloom.operators.reconcile import classify_public_files
from barloom.operators.universe import select_instruments
from barloom.plans.builds import remote_release_verify
from barloom.plans.checks import publication_checklist
from barloom.plans.settings import STOCK_EXPORT
from barloom.sinks.editions import resolve_latest_edition, new_edition
from barloom.sinks.snapshot import Snapshot
from barloom.sources.folders import FileSource
from barloom.sources.raw_store import RawStore
from barloom.sources.tables import Tables
from barloom.storage import write_json, write_text
from tests.support import (
    parse_ts,
    make_bar,
    entry,
    get_file_stats,
    make_df,
    assign_response_ids,
    lines,
    listed,
    raw,
    read_report,
    response,
    collect_rows,
    write_raw_file,
)


def make_single_raw_bar(price: float) -> list[dict]:
    return [raw(None, "2025-08-28 09:30", price)]


def read_live_close_prices(
    spark, dataset_dir: str, asset: str | None = None
) -> list[tuple]:
    return collect_rows(
        Snapshot.find(spark, data_folder(dataset_dir, asset)).read(), "close"
    )


def test_rebuild_starts_from_scratch_and_reuse_preserves_existing_files(
    spark, tmp_path
):
    root = str(tmp_path / "a store+")
    dataset_dir = str(tmp_path / "dataset")
    store = RawStore(spark, root)
    write_raw_file(root, "000001_SZ/a.parquet", make_single_raw_bar(1.0))
    write_raw_file(
        root,
        "000001_szse/b c+.parquet",
        make_single_raw_bar(2.0) + make_single_raw_bar(3.0),
    )
    write_raw_file(root, "600000_SH/a.parquet", make_single_raw_bar(4.0))
    input_stats = get_file_stats(root)
    trial_snapshot = Build.plan(store, dataset_dir, BuildSpec(limit=1)).write()
    assert collect_rows(trial_snapshot.read(), "close") == [(3.0,)]
    assert get_file_stats(root) == input_stats

    stats_before = get_file_stats(trial_snapshot.folder, "*.parquet")
    write_raw_file(root, "000001_szse/z.parquet", make_single_raw_bar(5.0))
    reuse_build = Build.plan(store, dataset_dir, BuildSpec(reuse=True))
    reuse_build.write()
    assert collect_rows(reuse_build.instruments, "symbol", "outcome") == [
        ("000001", "reused"),
        ("600000", "built"),
    ]
    assert (
        stats_before
        and stats_before.items()
        < get_file_stats(trial_snapshot.folder, "*.parquet").items()
    )
    assert collect_rows(
        Build.plan(store, dataset_dir, BuildSpec(reuse=True)).instruments, "outcome"
    ) == 2 * [("reused",)]

    Build.plan(store, dataset_dir, BuildSpec(limit=1)).write()
    assert read_live_close_prices(spark, dataset_dir) == [(3.0,), (4.0,)]
    Build.plan(store, dataset_dir).write()
    assert read_live_close_prices(spark, dataset_dir) == [(4.0,), (5.0,)]


def test_malformed_raw_file_does_not_affect_other_files(spark, folder, capsys):
    store = RawStore(spark, folder)
    write_raw_file(folder, "000001_SZ/a.parquet", make_single_raw_bar(1.0))
    baseline_df = store.contents().bars
    expected = baseline_df.dtypes, collect_rows(baseline_df)
    # Simulate a truncated file and a non-numeric volume.
    write_raw_file(folder, "000002_SZ/torn file.parquet", []).write_bytes(b"PAR1")
    malformed_table = pa.table(
        {"trade_time": 2 * [parse_ts("2025-08-28 09:30")], "vol": ["1", "many"]}
    )
    write_raw_file(folder, "000003_SZ/a.parquet", malformed_table)
    bars_df = store.contents().bars
    assert (
        bars_df.dtypes,
        collect_rows(bars_df.dropna(subset="trade_time")),
    ) == expected and bars_df.count() == 3
    bars_df.explain()
    assert "FileScan parquet" in capsys.readouterr().out


def test_assets_are_released_independently_and_rejected_release_leaves_dataset_unchanged(
    spark, folder
):
    store = RawStore(spark, folder)
    dataset_dir = f"{folder}/public"
    remote_dir = f"{folder}/remote"
    write_raw_file(folder, "600000_SH/a.parquet", make_single_raw_bar(1.0))
    write_raw_file(folder, "510300_SH/a.parquet", make_single_raw_bar(2.0), "etf")
    for asset in ("stock", "etf"):
        release_dataset(
            store, dataset_dir, spec=ReleaseSpec(BuildSpec(asset))
        ).or_raise()
    stocks_df, etfs_df = (
        Snapshot.find(spark, data_folder(dataset_dir, asset)).read()
        for asset in ("stock", "etf")
    )
    states_df = classify_public_files(
        FileSource(spark, folder).read(), stocks_df.union(etfs_df)
    )
    assert set(collect_rows(states_df, "state")) == {("current",)}

    Path(folder, "bare/raw/1min/stock/600000_SH").mkdir(parents=True)
    empty_store = RawStore(spark, f"{folder}/bare")
    assert (
        "no instruments"
        in release_dataset(
            empty_store, dataset_dir, spec=ReleaseSpec(BuildSpec("stock"))
        ).problem
    )
    with pytest.raises(ValueError, match="no instruments"):
        Build.plan(empty_store, dataset_dir, BuildSpec("stock")).write()
    write_raw_file(folder, "quotebarn_SH/a.parquet", make_single_raw_bar(3.0))
    for reuse in (False, True):
        assert (
            "markers"
            in release_dataset(
                store, dataset_dir, spec=ReleaseSpec(BuildSpec("stock", reuse=reuse))
            ).problem
        )

    upload_release(spark, dataset_dir, remote_dir).or_raise()
    for asset, symbol, close in (("stock", "600000", 1.0), ("etf", "510300", 2.0)):
        assert read_live_close_prices(spark, remote_dir, asset) == [(close,)]
        (coverage_row,) = read_report(
            Release.live(spark, remote_dir, asset).document(COVERAGE)
        )
        assert coverage_row["symbol"] == symbol


def test_build_casts_nonstandard_types_and_reports_corrupt_files(spark, folder):
    columns = {
        "trade_time": pa.array(
            [1_756_373_400_000_000_999, 1_756_373_460_000_000_000], pa.timestamp("ns")
        ),
        **dict.fromkeys(
            ["open", "high", "low", "close"], pa.array([1.5, 2.5], pa.float32())
        ),
        "vol": [199.9, float("nan")],
        "amount": [10.25, None],
    }
    write_raw_file(folder, "000001_SZ/a.parquet", pa.table(columns))
    write_raw_file(
        folder,
        "000002_SZ/a.parquet",
        pa.table(columns | {"trade_time": ["2025-08-28 09:30:00", "noon"]}),
    )
    write_raw_file(folder, "600000_SH/a.parquet", []).write_bytes(b"")
    build = Build.plan(RawStore(spark, folder), f"{folder}/public")
    assert collect_rows(
        build.write().read(), "timestamp", "close", "volume", "turnover"
    ) == [
        (parse_ts("2025-08-28 09:30"), 1.5, 199, 10.25),
        (parse_ts("2025-08-28 09:31"), 2.5, None, None),
    ]
    assert collect_rows(build.failures.rows, "symbol", "error") == [
        ("000002", "null_time"),
        ("600000", "missing_columns"),
    ]


@pytest.mark.parametrize(
    "output", ["raw/1min", "raw/1min/stock/out", "public/../raw/1min/x", "no_input"]
)
def test_build_rejects_invalid_directories(spark, folder, output):
    with pytest.raises(
        ValueError,
        match="nothing to build" if output == "no_input" else "inside the input",
    ):
        Build.plan(RawStore(spark, folder), f"{folder}/{output}")


def test_release_writes_only_failure_report_when_instruments_fail(
    spark, folder, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    assert "cannot be built" in release_dataset(tables.writable_store(), folder).problem
    assert not Path(folder, "data").exists()
    assert [path.name for path in Path(folder, "metadata/all_1m").iterdir()] == [
        "build_failures"
    ]


def test_release_reports_are_consistent(spark, folder, awkward_dir):
    tables = Tables(spark, awkward_dir)
    spec = ReleaseSpec(set_aside_failures=True)
    result = release_dataset(
        tables.writable_store(),
        folder,
        tables["universe_rows"],
        tables.calendar_days(),
        spec,
    )
    assert result.problem is None

    release = Release.live(spark, folder)
    coverage, gaps, absences = (
        read_report(release.document(name)) for name in (COVERAGE, GAPS, ABSENCES)
    )
    for report in (coverage, gaps, absences):
        assert report and report == sorted(
            report, key=lambda row: (row["exchange"], row["symbol"])
        )
    files = list(Path(folder, "data").rglob("*.parquet"))
    expected_totals = {
        "dataset_schema_version": 1,
        "instruments_with_bars": len(coverage),
        "records": sum(pq.read_metadata(file).num_rows for file in files),
        "missing_trading_days": sum(
            int(gap["trading_days_without_bars"]) for gap in gaps
        ),
        "missing_intervals": len(gaps),
        "eligible_instruments_without_bars": len(absences),
        "normalized_files": len(files),
        "normalized_bytes": sum(file.stat().st_size for file in files),
    }
    assert expected_totals.items() <= release.summary().items()


def test_failed_blocking_checks_prevent_publication(spark, awkward_dir, caplog):
    publication_checklist(spark, awkward_dir)
    assert (
        "refuse publication: validation, universe, source_match, markers, private_data"
        in caplog.text
    )


def test_forbidden_marker_error_lists_at_most_twenty_files(spark):
    result = check_forbidden_markers(
        make_df(spark, "store_files", [listed(f"quotebarn{n}") for n in range(30)])
    )
    assert result.rows.count() == 30 and result.problem.count("quotebarn") == 20


def test_leaks_at_end_of_large_file_fail_release_upload_and_checklist(spark, tmp_path):
    dataset_dir = str(tmp_path / "public")
    store = RawStore(spark, str(tmp_path))
    # The token is a dummy value, not a real credential.
    write_text(
        f"{dataset_dir}/huge.txt",
        210_000 * ("x" * 99 + "\n") + "token = abc from QuoteBarn",
    )
    write_text(f"{dataset_dir}/fine.txt", "tokens are not kept here")
    write_raw_file(tmp_path, "600000_SH/a.parquet", make_single_raw_bar(1.0))
    assert collect_rows(scan_for_leaks(spark, dataset_dir).rows) == [
        ("huge.txt", "marker"),
        ("huge.txt", "token"),
    ]
    assert (
        release_dataset(store, dataset_dir).problem == "forbidden markers in huge.txt"
    )
    assert Snapshot.find(spark, data_folder(dataset_dir)) is None
    assert (
        upload_release(spark, dataset_dir, str(tmp_path / "remote")).problem
        and not (tmp_path / "remote").exists()
    )
    checklist = run_checklist(
        instruments=select_instruments(make_df(spark, "universe_rows", [])),
        asset="stock",
        manifest=make_df(spark, "manifest_rows", []),
        store=store.contents(),
        published=make_df(spark, "published_bars", []),
        public_files=list_readable_files(spark, dataset_dir),
        reports=str(tmp_path / "reports"),
    )
    assert checklist.problem == "2 checks refuse publication: markers, private_data"


def test_overlay_is_idempotent(spark, folder, awkward_dir):
    tables = Tables(spark, awkward_dir)
    snapshot = Snapshot.copy_of(tables["published_bars"], f"{folder}/snapshot")
    overlay_snapshot(snapshot, tables["raw_bars"], folder)
    first_run_rows = collect_rows(snapshot.read())
    counters_df = overlay_snapshot(snapshot, tables["raw_bars"], folder).rows
    assert collect_rows(snapshot.read()) == first_run_rows
    assert set(collect_rows(counters_df, "rows_added", "changed_overlap_rows")) == {
        (0, 0)
    }
    reasons = pq.read_table(resolve_latest_edition(f"{folder}/quarantine"))[
        "reason"
    ].to_pylist()
    assert sorted(reasons) == 3 * ["invalid_code"] + ["null_time"]


def test_overlay_reads_each_raw_price_once(spark, folder):
    read_count = spark.sparkContext.accumulator(0)

    @udf("double", useArrow=False)
    def count_reads(price):
        read_count.add(1)
        return price

    snapshot = Snapshot.create(
        make_df(spark, "published_bars", [make_bar("600000.SH", "2025-08-28 09:30")]),
        f"{folder}/data",
    )
    versions = [
        raw("600000.SH", "2025-08-28 09:30", float(n), row_no=n) for n in range(3)
    ]
    overlay_snapshot(
        snapshot,
        make_df(spark, "raw_bars", versions).withColumn("close", count_reads("close")),
        folder,
    )
    assert collect_rows(snapshot.read(), "close") == [(2.0,)] and read_count.value == 3


def test_rejected_files_are_reported(spark, folder, awkward_dir):
    tables = Tables(spark, awkward_dir)
    read_validated_bars(tables["manifest_rows"], tables.store(), folder)
    reasons = {row["reason"] for row in read_report(f"{folder}/held_back")}
    assert reasons == {
        "no_manifest",
        "missing_columns",
        "not_sorted",
        "duplicate_time",
        "invalid_volume",
    }


def test_volume_repair_is_idempotent(spark, folder, awkward_dir):
    tables = Tables(spark, awkward_dir)
    snapshot = Snapshot.copy_of(tables["published_bars"], f"{folder}/snapshot")
    repair_volume_units(snapshot, tables["raw_bars"], f"{folder}/log")
    factors = {
        row["symbol"]: float(row["factor"]) for row in read_report(f"{folder}/log")
    }
    assert factors == {"000002": 100, "510300": 100, "830001": 0.01}
    first_run_stats = get_file_stats(snapshot.folder)
    assert repair_volume_units(
        snapshot, tables["raw_bars"], f"{folder}/log"
    ).summary == {"repaired": 0}
    assert get_file_stats(snapshot.folder) == first_run_stats


def test_upload_resumes_and_verification_detects_corruption(spark, tmp_path):
    local_dir = tmp_path / "local"
    remote_dir = tmp_path / "remote"
    (local_dir / "metadata").mkdir(parents=True)
    (local_dir / "metadata" / SUMMARY_FILE).write_text('{"records": 3}')
    for name in "abc":
        pq.write_table(pa.table({"n": [1]}), local_dir / f"{name}.parquet")
    upload_args = spark, str(local_dir), str(remote_dir)

    assert upload_release(*upload_args, max_files=2).problem
    uploaded_stats = get_file_stats(str(remote_dir))
    assert sorted(uploaded_stats) == ["a.parquet", "b.parquet"]
    assert upload_release(*upload_args).problem is None
    assert uploaded_stats.items() <= get_file_stats(str(remote_dir)).items()
    assert verify_release(*upload_args).summary == {
        "files": 4,
        "differing": 0,
        "records": 3,
    }

    # Simulate modified, corrupt, unexpected and outdated remote files.
    (remote_dir / "metadata" / SUMMARY_FILE).write_text('{"records": 4}')
    (remote_dir / "a.parquet").write_bytes(
        bytes((local_dir / "a.parquet").stat().st_size)
    )
    (remote_dir / "extra.txt").touch()
    pq.write_table(pa.table({"n": [2]}), local_dir / "b.parquet")
    verdicts = [
        verdict
        for _, verdict in collect_rows(
            verify_release(*upload_args).rows, "path", "verdict"
        )
    ]
    assert verdicts == ["rows_differ", "outdated", "ok", "unexpected", "text_differs"]


def test_only_current_editions_are_uploaded(spark, tmp_path):
    upload_args = spark, str(tmp_path / "local"), str(tmp_path / "remote")
    for text in ("first", "second"):
        with new_edition(f"{tmp_path}/local/report") as path:
            write_text(f"{path}/{text}.txt", text)
    upload_release(*upload_args)
    assert [file.name for file in tmp_path.glob("remote/**/*.txt")] == ["second.txt"]
    assert verify_release(*upload_args).problem is None


def test_rerun_does_not_release_file_that_failed_validation(spark, folder):
    stocks_df = make_df(
        spark, "universe_rows", lines({"ts_code": "600000.SH", "status": "L"})
    )
    invalid_response = response("600000.SH", entry("2025-08-28 09:30:00", volume=-1))
    inputs = (
        stocks_df,
        make_df(spark, "bar_responses", assign_response_ids(invalid_response)),
        None,
        STOCK_EXPORT,
    )
    for spec in (ReleaseSpec(), ReleaseSpec(set_aside_failures=True)):
        result = refresh_dataset(
            RawStore(spark, folder), f"{folder}/public", *inputs, spec
        )
        assert "failed validation" in result.problem
    assert not Path(folder, "public").exists()


def test_uploaded_table_is_complete_and_has_no_leaks(spark, awkward_dir):
    files = collect_rows(
        remote_release_verify(spark, awkward_dir), "path", "remote_rows"
    )
    assert (
        sum(count or 0 for _, count in files)
        == Tables(spark, awkward_dir)["published_bars"].distinct().count()
    )
    assert [path.split("/", 4)[-1] for path, _ in files if "/notes/" in path] == [
        "public/clean.md"
    ]


def test_package_counts_stored_bars_reports_exclusions_and_must_match_parquet_footers(
    spark, folder
):
    published_df = make_df(
        spark, "published_bars", 3 * [make_bar("600000.SH", "2025-08-28 09:30")]
    )
    files_df = make_df(
        spark,
        "store_files",
        [listed("public/cut.md", content="only the start"), listed("public/quotebarn")],
    )
    package = package_snapshot(
        published_df, files_df, f"{folder}/local", f"{folder}/left_out"
    )
    assert package.summary["records"] == 1
    assert [row["reason"] for row in read_report(f"{folder}/left_out")] == [
        "not_held_whole",
        "marker",
    ]

    # Simulate an incorrect record count in the summary.
    summary_path = (
        f"{Release.live(spark, f'{folder}/local').document(SUMMARY)}/{SUMMARY_FILE}"
    )
    write_json(summary_path, package.summary | {"records": 3})
    mismatches_df = verify_release(
        spark, f"{folder}/local", f"{folder}/local"
    ).rows.where("verdict != 'ok'")
    assert collect_rows(mismatches_df, "path", "verdict") == [
        (summary_path.removeprefix(f"{folder}/local/"), "totals_differ")
    ]
    assert (
        "totals" in upload_release(spark, f"{folder}/local", f"{folder}/remote").problem
    )
    assert not Path(folder, "remote").exists()
