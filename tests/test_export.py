"""Test exports on the local filesystem: files, receipts, manifests, resuming, sharding, validation and promotion."""

import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from barloom.jobs.export import (
    Export,
    ExportRange,
    ExportSpec,
    manifest_folder,
    merge_shard_manifests,
)
from barloom.jobs.lists import build_etf_list, validate_code_list, read_calendars
from barloom.jobs.promote import promote_files
from barloom.jobs.raw_files import write_receipts
from barloom.jobs.responses import validate_responses, summarize_retries
from barloom.jobs.result import JobFailed
from barloom.jobs.validate import validate_manifest
from barloom.operators.responses import extract_response_bars, select_final_attempts
from barloom.schemas import RAW_COLUMNS
from barloom.sinks.editions import resolve_latest_edition
from barloom.sinks.snapshot import Snapshot
from barloom.sources.lists import read_manifest
from barloom.sources.raw_store import RawStore
from barloom.sources.tables import Tables
from barloom.storage import write_text
from tests.support import (
    END,
    RANGE_LABEL,
    START,
    parse_ts,
    make_bar,
    entry,
    get_file_stats,
    make_df,
    assign_response_ids,
    lines,
    listed,
    raw,
    raw_file,
    read_report,
    response,
    collect_rows,
    write_tables,
)

SPEC = ExportSpec("stock", ExportRange(START, END))
CODES = ["000001.SZ", "000002.SZ", "600000.SH", "830001.BJ"]


def raw_path(code: str) -> str:
    return f"raw/1min/stock/{code.replace('.', '_')}/bars_{RANGE_LABEL}.parquet"


def receipt_path(code: str) -> str:
    return f"raw/1min/stock/{code.replace('.', '_')}/_{RANGE_LABEL}_complete.json"


@pytest.fixture(scope="module")
def stock_list(spark):
    return make_df(
        spark,
        "universe_rows",
        lines(*({"ts_code": code, "status": "L", "name": "n"} for code in CODES)),
    )


@pytest.fixture(scope="module")
def responses(spark):
    """Return one response per code with two out-of-order bars. The request for the last code is rejected."""
    bars = entry("2025-08-28 09:31:00", 12.0), entry("2025-08-28 09:30:00", 11.0)
    response_rows = [
        response(code, *bars, accepted=int(code != CODES[-1])) for code in CODES
    ]
    return make_df(spark, "bar_responses", assign_response_ids(*response_rows))


def create_history_snapshot(spark, base_dir):
    history = [
        make_bar(CODES[0], "2024-01-02 09:30"),
        make_bar(CODES[0], "2025-08-28 09:30"),
        make_bar(CODES[-1], "2025-08-28 09:30"),
    ]
    return Snapshot.create(
        make_df(spark, "published_bars", history), f"{base_dir}/snapshot"
    )


def test_keeps_last_duplicate_entry_with_volume_in_shares_and_rounded_amount(spark):
    request_range = {
        "requested_start": parse_ts("2026-07-01"),
        "requested_end": parse_ts("2026-07-01 23:59:59"),
    }
    entries = entry("2026-07-01 09:30:00", 10.1, 12, 12120.4), entry(
        "2026-07-01 09:30:00", 10.2, 13, 13260.6
    )
    responses_df = make_df(
        spark,
        "bar_responses",
        assign_response_ids(response("600000.SH", *entries, **request_range)),
    )
    bars = extract_response_bars(select_final_attempts(responses_df), responses_df)
    assert collect_rows(bars, "close", "vol", "amount", "trade_date") == [
        (10.2, 1300, 13261, "20260701")
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: ExportRange.parse("20250905", "20250904"),
        lambda: ExportRange.parse("202509", "20250905"),
        lambda: ExportRange.parse("20250230", "20250905"),
        lambda: replace(SPEC, shard_index=4, shard_count=4),
        lambda: replace(SPEC, shard_count=0),
        lambda: replace(SPEC, asset="bond"),
    ],
)
def test_rejects_invalid_export_range_or_spec(make):
    with pytest.raises(ValueError):
        make()


def test_export_then_rerun(spark, folder, stock_list, responses):
    store = RawStore(spark, folder)
    job = Export(store, SPEC, create_history_snapshot(spark, folder))
    first_run = job.run(stock_list, responses)
    with pytest.raises(JobFailed, match="1 instruments failed"):
        first_run.or_raise()
    file_stats = get_file_stats(f"{folder}/raw")
    assert {f"raw/{path}" for path in file_stats} == {
        path_fn(code) for code in CODES[:3] for path_fn in (raw_path, receipt_path)
    }
    bars = pq.read_table(f"{folder}/{raw_path(CODES[0])}")
    assert bars.column_names == RAW_COLUMNS and bars["close"].to_pylist() == [
        11.0,
        12.0,
    ]
    receipt = json.loads(Path(folder, receipt_path(CODES[0])).read_text())
    expected_counts = {
        "rows": 2,
        "rows_before": 2,
        "rows_after": 3,
        "overlap_rows": 1,
        "changed_overlap_rows": 1,
    }
    assert expected_counts.items() <= receipt.items()

    second_run = job.run(stock_list, responses)
    assert {
        "completed": 0,
        "skipped": 3,
        "failed": 1,
    }.items() <= second_run.summary.items()
    assert get_file_stats(f"{folder}/raw") == file_stats
    manifest_dir = manifest_folder(store, "stock")
    assert [
        (record["ts_code"], record["status"], record["error"])
        for record in read_report(manifest_dir)
    ] == [
        *((code, "complete", "") for code in CODES[:3]),
        (CODES[3], "failed", "rejected"),
    ]
    assert (
        read_report(f"{manifest_dir}/{first_run.summary['run_id']}")[0]["resume_action"]
        == ""
    )


def test_restart_reexports_truncated_files_and_files_without_receipts(
    spark, folder, stock_list, responses
):
    job = Export(RawStore(spark, folder), SPEC, create_history_snapshot(spark, folder))
    written_df = job.write_data(job.fetch(job.plan(stock_list), responses), responses)
    write_receipts(written_df.where(f"ts_code != '{CODES[0]}'"), folder)
    # Simulate a truncated Parquet file.
    Path(folder, raw_path(CODES[1])).write_bytes(b"PAR1")

    manifest = job.run(stock_list, responses).rows
    assert collect_rows(manifest, "ts_code", "resume_action") == list(
        zip(CODES, [None, None, "skipped_complete", None])
    )
    assert collect_rows(job.snapshot.read().groupBy("close").count()) == [
        (10.0, 2),
        (11.0, 3),
        (12.0, 3),
    ]


def test_stale_receipt_does_not_skip_fetch_after_interrupted_overlay(
    spark, folder, stock_list, responses
):
    job = Export(RawStore(spark, folder), SPEC, create_history_snapshot(spark, folder))
    write_text(
        f"{folder}/{receipt_path(CODES[0])}", '{"status": "complete", "rows": 2}'
    )
    with patch.object(Snapshot, "publish", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        job.run(stock_list, responses)
    assert set(collect_rows(job.plan(stock_list), "action")) == {("fetch",)}


def test_sharded_export_matches_single_run(spark, folder, stock_list, responses):
    store = RawStore(spark, folder)
    Export(store, replace(SPEC, shard_count=2, shard_index=1)).run(
        stock_list, responses
    )
    first_run_stats = get_file_stats(f"{folder}/raw")
    Export(
        store, replace(SPEC, shard_count=2), create_history_snapshot(spark, folder)
    ).run(stock_list, responses)
    assert (
        len(first_run_stats) == 2
        and first_run_stats.items() <= get_file_stats(f"{folder}/raw").items()
    )
    assert collect_rows(store.scan().groupBy("file_path").count()) == [
        (raw_path(code), 2) for code in CODES[:3]
    ]
    merged_df = merge_shard_manifests(store, "stock", 2)
    assert collect_rows(merged_df, "ts_code", "shard", "overlap_rows") == list(
        zip(CODES, [0, 1, 0, 1], ["1", None, "0", None])
    )


@pytest.mark.parametrize(
    ("limit", "codes"), [(0, []), (1, [CODES[1]]), (9, CODES[1::2])]
)
def test_limit_applies_after_sharding(spark, folder, stock_list, limit, codes):
    job = Export(
        RawStore(spark, folder),
        replace(SPEC, shard_count=2, shard_index=1, limit=limit),
    )
    assert collect_rows(job.select(stock_list), "ts_code") == [
        (code,) for code in codes
    ]


def test_validate_and_promote_export(spark, folder, stock_list, responses):
    store = RawStore(spark, folder)
    Export(store, SPEC).run(stock_list, responses)
    manifest = read_manifest(spark, manifest_folder(store, "stock"))

    sparse_manifest = manifest.withColumn("line_no", manifest["line_no"] * 70_000)
    validation = validate_manifest(
        sparse_manifest.union(manifest),
        store.contents(),
        f"{folder}/validation",
        sample_rows=1,
    )
    (summary,) = read_report(f"{folder}/validation/summaries")
    failures = read_report(f"{folder}/validation/failures")
    assert validation.problem and set(
        collect_rows(validation.rows, "records", "sample_rows")
    ) == {(2, 1), (None, None)}
    assert {
        "completed": 6,
        "failed": 2,
        "records": 12,
        "status": "fail",
    }.items() <= summary.items()
    assert [(record["ts_code"], record["error"]) for record in failures] == 2 * [
        (CODES[3], "manifest_status")
    ]

    assert promote_files(manifest, store).summary == {
        "installed": 3,
        "already_present": 0,
        "failed": 0,
    }
    for path in (raw_path(CODES[0]), receipt_path(CODES[0])):
        assert (
            Path(folder, path.replace("raw/", "legacy/")).read_bytes()
            == Path(folder, path).read_bytes()
        )
    assert promote_files(manifest, store).summary == {
        "installed": 0,
        "already_present": 3,
        "failed": 0,
    }


def test_promotion_restores_archived_files_within_store_root(
    spark, tmp_path, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    root = tmp_path / "store"
    result = promote_files(
        tables["manifest_rows"], RawStore(spark, str(root), tables.store())
    )
    assert (
        result.problem
        and len(read_report(f"{root}/meta/promotion/failures"))
        == result.summary["failed"]
        == 4
    )
    assert {path.split("/")[1] for path in get_file_stats(str(tmp_path))} == {
        "legacy",
        "meta",
    }

    def read_restored(code):
        return pq.read_table(root / raw_path(code).replace("raw/", "legacy/"))

    assert read_restored("600004.SH")["trade_time"].to_pylist() == [
        parse_ts("2025-08-26 10:01"),
        None,
        parse_ts("2025-08-26 10:00"),
    ]
    assert read_restored("300000.SZ").num_rows == 0
    assert (root / receipt_path("300000.SZ").replace("raw/", "legacy/")).exists()


def test_promotion_restores_file_to_target_path_and_is_idempotent(spark, tmp_path):
    source_path = "raw/1min/stock/600000_SH/page 1.parquet"
    manifest = lines(
        {
            "run_id": "1",
            "asset": "stock",
            "ts_code": CODES[2],
            "status": "complete",
            "raw_file": source_path,
        }
    )
    rows = raw_file(
        source_path, [raw(CODES[2], "2025-08-28 09:30", vol=vol) for vol in (3, 1, 2)]
    )
    tables = Tables(
        spark,
        write_tables(
            tmp_path,
            manifest_rows=manifest,
            raw_bars=rows,
            store_files=[listed(source_path)],
        ),
    )
    store = RawStore(spark, str(tmp_path / "store"), tables.store())
    ((target_path, outcome),) = collect_rows(
        promote_files(tables["manifest_rows"], store).rows, "target_path", "outcome"
    )
    assert (target_path, outcome) == (
        "legacy/1min/stock/600000_SH/page 1.parquet",
        "installed",
    )
    assert pq.read_table(Path(store.root, target_path))["vol"].to_pylist() == [3, 1, 2]
    assert promote_files(tables["manifest_rows"], store).summary == {
        "installed": 0,
        "already_present": 1,
        "failed": 0,
    }


def test_quarantines_invalid_responses_and_reports_failed_tasks(responses, folder):
    validate_responses(responses, f"{folder}/quarantine")
    (quarantined,) = pq.read_table(
        resolve_latest_edition(f"{folder}/quarantine")
    ).to_pylist()
    assert quarantined["verdict"] == "rejected" and CODES[3] in quarantined["result"]
    summarize_retries(responses, f"{folder}/failed")
    assert [
        (task["ts_code"], task["error"]) for task in read_report(f"{folder}/failed")
    ] == [(CODES[3], "rejected")]


def test_etf_list_from_csv(spark, tmp_path):
    funds_csv = tmp_path / "funds.csv"
    output_dir = str(tmp_path / "etfs")
    funds_csv.write_text(
        "ts_code,name,list_date,delist_date\n510300.SH,ETF,20120528,\n159001.SZ,etf,20990101,\n"
    )
    result = build_etf_list(
        spark, str(funds_csv), str(tmp_path / "absent.csv"), output_dir, "20250905"
    )
    assert result.summary == {"total": 2, "listed": 1, "delisted": 0, "pending": 1}
    assert [record["ts_code"] for record in read_report(output_dir)] == [
        "159001.SZ",
        "510300.SH",
    ]
    funds_csv.write_text("ts_code,name\n510300.SH,ETF\n")
    with pytest.raises(ValueError, match="list_date, delist_date"):
        build_etf_list(spark, str(funds_csv), None, output_dir, "20250905")


def test_rejects_code_list_with_any_invalid_code(spark):
    valid_df = spark.createDataFrame([("510300.sh",)], "ts_code string")
    assert validate_code_list(valid_df).problem is None
    assert validate_code_list(valid_df.union(spark.sql("SELECT '510300'"))).problem


def test_reports_unreadable_and_empty_calendars(spark, folder, awkward_dir):
    assert read_calendars(Tables(spark, awkward_dir)["calendar_files"], folder).problem
    assert {
        record["file_name"]: record["problem"] for record in read_report(folder)
    } == {
        **dict.fromkeys(["cut.json", "null.json", "trailing.json"], "unreadable"),
        **dict.fromkeys(["no_dates.json", "scalar.json"], "no_dates"),
    }
