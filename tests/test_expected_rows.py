"""Test queries on small synthetic datasets against hand-computed results."""

import json

import pytest

from barloom.plans import (
    bars,
    builds,
    checks,
    coverage,
    exports,
    overlays,
    raw_files,
    responses,
    universe,
)
from tests.support import (
    END,
    RANGE_LABEL,
    START,
    parse_ts,
    make_bar,
    entry,
    assign_response_ids,
    lines,
    listed,
    raw,
    raw_file,
    make_request,
    response,
    collect_rows,
    write_tables,
)

CODE = "600000.SH"
# Synthetic trailing text that prematurely closes an enclosing JSON array.
MALFORMED_JSON_SUFFIX = ",{}] junk"


def collect_as_strings(df, *columns):
    """Collect each row as a string of space-separated values."""
    return [" ".join(map(str, row)) for row in collect_rows(df, *columns)]


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    """Write tables with bars from Monday 2025-08-04 to Saturday 2025-08-09. The calendar omits the Saturday."""
    traded_days = {1: [4, 8], 2: [5, 6, 9], 3: [5, 6], 4: [4, 5, 8], 5: [7, 8]}
    return write_tables(
        tmp_path_factory.mktemp("week"),
        published_bars=2
        * [
            make_bar(f"00000{n}.SZ", f"2025-08-0{day} 10:00", None)
            for n in traded_days
            for day in traded_days[n]
        ],
        calendar_files=[
            {
                "file_name": "a",
                "body": "[20250804, 20250805, 20250806, 20250807, 20250808, 20250811]",
            }
        ],
        universe_rows=lines(
            {
                "code": "000001.SZ",
                "status": "L",
                "list_date": "19910403",
                "delist_date": "20300101",
            },
            {"code": "000003.SZ", "status": "d", "list_date": "20250805"},
            {
                "code": "000004.SZ",
                "status": "D",
                "list_date": "20250805",
                "delist_date": "20250806",
            },
            {"code": "000005.SZ", "status": "P", "list_date": "20250901"},
        ),
        raw_bars=raw_file("a", [raw("000001.SZ", "2025-08-09 10:00")]),
        sector_members=[
            {"sector": sector, "ts_code": f"00000{n}.SZ"}
            for sector, n in "a1 a1 a3 a9 b9".split()
        ],
    )


def test_effective_calendar_adds_observed_days_and_stops_at_snapshot_end(spark, week):
    calendar_days = [f"2025-08-0{day} {day - 4} True True" for day in range(4, 9)]
    assert collect_as_strings(universe.effective_calendar(spark, week)) == [
        *calendar_days,
        "2025-08-09 5 False True",
    ]


def test_coverage_rules(spark, week):
    count_columns = [
        f"{kind}_trading_days" for kind in ("expected", "observed", "missing")
    ]
    result = coverage.coverage_by_instrument(spark, week)
    assert collect_as_strings(
        result,
        "symbol",
        "expected_start_date",
        "expected_end_date",
        *count_columns,
        "coverage_status",
    ) == [
        "000001 2005-01-01 2025-08-09 6 2 4 partial",  # expected from the history floor to the snapshot end
        "000002 2025-08-05 2025-08-09 5 3 2 partial",  # not in the universe, so expected from its first bar
        "000003 2025-08-05 2025-08-06 2 2 0 complete",  # delisted with no delist_date, so expected until its last bar
        "000004 2025-08-05 2025-08-06 2 1 1 partial",  # bars outside the listing period are not counted
        "000005 2025-09-01 2025-08-09 0 2 0 complete",  # not listed yet, so no days are expected
    ]


def test_daily_coverage_counts_only_expected_instruments(spark, week):
    assert collect_as_strings(coverage.daily_market_coverage(spark, week)) == [
        "SZ 2025-08-04 1 1 0 0.0",
        "SZ 2025-08-05 4 3 1 0.25",
        "SZ 2025-08-06 4 2 2 0.5",
        "SZ 2025-08-07 2 0 2 1.0",  # the only bar belongs to a stock that is not listed yet
        "SZ 2025-08-08 2 1 1 0.5",
        "SZ 2025-08-09 2 1 1 0.5",
    ]


def test_sector_coverage_aggregates_published_members(spark, week):
    assert collect_as_strings(coverage.sector_coverage(spark, week)) == [
        "a 3 2 1 8 4",
        "b 1 0 0 0 0",
    ]


def test_flags_bars_outside_calendar_or_listing_period(spark, week):
    assert collect_as_strings(bars.out_of_schedule_bars(spark, week)) == [
        "000002 SZ 2025-08-09 False False True 1",
        "000004 SZ 2025-08-04 True False False 1",
        "000004 SZ 2025-08-08 False True False 1",
        "000005 SZ 2025-08-07 True False False 1",
        "000005 SZ 2025-08-08 True False False 1",
    ]


def test_liquidity_ranks_by_traded_minutes_then_volume_then_symbol(spark, tmp_path):
    volumes = {
        "1.SH": [0, -5, None, 900],
        "2.SH": [1, 1],
        "3.SH": [1, 2],
        "4.SH": [2, 1],
        "1.SZ": [None],
    }
    rows = [
        make_bar(code, f"2025-08-04 10:0{n}", volume=volume)
        for code in volumes
        for n, volume in enumerate(volumes[code])
    ]
    result = bars.liquid_instruments(
        spark, write_tables(tmp_path, published_bars=2 * rows)
    )
    assert collect_as_strings(result) == [
        "SH 1 3 2 2 3",
        "SH 2 4 2 2 3",
        "SH 3 2 2 2 2",
        "SH 4 1 4 1 900",
        "SZ 1 1 1 0 0",
    ]


def test_daily_source_reconciliation_and_provenance_boundaries(spark, tmp_path):
    published_rows = [
        make_bar(CODE, f"2025-08-0{day} 10:00") for day in (4, 4, 5, 6, 7)
    ]
    source_rows = [
        raw(CODE, "2025-08-05 10:00", vol=7),
        raw(CODE, "2025-08-05 10:00", 99.0),
        raw(CODE, "2025-08-06 10:01"),
    ]
    source_rows += [
        raw(CODE, "2025-08-07 10:00", vol=None),
        raw(CODE, "2025-08-08 10:00"),
    ]
    data_dir = write_tables(
        tmp_path, published_bars=published_rows, raw_bars=raw_file("a", source_rows)
    )
    assert collect_as_strings(
        overlays.source_reconciliation(spark, data_dir).drop("symbol", "exchange")
    ) == [
        "2025-08-04 0 1 0 0 100 published_only",
        "2025-08-05 1 1 1 100 100 match",  # the latest version is used, and prices are not compared
        "2025-08-06 1 1 0 100 100 differs",
        "2025-08-07 1 1 1 0 100 differs",
        "2025-08-08 1 0 0 100 0 source_only",
    ]
    assert collect_as_strings(
        overlays.provenance_boundaries(spark, data_dir).drop("symbol", "exchange")
    ) == [
        "2025-08-04 10:00:00 2025-08-04 10:00:00 earlier 1",
        "2025-08-05 10:00:00 2025-08-05 10:00:00 overlay 1",
        "2025-08-06 10:00:00 2025-08-06 10:00:00 earlier 1",
        "2025-08-06 10:01:00 2025-08-08 10:00:00 overlay 3",
    ]


def test_history_floor_probe_and_export_retry_rounds(spark, tmp_path):
    response_rows = assign_response_ids(
        response(
            "1.SH",
            requested_start=parse_ts("2025-08-01"),
            requested_end=parse_ts("2025-08-02"),
        ),
        response("1.SH", entry("2025-08-28 10:15:00")),
        response("2.SH", accepted=0),
        response(
            "2.SH",
            entry("2025-08-27 09:30:00"),
            entry("2025-08-28 09:30:00"),
            entry("2025-08-28 09:31:00"),
        ),
        *3 * [response("3.SH")],
        response("4.SH", status=1),
    )
    data_dir = write_tables(tmp_path, bar_responses=response_rows)
    assert collect_as_strings(responses.history_floor_probe(spark, data_dir)) == [
        "1.SH 2 2025-08-28 10:15:00 2025-08-02 00:00:00 floor_bracketed True",
        "2.SH 1 2025-08-28 09:30:00 None floor_not_reached False",
        "3.SH 3 None None always_empty None",
    ]
    assert collect_as_strings(responses.export_retry_rounds(spark, data_dir)) == [
        "1 5 1 4 0 1",
        "2 4 1 3 2 2",
        "3 3 0 3 2 0",
    ]


def test_file_contribution_excludes_timestamps_superseded_by_later_files(
    spark, tmp_path
):
    minutes_by_name = {"a": [0, 1, 1], "b": [1], "c": [1, 2], "d": []}
    minutes_by_path = {
        f"raw/1min/stock/600000_SH/{name}.parquet": minutes
        for name, minutes in minutes_by_name.items()
    }
    rows = [
        row
        for path in minutes_by_path
        for row in raw_file(
            path, [raw(CODE, f"2025-08-04 10:0{n}") for n in minutes_by_path[path]]
        )
    ]
    data_dir = write_tables(
        tmp_path, store_files=list(map(listed, minutes_by_path)), raw_bars=rows
    )
    counts = [
        row[3:] for row in collect_rows(builds.raw_file_contribution(spark, data_dir))
    ]
    assert counts == [
        (3, 1, 1, False),
        (1, 0, 0, True),
        (2, 2, 1, False),
        (0, 0, 0, True),
    ]


def test_store_reconciliation_reports_first_failed_check_per_file(spark, tmp_path):
    paths = {name: f"raw/1min/stock/600000_SH/bars_{name}.parquet" for name in "abcde"}

    def make_receipt(name: str, row_count: int) -> dict:
        body = json.dumps({"status": "complete", "rows": row_count})
        return {
            "path": f"raw/1min/stock/600000_SH/_{name}_complete.json",
            "written_at": END,
            "body": body,
        }

    data_dir = write_tables(
        tmp_path,
        store_files=[listed(paths[name]) for name in "bcde"],
        raw_bars=[
            row for name in "bcde" for row in raw_file(paths[name], [raw(CODE, START)])
        ],
        receipts=[make_receipt("c", 2), make_receipt("d", 1), make_receipt("e", 1)],
        manifest_rows=lines(
            *({"status": "complete", "raw_file": paths[name]} for name in "aee")
        ),
    )
    assert [
        row[-2:] for row in collect_rows(checks.store_reconciliation(spark, data_dir))
    ] == [
        (1, "lost_file"),
        (0, "no_receipt"),
        (0, "bad_receipt"),
        (0, "no_manifest"),
        (2, "ok"),
    ]


def test_backfill_plan_splits_gaps_by_action(spark, week):
    assert collect_as_strings(coverage.backfill_plan(spark, week)) == [
        "000001.SZ 2025-08-05 2025-08-05 unavailable 1 20250805000000_20250805235959",
        "000001.SZ 2025-08-06 2025-08-07 fetch 2 20250806000000_20250807235959",
        "000001.SZ 2025-08-09 2025-08-09 overlay 1 20250809000000_20250809235959",
        "000002.SZ 2025-08-07 2025-08-08 fetch 2 20250807000000_20250808235959",
        "000004.SZ 2025-08-06 2025-08-06 fetch 1 20250806000000_20250806235959",
    ]


def test_etfs_without_bars_are_absent_only_if_listed(spark, tmp_path):
    funds = lines(
        {"ts_code": "159001.SZ", "name": "Pending ETF", "list_date": "20990101"},
        {
            "ts_code": "159002.SZ",
            "name": "Closed ETF",
            "list_date": "20010101",
            "delist_date": "20041231",
        },
        {"ts_code": "159003.SZ", "name": "ETF联接", "list_date": "20200101"},
        {"ts_code": "510300.SH", "name": "Traded etf", "list_date": "20250804"},
        {"ts_code": "510500.SH", "name": "Lost ETF", "list_date": "20200101"},
    )
    published_rows = [
        make_bar("510300.SH", "2025-08-04 10:00"),
        make_bar("510300.SH", "2025-08-06 10:00"),
        make_bar(CODE, "2025-08-07"),
    ]
    calendar = [
        {"file_name": "a", "body": "[20250804, 20250805, 20250806, 20250807, 20250808]"}
    ]
    data_dir = write_tables(
        tmp_path,
        fund_rows=funds,
        published_bars=published_rows,
        calendar_files=calendar,
    )
    assert collect_as_strings(coverage.etf_coverage(spark, data_dir)) == [
        "159001.SZ P None None None not_expected",
        "159002.SZ D None None None not_expected",  # delisted before the history floor
        "510300.SH L 4 2 2 partial",  # the stock's bar determines the snapshot end date
        "510500.SH L None None None absent",
    ]


def test_counts_mislabelled_rows_per_raw_file(spark, tmp_path):
    mislabelled_path, clean_path = (
        f"raw/1min/stock/{name}/bars_{RANGE_LABEL}.parquet"
        for name in ("600000_SH", "000001_SZ")
    )
    rows = [
        raw(CODE, START, trade_date="20250828"),
        raw(CODE, "2025-08-27 15:00", trade_date="20250828"),
    ]
    rows += [raw(CODE, "2025-09-06"), *3 * [raw("000001.SZ", END)], raw(None, None)]
    raw_rows = raw_file(mislabelled_path, rows) + raw_file(
        clean_path, [raw("000001.SZ", END, trade_date="20250905")]
    )
    data_dir = write_tables(
        tmp_path,
        store_files=[listed(mislabelled_path), listed(clean_path)],
        raw_bars=raw_rows,
    )
    assert collect_rows(builds.mislabelled_raw_files(spark, data_dir)) == [
        (mislabelled_path, 7, 3, 2, 1)
    ]


def test_legacy_reconciliation_compares_file_sizes(spark, tmp_path):
    files = [
        listed(f"raw/1min/{name}")
        for name in ("a.parquet", "b.parquet", "c.parquet", "d.tmp")
    ]
    files += [
        listed(f"legacy/1min/{name}.parquet", size_bytes=size)
        for name, size in (("a", 100), ("b", 7), ("d", 9))
    ]
    assert collect_rows(
        checks.legacy_reconciliation(spark, write_tables(tmp_path, store_files=files))
    ) == [
        ("a.parquet", 100, 100, "ok"),
        ("b.parquet", 100, 7, "torn"),
        ("c.parquet", 100, None, "not_promoted"),
        ("d.parquet", None, 9, "no_source"),
    ]


def test_request_validation_reports_first_failed_check(spark, tmp_path):
    fields = {
        "id": "a b",
        "action": "dance",
        "start": "20250230",
        "end": 20240101,
        "code": "x",
        "period": "2m",
    }
    fixes = [
        {},
        {"id": "a"},
        {"action": " HISTORY "},
        {"start": "2025-01-01"},
        {"code": "600000.sh"},
    ]
    fixes += [{"period": ""}, {"end": 20260107}, {"end": 20260106}]
    files = [
        make_request(f"{n}.json", **(fields := fields | fix))
        for n, fix in enumerate(fixes)
    ]
    files += [
        make_request("8.tmp", action="ping"),
        make_request("9.json") | {"body": '{"action": "ping"}' + MALFORMED_JSON_SUFFIX},
    ]
    published_rows = [
        make_bar(CODE, time)
        for time in ("2025-01-01", "2026-01-06 15:00", "2026-01-06 15:00", "2026-01-07")
    ]
    data_dir = write_tables(
        tmp_path, request_files=files, published_bars=published_rows
    )

    expected_verdicts = "bad_id unknown_action bad_time bad_code bad_period end_before_start too_long ok skipped skipped"
    assert [
        row[1] for row in collect_rows(bars.request_validation(spark, data_dir))
    ] == expected_verdicts.split()
    assert collect_as_strings(bars.split_long_requests(spark, data_dir)) == [
        "6.json 0 600000.SH 2025-01-01 00:00:00 2026-01-06 23:59:59 2",
        "6.json 1 600000.SH 2026-01-07 00:00:00 2026-01-07 23:59:59 1",
    ]


def test_validates_and_classifies_responses(spark, tmp_path):
    first_entry, later_entry, out_of_range_entry = (
        entry(f"2025-08-{day} 09:30:00") for day in (28, 29, 27)
    )
    valid_response = response(CODE, first_entry)
    extra_field = '"extra", {"a": "{:}", "a": {}}, "open"'
    response_rows = [
        response(CODE, *entries)
        for entries in (
            [],
            [out_of_range_entry, later_entry],
            [later_entry, later_entry],
            [first_entry, first_entry],
        )
    ]
    response_rows += [
        valid_response | {"result": text}
        for text in (
            valid_response["result"].replace('"open"', extra_field),
            valid_response["result"] + MALFORMED_JSON_SUFFIX,
        )
    ]
    response_rows += [
        valid_response | {"result": f'["{CODE}", {{"a": 1, "a": 2}}]'},
        valid_response | {"result": f'["{CODE}": []]'},
    ]
    calendar = [{"file_name": "a", "body": "[20250828, 20250829]"}]
    data_dir = write_tables(
        tmp_path,
        bar_responses=assign_response_ids(*response_rows),
        calendar_files=calendar,
    )

    verdicts = [
        verdict
        for _, verdict in collect_rows(
            responses.response_check(spark, data_dir), "response_id", "verdict"
        )
    ]
    assert verdicts == [
        "no_bars",
        "ok",
        "ok",
        "ok",
        "ok",
        "bad_result",
        "bad_vector",
        "bad_result",
    ]
    assert collect_rows(
        responses.payload_explode(spark, data_dir).where("response_id = 5"), "open"
    ) == [(10.0,)]
    labels = collect_as_strings(
        responses.classify_responses(spark, data_dir).drop(
            "ts_code", "first_bar", "last_bar"
        )
    )
    assert labels == [
        "1 no_rows 0 0",
        "2 outside_request 1 0",
        "3 late_start 0 1",
        "4 duplicates 0 1",
        "5 clean 0 0",
    ]


def test_receipt_check_rejects_json_with_trailing_text(spark, tmp_path):
    body = json.dumps({"status": "complete", "rows": 0})
    receipts = [
        {
            "path": f"raw/{n}/_{RANGE_LABEL}_complete.json",
            "written_at": END,
            "body": text,
        }
        for n, text in enumerate([body, body + MALFORMED_JSON_SUFFIX])
    ]
    result = exports.receipt_check(spark, write_tables(tmp_path, receipts=receipts))
    assert collect_rows(result, "claimed_rows") == [(0,), (None,)]


def test_detects_invalid_bars_and_intraday_gaps(spark, tmp_path):
    published_rows = [
        make_bar(CODE, "2025-08-28 09:31", volume=0, high=10 - 1e-8),
        make_bar(CODE, "2025-08-28 09:32", high=9.0),
        make_bar(
            CODE,
            "2025-08-28 11:29",
            open=float("nan"),
            low=0.0,
            volume=-1,
            turnover=None,
        ),
        make_bar(CODE, "2025-08-28 13:02"),
        make_bar(CODE, "2025-08-29 12:00"),
    ]
    data_dir = write_tables(tmp_path, published_bars=2 * published_rows)
    assert [
        violations for *_, violations in collect_rows(bars.bar_sanity(spark, data_dir))
    ] == [
        ["high_too_low", "low_too_high"],
        ["missing_price", "nonpositive_price", "bad_volume", "bad_turnover"],
    ]
    assert collect_as_strings(
        coverage.intraday_gaps(spark, data_dir), "gap_start", "gap_end", "minutes"
    ) == [
        "2025-08-28 09:30:00 2025-08-28 09:30:00 1",
        "2025-08-28 09:33:00 2025-08-28 11:28:00 116",
        "2025-08-28 11:30:00 2025-08-28 13:01:00 2",
        "2025-08-28 13:03:00 2025-08-28 15:00:00 118",
        "2025-08-29 09:30:00 2025-08-29 15:00:00 241",
    ]


def test_failure_streak_counts_runs_since_last_complete_run(spark, tmp_path):
    runs = [
        ("1", "failed", "a"),
        ("2", "failed", "b"),
        ("2", "complete", None),
        ("3", None, "c"),
        ("4", "odd", "d"),
    ]
    manifest = [
        dict(zip(("run_id", "status", "error"), run), asset="stock", ts_code=CODE)
        for run in runs
    ]
    streaks = exports.failure_streaks(
        spark, write_tables(tmp_path, manifest_rows=lines(*manifest))
    )
    assert collect_rows(streaks) == [("stock", CODE, 4, 3, 2, "4", "2", "d")]


def test_manifest_consistency_checks_apply_in_order(spark, tmp_path):
    record = {
        "status": "complete",
        "raw_file": "gone",
        "row_count": 2,
        "requested_start": END,
    }
    fixes = [
        {},
        {"raw_file": "a"},
        {"row_count": 1},
        {"first_trade_time": START, "last_trade_time": START},
    ]
    manifest = lines(
        *[record := record | fix for fix in [*fixes, {"requested_start": START}]]
    )
    store_tables = {
        "store_files": [listed("a")],
        "raw_bars": raw_file("a", [raw(CODE, START)]),
    }
    result = checks.manifest_consistency(
        spark, write_tables(tmp_path, manifest_rows=manifest, **store_tables)
    )
    expected_verdicts = [
        "missing_file",
        "row_mismatch",
        "time_mismatch",
        "outside_range",
        "ok",
    ]
    assert [row[-1] for row in collect_rows(result)] == expected_verdicts


def test_reports_invalid_row_missed_by_sampling(spark, tmp_path):
    rows = [
        raw(CODE, f"2025-08-28 {n // 60:02}:{n % 60:02}", vol=-1 if n == 1 else 1)
        for n in range(500)
    ]
    manifest = lines(
        {"run_id": "1", "asset": "stock", "status": "complete", "raw_file": "a.parquet"}
    )
    store_tables = {
        "store_files": [listed("a.parquet")],
        "raw_bars": raw_file("a.parquet", rows),
    }
    (result_row,) = collect_rows(
        checks.validate_sampled(
            spark, write_tables(tmp_path, manifest_rows=manifest, **store_tables)
        )
    )
    assert result_row[-5:] == (500, 100, None, "invalid_volume", True)


def test_approx_distinct_counts_are_zero_for_empty_input(spark, tmp_path):
    assert collect_rows(
        raw_files.approx_distinct_bars(spark, write_tables(tmp_path))
    ) == [("all", 0, 0, 0)]
