"""Integration tests for backfilling snapshot gaps on the local filesystem."""

from barloom.jobs.backfill import backfill_gaps, with_origin
from barloom.jobs.release import empty_listings
from barloom.sinks.snapshot import Snapshot
from barloom.sources.raw_store import RawStore
from tests.support import (
    parse_ts,
    make_bar,
    day,
    entry,
    get_file_stats,
    make_df,
    assign_response_ids,
    raw,
    read_report,
    response,
    collect_rows,
    write_raw_file,
)

CODE = "600000.SH"


def test_backfill_fills_each_missing_day_from_its_source_and_is_idempotent(
    spark, folder
):
    """Aug 5 predates the provider's history, Aug 6 is in the raw store, Aug 7 in two responses, Aug 8 in no source."""
    calendar = spark.createDataFrame(
        [(day(f"2025-08-{date:02}"),) for date in (4, 5, 6, 7, 8, 11)], "cal_date date"
    )
    published = [
        make_bar(CODE, "2025-08-04 09:30", 1.0),
        make_bar(CODE, "2025-08-11 09:30", 1.0),
    ]
    snapshot = Snapshot.create(
        make_df(spark, "published_bars", published), f"{folder}/snapshot"
    )
    stored_times = ("2025-08-04 09:30", "2025-08-04 09:31", "2025-08-06 09:30")
    write_raw_file(
        folder, "600000_SH/a.parquet", [raw(CODE, time, 2.0) for time in stored_times]
    )
    response_times = (
        "2025-08-05 09:30:00",
        "2025-08-06 09:31:00",
        "2025-08-07 09:30:00",
        "2025-08-07 09:31:00",
    )
    response_rows = assign_response_ids(
        response(
            CODE,
            *(entry(time, 3.0) for time in response_times),
            requested_start=parse_ts("2025-08-01"),
        ),
        response(
            CODE,
            entry("2025-08-07 09:31:00", None, 2),
            requested_start=parse_ts("2025-08-07"),
        ),
        response(
            CODE,
            entry("2025-08-08 09:30:00"),
            requested_start=parse_ts("2025-08-08"),
            asset="etf",
        ),
    )
    store = RawStore(spark, folder)
    responses = make_df(spark, "bar_responses", response_rows)

    def run_backfill():
        return backfill_gaps(
            snapshot,
            store,
            responses,
            empty_listings(spark),
            calendar,
            f"{folder}/reports",
            "stock",
        )

    first_run = run_backfill()
    assert first_run.summary == {
        "days_filled": 2,
        "days_still_missing": 2,
        "bars_added": 3,
    }
    assert collect_rows(
        with_origin(snapshot.read(), first_run.rows),
        "timestamp",
        "close",
        "volume",
        "origin",
    ) == [
        (parse_ts("2025-08-04 09:30"), 1.0, 100, "published"),
        (parse_ts("2025-08-06 09:30"), 2.0, 100, "overlay"),
        (parse_ts("2025-08-07 09:30"), 3.0, 100, "fetch"),
        (parse_ts("2025-08-07 09:31"), None, 200, "fetch"),
        (parse_ts("2025-08-11 09:30"), 1.0, 100, "published"),
    ]
    actions = [
        (row["action"], row["bars_added"])
        for row in read_report(f"{folder}/reports/backfilled_days")
    ]
    assert actions == [
        ("unavailable", "0"),
        ("overlay", "1"),
        ("fetch", "2"),
        ("fetch", "0"),
    ]
    gaps = read_report(f"{folder}/reports/missing_intervals")
    assert [gap["start_date"] for gap in gaps] == ["2025-08-05", "2025-08-08"]
    assert (
        read_report(f"{folder}/reports/coverage_by_instrument")[0][
            "missing_trading_days"
        ]
        == "2"
    )
    backfilled_df = store.contents().bars.where(
        "startswith(file_path, 'raw/1min/stock/600000_SH/backfill_')"
    )
    assert collect_rows(backfilled_df, "trade_time", "vol") == [
        (parse_ts("2025-08-07 09:30"), 100),
        (parse_ts("2025-08-07 09:31"), 200),
    ]

    stats_before = get_file_stats(folder, "*.parquet")
    assert run_backfill().summary == {
        "days_filled": 0,
        "days_still_missing": 2,
        "bars_added": 0,
    }
    assert get_file_stats(folder, "*.parquet") == stats_before
