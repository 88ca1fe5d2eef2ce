"""A small test dataset in which nearly every row is an edge case.

All data is synthetic, including the corrupted payloads and the mock tokens and accounts.
"""

from __future__ import annotations

import datetime as dt
import json
import random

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
)

NAN, INF = float("nan"), float("inf")
STOCK_RAW_DIR = "raw/1min/stock"
# This local time falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIME = "2025-03-09 02:30:00"


def export_file_path(folder: str) -> str:
    return f"{STOCK_RAW_DIR}/{folder}/bars_{RANGE_LABEL}.parquet"


def minutes(start: str, count: int, step: int = 1) -> list[dt.datetime]:
    return [
        parse_ts(start) + dt.timedelta(minutes=step * index) for index in range(count)
    ]


def universe_rows() -> list[dict]:
    return lines(
        {
            "ts_code": "600000.SH",
            "list_status": "L",
            "name": "early",
            "list_date": "19991110",
        },
        {
            "ts_code": "\u3000600000.sse\n",
            "status": " l ",
            "name": ' "late",\r\nname\\ ',
            "list_date": "1999-11-10",
        },
        {"ts_code": "600000.SH", "list_status": "D"},
        {
            "symbol": "600000",
            "exchange": "shse",
            "list_status": "P",
            "listing_date": "1999/11/10 00:00",
        },
        {
            "code": "000001. szse",
            "list_status": "L",
            "list_date": "20250827",
            "name": "平安\r",
        },
        {"code": "000001.SH", "list_status": "D", "list_date": "20091020"},
        {
            "ts_code": " ",
            "code": "999999.SH",
            "symbol": " 000002 ",
            "exchange": "SZ",
            "list_status": "L",
        },
        {
            "ts_code": "",
            "code": "830001.BSE",
            "list_status": "L",
            "list_date": "20250230",
            "delist_date": "20250827",
        },
        {"code": "600003.SH", "list_status": "d", "name": "#hash"},
        {
            "code": "600004.SH",
            "list_status": "L",
            "list_date": "20250901",
            "delisting_date": "20250801",
        },
        {
            "code": "600005.SH",
            "list_status": "L",
            "list_date": "20010101",
            "delist_date": "20041231",
        },
        {
            "code": "600006.SH",
            "list_status": "L",
            "list_date": "20010101",
            "delist_date": "20050101",
        },
        {"code": "600007.SH", "list_status": "L", "list_date": "20300101"},
        {
            "code": "600000.x.SZ",
            "list_status": " ",
            "status": "L",
            "list_date": "20200101",
        },
        {"ts_code": "12345.SH", "list_status": "L"},
        {"ts_code": "６０００００.SH", "list_status": "L"},
        {"ts_code": "600009 .SH", "list_status": "L"},
        {"code": "600009", "list_status": "L", "list_date": "2025"},
        {
            "symbol": "abc",
            "exchange": "hk",
            "list_status": "L",
            "list_date": "20200101",
        },
        {},
        *({"ts_code": f"3000{index:02}.SZ", "list_status": "L"} for index in range(90)),
    )


def fund_rows() -> list[dict]:
    return lines(
        {"ts_code": "510300.SH", "name": " 沪深etf\u3000", "list_date": "20120528"},
        {
            "ts_code": "510300.SH",
            "name": "later, but no fund of that kind",
            "list_date": "20120528",
        },
        {"ts_code": "510301.SH", "name": "沪深eTf联接", "list_date": "20120528"},
        {"ts_code": "510302.SH", "name": "沪深ETF联接"},
        {"ts_code": "510303.sh", "name": "ETF", "list_date": "20120528"},
        {"ts_code": "510304.BJ", "name": "ETF", "list_date": "20120528"},
        {"ts_code": "510305.SZ", "name": "ＥＴＦ", "list_date": "20120528"},
        {
            "ts_code": "510306.SZ",
            "name": "ETF",
            "list_date": "20250906",
            "delist_date": "20250101",
        },
        {
            "ts_code": "510307.SZ",
            "name": 'ETF "a",\nb\r',
            "list_date": "20120528",
            "delist_date": "20250905",
        },
        {"ts_code": " 510308.SZ", "name": "ETF", "list_date": " "},
        {"ts_code": "600000.x.SH", "name": "ETF", "list_date": "2025-08-27"},
        {"ts_code": "600000.SH", "name": "ETF", "list_date": "20259999"},
        {"ts_code": "510309", "name": "ETF", "list_date": "20120528"},
        {},
    )


def active_etfs() -> list[dict]:
    return lines(
        {"ts_code": "510302.SH", "name": "first"},
        {"ts_code": "510302.SH", "name": None},
        {"ts_code": "510306.SZ", "name": "renamed"},
        {"ts_code": "159999.SZ", "name": "unknown"},
        {"name": "no code"},
    )


def calendar_files() -> list[dict]:
    august_dates = [f"2025-08-{day:02}" for day in (4, 5, 6, 22, 25, 26, 27, 28, 29)]
    bodies = {
        "nested": json.dumps(
            {
                "closed": ["20250823"],
                "reply": [[{"open": [*august_dates, None, "2025-08-32", True]}]],
            }
        ),
        "records": '[{"z": "2025", "a": "0901"}, {"k20250902": 1}, {"day": 20250903.5}]',
        "tie": '{"z": [20250904, 20250904], "a": ["20250905", "20250908"]}',
        "no_dates": '{"days": [], "weeks": [1, 2]}',
        "scalar": '"20250909"',
        "cut": '["20250910", "2025',
        "trailing": '["20250911"] x',
        "null": None,
    }
    return [
        {"file_name": f"{name}.json", "body": body} for name, body in bodies.items()
    ]


def published_bars() -> list[dict]:
    session_times = minutes("2025-08-28 09:30", 121) + minutes("2025-08-28 13:01", 120)
    return [
        *(
            make_bar("600000.SH", time, 10 + index / 100)
            for index, time in enumerate(session_times)
        ),
        *(
            make_bar("600000.SH", time)
            for time in ("2024-12-31 15:00", DST_GAP_TIME, "2025-09-01 15:00")
        ),
        *3 * [make_bar("000001.SZ", "2025-08-28 09:30", NAN, volume=None)],
        make_bar("000001.SZ", "2025-08-25 11:30", INF, turnover=-INF),
        make_bar("000001.SZ", "2025-08-28 09:31", None, high=9.0, low=9.5, volume=-5),
        make_bar("000001.SZ", "2025-08-28 09:34:59.999999", 0.0, turnover=NAN),
        make_bar("000001.SZ", "2025-08-28 09:35", high=10 - 1e-8, volume=0),
        make_bar("000001.SZ", "2025-08-28 23:59:59.5"),
        make_bar("000001.SZ", "2025-08-29 00:00"),
        make_bar("000001.SZ", "2025-09-01 14:59"),
        *(
            make_bar("000002.SZ", time, volume=3)
            for time in minutes("2025-08-23 09:30", 4)
        ),
        *(
            make_bar("830001.BJ", f"2025-08-26 10:0{n}", volume=v)
            for n, v in enumerate((10_000, 150, 250, -350, None))
        ),
        make_bar("830001.BJ", "2025-08-29 12:00"),
        *(make_bar("600003.SH", f"2025-08-{day} 13:01") for day in (22, 27)),
        make_bar("600004.SH", "2025-08-26 13:00"),
        *(
            make_bar("510300.SH", f"2025-08-{day} 10:00", volume=day % 4 - 1)
            for day in (22, 23, 25, 26, 27, 28, 29)
        ),
        make_bar("_a/../b c.HK", "2025-08-26 10:00"),
        make_bar(".", "2025-08-26 10:00"),
    ]


def raw_bars() -> list[dict]:
    rng = random.Random(7)
    revised_bars = [
        raw("600000.SH", "2025-08-28 09:30", price)
        for price in (1.0, 1.0, 2.0, NAN, None, 1.0)
    ]
    multi_day_bars = [
        raw("600000.SH", time, vol=rng.choice((100, 200)))
        for time in minutes("2025-08-22 09:30", 230, 41)
    ]
    overlapping_file_ids = list(range(12))
    rng.shuffle(overlapping_file_ids)
    return [
        *raw_file(
            export_file_path("600000_SH"),
            multi_day_bars,
            "2025-08-29 18:00",
            step=5_000,
        ),
        *raw_file(
            f"{STOCK_RAW_DIR}/600000_sse/page.parquet",
            revised_bars,
            "2025-08-30 18:00",
            step=40_000,
        ),
        *raw_file(
            f"{STOCK_RAW_DIR}/000001_SZ/top.parquet",
            [raw("000001.SZ", "2025-08-28 09:30", vol=None)],
        ),
        *raw_file(
            f"{STOCK_RAW_DIR}/000001_SZ/a/x.parquet",
            [raw("000001.SZ", "2025-08-28 09:35", 10 + 1e-8, vol=0)],
        ),
        *raw_file(
            f"{STOCK_RAW_DIR}/000001_SZ/a-b/x.parquet",
            [raw("000001.SZ", "2025-08-28 09:35", 12.0, amount=None)],
        ),
        *raw_file(
            export_file_path("000001_SZ"),
            [
                raw("000001.SZ", "2025-08-25 11:30", INF),
                raw("000001.SZ", "2026-01-02 09:30"),
            ],
        ),
        *raw_file(
            export_file_path("000002_SZ"),
            [
                raw("000002.SZ", time, vol=vol)
                for time, vol in zip(minutes("2025-08-23 09:30", 4), (3, 150, 600, 900))
            ],
            "2025-09-02 18:00",
        ),
        *raw_file(
            export_file_path("830001_BJ"),
            [raw("830001.BJ", "2025-08-26 10:00")] * 2,
            step=70_000,
        ),
        *raw_file(
            export_file_path("600004_SH"),
            [
                raw("600004.SH", "2025-08-26 10:01"),
                raw("600004.SH", None),
                raw("600004.SH", "2025-08-26 10:00"),
            ],
            step=70_000,
        ),
        *raw_file(
            export_file_path("600005_SH"),
            [raw(code, DST_GAP_TIME) for code in ("600005.sh", "600005.SH\n", None)],
        ),
        *raw_file(
            export_file_path("600006_SH"),
            [raw("600006.SH", "2025-08-26 10:00", vol=-1)],
        ),
        *raw_file(
            f"{STOCK_RAW_DIR}/600007_SH/old/page.parquet",
            [raw("600007.SH", "2025-08-26 10:00")],
        ),
        *raw_file(
            f"{STOCK_RAW_DIR}/600007-SH/page.parquet",
            [raw("600007.SH", "2025-08-26 10:00")],
        ),
        *raw_file(
            f"{STOCK_RAW_DIR}/a_b c_hk/page.parquet",
            [raw("600007.SH", "2025-08-26 10:01")],
        ),
        *raw_file("unlisted.parquet", [raw("600003.SH", "2025-08-25 10:00")]),
        *(
            row
            for offset, file_id in enumerate(overlapping_file_ids)
            for row in raw_file(
                f"raw/1min/etf/510300_SH/{file_id:02}.parquet",
                [
                    raw("510300.SH", time)
                    for time in minutes("2025-08-27 10:00", 13)[offset : offset + 2]
                ],
            )
        ),
    ]


def store_files() -> list[dict]:
    non_empty_paths = sorted(
        {row["file_path"] for row in raw_bars()}
        - {"unlisted.parquet", export_file_path("600006_SH")}
    )
    secrets = "TOKEN = abc token:x Account: 7 C:\\dir /Users/me 0xDEADBEEF00 0x123 pid=1 rapid=2 _PID = 3"
    return [
        *map(listed, non_empty_paths),
        listed(
            export_file_path("600006_SH"), column_names=["trade_time", "OPEN", None]
        ),
        listed(export_file_path("300000_SZ")),
        listed(f"{STOCK_RAW_DIR}/300001_SZ/page.parquet", column_names=None),
        listed(f"{STOCK_RAW_DIR}/300002_SZ/page.PARQUET"),
        listed(f"{STOCK_RAW_DIR}/600000_SH/empty.parquet"),
        listed(f"{STOCK_RAW_DIR}/loose.parquet"),
        listed(f"elsewhere/bars_{RANGE_LABEL}.parquet", size_bytes=7),
        listed(export_file_path("600000_SH").replace("raw/", "legacy/")),
        listed(export_file_path("000002_SZ").replace("raw/", "legacy/"), size_bytes=99),
        listed(
            "public/data/stock_1m/SH/600000.parquet",
            footer_meta="token=a",
            content="quotebarn",
        ),
        listed(
            "public/data/stock_1m/SH/600003.parquet", footer_meta="origin QuoteBarn"
        ),
        listed("public/data/stock_1m/SZ/600000.parquet"),
        listed("public/data/stock_1m/SH/.parquet"),
        listed("public/data/stock_1m/SH/600000.PARQUET", footer_meta="QUOTEBARN"),
        listed("public/QuoteBarn/x.LOG"),
        listed(
            "public/notes.md",
            content=f"quote barn {secrets}",
            footer_meta="quotebarn token=b",
        ),
        listed("public/clean.md", content="nothing to hide", size_bytes=15),
        listed("public/at_limit.txt", content="quotebarn", size_bytes=20_000_000),
        listed(
            "public/over_limit_complete.json",
            content="quotebarn /home/",
            size_bytes=20_000_001,
        ),
        listed("publicity/quotebarn.log"),
    ]


def receipts() -> list[dict]:
    def make_receipt(
        folder: str, body: str | None, name: str = f"_{RANGE_LABEL}_complete.json"
    ) -> dict:
        written_at = END + dt.timedelta(minutes=len(body or ""))
        return {
            "path": f"{STOCK_RAW_DIR}/{folder}/{name}",
            "written_at": written_at,
            "body": body,
        }

    time_fields = '"first_trade_time": "2025-08-22 09:30:00", "last_trade_time": "2025-08-22T09:30:00"'
    return [
        make_receipt(
            "600000_SH",
            f'\n {{"status": "complete", "rows": "0230", {time_fields}}} \n',
        ),
        make_receipt(
            "300000_SZ", '{"status": "complete", "rows": 0, "first_trade_time": 5}'
        ),
        make_receipt("000001_SZ", '{"status": "complete", "rows": 2.0}'),
        make_receipt("000002_SZ", '{"status": "Complete", "rows": 4}'),
        make_receipt("830001_BJ", '{"status": "complete", "rows": 2} and more'),
        make_receipt("600004_SH", '{"status": "complete", "inner": {"rows": 3}}'),
        make_receipt("600005_SH", '{"status": "complete", "rows": -3}'),
        make_receipt("600006_SH", '{"status": "complete", "rows": "-1"}'),
        make_receipt("600007_SH", '{"status": "complete", "rows": 1}'),
        make_receipt("300001_SZ", '[{"status": "complete"}]'),
        make_receipt("300002_SZ", '{"status": "complete", "rows": 1'),
        make_receipt("300003_SZ", "{'status': 'complete'}"),
        make_receipt("300004_SZ", "null"),
        make_receipt("300005_SZ", ""),
        make_receipt("300006_SZ", None),
        make_receipt("300007_SZ", "{}", "complete.json"),
        make_receipt("300008_SZ/deep", '{"rows": true}', "_other_complete.json"),
    ]


def manifest_rows() -> list[dict]:
    def make_row(
        run_id: str,
        code: str | None,
        path: str | None,
        status: str | None = "complete",
        **overrides,
    ) -> dict:
        request_fields = {
            "run_id": run_id,
            "asset": "stock",
            "requested_start": START,
            "requested_end": END,
        }
        return {
            **request_fields,
            "ts_code": code,
            "status": status,
            "raw_file": path,
            **overrides,
        }

    def make_range(start: str | None, end: str | None) -> dict:
        return {
            "requested_start": start and parse_ts(start),
            "requested_end": end and parse_ts(end),
        }

    large_file = export_file_path("600000_SH")
    small_file = export_file_path("000002_SZ")
    first_time, *_, last_time = minutes("2025-08-23 09:30", 4)
    actual_stats = {
        "row_count": 4,
        "first_trade_time": first_time,
        "last_trade_time": last_time,
    }
    return lines(
        make_row("1", "600000.SH", large_file, row_count=230),
        make_row(
            "1", "600000.sh", f"elsewhere/bars_{RANGE_LABEL}.parquet", row_count=0
        ),
        make_row(
            "2",
            "600000.SH",
            large_file,
            resume_action="skipped_complete",
            **make_range("2025-09-06", "2025-09-07"),
        ),
        make_row(
            "2",
            "600000.SH",
            large_file,
            **make_range("2025-09-07 00:00:01.5", "2025-09-08"),
        ),
        make_row(
            "3", "600000.SH", large_file, **make_range("2025-08-26", "2025-08-24")
        ),
        make_row("3", "600000.SH", large_file, **make_range(None, "2025-08-24")),
        make_row(
            "10", "600000.SH", large_file, **make_range("2025-08-29", "2025-08-30")
        ),
        make_row(
            "1",
            "000002.SZ",
            small_file,
            **actual_stats,
            **make_range("2025-08-23 09:30", "2025-08-23 09:33"),
        ),
        make_row(
            "2",
            "000002.SZ",
            small_file,
            **actual_stats,
            **make_range("2025-08-23 09:31", "2025-08-23 09:32"),
        ),
        make_row("3", "000002.SZ", None, "failed", error='bad, "very"\r\nbad'),
        make_row("4", "000002.SZ", None, None),
        make_row(
            "1", "000001.SZ", export_file_path("000001_SZ"), **make_range(None, None)
        ),
        make_row("1", "000001.SZ", f"{STOCK_RAW_DIR}/000001_SZ/top.parquet"),
        make_row("1", "830001.BJ", export_file_path("830001_BJ")),
        make_row("1", "600004.SH", export_file_path("600004_SH")),
        make_row("1", "600006.SH", export_file_path("600006_SH")),
        make_row("1", "300000.SZ", export_file_path("300000_SZ"), row_count=0),
        make_row("1", "../../x.SZ", small_file),
        make_row("1", "nodot", small_file),
        make_row("1", "", ""),
        make_row("1", None, "lost.parquet"),
        make_row(
            "", " 300001.SZ", small_file, "Complete", resume_action="skipped_complete"
        ),
    )


def bar_responses() -> list[dict]:
    time = "2025-08-28 09:30:00"
    valid_entry = entry(time)
    irregular_fields = [
        "close",
        "open",
        "open",
        1,
        "open",
        None,
        "high",
        " +1.5e1 ",
        "low",
        "1d",
        "volume",
        0.025,
        "amount",
        "2.5",
        "extra",
        [1, {"a": "]"}],
        5,
        6,
    ]
    malformed_payloads = [
        None,
        "",
        '["300001.SZ", [',
        '["300001.SZ", []] x',
        '["300001.SZ", [], 1]',
        '{"a": 1, "b": 2}',
        "['300001.SZ', []]",
        "[300001, []]",
        "[null, []]",
        '["300001.sz", null]',
        '["300001.SZ", "[]"]',
        '["300001.SZ", {}]',
        f'["300001.SZ", ["{time}"]]',
        f'["300001.SZ", ["{time}", "[]"]]',
        f'["300001.SZ", ["{time}", null]]',
        '["300001.SZ", ["never", ["open"]]]',
        '["300001.SZ", [null, []]]',
        '["300001.SZ", [20250828093000, []]]',
        '["300001.SZ", ["2025-02-30 09:30:00", []]]',
        '["300001.SZ", ["2025-08-28T09:30:00", []]]',
        f'["300001.SZ", ["{time}\\n", []]]',
        f' [ "300001.SZ" ,\n [ "{time}" , [ ] ] ] ',
    ]
    probe_range = {
        "requested_start": parse_ts("2025-03-01"),
        "requested_end": parse_ts("2025-03-08"),
    }
    return assign_response_ids(
        response("000001.SZ", valid_entry, accepted=None),
        response(
            "000001.SZ",
            entry(time, 1.0),
            entry("2025-09-06 00:00:00"),
            [time, irregular_fields],
            entry(str(END)),
        ),
        response("000001.SZ", entry(time, 3.0)),
        response("000001.SZ", **probe_range),
        response(
            "000001.SZ",
            entry(DST_GAP_TIME),
            **{**probe_range, "requested_end": parse_ts("2025-03-10")},
        ),
        response(
            "000002.SZ",
            *(entry(f"2025-08-29 10:0{n}:00", amount=n + 0.5) for n in (2, 1, 0, 0)),
        ),
        response("600000.SH", entry(time, 99.0), valid_entry),
        response("600005.SH", entry("2025-08-27 23:59:59")),
        response(
            "600006.SH",
            entry(time, volume=-1),
            ["2025-08-28 09:31:00", ["open", True, "close", "NaN"]],
        ),
        *(
            response("830001.BJ", valid_entry, status=status)
            for status in (1, None, 2, 0)
        ),
        *(response("300001.SZ", result=payload) for payload in malformed_payloads),
        *(
            response(code, valid_entry, asset="etf")
            for code in ("510300.SH", "510302.SH", "510307.SZ", "510308.SZ")
        ),
        response("../no dot", valid_entry),
        step=20_000,
    )


def request_files() -> list[dict]:
    def make_history_request(name: str, **overrides) -> dict:
        payload = {
            "action": "history",
            "code": "000001.SZ",
            "start": 20250825,
            "end": "2025-09-01",
            **overrides,
        }
        return make_request(
            f"{name}.json", f"2025-09-01 1{len(name) % 10}:59:59.9", **payload
        )

    return [
        *(
            make_history_request(f"p{period}", period=period, id="same")
            for period in ("1m", "5M", "1d", "15m", "", None)
        ),
        make_history_request(
            "padded",
            id=" a.b ",
            action=" History\n",
            code="\u3000600000.sh",
            period=" 5m ",
        ),
        make_history_request(
            "part",
            code="600000.SH",
            period="5m",
            start="2025-08-28 09:32:00",
            end="20250828094100",
        ),
        make_history_request("one_day", period="1d", start="20250828", end="20250828"),
        make_history_request(
            "backwards_in_a_day", start="20250828120000", end="20250828110000"
        ),
        make_history_request("blank_period", period=" "),
        make_history_request("blank_id", id=" "),
        make_history_request("long_id", id="x" * 121),
        make_history_request("a b"),
        make_history_request("../up", id="fine"),
        make_history_request("alias", code="600000.SSE"),
        make_history_request("no_code", code=None),
        make_history_request("impossible", start="20250230"),
        make_history_request("nine_digits", end="202509011"),
        make_history_request("reversed", end="20250824"),
        make_history_request("longest", start="20240827"),
        make_history_request("too_long", start="20240826"),
        make_history_request(
            "years", code="600000.SH", start="20210101120000", end="20250828100000"
        ),
        make_history_request(
            "gap", code="600000.SH", start=DST_GAP_TIME, end=DST_GAP_TIME
        ),
        make_request("ping.JSON", DST_GAP_TIME, action="PING", id=7),
        make_request("blank.json", action=" "),
        make_request("none.json"),
        *(
            make_request(f"u{n}.json", action="universe", sector=name)
            for n, name in enumerate(("a", "a ", None, "板块"))
        ),
        make_request("draft.json.tmp", action="ping"),
        {**make_request("cut.json"), "body": '{"action": "ping"'},
        {**make_request("list.json"), "body": '[{"action": "ping"}]'},
        {**make_request("null.json"), "body": None},
    ]


def sector_members() -> list[dict]:
    pairs = [
        ("a", "600000.SH"),
        ("a", "600000.SH"),
        ("a", "600000.sh"),
        ("a", "000001.SZ"),
        ("", ' x,"y"'),
    ]
    pairs += [("板块", "830001.BJ"), ("b", None), (None, "600000.SH")]
    return [{"sector": sector, "ts_code": code} for sector, code in pairs]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return each table's rows in a deterministic random order, keyed by table name."""
    builders = (
        universe_rows,
        fund_rows,
        active_etfs,
        calendar_files,
        published_bars,
        raw_bars,
        store_files,
        receipts,
        manifest_rows,
        bar_responses,
        request_files,
        sector_members,
    )
    return {
        builder.__name__: random.Random(1).sample(builder(), len(builder()))
        for builder in builders
    }
