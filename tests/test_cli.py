"""End-to-end CLI tests, from provider responses to a verified upload."""

import json

import pyarrow.parquet as pq
import pytest

from barloom.cli import COMMANDS, EXIT_JOB_FAILED, main
from barloom.jobs.dataset import GAPS, Release
from barloom.sinks.editions import resolve_latest_edition
from tests.support import (
    make_arrow_table,
    parse_ts,
    entry,
    assign_response_ids,
    read_report,
    response,
)

DATE_RANGE_ARGS = ["--start", "2025-08-28", "--end", "20250905"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that sets each option in ``path_options`` to the same-named path under ``tmp_path``."""

    def run_command(name: str, path_options: str, *extra_args: str) -> int:
        return main(
            [
                name,
                *(f"--{option}={tmp_path}/{option}" for option in path_options.split()),
                *extra_args,
            ]
        )

    return run_command


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert "usage: barloom" in capsys.readouterr().out


def test_batch_pipeline_end_to_end(spark, run, tmp_path, capsys):
    (tmp_path / "instruments").write_text(
        "code,status,list_date\n600000.SH,L,20250828\n000001.SZ,D,20200101\n"
    )
    (tmp_path / "calendars").write_text(
        '{"days": ["20250828", "20250829", "20250901"]}', "utf-8-sig"
    )
    bar_response = response(
        "600000.SH", entry("2025-08-28 09:30:00"), entry("2025-09-01 09:30:00")
    )
    pq.write_table(
        make_arrow_table("bar_responses", assign_response_ids(bar_response)),
        tmp_path / "responses",
    )

    assert (
        run(
            "refresh",
            "store dataset instruments responses calendars",
            *DATE_RANGE_ARGS,
            "--single-file",
        )
        == 0
    )
    summary = json.loads(capsys.readouterr().out)
    assert {
        "records": 2,
        "missing_intervals": 1,
        "eligible_instruments_without_bars": 1,
    }.items() <= summary.items()
    assert run("validate", "store") == 0
    assert run("overlay", "store dataset", "--validated") == 0
    assert run("audit", "dataset") == 0
    assert run("scan", "dataset") == 0
    assert run("checklist", "store dataset instruments") == 0
    (finding,) = pq.read_table(
        resolve_latest_edition(f"{tmp_path}/store/meta/checklist/findings")
    ).to_pylist()
    assert finding["check_name"] == "partial_last_day"
    assert run("upload", "dataset remote") == 0
    gaps_path = Release.live(spark, f"{tmp_path}/remote", "stock").document(GAPS)
    assert read_report(gaps_path)[0]["start_date"] == "2025-08-29"
    assert run("sync", "dataset public") == 0
    assert (
        pq.read_metadata(tmp_path / "public/data/stock_1m/SH/600000.parquet").num_rows
        == 2
    )

    gap_response = response(
        "600000.SH",
        entry("2025-08-29 09:30:00"),
        requested_start=parse_ts("2025-08-29"),
    )
    pq.write_table(
        make_arrow_table(
            "bar_responses", assign_response_ids(bar_response, gap_response)
        ),
        tmp_path / "responses",
    )
    capsys.readouterr()
    assert run("backfill", "store dataset instruments responses calendars") == 0
    assert json.loads(capsys.readouterr().out) == {
        "days_filled": 1,
        "days_still_missing": 0,
        "bars_added": 1,
    }
    assert (
        run("repair-units", "store dataset instruments calendars", "--with-reports")
        == 0
    )
    summary = json.loads(capsys.readouterr().out)
    assert {
        "records": 3,
        "missing_intervals": 0,
        "update": {"repaired": 0},
    }.items() <= summary.items()
    assert run("rollback", "dataset", "--to=1") == 0
    assert json.loads(capsys.readouterr().out) == {"release": 5, "restored_from": 1}
    assert run("releases", "dataset", "--last=3") == 0
    assert [
        release["is_described"]
        for release in json.loads(capsys.readouterr().out)["releases"]
    ] == [True, True, False]
    assert run("unused", "dataset output", "--keep=5") == 0
    assert json.loads(capsys.readouterr().out) == {"editions": 0, "bytes": 0}

    assert (
        run(
            "export",
            "store responses",
            *DATE_RANGE_ARGS,
            "--codes",
            "600000.sse",
            "000001.SZ",
        )
        == EXIT_JOB_FAILED
    )
    assert "1 instruments failed" in capsys.readouterr().err


def test_streaming_pipeline_end_to_end(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    bar_response = response(
        "600000.SH", entry("2025-08-28 09:30:00"), entry("2025-08-28 09:31:00")
    )
    pq.write_table(
        make_arrow_table("bar_responses", assign_response_ids(bar_response)),
        tmp_path / "inbox/1.parquet",
    )
    assert run("ingest", "inbox store") == 0
    assert run("follow", "store dataset", f"--output={tmp_path}/follower") == 0
    assert run("settle", "dataset") == 0
    assert run("repack", "dataset") == 0

    (tmp_path / "requests").mkdir()
    request_body = {
        "action": "history",
        "code": "600000.SH",
        "period": "1d",
        "start": 20250828,
        "end": 20250828,
    }
    (tmp_path / "requests/day.json").write_text(json.dumps(request_body))
    (tmp_path / "sectors").write_text("sector,ts_code\n")
    assert run("serve", "dataset sectors output", f"--inbox={tmp_path}/requests") == 0
    bars = (tmp_path / "output/bars/day.json.csv").read_text().splitlines()
    assert bars[1:] == ["2025-08-28 00:00:00,10.0,11.0,9.0,10.0,200,2000.0"]


def test_runs_predefined_query_by_name(run, awkward_dir, capsys):
    assert run("query", "output", "--name=sector_codes", f"--tables={awkward_dir}") == 0
    assert json.loads(capsys.readouterr().out) == {"rows": 3}


def test_invalid_arguments_are_rejected_before_any_write(run, tmp_path):
    assert (
        run("export", "store responses", *DATE_RANGE_ARGS, "--codes", "600000")
        == EXIT_JOB_FAILED
    )
    assert (
        run("export", "store responses", "--codes", "600000.SH", "--end", "20000101")
        == EXIT_JOB_FAILED
    )
    assert run("audit", "dataset") == EXIT_JOB_FAILED
    assert not list(tmp_path.iterdir())
