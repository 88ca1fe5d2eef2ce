"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from barloom.schemas import RAW_COLUMNS, TABLE_SCHEMAS, to_arrow_schema
from barloom.session import temporary_settings
from barloom.sinks.editions import resolve_latest_edition
from barloom.sources.raw_store import FILE_SCHEMA

parse_ts = dt.datetime.fromisoformat
day = dt.date.fromisoformat

START = parse_ts("2025-08-28 00:00:00")
END = parse_ts("2025-09-05 23:59:59")
RANGE_LABEL = "20250828000000_20250905235959"


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, name: str, rows: list[dict]):
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def lines(*rows: dict) -> list[dict]:
    """Assign line numbers to rows, spaced far enough apart to span several blocks."""
    return [{"line_no": 30_000 * index, **row} for index, row in enumerate(rows, 1)]


def make_bar(
    code: str, time: str | dt.datetime, price: float | None = 10.0, **values
) -> dict:
    symbol, _, exchange = code.rpartition(".")
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    row = {"symbol": symbol, "exchange": exchange, "timestamp": parse_ts(str(time))}
    return {**row, **prices, "volume": 100, "turnover": 1000.0, **values}


def raw(
    code: str | None,
    time: str | dt.datetime | None,
    price: float | None = 10.0,
    **values,
) -> dict:
    prices = dict.fromkeys(("open", "high", "low", "close"), price)
    row = {
        "ts_code": code,
        "asset": "stock",
        "trade_time": time and parse_ts(str(time)),
    }
    return {**row, **prices, "vol": 100, "amount": 1000, **values}


def raw_file(
    path: str, rows: list[dict], written_at: str = "2025-09-01 18:00", step: int = 1
) -> list[dict]:
    file_metadata = {"file_path": path, "written_at": parse_ts(written_at)}
    return [
        {**row, **file_metadata, "row_no": index * step}
        for index, row in enumerate(rows)
    ]


def write_raw_file(
    root, path: str, rows: list[dict] | pa.Table, asset: str = "stock"
) -> Path:
    """Write a Parquet file to the raw store at ``root`` and return its path."""
    file = Path(root, "raw/1min", asset, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, FILE_SCHEMA) if isinstance(rows, list) else rows,
        file,
    )
    return file


def listed(path: str, **facts) -> dict:
    columns = RAW_COLUMNS if path.endswith(".parquet") else None
    return {
        "path": path,
        "size_bytes": 100,
        "modified_at": END,
        "column_names": columns,
        **facts,
    }


def entry(
    time: str, close: float = 10.0, volume: float = 1, amount: float = 1000
) -> list:
    return [
        time,
        [
            "open",
            10.0,
            "high",
            11.0,
            "low",
            9.0,
            "close",
            close,
            "volume",
            volume,
            "amount",
            amount,
        ],
    ]


def response(code: str, *entries: list, **fields) -> dict:
    payload = json.dumps([code, [item for pair in entries for item in pair]])
    task = {
        "ts_code": code,
        "asset": "stock",
        "requested_start": START,
        "requested_end": END,
    }
    return {
        **task,
        "received_at": END,
        "accepted": 1,
        "status": 0,
        "result": payload,
        **fields,
    }


def assign_response_ids(
    *responses: dict, first_id: int = 1, step: int = 1
) -> list[dict]:
    return [
        {"response_id": first_id + index * step, **row}
        for index, row in enumerate(responses)
    ]


def make_request(
    file_name: str, written_at: str = "2025-09-01 10:00", **fields
) -> dict:
    return {
        "file_name": file_name,
        "written_at": parse_ts(written_at),
        "body": json.dumps(fields),
    }


def collect_rows(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_report(folder: str) -> list[dict]:
    """Read the records from the latest edition of a CSV or JSON report, in part-file order."""
    records = []
    for part in sorted(Path(resolve_latest_edition(folder)).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            records += (
                csv.DictReader(file) if part.suffix == ".csv" else map(json.loads, file)
            )
    return records


def get_file_stats(folder: str, pattern: str = "[!.]*") -> dict[str, tuple[int, int]]:
    """Map each matching file under ``folder`` to its inode and mtime, so rewrites can be detected."""
    files = (path for path in Path(folder).rglob(pattern) if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in files
    }


def uncommit_last_batch(folder: Path) -> None:
    """Delete the last commit from the streaming checkpoint under ``folder`` to simulate a mid-batch failure."""
    commit = max(folder.rglob("checkpoint/commits/[0-9]"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def get_scan_metrics(df) -> tuple[int, int]:
    """Execute a DataFrame and return the number of files and rows read by its file scans."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf.metrics()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.metrics().contains("numFiles")
    ]
    return tuple(
        sum(scan.apply(name).value() for scan in scans)
        for name in ("numFiles", "numOutputRows")
    )


def run_reference_sql(sql: str, data_dir: str):
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    relation = conn.sql(sql)
    return list(relation.columns), _sort_rows(relation.fetchall())


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the reference SQL, allowing for rounding error in floating-point sums."""
    columns, expected = run_reference_sql(sql, data_dir)
    actual = collect_rows(df)
    assert df.columns == columns
    assert len(actual) == len(expected), f"on {data_dir}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row} on {data_dir}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
