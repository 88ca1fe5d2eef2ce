"""Tests for readers and writers: CSV lists, named output files, versioned reports and keyed tables."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc, lit, spark_partition_id

from barloom import cli, session
from barloom.operators.universe import listings, select_instruments
from barloom.sinks.files import (
    ROW_GROUP_ROWS,
    parquet_encoder,
    text_encoder,
    write_files,
)
from barloom.sinks.keyed_table import KeyedTable
from barloom.sinks.reports import write_csv_report
from barloom.sources.folders import FileSource
from barloom.sources.lists import read_csv, read_lines, read_manifest
from tests.support import day, get_file_stats, make_df, read_report, collect_rows


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_stock_list_preserves_leading_zeros_and_keeps_last_duplicate(
    spark, tmp_path, encoding
):
    path = tmp_path / "stock list.csv"
    path.write_text(
        'symbol,exchange,name\r\n000001,SZSE,old\r\n600000,SH,"a,""b"""\r\n000001,SZ,new\r\n',
        encoding,
    )
    stocks_df = select_instruments(read_lines(spark, str(path)))
    assert collect_rows(stocks_df, "ts_code", "name", "line_no") == [
        ("000001.SZ", "new", 3),
        ("600000.SH", 'a,"b"', 2),
    ]


def test_multi_file_list_is_ordered_by_file_name(spark, tmp_path):
    header = "instrument,status,listing_date\n"
    (tmp_path / "a.csv").write_text(header + "600000.SH,L,2001-01-01\n")
    (tmp_path / "b.csv").write_text(header + 50 * "600000.SSE,D,2002-02-02\n")
    assert collect_rows(listings(read_lines(spark, str(tmp_path)))) == [
        ("600000", "SH", day("2002-02-02"), None, "D")
    ]


def test_converted_manifest_matches_csv_and_is_read_in_parallel(spark, tmp_path):
    csv_path = tmp_path / "manifest.csv"
    output_dir = str(tmp_path / "parts")
    lines = (f'{n:06}.SZ,{n},20250828093000,"a,\n""b""",,""\n' for n in range(200))
    csv_path.write_text(
        "ts_code,rows,requested_start,error,name,note.1\n" + "".join(lines)
    )
    assert (
        cli.main(["convert-list", "--csv", str(csv_path), "--output", output_dir]) == 0
    )
    csv_df = read_manifest(spark, str(csv_path))
    converted_df = read_manifest(spark, output_dir)
    assert (
        converted_df.dtypes == csv_df.dtypes
        and converted_df.orderBy("line_no").collect() == csv_df.collect()
    )
    assert converted_df.select(spark_partition_id()).distinct().count() >= min(
        session.get_file_parallelism(spark), 2
    )


def test_parquet_list_requires_line_no_column(spark, folder):
    pq.write_table(
        pa.table({"line_no": [7], "list_date": [20010101]}),
        f"{folder}/numbered.parquet",
    )
    assert collect_rows(read_lines(spark, f"{folder}/numbered.parquet")) == [
        (7, "20010101")
    ]
    pq.write_table(pa.table({"list_date": [20010101]}), f"{folder}/plain.parquet")
    with pytest.raises(ValueError, match="line_no"):
        read_lines(spark, f"{folder}/plain.parquet")


def test_empty_status_filter_keeps_all_instruments(spark):
    universe_df = make_df(
        spark, "universe_rows", [{"line_no": 1, "ts_code": "600000.SH", "status": "D"}]
    )
    assert [
        select_instruments(universe_df, statuses).count()
        for statuses in (["L"], [""], ["l", " d"])
    ] == [0, 1, 1]


def test_csv_round_trip(spark, folder):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        " pad ",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
        "联接",
        "a\0",
    ]
    write_csv_report(
        spark.createDataFrame(list(enumerate(texts, 10)), "id int, text string"),
        folder,
        ["id"],
    )
    assert [text for _, text in collect_rows(read_csv(spark, folder))] == texts


def test_report_is_replaced_atomically(spark, folder):
    write_csv_report(spark.range(50), folder, ["id"])
    initial_stats = get_file_stats(folder, "part-*")
    assert [int(row["id"]) for row in read_report(folder)] == list(range(50))
    write_csv_report(spark.range(1), folder)
    with pytest.raises(PySparkException):
        write_csv_report(spark.range(2).selectExpr("assert_true(id = 0) AS id"), folder)
    assert read_report(folder) == [{"id": "0"}]
    assert initial_stats.items() <= get_file_stats(folder).items()


def test_write_files_recovers_from_task_crash_mid_write(spark, folder):
    def crash_on_first_attempt(batches, stream):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half a fi")
            stream.flush()
            os._exit(1)
        text_encoder("n")(batches, stream)

    df = spark.range(6).selectExpr(
        "concat('sub/', id % 2, '.txt') AS path", "string(id) AS text"
    )
    write_files(df, folder, crash_on_first_attempt, [desc("text")])
    assert {
        path: Path(folder, path).read_text() for path in get_file_stats(folder)
    } == {
        "sub/0.txt": "n\n4\n2\n0\n",
        "sub/1.txt": "n\n5\n3\n1\n",
    }


def test_row_groups_are_bounded(spark, folder):
    df = spark.range(2 * ROW_GROUP_ROWS + 7).withColumn("path", lit("x.parquet"))
    write_files(df, folder, parquet_encoder(pa.schema({"id": pa.int64()})), ["id"])
    file = pq.ParquetFile(f"{folder}/x.parquet")
    assert [
        file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)
    ] == [250_000, 250_000, 7]
    assert file.read()["id"].to_pylist() == list(range(500_007))


def test_keyed_table_returns_latest_row_per_key_after_batch_replay(spark, folder):
    table = KeyedTable(f"{folder}/table", "id bigint, version int", ["id"])
    assert table.read(spark).isEmpty()
    for batch_id, num_keys in [(0, 3), (9, 2), (10, 1), (10, 1)]:
        table.upsert(
            spark.range(num_keys).withColumn("version", lit(batch_id)), batch_id
        )
    assert collect_rows(table.read(spark)) == [(0, 10), (1, 9), (2, 0)]
    assert [
        table.without_stored(spark.range(3), batch_id).count()
        for batch_id in (9, 10, 11)
    ] == [1, 2, 3]


def test_listing_finds_all_files_in_wide_directory_tree(spark, tmp_path):
    paths = sorted(["_top.json", *(f"a/{n}/deep/_{n}.json" for n in range(1100))])
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    assert collect_rows(FileSource(spark, str(tmp_path)).read(), "path") == [
        (path,) for path in paths
    ]


@pytest.mark.parametrize(
    ("rows", "join"), [(5, "BroadcastHashJoin"), (50, "SortMergeJoin")]
)
def test_broadcasts_only_dataframes_below_size_threshold(
    spark, monkeypatch, capsys, rows, join
):
    monkeypatch.setattr(session, "BROADCAST_BYTES", 100)
    spark.range(1000).join(
        session.broadcast_if_small(spark.range(rows)), "id"
    ).explain()
    assert join in capsys.readouterr().out


def test_file_listing_is_not_auto_broadcast(spark, folder, capsys):
    source = FileSource(spark, folder)
    source.read().join(session.materialize(source.read()), "path").explain()
    assert "Broadcast" not in capsys.readouterr().out
