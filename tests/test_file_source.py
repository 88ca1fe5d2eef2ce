"""Test which files FileSource lists and opens, and how large text files are read in chunks."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, lit

from barloom import session
from barloom.jobs.build import Build, BuildSpec
from barloom.operators.leaks import find_marker_hits, private_details
from barloom.sinks.editions import new_edition
from barloom.sources import folders
from barloom.sources.folders import DIGEST, FOOTER, TEXT, FileSource, with_text_chunks
from barloom.sources.raw_store import RawStore
from barloom.storage import locate, write_text
from tests.support import raw, collect_rows, write_raw_file


@pytest.fixture
def accesses(tmp_path_factory, monkeypatch):
    """Provide a function that returns the (opened, listed) paths accessed by tasks since its last call."""
    log_path = tmp_path_factory.mktemp("log") / "accesses"
    log_path.touch()

    class LoggingFileSystem:
        def __init__(self, filesystem):
            self.system = filesystem

        def note(self, access_type, paths):
            with log_path.open("a") as log_file:
                log_file.write("".join(f"{access_type} {path}\n" for path in paths))

        def open_input_file(self, path):
            self.note("opened", [path])
            return self.system.open_input_file(path)

        def get_file_info(self, target):
            result = self.system.get_file_info(target)
            self.note(
                "listed",
                [info.path for info in result] if isinstance(result, list) else [],
            )
            return result

    monkeypatch.setattr(
        folders,
        "locate",
        lambda uri: (LoggingFileSystem(locate(uri)[0]), locate(uri)[1]),
    )

    def drain_access_log() -> tuple[list[str], ...]:
        entries = [line.split(" ", 1) for line in log_path.read_text().splitlines()]
        log_path.write_text("")
        return tuple(
            sorted(path for entry_type, path in entries if entry_type == access_type)
            for access_type in ("opened", "listed")
        )

    return drain_access_log


def test_etf_build_opens_only_raw_etf_files_and_skips_hashing(spark, folder, accesses):
    bars = [raw(None, "2025-08-28 09:30")]
    etf_path = write_raw_file(folder, "510300_SH/a.parquet", bars, "etf")
    # These files are deliberately corrupt: Spark's built-in reader would fail on them.
    write_raw_file(folder, "600000_SH/a.parquet", bars).write_bytes(b"torn")
    for path in (
        "legacy/1min/etf/510300_SH/a.parquet",
        "raw/1min/etf/510300_SH/_a_complete.json",
    ):
        write_text(f"{folder}/{path}", "torn")
    snapshot = Build.plan(
        RawStore(spark, folder), f"{folder}/dataset", BuildSpec("etf")
    ).write()
    assert collect_rows(snapshot.read(), "symbol") == [("510300",)]
    opened_paths, listed_paths = accesses()
    assert (
        opened_paths == [str(etf_path)]
        and listed_paths
        and all("/raw/1min/etf/" in path for path in listed_paths)
    )


def test_opens_files_only_for_requested_fields_after_filtering(spark, folder, accesses):
    parquet_path = write_raw_file(folder, "1_SH/a.parquet", [raw(None, None)])
    for name, text in (("short.txt", "abc"), ("long.txt", 100_000 * "x")):
        write_text(f"{folder}/{name}", text)
    source = FileSource(spark, folder).where(col("size_bytes") < 50_000)
    assert source.read().count() == 2 and accesses()[0] == []
    assert collect_rows(source.read(FOOTER), "file_rows") == [
        (1,),
        (None,),
    ] and accesses()[0] == [str(parquet_path)]
    text_df = source.read(TEXT, DIGEST).selectExpr("content", "left(digest, 8)")
    assert collect_rows(text_df) == [("abc", "ba7816bf"), (None, None)] and set(
        accesses()[0]
    ) == {f"{folder}/short.txt"}

    paths_df = spark.createDataFrame(
        [("short.txt",), ("raw/gone",), ("raw/1min/stock/1_SH/a.parquet",)],
        "path string",
    )
    assert source.under("raw").among(paths_df).read().count() == 1 and accesses() == (
        [],
        [],
    )


def test_reads_same_rows_when_selection_exceeds_explicit_path_limit(
    spark, folder, monkeypatch
):
    for i in range(4):
        write_raw_file(
            folder,
            f"60000{i}_SH/a.parquet",
            [raw(None, "2025-08-28 09:30", float(i))] * 2,
        )
    paths_df = spark.range(3).select(
        format_string("raw/1min/stock/60000%d_SH/a.parquet", "id").alias("path")
    )
    native_scan_df = RawStore(spark, folder).contents(only=paths_df).bars
    monkeypatch.setattr(session, "FEW_VALUES", 2)
    fallback_df = RawStore(spark, folder).contents(only=paths_df).bars
    assert (
        len(native_scan_df.inputFiles()) == 3
        and not fallback_df.inputFiles()
        and fallback_df.dtypes == native_scan_df.dtypes
    )
    assert collect_rows(fallback_df.drop("written_at")) == collect_rows(
        native_scan_df.drop("written_at")
    )


def test_listing_skips_superseded_editions(spark, folder, accesses):
    editions = []
    for name in ("named", "old", "latest"):
        with new_edition(f"{folder}/report") as path:
            write_text(f"{path}/{name}.txt", "")
            editions.append(str(Path(path).relative_to(folder)))
    rows = collect_rows(FileSource(spark, folder).current(editions[:1]).read(), "path")
    assert [Path(path).name for (path,) in rows] == [
        "named.txt",
        "latest.txt",
        "LATEST",
    ]
    assert not any(path.endswith("old.txt") for path in accesses()[1])


def test_finds_markers_across_chunk_boundaries_without_false_positives(spark, tmp_path):
    for offset in range(100):
        (tmp_path / f"marked{offset}.txt").write_text(
            f"{'é' * 30}{'x' * offset}QuoteBarn{'y' * 150}"
        )
        (tmp_path / f"clean{offset}.txt").write_text(
            f"{'é' * 30}{' ' * offset}rapid = 3{'y' * 150}"
        )
    files_df = (
        FileSource(spark, str(tmp_path))
        .read(FOOTER)
        .withColumn("content", lit(None).cast("string"))
    )
    chunks_df = with_text_chunks(
        files_df, str(tmp_path), range_bytes=100, overlap_bytes=20
    ).cache()
    assert set(collect_rows(find_marker_hits(chunks_df))) == {
        (f"marked{offset}.txt", "content") for offset in range(100)
    }
    assert private_details(chunks_df).isEmpty()


def test_splits_long_line_into_bounded_chunks_across_partitions(spark, tmp_path):
    (tmp_path / "line.txt").write_text(
        "x" * (3 * folders.RANGE_BYTES - 4) + "quotebarn" + "x" * folders.RANGE_BYTES
    )
    chunks_df = with_text_chunks(
        FileSource(spark, str(tmp_path)).read(TEXT), str(tmp_path)
    ).dropna(subset="content")
    stats_df = chunks_df.selectExpr(
        "length(content)", "spark_partition_id()", "contains(content, 'quotebarn')"
    )
    sizes, partition_ids, hits = zip(*collect_rows(stats_df))
    assert (
        max(sizes) <= folders.RANGE_BYTES + folders.OVERLAP_BYTES
        and len(set(partition_ids)) > 1
        and sum(hits) == 1
    )
