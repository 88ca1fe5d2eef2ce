import gzip
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from barloom.llm.warc import (
    Location,
    coalesce_locations,
    read_index,
    read_records,
    write_archive,
)
from tests.llm.support import prose, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"
EMPTY_DIGEST = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_nearby_records_are_coalesced_into_one_range_request():
    offsets = [
        ("a", 0),
        ("a", 10),
        ("a", 25),
        ("a", 50),
        ("b", 60),
        *(("c", start) for start in range(0, 60, 10)),
    ]
    groups = coalesce_locations(
        (Location(name, offset, 10) for name, offset in offsets),
        gap_bytes=5,
        range_bytes=40,
    )
    assert [[loc.offset for loc in group] for group in groups] == [
        [0, 10, 25],
        [50],
        [60],
        [0, 10, 20, 30],
        [40, 50],
    ]


def test_edge_case_pages_round_trip(spark, folder):
    # A payload and a URL crafted to look like WARC record headers.
    spoofed = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    long_text = prose(random.Random(0), 300_000)
    rows = [
        (1, "http://a/", "same"),
        (9, "http://b/", "same"),
        (4, None, "same"),
        (-2, "", None),
        (3, "http://c/", ""),
    ]
    rows += [
        (5, "http://d/é x\r\nWARC-Type: x", spoofed),
        (6, "http://e/", long_text),
        (None, "http://f/", "no id"),
    ]
    pages = spark.createDataFrame(
        [*rows, rows[0], (6, "http://e/", None)], PAGES_SCHEMA
    ).withColumn("payload", lit(1))
    write_archive(pages, folder)
    records = read_records(read_index(spark, folder), folder)
    assert collect_rows(records.drop("payload_digest")) == [
        (-2, "about:blank", "revisit", 3, None),
        (1, "http://a/", "revisit", 9, None),
        (3, "http://c/", "response", None, b""),
        (4, "about:blank", "revisit", 9, None),
        (
            5,
            "http://d/%C3%A9%20x%0D%0AWARC-Type:%20x",
            "response",
            None,
            spoofed.encode(),
        ),
        (6, "http://e/", "response", None, long_text.encode()),
        (9, "http://b/", "response", None, b"same"),
    ]
    assert collect_rows(
        records.where(col("payload_digest") == EMPTY_DIGEST), "page_id"
    ) == [(-2,), (3,)]
    with pytest.raises(FileExistsError):
        write_archive(pages, folder)


def test_filtered_index_reads_only_selected_records(spark, tmp_path):
    rng, folder = random.Random(1), str(tmp_path)
    rows = [(n, f"http://example.org/{n}", prose(rng, 100)) for n in range(60)]
    date = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    write_archive(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1),
        folder,
        date,
        file_bytes=15_000,
    )
    index = read_index(spark, folder)
    assert len(list(tmp_path.glob("*.warc.gz"))) > 2

    entry = index.where("page_id = 7").first()
    content = bytearray((tmp_path / entry.file).read_bytes())
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    record = gzip.decompress(
        content[entry.offset : entry.offset + entry.length]
    ).decode()
    assert (
        "\r\nWARC-Date: 2025-01-02T03:04:05Z\r\nWARC-Target-URI: http://example.org/7\r\n"
        in record
    )
    assert record.endswith(f"\r\n\r\n{rows[7][2]}\r\n\r\n")

    content[entry.offset + entry.length // 2] ^= 0xFF
    (tmp_path / entry.file).write_bytes(content)
    even_index = index.where("page_id % 2 = 0")
    expected = sorted(((n, html.encode()) for n, _, html in rows[::2]), key=repr)
    assert (
        collect_rows(
            read_records(even_index.union(even_index), folder), "page_id", "payload"
        )
        == expected
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_records(index, folder).collect()


def test_empty_input_writes_empty_archive(spark, folder):
    write_archive(spark.createDataFrame([], PAGES_SCHEMA), folder)
    assert read_records(read_index(spark, folder), folder).isEmpty()
