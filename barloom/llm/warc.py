"""Write and read indexed web archives (WARC).

The writer produces ``.warc.gz`` files and a Parquet index with the file, offset, length, URL and digest of each
record. The reader takes any subset of index rows, sorts them, coalesces nearby records into byte ranges, and fetches
each range with one request. Selective reads therefore avoid a full scan, and a large file is read by many tasks in
parallel.

Every task attempt writes uniquely named files, and only the index, which Spark commits, determines which files
belong to the archive. At worst, a lost executor leaves an orphan file that no index row references.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from barloom.llm.arrays import chunk_slices
from barloom.llm.frames import deduplicate_by_id, stored
from barloom.llm.warc_format import (
    RESPONSE,
    REVISIT,
    Capture,
    compute_digest,
    build_warcinfo_record,
    build_page_record,
    parse_page_record,
    encode_target_uri,
)
from barloom.session import broadcast_if_small, get_file_parallelism
from barloom.storage import temp_sibling_path, exists, locate, qualify_path

# Approximate maximum size of the pages in one file, before compression.
FILE_BYTES = 2 << 30
# Approximate maximum size of one range request, and the largest gap between records that it may span.
RANGE_BYTES, GAP_BYTES = 1 << 20, 64 << 10

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
INDEX_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORDS_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])


class Location(NamedTuple):
    file: str
    offset: int
    length: int


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _assign_chunks_to_files(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split pages into small chunks and yield each with the index of its output file within the task."""
    total_bytes = 0
    for batch in batches:
        for row_slice in chunk_slices(batch["payload"], min(file_bytes, RANGE_BYTES)):
            yield total_bytes // file_bytes, batch[row_slice]
            total_bytes += batch[row_slice].nbytes


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    date: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one record per page, plus the index, to a new archive in ``archive_dir``. ``date`` is the capture time.

    The payload is ``html`` encoded as UTF-8, or empty if it is null. Among pages with identical payloads, the one with
    the largest ``page_id`` is stored as a response and the others as revisits of it. A null or empty ``url`` becomes
    ``about:blank``. Rows with a null ``page_id`` are dropped, duplicate ids keep the smallest ``html``, and other
    columns are ignored. Pages are never split across records, and empty input produces an empty index.
    """
    if exists(f"{archive_dir}/index"):
        raise FileExistsError(f"{archive_dir} holds an archive already")
    uri = qualify_path(archive_dir)
    crawl_id = uuid.uuid4().hex
    warc_date = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_chunk(
        chunk: pa.RecordBatch, file_name: str, stream: pa.NativeFile
    ) -> Iterator[tuple]:
        for page_id, url, payload, refers_to, original_url in zip(
            *(column.to_pylist() for column in chunk.columns)
        ):
            record_type = RESPONSE if refers_to is None else REVISIT
            page = Capture(
                page_id,
                encode_target_uri(url),
                record_type,
                refers_to,
                compute_digest(payload),
                payload,
            )
            offset = stream.tell()
            yield *page[:-1], file_name, offset, stream.write(
                build_page_record(crawl_id, warc_date, page, original_url)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = locate(uri)
        fs.create_dir(root)
        for _, chunks in groupby(
            _assign_chunks_to_files(batches, file_bytes), lambda pair: pair[0]
        ):
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            temp_path = temp_sibling_path(f"{root}/{file_name}")
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=RANGE_BYTES
            ) as stream:
                stream.write(build_warcinfo_record(crawl_id, warc_date, file_name))
                for _, chunk in chunks:
                    yield _to_record_batch(
                        list(write_chunk(chunk, file_name, stream)), INDEX_SCHEMA
                    )
            fs.move(temp_path, f"{root}/{file_name}")

    pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    pages = pages.selectExpr(
        "*", "binary(nvl(html, '')) AS payload", "unhex(sha2(payload, 256)) AS content"
    )
    by_hash = pages.groupBy("content").agg(
        expr("max(struct(page_id, url)) AS original"), expr("count(*) AS copies")
    )
    originals = broadcast_if_small(
        stored(by_hash.where("copies > 1").drop("copies"), "revisited")
    )
    records = pages.join(originals, "content", "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "nullif(original.page_id, page_id) AS refers_to",
        "original.url AS original_url",
    )
    records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{uri}/index", compression="zstd"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index of the archive in ``archive_dir``: one row per page, with schema ``INDEX_SCHEMA``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def coalesce_locations(
    locations: Iterable[Location], gap_bytes: int, range_bytes: int
) -> Iterator[list[Location]]:
    """Group sorted ``locations`` so that each group can be fetched with a single range request."""
    group: list[Location] = []
    for location in locations:
        if group and (
            location.file != group[0].file
            or location.offset - (group[-1].offset + group[-1].length) > gap_bytes
            or location.offset - group[0].offset >= range_bytes
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def read_records(
    index_df: DataFrame,
    archive_dir: str,
    gap_bytes: int = GAP_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the records referenced by the rows of ``index_df`` and parse them into ``RECORDS_SCHEMA``.

    Revisits have a null ``payload``. Duplicate index rows are read once, and rows without a location are ignored.
    A checksum, length or digest mismatch fails the job.
    """
    uri = qualify_path(archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = locate(uri)
        locations = (Location(**row) for batch in batches for row in batch.to_pylist())
        for name, groups in groupby(
            coalesce_locations(locations, gap_bytes, range_bytes),
            lambda group: group[0].file,
        ):
            with fs.open_input_file(f"{root}/{name}") as file:
                for group in groups:
                    start = group[0].offset
                    content = file.read_at(
                        group[-1].offset + group[-1].length - start, start
                    )
                    members = (
                        content[offset - start : offset - start + length]
                        for _, offset, length in group
                    )
                    try:
                        records = list(map(parse_page_record, members))
                    except (
                        EOFError,
                        KeyError,
                        OSError,
                        ValueError,
                        zlib.error,
                    ) as error:
                        raise ValueError(
                            f"{name} is damaged after byte {start}: {error}"
                        ) from error
                    yield _to_record_batch(records, RECORDS_SCHEMA)

    return (
        index_df.selectExpr(
            "file", "offset", "length", f"offset div {int(range_bytes)} AS stretch"
        )
        .dropna()
        .repartition(get_file_parallelism(index_df.sparkSession), "file", "stretch")
        .distinct()
        .drop("stretch")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))
    )
