"""List and read the files in a folder on the executors, exposing them as a DataFrame.

Spark's file sources skip names that start with an underscore, such as receipts, and don't expose Parquet footers.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cache, reduce
from operator import xor
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    substr,
    substring_index,
    url_decode,
    when,
)

from barloom.functions.paths import VERSION_NAME_PATTERN
from barloom.functions.text import any_rule_matches
from barloom.operators.leaks import MARKER_SCAN_BYTES
from barloom.schemas import ARRIVAL_SCHEMA, to_arrow_schema
from barloom.session import (
    repartition_by_path,
    get_file_parallelism,
    temporary_settings,
)
from barloom.sinks.editions import LATEST_POINTER_FILE
from barloom.storage import locate, qualify_path

# Metadata available from a listing, without opening the file. Timestamps are in UTC.
LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"

# Details that require opening the file: the footer of a Parquet file, and the text or digest of any other file.
FOOTER, TEXT, DIGEST = "footer", "text", "digest"
_FACT_COLUMNS = {
    FOOTER: (
        "column_names array<string>, footer_meta string, column_types array<string>, file_rows bigint, "
        "largest_row_group bigint"
    ),
    TEXT: "content string",
    DIGEST: "digest string",
}

# Text files too large for a single value are read in byte ranges of this size, each extended by the overlap.
RANGE_BYTES, OVERLAP_BYTES = 8 << 20, 64 << 10

_ENTRY_SCHEMA = f"{LISTING_SCHEMA}, is_folder boolean"
# A task lists breadth-first until it has seen this many entries, then the remaining folders are redistributed across
# tasks. This happens twice.
_TOP_ENTRIES = 1_000
_BATCH_ROWS = 10_000
_BATCH_CHARACTERS = 8 << 20

Record = dict[str, Any]


def _flat_map_paths(
    paths: DataFrame, folder: str, map_fn: Callable[..., Iterator[Record]], columns: str
) -> DataFrame:
    """Apply ``map_fn(system, root, **row)`` to each row and emit the resulting records in size-limited batches."""
    uri = qualify_path(folder)
    schema = to_arrow_schema(columns)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(uri)
        records, num_chars = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for record in map_fn(system, root, **row):
                records.append(record)
                num_chars += len(record.get("content", ""))
                if len(records) == _BATCH_ROWS or num_chars > _BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, num_chars = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return paths.mapInArrow(map_batches, columns)


def _modified_at(info: fs.FileInfo) -> dt.datetime:
    return info.mtime.astimezone(dt.timezone.utc).replace(tzinfo=None)


def listed(info: fs.FileInfo, root: str) -> Record:
    """Convert file info to a ``LISTING_SCHEMA`` record with a path relative to ``root``."""
    return {
        "path": info.path[len(root) + 1 :],
        "size_bytes": info.size,
        "modified_at": _modified_at(info),
    }


def _entries(
    system: fs.FileSystem,
    root: str,
    path: str,
    recursive: bool,
    editions: frozenset[str] | None,
) -> Iterator[Record]:
    @cache
    def is_current(edition: str) -> bool:
        pointer_path = posixpath.join(
            root, posixpath.dirname(edition), LATEST_POINTER_FILE
        )
        if edition in editions or not system.get_file_info(pointer_path).is_file:
            return edition in editions
        with system.open_input_file(pointer_path) as stream:
            return stream.read().decode().strip() == posixpath.basename(edition)

    selector = fs.FileSelector(
        f"{root}/{path}".rstrip("/"), allow_not_found=True, recursive=recursive
    )
    for info in system.get_file_info(selector):
        entry = (
            listed(info, root)
            if info.is_file
            else {"path": info.path[len(root) + 1 :], "is_folder": True}
        )
        dir_path = posixpath.dirname(entry["path"]) if info.is_file else entry["path"]
        edition_match = editions is not None and re.match(
            f"(?s)(.*?{VERSION_NAME_PATTERN})/", f"{dir_path}/"
        )
        if info.type != fs.FileType.Unknown and (
            not edition_match or is_current(edition_match[1])
        ):
            yield entry


@dataclass(frozen=True)
class FileSource:
    """The files under ``root``, keyed by relative ``path``. Filters are pushed down to minimize I/O.

    ``under`` and ``current`` prune folders from the listing, ``among`` replaces the listing with direct path lookups,
    ``where`` is applied before any file is opened, and ``read`` opens files only for the requested details.
    """

    spark: SparkSession
    root: str
    folders: tuple[str, ...] = ("",)
    paths: DataFrame | None = None
    editions: frozenset[str] | None = None
    conditions: tuple[Column, ...] = ()

    def under(self, *folders: str) -> FileSource:
        """Restrict the source to ``folders``, which must not contain one another. Missing folders are ignored."""
        return replace(self, folders=folders)

    def among(self, paths: DataFrame | None) -> FileSource:
        """Restrict the source to files whose ``path`` is in ``paths``, if provided."""
        return replace(self, paths=paths)

    def current(self, editions: Iterable[str] = ()) -> FileSource:
        """Exclude editions from the listing, except those at the given paths or referenced by a ``LATEST`` file."""
        return replace(self, editions=frozenset(editions))

    def where(self, condition: Column) -> FileSource:
        """Filter the files by a ``condition`` on the ``LISTING_SCHEMA`` columns."""
        return replace(self, conditions=(*self.conditions, condition))

    def read(self, *details: str) -> DataFrame:
        """Return each file's ``LISTING_SCHEMA`` columns and any requested ``details`` (see ``describe_files``)."""
        if self.paths is None:
            files = self._listing()
        else:
            in_folders = any_rule_matches(
                col("path").startswith(posixpath.join(folder, ""))
                for folder in self.folders
            )
            files = describe_files(self.paths.where(in_folders), self.root)
        files = reduce(DataFrame.where, self.conditions, files)
        return describe_files(files, self.root, *details) if details else files

    def _listing(self) -> DataFrame:
        editions = self.editions

        def list_breadth_first(
            system: fs.FileSystem, root: str, path: str
        ) -> Iterator[Record]:
            queue, num_entries = deque([path]), 0
            while queue and num_entries < _TOP_ENTRIES:
                for entry in _entries(system, root, queue.popleft(), False, editions):
                    num_entries += 1
                    if "is_folder" in entry:
                        queue.append(entry["path"])
                    else:
                        yield entry
            yield from ({"path": folder, "is_folder": True} for folder in queue)

        def expand_partially(
            system: fs.FileSystem, root: str, **entry: Any
        ) -> Iterator[Record]:
            yield from (
                list_breadth_first(system, root, entry["path"])
                if entry["is_folder"]
                else [entry]
            )

        def expand_fully(
            system: fs.FileSystem, root: str, **entry: Any
        ) -> Iterator[Record]:
            yield from (
                _entries(system, root, entry["path"], True, editions)
                if entry["is_folder"]
                else [entry]
            )

        # Start from an RDD so the size is unknown. Otherwise Spark estimates every listing as tiny and broadcasts it.
        seed_rdd = self.spark.sparkContext.parallelize(
            [(folder,) for folder in self.folders], 1
        )
        first_pass = _flat_map_paths(
            self.spark.createDataFrame(seed_rdd, "path string"),
            self.root,
            list_breadth_first,
            _ENTRY_SCHEMA,
        )
        # The first pass stops at one large folder, such as a market's. Its siblings are as large, so split those too.
        second_pass = _flat_map_paths(
            repartition_by_path(first_pass), self.root, expand_partially, _ENTRY_SCHEMA
        )
        entries = _flat_map_paths(
            repartition_by_path(second_pass), self.root, expand_fully, _ENTRY_SCHEMA
        )
        return entries.where("is_folder IS NULL").drop("is_folder")


def version_hash(file: Record) -> int:
    """Return a 60-bit hash of the path, size and modification time in a record from ``listed``."""
    return int(
        hashlib.sha256("/".join(map(str, file.values())).encode()).hexdigest()[:15], 16
    )


def walk(system: fs.FileSystem, root: str, path: str) -> Iterator[Record]:
    """Yield a ``LISTING_SCHEMA`` record for each file at or below ``path``, which is relative to ``root``."""
    entry = system.get_file_info(f"{root}/{path}")
    selector = fs.FileSelector(entry.path, allow_not_found=True, recursive=True)
    infos = (
        system.get_file_info(selector)
        if entry.type == fs.FileType.Directory
        else [entry]
    )
    return (listed(info, root) for info in infos if info.is_file)


def list_files_recursive(entries: DataFrame, folder: str) -> DataFrame:
    """Return ``LISTING_SCHEMA`` rows for the files at or below each ``path`` in ``folder``, without repartitioning."""
    return _flat_map_paths(entries.select("path"), folder, walk, LISTING_SCHEMA)


def compute_entry_checksums(entries: DataFrame, folder: str) -> DataFrame:
    """Compute a ``checksum`` per ``path`` in ``folder`` from the names, sizes and mtimes of files at or below it."""

    def compute_checksum(
        system: fs.FileSystem, root: str, path: str
    ) -> Iterator[Record]:
        yield {
            "path": path,
            "checksum": reduce(xor, map(version_hash, walk(system, root, path)), 0),
        }

    return _flat_map_paths(
        repartition_by_path(entries.select("path")),
        folder,
        compute_checksum,
        "path string, checksum bigint",
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the listing parallelism of Spark's built-in readers, which default to one task per folder."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_file_parallelism(spark)
        )
    }
    return temporary_settings(spark, settings)


def relative_input_path(root: str) -> Column:
    """Return the path of each row's input file relative to ``root``. Requires a scan by a built-in Spark reader."""
    uri = col("_metadata.file_path")
    path = substr(
        uri, length(substring_index(uri, "/", qualify_path(root).count("/") + 1)) + 2
    )
    return when(
        path.contains("%"), url_decode(F.replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def _footer(file: pa.NativeFile) -> Record:
    try:
        footer = pq.read_metadata(file)
    except pa.ArrowInvalid:
        return {}
    schema = footer.schema.to_arrow_schema()
    return {
        "column_names": schema.names,
        "column_types": [str(dtype) for dtype in schema.types],
        "footer_meta": b" ".join(
            b" ".join(item) for item in (footer.metadata or {}).items()
        ).decode(errors="replace"),
        "file_rows": footer.num_rows,
        "largest_row_group": max(
            (footer.row_group(i).num_rows for i in range(footer.num_row_groups)),
            default=0,
        ),
    }


def _read_text_content(file: pa.NativeFile) -> Record:
    return (
        {"content": file.read().decode("utf-8-sig", errors="replace")}
        if file.size() <= MARKER_SCAN_BYTES
        else {}
    )


def _digest(file: pa.NativeFile) -> Record:
    digest = hashlib.sha256()
    while chunk := file.read(1 << 16):
        digest.update(chunk)
    return {"digest": digest.hexdigest()}


def describe_files(
    paths: DataFrame, folder: str, *details: str, opened: Column | bool = True
) -> DataFrame:
    """Return the ``LISTING_SCHEMA`` columns and requested ``details`` for the ``paths`` that exist under ``folder``.

    For Parquet files, ``FOOTER`` adds ``column_names``, ``column_types``, ``footer_meta``, ``file_rows`` and
    ``largest_row_group``, all null if the footer is corrupt. For other files, ``TEXT`` adds ``content``, unless the
    file is too large for a single value (see ``with_text_chunks``), and ``DIGEST`` adds a ``digest`` of the whole file.
    A file is opened only if a requested detail applies to it and it satisfies the ``opened`` condition.
    """
    parquet_readers = [_footer] if FOOTER in details else []
    other_readers = [
        reader
        for detail, reader in ((TEXT, _read_text_content), (DIGEST, _digest))
        if detail in details
    ]

    def describe_file(
        system: fs.FileSystem, root: str, path: str, is_opened: bool
    ) -> Iterator[Record]:
        if (info := system.get_file_info(f"{root}/{path}")).is_file:
            record = listed(info, root)
            readers = (
                parquet_readers if path.lower().endswith(".parquet") else other_readers
            )
            for reader in readers if is_opened else ():
                with system.open_input_file(info.path) as file:
                    record |= reader(file)
            yield record

    columns = ", ".join(
        [LISTING_SCHEMA, *(_FACT_COLUMNS[detail] for detail in details)]
    )
    return _flat_map_paths(
        repartition_by_path(paths.select("path", lit(opened).alias("is_opened"))),
        folder,
        describe_file,
        columns,
    )


def with_text_chunks(
    files: DataFrame,
    folder: str,
    range_bytes: int = RANGE_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Append a ``path`` and ``content`` row to ``files`` for each chunk of any file too large to be read as ``TEXT``.

    Chunks are byte ranges distributed across tasks, so neither file size nor line length is a constraint.
    Any string up to half the overlap in length appears intact in at least one chunk.
    """
    # Skip a leading partial word or character, which could be mistaken for a whole word. The previous chunk covers it.
    partial_word_pattern = re.compile(
        rb"[A-Za-z\x80-\xbf]{0,%d}" % (overlap_bytes // 2)
    )

    def read_range(
        system: fs.FileSystem, root: str, path: str, start: int
    ) -> Iterator[Record]:
        with system.open_input_file(f"{root}/{path}") as file:
            data = file.read_at(range_bytes + overlap_bytes, start)
        yield {
            "path": path,
            "content": data[start and partial_word_pattern.match(data).end() :].decode(
                errors="replace"
            ),
        }

    large_text_files = files.where(
        "content IS NULL AND size_bytes > 0 AND NOT endswith(lower(path), '.parquet')"
    )
    ranges = large_text_files.selectExpr(
        "path", f"explode(sequence(0L, size_bytes - 1, {range_bytes}L)) AS start"
    )
    ranges = ranges.repartition(
        get_file_parallelism(files.sparkSession), "path", "start"
    )
    chunks = _flat_map_paths(ranges, folder, read_range, "path string, content string")
    return files.unionByName(chunks, allowMissingColumns=True)


def _cast_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
    """Cast a column to the type of ``field``, truncating fractions. Return nulls if the column is missing."""
    if field.name not in batch.schema.names:
        return pa.nulls(len(batch), field.type)
    values = batch[field.name]
    if pa.types.is_floating(values.type) and pa.types.is_integer(field.type):
        values = pc.if_else(pc.is_finite(values), values, None)
    return values.cast(field.type, safe=False)


def convert_parquet_files(paths: DataFrame, folder: str, columns: str) -> DataFrame:
    """Read ``columns`` and ``ARRIVAL_ORDER`` from files whose names or types Spark's reader doesn't support.

    If any value in a file fails to cast, ``columns`` are null in all of its rows, so they fail downstream validation.
    """
    uri = qualify_path(folder)
    output_ddl = f"{columns}, {ARRIVAL_SCHEMA}"
    data_schema = to_arrow_schema(columns)
    output_schema = to_arrow_schema(output_ddl)

    def cast_batches(
        file: pq.ParquetFile, column_names: list[str]
    ) -> Iterator[list[pa.Array]]:
        for batch in file.iter_batches(columns=column_names, use_threads=False):
            yield [_cast_column(batch, field) for field in data_schema]

    def read_file(
        system: fs.FileSystem, info: fs.FileInfo, path: str
    ) -> Iterator[pa.RecordBatch]:
        with system.open_input_file(info.path) as stream:
            file, column_names, row_no = pq.ParquetFile(stream), data_schema.names, 0
            try:
                deque(cast_batches(file, column_names), maxlen=0)
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
                column_names = []
            for arrays in cast_batches(file, column_names):
                num_rows = len(arrays[0])
                lineage = (
                    pa.repeat(path, num_rows),
                    np.arange(row_no, row_no + num_rows),
                    pa.repeat(_modified_at(info), num_rows),
                )
                yield pa.record_batch([*arrays, *lineage], schema=output_schema)
                row_no += num_rows

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = locate(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if (info := system.get_file_info(f"{root}/{path}")).is_file:
                yield from read_file(system, info, path)

    return repartition_by_path(paths.select("path")).mapInArrow(
        read_partition, output_ddl
    )
