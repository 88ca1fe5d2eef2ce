"""Python streaming data sources that detect new and modified files in a folder.

Spark's built-in file source reads each path only once, even if the file changes, skips names that start with an
underscore or a dot, and lists the entire tree on the driver. These sources emit every version of every file,
regardless of its name or modification time, and rely on Spark's state store to deduplicate the versions.

In a flat folder, files are hashed into buckets by name. The offset stores a checksum of each bucket's file names,
sizes and modification times, so it stays small and fits entirely in the checkpoint. Each micro-batch contains the
buckets whose checksum has changed.

A directory tree may be too large to list on one node. Each micro-batch distributes the top-level entries across
tasks, which list them and emit one checksum per entry. Only the files of entries with a new checksum are shuffled. A
large tree runs a micro-batch on every trigger, and a small one only when the checksum of all its files has changed.
"""

from __future__ import annotations

import time
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from operator import xor

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from barloom.sources.folders import (
    LISTING_SCHEMA,
    Record,
    compute_entry_checksums,
    list_files_recursive,
    listed,
    version_hash,
    walk,
)
from barloom.storage import locate, qualify_path

NUM_BUCKETS = 1024
# Listing this many files is faster than running an empty micro-batch.
SMALL_TREE_FILES = 20_000

Offset = dict[str, int]


class _FolderStreamReader(DataSourceStreamReader):
    def __init__(self, uri: str) -> None:
        self.uri = uri

    def _entries(self) -> tuple[list[fs.FileInfo], str]:
        """Return the folder's top-level entries and its path within the file system."""
        filesystem, root = locate(self.uri)
        return (
            filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True)),
            root,
        )

    def initialOffset(self) -> Offset:
        return {}


class _ChangeStreamReader(_FolderStreamReader):
    def _files(self) -> Iterator[tuple[str, Record]]:
        entries, root = self._entries()
        for entry in entries:
            if entry.is_file:
                yield str(zlib.crc32(entry.base_name.encode()) % NUM_BUCKETS), listed(
                    entry, root
                )

    def latestOffset(self) -> Offset:
        checksums = Counter()
        for bucket, file in self._files():
            checksums[bucket] ^= version_hash(file)
        return dict(sorted(checksums.items()))

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        # Use a single partition: reading any bucket lists the entire folder, so more tasks would only repeat the work.
        return [
            InputPartition(
                {
                    bucket
                    for bucket, checksum in end.items()
                    if start.get(bucket) != checksum
                }
            )
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            tuple(file.values())
            for bucket, file in self._files()
            if bucket in partition.value
        )


class _EntryStreamReader(_FolderStreamReader):
    def __init__(self, uri: str, small_files: int) -> None:
        super().__init__(uri)
        self.small_files = small_files
        self.is_large = False

    def latestOffset(self) -> Offset:
        if not self.is_large:
            (entries, root), (filesystem, _) = self._entries(), locate(self.uri)
            files = (
                file
                for entry in entries
                for file in walk(filesystem, root, entry.base_name)
            )
            hashes = [
                version_hash(file) for file in islice(files, self.small_files + 1)
            ]
            if len(hashes) <= self.small_files:
                return {"checksum": reduce(xor, hashes, 0)}
            self.is_large = True
        return {"looked_at": time.time_ns()}

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        return [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        entries, _ = self._entries()
        return ((entry.base_name,) for entry in entries)


class FolderChangesSource(DataSource):
    """Streaming source that emits the top-level files of ``folder`` whose bucket checksum has changed."""

    @classmethod
    def name(cls) -> str:
        return "folder_changes"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ChangeStreamReader(self.options["folder"])


class FolderEntriesSource(DataSource):
    """Streaming source that emits the top-level entry names of ``folder`` whenever the tree may have changed.

    Once the tree contains more than ``small_files`` files, the names are emitted on every trigger.
    """

    @classmethod
    def name(cls) -> str:
        return "folder_entries"

    def schema(self) -> str:
        return "path string"

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _EntryStreamReader(
            self.options["folder"], int(self.options["small_files"])
        )


def _open_stream(
    spark: SparkSession, source: type[DataSource], folder: str, **options: int
) -> DataFrame:
    spark.dataSource.register(source)
    # Without this, an availableNow run would stop after replaying an interrupted batch. Spark reads the setting from
    # the caller's session once the stream is running. It only affects sources that, like these, need the wrapper.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    return (
        spark.readStream.format(source.name())
        .options(folder=qualify_path(folder), **options)
        .load()
    )


def stream_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream with one ``LISTING_SCHEMA`` row per version of each top-level file in ``folder``."""
    return _open_stream(spark, FolderChangesSource, folder).dropDuplicates()


def stream_file_versions_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``stream_file_versions``, but recursive. A large tree with no changes produces empty micro-batches."""
    entries = _open_stream(
        spark, FolderEntriesSource, folder, small_files=SMALL_TREE_FILES
    )
    return list_files_recursive(
        compute_entry_checksums(entries, folder).dropDuplicates(), folder
    ).dropDuplicates()
