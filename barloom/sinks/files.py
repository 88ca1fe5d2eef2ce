"""Writers for files that need exact names.

Readers of a store look up raw files, receipts and responses by name, but Spark's built-in writers cannot control
file names. Here Spark shuffles and sorts rows by ``path``, and each task streams its rows out through Arrow.

Writes use a two-phase commit. Tasks first write hidden staged files (the ``draft`` column), which are renamed into
place only after all tasks succeed. As a result, readers never see a partial file, a job can overwrite its own input
files, and a retried task, or a zombie task on a lost executor, leaves at most an orphaned staged file.
"""

from __future__ import annotations

import posixpath
import shutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from barloom.session import repartition_by_path, materialize
from barloom.storage import temp_sibling_path, locate, qualify_path

ROW_GROUP_ROWS = 250_000
STAGED_FILES_SCHEMA = "path string, draft string"
# Paths share long prefixes, so sorting by the path hash first is much faster.
FILE_KEY = ["path_hash", "path"]

# Writes the rows of one file to an open stream.
Encoder = Callable[[Iterator[pa.RecordBatch], pa.NativeFile], None]


def parquet_encoder(
    schema: pa.Schema,
    footer_metadata: Mapping[str, str] | None = None,
    **options: object,
) -> Encoder:
    """Return an encoder for zstd-compressed Parquet with statistics. It buffers at most one row group in memory."""

    def encode(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
        with pq.ParquetWriter(
            stream, schema, compression="zstd", store_schema=False, **options
        ) as writer:
            buffered: list[pa.RecordBatch] = []
            for batch in batches:
                buffered.append(
                    pa.RecordBatch.from_arrays(
                        batch.select(schema.names).columns, schema=schema
                    )
                )
                if sum(map(len, buffered)) > ROW_GROUP_ROWS:
                    table = pa.Table.from_batches(buffered)
                    writer.write_table(table.slice(0, ROW_GROUP_ROWS))
                    buffered = table.slice(ROW_GROUP_ROWS).to_batches()
            writer.write_table(
                pa.Table.from_batches(buffered, schema), row_group_size=ROW_GROUP_ROWS
            )
            if footer_metadata:
                writer.add_key_value_metadata(footer_metadata)

    return encode


def text_encoder(header: str | None = None, end: str = "\n") -> Encoder:
    """Return an encoder that writes the ``text`` column as UTF-8, with ``end`` after the header and each row."""

    def encode(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
        if header is not None:
            stream.write(f"{header}{end}".encode())
        for batch in batches:
            stream.write(
                "".join(line + end for line in batch["text"].to_pylist()).encode()
            )

    return encode


def skip_placeholder_rows(encoder: Encoder, marker_col: str) -> Encoder:
    """Wrap ``encoder`` to skip rows where ``marker_col`` is null. Such rows only ensure that their file is created."""
    return lambda batches, stream: encoder(
        (batch.filter(batch[marker_col].is_valid()) for batch in batches), stream
    )


def _split_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Split batches into one group per path. Rows with the same path must be contiguous."""

    def iter_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            path_runs = pc.run_end_encode(batch["path"])
            start = 0
            for path, stop in zip(
                path_runs.values.to_pylist(), path_runs.run_ends.to_pylist()
            ):
                yield path, batch.slice(start, stop - start)
                start = stop

    return (
        (path, map(itemgetter(1), group))
        for path, group in groupby(iter_slices(), itemgetter(0))
    )


def _with_file_key(df: DataFrame) -> DataFrame:
    return df.withColumn(FILE_KEY[0], xxhash64("path"))


def repartition_by_file(df: DataFrame) -> DataFrame:
    """Shuffle each file's rows into a single partition and add ``FILE_KEY``. No-op if ``FILE_KEY`` is present."""
    return df if FILE_KEY[0] in df.columns else _with_file_key(df.repartition("path"))


def _make_cached_mkdir(filesystem: fs.FileSystem) -> Callable[[str], None]:
    """Return a cached ``create_dir`` for one task, avoiding a storage request per file when files share a directory."""
    return lru_cache(maxsize=64)(filesystem.create_dir)


def _write_staged_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    staging_dir: str | None = None,
) -> Iterator[tuple[str, str]]:
    """Write a task's staged files, yielding ``(path, staged_path)`` as soon as each one is complete."""
    filesystem, root = locate(uri)
    mkdir = _make_cached_mkdir(filesystem)
    for path, file_batches in _split_by_path(batches):
        staged_path = temp_sibling_path(f"{staging_dir}/" if staging_dir else path)
        mkdir(posixpath.dirname(f"{root}/{staged_path}"))
        with filesystem.open_output_stream(
            f"{root}/{staged_path}", buffer_size=1 << 16
        ) as stream:
            encoder(file_batches, stream)
        yield path, staged_path


def stage_files(
    df: DataFrame,
    output_dir: str,
    encoder: Encoder,
    order: Sequence[Column | str] = (),
    staging_dir: str | None = None,
) -> DataFrame:
    """Return a lazy DataFrame that writes and lists one staged file per ``path`` (relative to ``output_dir``).

    Materialize it so the write runs once. Files are staged next to their targets, or in the subdirectory
    ``staging_dir`` if given.
    """
    uri = qualify_path(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if staged_files := [
            {"path": path, "draft": staged_path}
            for path, staged_path in _write_staged_files(
                batches, uri, encoder, staging_dir
            )
        ]:
            yield pa.RecordBatch.from_pylist(staged_files)

    return (
        repartition_by_file(df)
        .sortWithinPartitions(*FILE_KEY, *order)
        .mapInArrow(write_partition, STAGED_FILES_SCHEMA)
    )


def commit_drafts(staged_df: DataFrame, output_dir: str) -> None:
    """Rename the files in a materialized ``stage_files`` result into place. Idempotent, including partial retries."""
    uri = qualify_path(output_dir)

    def commit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = locate(uri)
        mkdir = _make_cached_mkdir(filesystem)
        for batch in batches:
            for row in batch.to_pylist():
                staged_path = f"{root}/{row['draft']}"
                target_path = f"{root}/{row['path']}"
                if filesystem.get_file_info(staged_path).is_file:
                    mkdir(posixpath.dirname(target_path))
                    filesystem.move(staged_path, target_path)
                elif not filesystem.get_file_info(target_path).is_file:
                    raise FileNotFoundError(
                        f"{staged_path} is gone; do all executors share {uri}?"
                    )
            yield batch

    staged_df.mapInArrow(commit_partition, STAGED_FILES_SCHEMA).write.format(
        "noop"
    ).mode("append").save()


def write_files(
    df: DataFrame, output_dir: str, encoder: Encoder, order: Sequence[Column | str] = ()
) -> None:
    """Write one file per ``path`` under ``output_dir``, with rows sorted by ``order``."""
    commit_drafts(materialize(stage_files(df, output_dir, encoder, order)), output_dir)


def _forward_fill_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Forward-fill null ``path`` values, including across batch boundaries."""
    last_path = pa.scalar(None, pa.string())
    for batch in filter(len, batches):
        paths = pc.fill_null_forward(batch["path"]).fill_null(last_path)
        last_path = paths[-1]
        yield batch.set_column(batch.schema.get_field_index("path"), "path", paths)


def fill_folder(df: DataFrame, output_dir: str, encoder: Encoder) -> int:
    """Write files to a new ``output_dir`` in a single job and return the file count.

    The directory must not be read until the job completes. Each file's rows must be contiguous within one partition,
    and only the first row needs a ``path``. Each task renames its own staged files, so there is no separate commit
    phase, and a task retry only replaces complete files with identical ones.
    """
    uri = qualify_path(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = locate(uri)
        file_count = 0
        for file_count, (path, staged_path) in enumerate(
            _write_staged_files(_forward_fill_paths(batches), uri, encoder), 1
        ):
            filesystem.move(f"{root}/{staged_path}", f"{root}/{path}")
        yield pa.RecordBatch.from_pydict({"files": [file_count]})

    return sum(
        row.files for row in df.mapInArrow(write_partition, "files bigint").collect()
    )


def write_documents(documents_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``text`` verbatim to its own ``path`` under ``output_dir``."""
    write_files(
        _with_file_key(repartition_by_path(documents_df.select("path", "text"))),
        output_dir,
        text_encoder(end=""),
    )


def copy_files(files_df: DataFrame, source_dir: str, output_dir: str) -> None:
    """Copy each ``source`` under ``source_dir``, byte for byte, to its ``path`` under ``output_dir``."""
    source_uri = qualify_path(source_dir)

    def copy_file(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
        filesystem, root = locate(source_uri)
        with filesystem.open_input_file(
            f"{root}/{next(batches)['source'][0].as_py()}"
        ) as source_file:
            shutil.copyfileobj(source_file, stream, 1 << 20)

    write_files(
        _with_file_key(repartition_by_path(files_df.select("path", "source"))),
        output_dir,
        copy_file,
    )
