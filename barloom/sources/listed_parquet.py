"""Read Parquet files from a DataFrame of paths when there are too many for Spark's built-in reader.

The built-in reader collects every path on the driver, resolves them in time quadratic in the number of partition
folders, and adds milliseconds of setup per file. Here, each path stays in the task that opens the file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, lit

from barloom.schemas import to_arrow_schema
from barloom.storage import locate, qualify_path

# Maximum number of files to pass to Spark's built-in reader.
FEW_FILES = 2_000
# Files are split into byte ranges of this size. A row group belongs to the range in which it starts.
RANGE_BYTES = 1 << 20
_BATCH_ROWS = 50_000


def exceeds_file_threshold(files: int) -> bool:
    """Return whether the file count is high enough to read with ``with_file_rows``."""
    return files > FEW_FILES


def _conform_to_schema(rows: pa.Table, schema: pa.Schema) -> pa.Table:
    """Cast ``rows`` to ``schema``. As in Spark's reader, names are case-insensitive and missing columns are null."""
    columns_by_name = dict(zip(map(str.lower, rows.column_names), rows.columns))
    return pa.table(
        [
            columns_by_name.get(field.name, pa.nulls(len(rows))).cast(field.type)
            for field in schema
        ],
        schema=schema,
    )


def _read_row_groups(
    file: pa.NativeFile, start: int, stop: int, column_names: list[str]
) -> Iterator[pa.Table]:
    """Read the given columns of the row groups that start in a byte range, adding the row's file index, ``row_no``."""
    is_whole_file = start == 0 and file.size() <= stop
    reader = pq.ParquetFile(
        pa.BufferReader(file.read_buffer()) if is_whole_file else file
    )
    row_offset = 0
    columns = [
        name for name in reader.schema_arrow.names if name.lower() in column_names
    ]
    for index in range(reader.num_row_groups):
        row_group = reader.metadata.row_group(index)
        if start <= row_group.column(0).data_page_offset < stop:
            rows = reader.read_row_group(index, columns, use_threads=False)
            yield rows.append_column(
                "row_no",
                pa.array(np.arange(row_offset, row_offset + len(rows), dtype=np.int64)),
            )
        row_offset += row_group.num_rows


def _to_list_arrays(
    ranges: Iterable[list[pa.Table]], schema: pa.Schema
) -> Iterator[pa.Array]:
    """Yield list arrays with one list of rows per byte range, flushing once ``_BATCH_ROWS`` rows are buffered."""

    def build_list_array() -> pa.Array:
        tables = (
            pa.concat_tables(row_groups)
            for _, row_groups in groupby(buffer, attrgetter("schema"))
        )
        rows = pa.concat_tables(
            [
                schema.empty_table(),
                *(_conform_to_schema(table, schema) for table in tables),
            ]
        )
        values = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in rows.columns], fields=schema
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

    buffer, offsets = [], [0]
    for row_groups in ranges:
        buffer += row_groups
        offsets.append(offsets[-1] + sum(map(len, row_groups)))
        if offsets[-1] >= _BATCH_ROWS:
            yield build_list_array()
            buffer, offsets = [], [0]
    if len(offsets) > 1:
        yield build_list_array()


def with_file_rows(
    files: DataFrame, folder: str, columns: str, timestamp_col: str | None = None
) -> DataFrame:
    """Explode ``files`` into one row per Parquet record, adding the record's ``columns`` and ``row_no``.

    ``files`` must have ``size_bytes`` and a ``path`` relative to ``folder``. Spark pushes down filters on its columns,
    applying them before any file is opened. Spark also estimates the result size from ``files``, so pass a
    materialized listing, which is never estimated as small.

    If ``timestamp_col`` is set, every file must have that column, and only rows dated in the file's ``days`` are kept.
    """
    uri = qualify_path(folder)
    range_bytes = RANGE_BYTES
    schema = to_arrow_schema(f"{columns}, row_no bigint")

    @arrow_udf(f"array<struct<{columns}, row_no bigint>>")
    def read_rows(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        (filesystem, root), column_names = locate(uri), schema.names

        def read_range(path: str, start: int, days: pa.ListScalar) -> list[pa.Table]:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                row_groups = _read_row_groups(
                    file, start, start + range_bytes, column_names
                )
                if timestamp_col is None:
                    return list(row_groups)
                return [
                    rows.filter(
                        pc.is_in(rows[timestamp_col].cast(pa.date32()), days.values)
                    )
                    for rows in row_groups
                ]

        for paths, starts, days in batches:
            yield from _to_list_arrays(
                map(read_range, paths.to_pylist(), starts.to_pylist(), days), schema
            )

    ranges = files.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {range_bytes}L)) AS _start",
    )
    requested_days = (
        lit(None).cast("array<date>") if timestamp_col is None else col("days")
    )
    return ranges.select(
        *files.columns, inline(read_rows("path", "_start", requested_days))
    )
