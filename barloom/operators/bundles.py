"""Bundled bar versions. A bundle is a row holding bars from one source file and period, with one array per column.

This lets Spark key, shuffle and sort a few rows per file instead of one per bar. Besides the arrays, a bundle has an
instrument key, a ``period`` and its file's ``file_order``. All bundles of an instrument use the same period length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from barloom.schemas import BAR_VALUE_COLUMNS, INSTRUMENT_KEY, PUBLIC_SCHEMA

# Deduplication order: for each timestamp, keep the last row of the last file.
VERSION_ORDER = ["file_order", "row_no"]
# Grouping key: all versions of a bar belong to the same group.
GROUP = [*INSTRUMENT_KEY, "period"]
# Supported period lengths.
QUARTER, DAY = "datetime64[3M]", "datetime64[D]"
# Maximum bars per bundle, which also bounds the size in bytes of a batch of bundles.
BUNDLE_BARS = 128

_VALUE_COLUMNS = ["timestamp", *BAR_VALUE_COLUMNS]
_ARRAY_COLUMNS = [*_VALUE_COLUMNS, "row_no"]
# Approximate number of bars a task merges at a time.
_MERGED_BARS = 20_000


def _run_starts(*columns: pa.Array) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any of ``columns``."""
    is_start = np.zeros(len(columns[0]) + 1, bool)
    is_start[0] = True
    for column in columns:
        is_start[pc.run_end_encode(column).run_ends.to_numpy()] = True
    return is_start[:-1]


def _to_list_arrays(
    columns: Sequence[pa.Array], starts: np.ndarray
) -> dict[str, pa.Array]:
    offsets = pa.array(np.append(starts, len(columns[0])), pa.int32())
    return {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in zip(_ARRAY_COLUMNS, columns)
    }


def bundle_rows(df: DataFrame, period: str) -> DataFrame:
    """Pack the bars' timestamps, values and ``row_no`` into arrays, grouped by ``file_path`` and ``period`` number.

    There is no shuffle, so rows in different Arrow batches end up in separate bundles.
    """

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_ids = pc.dictionary_encode(
                batch["file_path"], null_encoding="encode"
            ).indices
            periods = pa.array(
                batch["timestamp"]
                .to_numpy(zero_copy_only=False)
                .astype(period)
                .view(np.int64)
            )
            order = np.lexsort((periods.to_numpy(), file_ids.to_numpy()))
            is_start = _run_starts(file_ids.take(order), periods.take(order))
            is_start[::BUNDLE_BARS] = True
            starts = np.flatnonzero(is_start)
            keys = {
                "file_path": batch["file_path"].take(order[starts]),
                "period": periods.take(order[starts]),
            }
            yield pa.record_batch(
                keys
                | _to_list_arrays(
                    batch.select(_ARRAY_COLUMNS).take(order).columns, starts
                )
            )

    array_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in df.select(_ARRAY_COLUMNS).dtypes
    )
    return df.select("file_path", *_ARRAY_COLUMNS).mapInArrow(
        bundle_batches, f"file_path string, period bigint, {array_schema}"
    )


def explode_bundles(bundles: DataFrame) -> DataFrame:
    """Explode bundles into one row per bar version, with the public and ``VERSION_ORDER`` columns."""
    return bundles.select(
        *INSTRUMENT_KEY, "file_order", inline(arrays_zip(*_ARRAY_COLUMNS))
    )


def _bundle_sizes(bundles: pa.RecordBatch) -> np.ndarray:
    return bundles["timestamp"].value_lengths().to_numpy()


def _group_starts(bundles: pa.RecordBatch) -> np.ndarray:
    return _run_starts(*bundles.select(GROUP).columns)


def _find_latest_indices(bundles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the bundle index and flattened array index of each bar's latest version, ordered by group and time.

    ``bundles`` must be sorted by group and ``file_order``.
    """
    bundle_indices = np.repeat(np.arange(len(bundles)), _bundle_sizes(bundles))
    asc_keys = {
        "group": np.cumsum(_group_starts(bundles))[bundle_indices],
        "time": bundles["timestamp"].flatten(),
    }
    desc_keys = {
        "file": np.cumsum(_run_starts(bundles["file_order"]))[bundle_indices],
        "row": bundles["row_no"].flatten(),
    }
    keys = pa.record_batch(asc_keys | desc_keys)
    order = pc.sort_indices(
        keys,
        [(name, "ascending") for name in asc_keys]
        + [(name, "descending") for name in desc_keys],
    )
    flat_indices = order.to_numpy()[
        _run_starts(*keys.select(list(asc_keys)).take(order).columns)
    ]
    return bundle_indices[flat_indices], flat_indices


def _deduplicate_batch(bundles: pa.RecordBatch) -> pa.RecordBatch:
    bundle_indices, flat_indices = map(np.sort, _find_latest_indices(bundles))
    retained_indices, starts = np.unique(bundle_indices, return_index=True)
    arrays = _to_list_arrays(
        [bundles[name].flatten().take(flat_indices) for name in _ARRAY_COLUMNS], starts
    )
    columns = [
        arrays[name] if name in arrays else bundles[name].take(retained_indices)
        for name in bundles.schema.names
    ]
    return pa.record_batch(columns, schema=bundles.schema)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sorted bundles in chunks that never split a group. Oversized groups are deduplicated while buffered."""
    buffer, limit = [], _MERGED_BARS
    for batch in filter(len, batches):
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(_bundle_sizes(batch)) // _MERGED_BARS)) + 1
        )
        for start, stop in pairwise([0, *split_points, len(batch)]):
            (chunk,) = (
                pa.Table.from_batches([*buffer, batch[start:stop]])
                .combine_chunks()
                .to_batches()
            )
            if last_group_start := np.flatnonzero(_group_starts(chunk))[-1]:
                yield chunk[:last_group_start]
                chunk = chunk[last_group_start:]
                limit = _MERGED_BARS
            elif _bundle_sizes(chunk).sum() > 2 * limit:
                chunk = _deduplicate_batch(chunk)
                limit = max(limit, _bundle_sizes(chunk).sum())
            buffer = [chunk]
    yield from buffer


def deduplicate_bundles(bundles: DataFrame) -> DataFrame:
    """Keep only the latest version of each bar. Each partition is deduplicated locally first to reduce the shuffle."""

    def deduplicate_partitions(df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions(*GROUP, "file_order")
        return sorted_df.mapInArrow(
            lambda batches: map(_deduplicate_batch, _iter_complete_groups(batches)),
            df.schema,
        )

    return deduplicate_partitions(deduplicate_partitions(bundles).repartition(*GROUP))


def get_latest_versions(bundles: DataFrame, label_col: str) -> DataFrame:
    """Return the latest version of each bar in the public schema. No group of ``bundles`` may span partitions.

    Each output partition is sorted by instrument and time. ``label_col`` is copied from the bundles to the first bar
    of each group and is null for the rest.
    """

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_complete_groups(batches):
            bundle_indices, flat_indices = _find_latest_indices(chunk)
            is_first = _run_starts(
                pa.array(np.cumsum(_group_starts(chunk))[bundle_indices])
            )
            keys = {name: chunk[name].take(bundle_indices) for name in INSTRUMENT_KEY}
            values = {
                name: chunk[name].flatten().take(flat_indices)
                for name in _VALUE_COLUMNS
            }
            yield pa.record_batch(
                keys
                | values
                | {
                    label_col: chunk[label_col].take(
                        pa.array(bundle_indices, mask=~is_first)
                    )
                }
            )

    return bundles.sortWithinPartitions(*GROUP, "file_order").mapInArrow(
        merge_batches, f"{PUBLIC_SCHEMA}, {label_col} string"
    )
