"""Arbitrary stateful processing for logic that streaming aggregates cannot express, such as selecting whole rows.

Rows and state are serialized as Arrow tables, because pandas coerces integer columns with nulls to floats and cannot
represent every timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, to_json
from pyspark.sql.streaming.state import GroupState

Reducer = Callable[[pa.Table], pa.Table]
# Takes a key's new rows and its previous state, if any. Returns the updated state and the rows to emit.
StateTransition = Callable[[pa.Table, pa.Table | None], tuple[pa.Table, pa.Table]]

_STATE_KEY_COLUMN = "_state_key"
# Rows are buffered to this many bytes before being reduced and serialized, however small the input batches are.
_TARGET_CHUNK_BYTES = 2 << 20


def _find_run_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, which must not be null."""
    is_start = np.arange(len(table)) == 0
    for key in keys:
        is_start[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
    return np.flatnonzero(is_start)


def leading_rows(
    table: pa.Table,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    count: int = 1,
) -> pa.Table:
    """Return the first ``count`` rows per key, sorted by ``order`` (in Arrow's ``sort_by`` format)."""
    table = table.sort_by([*((key, "ascending") for key in keys), *order])
    starts = _find_run_starts(table, keys)
    return table.filter(
        np.arange(len(table)) - np.repeat(starts, np.diff(starts, append=len(table)))
        < count
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables of roughly ``_TARGET_CHUNK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= _TARGET_CHUNK_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def with_keyed_state(
    stream: DataFrame,
    keys: Sequence[str],
    reducer: Reducer,
    transition: StateTransition,
    output_schema: str,
) -> DataFrame:
    """Apply ``transition`` to each key in a micro-batch of ``stream`` and return the rows it emits, in update mode.

    ``reducer`` drops rows that cannot affect the result. It receives a table with any mix of keys and must leave a
    bounded number of rows per key. It runs before the shuffle and again when a key's partial results are merged, so a
    hot key cannot overload a task.

    Start the query with ``KEYED_STATE_CONF``, which limits how many keys a Python worker holds at a time.
    """

    def reduce_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            table = reducer(chunk).sort_by(_STATE_KEY_COLUMN)
            starts, values = _find_run_starts(
                table, [_STATE_KEY_COLUMN]
            ), table.drop_columns(_STATE_KEY_COLUMN)
            payloads = [
                _serialize_table(values[start:stop])
                for start, stop in pairwise([*starts, len(table)])
            ]
            yield pa.record_batch(
                [
                    table[_STATE_KEY_COLUMN].take(starts).combine_chunks(),
                    pa.array(payloads),
                ],
                ["key", "rows"],
            )

    def update_state(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        new_rows = None
        for partial_rows in (
            _deserialize_table(data) for frame in frames for data in frame["rows"]
        ):
            new_rows = (
                partial_rows
                if new_rows is None
                else reducer(pa.concat_tables([new_rows, partial_rows]))
            )
        new_state, output = transition(
            new_rows, _deserialize_table(state.get[0]) if state.exists else None
        )
        state.update((_serialize_table(new_state),))
        yield pd.DataFrame({"rows": [_serialize_table(output)]})

    def deserialize_output(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from pa.concat_tables(
                map(_deserialize_table, batch["rows"].to_pylist())
            ).combine_chunks().to_batches()

    state_key = to_json(array(*(col(name).cast("string") for name in keys)))
    serialized_input = stream.withColumn(_STATE_KEY_COLUMN, state_key).mapInArrow(
        reduce_and_serialize, "key string, rows binary"
    )
    serialized_output = serialized_input.groupBy("key").applyInPandasWithState(
        update_state, "rows binary", "rows binary", "update", "NoTimeout"
    )
    return serialized_output.mapInArrow(deserialize_output, output_schema)
