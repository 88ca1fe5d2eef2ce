"""Helpers for reading streams, starting streaming queries and replaying a table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from barloom.session import SHARED_ARTIFACTS, run_concurrently, temporary_settings
from barloom.storage import qualify_path

# Maximum files per micro-batch, so that a backlog is processed in batches of bounded size.
FILES_PER_BATCH = 10_000
# For state that doesn't grow with the number of instruments. Every partition writes files in every micro-batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "2"}
# For state that grows with history. RocksDB keeps it on executor disks, and a micro-batch checkpoints only its changes.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For ``with_keyed_state``, where one Arrow record holds all rows of a key. With the default Arrow batch size, a Python
# worker would hold the rows, state and output of 10,000 keys at once.
KEYED_STATE_CONF = {
    **LARGE_STATE_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}
# On a mounted filesystem, Hadoop writes its own checksums, and Spark's default manager spawns processes on each rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    output_mode: str,
    every: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``process_batch``, checkpointing under ``folder``.

    ``every`` is the trigger interval (e.g. '30 seconds'); without it, the query processes the available data and stops.
    ``settings`` apply to this query only.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    checkpoint_conf = (
        _MOUNTED_CHECKPOINT_CONF if qualify_path(folder).startswith("file:") else {}
    )
    with temporary_settings(
        stream.sparkSession, {**SHARED_ARTIFACTS, **checkpoint_conf, **(settings or {})}
    ):
        return triggered_writer.option(
            "checkpointLocation", f"{folder}/checkpoint"
        ).start()


def append_and_process(
    df: DataFrame, input_dir: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Append ``df`` to ``input_dir``, then run a streaming job on it from its checkpoint until it has caught up."""
    df.write.parquet(input_dir, mode="append")
    start_query(
        df.sparkSession.readStream.schema(df.schema).parquet(input_dir)
    ).awaitTermination()


def replay(
    df: DataFrame,
    order_by: str,
    input_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    slices: int = 3,
) -> None:
    """Backfill a streaming job from an archived table, ordered by the column ``order_by``, which must have no nulls.

    All rows are written unchanged to ``input_dir`` in slices of roughly equal size. For each slice, the job resumes
    from its checkpoint, processes the slice as one micro-batch, and stops. More slices give smaller micro-batches.
    """
    column = col(order_by)
    data_type = df.schema[order_by].dataType
    quantiles = percentile_approx(
        column, [i / slices for i in range(slices)], 100 * slices
    )
    split_points = dict.fromkeys(
        (df.select(quantiles.cast("array<string>")).first()[0] or [])[1:]
    )
    slice_bounds = list(
        pairwise([None, *(lit(point).cast(data_type) for point in split_points), None])
    )

    def write_slice(
        index: int, lower_bound: Column | None, upper_bound: Column | None
    ) -> None:
        rows = df if lower_bound is None else df.where(column > lower_bound)
        (
            rows if upper_bound is None else rows.where(column <= upper_bound)
        ).write.parquet(f"{input_dir}/{index}")

    run_concurrently(
        df.sparkSession,
        *(
            partial(write_slice, index, *bounds)
            for index, bounds in enumerate(slice_bounds)
        ),
    )
    for slice_count in range(1, len(slice_bounds) + 1):
        path_glob = f"{input_dir}/{{{','.join(map(str, range(slice_count)))}}}"
        start_query(
            df.sparkSession.readStream.schema(df.schema).parquet(path_glob)
        ).awaitTermination()
