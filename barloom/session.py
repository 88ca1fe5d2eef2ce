"""Spark session setup, the shared scratch directory, and query execution tuning helpers."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_BYTES = 32 << 20
# Maximum number of file or partition names collected to the driver to list explicitly in a scan.
FEW_VALUES = 20_000
# These types take eight bytes per column in a row. All other types need additional space.
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp_ntz")

# Spark clones the session per stream. With artifact isolation, each clone starts its own Python workers and recompiles.
SHARED_ARTIFACTS = {"spark.sql.artifact.isolation.enabled": "false"}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join keys even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a stream would retain the checkpointed intermediate results of every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Jobs run many short queries, so planning and codegen are a significant share of their runtime.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **SHARED_ARTIFACTS,
}

_settings_lock = threading.RLock()
_folder_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They don't affect results, so any session also works."""
    builder = SparkSession.builder.appName("barloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a block. Keep the block short: other threads using the session also see them."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@contextmanager
def batches_by_row_count(spark: SparkSession) -> Iterator[None]:
    """Size Arrow batches by row count only for this thread's jobs, unless the session sets a byte limit.

    Use only for rows of bounded width. Otherwise Spark measures the batch after every row, which costs more than
    filling it.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = sc.getLocalProperty(conf_key)
    sc.setLocalProperty(conf_key, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(conf_key, previous_value)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if shared_dir is None:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="barloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss and changes to its inputs."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is estimated at ``BROADCAST_BYTES`` or less, otherwise a sort-merge join.

    Estimating the size scans ``df``, so pass a materialized DataFrame. This is worthwhile when the other side of the
    join is a bars table, which adaptive query execution (AQE) would shuffle before finding that it could broadcast.
    """
    variable_width_cols = [
        name for name, dtype in df.dtypes if dtype not in _FIXED_WIDTH_TYPES
    ]
    size_exprs = [
        f"{8 * (len(df.columns) + 1)}L",
        *(f"nvl(octet_length(string(`{name}`)), 0)" for name in variable_width_cols),
    ]
    size_bytes = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df.hint("merge")


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare ``df``, which has one row per key, for a join with data that may be skewed.

    AQE splits a skewed key only if both sides of the join come directly from a shuffle, and an aggregate on the join
    key needs no further shuffle. Coalescing to more partitions than exist just hides the partitioning from the planner.
    """
    return df.coalesce(1 << 24)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join with ``prepare_lookup(lookup_df)``, splitting skewed keys even if downstream operators use the same key.

    By default Spark would skip the split to avoid a downstream shuffle, so the join's partitioning is hidden too.
    """
    return prepare_lookup(rows.join(prepare_lookup(lookup_df), keys, how))


def few_values(df: DataFrame, column: str) -> list[Any] | None:
    """Collect the sorted values of ``column``, or return None if there are more than ``FEW_VALUES``."""
    rows = df.select(column).orderBy(column).limit(FEW_VALUES + 1).collect()
    return [value for (value,) in rows] if len(rows) <= FEW_VALUES else None


def get_file_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for per-file work."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if _is_local_mode(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_by_path(files: DataFrame) -> DataFrame:
    """Repartition by ``path`` regardless of data size, since each row represents a whole file to process."""
    return files.repartition(get_file_parallelism(files.sparkSession), "path")


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` across all cores if it has fewer input files than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if len(df.inputFiles()) < num_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
