"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, struct, to_json, xxhash64

from barloom.operators.ordered import top_n_per_key, numbered
from barloom.session import get_file_parallelism, temporary_settings, new_work_dir

_MATERIALIZE_CONF = {
    # Shuffle files are not needed once the result is on shared storage, so free their disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches are held off-heap in both the JVM and Python, and tasks process smaller chunks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Intermediate paths created by this thread within the innermost ``materialize_with_cleanup`` call.
_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediates")


def new_intermediate_folder(spark: SparkSession, name: str) -> str:
    """Return an unused path on shared storage, registered for deletion by any enclosing ``materialize_with_cleanup``."""
    path = new_work_dir(spark, name)
    _intermediate_paths.get([]).append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and read it back, so that it survives executor loss."""
    spark = df.sparkSession
    path = new_intermediate_folder(spark, name)
    with temporary_settings(spark, _MATERIALIZE_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(compute: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialize the result of ``compute`` with ``stored``, then delete only the intermediate data it created."""
    created_paths: list[str] = []
    token = _intermediate_paths.set(created_paths)
    try:
        df = compute()
    finally:
        _intermediate_paths.reset(token)
    result, spark = stored(df, name), df.sparkSession
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return result


def deduplicate_by_id(df: DataFrame, id_column: str, *order: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, sorted by ``order`` with nulls last.

    The id column is checked for duplicates first, so full rows are not shuffled if the ids are already unique.
    """
    df = df.where(col(id_column).isNotNull())
    if df.groupBy(col(id_column).alias("id")).count().where("count > 1").isEmpty():
        return df
    keyed_df = df.select(col(id_column).alias("id"), struct("*").alias("row"))
    sort_keys = [col("row")[name].asc_nulls_last() for name in order]
    return top_n_per_key(
        keyed_df, ["id"], [*sort_keys, to_json("row")], 1, "place"
    ).select("row.*")


def select_unique_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, keeping one row per id with ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )


def with_hash_rank(
    df: DataFrame, key: str, id_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add ``output_column``, a zero-based row number within each ``key``, ordered by a hash of ``id_columns``.

    Each key is split by the leading bits of the hash into roughly one block per task. The row numbers do not
    depend on the number of blocks. ``df`` is scanned twice.
    """
    hashed_df = df.select(
        col(key).alias("key"),
        xxhash64(*id_columns).alias("hash"),
        struct("*").alias("row"),
    )
    block = shiftright("hash", 64 - get_file_parallelism(df.sparkSession).bit_length())
    order = ["hash", *(col("row")[column] for column in id_columns)]
    passthrough_columns = [
        col("row")[column].alias(column) for column in df.drop(output_column).columns
    ]
    return numbered(hashed_df, ["key"], order, block).select(
        *passthrough_columns, col("position").alias(output_column)
    )
