"""Readers for CSV or Parquet lists and manifests, and for calendar documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    split,
)

from barloom.functions.text import strip_bom
from barloom.functions.times import parse_range_bound
from barloom.schemas import TABLE_SCHEMAS, column_types
from barloom.sinks.editions import resolve_latest_edition
from barloom.sinks.reports import CSV_DIALECT
from barloom.storage import locate

# Spark also reads quoted empty strings as null unless ``nullValue`` is overridden, so use a value that never occurs.
_NULL_SENTINEL = chr(0xFFFF)
_ROW_BITS = 33


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, a folder of part files with the same header, or the latest edition of a report.

    All columns are strings. Quoted fields may contain commas and line breaks, and a byte order mark is ignored.
    """
    return spark.read.csv(
        resolve_latest_edition(path),
        header=True,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        **CSV_DIALECT,
    )


def _is_parquet(path: str) -> bool:
    """Return whether ``path`` is a ``*.parquet`` file or a folder that contains one."""
    filesystem, fs_path = locate(path)
    entries = [filesystem.get_file_info(fs_path)]
    if entries[0].type == fs.FileType.Directory:
        entries = filesystem.get_file_info(fs.FileSelector(fs_path))
    return any(entry.extension == "parquet" for entry in entries)


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with a required ``line_no`` column, casting all columns to strings to match the CSV reader."""
    df = spark.read.parquet(path)
    if "line_no" not in df.columns:
        raise ValueError(
            f"{path} needs a line_no column, since Parquet is read in no set order"
        )
    return df.selectExpr(*(f"string(`{column}`)" for column in df.columns))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_csv``, but add a ``line_no`` that increases in file order, unless the input already has one.

    Each CSV file is read by a single task. To read a large list in parallel, provide it as Parquet with a ``line_no``.
    """
    path = resolve_latest_edition(path)
    df = _read_parquet(spark, path) if _is_parquet(path) else read_csv(spark, path)
    if "line_no" in df.columns:
        return df.withColumn("line_no", col("line_no").cast("bigint"))
    # A multi-line CSV file is read sequentially by one task, and the ID's low bits are the row index in the partition.
    row_index = monotonically_increasing_id() % (1 << _ROW_BITS)
    file_names = sorted(uri.rpartition("/")[2] for uri in df.inputFiles())
    file_index = (
        array_position(
            split(lit("/".join(file_names)), "/"), col("_metadata.file_name")
        )
        - 1
    )
    return df.select(
        (shiftleft(file_index, _ROW_BITS) + row_index + 1).alias("line_no"), "*"
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given ``types``. Missing columns and unparseable values become null."""

    def parse_column(name: str, dtype: str) -> Column:
        if name not in df.columns:
            return lit(None).cast(dtype)
        value = col(name).try_cast(dtype)
        return (
            coalesce(parse_range_bound(name, is_end=False), value)
            if dtype == "timestamp_ntz"
            else value
        )

    return df.withColumns(
        {name: parse_column(name, dtype) for name, dtype in types.items()}
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest and cast it to the ``manifest_rows`` schema. Extra columns are kept as strings.

    The row count column may also be named ``rows``, as it is in receipts.
    """
    df = read_lines(spark, path)
    if "row_count" not in df.columns:
        df = df.withColumnRenamed("rows", "row_count")
    return cast_columns(df, column_types(TABLE_SCHEMAS["manifest_rows"]))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file under ``path``, with its ``file_name`` and its full text as ``body``."""
    files = spark.read.text(path, wholetext=True)
    return files.select("_metadata.file_name", strip_bom("value").alias("body"))
