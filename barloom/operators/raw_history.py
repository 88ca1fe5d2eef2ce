"""Analyze the duplicates, revisions and overlapping files that repeated exports leave in the raw store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    to_date,
)

from barloom.functions.numbers import nan_as_null
from barloom.operators.components import find_component_roots
from barloom.operators.ordered import CROWDED_ROWS, find_skewed_keys, numbered, runs
from barloom.schemas import ARRIVAL_ORDER, PRICE_COLUMNS
from barloom.session import prepare_lookup, broadcast_if_small, materialize

RAW_BAR_KEY = ["ts_code", "trade_time"]


def drop_null_keys(raw_bars: DataFrame) -> DataFrame:
    """Drop raw rows with a null ``ts_code`` or ``trade_time``."""
    return raw_bars.where("ts_code IS NOT NULL AND trade_time IS NOT NULL")


def compute_instrument_stats(raw_bars: DataFrame) -> DataFrame:
    """Return each code's time range and its counts of files, rows, distinct bars, duplicates and days."""
    rows = drop_null_keys(raw_bars)
    file_counts = rows.groupBy("ts_code").agg(
        count_distinct("file_path").alias("input_files")
    )
    bar_stats = (
        rows.groupBy(*RAW_BAR_KEY)
        .count()
        .groupBy("ts_code")
        .agg(
            F.sum("count").alias("input_rows"),
            count("*").alias("records"),
            expr("sum(count) - count(*) AS duplicate_records_removed"),
            F.min("trade_time").alias("first_timestamp"),
            F.max("trade_time").alias("last_timestamp"),
            count_distinct(to_date("trade_time")).alias("observed_days"),
        )
    )
    return file_counts.join(bar_stats, "ts_code")


def _versions_by_window(df: DataFrame) -> DataFrame:
    """Compute the versions of each revised bar using window functions that share a single sort."""
    bar_window = Window.partitionBy(*RAW_BAR_KEY)
    arrival_window = bar_window.orderBy(*ARRIVAL_ORDER)
    unbounded_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.select(
            "*",
            lag("values").over(arrival_window).alias("values_before"),
            row_number().over(arrival_window).alias("place"),
            count("*").over(unbounded_window).alias("rows"),
        )
        .where("values IS DISTINCT FROM values_before")
        .select(
            *RAW_BAR_KEY,
            row_number().over(arrival_window).cast("bigint").alias("version_no"),
            "file_path",
            "values",
            (
                coalesce(lead("place").over(arrival_window), col("rows") + 1)
                - col("place")
            ).alias("copies"),
            col("written_at").alias("valid_from"),
            lead("written_at").over(arrival_window).alias("valid_to"),
        )
        .where("version_no > 1 OR valid_to IS NOT NULL")
    )


def _versions_by_blocks(df: DataFrame) -> DataFrame:
    """Compute the same result as ``_versions_by_window``, range-partitioning each bar by arrival to handle skew."""
    arrival = struct(spark_partition_id().alias("block"), *ARRIVAL_ORDER)
    partitioned_df = materialize(
        df.repartitionByRange(*RAW_BAR_KEY, *ARRIVAL_ORDER).withColumn(
            "arrival", arrival
        )
    )
    value_runs = materialize(
        runs(partitioned_df, RAW_BAR_KEY, "arrival", col("arrival.block"), "values")
    )
    versions = (
        numbered(value_runs, RAW_BAR_KEY, ["first"], col("first.block"))
        .where("total > 1")
        .selectExpr(
            *RAW_BAR_KEY,
            "position + 1 AS version_no",
            "first.file_path",
            "values",
            "rows AS copies",
            "first.written_at AS valid_from",
        )
    )
    next_versions = versions.selectExpr(
        *RAW_BAR_KEY, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(next_versions, [*RAW_BAR_KEY, "version_no"], "left")


def build_revision_history(
    raw_bars: DataFrame, crowded_rows: int = CROWDED_ROWS
) -> DataFrame:
    """Return one row per version of each bar revised by the source, with its validity interval (SCD Type 2).

    A version is a run of identical values in arrival order. A (code, day) group with more than ``crowded_rows``
    rows may contain a bar with too many duplicates for one task, so it is range-partitioned across tasks.
    """
    values = struct(
        *(nan_as_null(price).alias(price) for price in PRICE_COLUMNS), "vol", "amount"
    )
    rows = drop_null_keys(raw_bars).select(
        *RAW_BAR_KEY,
        to_date("trade_time").alias("day"),
        *ARRIVAL_ORDER,
        values.alias("values"),
    )
    day_key = ["ts_code", "day"]
    skewed_keys = materialize(find_skewed_keys(rows, day_key, crowded_rows))
    if skewed_keys.isEmpty():
        versions = _versions_by_window(rows)
    else:
        skewed_keys = broadcast_if_small(skewed_keys)
        versions = _versions_by_window(
            rows.join(skewed_keys, day_key, "left_anti")
        ).unionByName(_versions_by_blocks(rows.join(skewed_keys, day_key, "left_semi")))
    return versions.select(
        *RAW_BAR_KEY,
        "version_no",
        "file_path",
        "values.close",
        "values.vol",
        "copies",
        "valid_from",
        "valid_to",
    )


def group_overlapping_files(raw_bars: DataFrame) -> DataFrame:
    """Group files that share bars, directly or transitively, into connected components.

    Each group is identified by its smallest path. Files that share a bar get an edge only to the smallest path
    among them, which connects them without generating all pairs.
    """
    rows = drop_null_keys(raw_bars).select(*RAW_BAR_KEY, col("file_path").alias("node"))
    shared_bars = (
        rows.groupBy(*RAW_BAR_KEY)
        .agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        .where("parent < last")
    )
    overlapping_rows = rows.join(prepare_lookup(shared_bars).hint("merge"), RAW_BAR_KEY)
    edges = overlapping_rows.where("node != parent").select("node", "parent").distinct()
    roots = find_component_roots(edges).withColumnRenamed("node", "file_path")
    files = (
        raw_bars.groupBy("file_path")
        .count()
        .join(roots, "file_path", "left")
        .select("file_path", coalesce("root", "file_path").alias("group_path"), "count")
    )
    groups = files.groupBy("group_path").agg(
        count("*").alias("group_files"), F.sum("count").alias("group_rows")
    )
    return files.join(prepare_lookup(groups), "group_path").select(
        "file_path", "group_path", "group_files", "group_rows"
    )
