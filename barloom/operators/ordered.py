"""Order-dependent operators that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here the caller supplies a *block*: a bucketing expression that
is non-decreasing in the sort order, such as a timestamp's date or ``id_block`` of a row number. Windows are
partitioned by key and block, and only per-block aggregates are combined per key. Keys and blocks must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    lag,
    lit,
    max_by,
    posexplode,
    shiftright,
    to_date,
    when,
)

from barloom.functions.numbers import zero_if_null

# Skew threshold: the maximum number of rows in a group that a single task should process.
CROWDED_ROWS = 250_000

_BLOCK = "_block"


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], skew_threshold: int = CROWDED_ROWS
) -> DataFrame:
    """Return keys with more than ``skew_threshold`` rows. Reads only the key columns and shuffles only counts."""
    return df.groupBy(*keys).count().where(col("count") > skew_threshold).drop("count")


def id_block(column: str) -> Column:
    """Bucket an integer column into blocks of 65,536 consecutive values."""
    return shiftright(column, 16)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``rank_column``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``count`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= count)


def latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row that sorts last by ``order``."""
    return top_n_per_key(
        df, keys, [desc(column) for column in order], 1, "_place"
    ).drop("_place")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    weight: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the key's preceding rows, and ``total``, the sum over all its rows."""
    bucketed_df = df.withColumns({_BLOCK: block, "_weight": weight})
    key_window = Window.partitionBy(*keys)
    block_offsets = (
        bucketed_df.groupBy(*keys, _BLOCK)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            _BLOCK,
            (F.sum("_weight").over(key_window.orderBy(_BLOCK)) - col("_weight")).alias(
                "_offset"
            ),
            F.sum("_weight").over(key_window).alias("total"),
        )
    )
    preceding_window = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(
            "before", zero_if_null(F.sum("_weight").over(preceding_window))
        )
        .join(block_offsets, [*keys, _BLOCK])
        .select(*df.columns, (col("before") + col("_offset")).alias("before"), "total")
    )


def numbered(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column
) -> DataFrame:
    """Add ``position``, the 0-based row number within each key, and ``total``, the key's row count."""
    return with_running_total(df, keys, order, block, lit(1)).withColumnRenamed(
        "before", "position"
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, value_column: str
) -> DataFrame:
    """Add ``previous``, the lag of ``value_column`` within each key. It is null for the key's first row."""
    bucketed_df = df.withColumn(_BLOCK, block)
    previous_block_values = (
        bucketed_df.groupBy(*keys, _BLOCK)
        .agg(max_by(value_column, order).alias("_last"))
        .select(
            *keys,
            _BLOCK,
            lag("_last")
            .over(Window.partitionBy(*keys).orderBy(_BLOCK))
            .alias("_carried"),
        )
    )
    window = Window.partitionBy(*keys, _BLOCK).orderBy(order)
    previous = when(F.row_number().over(window) == 1, col("_carried")).otherwise(
        lag(value_column).over(window)
    )
    return bucketed_df.join(previous_block_values, [*keys, _BLOCK]).select(
        *df.columns, previous.alias("previous")
    )


def runs(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, label: str
) -> DataFrame:
    """Collapse consecutive rows with the same ``label`` into one row per run (gaps and islands).

    Returns the keys, the label, the ``first`` and ``last`` values of ``order``, and the number of ``rows``.
    Runs are first computed within blocks. Only a block's first and last runs can cross a block boundary, so only
    those two go through the per-key merge.
    """
    block_window = Window.partitionBy(*keys, _BLOCK)
    ordered_window = block_window.orderBy(order)
    changed = (F.row_number().over(ordered_window) > 1) & ~col(label).eqNullSafe(
        lag(label).over(ordered_window)
    )
    partial_runs = (
        df.withColumn(_BLOCK, block)
        .withColumn("_changed", changed)
        .withColumn("_piece", count_if("_changed").over(ordered_window))
        .groupBy(*keys, _BLOCK, "_piece", label)
        .agg(
            F.min(order).alias("first"),
            F.max(order).alias("last"),
            F.count("*").alias("rows"),
        )
    )
    is_first_in_block = col("_piece") == 0
    is_interior = ~is_first_in_block & (
        col("_piece") < F.max("_piece").over(block_window)
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first")
    continues_previous_run = is_first_in_block & col(label).eqNullSafe(
        lag(label).over(merge_window)
    )
    return (
        partial_runs.withColumn("_lane", when(is_interior, col(_BLOCK)))
        .withColumn("_starts", ~continues_previous_run)
        .withColumn("_run", count_if("_starts").over(merge_window))
        .groupBy(*keys, "_lane", "_run", label)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
        )
        .drop("_lane", "_run")
    )


def count_in_ranges(
    points: DataFrame, ranges: DataFrame, key: str, *, distinct: bool = False
) -> DataFrame:
    """Count each key's points before and after each of its ranges, without a range join.

    ``points`` has ``key`` and ``time``; ``ranges`` has ``key``, ``start``, ``end`` and columns that make each
    row unique. Adds ``earlier`` (points before the start), ``later`` (after the end) and ``total``. A null bound
    is unbounded; ranges with both bounds null are dropped. With ``distinct``, duplicate points count once.

    Bounds are unioned with the points and evaluated against a running count (a sweep line), so the cost scales with
    the sum of the input sizes rather than their product.
    """
    bounds = ranges.select(
        "*", posexplode(array("start", "end")).alias("_is_end", "time")
    ).dropna(subset="time")
    events = (
        points.select(
            key, "time", lit(1).alias("points"), lit(False).alias("_is_bound")
        )
        .dropna()
        .unionByName(
            bounds.select(
                key, "time", lit(0).alias("points"), lit(True).alias("_is_bound")
            )
        )
        .groupBy(key, "time")
        .agg(
            (F.max if distinct else F.sum)("points").alias("points"),
            F.max("_is_bound").alias("_is_bound"),
        )
    )
    bound_counts = with_running_total(
        events, [key], ["time"], to_date("time"), col("points")
    ).where("_is_bound")
    return (
        bounds.join(bound_counts, [key, "time"])
        .groupBy(*ranges.columns)
        .agg(
            expr("sum(if(_is_end = 0, before, 0)) AS earlier"),
            expr("sum(if(_is_end = 1, total - before - points, 0)) AS later"),
            F.max("total").alias("total"),
        )
    )
