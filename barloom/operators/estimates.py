"""Approximate statistics for planning. Each makes a single pass and shuffles only fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    xxhash64,
)

from barloom.operators.overlay import select_valid_rows
from barloom.operators.raw_history import RAW_BAR_KEY, drop_null_keys
from barloom.schemas import BAR_KEY

# A theta sketch of 2^k hashes is exact up to that many values, and has a standard error of 2^(-k/2) beyond.
DAILY_SKETCH_BITS = 14
OVERLAY_SKETCH_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _estimate_union_size(left_sketch: str, right_sketch: str, bits: int) -> Column:
    """Estimate the cardinality of the union of two theta sketches.

    A union retains exactly the 2^bits smallest hashes, so the estimate doesn't depend on row order or duplicates.
    """
    return theta_sketch_estimate(theta_union(left_sketch, right_sketch, bits))


def estimate_distinct_bars(
    raw_bars: DataFrame, bits: int = DAILY_SKETCH_BITS
) -> DataFrame:
    """Count rows and estimate distinct bars and instruments per day.

    The result always includes a total row with ``scope`` 'all', even for empty input.
    """
    key_hashes = {
        "distinct_bars": xxhash64(*RAW_BAR_KEY),
        "instruments": xxhash64("ts_code"),
    }
    return (
        drop_null_keys(raw_bars)
        .groupBy(to_date("trade_time").alias("day"))
        .agg(
            count("*").alias("rows"),
            *(
                theta_sketch_agg(key, bits).alias(name)
                for name, key in key_hashes.items()
            ),
        )
        .selectExpr("*", "explode(array(string(day), 'all')) AS scope")
        .unionByName(
            raw_bars.sparkSession.sql("SELECT 'all' AS scope, 0L AS rows"),
            allowMissingColumns=True,
        )
        .groupBy("scope")
        .agg(
            F.sum("rows").alias("input_rows"),
            *(
                theta_sketch_estimate(theta_union_agg(name, bits)).alias(name)
                for name in key_hashes
            ),
        )
    )


def estimate_volume_quantiles(
    raw_bars: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 of minute volume per code."""
    quantiles = percentile_approx("vol", [0.5, 0.9, 0.99], accuracy)
    return (
        raw_bars.where("ts_code IS NOT NULL AND vol IS NOT NULL")
        .groupBy("ts_code")
        .agg(
            count("*").alias("records"),
            F.min("vol").alias("volume_min"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
            F.max("vol").alias("volume_max"),
        )
    )


def estimate_overlay_size(
    published: DataFrame, raw_bars: DataFrame, bits: int = OVERLAY_SKETCH_BITS
) -> DataFrame:
    """Estimate an overlay's existing, incoming, merged, overlapping and added bar counts per exchange."""
    key_hash = xxhash64(*BAR_KEY)
    return (
        published.select("exchange", key_hash.alias("old"))
        .unionByName(
            select_valid_rows(raw_bars).select("exchange", key_hash.alias("new")),
            allowMissingColumns=True,
        )
        .groupBy("exchange")
        .agg(*(theta_sketch_agg(side, bits).alias(side) for side in ("old", "new")))
        .select(
            "exchange",
            _estimate_union_size("old", "old", bits).alias("old_bars"),
            _estimate_union_size("new", "new", bits).alias("new_bars"),
            _estimate_union_size("old", "new", bits).alias("merged_bars"),
        )
        .selectExpr(
            "*",
            "greatest(old_bars + new_bars - merged_bars, 0) AS overlap_bars",
            "greatest(merged_bars - old_bars, 0) AS added_bars",
        )
    )
