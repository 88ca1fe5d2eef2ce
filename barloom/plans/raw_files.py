"""Queries that profile the raw store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import estimates, raw_history, validation
from barloom.plans.settings import SAMPLE_ROWS
from barloom.sources.tables import Tables


def instrument_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, bars and duplicate rows for each instrument."""
    return raw_history.compute_instrument_stats(Tables(spark, data_dir)["raw_bars"])


def raw_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw file for missing columns, out-of-order rows, duplicate timestamps and invalid volumes."""
    tables = Tables(spark, data_dir)
    return validation.profile_files(tables["store_files"], tables["raw_bars"])


def even_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an evenly spaced sample of rows from each raw file."""
    sample = validation.sample_evenly(Tables(spark, data_dir)["raw_bars"], SAMPLE_ROWS)
    return sample.select(
        "file_path", "sample_no", "row_no", "trade_time", "vol", "amount"
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar that the source revised, with its validity interval."""
    return raw_history.build_revision_history(Tables(spark, data_dir)["raw_bars"])


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw files that share bars into connected components, each of which can be replayed independently."""
    return raw_history.group_overlapping_files(Tables(spark, data_dir)["raw_bars"])


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bars and instruments in the raw store, per day and overall."""
    return estimates.estimate_distinct_bars(Tables(spark, data_dir)["raw_bars"])


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of per-minute volume for each instrument."""
    return estimates.estimate_volume_quantiles(Tables(spark, data_dir)["raw_bars"])
