"""Queries that compare the raw store with the published snapshot, or update the snapshot from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.overlay import (
    read_validated_bars,
    overlay_snapshot,
    repair_volume_units,
)
from barloom.operators import estimates, overlay
from barloom.session import run_concurrently, new_work_dir
from barloom.sinks.snapshot import Snapshot
from barloom.sources.tables import Tables


def _load_published_and_incoming(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the published bars and the latest version of each incoming bar."""
    tables = Tables(spark, data_dir)
    return tables["published_bars"], overlay.get_latest_incoming_bars(
        tables["raw_bars"]
    )


def snapshot_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw bars into a copy of the snapshot, and read back the result."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "overlay")
    snapshot = Snapshot.copy_of(tables["published_bars"], f"{work_dir}/snapshot")
    overlay_snapshot(
        snapshot, tables["raw_bars"], work_dir, baseline=tables["published_bars"]
    )
    return snapshot.read()


def validated_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same upsert as ``snapshot_overlay``, using only the raw files that pass validation."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "overlay")
    validated_bars, snapshot = run_concurrently(
        spark,
        lambda: read_validated_bars(tables["manifest_rows"], tables.store(), work_dir),
        lambda: Snapshot.copy_of(tables["published_bars"], f"{work_dir}/snapshot"),
    )
    overlay_snapshot(
        snapshot, validated_bars, work_dir, baseline=tables["published_bars"]
    )
    return snapshot.read()


def volume_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale volumes stored in the wrong unit in a copy of the snapshot, and read back the result."""
    tables = Tables(spark, data_dir)
    work_dir = new_work_dir(spark, "repair")
    snapshot = Snapshot.copy_of(tables["published_bars"], f"{work_dir}/snapshot")
    repair_volume_units(snapshot, tables["raw_bars"], f"{work_dir}/repairs")
    return snapshot.read()


def overlay_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, overlapping and changed rows that an overlay would produce for each instrument."""
    return overlay.overlay_counters(*_load_published_and_incoming(spark, data_dir))


def overlay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that an overlay would quarantine, with the reason for each."""
    invalid_rows = overlay.select_invalid_rows(Tables(spark, data_dir)["raw_bars"])
    return invalid_rows.select("file_path", "row_no", "ts_code", "trade_time", "reason")


def changed_overlap_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published bars that an overlay would change."""
    return overlay.find_changed_bars(*_load_published_and_incoming(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source with the snapshot by instrument and day."""
    return overlay.reconcile_days(*_load_published_and_incoming(spark, data_dir))


def provenance_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into contiguous segments by origin: supplied by an overlay or retained from the snapshot."""
    tables = Tables(spark, data_dir)
    return overlay.compute_provenance_runs(tables["published_bars"], tables["raw_bars"])


def volume_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each instrument's published volume uses the same unit as the source."""
    return overlay.check_volume_units(*_load_published_and_incoming(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample five bars per instrument, with source and published values side by side."""
    return overlay.sample_for_audit(*_load_published_and_incoming(spark, data_dir))


def approx_overlay_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of added and overlapping rows that an overlay would produce for each exchange."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_overlay_size(tables["published_bars"], tables["raw_bars"])
