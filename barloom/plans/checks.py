"""Queries that validate exports and the public directory before publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.release import check_forbidden_markers
from barloom.jobs.validate import run_checklist, validate_manifest
from barloom.operators import leaks, reconcile, validation
from barloom.operators.receipts import check_receipts
from barloom.operators.universe import select_instruments
from barloom.plans.settings import SAMPLE_ROWS, STOCK_EXPORT
from barloom.session import new_work_dir
from barloom.sources.lists import read_manifest
from barloom.sources.tables import Tables


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifests from CSV and validate each entry against all rows of its raw file."""
    tables = Tables(spark, data_dir)
    manifest = read_manifest(spark, tables.as_csv("manifest_rows"))
    return (
        validate_manifest(manifest, tables.store(), new_work_dir(spark, "validation"))
        .or_warn()
        .drop("raw_file")
    )


def validate_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manifest entry on an evenly spaced sample and on its full raw file, flagging errors sampling misses."""
    tables = Tables(spark, data_dir)
    return validation.find_sampling_misses(
        tables["manifest_rows"], tables["store_files"], tables["raw_bars"], SAMPLE_ROWS
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and totals for each manifest."""
    tables = Tables(spark, data_dir)
    return validation.summarize_validation(
        validation.validate_lines(
            tables["manifest_rows"], tables["store_files"], tables["raw_bars"]
        )
    )


def manifest_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count and time range of each completed manifest entry with its raw file."""
    tables = Tables(spark, data_dir)
    return validation.check_manifest_consistency(
        tables["manifest_rows"], tables["store_files"], tables["raw_bars"]
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw files against receipts and manifests."""
    tables = Tables(spark, data_dir)
    store = tables.store()
    receipts = check_receipts(store.receipts, store.row_counts)
    return reconcile.reconcile_store(store.files, receipts, tables["manifest_rows"])


def legacy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw file has a complete copy in the legacy layout, and flag orphaned legacy files."""
    return reconcile.reconcile_legacy(Tables(spark, data_dir)["store_files"])


def universe_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every listed stock was exported and published, and flag exports outside the universe."""
    tables = Tables(spark, data_dir)
    stocks = select_instruments(tables["universe_rows"])
    return reconcile.reconcile_universe(
        stocks, tables["manifest_rows"], tables["published_bars"], STOCK_EXPORT.asset
    )


def stale_public_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the public data directory as ``current``, ``stale``, ``no_source`` or ``leftover``."""
    tables = Tables(spark, data_dir)
    return reconcile.classify_public_files(
        tables["store_files"], tables["published_bars"]
    )


def marker_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find public files that contain a forbidden marker (a data source's brand name)."""
    return check_forbidden_markers(Tables(spark, data_dir).public_files()).or_warn()


def private_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find public files that are logs or receipts, or that contain accounts, tokens, local paths or process details."""
    return leaks.private_details(Tables(spark, data_dir).public_files())


def publication_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the snapshot's pre-publication checks and return one row per check."""
    tables = Tables(spark, data_dir)
    return run_checklist(
        instruments=select_instruments(tables["universe_rows"]),
        asset=STOCK_EXPORT.asset,
        manifest=tables["manifest_rows"],
        store=tables.store(),
        published=tables["published_bars"],
        public_files=tables.public_files(),
        reports=new_work_dir(spark, "checklist"),
    ).or_warn()
