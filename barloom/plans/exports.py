"""Queries that run, resume and report on exports."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.codes import is_canonical
from barloom.jobs.export import Export, ExportSpec, merge_shard_manifests
from barloom.jobs.promote import promote_files
from barloom.jobs.raw_files import write_receipts
from barloom.operators import manifests
from barloom.operators.receipts import check_receipts
from barloom.operators.universe import with_code_position
from barloom.plans.settings import EXPORT_RANGE, NUM_SHARDS, STOCK_EXPORT
from barloom.plans.universe import write_etf_list
from barloom.schemas import RAW_COLUMNS
from barloom.session import materialize, run_concurrently, new_work_dir
from barloom.sinks.snapshot import Snapshot
from barloom.sources.lists import read_lines
from barloom.sources.raw_store import RawStore
from barloom.sources.tables import Tables


def _prepare_stock_export(tables: Tables) -> tuple[Export, DataFrame]:
    """Return the stock export job and the stock list read from CSV.

    The job writes to the writable store of ``tables`` and to a copy of the published snapshot.
    """
    spark = tables.spark
    published = tables["published_bars"]
    snapshot, stock_list = run_concurrently(
        spark,
        lambda: Snapshot.copy_of(published, new_work_dir(spark, "snapshot")),
        lambda: read_lines(spark, tables.as_csv("universe_rows")),
    )
    return (
        Export(tables.writable_store(), STOCK_EXPORT, snapshot, baseline=published),
        stock_list,
    )


def export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all listed stocks, resuming earlier work and updating the snapshot, and return the manifest."""
    tables = Tables(spark, data_dir)
    job, stock_list = _prepare_stock_export(tables)
    manifest = job.run(stock_list, tables.responses()).or_warn()
    return manifest.select(
        "ts_code", "status", "resume_action", "row_count", "overlap_rows", "error"
    )


def export_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted stock export, restart it, and return the final snapshot.

    At the interruption, data has been written for half of the successfully fetched instruments, and completion
    receipts for only half of those.
    """
    tables = Tables(spark, data_dir)
    job, stock_list = _prepare_stock_export(tables)
    responses = tables.responses()
    fetched = with_code_position(
        job.fetch(job.plan(stock_list), responses).where("verdict = 'ok'")
    )
    written = job.write_data(
        materialize(fetched.where("position < total / 2")), responses
    )
    write_receipts(written.where("position < total div 4"), job.store.root)

    reopened_snapshot = Snapshot.open(spark, job.snapshot.folder)
    Export(job.store, job.spec, reopened_snapshot).run(stock_list, responses).or_warn()
    return reopened_snapshot.read()


def export_etf_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ETF list, export every listed ETF to a new store, and return the raw bars read back from it."""
    tables = Tables(spark, data_dir)
    etf_list_dir = new_work_dir(spark, "etf_list")
    write_etf_list(tables, etf_list_dir)
    store = RawStore(spark, new_work_dir(spark, "store"))
    job = Export(store, ExportSpec("etf", EXPORT_RANGE, resume=False))
    job.run(
        read_lines(spark, etf_list_dir).where(is_canonical("ts_code")),
        tables.responses(),
    ).or_warn()
    return store.scan().select(*RAW_COLUMNS)


def export_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all listed stocks to one store as independent shards, and aggregate the merged manifests by shard."""
    tables = Tables(spark, data_dir)
    store = RawStore(spark, new_work_dir(spark, "store"))
    spec = replace(STOCK_EXPORT, shard_count=NUM_SHARDS, resume=False)
    shard_jobs = [
        Export(store, replace(spec, shard_index=index)) for index in range(NUM_SHARDS)
    ]
    inputs = tables["universe_rows"], tables.responses()
    for result in run_concurrently(
        spark, *(partial(job.run, *inputs) for job in shard_jobs)
    ):
        result.or_warn()
    return (
        merge_shard_manifests(store, spec.asset, NUM_SHARDS)
        .groupBy("shard")
        .agg(
            *manifests.run_count_aggregates(),
            F.min("first_trade_time").alias("first_trade_time"),
            F.max("last_trade_time").alias("last_trade_time"),
        )
        .select(
            "shard",
            "selected",
            "completed",
            "failed",
            "records",
            "first_trade_time",
            "last_trade_time",
            "status",
        )
    )


def receipt_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each completion receipt against its raw file."""
    store = Tables(spark, data_dir).store()
    checked_receipts = check_receipts(store.receipts, store.row_counts)
    return checked_receipts.select(
        "path", "raw_file", "claimed_rows", "file_rows", "state"
    )


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which stocks to skip and which to fetch when resuming the interrupted export."""
    tables = Tables(spark, data_dir)
    plan = Export(tables.writable_store(), STOCK_EXPORT).plan(tables["universe_rows"])
    return plan.select("ts_code", "receipt_path", "action", "reason")


def manifest_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the manifest of the interrupted export from its receipts."""
    tables = Tables(spark, data_dir)
    return (
        Export(tables.writable_store(), STOCK_EXPORT)
        .recover_manifest(tables["universe_rows"])
        .rows
    )


def promote_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the raw file of each complete manifest line to the legacy layout, and return the outcome per line."""
    tables = Tables(spark, data_dir)
    plan = promote_files(tables["manifest_rows"], tables.writable_store()).or_warn()
    return plan.select("line_no", "ts_code", "target_path", "outcome", "records")


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the completed, skipped and failed instruments in each export run."""
    return manifests.count_run_outcomes(Tables(spark, data_dir)["manifest_rows"])


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest export state and its current number of consecutive failed runs."""
    return manifests.compute_failure_streaks(Tables(spark, data_dir)["manifest_rows"])


def exported_range_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each instrument's exported time ranges into contiguous spans."""
    return manifests.compute_exported_spans(Tables(spark, data_dir)["manifest_rows"])
