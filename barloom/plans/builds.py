"""Queries that build and release the dataset from raw files."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barloom.functions.numbers import zero_if_null
from barloom.jobs.build import Build, BuildSpec, data_folder, report_failures
from barloom.jobs.export import ASSETS
from barloom.jobs.overlay import overlay_snapshot
from barloom.jobs.public_tree import list_public_tree_files, sync_public_tree
from barloom.jobs.release import (
    REFUSED_EMPTY,
    ReleaseSpec,
    package_snapshot,
    select_public_notes,
    refresh_dataset,
    release_dataset,
    read_released_instruments,
)
from barloom.jobs.result import JobResult
from barloom.jobs.revisions import publish_update
from barloom.jobs.upload import upload_release, verify_release
from barloom.jobs.validate import audit_snapshot
from barloom.operators import build
from barloom.operators.coverage import (
    ETF_HISTORY_FLOOR,
    SPAN_COLUMNS,
    compute_instrument_spans,
)
from barloom.operators.reconcile import with_asset
from barloom.operators.universe import etf_list, etf_listings
from barloom.plans.settings import AS_OF_DATE, STOCK_EXPORT, TRIAL_INSTRUMENTS
from barloom.schemas import BAR_KEY, INSTRUMENT_KEY
from barloom.session import materialize, run_concurrently, new_work_dir
from barloom.sinks.snapshot import Snapshot
from barloom.sources.lists import read_lines
from barloom.sources.raw_store import RawStore
from barloom.sources.tables import Tables

_RELEASE = ReleaseSpec(set_aside_failures=True)
_STOCK_RELEASE = replace(_RELEASE, build=BuildSpec("stock"))
_ETF_RELEASE = replace(
    _RELEASE,
    build=BuildSpec("etf"),
    history_floor=ETF_HISTORY_FLOOR,
    read_list=etf_listings,
)


def _require_published_unless_empty(release: JobResult) -> None:
    """Warn if the release was rejected as empty; raise if it was rejected for any other reason."""
    if release.summary["outcome"] == REFUSED_EMPTY:
        release.or_warn()
    else:
        release.or_raise()


def instrument_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw store directory with its instrument and whether a build would read it."""
    return build.classify_instrument_directories(Tables(spark, data_dir)["store_files"])


def build_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instruments whose raw files cannot be built, and why."""
    store = Tables(spark, data_dir).store()
    instruments = build.BuildInputs.of(store.files, store.bars).instruments()
    return report_failures(instruments, new_work_dir(spark, "dataset")).or_warn()


def raw_file_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each raw file contributes to a rebuilt snapshot."""
    store = Tables(spark, data_dir).store()
    return build.BuildInputs.of(store.files, store.bars).contributions()


def mislabelled_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files with rows for another instrument, outside the file's range, or with a wrong ``trade_date``."""
    store = Tables(spark, data_dir).store()
    return build.find_mislabelled_files(store.files, store.bars)


def snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snapshot from all raw files and return the bars read back from it."""
    builder = Build.plan(
        Tables(spark, data_dir).writable_store(), new_work_dir(spark, "dataset")
    )
    builder.failures.or_warn()
    return builder.write().read()


def snapshot_build_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing instruments to a copy of the published snapshot and return each instrument's outcome."""
    tables = Tables(spark, data_dir)
    dataset_dir = new_work_dir(spark, "dataset")
    published_bars = tables["published_bars"]
    Snapshot.copy_of(published_bars, data_folder(dataset_dir))
    builder = Build.plan(tables.writable_store(), dataset_dir, BuildSpec(reuse=True))
    builder.failures.or_warn()
    added_keys = builder.write().read_instruments(
        builder.instruments.where("outcome = 'built'"), BAR_KEY
    )
    return builder.describe(
        compute_instrument_spans(published_bars.select(BAR_KEY).unionByName(added_keys))
    )


def snapshot_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot with one file per instrument and summarize each instrument from its output file."""
    published_bars = Tables(spark, data_dir)["published_bars"]
    return audit_snapshot(
        Snapshot.copy_of(
            published_bars, new_work_dir(spark, "snapshot"), partitioned=False
        )
    ).or_raise()


def dataset_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release all instruments that can be built, and return the released coverage report."""
    tables = Tables(spark, data_dir)
    stock_list = read_lines(spark, tables.as_csv("universe_rows"))
    dataset_dir = new_work_dir(spark, "dataset")
    release = release_dataset(
        tables.writable_store(),
        dataset_dir,
        stock_list,
        tables.calendar_days(),
        _RELEASE,
    )
    return release.or_raise().drop("reused", "public_file")


def multi_asset_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release stocks and then ETFs into one dataset, and return the released instruments for each asset.

    Each asset has its own instrument list, history floor, calendar and reports. Assets with nothing to build are skipped.
    """
    tables = Tables(spark, data_dir)
    dataset_dir = new_work_dir(spark, "dataset")
    store = tables.writable_store()
    calendar_days = materialize(tables.calendar_days())
    releases = [
        (_STOCK_RELEASE, read_lines(spark, tables.as_csv("universe_rows"))),
        (
            _ETF_RELEASE,
            materialize(
                etf_list(tables["fund_rows"], tables["active_etfs"], AS_OF_DATE)
            ),
        ),
    ]
    for spec, instrument_list in releases:
        _require_published_unless_empty(
            release_dataset(store, dataset_dir, instrument_list, calendar_days, spec)
        )

    def read_asset_instruments(asset: str) -> DataFrame:
        return read_released_instruments(spark, dataset_dir, asset).select(
            lit(asset).alias("asset"), "*"
        )

    return reduce(
        DataFrame.union,
        (read_asset_instruments(spec.build.asset) for spec, _ in releases),
    )


def overlay_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw bars into a live copy of the snapshot and publish it atomically with its new reports.

    Returns a summary of each instrument's stored bars, joined with its row in the coverage report.
    """
    tables = Tables(spark, data_dir)
    dataset_dir = new_work_dir(spark, "dataset")
    published_bars = tables["published_bars"]
    reports_dir = new_work_dir(spark, "overlay")
    Snapshot.copy_of(published_bars, data_folder(dataset_dir))
    update_fn = partial(
        overlay_snapshot,
        raw_bars=tables["raw_bars"],
        reports=reports_dir,
        baseline=published_bars,
    )
    _require_published_unless_empty(
        publish_update(
            spark,
            dataset_dir,
            update_fn,
            tables["universe_rows"],
            tables.calendar_days(),
        )
    )
    return read_released_instruments(spark, dataset_dir).drop(
        "input_files", "duplicate_records_removed"
    )


def guarded_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt four releases over a live copy of the snapshot, and return the outcome and live state after each.

    The first adds the instruments that are not live yet. The other three overwrite: from an empty store, with the
    public folder's notes, and without notes. A release that is empty or would leak private information is rejected
    and leaves the live bars unchanged.
    """
    tables = Tables(spark, data_dir)
    dataset_dir = new_work_dir(spark, "dataset")
    store = tables.writable_store()
    Snapshot.copy_of(tables["published_bars"], data_folder(dataset_dir))

    def attempt_release(
        attempt_no: int,
        source: RawStore,
        overwrite: bool = False,
        notes: DataFrame | None = None,
    ) -> DataFrame:
        spec = replace(_RELEASE, build=BuildSpec(reuse=not overwrite))
        release = release_dataset(source, dataset_dir, spec=spec, notes=notes)
        release.or_warn()
        total_volume = zero_if_null(F.sum("volume")).alias("volume")
        live_spans = materialize(
            compute_instrument_spans(
                Snapshot.find(spark, data_folder(dataset_dir)).read(), total_volume
            )
        )
        outcome = lit(release.summary["outcome"]).alias("outcome")
        return live_spans.select(
            lit(attempt_no).alias("attempt"),
            *INSTRUMENT_KEY,
            outcome,
            *SPAN_COLUMNS,
            "volume",
        )

    attempts = [
        attempt_release(1, store),
        attempt_release(
            2, RawStore.create(spark, new_work_dir(spark, "store")), overwrite=True
        ),
        attempt_release(
            3, store, overwrite=True, notes=select_public_notes(tables.public_files())
        ),
        attempt_release(4, store, overwrite=True),
    ]
    return reduce(DataFrame.union, attempts)


def export_and_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, validate, build and release all listed stocks, and return the main coverage report columns.

    Files that fail validation are reported but still included in the release.
    """
    tables = Tables(spark, data_dir)
    release = refresh_dataset(
        tables.writable_store(),
        new_work_dir(spark, "dataset"),
        tables["universe_rows"],
        tables.responses(),
        tables.calendar_days(),
        STOCK_EXPORT,
        replace(_RELEASE, allow_invalid_files=True),
    )
    return release.or_raise().select(
        *INSTRUMENT_KEY,
        "input_files",
        "records",
        "duplicate_records_removed",
        "first_timestamp",
        "last_timestamp",
        "expected_trading_days",
        "missing_trading_days",
        "coverage_status",
    )


def public_tree_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the published bars to a public folder in the plain layout, then rebuild each asset and sync again.

    Returns every file visible under ``data/`` after each sync, with statistics computed from its rows.
    """
    tables = Tables(spark, data_dir)
    dataset_dir = new_work_dir(spark, "dataset")
    public_dir = new_work_dir(spark, "public")
    published_bars = with_asset(tables["published_bars"], tables["store_files"])

    def copy_asset(asset: str) -> None:
        Snapshot.copy_of(
            published_bars.where(col("asset") == asset).drop("asset"),
            data_folder(dataset_dir, asset),
        )

    def rebuild_asset(asset: str) -> None:
        builder = Build.plan(tables.writable_store(), dataset_dir, BuildSpec(asset))
        builder.failures.or_warn()
        if not builder.is_empty:
            builder.write()

    file_listings = []
    for release_no, release_fn in enumerate((copy_asset, rebuild_asset), 1):
        run_concurrently(spark, *(partial(release_fn, asset) for asset in ASSETS))
        # Skip the marker scan: every instrument with a plain name must have an output file.
        sync_public_tree(spark, dataset_dir, public_dir, markers=()).or_raise()
        file_listings.append(
            materialize(
                list_public_tree_files(spark, public_dir).select(
                    lit(release_no).alias("release_no"), "*"
                )
            )
        )
    return reduce(DataFrame.union, file_listings)


def remote_release_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package the published snapshot, upload part of it, resume, and verify each remote file against its local copy."""
    tables = Tables(spark, data_dir)
    dataset_dir = new_work_dir(spark, "dataset")
    remote_dir = new_work_dir(spark, "remote")
    package_snapshot(
        tables["published_bars"],
        tables.public_files(),
        dataset_dir,
        new_work_dir(spark, "left_out"),
    ).or_warn()
    upload_release(spark, dataset_dir, remote_dir, max_files=TRIAL_INSTRUMENTS)
    upload_release(spark, dataset_dir, remote_dir).or_raise()
    return verify_release(spark, dataset_dir, remote_dir).or_raise()
