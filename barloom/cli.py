"""Command-line interface. Each command runs one job, prints its summary as JSON, and exits with code 2 on failure."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.backfill import backfill_gaps
from barloom.jobs.build import Build, BuildSpec, data_folder, report_folder
from barloom.jobs.dataset import list_readable_files
from barloom.jobs.export import (
    ASSETS,
    Export,
    ExportRange,
    ExportSpec,
    manifest_folder,
    merge_shard_manifests,
)
from barloom.jobs.lists import (
    build_etf_list,
    validate_code_list,
    convert_csv_to_parquet,
    read_calendars,
)
from barloom.jobs.overlay import (
    read_validated_bars,
    overlay_snapshot,
    repair_volume_units,
)
from barloom.jobs.promote import promote_files
from barloom.jobs.public_tree import sync_public_tree
from barloom.jobs.release import (
    ReleaseSpec,
    empty_listings,
    refresh_dataset,
    release_dataset,
    scan_for_leaks,
)
from barloom.jobs.result import JobFailed, JobResult, collect_single_row
from barloom.jobs.revisions import (
    UpdateFn,
    get_release_history,
    publish_update,
    repack_history,
    roll_back,
    find_unused_versions,
)
from barloom.jobs.upload import upload_release, verify_release
from barloom.jobs.validate import (
    audit_snapshot,
    run_checklist,
    validate_manifest,
    validation_folder,
)
from barloom.operators.coverage import (
    ETF_HISTORY_FLOOR,
    HISTORY_FLOOR,
    PROVIDER_FIRST_DAY,
)
from barloom.operators.leaks import FORBIDDEN_MARKERS
from barloom.operators.responses import MAX_RETRIES
from barloom.operators.universe import listings, select_instruments
from barloom.plans.catalog import discover_queries
from barloom.schemas import TABLE_SCHEMAS
from barloom.session import get_session
from barloom.sinks.manifest import ZSTD_LEVEL, ConcurrentRelease
from barloom.sinks.plain_tree import PUBLIC_ZSTD_LEVEL
from barloom.sinks.reports import write_parquet_report
from barloom.sinks.snapshot import Snapshot
from barloom.sinks.stored_bars import StoredBars
from barloom.sources.lists import read_csv, read_documents, read_lines, read_manifest
from barloom.sources.raw_store import RawStore
from barloom.streaming.bars import SnapshotUpdater
from barloom.streaming.exports import ResponseIngestor
from barloom.streaming.requests import RequestInbox, RequestServer
from barloom.streaming.runner import read_parquet_stream

MARKET_TIMEZONE = "Asia/Shanghai"
EXIT_JOB_FAILED = 2
LISTED_RELEASES, KEPT_RELEASES = 20, 2

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], JobResult]

OPTIONS = {
    "store": {
        "required": True,
        "help": "the store's root, which holds raw/, legacy/ and meta/",
    },
    "dataset": {
        "required": True,
        "help": "the data set's folder, which holds data/ and metadata/",
    },
    "responses": {"required": True, "help": "the provider's responses, as Parquet"},
    "instruments": {"help": "the instrument list, as CSV or from convert-list"},
    "codes": {"nargs": "+", "help": "codes to export in place of a list"},
    "asset": {"choices": ASSETS, "default": ASSETS[0]},
    "start": {
        "default": f"{PROVIDER_FIRST_DAY:%Y%m%d}",
        "help": "yyyyMMdd or yyyyMMddHHmmss",
    },
    "end": {"help": "as --start; by default, now at the market"},
    "statuses": {
        "default": "L",
        "help": "listing statuses to export, separated by commas; empty for all",
    },
    "shard-index": {"type": int, "default": 0},
    "shard-count": {"type": int, "default": 1},
    "limit": {"type": int, "help": "only the first instruments, for a trial run"},
    "retries": {"type": int, "default": MAX_RETRIES},
    "no-resume": {
        "action": "store_true",
        "help": "fetch even what has a valid receipt",
    },
    "overlay": {
        "metavar": "DATASET",
        "help": "also upsert the fetched bars into this data set",
    },
    "manifest": {
        "help": "a manifest, as CSV or from convert-list; by default, the asset's latest"
    },
    "sample-rows": {
        "type": int,
        "help": "check only this many evenly spaced rows of each file",
    },
    "validated": {
        "action": "store_true",
        "help": "use only files that pass validation",
    },
    "overwrite": {
        "action": "store_true",
        "help": "rebuild the instruments that the snapshot already has",
    },
    "single-file": {
        "action": "store_true",
        "help": "one file per instrument, not one per instrument and quarter",
    },
    "zstd-level": {
        "type": int,
        "help": f"by default {ZSTD_LEVEL} in a data set and {PUBLIC_ZSTD_LEVEL} in public",
    },
    "calendars": {"help": "a trading calendar as JSON, or a folder of them"},
    "history-floor": {
        "type": dt.date.fromisoformat,
        "help": "no bars are expected earlier; by default, the asset's",
    },
    "markers": {
        "nargs": "*",
        "default": FORBIDDEN_MARKERS,
        "help": "words that must not be published",
    },
    "set-aside-failures": {
        "action": "store_true",
        "help": "release the rest if some instruments fail",
    },
    "allow-invalid-files": {
        "action": "store_true",
        "help": "release raw files even if they fail validation",
    },
    "with-reports": {
        "action": "store_true",
        "help": "publish the bars together with renewed reports and summary",
    },
    "to": {
        "type": int,
        "help": "the number of the release; by default, the one before the live one",
    },
    "last": {
        "type": int,
        "default": LISTED_RELEASES,
        "help": "how many releases to show",
    },
    "keep": {
        "type": int,
        "default": KEPT_RELEASES,
        "help": "how many of the last releases are to stay readable",
    },
    "funds": {"required": True, "help": "the fund list, as CSV"},
    "active": {"help": "the ETFs already being collected, as CSV"},
    "csv": {"required": True, "help": "a list or manifest, as CSV"},
    "as-of": {"help": "yyyyMMdd; by default, today at the market"},
    "output": {"required": True, "help": "the folder to write to"},
    "remote": {"required": True, "help": "the URI of the remote copy"},
    "public": {
        "required": True,
        "help": "the URI of the public folder in the plain layout",
    },
    "max-files": {"type": int, "help": "stop after this many files"},
    "inbox": {"required": True, "help": "the folder in which files arrive"},
    "sectors": {"required": True, "help": "a CSV with the columns sector and ts_code"},
    "name": {
        "required": True,
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "tables": {"required": True, "help": "the folder of tables"},
    "every": {"help": "keep running, with a batch every so often, as in '30 seconds'"},
}
EXPORT_OPTIONS = "store instruments codes asset start end statuses shard-index shard-count limit retries no-resume"
BUILD_OPTIONS = "store dataset asset limit single-file zstd-level"
REPORT_OPTIONS = "instruments calendars history-floor markers"
RELEASE_OPTIONS = f"{BUILD_OPTIONS} {REPORT_OPTIONS} set-aside-failures"
UPDATE_OPTIONS = f"store dataset asset with-reports {REPORT_OPTIONS}"


def _market_now() -> str:
    return f"{dt.datetime.now(ZoneInfo(MARKET_TIMEZONE)):%Y%m%d%H%M%S}"


def _export_spec(options: Options) -> ExportSpec:
    return ExportSpec(
        options.asset,
        ExportRange.parse(options.start, options.end or _market_now()),
        statuses=options.statuses.split(","),
        shard_index=options.shard_index,
        shard_count=options.shard_count,
        limit=options.limit,
        resume=not options.no_resume,
        retries=options.retries,
    )


def _build_spec(options: Options) -> BuildSpec:
    reuse = options.command is not refresh and not options.overwrite
    return BuildSpec(
        options.asset,
        options.limit,
        reuse,
        not options.single_file,
        options.zstd_level or ZSTD_LEVEL,
    )


def _history_floor(options: Options) -> dt.date:
    return options.history_floor or (
        ETF_HISTORY_FLOOR if options.asset == "etf" else HISTORY_FLOOR
    )


def _release_spec(options: Options) -> ReleaseSpec:
    return ReleaseSpec(
        _build_spec(options),
        _history_floor(options),
        options.markers,
        options.set_aside_failures,
    )


def _read_instrument_list(spark: SparkSession, options: Options) -> DataFrame:
    if options.codes:
        codes = spark.createDataFrame(
            list(enumerate(options.codes)), "line_no bigint, ts_code string"
        )
        validate_code_list(codes).or_raise()
        return codes
    if not options.instruments:
        raise ValueError("give --instruments or --codes")
    return read_lines(spark, options.instruments)


def _read_responses(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["bar_responses"]).parquet(options.responses)


def _read_manifest(store: RawStore, options: Options) -> DataFrame:
    manifest = read_manifest(
        store.spark, options.manifest or manifest_folder(store, options.asset)
    )
    return manifest.fillna({"asset": options.asset})


def _read_calendar_days(spark: SparkSession, options: Options) -> DataFrame | None:
    if not options.calendars:
        return None
    documents = read_documents(spark, options.calendars)
    return read_calendars(
        documents, report_folder(options.dataset, "calendar_problems", options.asset)
    ).or_raise()


def _load_existing_snapshot(spark: SparkSession, options: Options) -> StoredBars:
    snapshot = Snapshot.find(spark, data_folder(options.dataset, options.asset))
    if snapshot is None:
        raise ValueError(f"there is no {options.asset} snapshot in {options.dataset}")
    return snapshot


def _read_optional_instrument_list(
    spark: SparkSession, options: Options
) -> DataFrame | None:
    return read_lines(spark, options.instruments) if options.instruments else None


def _run_update_with_reports(
    spark: SparkSession, options: Options, update_fn: UpdateFn | None
) -> JobResult:
    spec = ReleaseSpec(
        BuildSpec(options.asset), _history_floor(options), options.markers
    )
    instruments = _read_optional_instrument_list(spark, options)
    calendar_days = _read_calendar_days(spark, options)
    return publish_update(
        spark, options.dataset, update_fn, instruments, calendar_days, spec
    )


def _run_update(
    snapshot: StoredBars, options: Options, update_fn: UpdateFn
) -> JobResult:
    return (
        _run_update_with_reports(snapshot.spark, options, update_fn)
        if options.with_reports
        else update_fn(snapshot)
    )


def _result_with_label_counts(
    df: DataFrame, label_col: str, error: str | None = None
) -> JobResult:
    """Return a result for ``df`` whose summary holds the row count per value of the low-cardinality ``label_col``."""
    return JobResult(df, dict(df.groupBy(label_col).count().collect()), error)


def etf_list(spark: SparkSession, options: Options) -> JobResult:
    """Build the list of exchange-listed ETFs."""
    return build_etf_list(
        spark,
        options.funds,
        options.active,
        options.output,
        options.as_of or _market_now()[:8],
    )


def convert_list(spark: SparkSession, options: Options) -> JobResult:
    """Convert a large CSV list or manifest to Parquet part files."""
    return convert_csv_to_parquet(spark, options.csv, options.output)


def export(spark: SparkSession, options: Options) -> JobResult:
    """Export provider responses as raw files, receipts and a manifest."""
    spec = _export_spec(options)
    snapshot = (
        Snapshot.open(spark, data_folder(options.overlay, options.asset))
        if options.overlay
        else None
    )
    job = Export(RawStore(spark, options.store), spec, snapshot)
    return job.run(
        _read_instrument_list(spark, options), _read_responses(spark, options)
    )


def recover_manifest(spark: SparkSession, options: Options) -> JobResult:
    """Rebuild the manifest of an interrupted export from its receipts."""
    job = Export(RawStore(spark, options.store), _export_spec(options))
    return _result_with_label_counts(
        job.recover_manifest(_read_instrument_list(spark, options)).rows, "status"
    )


def merge_shards(spark: SparkSession, options: Options) -> JobResult:
    """Merge the manifests of an export's shards."""
    return _result_with_label_counts(
        merge_shard_manifests(
            RawStore(spark, options.store), options.asset, options.shard_count
        ),
        "status",
    )


def validate(spark: SparkSession, options: Options) -> JobResult:
    """Validate each manifest entry against its raw file."""
    store = RawStore(spark, options.store)
    manifest = _read_manifest(store, options)
    report_dir = validation_folder(store, options.asset)
    referenced_contents = store.contents(
        only=manifest.selectExpr("raw_file AS path").distinct()
    )
    return validate_manifest(
        manifest, referenced_contents, report_dir, options.sample_rows
    )


def promote(spark: SparkSession, options: Options) -> JobResult:
    """Promote completed raw files to the legacy layout."""
    store = RawStore(spark, options.store)
    return promote_files(_read_manifest(store, options), store)


def overlay(spark: SparkSession, options: Options) -> JobResult:
    """Upsert an asset's raw bars into a dataset's snapshot."""
    store = RawStore(spark, options.store)
    contents = store.contents(options.asset)
    report_dir = f"{store.root}/meta/overlay"
    bars = (
        read_validated_bars(_read_manifest(store, options), contents, report_dir)
        if options.validated
        else contents.bars
    )
    snapshot = Snapshot.open(spark, data_folder(options.dataset, options.asset))
    return _run_update(
        snapshot, options, partial(overlay_snapshot, raw_bars=bars, reports=report_dir)
    )


def backfill(spark: SparkSession, options: Options) -> JobResult:
    """Backfill a snapshot's missing trading days from the raw store or provider responses."""
    if not options.calendars:
        raise ValueError("give --calendars, without which no day counts as missing")
    snapshot = _load_existing_snapshot(spark, options)
    backfill_fn = partial(
        backfill_gaps,
        store=RawStore(spark, options.store),
        responses=_read_responses(spark, options),
        listings=(
            listings(read_lines(spark, options.instruments))
            if options.instruments
            else empty_listings(spark)
        ),
        calendar_days=_read_calendar_days(spark, options),
        reports=f"{options.store}/meta/backfill/{options.asset}",
        asset=options.asset,
        history_floor=_history_floor(options),
    )
    return _run_update(snapshot, options, backfill_fn)


def repair_units(spark: SparkSession, options: Options) -> JobResult:
    """Rescale snapshot volumes that are stored in the wrong unit."""
    store = RawStore(spark, options.store)
    report_dir = f"{options.store}/meta/repairs"
    repair_fn = partial(
        repair_volume_units,
        raw_bars=store.contents(options.asset).bars,
        reports=report_dir,
    )
    return _run_update(_load_existing_snapshot(spark, options), options, repair_fn)


def build(spark: SparkSession, options: Options) -> JobResult:
    """Build a snapshot from an asset's raw files."""
    job = Build.plan(
        RawStore(spark, options.store), options.dataset, _build_spec(options)
    )
    if job.is_empty:
        raise ValueError(job.failures.problem or "there are no instruments to build")
    job.write()
    return _result_with_label_counts(job.instruments, "outcome", job.failures.problem)


def release(spark: SparkSession, options: Options) -> JobResult:
    """Build a snapshot, report on its coverage and scan it for forbidden markers."""
    store = RawStore(spark, options.store)
    calendar_days = _read_calendar_days(spark, options)
    return release_dataset(
        store,
        options.dataset,
        _read_optional_instrument_list(spark, options),
        calendar_days,
        _release_spec(options),
    )


def report(spark: SparkSession, options: Options) -> JobResult:
    """Regenerate the reports and summary for the current snapshot, e.g. after streaming updates."""
    return _run_update_with_reports(spark, options, None)


def releases(spark: SparkSession, options: Options) -> JobResult:
    """List an asset's latest releases."""
    history = get_release_history(spark, options.dataset, options.asset).orderBy(
        "release_no", ascending=False
    )
    return JobResult(
        history, {"releases": [row.asDict() for row in history.take(options.last)]}
    )


def rollback(spark: SparkSession, options: Options) -> JobResult:
    """Republish an earlier release with its reports, notes and summary."""
    snapshot = roll_back(spark, options.dataset, options.asset, options.to).snapshot
    summary = {
        "release": snapshot.release_no,
        "restored_from": snapshot.manifest.restored_from,
    }
    return JobResult(snapshot.read(), summary)


def unused(spark: SparkSession, options: Options) -> JobResult:
    """Write a Parquet report of the versions that no retained release references and that can be deleted."""
    unused_versions = write_parquet_report(
        find_unused_versions(spark, options.dataset, options.asset, options.keep),
        options.output,
    )
    return JobResult(
        unused_versions,
        collect_single_row(
            unused_versions.selectExpr(
                "count(*) AS editions", "nvl(sum(size_bytes), 0) AS bytes"
            )
        ),
    )


def refresh(spark: SparkSession, options: Options) -> JobResult:
    """Export, validate, rebuild and release in a single run."""
    return refresh_dataset(
        RawStore(spark, options.store),
        options.dataset,
        _read_instrument_list(spark, options),
        _read_responses(spark, options),
        _read_calendar_days(spark, options),
        _export_spec(options),
        replace(
            _release_spec(options), allow_invalid_files=options.allow_invalid_files
        ),
    )


def audit(spark: SparkSession, options: Options) -> JobResult:
    """Check the schema and timestamp order of a snapshot's files."""
    return audit_snapshot(_load_existing_snapshot(spark, options))


def scan(spark: SparkSession, options: Options) -> JobResult:
    """Scan a dataset for forbidden markers and sensitive information."""
    return scan_for_leaks(spark, options.dataset, options.markers)


def checklist(spark: SparkSession, options: Options) -> JobResult:
    """Run all pre-publication checks on a dataset."""
    store = RawStore(spark, options.store)
    return run_checklist(
        instruments=select_instruments(
            _read_instrument_list(spark, options), options.statuses.split(",")
        ),
        asset=options.asset,
        manifest=_read_manifest(store, options),
        store=store.contents(options.asset),
        published=_load_existing_snapshot(spark, options).read(),
        public_files=list_readable_files(spark, options.dataset),
        reports=f"{store.root}/meta/checklist",
        markers=options.markers,
    )


def upload(spark: SparkSession, options: Options) -> JobResult:
    """Upload a dataset to a remote store, resuming any partial upload, and verify the copy."""
    upload_release(
        spark, options.dataset, options.remote, options.max_files, options.markers
    ).or_raise()
    return verify_release(spark, options.dataset, options.remote)


def sync(spark: SparkSession, options: Options) -> JobResult:
    """Sync a dataset's current releases to a public folder with one file per instrument."""
    return sync_public_tree(
        spark,
        options.dataset,
        options.public,
        zstd_level=options.zstd_level or PUBLIC_ZSTD_LEVEL,
        max_files=options.max_files,
        markers=options.markers,
    )


def serve(spark: SparkSession, options: Options) -> JobResult:
    """Process request files as they arrive in a folder, and count them by outcome, including pending and ignored."""
    snapshot = _load_existing_snapshot(spark, options)
    inbox = RequestInbox(
        RequestServer(snapshot.folder, read_csv(spark, options.sectors), options.output)
    )
    inbox.watch(spark, options.inbox, options.every).awaitTermination()
    return _result_with_label_counts(
        inbox.read(spark).selectExpr(
            "*", "if(ok, 'ok', coalesce(error, state)) AS verdict"
        ),
        "verdict",
    )


def ingest(spark: SparkSession, options: Options) -> JobResult:
    """Ingest responses as they arrive in a folder, writing raw files and receipts."""
    job = ResponseIngestor(options.store)
    job.start(
        read_parquet_stream(spark, options.inbox, TABLE_SCHEMAS["bar_responses"]),
        options.every,
    ).awaitTermination()
    return _result_with_label_counts(job.read(spark), "status")


def follow(spark: SparkSession, options: Options) -> JobResult:
    """Upsert an asset's raw files into a dataset's snapshot as they are created or rewritten."""
    job = SnapshotUpdater(
        Snapshot.open(spark, data_folder(options.dataset, options.asset)),
        options.output,
    )
    job.follow(
        RawStore(spark, options.store), options.asset, options.every
    ).awaitTermination()
    return JobResult(job.snapshot.read(), {"release": job.snapshot.release_no})


def settle(spark: SparkSession, options: Options) -> JobResult:
    """Merge recently streamed bars into the snapshot's history."""
    snapshot = _load_existing_snapshot(spark, options)
    if isinstance(snapshot, Snapshot):
        snapshot.settle()
    return JobResult(snapshot.read(), {"release": snapshot.release_no})


def repack(spark: SparkSession, options: Options) -> JobResult:
    """Compact mostly superseded versions by copying out their live data, so they are no longer referenced."""
    snapshot = _load_existing_snapshot(spark, options)
    if not isinstance(snapshot, Snapshot):
        raise ValueError(
            f"{snapshot.folder} has the plain layout, which has no editions"
        )
    return _run_update(snapshot, options, repack_history)


def query(spark: SparkSession, options: Options) -> JobResult:
    """Run a predefined query on a folder of tables and write the result as Parquet."""
    result = write_parquet_report(
        discover_queries()[options.name](spark, options.tables), options.output
    )
    return JobResult(result, {"rows": result.count()})


COMMANDS: dict[Command, str] = {
    etf_list: "funds active as-of output",
    convert_list: "csv output",
    export: f"{EXPORT_OPTIONS} responses overlay",
    recover_manifest: EXPORT_OPTIONS,
    merge_shards: "store asset shard-count",
    validate: "store asset manifest sample-rows",
    promote: "store asset manifest",
    overlay: f"{UPDATE_OPTIONS} manifest validated",
    backfill: f"{UPDATE_OPTIONS} responses",
    repair_units: UPDATE_OPTIONS,
    build: f"{BUILD_OPTIONS} overwrite",
    release: f"{RELEASE_OPTIONS} overwrite",
    report: f"dataset asset {REPORT_OPTIONS}",
    releases: "dataset asset last",
    rollback: "dataset asset to",
    unused: "dataset asset keep output",
    refresh: f"{EXPORT_OPTIONS} responses {RELEASE_OPTIONS} allow-invalid-files",
    audit: "dataset asset",
    scan: "dataset markers",
    checklist: "store dataset asset instruments codes statuses manifest markers",
    upload: "dataset remote max-files markers",
    sync: "dataset public zstd-level max-files markers",
    serve: "inbox dataset asset sectors output every",
    ingest: "inbox store every",
    follow: "store asset dataset output every",
    settle: "dataset asset",
    repack: f"dataset asset with-reports {REPORT_OPTIONS}",
    query: "name tables output",
}


def parse_options(argv: Sequence[str] | None = None) -> Options:
    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in dict.fromkeys(option_names.split()):
            subparser.add_argument(f"--{name}", **OPTIONS[name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    options = parse_options(argv)
    try:
        result = options.command(
            SparkSession.getActiveSession() or get_session(), options
        )
        print(json.dumps(result.summary, indent=2, default=str))
        result.or_raise()
    except (JobFailed, ConcurrentRelease, ValueError) as exc:
        print(f"barloom: {exc}", file=sys.stderr)
        return EXIT_JOB_FAILED
    return 0
