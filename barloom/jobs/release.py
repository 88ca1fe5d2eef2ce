"""Build a publishable dataset from the raw store: snapshot, coverage reports, summary and leak check."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, octet_length

from barloom.functions.paths import PUBLIC_ROOT, is_safe_relative_path
from barloom.functions.text import first_matching_label, empty_if_null
from barloom.jobs.build import (
    REPORT_SORT_COLUMNS,
    Build,
    BuildSpec,
    data_folder,
    report_folder,
)
from barloom.jobs.dataset import (
    ABSENCES,
    COVERAGE,
    GAPS,
    NOTES,
    SUMMARY,
    SUMMARY_FILE,
    UNPLACED_NOTES,
    Release,
    list_readable_files,
)
from barloom.jobs.export import Export, ExportSpec, manifest_folder
from barloom.jobs.result import JobResult, format_problem, collect_single_row
from barloom.jobs.validate import validate_manifest, validation_folder
from barloom.operators.bars import distinct_bars
from barloom.operators.coverage import (
    COVERAGE_COLUMNS,
    HISTORY_FLOOR,
    SPAN_COLUMNS,
    Coverage,
    compute_instrument_spans,
)
from barloom.operators.leaks import (
    FORBIDDEN_MARKERS,
    holds_marker,
    find_marker_hits,
    private_details,
)
from barloom.operators.universe import listings
from barloom.schemas import BAR_KEY, INSTRUMENT_KEY, column_types
from barloom.session import materialize, run_concurrently
from barloom.sinks.editions import format_timestamp
from barloom.sinks.files import write_documents
from barloom.sinks.plain_tree import PlainTree, instrument_file_path
from barloom.sinks.reports import write_csv, write_csv_report
from barloom.sinks.snapshot import Snapshot
from barloom.sources.lists import read_manifest, cast_columns
from barloom.sources.raw_store import RawStore
from barloom.storage import write_json

# Maximum number of files listed in the problem message of a rejected release.
MAX_REPORTED_HITS = 20
# Possible values of ``outcome`` in a release's summary.
PUBLISHED = "published"
REFUSED_FAILURES = "refused_failures"
REFUSED_EMPTY = "refused_empty"
REFUSED_MARKER = "refused_marker"
RELEASED_INSTRUMENTS_SCHEMA = (
    "symbol string, exchange string, input_files bigint, records bigint, duplicate_records_removed bigint, "
    "first_timestamp timestamp_ntz, last_timestamp timestamp_ntz, expected_start_date date, expected_end_date date, "
    "expected_trading_days bigint, missing_trading_days bigint, coverage_status string"
)

# Object stores limit keys to 1,024 bytes; leave room for the notes folder prefix.
_MAX_NOTE_PATH_BYTES = 768
_INPUT_TOTAL_COLUMNS = ("input_files", "duplicate_records_removed")


@dataclass(frozen=True)
class ReleaseSpec:
    """Release configuration.

    With ``set_aside_failures``, instruments that fail to build are reported and skipped, and the rest are released.
    With ``allow_invalid_files``, a refresh also releases raw files that failed validation. ``read_list`` extracts the
    listing dates and status from the instrument list.
    """

    build: BuildSpec = BuildSpec()
    history_floor: dt.date = HISTORY_FLOOR
    markers: Sequence[str] = FORBIDDEN_MARKERS
    set_aside_failures: bool = False
    allow_invalid_files: bool = False
    read_list: Callable[[DataFrame], DataFrame] = listings


def result_from_hits(hits: DataFrame, description: str) -> JobResult:
    """Wrap ``hits`` in a result. If there are any, its ``problem`` lists the first paths in sort order."""
    hits = materialize(hits)
    paths = dict.fromkeys(
        hit.path for hit in hits.orderBy("path").take(MAX_REPORTED_HITS)
    )
    return JobResult(
        hits, problem=f"{description} in {', '.join(paths)}" if paths else None
    )


def check_forbidden_markers(
    files: DataFrame, markers: Sequence[str] = FORBIDDEN_MARKERS
) -> JobResult:
    """Find all files in a listing that contain a forbidden marker. Any match blocks publication."""
    return result_from_hits(find_marker_hits(files, markers), "forbidden markers")


def scan_for_leaks(
    spark: SparkSession, folder: str, markers: Sequence[str] = FORBIDDEN_MARKERS
) -> JobResult:
    """Return the ``path`` and ``kind`` of each marker or private data match in the files from ``list_readable_files``."""
    files = list_readable_files(spark, folder)
    marker_hits = find_marker_hits(files, markers).selectExpr(
        "path", "'marker' AS kind"
    )
    return result_from_hits(
        private_details(files).select("path", "kind").union(marker_hits).distinct(),
        "leaks",
    )


def write_summary(
    totals: dict[str, object], folder: str, asset: str | None = None
) -> dict[str, object]:
    """Write ``totals`` and the build timestamp to ``folder`` as the summary of an asset's snapshot."""
    built_at = dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
    record = {**totals, "built_at": built_at, "asset_kind": asset}
    write_json(f"{folder}/{SUMMARY_FILE}", record)
    return record


def _build_coverage_report(sources: DataFrame, coverage: Coverage) -> DataFrame:
    """Return each published instrument's build statistics, coverage and file path in the plain layout.

    Instruments without raw files are marked as reused.
    """
    return (
        coverage.by_instrument.join(sources, INSTRUMENT_KEY, "left")
        .selectExpr(
            *INSTRUMENT_KEY,
            "coalesce(input_files, 0) AS input_files",
            "records",
            "if(outcome = 'built', input_rows - records, 0) AS duplicate_records_removed",
            "first_timestamp",
            "last_timestamp",
            *COVERAGE_COLUMNS,
            "outcome IS DISTINCT FROM 'built' AS reused",
        )
        .withColumn("public_file", instrument_file_path())
    )


def empty_listings(spark: SparkSession) -> DataFrame:
    return listings(spark.range(0).toDF("line_no"))


def select_public_notes(public_files: DataFrame) -> DataFrame:
    """Filter a public folder's listing to the files outside its data directory."""
    return public_files.where(f"NOT startswith(path, '{PUBLIC_ROOT}/data/')")


def _new_version_folders(
    dataset: str, asset: str | None, *names: str
) -> dict[str, str]:
    version = format_timestamp()
    return {name: f"{report_folder(dataset, name, asset)}/{version}" for name in names}


def _stage_notes(
    notes: DataFrame, dataset: str, asset: str | None = None
) -> dict[str, str]:
    """Write each note's ``content`` to its relative ``path``, and return the folders for the release to reference.

    A path cannot be written as a file if it escapes the folder, is too long, is a parent directory of another note, or
    is shared by notes with different content. Such notes are stored, with their paths, as JSON lines in a separate folder.
    """
    notes = materialize(
        notes.select("path", empty_if_null("content").alias("content")).distinct()
    )
    prefixes = "transform(split(path, '/'), (name, depth) -> substring_index(path, '/', depth + 1))"
    is_valid_path = is_safe_relative_path(col("path")) & (
        octet_length("path") <= _MAX_NOTE_PATH_BYTES
    )
    path_prefixes = notes.where(is_valid_path).selectExpr(
        f"explode({prefixes}) AS path"
    )
    unique_paths = path_prefixes.groupBy("path").count().where("count = 1")
    folders = _new_version_folders(dataset, asset, NOTES, UNPLACED_NOTES)
    run_concurrently(
        notes.sparkSession,
        lambda: write_documents(
            notes.join(unique_paths, "path", "left_semi").toDF("path", "text"),
            folders[NOTES],
        ),
        lambda: notes.join(unique_paths, "path", "left_anti").write.json(
            folders[UNPLACED_NOTES], ignoreNullFields=False
        ),
    )
    return folders


def _stage_bars(builder: Build) -> Snapshot:
    """Stage the build as a draft. Reused bars in the plain layout are copied in, as they cannot be swapped atomically."""
    if isinstance(tree := builder.existing, PlainTree):
        layout = {
            "partitioned": builder.spec.partitioned,
            "zstd_level": builder.spec.zstd_level,
        }
        builder = replace(
            builder,
            existing=Snapshot.draft(distinct_bars(tree.read()), tree.folder, **layout),
        )
    return builder.stage()


def with_outcome(result: JobResult, outcome: str) -> JobResult:
    return replace(result, summary={**result.summary, "outcome": outcome})


def release_dataset(
    store: RawStore,
    dataset: str,
    instrument_list: DataFrame | None = None,
    calendar_days: DataFrame | None = None,
    spec: ReleaseSpec = ReleaseSpec(),
    notes: DataFrame | None = None,
) -> JobResult:
    """Build an asset's snapshot in ``dataset``, report on the stored data, and publish both unless a marker is found.

    Bars, reports, notes and summary are published atomically by replacing the asset's release manifest. The result
    is the coverage report as written. The release is rejected if instruments fail and ``set_aside_failures`` is off,
    if there are no instruments, or if anything visible to readers contains a marker. The result's ``problem`` and the
    ``outcome`` in its summary then give the reason, and any previous release is left unchanged.

    ``notes``, with ``path`` and ``content`` columns, replace the asset's previous notes. They are scanned before
    anything is built, so a note containing a marker is never written to the dataset's storage.
    """
    builder = Build.plan(store, dataset, spec.build)
    if builder.failures.problem and not spec.set_aside_failures:
        return with_outcome(builder.failures, REFUSED_FAILURES)
    builder.failures.or_warn()
    if builder.is_empty:
        return with_outcome(
            JobResult(
                builder.instruments, problem="there are no instruments to release"
            ),
            REFUSED_EMPTY,
        )
    if notes is not None:
        flagged_notes = notes.where(
            holds_marker("path", spec.markers) | holds_marker("content", spec.markers)
        )
        if (
            leaks := result_from_hits(flagged_notes.select("path"), "forbidden markers")
        ).problem:
            return with_outcome(leaks, REFUSED_MARKER)
    draft = _stage_bars(builder)
    failed_count = builder.failures.summary["failed"]
    return publish_with_reports(
        draft,
        dataset,
        builder.instruments,
        failed_count,
        instrument_list,
        calendar_days,
        spec,
        notes,
    )


def publish_with_reports(
    snapshot: Snapshot,
    dataset: str,
    sources: DataFrame,
    skipped_count: int,
    instrument_list: DataFrame | None,
    calendar_days: DataFrame | None,
    spec: ReleaseSpec,
    notes: DataFrame | None = None,
) -> JobResult:
    """Generate reports from a stored draft ``snapshot``, and publish both unless either contains a marker.

    ``sources`` has the ``outcome``, ``input_files`` and ``input_rows`` of the instruments that came from raw files.
    ``skipped_count`` is the number of instruments that failed to build.
    """
    spark, asset = snapshot.spark, spec.build.asset
    listings_df = (
        empty_listings(spark)
        if instrument_list is None
        else spec.read_list(instrument_list)
    )
    coverage = Coverage.measure(
        snapshot.read(BAR_KEY), listings_df, calendar_days, spec.history_floor
    )
    folders = _new_version_folders(dataset, asset, COVERAGE, GAPS, ABSENCES, SUMMARY)
    if notes is not None:
        folders |= _stage_notes(notes, dataset, asset)

    def stage_report(
        name: str, report: DataFrame, *extra_sort_columns: str
    ) -> DataFrame:
        report = materialize(report)
        write_csv(report, folders[name], [*REPORT_SORT_COLUMNS, *extra_sort_columns])
        return report

    report, gaps, absences = run_concurrently(
        spark,
        lambda: stage_report(COVERAGE, _build_coverage_report(sources, coverage)),
        lambda: stage_report(GAPS, coverage.missing_intervals(), "start_date"),
        lambda: stage_report(ABSENCES, coverage.absent()),
    )
    draft = Release(dataset, snapshot).described_by(folders)
    leaks, totals, input_totals, written_report = run_concurrently(
        spark,
        lambda: check_forbidden_markers(
            list_readable_files(spark, dataset, draft), spec.markers
        ),
        lambda: collect_single_row(
            coverage.summary_of(report, gaps, absences, snapshot.data_files())
        ),
        lambda: collect_single_row(
            report.select(*(F.sum(name).alias(name) for name in _INPUT_TOTAL_COLUMNS))
        ),
        lambda: cast_columns(draft.report(COVERAGE), dict(report.dtypes)),
    )
    if leaks.problem:
        return with_outcome(leaks, REFUSED_MARKER)
    totals |= {
        **input_totals,
        "instruments_set_aside": skipped_count,
        "release": snapshot.release_no + 1,
    }
    summary = write_summary(totals, folders[SUMMARY], asset)
    draft.snapshot.publish()
    return with_outcome(JobResult(written_report, summary), PUBLISHED)


def read_released_instruments(
    spark: SparkSession, dataset: str, asset: str | None = None
) -> DataFrame:
    """Return one row per instrument in the live release: the span of its stored bars joined to its coverage report row.

    The result is empty if the asset has no release or no reports.
    """
    release = Release.live(spark, dataset, asset)
    if release is None or not release.document(COVERAGE):
        return spark.createDataFrame([], RELEASED_INSTRUMENTS_SCHEMA)
    columns = column_types(RELEASED_INSTRUMENTS_SCHEMA)
    report = cast_columns(release.report(COVERAGE), columns).drop(*SPAN_COLUMNS)
    return (
        compute_instrument_spans(release.snapshot.read(BAR_KEY))
        .join(report, INSTRUMENT_KEY, "left")
        .select(*columns)
    )


def package_snapshot(
    published: DataFrame, public_files: DataFrame, dataset: str, reports: str
) -> JobResult:
    """Package an existing table of bars as a dataset, ready for upload. The summary is computed from the stored bars.

    The other ``public_files`` are included as notes. Excluded files are returned, each with its ``reason``. They are
    also listed in ``reports``, which should be outside the dataset because their names may contain markers.
    """
    spark = published.sparkSession
    notes = select_public_notes(public_files)
    reason = first_matching_label(
        {
            "marker": isnotnull("found_in"),
            "private_details": isnotnull("count"),
            "not_held_whole": "(octet_length(content) >= size_bytes) IS NOT TRUE",
        }
    )
    notes = materialize(
        notes.join(find_marker_hits(notes), "path", "left")
        .join(private_details(notes).groupBy("path").count(), "path", "left")
        .select("path", "content", reason.alias("reason"))
    )
    excluded = notes.select("path", "reason").dropna()
    snapshot, folders, excluded_count, _ = run_concurrently(
        spark,
        lambda: Snapshot.draft_copy(published, data_folder(dataset)),
        lambda: _stage_notes(notes.where("reason IS NULL"), dataset)
        | _new_version_folders(dataset, None, SUMMARY),
        excluded.count,
        lambda: write_csv_report(excluded, reports, ["path"]),
    )
    coverage = Coverage.measure(snapshot.read(BAR_KEY), empty_listings(spark), None)
    totals = {
        **collect_single_row(coverage.summary(snapshot.data_files())),
        "notes_left_out": excluded_count,
    }
    summary = write_summary(totals, folders[SUMMARY])
    Release(dataset, snapshot).described_by(folders).snapshot.publish()
    return JobResult(
        excluded,
        summary,
        format_problem(
            excluded_count, f"files were left out of the package; see {reports}"
        ),
    )


def refresh_dataset(
    store: RawStore,
    dataset: str,
    instrument_list: DataFrame,
    responses: DataFrame,
    calendar_days: DataFrame | None,
    export_spec: ExportSpec,
    release_spec: ReleaseSpec = ReleaseSpec(),
) -> JobResult:
    """Export one range, validate its raw files, and release the whole store. A rerun skips completed exports.

    An instrument whose export fails is released from its existing files. A file that fails validation stops the
    refresh before the build, unless ``release_spec`` allows invalid files, in which case it is only reported.
    """
    Export(store, export_spec).run(instrument_list, responses).or_warn()
    exported = read_manifest(
        store.spark, manifest_folder(store, export_spec.name)
    ).where("status = 'complete'")
    files = store.contents(only=exported.selectExpr("raw_file AS path")).of_range(
        export_spec.range.label
    )
    validation = validate_manifest(
        exported, files, validation_folder(store, export_spec.name)
    )
    if validation.problem and not release_spec.allow_invalid_files:
        return validation
    validation.or_warn()
    return release_dataset(store, dataset, instrument_list, calendar_days, release_spec)
