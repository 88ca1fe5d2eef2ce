"""Maintain a released dataset: publish updates with their reports, roll back, and find unused versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    map_values,
    transform,
    when,
)

from barloom.functions.numbers import zero_if_null
from barloom.functions.paths import VERSION_NAME_PATTERN
from barloom.functions.text import extract_group
from barloom.jobs.build import data_folder, report_folder
from barloom.jobs.dataset import (
    ABSENCES,
    COVERAGE,
    GAPS,
    NOTES,
    SUMMARY,
    UNPLACED_NOTES,
    Release,
)
from barloom.jobs.release import (
    REFUSED_EMPTY,
    REFUSED_FAILURES,
    ReleaseSpec,
    publish_with_reports,
    with_outcome,
)
from barloom.jobs.result import JobResult, collect_single_row
from barloom.schemas import INSTRUMENT_KEY
from barloom.session import materialize
from barloom.sinks.editions import format_timestamp
from barloom.sinks.manifest import EARLIER_MANIFESTS, HISTORY, MANIFEST_FILE
from barloom.sinks.snapshot import Snapshot, WorkingCopy
from barloom.sources.folders import FOOTER, FileSource
from barloom.storage import exists

# A job that modifies the bars of the given snapshot, such as an overlay, a backfill or a unit correction.
UpdateFn = Callable[[Snapshot], JobResult]

_RELEASE_DOCUMENTS = (COVERAGE, GAPS, ABSENCES, SUMMARY, NOTES, UNPLACED_NOTES)
_MANIFEST_SCHEMA = (
    "number int, published_at string, restored_from int, described int, documents map<string, string>, "
    "history array<struct<folder: string>>, recent array<struct<folder: string>>"
)


def _require_live_release(
    spark: SparkSession, dataset: str, asset: str | None
) -> Release:
    release = Release.live(spark, dataset, asset)
    if release is None:
        raise ValueError(f"nothing has been released in {data_folder(dataset, asset)}")
    return release


def _reused_sources(release: Release) -> DataFrame:
    """Return the instruments of ``release`` as build sources, all marked as reused."""
    if release.document(COVERAGE):
        report = release.report(COVERAGE)
    else:
        report = release.snapshot.spark.read.schema(
            "symbol string, exchange string, input_files string"
        ).parquet()
    return report.selectExpr(
        *INSTRUMENT_KEY,
        "bigint(input_files) AS input_files",
        "'reused' AS outcome",
        "0 AS input_rows",
    )


def publish_update(
    spark: SparkSession,
    dataset: str,
    update: UpdateFn | None = None,
    instrument_list: DataFrame | None = None,
    calendar_days: DataFrame | None = None,
    spec: ReleaseSpec = ReleaseSpec(),
) -> JobResult:
    """Run ``update`` on a working copy of an asset's live bars, and atomically publish the result with new reports.

    Readers never see new bars with the old summary, however many writes the update makes. If the update reports a
    problem, leaves no bars or introduces a marker, nothing is published and ``outcome`` gives the reason. Without an
    ``update``, the reports are just regenerated, which is needed after a stream has appended bars. Recent bars are
    compacted into history, and notes are preserved.

    Returns the same result as ``release_dataset``, with the update's own summary under ``update``.
    """
    live = _require_live_release(spark, dataset, spec.build.asset)
    working_copy = WorkingCopy.of(live.snapshot)
    update_result = update(working_copy) if update else JobResult(working_copy.read())
    if update_result.problem:
        return with_outcome(update_result, REFUSED_FAILURES)
    working_copy.settle()
    if not working_copy.manifest.history:
        return with_outcome(
            replace(update_result, problem="there are no bars to release"),
            REFUSED_EMPTY,
        )
    sources = _reused_sources(live)
    skipped_count = (live.summary() or {}).get("instruments_set_aside", 0)
    result = publish_with_reports(
        working_copy.as_draft(),
        dataset,
        sources,
        skipped_count,
        instrument_list,
        calendar_days,
        spec,
    )
    return replace(result, summary={**result.summary, "update": update_result.summary})


def repack_history(snapshot: Snapshot) -> JobResult:
    """Run ``Snapshot.repack`` and return usage per version. ``find_unused_versions`` may list more versions afterwards."""
    retired_versions = snapshot.repack()
    usage = materialize(snapshot.edition_usage())
    totals = (zero_if_null(F.sum(name)).alias(name) for name in ("files", "live_files"))
    return JobResult(
        usage,
        {
            "retired_editions": len(retired_versions),
            **collect_single_row(usage.select(*totals)),
        },
    )


def _is_release_intact(release: Release) -> bool:
    """Check that everything ``release`` references is still in storage. Only the footers of bar files are read."""
    snapshot = release.snapshot
    manifest = release.snapshot.manifest
    files = FileSource(snapshot.spark, snapshot.folder).under(*manifest.bar_folders)
    stored_count = (
        files.where(~col("path").rlike("/[_.]"))
        .read(FOOTER)
        .select(F.sum("file_rows"))
        .first()[0]
        or 0
    )
    # A release with an empty set of notes has no notes folder.
    has_documents = all(
        exists(release.document(name)) for name in manifest.documents if name != NOTES
    )
    return has_documents and stored_count == sum(
        version.records for version in (*manifest.history, *manifest.recent)
    )


def roll_back(
    spark: SparkSession,
    dataset: str,
    asset: str | None = None,
    number: int | None = None,
) -> Release:
    """Republish the bars, reports, notes and summary of release ``number``, by default the one before the live release.

    It gets the next release number, so running servers pick it up and the rollback can itself be undone. No bars are
    copied. Raises ``ValueError`` if the storage's retention policy has deleted any part of the release.
    """
    live = _require_live_release(spark, dataset, asset).snapshot
    number = live.release_no - 1 if number is None else number
    target = Release.numbered(spark, dataset, asset, number)
    if target is None or not _is_release_intact(target):
        raise ValueError(f"{live.folder} does not hold the whole of a release {number}")
    manifest = target.snapshot.manifest
    reports_release_no = (
        live.release_no + 1 if manifest.is_described else manifest.described
    )
    replace(manifest, number=live.release_no, described=reports_release_no).publish(
        live.folder, restored_from=number
    )
    return _require_live_release(spark, dataset, asset)


def _read_manifests(live: Release) -> DataFrame:
    paths = [
        f"{live.snapshot.folder}/{name}" for name in (MANIFEST_FILE, EARLIER_MANIFESTS)
    ]
    manifests = live.snapshot.spark.read.json(
        list(filter(exists, paths)), _MANIFEST_SCHEMA, multiLine=True
    )
    # The live manifest is in both locations, and a writer interrupted just before its commit leaves a newer one behind.
    return manifests.withColumn("documents", map_values("documents")).distinct()


def _read_published_manifests(live: Release) -> DataFrame:
    return _read_manifests(live).where(col("number") <= live.snapshot.release_no)


def _history_published_at(live: Release) -> str:
    """Return the publish time of the release that last changed the history folders."""
    manifests = _read_published_manifests(live)
    folders = "/".join(version.folder for version in live.snapshot.manifest.history)
    differing = manifests.where(array_join("history.folder", "/") != folders)
    last_differing_no = differing.select(F.max("number")).first()[0] or 0
    return (
        manifests.where(col("number") > last_differing_no)
        .select(F.min("published_at"))
        .first()[0]
    )


def get_release_history(
    spark: SparkSession, dataset: str, asset: str | None = None
) -> DataFrame:
    """Return one row per release: publish time, restored release, version counts, and whether its reports are current."""
    return _read_published_manifests(
        _require_live_release(spark, dataset, asset)
    ).selectExpr(
        "number AS release_no",
        "published_at",
        "restored_from",
        "size(history) AS history_editions",
        "size(recent) AS recent_editions",
        "described <=> number AS is_described",
    )


def find_unused_versions(
    spark: SparkSession, dataset: str, asset: str | None = None, keep: int = 1
) -> DataFrame:
    """Return the ``folder``, ``files`` and ``size_bytes`` of each version not referenced by the last ``keep`` releases.

    These are safe to delete, which is left to the caller. Age alone is not enough: the live release reads old quarters
    from the version that first stored them. Versions created since the last release are excluded, as they may be
    drafts. So are history versions created since the history last changed, because an in-flight compaction can still
    commit after later streaming batches.
    """
    if keep < 1:
        raise ValueError("the live release must be kept")
    live = _require_live_release(spark, dataset, asset)
    bar_folders = transform(
        concat("history", "recent"),
        lambda version: concat_ws("/", lit(live.data_path), version.folder),
    )
    retained_manifests = _read_manifests(live).where(
        col("number") > live.snapshot.release_no - keep
    )
    referenced_folders = retained_manifests.select(
        explode(concat(bar_folders, "documents")).alias("folder")
    )

    document_folders = (
        report_folder(dataset, name, asset).removeprefix(f"{dataset}/")
        for name in _RELEASE_DOCUMENTS
    )
    files = FileSource(spark, dataset).under(live.data_path, *document_folders).read()
    folder, created_at = (
        extract_group("path", f"(.*?({VERSION_NAME_PATTERN}))/.*", group)
        for group in (1, 2)
    )
    publish_times = _history_published_at(live), live.snapshot.manifest.published_at
    history_cutoff, release_cutoff = (
        format_timestamp(dt.datetime.fromisoformat(time)) for time in publish_times
    )
    return (
        files.where(
            created_at
            < when(
                folder.startswith(f"{live.data_path}/{HISTORY}/"), history_cutoff
            ).otherwise(release_cutoff)
        )
        .groupBy(folder.alias("folder"))
        .agg(count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
        .join(referenced_folders, "folder", "left_anti")
    )
