"""Upload a release to a remote store and verify the copy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, isnull, lit

from barloom.functions.paths import VERSION_NAME_PATTERN, base_name
from barloom.functions.text import extract_group, first_matching_label, matches
from barloom.jobs.dataset import (
    SUMMARY,
    SUMMARY_FILE,
    Release,
    get_live_releases,
    released_files,
)
from barloom.jobs.release import check_forbidden_markers, result_from_hits
from barloom.jobs.result import JobResult, format_problem, collect_single_row
from barloom.operators.leaks import FORBIDDEN_MARKERS
from barloom.session import materialize, run_concurrently
from barloom.sinks.editions import LATEST_POINTER_FILE
from barloom.sinks.files import copy_files
from barloom.sinks.manifest import MANIFEST_FILE
from barloom.sources.folders import DIGEST, FOOTER, TEXT, with_text_chunks


def _list_local_and_remote_files(
    spark: SparkSession, dataset: str, remote: str, releases: list[Release]
) -> list[DataFrame]:
    """List the ``released_files`` of the local and remote folders concurrently."""
    tasks = (
        partial(released_files, spark, folder, releases, FOOTER, TEXT, DIGEST)
        for folder in (dataset, remote)
    )
    return run_concurrently(spark, *tasks)


def _find_mismatched_summaries(files: DataFrame) -> DataFrame:
    """Return the ``path`` of each summary whose record, file or byte counts don't match its snapshot's footers."""
    stored_totals = (
        files.groupBy(extract_group("path", r"data/([^/]+)/.*\.parquet").alias("part"))
        .agg(expr("array(sum(file_rows), count(*), sum(size_bytes)) AS stored"))
        .dropna()
    )
    reported_totals = from_json(
        "content", "records bigint, normalized_files bigint, normalized_bytes bigint"
    ).alias("totals")
    asset_dir = extract_group(
        "path", f"metadata/([^/]+)/{SUMMARY}/{VERSION_NAME_PATTERN}/{SUMMARY_FILE}"
    )
    return (
        files.select("path", asset_dir.alias("part"), reported_totals)
        .dropna(subset="part")
        .join(stored_totals, "part", "left")
        .select("path", "stored", array("totals.*").alias("claimed"))
        .where(
            "transform(claimed, total -> nvl(total, 0)) != nvl(stored, array(0L, 0L, 0L))"
        )
        .select("path", lit(True).alias("is_false"))
    )


def _compute_fingerprints(files: DataFrame, prefix: str) -> DataFrame:
    """Select the metadata used to compare files without reading their bars."""
    return files.selectExpr(
        "path",
        f"size_bytes AS {prefix}_bytes",
        f"file_rows AS {prefix}_rows",
        f"struct(column_names, column_types, footer_meta) AS {prefix}_footer",
        f"digest AS {prefix}_digest",
        f"modified_at AS {prefix}_time",
    )


def _compare_files(local_files: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Return one row per local or remote file, with a ``verdict`` of 'ok' or the way the remote copy differs.

    Text files, including the summary, are compared by digest, and Parquet files by size, row count, schema and footer.
    A remote copy older than its local file is 'outdated', since a price correction may not change any of those.
    """

    def differs(attribute: str) -> Column:
        return expr(f"local_{attribute} IS DISTINCT FROM remote_{attribute}")

    verdict = first_matching_label(
        {
            "missing": isnull("remote_bytes"),
            "unexpected": isnull("local_bytes"),
            "size_differs": differs("bytes"),
            "rows_differ": differs("rows"),
            "footer_differs": differs("footer"),
            "text_differs": differs("digest"),
            "outdated": expr("local_digest IS NULL AND remote_time < local_time"),
        },
        "ok",
    )
    return (
        _compute_fingerprints(local_files, "local")
        .join(_compute_fingerprints(remote_files, "remote"), "path", "full")
        .select(
            "path",
            verdict.alias("verdict"),
            "local_bytes",
            "remote_bytes",
            "local_rows",
            "remote_rows",
        )
    )


def upload_release(
    spark: SparkSession,
    dataset: str,
    remote: str,
    max_files: int | None = None,
    markers: Sequence[str] = FORBIDDEN_MARKERS,
) -> JobResult:
    """Copy the files that are missing or different in ``remote``. Rerunning resumes an interrupted upload.

    Each asset's release manifest is written last, after all the files it references, so remote readers also switch
    atomically. ``max_files`` limits the files copied by this call, to fit an upload into a maintenance window.
    Nothing is uploaded if any file contains one of the ``markers``, or if a summary doesn't match its release's files,
    which happens when bars were updated without a new release.
    """
    releases = list(get_live_releases(spark, dataset).values())
    local_files, remote_files = _list_local_and_remote_files(
        spark, dataset, remote, releases
    )
    differing = _compare_files(local_files, remote_files).where(
        "verdict NOT IN ('ok', 'unexpected')"
    )
    leaks, summary_mismatches, pending = run_concurrently(
        spark,
        lambda: check_forbidden_markers(
            with_text_chunks(local_files, dataset), markers
        ),
        lambda: result_from_hits(
            _find_mismatched_summaries(local_files),
            "totals that are not those of the stored files",
        ),
        lambda: materialize(
            differing.select("path", col("path").alias("source"), "verdict")
        ),
    )
    if leaks.problem or summary_mismatches.problem:
        return leaks if leaks.problem else summary_mismatches
    is_deferred = base_name("path").isin(LATEST_POINTER_FILE, SUMMARY_FILE)
    data_files = pending.where(
        ~is_deferred & ~matches("path", f"data/[^/]+/{MANIFEST_FILE}")
    )
    pending_count = data_files.count()
    if max_files is not None and pending_count > max_files:
        batch = materialize(data_files.orderBy("path").limit(max_files))
        copy_files(batch, dataset, remote)
        return JobResult(
            batch,
            {"sent": max_files},
            f"{pending_count - max_files} files are still to be uploaded",
        )
    copy_files(data_files, dataset, remote)
    copy_files(pending.where(is_deferred), dataset, remote)
    # Write the manifests as read at the start: the dataset may now point to a release that has not been uploaded.
    for release in releases:
        release.snapshot.manifest.write(f"{remote}/{release.data_path}")
    return JobResult(pending, {"sent": pending_count})


def verify_release(spark: SparkSession, dataset: str, remote: str) -> JobResult:
    """Reread the remote copy of a release and give each local or remote file a ``verdict``. Any but 'ok' is a problem.

    A summary that doesn't match the remote footers is marked 'totals_differ', even if both copies are identical.
    """
    local_files, remote_files = _list_local_and_remote_files(
        spark, dataset, remote, list(get_live_releases(spark, dataset).values())
    )
    files = materialize(
        _compare_files(local_files, remote_files)
        .join(_find_mismatched_summaries(remote_files), "path", "left")
        .withColumn(
            "verdict", expr("if(verdict = 'ok' AND is_false, 'totals_differ', verdict)")
        )
        .drop("is_false")
    )
    summary = collect_single_row(
        files.selectExpr(
            "count(*) AS files",
            "count_if(verdict != 'ok') AS differing",
            "sum(remote_rows) AS records",
        )
    )
    return JobResult(
        files,
        summary,
        format_problem(
            summary["differing"], f"files differ between {dataset} and {remote}"
        ),
    )
