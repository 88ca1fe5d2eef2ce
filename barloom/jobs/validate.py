"""Checks that gate publication: batch validation, the release checklist and the audit of a written snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
)

from barloom.jobs.result import JobResult, format_problem, collect_single_row
from barloom.operators.leaks import FORBIDDEN_MARKERS, find_marker_hits, private_details
from barloom.operators.manifests import LINE_ORDER
from barloom.operators.ordered import latest
from barloom.operators.overlay import find_changed_bars, get_latest_incoming_bars
from barloom.operators.reconcile import reconcile_universe
from barloom.operators.sessions import compute_session_completeness
from barloom.operators.validation import (
    MANIFEST_KEY,
    compute_file_stats,
    validate_lines,
    summarize_validation,
)
from barloom.schemas import BAR_KEY, INSTRUMENT_KEY, SCHEMA_VERSION
from barloom.session import materialize, run_concurrently
from barloom.sinks.files import ROW_GROUP_ROWS
from barloom.sinks.reports import (
    write_csv_report,
    write_json_report,
    write_parquet_report,
)
from barloom.sinks.stored_bars import FILE_SCHEMA, StoredBars
from barloom.sources.folders import FOOTER, describe_files
from barloom.sources.raw_store import RawStore, StoreContents

# An incomplete last trading day must be reported, but doesn't block a release.
WARNING_ONLY_CHECKS = ("partial_last_day",)


def validation_folder(store: RawStore, name: str) -> str:
    return f"{store.root}/meta/validation/{name}"


def validate_manifest(
    manifest: DataFrame,
    store: StoreContents,
    reports: str,
    sample_rows: int | None = None,
) -> JobResult:
    """Validate every manifest line against its raw file.

    Writes two JSON reports to ``reports``: ``summaries`` (one row per manifest) and ``failures`` (one per failed line).
    """
    lines = materialize(
        validate_lines(
            manifest.fillna("", MANIFEST_KEY), store.files, store.bars, sample_rows
        )
    )
    failures = lines.dropna(subset="error").select(
        *MANIFEST_KEY, "line_no", "ts_code", "error"
    )
    summary, _, _ = run_concurrently(
        manifest.sparkSession,
        lambda: collect_single_row(
            lines.selectExpr(
                "count(*) AS lines", "count(error) AS failed", "sum(records) AS records"
            )
        ),
        lambda: write_json_report(summarize_validation(lines), f"{reports}/summaries"),
        lambda: write_json_report(failures, f"{reports}/failures"),
    )
    return JobResult(
        lines,
        summary,
        format_problem(
            summary["failed"], f"manifest lines failed validation; see {reports}"
        ),
    )


def run_checklist(
    *,
    instruments: DataFrame,
    asset: str,
    manifest: DataFrame,
    store: StoreContents,
    published: DataFrame,
    public_files: DataFrame,
    reports: str,
    markers: Sequence[str] = FORBIDDEN_MARKERS,
) -> JobResult:
    """Run all pre-publication checks, and write the ``checklist`` and its detailed ``findings`` to ``reports``."""
    latest_lines = latest(manifest.dropna(subset="ts_code"), ["ts_code"], LINE_ORDER)
    universe = reconcile_universe(instruments, manifest, published, asset)
    checks = {
        "validation": validate_lines(latest_lines, store.files, store.bars).dropna(
            subset="error"
        ),
        "universe": universe.where("in_universe AND verdict != 'ok'"),
        "source_match": find_changed_bars(
            published, get_latest_incoming_bars(store.bars)
        ),
        "partial_last_day": compute_session_completeness(published).where(
            "partial_last_day"
        ),
        "markers": find_marker_hits(public_files, markers).distinct(),
        "private_data": private_details(public_files)
        .groupBy("path")
        .agg(collect_set("kind").alias("kinds")),
    }
    json_findings = (
        df.select(lit(name).alias("check_name"), to_json(struct("*")).alias("finding"))
        for name, df in checks.items()
    )
    findings = write_parquet_report(
        reduce(DataFrame.unionByName, json_findings), f"{reports}/findings"
    )
    counts = materialize(
        findings.select(
            *(count_if(col("check_name") == name).alias(name) for name in checks)
        )
    )
    checklist = counts.unpivot([], list(checks), "check_name", "findings").withColumns(
        {
            "passed": col("findings") == 0,
            "blocking": ~col("check_name").isin(*WARNING_ONLY_CHECKS),
        }
    )
    write_csv_report(checklist, f"{reports}/checklist")
    summary = collect_single_row(counts)
    blockers = [
        name
        for name, count in summary.items()
        if count and name not in WARNING_ONLY_CHECKS
    ]
    return JobResult(
        checklist,
        summary,
        format_problem(
            len(blockers), f"checks refuse publication: {', '.join(blockers)}"
        ),
    )


def audit_snapshot(snapshot: StoredBars) -> JobResult:
    """Validate all files against the public schema, and compute statistics for each instrument from its stored files.

    Recent bars share files with other instruments, so they are only counted once they are compacted into history.
    """
    snapshot = snapshot.pinned()
    rows = snapshot.stored_rows([*BAR_KEY, "volume"]).withColumnsRenamed(
        {"timestamp": "trade_time", "volume": "vol"}
    )
    matches_schema = (
        (col("column_names") == lit(FILE_SCHEMA.names))
        & (
            col("column_types")
            == lit([str(data_type) for data_type in FILE_SCHEMA.types])
        )
        & col("footer_meta").rlike(rf"\bdataset_schema_version\W+{SCHEMA_VERSION}\b")
        & (col("largest_row_group") <= ROW_GROUP_ROWS)
    )
    files = describe_files(
        snapshot.data_files(), snapshot.folder, FOOTER
    ).withColumnRenamed("path", "file_path")
    footers = materialize(
        files.select(
            "file_path", "size_bytes", "file_rows", matches_schema.alias("conforms")
        )
    )
    invalid_files = footers.where("conforms IS NOT TRUE")
    if count := invalid_files.count():
        return JobResult(
            invalid_files,
            {"departing_files": count},
            f"{count} files depart from the public schema",
        )
    instruments = (
        compute_file_stats(rows, [*INSTRUMENT_KEY, "file_path"])
        .join(footers, "file_path")
        .groupBy(*INSTRUMENT_KEY)
        .agg(
            F.count("*").alias("files"),
            F.sum("file_rows").alias("records"),
            min_by("opening_time", "file_path").alias("first_timestamp"),
            max_by("closing_time", "file_path").alias("last_timestamp"),
            expr("sum(null_times + backward_steps + standing_steps) = 0 AS is_sorted"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
    instruments = materialize(instruments)
    summary = collect_single_row(
        instruments.selectExpr(
            "count(*) AS instruments", "count_if(NOT is_sorted) AS unsorted"
        )
    )
    return JobResult(
        instruments,
        summary,
        format_problem(summary["unsorted"], "instruments are not in time order"),
    )
