"""Promote exported raw files to the legacy layout for consumers that still depend on it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, regexp_extract

from barloom.functions.paths import receipt_path_for
from barloom.functions.text import empty_if_null
from barloom.jobs.result import JobResult, format_problem, collect_single_row
from barloom.operators.manifests import plan_promotion
from barloom.operators.ordered import latest
from barloom.schemas import RAW_COLUMNS
from barloom.session import broadcast_if_small, materialize, run_concurrently
from barloom.sinks.files import (
    skip_placeholder_rows,
    copy_files,
    parquet_encoder,
    write_documents,
    write_files,
)
from barloom.sinks.reports import write_json_report
from barloom.sources.raw_store import FILE_SCHEMA, RawStore
from barloom.storage import write_json

# Restored files are re-encoded, which changes their size. This Parquet footer key records the source file's size.
SOURCE_SIZE_KEY = "restored_from_bytes"


def _restore_archived_files(
    files_to_restore: DataFrame, archived_bars: DataFrame, root: str
) -> None:
    """Restore files that exist only as archive table rows. Each is streamed in full, one row group at a time."""

    def encode(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
        first_batch = next(batches)
        encoder = parquet_encoder(
            FILE_SCHEMA, {SOURCE_SIZE_KEY: str(first_batch["size_bytes"][0].as_py())}
        )
        skip_placeholder_rows(encoder, "row_no")(chain([first_batch], batches), stream)

    files = files_to_restore.selectExpr("raw_file AS file_path", "path", "size_bytes")
    rows = archived_bars.join(broadcast_if_small(files), "file_path")
    rows = rows.select("path", "size_bytes", "row_no", *RAW_COLUMNS)
    write_files(
        rows.unionByName(files.drop("file_path"), allowMissingColumns=True),
        root,
        encode,
        ["row_no"],
    )


def promote_files(manifest: DataFrame, store: RawStore) -> JobResult:
    """Copy the raw file and receipt of each complete manifest row to ``legacy/``. Nothing is deleted.

    Files in the store directory are copied byte for byte, and archived files are rebuilt from their rows. The result
    holds the ``plan_promotion`` output; its counts and failures are written under ``meta/promotion``.
    """
    contents = store.contents(with_legacy=True)
    source_size = regexp_extract(
        "footer_meta", f"{SOURCE_SIZE_KEY} ([0-9]+)", 1
    ).try_cast("bigint")
    files = contents.files.withColumn("size_bytes", coalesce(source_size, "size_bytes"))
    plan = materialize(plan_promotion(manifest, files, contents.row_counts))
    promotable = plan.where("outcome != 'failed'").withColumn(
        "path", col("target_path")
    )
    files_to_install = materialize(
        latest(promotable.where("outcome = 'installed'"), ["path"], ["line_no"]).join(
            files.selectExpr("path AS raw_file", "size_bytes", "is_archived"),
            "raw_file",
        )
    )
    if store.archive is not None:
        _restore_archived_files(
            files_to_install.where("is_archived"), store.archive.bars, store.root
        )
    if contents is not store.archive:
        copy_files(
            files_to_install.where("NOT is_archived").withColumnRenamed(
                "raw_file", "source"
            ),
            store.root,
            store.root,
        )

    receipt_bodies = contents.receipts.select(
        col("path").alias("receipt"), empty_if_null("body").alias("text")
    )
    receipt_paths = promotable.withColumns(
        {
            "receipt": receipt_path_for(col("raw_file")),
            "path": receipt_path_for(col("path")),
        }
    )
    receipts_to_copy = latest(
        receipt_paths.dropna(subset="path").join(receipt_bodies, "receipt"),
        ["path"],
        ["line_no"],
    )
    outcome_counts = [
        count_if(col("outcome") == name).alias(name)
        for name in ("installed", "already_present", "failed")
    ]
    reports_folder = f"{store.root}/meta/promotion"
    summary, _, _ = run_concurrently(
        store.spark,
        lambda: collect_single_row(plan.select(*outcome_counts)),
        lambda: write_documents(receipts_to_copy, store.root),
        lambda: write_json_report(
            plan.where("outcome = 'failed'").select("line_no", "ts_code", "raw_file"),
            f"{reports_folder}/failures",
        ),
    )
    write_json(f"{reports_folder}/summary.json", summary)
    return JobResult(
        plan,
        summary,
        format_problem(
            summary["failed"], f"files could not be promoted; see {reports_folder}"
        ),
    )
