"""Sync a dataset's live releases to a public directory with one file per instrument.

::

    README.md, metadata/summary.json
    data/ASSET_1m/EXCHANGE/SYMBOL.parquet

Instrument paths are stable across releases and ``data/`` contains nothing else, so readers can safely glob it.
Each file's Parquet footer records its upload path and a fingerprint of its bars. A later sync needs only this
metadata to determine which files are up to date and which it owns and may withdraw.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    xxhash64,
)

from barloom.functions.numbers import zero_if_null
from barloom.functions.text import extract_group, first_matching_label, matches
from barloom.jobs.build import FAILURES_REPORT
from barloom.jobs.dataset import Release, get_live_releases
from barloom.jobs.release import result_from_hits, write_summary
from barloom.jobs.result import JobResult, collect_single_row
from barloom.operators.coverage import SPAN_COLUMNS
from barloom.operators.leaks import FORBIDDEN_MARKERS, holds_marker
from barloom.schemas import (
    INSTRUMENT_KEY,
    PUBLIC_COLUMNS,
    PUBLIC_SCHEMA,
    SCHEMA_VERSION,
    column_types,
)
from barloom.session import broadcast_if_small, materialize, run_concurrently
from barloom.sinks.editions import format_timestamp
from barloom.sinks.files import commit_drafts, stage_files
from barloom.sinks.plain_tree import (
    PUBLIC_ZSTD_LEVEL,
    PlainTree,
    public_parquet_encoder,
)
from barloom.sinks.reports import write_csv_report
from barloom.sources.folders import FOOTER, FileSource
from barloom.storage import is_within, write_text

# New files are staged in STAGING, and withdrawn files are retained in WITHDRAWN. Both are outside ``data/``.
STAGING, WITHDRAWN = ".staging", ".withdrawn"
LEFT_OUT = "metadata/left_out"

_UPLOAD_KEY = "uploaded_as"
_ASSET_INSTRUMENT = ["asset", *INSTRUMENT_KEY]
_README = """# One-minute bars

Each instrument has one Parquet file, `data/ASSET_1m/EXCHANGE/SYMBOL.parquet`, whose rows are in time order. Minutes
without trades have no row. `metadata/summary.json` has the totals below.

| Asset | Files | Bars | Bytes |
| --- | --- | --- | --- |
{totals}

## Schema, version {version}

Times are those of the market and carry no zone. Volume counts shares, and turnover the money traded.

| Column | Type |
| --- | --- |
{columns}
"""


def _public_path() -> Column:
    return format_string("data/%s_1m/%s/%s.parquet", "asset", "exchange", "symbol")


def _plan_instrument_files(bars: DataFrame) -> DataFrame:
    """Return one row per asset and instrument with its ``path``, ``fingerprint`` and exclusion ``reason``, if any."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*PUBLIC_COLUMNS, *map(isnull, PUBLIC_COLUMNS))
    exclusion_reason = first_matching_label(
        {
            "unfit_name": ~matches(
                concat_ws("/", *INSTRUMENT_KEY), "[A-Za-z0-9]+/[A-Za-z0-9]+"
            ),
            "name_too_long": "greatest(length(exchange), length(symbol || '.parquet')) > 255",
        }
    )
    return (
        bars.groupBy(*_ASSET_INSTRUMENT)
        .agg(concat_ws("x", count("*"), F.hex(bit_xor(row_hash))).alias("fingerprint"))
        .withColumns({"path": _public_path(), "reason": exclusion_reason})
    )


def _list_uploaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files still at their recorded upload path, with ``asset``, row count, size and ``fingerprint``."""
    footer_pattern = rf"(?:.* )?{_UPLOAD_KEY} (data/([^/]+)_1m/\S+) (\S+)(?: .*)?"
    upload_path, asset, fingerprint = (
        extract_group("footer_meta", footer_pattern, group) for group in (1, 2, 3)
    )
    managed_files = (
        FileSource(spark, folder)
        .under("data")
        .read(FOOTER)
        .where(upload_path == col("path"))
    )
    return managed_files.select(
        "path",
        asset.alias("asset"),
        "file_rows",
        "size_bytes",
        fingerprint.alias("fingerprint"),
    )


def _place(bars: DataFrame, to_upload: DataFrame, folder: str, zstd_level: int) -> None:
    """Write one file per instrument in ``to_upload``. Spark tasks stream each file one row group at a time."""

    def encode(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
        first_batch = next(batches)
        upload_metadata = (
            f"{first_batch['path'][0].as_py()} {first_batch['fingerprint'][0].as_py()}"
        )
        public_parquet_encoder(zstd_level, {_UPLOAD_KEY: upload_metadata})(
            chain([first_batch], batches), stream
        )

    rows = bars.join(
        broadcast_if_small(to_upload.select(*_ASSET_INSTRUMENT, "path", "fingerprint")),
        _ASSET_INSTRUMENT,
    )
    commit_drafts(
        materialize(stage_files(rows, folder, encode, ["timestamp"], STAGING)), folder
    )


def _get_excluded_instruments(
    instruments: DataFrame, releases: Mapping[str, Release]
) -> DataFrame:
    """Return the instruments excluded by this sync, plus those that failed to build in their release."""
    build_failures = (
        release.report(FAILURES_REPORT).select(lit(asset), *INSTRUMENT_KEY, "error")
        for asset, release in releases.items()
        if release.document(FAILURES_REPORT)
    )
    return reduce(
        DataFrame.union,
        build_failures,
        instruments.select(*_ASSET_INSTRUMENT, "reason").dropna(subset="reason"),
    )


def _write_summary_and_readme(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Write the summary and README, with totals computed from the uploaded files."""
    aggregates = (
        count("*").alias("files"),
        F.sum("file_rows").alias("records"),
        F.sum("size_bytes").alias("bytes"),
    )
    asset_rows = sorted(
        _list_uploaded_files(spark, folder).groupBy("asset").agg(*aggregates).collect()
    )

    def format_markdown_rows(rows: Sequence[Sequence[object]]) -> str:
        return "\n".join(f"| {' | '.join(map(str, row))} |" for row in rows)

    schema_table = format_markdown_rows(list(column_types(PUBLIC_SCHEMA).items()))
    write_text(
        f"{folder}/README.md",
        _README.format(
            totals=format_markdown_rows(asset_rows),
            version=SCHEMA_VERSION,
            columns=schema_table,
        ),
    )
    totals = {
        asset: dict(zip(("files", "records", "bytes"), values))
        for asset, *values in asset_rows
    }
    return write_summary(
        {"dataset_schema_version": SCHEMA_VERSION, "assets": totals},
        f"{folder}/metadata",
    )


def sync_public_tree(
    spark: SparkSession,
    dataset: str,
    folder: str,
    *,
    zstd_level: int = PUBLIC_ZSTD_LEVEL,
    max_files: int | None = None,
    markers: Sequence[str] = FORBIDDEN_MARKERS,
) -> JobResult:
    """Upload each asset's live release in ``dataset`` to the public ``folder``, ignoring staged and rejected releases.

    Only files whose bars have changed are written, so a rerun modifies no data files and an interrupted sync resumes.
    ``max_files`` caps the uploads per call. Previously uploaded files that are no longer in the release are moved to
    ``WITHDRAWN``; unmanaged files are left untouched. An asset with no bars to upload keeps its existing files.

    Instruments that failed to build or whose names are not alphanumeric are listed with a ``reason``, both in the
    result and under ``LEFT_OUT`` in the folder. If any name contains one of the ``markers``, nothing is uploaded.
    """
    if is_within(folder, dataset) or is_within(dataset, folder):
        raise ValueError(
            f"the public folder {folder} must lie apart from the data set {dataset}"
        )
    releases = get_live_releases(spark, dataset)
    asset_dfs = (
        release.snapshot.read().withColumn("asset", lit(asset))
        for asset, release in releases.items()
    )
    bars = reduce(
        DataFrame.union,
        asset_dfs,
        spark.read.schema(f"{PUBLIC_SCHEMA}, asset string").parquet(),
    )
    instruments, uploaded = run_concurrently(
        spark,
        lambda: materialize(_plan_instrument_files(bars)),
        lambda: materialize(_list_uploaded_files(spark, folder)),
    )
    eligible = instruments.where("reason IS NULL")
    excluded = _get_excluded_instruments(instruments, releases)
    to_upload = eligible.join(uploaded, ["path", "fingerprint"], "left_anti")
    to_withdraw = uploaded.join(eligible, "path", "left_anti").join(
        eligible.select("asset").distinct(), "asset", "left_semi"
    )
    paths = eligible.select("path").union(excluded.select(_public_path()))
    leak_check, upload_count, withdraw_count = run_concurrently(
        spark,
        lambda: result_from_hits(
            paths.where(holds_marker("path", markers)), "forbidden markers"
        ),
        to_upload.count,
        to_withdraw.count,
    )
    if leak_check.problem:
        return leak_check
    if max_files is not None and upload_count > max_files:
        _place(
            bars,
            materialize(to_upload.orderBy("path").limit(max_files)),
            folder,
            zstd_level,
        )
        return JobResult(
            excluded,
            {"sent": max_files},
            f"{upload_count - max_files} files are still to be uploaded",
        )

    if upload_count:
        _place(bars, to_upload, folder, zstd_level)
    if withdraw_count:
        withdrawn_path = concat(lit(f"{WITHDRAWN}/{format_timestamp()}/"), "path")
        commit_drafts(
            to_withdraw.select(
                withdrawn_path.alias("path"), col("path").alias("draft")
            ),
            folder,
        )
    summary, counts, _ = run_concurrently(
        spark,
        lambda: _write_summary_and_readme(spark, folder),
        lambda: collect_single_row(excluded.selectExpr("count(*) AS left_out")),
        lambda: write_csv_report(excluded, f"{folder}/{LEFT_OUT}", _ASSET_INSTRUMENT),
    )
    return JobResult(
        excluded,
        {**summary, "sent": upload_count, "withdrawn": withdraw_count, **counts},
    )


def list_public_tree_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under the public folder's ``data/``, regardless of name, with statistics on its contents."""
    files = FileSource(spark, folder).under("data").read()
    file_stats = (
        PlainTree(spark, f"{folder}/data")
        .stored_rows()
        .groupBy(concat(lit("data/"), "file_path").alias("path"), *INSTRUMENT_KEY)
        .agg(
            count("*"),
            F.min("timestamp"),
            F.max("timestamp"),
            zero_if_null(F.sum("volume")),
        )
        .toDF("path", *INSTRUMENT_KEY, *SPAN_COLUMNS, "volume")
    )
    return files.select("path").join(file_stats, "path", "left")
