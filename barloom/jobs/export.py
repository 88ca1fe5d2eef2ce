"""Batch export of provider responses to raw files, an updated snapshot, receipts and a manifest."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from barloom.jobs.overlay import upsert_bars
from barloom.jobs.raw_files import (
    stage_raw_files,
    build_raw_rows,
    write_raw_files,
    write_receipts,
)
from barloom.jobs.result import JobResult, format_problem, collect_single_row
from barloom.operators.manifests import run_count_aggregates
from barloom.operators.overlay import COUNTER_COLUMNS, to_public_schema
from barloom.operators.receipts import (
    check_receipts,
    recovered_manifest,
    plan_resume,
    with_export_paths,
)
from barloom.operators.responses import MAX_RETRIES, select_final_attempts
from barloom.operators.universe import (
    LISTED_STATUSES,
    assign_shards,
    select_instruments,
)
from barloom.schemas import INSTRUMENT_KEY
from barloom.session import broadcast_if_small, materialize, run_concurrently
from barloom.sinks.editions import format_timestamp
from barloom.sinks.files import commit_drafts
from barloom.sinks.reports import write_csv_report
from barloom.sinks.stored_bars import StoredBars
from barloom.sources.lists import read_manifest
from barloom.sources.raw_store import RawStore
from barloom.storage import write_json

ASSETS = ("stock", "etf")


@dataclass(frozen=True)
class ExportRange:
    """The inclusive time range to export, in market time."""

    start: dt.datetime
    end: dt.datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the range ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> ExportRange:
        """Parse bounds given as ``yyyyMMddHHmmss``, or as ``yyyyMMdd`` for whole days. Punctuation is ignored."""

        def parse_bound(text: str, default_time: str) -> dt.datetime:
            match = re.fullmatch("([0-9]{8})([0-9]{6})?", re.sub("[^0-9]", "", text))
            if match is None:
                raise ValueError(f"{text!r} is neither yyyyMMdd nor yyyyMMddHHmmss")
            return dt.datetime.strptime(
                match[1] + (match[2] or default_time), "%Y%m%d%H%M%S"
            )

        return cls(parse_bound(start, "000000"), parse_bound(end, "235959"))

    @property
    def label(self) -> str:
        return f"{self.start:%Y%m%d%H%M%S}_{self.end:%Y%m%d%H%M%S}"


@dataclass(frozen=True)
class ExportSpec:
    """Configuration for an export. ``limit`` selects the first N instruments of the shard for a trial run."""

    asset: str
    range: ExportRange
    statuses: Sequence[str] = LISTED_STATUSES
    shard_index: int = 0
    shard_count: int = 1
    limit: int | None = None
    resume: bool = True
    retries: int = MAX_RETRIES

    def __post_init__(self) -> None:
        if self.asset not in ASSETS:
            raise ValueError(f"the asset must be one of {', '.join(ASSETS)}")
        if not 0 <= self.shard_index < self.shard_count:
            raise ValueError(
                f"there is no shard {self.shard_index} among {self.shard_count}"
            )

    @property
    def name(self) -> str:
        return shard_name(self.asset, self.shard_index, self.shard_count)

    def task_columns(self) -> dict[str, Column]:
        """Return the literal columns shared by all tasks in this export."""
        return {
            "asset": lit(self.asset),
            "requested_start": expr(f"TIMESTAMP_NTZ '{self.range.start}'"),
            "requested_end": expr(f"TIMESTAMP_NTZ '{self.range.end}'"),
        }


def shard_name(asset: str, index: int, count: int) -> str:
    """Return the name of an export's manifest and progress record, which is unique per shard."""
    return asset if count == 1 else f"{asset}_shard_{index}_of_{count}"


def manifest_folder(store: RawStore, name: str) -> str:
    """Return the directory that holds one manifest per run ID, plus the ``LATEST`` pointer."""
    return f"{store.root}/meta/manifests/{name}"


@dataclass(frozen=True)
class Export:
    """A single export into ``store``. ``run`` executes the steps below in order.

    Data is written before receipts and receipts before the manifest, and each step is idempotent. An interrupted
    export can therefore be rerun: it skips instruments with a valid receipt and reprocesses the rest.

    If ``snapshot`` is set, fetched bars are also upserted into it. See ``upsert_bars`` for ``baseline``.
    """

    store: RawStore
    spec: ExportSpec
    snapshot: StoredBars | None = None
    baseline: DataFrame | None = None

    def run(self, instrument_list: DataFrame, responses: DataFrame) -> JobResult:
        """Export the instruments that the spec selects from ``instrument_list``. The result holds the manifest."""
        tasks = self.write_data(
            self.fetch(self.plan(instrument_list), responses), responses
        )
        write_receipts(tasks, self.store.root)
        return self.write_manifest(tasks)

    def select(self, instrument_list: DataFrame) -> DataFrame:
        """Select the instruments assigned to this shard, up to the limit."""
        spec = self.spec
        instruments = select_instruments(instrument_list, spec.statuses)
        if spec.shard_count == 1 and spec.limit is None:
            return instruments
        shard_instruments = assign_shards(instruments, spec.shard_count).where(
            col("shard") == spec.shard_index
        )
        if spec.limit is not None:
            shard_instruments = shard_instruments.where(
                col("shard_position") < spec.limit
            )
        return shard_instruments.select(*instruments.columns)

    def plan(self, instrument_list: DataFrame) -> DataFrame:
        """Run ``plan_resume`` for the selected instruments, looking up only their raw files and receipts."""
        label = self.spec.range.label
        planned = with_export_paths(
            self.select(instrument_list), self.spec.asset, label
        )
        if not self.spec.resume:
            return plan_resume(planned, None)
        expected_paths = planned.selectExpr(
            "explode(array(raw_file, receipt_path)) AS path"
        )
        contents = self.store.contents(only=expected_paths).of_range(label)
        return plan_resume(
            planned, check_receipts(contents.receipts, contents.row_counts)
        )

    def fetch(self, plan: DataFrame, responses: DataFrame) -> DataFrame:
        """Join the plan with the final response, if any, for each instrument to fetch. Others are not parsed."""
        plan = materialize(plan)
        task_columns = self.spec.task_columns()
        for name, value in task_columns.items():
            responses = responses.where(col(name) == value)
        codes_to_fetch = broadcast_if_small(
            plan.where("action = 'fetch'").select("ts_code")
        )
        final_attempts = select_final_attempts(
            responses.join(codes_to_fetch, "ts_code", "left_semi"), self.spec.retries
        ).select(
            "ts_code",
            "response_id",
            "verdict",
            "attempt",
            "bar_count",
            "first_bar",
            "last_bar",
        )
        return materialize(
            plan.join(final_attempts, "ts_code", "left").withColumns(task_columns)
        )

    def write_data(self, tasks: DataFrame, responses: DataFrame) -> DataFrame:
        """Write raw files for successful tasks and update the snapshot. Return the tasks with any upsert counters."""
        raw_rows = build_raw_rows(tasks, responses)
        if self.snapshot is None:
            write_raw_files(raw_rows, self.store.root)
            return tasks
        raw_rows, baseline = materialize(raw_rows), self.baseline
        if baseline is not None:
            # Only successfully fetched instruments get counters, so exclude the other bars from the comparison.
            fetched_keys = tasks.where("verdict = 'ok'").select(*INSTRUMENT_KEY)
            baseline = baseline.join(
                broadcast_if_small(fetched_keys), INSTRUMENT_KEY, "left_semi"
            )
        counters, staged_files = run_concurrently(
            self.store.spark,
            lambda: upsert_bars(
                self.snapshot, to_public_schema(raw_rows), baseline=baseline
            ),
            lambda: stage_raw_files(raw_rows, self.store.root),
        )
        # Commit raw files last: a new file can make an old receipt valid again, so a rerun would skip that instrument.
        commit_drafts(staged_files, self.store.root)
        return materialize(tasks.join(counters, INSTRUMENT_KEY, "left"))

    def write_manifest(self, tasks: DataFrame) -> JobResult:
        """Write one manifest row per selected instrument, and the run's summary counts."""
        run_id = format_timestamp()
        is_complete = "action = 'skip' OR verdict = 'ok'"
        manifest = tasks.selectExpr(
            f"'{run_id}' AS run_id",
            "asset",
            "ts_code",
            "name",
            "list_status",
            f"if({is_complete}, 'complete', 'failed') AS status",
            "if(action = 'skip', 'skipped_complete', NULL) AS resume_action",
            "requested_start",
            "requested_end",
            "if(verdict = 'ok', bar_count, row_count) AS row_count",
            "if(verdict = 'ok', first_bar, first_trade_time) AS first_trade_time",
            "if(verdict = 'ok', last_bar, last_trade_time) AS last_trade_time",
            f"if({is_complete}, raw_file, NULL) AS raw_file",
            f"if({is_complete}, NULL, coalesce(verdict, 'no_response')) AS error",
            "attempt AS attempts",
            *(COUNTER_COLUMNS if self.snapshot else ()),
        )
        folder = manifest_folder(self.store, self.spec.name)
        counts, _ = run_concurrently(
            self.store.spark,
            lambda: collect_single_row(manifest.select(*run_count_aggregates())),
            lambda: write_csv_report(manifest, folder, ["ts_code"], run_id),
        )
        summary = {
            "run_id": run_id,
            "asset": self.spec.asset,
            "range": self.spec.range.label,
            **counts,
        }
        write_json(f"{self.store.root}/meta/progress/{self.spec.name}.json", summary)
        return JobResult(
            manifest,
            summary,
            format_problem(
                counts["failed"], f"instruments failed to export; see {folder}"
            ),
        )

    def recover_manifest(self, instrument_list: DataFrame) -> JobResult:
        """Rebuild and write the partial manifest of an interrupted export from its receipts, without fetching."""
        manifest = materialize(recovered_manifest(self.plan(instrument_list)))
        write_csv_report(
            manifest,
            manifest_folder(self.store, f"{self.spec.name}_recovered"),
            ["ts_code"],
        )
        return JobResult(manifest)


def merge_shard_manifests(store: RawStore, asset: str, shard_count: int) -> DataFrame:
    """Union the latest manifests of all shards into the asset's manifest, adding a ``shard`` column.

    Shards may have run with or without a snapshot, so columns present in only some manifests are kept.
    """

    def read_shard_manifest(index: int) -> DataFrame:
        manifest = read_manifest(
            store.spark, manifest_folder(store, shard_name(asset, index, shard_count))
        )
        return manifest.drop("line_no").withColumn("shard", lit(index))

    manifests = run_concurrently(
        store.spark,
        *(partial(read_shard_manifest, index) for index in range(shard_count)),
    )
    merged = materialize(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            manifests,
        )
    )
    write_csv_report(merged, manifest_folder(store, asset), ["ts_code"])
    return merged
