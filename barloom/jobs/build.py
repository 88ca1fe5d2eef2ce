"""Build a dataset snapshot from the raw store.

A dataset directory holds one snapshot per asset in ``data/ASSET_1m``, with its reports in ``metadata/ASSET_1m``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.jobs.result import JobResult, format_problem
from barloom.operators.build import BuildInputs, select_failed_instruments
from barloom.schemas import INSTRUMENT_KEY
from barloom.session import materialize, run_concurrently
from barloom.sinks.editions import resolve_latest_edition
from barloom.sinks.manifest import ZSTD_LEVEL
from barloom.sinks.reports import write_csv_report
from barloom.sinks.snapshot import Snapshot
from barloom.sinks.stored_bars import StoredBars
from barloom.sources.raw_store import RawStore
from barloom.storage import exists, is_within

REPORT_SORT_COLUMNS = ["exchange", "symbol"]
FAILURES_REPORT = "build_failures"


@dataclass(frozen=True)
class BuildSpec:
    """Configuration for a snapshot build.

    ``asset`` restricts the build to one asset's directories. With ``reuse``, instruments already in the snapshot
    are left unchanged; otherwise the build starts from an empty snapshot. ``limit`` selects only the first N
    instruments for a trial run, and implies ``reuse`` so that the run cannot drop existing data.
    """

    asset: str | None = None
    limit: int | None = None
    reuse: bool = False
    partitioned: bool = True
    zstd_level: int = ZSTD_LEVEL


def data_folder(dataset: str, asset: str | None = None) -> str:
    """Return the snapshot directory for an asset. A combined snapshot of all assets has its own directory."""
    return f"{dataset}/data/{asset or 'all'}_1m"


def report_folder(dataset: str, name: str, asset: str | None = None) -> str:
    return f"{dataset}/metadata/{asset or 'all'}_1m/{name}"


def report_failures(
    instruments: DataFrame, dataset: str, asset: str | None = None
) -> JobResult:
    """List those of ``BuildInputs.instruments`` that cannot be built. While there are any, reports are withheld."""
    failures = select_failed_instruments(instruments)
    folder = report_folder(dataset, FAILURES_REPORT, asset)
    failed_count, _ = run_concurrently(
        failures.sparkSession,
        failures.count,
        lambda: write_csv_report(failures, folder, REPORT_SORT_COLUMNS),
    )
    problem = format_problem(
        failed_count,
        f"instruments cannot be built and must be fixed or set aside for a release; see {folder}",
    )
    return JobResult(failures, {"failed": failed_count}, problem)


@dataclass(frozen=True)
class Build:
    """Merges each instrument's raw files into one deduplicated time series. Raw files are never modified.

    ``plan`` determines each source instrument's ``outcome`` ('built', 'reused' or 'failed') and reports the
    ``failures``. The snapshot is unchanged until ``write`` is called.
    """

    inputs: BuildInputs
    dataset: str
    spec: BuildSpec
    existing: StoredBars | None
    instruments: DataFrame
    failures: JobResult

    @classmethod
    def plan(
        cls, store: RawStore, dataset: str, spec: BuildSpec = BuildSpec()
    ) -> Build:
        if is_within(dataset, store.raw_folder):
            raise ValueError(
                f"the output {dataset} lies inside the input {store.raw_folder}"
            )
        if store.archive is None and not exists(
            f"{store.raw_folder}/{spec.asset or ''}"
        ):
            raise ValueError(f"there is nothing to build from in {store.raw_folder}")
        contents = store.contents(spec.asset)
        inputs = BuildInputs.of(contents.files, contents.bars)

        instruments = inputs.instruments().withColumn(
            "outcome", expr("if(error IS NULL, 'built', 'failed')")
        )
        if spec.limit is not None:
            instruments = instruments.orderBy(*INSTRUMENT_KEY).limit(spec.limit)
        should_reuse = spec.reuse or spec.limit is not None
        existing = (
            Snapshot.find(store.spark, data_folder(dataset, spec.asset))
            if should_reuse
            else None
        )
        if existing is not None:
            instruments = materialize(instruments)
            instruments = (
                instruments.join(
                    existing.row_counts(instruments), INSTRUMENT_KEY, "left"
                )
                .withColumn("outcome", expr("if(records > 0, 'reused', outcome)"))
                .drop("records")
            )
        instruments = materialize(instruments)
        failures = report_failures(
            instruments.where("outcome = 'failed'"), dataset, spec.asset
        )
        return cls(inputs, dataset, spec, existing, instruments, failures)

    @property
    def is_empty(self) -> bool:
        """Whether there are no instruments to build or reuse."""
        return self.instruments.where("outcome != 'failed'").isEmpty()

    def stage(self) -> StoredBars:
        """Stage the built instruments without publishing, either appending to or replacing the existing snapshot.

        An empty build never replaces a snapshot. A staged snapshot's manifest references this build's failure report.
        """
        bundles = self.inputs.bundles(self.instruments.where("outcome = 'built'"))
        spec = self.spec
        if self.existing is not None:
            staged = self.existing.stage_bundles(bundles)
        else:
            spark = bundles.sparkSession
            folder = data_folder(self.dataset, spec.asset)
            empty_snapshot = Snapshot.blank(
                spark, folder, partitioned=spec.partitioned, zstd_level=spec.zstd_level
            )
            staged = empty_snapshot.stage_bundles(bundles)
            if not staged.manifest.history and Snapshot.find(staged.spark, folder):
                raise ValueError(f"there are no instruments to replace {folder} with")
        if not isinstance(staged, Snapshot):
            return staged
        failures_path = resolve_latest_edition(
            report_folder(self.dataset, FAILURES_REPORT, spec.asset)
        ).removeprefix(f"{self.dataset}/")
        return staged.amended(
            documents={**staged.manifest.documents, FAILURES_REPORT: failures_path}
        )

    def write(self) -> StoredBars:
        """Stage the build and publish it."""
        return self.stage().publish()

    def describe(self, spans: DataFrame) -> DataFrame:
        """Join each instrument's outcome with the ``compute_instrument_spans`` output for the written snapshot."""
        duplicates_removed_sql = "CASE outcome WHEN 'built' THEN input_rows - records WHEN 'reused' THEN 0 END"
        return self.instruments.join(spans, INSTRUMENT_KEY, "left").selectExpr(
            *INSTRUMENT_KEY,
            "outcome",
            "input_files",
            "records",
            f"{duplicates_removed_sql} AS duplicate_records_removed",
            "first_timestamp",
            "last_timestamp",
        )
