"""Reader-facing view of a dataset: one release per asset, with its bars, reports, notes and summary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.functions.paths import VERSION_NAME_PATTERN
from barloom.functions.text import any_rule_matches
from barloom.jobs.build import data_folder
from barloom.session import materialize
from barloom.sinks.manifest import HISTORY, MANIFEST_FILE, RECENT, Manifest
from barloom.sinks.snapshot import Snapshot, drop_superseded_files
from barloom.sources.folders import (
    FOOTER,
    TEXT,
    FileSource,
    describe_files,
    with_text_chunks,
)
from barloom.sources.lists import read_csv
from barloom.storage import DRAFT_SUFFIX, read_json, list_subfolders

# Document keys in a release's manifest.
COVERAGE = "coverage_by_instrument"
GAPS = "missing_intervals"
ABSENCES = "absent_instruments"
NOTES = "notes"
UNPLACED_NOTES = "unplaced_notes"
SUMMARY = "summary"
SUMMARY_FILE = "summary.json"


@dataclass(frozen=True)
class Release:
    """An immutable release of one asset in ``dataset``. It remains readable after later releases are published."""

    dataset: str
    snapshot: Snapshot

    @classmethod
    def live(
        cls, spark: SparkSession, dataset: str, asset: str | None = None
    ) -> Release | None:
        """Return the release that the asset's manifest currently points to, or None if there is none."""
        return cls.numbered(spark, dataset, asset, None)

    @classmethod
    def numbered(
        cls, spark: SparkSession, dataset: str, asset: str | None, number: int | None
    ) -> Release | None:
        """Return the asset's live or historical release with the given ``number``, or None if it does not exist."""
        manifest = Manifest.read(folder := data_folder(dataset, asset), number)
        return manifest and cls(dataset, Snapshot(spark, folder, manifest))

    @property
    def data_path(self) -> str:
        """The snapshot directory, relative to the dataset root."""
        return self.snapshot.folder.removeprefix(f"{self.dataset}/")

    @property
    def editions(self) -> list[str]:
        """All versioned directories in the release, relative to the dataset root."""
        manifest = self.snapshot.manifest
        return [
            *(f"{self.data_path}/{folder}" for folder in manifest.bar_folders),
            *manifest.documents.values(),
        ]

    def document(self, name: str) -> str | None:
        """Return the directory of the named report, notes or summary, or None if it is not in the release."""
        path = self.snapshot.manifest.documents.get(name)
        return path and f"{self.dataset}/{path}"

    def report(self, name: str) -> DataFrame:
        """Read a CSV report with all columns as strings."""
        if not self.document(name):
            raise ValueError(
                f"release {self.snapshot.release_no} in {self.snapshot.folder} has no {name}"
            )
        return read_csv(self.snapshot.spark, self.document(name))

    def summary(self) -> dict[str, Any] | None:
        return self.document(SUMMARY) and read_json(
            f"{self.document(SUMMARY)}/{SUMMARY_FILE}"
        )

    def described_by(self, document_folders: Mapping[str, str]) -> Release:
        """Return this staged release with its documents attached. Others are inherited from the previous release."""
        manifest = self.snapshot.manifest
        relative_paths = {
            name: folder.removeprefix(f"{self.dataset}/")
            for name, folder in document_folders.items()
        }
        staged = self.snapshot.amended(
            documents={**manifest.documents, **relative_paths},
            described=manifest.number + 1,
        )
        return replace(self, snapshot=staged)


def get_live_releases(spark: SparkSession, dataset: str) -> dict[str, Release]:
    """Return the live releases keyed by asset, omitting assets that have none."""
    assets = sorted(
        name.removesuffix("_1m")
        for name in list_subfolders(f"{dataset}/data")
        if name.endswith("_1m")
    )
    return {
        asset: release
        for asset in assets
        if (release := Release.live(spark, dataset, asset))
    }


def released_files(
    spark: SparkSession, folder: str, releases: Sequence[Release], *facts: str
) -> DataFrame:
    """List the files of ``releases`` and the unversioned files in ``folder``, with the metadata named in ``facts``.

    Superseded, rejected and incomplete versions are never listed. Hidden files are excluded unless they are notes.
    """
    path = col("path")
    is_note = path.rlike(f"/{NOTES}/{VERSION_NAME_PATTERN}/") & ~path.rlike(
        rf"/\.[0-9a-f]{{32}}{DRAFT_SUFFIX}$"
    )
    in_snapshot = any_rule_matches(
        path.startswith(f"{release.data_path}/") for release in releases
    )
    source = (
        FileSource(spark, folder)
        .current(
            version_path for release in releases for version_path in release.editions
        )
        .where(is_note | ~path.rlike(r"(^|/)\."))
        .where(
            ~in_snapshot
            | path.rlike(f"^data/[^/]+/({HISTORY}/|{RECENT}/|{MANIFEST_FILE}$)")
        )
    )
    return materialize(
        describe_files(drop_superseded_files(source.read()), folder, *facts)
    )


def list_readable_files(
    spark: SparkSession, dataset: str, pending_release: Release | None = None
) -> DataFrame:
    """List the files visible to readers of ``dataset``, including text content of any size.

    If ``pending_release`` is given, list the files that will be visible once it is published.
    """
    releases = {
        release.data_path: release
        for release in (*get_live_releases(spark, dataset).values(), pending_release)
        if release
    }
    return with_text_chunks(
        released_files(spark, dataset, list(releases.values()), FOOTER, TEXT), dataset
    )
