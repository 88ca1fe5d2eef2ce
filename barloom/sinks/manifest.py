"""The release manifest: a single file that determines which bars, reports, notes and summary readers see.

Everything it references is immutable. Replacing this file is therefore the only step of a release that is visible
to readers, which makes publishing atomic: if a job fails at any point, they see either the old or the new release.

Each release's manifest is first created in ``releases/`` under its number, which only one writer can do. This
prevents lost updates between concurrent writers and lets a reader pin a release by its number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace

from barloom.schemas import SCHEMA_VERSION
from barloom.storage import create_json, exists, read_json, write_json

MANIFEST_FILE = "RELEASE.json"
EARLIER_MANIFESTS = "releases"
HISTORY, RECENT = "history", "recent"
ZSTD_LEVEL = 3


class ConcurrentRelease(RuntimeError):
    """Another writer published while this release was being prepared."""


def _versioned_manifest_path(folder: str, number: int) -> str:
    return f"{folder}/{EARLIER_MANIFESTS}/{number:09}.json"


def _advance_to_latest_release(folder: str, number: int) -> int:
    """Promote each release after ``number`` to live, in order, and return the latest release number.

    Rechecking after every promotion ensures that a slow writer never leaves readers on a stale release.
    """
    while (
        fields := read_json(_versioned_manifest_path(folder, number + 1))
    ) is not None:
        write_json(f"{folder}/{MANIFEST_FILE}", fields)
        number += 1
    return number


@dataclass(frozen=True)
class Edition:
    """The output of one write: its ``folder``, relative to the manifest, and the metrics observed during the write.

    The ``files`` count is set only for history editions, and is missing from those written by older versions.
    """

    folder: str
    records: int
    first_timestamp: str
    last_timestamp: str
    files: int | None = None


@dataclass(frozen=True)
class Manifest:
    """Metadata for release ``number`` of a snapshot. A draft has the number of its base release, or 0 if it has none.

    ``history`` and ``recent`` list the editions of the two storage tiers, oldest first. ``documents`` maps each
    report, the notes and the summary to its folder within the dataset. ``described`` is the release that the reports
    and the summary were generated for; an update that only changes bars carries them forward. For a rollback,
    ``restored_from`` is the number of the restored release.
    """

    number: int = 0
    history: tuple[Edition, ...] = ()
    recent: tuple[Edition, ...] = ()
    documents: Mapping[str, str] = field(default_factory=dict)
    described: int | None = None
    partitioned: bool = True
    zstd_level: int = ZSTD_LEVEL
    dataset_schema_version: int = SCHEMA_VERSION
    published_at: str | None = None
    restored_from: int | None = None

    @classmethod
    def read(cls, folder: str, number: int | None = None) -> Manifest | None:
        """Read the manifest of release ``number`` (default: the live release), or return None if it doesn't exist."""
        fields = read_json(f"{folder}/{MANIFEST_FILE}")
        if fields is not None and number not in (None, fields["number"]):
            fields = (
                read_json(_versioned_manifest_path(folder, number))
                if number < fields["number"]
                else None
            )
        if fields is None:
            return None
        return cls(
            **fields
            | {
                tier: tuple(Edition(**entry) for entry in fields[tier])
                for tier in (HISTORY, RECENT)
            }
        )

    @property
    def bar_folders(self) -> list[str]:
        return [edition.folder for edition in (*self.history, *self.recent)]

    @property
    def is_described(self) -> bool:
        """Whether the reports and the summary are up to date with the bars of this release."""
        return self.described == self.number

    def write(self, folder: str) -> None:
        write_json(f"{folder}/{MANIFEST_FILE}", asdict(self))

    def publish(self, folder: str, restored_from: int | None = None) -> None:
        """Publish this draft as the next release, or raise ``ConcurrentRelease`` if another writer got there first.

        A writer that failed after claiming the next number has left a complete release, which then goes live instead.
        """
        live = Manifest.read(folder) or Manifest()
        # An uploaded copy contains only the live manifest, so backfill its versioned file.
        if live.number and not exists(
            versioned_path := _versioned_manifest_path(folder, live.number)
        ):
            create_json(versioned_path, asdict(live))
        now = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
        fields = asdict(
            replace(
                self,
                number=self.number + 1,
                published_at=now,
                restored_from=restored_from,
            )
        )
        committed = live.number == self.number and create_json(
            _versioned_manifest_path(folder, self.number + 1), fields
        )
        latest_number = _advance_to_latest_release(folder, live.number)
        if not committed:
            raise ConcurrentRelease(
                f"{folder} went from release {self.number} to {latest_number}; run the job again"
            )

    def batches_since(self, base: Manifest, folder: str) -> tuple[Edition, ...]:
        """Return the recent editions appended since the ``base`` release. Raise if bars changed in any other way."""
        intermediate = (
            Manifest.read(folder, number)
            for number in range(base.number + 1, self.number)
        )
        for release in (*intermediate, self):
            if not release or (release.history, release.recent[: len(base.recent)]) != (
                base.history,
                base.recent,
            ):
                raise ConcurrentRelease(
                    f"{folder} was rewritten after release {base.number}; run the job again"
                )
        return self.recent[len(base.recent) :]
