"""Versioned output that is replaced atomically, without deleting anything.

Each write creates a new version (an edition) in a timestamped subdirectory. Once it is complete, the ``LATEST``
pointer file is updated to reference it. Readers therefore see either the previous output or the new one, never a
mix. Older editions remain until the storage's own retention policy removes them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from barloom.storage import read_text, write_text

LATEST_POINTER_FILE = "LATEST"


def format_timestamp(timestamp: dt.datetime | None = None) -> str:
    """Format a UTC timestamp (default: now) as a name that sorts chronologically."""
    return (timestamp or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%d_%H%M%S_%f")


def publish_edition(folder: str, name: str) -> None:
    """Point ``LATEST`` at a fully written edition."""
    write_text(f"{folder}/{LATEST_POINTER_FILE}", f"{name}\n")


@contextmanager
def new_edition(folder: str, name: str | None = None) -> Iterator[str]:
    """Yield the path for a new edition and publish it if the block exits without an error."""
    name = name or format_timestamp()
    yield f"{folder}/{name}"
    publish_edition(folder, name)


def resolve_latest_edition(folder: str) -> str:
    """Return the path of the latest edition, or ``folder`` itself if it has no published editions."""
    name = read_text(f"{folder}/{LATEST_POINTER_FILE}")
    return f"{folder}/{name.strip()}" if name else folder
