"""The result type returned by jobs, and related helpers."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("barloom")


class JobFailed(RuntimeError):
    """Raised when a job completes but reports a problem that must block downstream steps."""


@dataclass(frozen=True)
class JobResult:
    """A job's output ``rows``, its ``summary`` metrics, and the ``problem`` it found, if any.

    One bad instrument must not block the others, so jobs don't raise on bad data. The caller decides how to handle it.
    """

    rows: DataFrame
    summary: dict[str, Any] = field(default_factory=dict)
    problem: str | None = None

    def or_raise(self) -> DataFrame:
        """Return the rows, or raise ``JobFailed`` if there was a problem."""
        if self.problem:
            raise JobFailed(self.problem)
        return self.rows

    def or_warn(self) -> DataFrame:
        """Return the rows, logging a warning if there was a problem."""
        if self.problem:
            log.warning(self.problem)
        return self.rows


def format_problem(count: int, description: str) -> str | None:
    """Return a ``problem`` message such as '3 instruments failed', or None if ``count`` is 0."""
    return f"{count} {description}" if count else None


def collect_single_row(df: DataFrame) -> dict[str, Any]:
    """Collect the single row of a global aggregation as a dict."""
    return df.first().asDict()
