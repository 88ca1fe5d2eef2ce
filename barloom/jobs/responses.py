"""Validate provider responses and quarantine failures for later inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.operators.responses import (
    MAX_RETRIES,
    get_response_verdicts,
    summarize_retry_rounds,
    select_final_attempts,
)
from barloom.schemas import TASK_KEY
from barloom.session import materialize
from barloom.sinks.reports import write_csv_report, write_parquet_report


def validate_responses(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Return each response's verdict. Non-'ok' responses are written in full to ``quarantine_path`` with their verdict."""
    verdicts = materialize(get_response_verdicts(responses))
    failures = verdicts.where("verdict != 'ok'").select(
        "response_id", "attempt", "verdict"
    )
    write_parquet_report(responses.join(failures, "response_id"), quarantine_path)
    return verdicts


def summarize_retries(
    responses: DataFrame, reports: str, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return counts per retry round. Tasks that never succeed are written to ``reports`` with their last error."""
    final_attempts = materialize(
        select_final_attempts(responses, max_retries).select(
            *TASK_KEY, "attempt", "verdict", "bar_count"
        )
    )
    failed = final_attempts.where("verdict != 'ok'").selectExpr(
        *TASK_KEY, "attempt AS attempts", "verdict AS error"
    )
    write_csv_report(failed, reports)
    return summarize_retry_rounds(final_attempts, max_retries)
