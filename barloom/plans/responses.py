"""Queries that validate, parse and summarize provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.responses import validate_responses, summarize_retries
from barloom.operators import responses
from barloom.operators.calendars import TradingCalendar
from barloom.session import new_work_dir
from barloom.sources.tables import Tables


def response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each response, and quarantine the invalid responses."""
    return validate_responses(
        Tables(spark, data_dir).responses(), new_work_dir(spark, "quarantine")
    )


def payload_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parseable response into one typed row per entry."""
    return responses.explode_payloads(Tables(spark, data_dir).responses())


def raw_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract normalized raw bars from each task's first successful response."""
    responses_df = Tables(spark, data_dir).responses()
    return responses.extract_response_bars(
        responses.select_final_attempts(responses_df), responses_df
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each parseable response as empty, out of range, starting late, containing duplicates or clean."""
    tables = Tables(spark, data_dir)
    return responses.classify_responses(
        tables.responses(), TradingCalendar.from_documents(tables["calendar_files"])
    )


def history_floor_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest bar received per instrument, and whether requests for earlier ranges returned no bars."""
    return responses.infer_history_floors(Tables(spark, data_dir).responses())


def export_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tasks that succeeded and failed on the first attempt and on each retry."""
    return summarize_retries(
        Tables(spark, data_dir).responses(), new_work_dir(spark, "failed_tasks")
    )
