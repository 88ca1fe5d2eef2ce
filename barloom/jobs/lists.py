"""Prepare the inputs for an export or release: the ETF list, explicit code lists and trading calendars."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from barloom.jobs.result import JobResult, format_problem, collect_single_row
from barloom.operators.calendars import listed_days, extract_trading_dates
from barloom.operators.universe import etf_list, parse_codes, count_etf_statuses
from barloom.session import get_file_parallelism, materialize, run_concurrently
from barloom.sinks.reports import write_csv_report, write_parquet_report
from barloom.sources.lists import read_lines
from barloom.storage import exists, write_json


def build_etf_list(
    spark: SparkSession, funds_csv: str, active_csv: str | None, output: str, as_of: str
) -> JobResult:
    """Derive the ETF list and write it to ``output`` as CSV, along with a ``summary.json`` of status counts.

    ``active_csv`` lists the ETFs already being collected, and is ignored if it does not exist.
    """
    if not re.fullmatch("[0-9]{8}", as_of):
        raise ValueError(f"the as-of day must read yyyyMMdd, not {as_of!r}")
    funds, active_etfs = run_concurrently(
        spark,
        lambda: read_lines(spark, funds_csv),
        lambda: (
            read_lines(spark, active_csv) if active_csv and exists(active_csv) else None
        ),
    )
    etfs = materialize(etf_list(funds, active_etfs, as_of))
    summary, _ = run_concurrently(
        spark,
        lambda: collect_single_row(count_etf_statuses(etfs)),
        lambda: write_csv_report(etfs, output, ["ts_code"]),
    )
    write_json(f"{output}/summary.json", summary)
    return JobResult(etfs, summary)


def convert_csv_to_parquet(
    spark: SparkSession, csv_path: str, output: str
) -> JobResult:
    """Write a CSV list or manifest to ``output`` as numbered Parquet parts for downstream jobs to read in parallel."""
    lines = write_parquet_report(
        read_lines(spark, csv_path).repartition(get_file_parallelism(spark), "line_no"),
        output,
    )
    return JobResult(lines, {"lines": lines.count()})


def validate_code_list(codes: DataFrame) -> JobResult:
    """Parse an explicit list of ``ts_code`` values. The codes are user-specified, so any invalid one fails the list."""
    parsed = materialize(parse_codes(codes))
    summary = collect_single_row(
        parsed.select(count("*").alias("codes"), count("error").alias("bad_codes"))
    )
    return JobResult(
        parsed,
        summary,
        format_problem(
            summary["bad_codes"], "codes are invalid, so the list is refused"
        ),
    )


def read_calendars(documents: DataFrame, reports: str) -> JobResult:
    """Extract the trading days from each calendar document. Documents that yield none are listed in ``reports``."""
    parsed = materialize(extract_trading_dates(documents))
    invalid_files = parsed.dropna(subset="problem").select("file_name", "problem")
    invalid_count, _ = run_concurrently(
        documents.sparkSession,
        invalid_files.count,
        lambda: write_csv_report(invalid_files, reports),
    )
    return JobResult(
        listed_days(parsed),
        {"useless_files": invalid_count},
        format_problem(invalid_count, "calendar files are unreadable or hold no dates"),
    )
