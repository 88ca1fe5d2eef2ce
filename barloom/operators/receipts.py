"""Validate completion receipts and use them to resume interrupted exports.

A receipt is written after its data file, so a receipt that matches its file proves that the write completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from barloom.functions.documents import json_count, parse_json_object
from barloom.functions.paths import (
    RAW_ROOT,
    raw_file_of,
    raw_file_path,
    receipt_path_for,
)
from barloom.functions.text import extract_group, first_matching_label
from barloom.functions.times import strict_time
from barloom.operators.columns import with_columns_evaluated_once
from barloom.session import prepare_lookup

RECEIPT_FIELDS = (
    "status: string, rows: variant, first_trade_time: string, last_trade_time: string"
)
_TIME_FIELDS = ("first_trade_time", "last_trade_time")


def parse_receipts(receipts: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` into typed columns.

    For a malformed body, ``is_readable`` and ``is_complete`` are false and the other parsed fields are null.
    """
    parsed_body = col("claims")
    return with_columns_evaluated_once(
        receipts, claims=parse_json_object("body", RECEIPT_FIELDS)
    ).select(
        "path",
        "written_at",
        parsed_body.isNotNull().alias("is_readable"),
        parsed_body["status"].eqNullSafe("complete").alias("is_complete"),
        json_count(parsed_body["rows"]).alias("claimed_rows"),
        *(strict_time(parsed_body[name]).alias(name) for name in _TIME_FIELDS),
    )


def check_receipts(receipts: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Parse receipts and validate them against their data files, adding ``raw_file``, ``file_rows`` and ``state``.

    ``row_counts`` has the ``path`` and ``file_rows`` of every stored file.
    """
    state = first_matching_label(
        {
            "unreadable": ~col("is_readable"),
            "no_file": isnull("file_rows"),
            "not_complete": ~col("is_complete"),
            "row_mismatch": "claimed_rows IS DISTINCT FROM file_rows",
        },
        "valid",
    )
    return (
        parse_receipts(receipts)
        .withColumn("raw_file", raw_file_of(col("path")))
        .join(
            prepare_lookup(row_counts.withColumnRenamed("path", "raw_file")),
            "raw_file",
            "left",
        )
        .withColumn("state", state)
    )


def with_export_paths(
    instruments: DataFrame, asset: str, range_label: str
) -> DataFrame:
    """Add each instrument's ``raw_file`` and ``receipt_path`` for an export of the given asset and range."""
    planned_exports = instruments.withColumn(
        "raw_file", raw_file_path(lit(asset), col("ts_code"), lit(range_label))
    )
    return planned_exports.withColumn("receipt_path", receipt_path_for(col("raw_file")))


def plan_resume(
    planned_exports: DataFrame, checked_receipts: DataFrame | None
) -> DataFrame:
    """Add an ``action`` ('skip' or 'fetch') and its ``reason`` to the output of ``with_export_paths``.

    Skipped instruments also get their receipt's ``row_count``, ``first_trade_time`` and ``last_trade_time``.
    If ``checked_receipts`` is None, every instrument is fetched.
    """
    if checked_receipts is None:
        null_time_exprs = (
            f"CAST(NULL AS timestamp_ntz) AS {name}" for name in _TIME_FIELDS
        )
        plan = planned_exports.selectExpr(
            "*", "'no_receipt' AS reason", "bigint(NULL) AS row_count", *null_time_exprs
        )
    else:
        receipt_states = checked_receipts.selectExpr(
            "path AS receipt_path",
            "state AS reason",
            "if(state = 'valid', claimed_rows, NULL) AS row_count",
            *(f"if(state = 'valid', {name}, NULL) AS {name}" for name in _TIME_FIELDS),
        )
        plan = planned_exports.join(receipt_states, "receipt_path", "left").fillna(
            {"reason": "no_receipt"}
        )
    return plan.withColumn("action", expr("if(reason = 'valid', 'skip', 'fetch')"))


def recovered_manifest(plan: DataFrame) -> DataFrame:
    """Rebuild an interrupted export's manifest from ``plan_resume`` output, with status 'complete' or 'pending'."""
    return plan.selectExpr(
        "ts_code",
        "if(action = 'skip', 'complete', 'pending') AS status",
        "if(action = 'skip', raw_file, NULL) AS raw_file",
        "row_count",
        "first_trade_time",
        "last_trade_time",
        "nullif(reason, 'valid') AS error",
    )


def summarize_export_progress(receipts: DataFrame) -> DataFrame:
    """Aggregate receipt counts and reported row counts per asset and range. Also supports streaming DataFrames."""
    pattern = rf"{RAW_ROOT}/([^/]+)/[^/]+/_([^/]+)_complete\.json"
    return (
        parse_receipts(receipts)
        .withColumns(
            {
                "asset": extract_group("path", pattern, 1),
                "range_label": extract_group("path", pattern, 2),
            }
        )
        .dropna(subset="asset")
        .groupBy("asset", "range_label")
        .agg(
            count("*").alias("received"),
            expr("count_if(NOT is_readable) AS unreadable"),
            count_if("is_complete").alias("completed"),
            expr(
                "coalesce(sum(claimed_rows) FILTER (WHERE is_complete), 0) AS claimed_rows"
            ),
            F.max("written_at").alias("last_written_at"),
        )
    )
