"""Write raw files and receipts for successful tasks. Shared by the batch and streaming exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct, to_json

from barloom.functions.numbers import SHARES_PER_LOT
from barloom.functions.paths import receipt_path_for
from barloom.functions.times import compact_time, format_timestamp
from barloom.operators.overlay import COUNTER_COLUMNS
from barloom.operators.responses import extract_response_bars
from barloom.schemas import RAW_COLUMNS, SCHEMA_VERSION
from barloom.session import materialize
from barloom.sinks.files import (
    commit_drafts,
    stage_files,
    parquet_encoder,
    write_documents,
)
from barloom.sources.raw_store import FILE_SCHEMA


def build_raw_rows(tasks: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the raw columns and output ``path`` for finished tasks, which must have ``name`` and ``raw_file``."""
    bars = extract_response_bars(tasks, responses, "name", "raw_file").withColumn(
        "page_offset", lit(0)
    )
    return bars.select(*RAW_COLUMNS, col("raw_file").alias("path"))


def stage_raw_files(raw_rows: DataFrame, root: str) -> DataFrame:
    """Stage one time-sorted file per task from ``build_raw_rows`` output. Each holds at most one response's rows."""
    return materialize(
        stage_files(raw_rows, root, parquet_encoder(FILE_SCHEMA), ["trade_time"])
    )


def write_raw_files(raw_rows: DataFrame, root: str) -> None:
    commit_drafts(stage_raw_files(raw_rows, root), root)


def write_receipts(tasks: DataFrame, root: str) -> None:
    """Write a receipt next to each successful task's raw file. Call this only after all of its data is committed."""
    body = struct(
        lit(SCHEMA_VERSION).alias("schema_version"),
        lit("complete").alias("status"),
        "ts_code",
        "asset",
        "name",
        *(
            compact_time(col(bound)).alias(bound)
            for bound in ("requested_start", "requested_end")
        ),
        col("bar_count").alias("rows"),
        format_timestamp(col("first_bar")).alias("first_trade_time"),
        format_timestamp(col("last_bar")).alias("last_trade_time"),
        "raw_file",
        lit("hand").alias("volume_source_unit"),
        lit("share").alias("volume_output_unit"),
        lit(SHARES_PER_LOT).alias("volume_multiplier"),
        current_timestamp().alias("completed_at"),
        *(
            name
            for name in ("list_status", "list_date", *COUNTER_COLUMNS)
            if name in tasks.columns
        ),
    )
    receipts = tasks.where("verdict = 'ok'").select(
        receipt_path_for(col("raw_file")).alias("path"),
        to_json(body, {"pretty": "true"}).alias("text"),
    )
    write_documents(receipts, root)
