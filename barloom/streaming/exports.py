"""Streaming jobs that ingest export responses and track export progress from receipts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.paths import range_label, raw_file_path
from barloom.functions.text import first_matching_label
from barloom.jobs.raw_files import build_raw_rows, write_raw_files, write_receipts
from barloom.operators.receipts import summarize_export_progress
from barloom.operators.responses import MAX_RETRIES, check_responses
from barloom.schemas import TABLE_SCHEMAS, TASK_KEY, column_types
from barloom.session import get_file_parallelism, materialize, run_concurrently
from barloom.sinks.keyed_table import KeyedTable
from barloom.streaming.runner import KEYED_STATE_CONF, start_foreach_batch
from barloom.streaming.state import leading_rows, with_keyed_state

TASKS_SCHEMA = (
    "ts_code string, asset string, requested_start timestamp_ntz, requested_end timestamp_ntz, status string, "
    "attempts bigint, last_verdict string, row_count bigint, first_trade_time timestamp_ntz, "
    "last_trade_time timestamp_ntz"
)
PROGRESS_SCHEMA = (
    "asset string, range_label string, received bigint, unreadable bigint, completed bigint, claimed_rows bigint, "
    "last_written_at timestamp_ntz"
)


def _update_attempts(
    new: pa.Table, earlier: pa.Table | None, attempts: int
) -> tuple[pa.Table, pa.Table]:
    """Return a task's verdict history and the ``new`` responses counted as attempts, with ``attempt`` and ``is_last``."""
    verdicts = [] if earlier is None else earlier["verdict"].to_pylist()
    previous_count = len(verdicts)
    for verdict in new["verdict"].to_pylist():
        if len(verdicts) < attempts and "ok" not in verdicts:
            verdicts.append(verdict)
    attempt_numbers = range(previous_count + 1, len(verdicts) + 1)
    attempt_rows = new[: len(attempt_numbers)].append_column(
        "attempt", pa.array(attempt_numbers, pa.int64())
    )
    is_last = pa.array(
        [attempt == len(verdicts) for attempt in attempt_numbers], pa.bool_()
    )
    return pa.table({"verdict": verdicts}), attempt_rows.append_column(
        "is_last", is_last
    )


@dataclass(frozen=True)
class ResponseIngestor:
    """Writes responses, arriving in ``response_id`` order, as raw files and receipts to the store at ``root``.

    A task finishes on its first valid response or when its retries are exhausted; later responses are ignored.
    The state store holds each task's verdict history.
    """

    root: str
    retries: int = MAX_RETRIES

    @property
    def _folder(self) -> str:
        return f"{self.root}/meta/ingest"

    @property
    def tasks(self) -> KeyedTable:
        return KeyedTable(f"{self._folder}/tasks", TASKS_SCHEMA, TASK_KEY)

    @property
    def quarantine(self) -> KeyedTable:
        """Invalid responses that counted as attempts, with their ``verdict``."""
        schema = f"{TABLE_SCHEMAS['bar_responses']}, verdict string"
        return KeyedTable(f"{self._folder}/quarantine", schema, ["response_id"])

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.retries < 0:
            raise ValueError("retries must not be negative")
        checked_responses = check_responses(
            responses.repartition(
                get_file_parallelism(responses.sparkSession), "response_id"
            )
        )
        select_earliest = partial(
            leading_rows,
            keys=TASK_KEY,
            order=[("response_id", "ascending")],
            count=self.retries + 1,
        )
        update_state = partial(_update_attempts, attempts=self.retries + 1)
        schema = f"{checked_responses.schema.toNullable().toDDL()}, attempt bigint, is_last boolean"
        attempt_rows = with_keyed_state(
            checked_responses, TASK_KEY, select_earliest, update_state, schema
        )
        return start_foreach_batch(
            attempt_rows, self._store, self._folder, "update", every, KEYED_STATE_CONF
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return every task seen so far with its status: 'complete', 'failed' or 'pending'."""
        return self.tasks.read(spark)

    def _store(self, attempt_rows: DataFrame, batch_id: int) -> None:
        attempt_rows = materialize(attempt_rows)
        label = range_label(col("requested_start"), col("requested_end"))
        latest_attempts = (
            attempt_rows.where("is_last")
            .drop("result")
            .withColumns(
                {
                    "name": lit(""),
                    "raw_file": raw_file_path(col("asset"), col("ts_code"), label),
                }
            )
        )

        def write_outputs() -> None:
            write_raw_files(build_raw_rows(latest_attempts, attempt_rows), self.root)
            write_receipts(latest_attempts, self.root)

        invalid_responses = attempt_rows.where("verdict != 'ok'").select(
            *column_types(self.quarantine.schema)
        )
        run_concurrently(
            attempt_rows.sparkSession,
            write_outputs,
            lambda: self.quarantine.upsert(invalid_responses, batch_id),
        )
        status = first_matching_label(
            {"complete": "verdict = 'ok'", "failed": f"attempt > {self.retries}"},
            "pending",
        )
        tasks = latest_attempts.withColumn("status", status).selectExpr(
            *TASK_KEY,
            "status",
            "attempt AS attempts",
            "verdict AS last_verdict",
            "if(verdict = 'ok', bar_count, NULL) AS row_count",
            "if(verdict = 'ok', first_bar, NULL) AS first_trade_time",
            "if(verdict = 'ok', last_bar, NULL) AS last_trade_time",
        )
        self.tasks.upsert(tasks, batch_id)


@dataclass(frozen=True)
class ExportProgressTracker:
    """Maintains a progress record for each export by aggregating its receipts.

    The state is one row per export, and a micro-batch upserts only the records of exports with new receipts.
    """

    folder: str

    @property
    def records(self) -> KeyedTable:
        return KeyedTable(
            f"{self.folder}/progress", PROGRESS_SCHEMA, ["asset", "range_label"]
        )

    def start(self, receipts: DataFrame, every: str | None = None) -> StreamingQuery:
        state_conf = {
            "spark.sql.shuffle.partitions": str(
                get_file_parallelism(receipts.sparkSession)
            )
        }
        return start_foreach_batch(
            summarize_export_progress(receipts),
            self.records.upsert,
            self.folder,
            "update",
            every,
            state_conf,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.records.read(spark)
