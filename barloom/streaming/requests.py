"""Streaming jobs that serve and count incoming request files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    current_timestamp,
    expr,
    hour,
    isnotnull,
    lit,
    min_by,
    struct,
    to_csv,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.paths import safe_name
from barloom.functions.text import first_matching_label
from barloom.functions.times import timestamp_at_minute
from barloom.operators.requests import (
    RESPONSE_COLUMNS,
    SLICE_KEY,
    join_slices_to_requests,
    select_history_requests,
    is_request_name,
    slice_requests_by_day,
    aggregate_slice_bars,
    get_slice_bar_keys,
    validate_requests,
)
from barloom.operators.universe import get_sector_memberships
from barloom.session import prepare_lookup, materialize, run_concurrently
from barloom.sinks.files import (
    skip_placeholder_rows,
    text_encoder,
    write_documents,
    write_files,
)
from barloom.sinks.keyed_table import KeyedTable
from barloom.sinks.reports import CSV_DIALECT
from barloom.sinks.snapshot import Snapshot
from barloom.sinks.stored_bars import StoredBars
from barloom.sources.folder_stream import stream_file_versions
from barloom.sources.folders import TEXT, describe_files
from barloom.streaming.runner import (
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    start_foreach_batch,
)

ENVELOPE_SCHEMA = (
    "file_name string, request_id string, action string, ok boolean, error string, row_count bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz, is_empty boolean, code_count bigint, volume bigint, "
    "release_no int, output string"
)


def _bars_output_path() -> Column:
    return concat(lit("bars/"), safe_name(col("file_name")), lit(".csv"))


def _codes_output_path() -> Column:
    return concat(lit("sectors/"), safe_name(col("sector")), lit(".csv"))


@dataclass(frozen=True)
class RequestServer:
    """Responds to each request file with one envelope, ``done/FILE_NAME`` in ``folder``, written after its data.

    The envelope's ``output`` is the path of a CSV file: the bars for a history request, or the codes for a universe
    request, shared by all requests for that sector. An empty result still succeeds and produces a header-only file.
    Responses are keyed by file name because request IDs may not be unique.

    Each micro-batch pins the current release in ``snapshot_folder``, reads only the requested partitions, and records
    the ``release_no`` in its envelopes. A running server therefore picks up updates and rebuilds, and no response
    mixes releases.
    """

    snapshot_folder: str
    sector_members: DataFrame
    folder: str

    @property
    def ledger(self) -> KeyedTable:
        return KeyedTable(f"{self.folder}/envelopes", ENVELOPE_SCHEMA, ["file_name"])

    def start(
        self, request_files: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        requests = validate_requests(request_files).where("verdict != 'skipped'")
        return start_foreach_batch(requests, self.answer, self.folder, "append", every)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all response envelopes written so far."""
        return self.ledger.read(spark)

    def answer(self, requests: DataFrame, batch_id: int) -> None:
        """Respond to validated ``requests``. A replayed batch skips the responses it has already recorded."""
        requests = materialize(self.ledger.without_stored(requests, batch_id))
        snapshot = Snapshot.find(self.sector_members.sparkSession, self.snapshot_folder)
        if snapshot is None:
            raise ValueError(
                f"there is no snapshot in {self.snapshot_folder} to answer from"
            )
        snapshot = snapshot.pinned()
        bar_counts, code_counts = run_concurrently(
            requests.sparkSession,
            lambda: self._write_bars(requests, snapshot),
            lambda: self._write_codes(requests),
        )
        is_history = "verdict = 'ok' AND action = 'history'"
        envelopes = materialize(
            requests.join(bar_counts, "file_name", "left")
            .join(prepare_lookup(code_counts), "sector", "left")
            .withColumn(
                "output",
                when(expr(is_history), _bars_output_path()).otherwise(
                    _codes_output_path()
                ),
            )
            .withColumn("release_no", lit(snapshot.release_no).cast("int"))
            .selectExpr(
                "file_name",
                "request_id",
                "action",
                "verdict = 'ok' AS ok",
                "nullif(verdict, 'ok') AS error",
                f"if({is_history}, coalesce(row_count, 0), NULL) AS row_count",
                "first_time",
                "last_time",
                f"if({is_history}, row_count IS NULL, NULL) AS is_empty",
                "code_count",
                f"if({is_history}, coalesce(volume, 0), NULL) AS volume",
                "release_no",
                "output",
            )
        )
        path = concat(lit("done/"), safe_name(col("file_name")))
        files = envelopes.select(path.alias("path"), to_json(struct("*")).alias("text"))
        write_documents(files, self.folder)
        self.ledger.upsert(envelopes, batch_id)

    def _write_bars(self, requests: DataFrame, bar_store: StoredBars) -> DataFrame:
        """Write a CSV file for each history request, and return summary statistics for the non-empty results."""
        slices = slice_requests_by_day(requests)
        bars = aggregate_slice_bars(
            slices, bar_store.read_days(get_slice_bar_keys(slices))
        )
        csv_line = array_join(
            array(*(col(name).cast("string") for name in RESPONSE_COLUMNS)), ",", ""
        )
        csv_lines = materialize(
            bars.select(*SLICE_KEY, "trade_time", "volume", csv_line.alias("text"))
        )
        rows = join_slices_to_requests(
            csv_lines, slices.withColumn("path", _bars_output_path())
        ).select("path", "trade_time", "text")
        placeholder_rows = select_history_requests(requests).select(
            _bars_output_path().alias("path")
        )
        encoder = skip_placeholder_rows(
            text_encoder(",".join(RESPONSE_COLUMNS)), "text"
        )
        write_files(
            rows.unionByName(placeholder_rows, allowMissingColumns=True),
            self.folder,
            encoder,
            ["trade_time"],
        )
        sum_exprs = "sum(row_count) AS row_count", "sum(volume) AS volume"
        agg_exprs = list(
            map(
                expr,
                (
                    *sum_exprs,
                    "min(first_time) AS first_time",
                    "max(last_time) AS last_time",
                ),
            )
        )
        trade_time = col("trade_time")
        row_stats = csv_lines.withColumns(
            {"row_count": lit(1), "first_time": trade_time, "last_time": trade_time}
        )
        return (
            join_slices_to_requests(
                row_stats.groupBy(*SLICE_KEY).agg(*agg_exprs), slices
            )
            .groupBy("file_name")
            .agg(*agg_exprs)
        )

    def _write_codes(self, requests: DataFrame) -> DataFrame:
        """Write the code list for each requested sector, and return the code count per sector."""
        sectors = requests.select("sector").dropna().distinct()
        codes = materialize(
            sectors.join(get_sector_memberships(self.sector_members), "sector", "left")
        )
        csv_line = when(isnotnull("ts_code"), to_csv(struct("ts_code"), CSV_DIALECT))
        encoder = skip_placeholder_rows(text_encoder("ts_code"), "text")
        write_files(
            codes.select(_codes_output_path().alias("path"), csv_line.alias("text")),
            self.folder,
            encoder,
            ["text"],
        )
        return codes.groupBy("sector").agg(count("ts_code").alias("code_count"))


@dataclass(frozen=True)
class RequestInbox:
    """Deduplicates request files for a ``server`` when they may be seen repeatedly or while partially written.

    A file is answered once, the first time it is complete. Until then it is pending and does not block other requests.
    The state store tracks the file names seen, so a micro-batch processes only its own files and a restart resumes
    where the previous run stopped.
    """

    server: RequestServer

    @property
    def passed_over(self) -> KeyedTable:
        """Names of the files that were skipped at least once because they could not be answered."""
        return KeyedTable(
            f"{self.server.folder}/passed_over", "file_name string", ["file_name"]
        )

    def start(self, file_events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream with one ``request_files`` row for each time a file was observed."""
        requests = validate_requests(file_events)
        batch_time = current_timestamp()
        event = struct("seen_at", "written_at", *requests.drop("written_at").columns)
        # Update mode re-emits a file name each time it is seen. It is new only if its seen_at is this batch's timestamp.
        first_events = (
            requests.withColumn("seen_at", batch_time)
            .groupBy("file_name", col("verdict") == "skipped")
            .agg(F.min(event).alias("first"))
            .where(col("first.seen_at") == batch_time)
            .select("first.*")
        )
        return start_foreach_batch(
            first_events,
            self._take,
            self.server.folder,
            "update",
            every,
            LARGE_STATE_CONF,
        )

    def watch(
        self, spark: SparkSession, folder: str, every: str | None = None
    ) -> StreamingQuery:
        """Run ``start`` on the files directly in ``folder``. Each version of a file with a request name is read once."""
        versions = stream_file_versions(spark, folder)
        files = describe_files(versions, folder, TEXT, opened=is_request_name("path"))
        return self.start(
            files.selectExpr(
                "path AS file_name", "modified_at AS written_at", "content AS body"
            ),
            every,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each file seen with its ``state`` ('answered', 'pending' or 'ignored'), ``envelopes`` and response."""
        ledger_changes = self.server.ledger.changes(spark)
        first_response = min_by(
            struct(*ledger_changes.drop("file_name", "batch_id").columns), "batch_id"
        )
        responses = ledger_changes.groupBy("file_name").agg(
            count("*").alias("envelopes"), first_response.alias("answer")
        )
        state = first_matching_label(
            {"answered": isnotnull("answer"), "pending": is_request_name()}, "ignored"
        )
        return (
            self.passed_over.read(spark)
            .join(responses, "file_name", "full")
            .select(
                "file_name",
                state.alias("state"),
                expr("coalesce(envelopes, 0) AS envelopes"),
                "answer.*",
            )
        )

    def _take(self, first_events: DataFrame, batch_id: int) -> None:
        first_events = materialize(first_events)
        self.passed_over.upsert(
            first_events.where("verdict = 'skipped'").select("file_name"), batch_id
        )
        if not (
            complete_requests := first_events.where("verdict != 'skipped'")
        ).isEmpty():
            self.server.answer(complete_requests, batch_id)


@dataclass(frozen=True)
class RequestCounter:
    """Counts completed and failed requests by the hour their file was written, including late arrivals.

    The state is one row per hour.
    """

    folder: str

    @property
    def hours(self) -> KeyedTable:
        schema = "hour_start timestamp_ntz, completed bigint, failed bigint"
        return KeyedTable(f"{self.folder}/hours", schema, ["hour_start"])

    def start(
        self, request_files: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        written_at = col("written_at")
        counts = (
            validate_requests(request_files)
            .where("verdict != 'skipped'")
            .groupBy(
                timestamp_at_minute(written_at, hour(written_at) * 60).alias(
                    "hour_start"
                )
            )
            .agg(
                expr("count_if(verdict = 'ok') AS completed"),
                expr("count_if(verdict != 'ok') AS failed"),
            )
        )
        return start_foreach_batch(
            counts, self.hours.upsert, self.folder, "update", every, SMALL_STATE_CONF
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return hourly counts with running totals. The unpartitioned window holds at most 8,784 rows per year."""
        cumulative_window = Window.orderBy("hour_start")
        return self.hours.read(spark).withColumns(
            {
                f"{name}_total": F.sum(name).over(cumulative_window)
                for name in ("completed", "failed")
            }
        )
